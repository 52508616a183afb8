"""Input datasets, stored as one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas

DATASET_SCHEMAS = {
    "ticks": schemas.TICKS,
    "tick_batches": schemas.TICK_BATCHES_SCHEMA,
    "quote_polls": schemas.POLLS_SCHEMA,
    "pending_rows": schemas.PENDING_ROWS_SCHEMA,
    "archive_bars": schemas.BARS_SCHEMA,
    "metric_points": schemas.METRIC_POINTS_SCHEMA,
    "watchlist": schemas.WATCHLIST_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path for the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(DATASET_SCHEMAS[name])
        if name in DATASET_SCHEMAS
        else spark.read
    )
    return reader.parquet(dataset_path(data_dir, name))
