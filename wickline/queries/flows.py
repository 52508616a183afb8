"""End-to-end pipelines intended to be run by a scheduler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.operators.joins import union_all
from wickline.plans import cycle, hourly, publishing
from wickline.plans.bar_tables import refresh_bar_tables
from wickline.plans.ingest import ingest_polls
from wickline.plans.monitor import get_table_stats
from wickline.queries.inputs import read_landed_polls, open_warehouse_with_history
from wickline.schemas import BAR_TABLES, BASE_SYMBOL
from wickline.sources.datasets import read_dataset


def run_cycle(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Ingest the landed polls, rebuild the six bar tables, and publish the row counts."""
    polls = read_landed_polls(spark, data_dir)
    return cycle.run_cycle(
        polls, open_warehouse_with_history(spark, data_dir, root), symbol
    )


def run_cycle_resume(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Simulate an idempotent restart after the cycle's append step and return table stats."""
    polls = read_landed_polls(spark, data_dir)
    interrupted_warehouse = open_warehouse_with_history(spark, data_dir, root)
    ingest_polls(polls, interrupted_warehouse, once=True)
    resumed_warehouse = open_warehouse_with_history(
        spark, data_dir, interrupted_warehouse.root
    )
    cycle.run_cycle(polls, resumed_warehouse, symbol, once=True)
    return get_table_stats(resumed_warehouse)


def hourly_init_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Initialize a warehouse on a new cluster, publish the run time, and return table stats."""
    return hourly.initialize(open_warehouse_with_history(spark, data_dir, root))


def hourly_load_then_calculate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the tick batches into the tick table, then compute daily statistics per symbol."""
    tick_batches = read_dataset(spark, data_dir, "tick_batches")
    warehouse = open_warehouse_with_history(spark, data_dir, root)
    return hourly.load_then_calculate(tick_batches, warehouse).read()


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    location: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Publish ticks and bars as plain Parquet before and after a load, and read the bars back.

    ``location`` defaults to the ``published`` directory under the warehouse root.
    """
    warehouse = open_warehouse_with_history(spark, data_dir, root)
    location = location or f"{warehouse.root}/published"

    def refresh_and_publish() -> None:
        refresh_bar_tables(warehouse, symbol)
        publishing.publish_tables(warehouse, location)

    refresh_and_publish()
    hourly.load_deliveries(read_dataset(spark, data_dir, "tick_batches"), warehouse)
    refresh_and_publish()
    return union_all(
        spark.read.parquet(f"{location}/{name}").select(
            lit(name).alias("table_name"), "*"
        )
        for name in BAR_TABLES.values()
    )
