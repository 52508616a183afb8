"""Queries that ingest quotes and raw rows into the tick table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.operators import quotes
from wickline.plans import ingest, inserts
from wickline.queries.inputs import (
    read_landed_polls,
    open_warehouse,
    open_warehouse_with_history,
)
from wickline.schemas import INGEST_MEASUREMENT
from wickline.scratch import materialize
from wickline.sources.datasets import read_dataset


def ingest_quotes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append and return ticks from the landed polls, skipping any poll with an invalid record."""
    return ingest.ingest_polls(
        read_landed_polls(spark, data_dir), open_warehouse(spark, root)
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append valid records and quarantine invalid records and unparseable polls with a reason."""
    polls = read_landed_polls(spark, data_dir)
    return ingest.ingest_records(polls, open_warehouse(spark, root))


def poll_failure_reasons(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Record the failure reason, API error and raw response for each failed poll."""
    return ingest.record_failures(
        read_landed_polls(spark, data_dir), open_warehouse(spark, root)
    ).read()


def ingest_watchlist(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append quotes only for assets on the watchlist."""
    polls = read_landed_polls(spark, data_dir)
    watchlist = read_dataset(spark, data_dir, "watchlist")
    return ingest.ingest_watchlist_records(
        polls, watchlist, open_warehouse(spark, root)
    )


def ingest_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ticks for every quote currency in the polls, not just USD."""
    return quotes.extract_all_currency_ticks(read_landed_polls(spark, data_dir))


def ingest_row_points(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the row count of each valid poll as a metric point."""
    polls = read_landed_polls(spark, data_dir)
    row_counts = materialize(quotes.poll_row_counts(quotes.parse_polls(polls)))
    ingest.publish_poll_row_counts(row_counts, open_warehouse(spark, root))
    return row_counts.select(
        "poll_id", lit(INGEST_MEASUREMENT).alias("measurement"), "rows", "time"
    )


def append_rows_by_position(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert text rows into the tick table by position, reporting an error per rejected row."""
    warehouse = open_warehouse(spark, root)
    rows = read_dataset(spark, data_dir, "pending_rows")
    insert_results = inserts.insert_text_rows(
        rows, warehouse.ticks, warehouse.table("refused_rows")
    )
    return insert_results.select("request_id", "row_no", "fitted.*", "error")


def append_new_ticks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert and return the incoming ticks that are not already in the tick table."""
    tick_batches = read_dataset(spark, data_dir, "tick_batches")
    return inserts.insert_new_ticks(
        tick_batches, open_warehouse_with_history(spark, data_dir, root).ticks
    )
