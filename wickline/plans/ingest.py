"""Ingestion of landed polls into the tick table.

Parsed polls are written to the warehouse journal first. Ticks, failure reports and metric points
are then derived from that entry and written under its tag, so the next ingest can detect and
complete any writes missed by an interrupted run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.operators import quotes
from wickline.operators.joins import join_summary, skew_join
from wickline.operators.metrics import to_metric_points
from wickline.plans.inserts import insert_by_position
from wickline.schemas import INGEST_MEASUREMENT, POLL_FAILURES_SCHEMA
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources.tables import Table, new_write_tag
from wickline.sources.warehouse import Warehouse, partition_by_day


def ingest_polls(
    polls: DataFrame,
    warehouse: Warehouse,
    *,
    once: bool = False,
    tag: str | None = None,
) -> DataFrame:
    """Append the ticks from ``polls``, atomically per poll, and return the stored rows.

    With ``once``, polls are deduplicated by ``poll_id`` within the batch and against the journal.
    """
    journal = warehouse.journal
    tag = tag or new_write_tag("ingest")
    if previous_tag := journal.last_append():
        _publish_journal_entry(warehouse, previous_tag)
    if once:
        parsed = quotes.parse_polls(_filter_new_polls(polls, journal)).dropDuplicates(
            ["poll_id"]
        )
    else:
        parsed = quotes.parse_polls(polls)
    journal.append(parsed, tag)
    _publish_journal_entry(warehouse, tag)
    return warehouse.ticks.read_tagged(tag)


def _filter_new_polls(polls: DataFrame, journal: Table) -> DataFrame:
    """Return polls that are not in the journal, to avoid parsing a response body twice."""
    if not journal.version:
        return polls
    # Duplicate polls share a timestamp, so only the matching day partitions need to be read.
    existing_ids = journal.read(journal.partitions_of(polls)).select("poll_id")
    return skew_join(polls, existing_ids, ["poll_id"], "left_anti")


def _publish_journal_entry(warehouse: Warehouse, tag: str) -> None:
    """Apply a journal entry to each downstream table that does not have it yet."""
    if all(
        t.has(tag) for t in (warehouse.ticks, warehouse.failed_polls, warehouse.points)
    ):
        return
    entry = warehouse.journal.read_tagged(tag)
    run_concurrently(
        warehouse.spark,
        lambda: append_ticks(quotes.extract_valid_ticks(entry), warehouse, tag),
        lambda: warehouse.failed_polls.append(quotes.failed_polls(entry), tag),
        lambda: publish_poll_row_counts(quotes.poll_row_counts(entry), warehouse, tag),
    )


def append_ticks(
    ticks: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> None:
    """Insert ticks by position, including lineage columns if the table schema has them."""
    columns = ["symbol", "price", "created_at", "poll_id", "asset_id"]
    rows = ticks.select(*columns[: len(warehouse.ticks.schema)])
    insert_by_position(rows, warehouse.ticks, warehouse.refused_ticks, tag)


def publish_poll_row_counts(
    counts: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> None:
    """Append a metric point per successful poll with its attempted ``rows``, including rejects."""
    fields = {"rows": col("rows")}
    points = to_metric_points(
        counts, INGEST_MEASUREMENT, warehouse.host, fields, col("time")
    )
    warehouse.points.append(points, tag)


def ingest_records(
    polls: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> DataFrame:
    """Validate records individually; append valid ones and write the rest to ``quote_quarantine``.

    Rejected records keep their poll's unmodified response body in ``raw``. Returns all records
    with their validation results.
    """
    validated = materialize(quotes.validate_records(polls))
    is_valid = col("reason").isNull()
    rejects = validated.filter(~is_valid)
    affected = join_summary(
        polls, rejects.select("poll_id").distinct(), ["poll_id"], "left_semi"
    )
    bodies = affected.select("poll_id", col("body").alias("raw")).distinct()
    run_concurrently(
        warehouse.spark,
        lambda: append_ticks(validated.filter(is_valid), warehouse, tag),
        lambda: warehouse.table("quote_quarantine").append(
            rejects.join(bodies, "poll_id"), tag
        ),
    )
    return validated


def record_failures(polls: DataFrame, warehouse: Warehouse) -> Table:
    """Append each failed poll to ``poll_failures`` once, with its cause and full response."""
    table = warehouse.table(
        "poll_failures",
        POLL_FAILURES_SCHEMA,
        partitioning=partition_by_day("fetched_at"),
    )
    failures = quotes.failed_polls(quotes.parse_polls(_filter_new_polls(polls, table)))
    table.append(failures.select(*table.schema.names).distinct())
    return table


def ingest_watchlist_records(
    polls: DataFrame, watchlist: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> DataFrame:
    """Append and return the valid records for assets on the watchlist."""
    watchlist_ticks = materialize(quotes.extract_watchlist_ticks(polls, watchlist))
    append_ticks(watchlist_ticks, warehouse, tag)
    return watchlist_ticks
