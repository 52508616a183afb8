"""Streaming jobs that replay a recorded feed.

The feed is written to a landing directory in chunks, in arrival order. After each chunk, the job
restarts from its checkpoint, processes the available data, and stops. The stored output is
returned. A later run with the same ``root`` lands only new rows and resumes from the checkpoint.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wickline.plans.bar_tables import read_bar_tables
from wickline.queries.inputs import read_landed_polls, open_warehouse
from wickline.schemas import BARS_SCHEMA, TICKS_WITH_LINEAGE
from wickline.session import get_shuffle_partitions
from wickline.sources.datasets import read_dataset
from wickline.sources.landing import replay
from wickline.sources.warehouse import Warehouse
from wickline.streaming import quotes, upserts, watermarked
from wickline.streaming.runner import Run, await_queries


def _replay_polls(warehouse: Warehouse, job: str, data_dir: str) -> Iterator[DataFrame]:
    polls = read_landed_polls(warehouse.spark, data_dir)
    return replay(polls, "fetched_at", f"{warehouse.root}/landing/{job}")


def _deliveries(warehouse: Warehouse, job: str, data_dir: str) -> Iterator[DataFrame]:
    tick_batches = read_dataset(warehouse.spark, data_dir, "tick_batches")
    return replay(tick_batches, "received_at", f"{warehouse.root}/landing/{job}")


def _create_run(warehouse: Warehouse, job: str) -> Run:
    return Run(f"{warehouse.root}/_progress/{job}")


def _create_stateful_run(warehouse: Warehouse, job: str, data_dir: str) -> Run:
    """Create a run with state partitions capped at the larger of the core and input split counts."""
    spark = warehouse.spark
    input_partitions = read_dataset(
        spark, data_dir, "tick_batches"
    ).rdd.getNumPartitions()
    max_partitions = max(input_partitions, spark.sparkContext.defaultParallelism)
    return replace(
        _create_run(warehouse, job),
        state_partitions=min(max_partitions, get_shuffle_partitions(spark)),
    )


def _run_to_final_state(
    warehouse: Warehouse,
    data_dir: str,
    table_factory: Callable[[Warehouse], upserts.LiveTable],
) -> DataFrame:
    live_table = table_factory(warehouse)
    job = table_factory.__name__
    for tick_stream in _deliveries(warehouse, job, data_dir):
        await_queries(live_table.start(tick_stream, _create_run(warehouse, job)))
    return live_table.read()


def stream_ingest_quotes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest polls as they land, with exactly-once semantics across restarts."""
    warehouse = open_warehouse(spark, root, tick_schema=TICKS_WITH_LINEAGE)
    for polls in _replay_polls(warehouse, "ingest", data_dir):
        await_queries(
            quotes.start_ingest(polls, warehouse, _create_run(warehouse, "ingest"))
        )
    return warehouse.ticks.read().select(
        "poll_id", "asset_id", "symbol", "price", "created_at"
    )


def stream_run_cycle(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full cycle as a stream, updating ticks, bar tables and counts in each micro-batch."""
    warehouse = open_warehouse(spark, root)
    for polls in _replay_polls(warehouse, "cycle", data_dir):
        await_queries(
            quotes.start_cycle(polls, warehouse, _create_run(warehouse, "cycle"))
        )
    return read_bar_tables(warehouse.bars)


def stream_bars_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert 15-minute bars for all symbols. A late tick always updates its bar."""
    return _run_to_final_state(open_warehouse(spark, root), data_dir, upserts.bars)


def stream_latest_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the latest price for each symbol. Late ticks never overwrite a newer price."""
    return _run_to_final_state(
        open_warehouse(spark, root), data_dir, upserts.latest_prices
    )


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize feed activity by symbol. Late ticks can merge two sessions."""
    return _run_to_final_state(
        open_warehouse(spark, root), data_dir, upserts.feed_sessions
    )


def stream_move_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert on symbols whose price range exceeds 2% within a 30-minute sliding window."""
    return _run_to_final_state(
        open_warehouse(spark, root), data_dir, upserts.move_alerts
    )


def stream_closed_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit each finalized 5-minute bar once, allowing ticks to arrive up to 10 minutes late."""
    warehouse = open_warehouse(spark, root)
    bars = warehouse.table("closed_bars", BARS_SCHEMA)
    quarantine = warehouse.table("set_aside")
    run = _create_stateful_run(warehouse, "closed_bars", data_dir)
    for tick_stream in _deliveries(warehouse, "closed_bars", data_dir):
        await_queries(watermarked.start_closed_bars(tick_stream, bars, quarantine, run))
    return bars.read()


def stream_dedupe_ticks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the tick stream, retaining state for the last hour only."""
    warehouse = open_warehouse(spark, root)
    quarantine = warehouse.table("set_aside")
    run = _create_stateful_run(warehouse, "dedupe", data_dir)
    for tick_stream in _deliveries(warehouse, "dedupe", data_dir):
        await_queries(
            watermarked.start_dedupe(tick_stream, warehouse.ticks, quarantine, run)
        )
    return warehouse.ticks.read()
