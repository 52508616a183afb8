"""Append-only streams that use watermarks to bound lateness and evict state.

Lateness is determined by each tick's ``received_at`` rather than the watermark, so results don't
depend on micro-batch boundaries. As long as deliveries land in arrival order, an on-time tick is
never behind the watermark, but it can be if a file lands out of order. Those rows, and all that are
not on time, are written to a quarantine table instead of being silently dropped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    timestamp_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import (
    BAR_OFFSET_S,
    add_seconds,
    bar_label,
    timestamp_literal,
)
from wickline.operators.bars import tick_ohlc_aggs
from wickline.operators.joins import union_all
from wickline.schemas import FINEST_WIDTH_S, PRICE_COLUMNS, TICK_COLUMNS
from wickline.scratch import materialize
from wickline.sources.tables import Table
from wickline.streaming.runner import Run


def _rejection_reason(wait_s: int) -> Column:
    """Return the reason a delivery is rejected, or null if it is valid."""
    return (
        when(col("symbol").isNull(), "no symbol")
        .when(col("created_at").isNull(), "no time")
        .when(col("received_at") < col("created_at"), "early")
        .when(col("received_at") > add_seconds("created_at", wait_s), "late")
    )


def _start_aggregation_query(
    flagged_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    event_time: Column,
    sinks: tuple[Table, Table],
    run: Run,
    output_mode: str,
) -> StreamingQuery:
    """Aggregate and write rows with no rejection ``reason``, and quarantine all excluded rows.

    Raw deliveries pass through the same query as the aggregates, so each batch can identify
    rows whose ``event_time`` is at or behind its watermark.
    """
    result_table, quarantine_table = sinks
    branches = {
        "result": aggregate(flagged_df.filter("reason is null")),
        "delivery": flagged_df,
    }

    def write_batch(batch: DataFrame, tag: str) -> None:
        watermark = timestamp_millis(lit(run.dropping_watermark_ms(batch, tag)))
        reason = coalesce("reason", when(event_time <= watermark, "out of order"))
        # A batch must be fully evaluated to commit its state, even if its rows are already written.
        batch = materialize(batch)
        result, deliveries = (
            batch.filter(f"{b} is not null").select(f"{b}.*") for b in branches
        )
        quarantine_table.append(
            deliveries.withColumn("reason", reason).filter("reason is not null"), tag
        )
        result_table.append(result, tag)

    combined_df = union_all(
        df.select(struct("*").alias(name)) for name, df in branches.items()
    )
    return run.each_batch(combined_df, write_batch, output_mode)


def start_closed_bars(
    deliveries: DataFrame,
    bars: Table,
    set_aside: Table,
    run: Run,
    width_s: int = FINEST_WIDTH_S,
    wait_s: int = 600,
) -> StreamingQuery:
    """Append each bar once, when event time is ``wait_s`` past its end, and evict its state."""

    def aggregate_bars(valid_df: DataFrame) -> DataFrame:
        offset = f"{-BAR_OFFSET_S % width_s} seconds"
        label = add_seconds("window.start", BAR_OFFSET_S).alias("timestamp")
        return (
            valid_df.withWatermark("created_at", f"{wait_s} seconds")
            .groupBy(
                window("created_at", f"{width_s} seconds", startTime=offset), "symbol"
            )
            .agg(*tick_ohlc_aggs(struct("created_at", "price"), col("price")))
            .select(label, "symbol", *PRICE_COLUMNS)
        )

    reason = _rejection_reason(wait_s).when(
        col("created_at") < timestamp_literal(0), "before 1970"
    )
    bar_end = add_seconds(bar_label("created_at", width_s), width_s - BAR_OFFSET_S)
    flagged_df = deliveries.withColumn("reason", reason)
    return _start_aggregation_query(
        flagged_df, aggregate_bars, bar_end, (bars, set_aside), run, "append"
    )


def start_dedupe(
    deliveries: DataFrame,
    ticks: Table,
    set_aside: Table,
    run: Run,
    memory_s: int = 3600,
) -> StreamingQuery:
    """Append each tick's first occurrence, retaining state while a duplicate could be accepted.

    ``dropDuplicates`` would shuffle every duplicate of a tick to one task, whereas an aggregation
    combines them map-side. It emits the tick in every batch containing it; only the first is kept.
    """
    # Spark drops rows at or behind the watermark, which starts at the epoch: clamp to epoch + 1s.
    event_time = greatest("created_at", timestamp_literal(1))

    def deduplicate(valid_df: DataFrame) -> DataFrame:
        return (
            valid_df.withColumns(
                {"event_time": event_time, "batch_time": current_timestamp()}
            )
            .withWatermark("event_time", f"{memory_s + 1} seconds")
            .groupBy(*TICK_COLUMNS, "event_time")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .select(*TICK_COLUMNS)
        )

    flagged_df = deliveries.withColumn("reason", _rejection_reason(memory_s))
    return _start_aggregation_query(
        flagged_df, deduplicate, event_time, (ticks, set_aside), run, "update"
    )
