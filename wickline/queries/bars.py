"""OHLC bar queries. See ``wickline.operators.bars.ohlc`` for the shared aggregation rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.clock import DAY_S, HOUR_S
from wickline.operators import bars
from wickline.operators.ticks import filter_keyed_ticks
from wickline.plans import bar_tables
from wickline.queries.inputs import (
    read_keyed_ticks,
    read_usable_ticks,
    open_warehouse,
    open_warehouse_with_history,
)
from wickline.schemas import (
    BAR_COLUMNS,
    BASE_SYMBOL,
    COUNTED_BARS_SCHEMA,
    COUNTED_BAR_COLUMNS,
    FINEST_WIDTH_S,
    TICK_COLUMNS,
)
from wickline.sources.datasets import dataset_path, read_dataset
from wickline.sources.warehouse import partition_by_day


def _rebuild_and_read_bars(
    spark: SparkSession, data_dir: str, width_s: int, symbol: str, root: str | None
) -> DataFrame:
    warehouse = open_warehouse_with_history(spark, data_dir, root)
    return bars.sort_newest_first(
        bar_tables.rebuild_bar_table(warehouse, width_s, symbol).read()
    )


def ohlc_5m(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the 5-minute bar table for one symbol and return its bars, newest first."""
    return _rebuild_and_read_bars(spark, data_dir, 300, symbol, root)


def ohlc_15m(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the 15-minute bar table for one symbol and return its bars, newest first."""
    return _rebuild_and_read_bars(spark, data_dir, 900, symbol, root)


def ohlc_30m(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the 30-minute bar table for one symbol and return its bars, newest first."""
    return _rebuild_and_read_bars(spark, data_dir, 1800, symbol, root)


def ohlc_1h(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the hourly bar table for one symbol and return its bars, newest first."""
    return _rebuild_and_read_bars(spark, data_dir, HOUR_S, symbol, root)


def ohlc_4h(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the 4-hour bar table for one symbol and return its bars, newest first."""
    return _rebuild_and_read_bars(spark, data_dir, 4 * HOUR_S, symbol, root)


def ohlc_1d(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the daily bar table for one symbol and return its bars, newest first."""
    return _rebuild_and_read_bars(spark, data_dir, DAY_S, symbol, root)


def ohlc_5m_all_symbols(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the 5-minute bar table for all symbols, including tick counts."""
    warehouse = open_warehouse_with_history(spark, data_dir, root)
    return bar_tables.rebuild_bar_table(warehouse, FINEST_WIDTH_S, symbol=None).read()


def ohlc_all_widths(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild all six bar tables for all symbols from a single scan of the ticks."""
    warehouse = open_warehouse_with_history(spark, data_dir, root)
    bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    return bar_tables.read_bar_tables(warehouse.market_bars)


def rollup_archive_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Roll up archived 5-minute bars, whose ticks were not retained, into the five wider tables."""
    warehouse = open_warehouse(spark, root)
    bar_tables.roll_up_archive(read_dataset(spark, data_dir, "archive_bars"), warehouse)
    return bar_tables.read_bar_tables(warehouse.rolled_up_bars)


def ohlc_offset_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly bars with two alignments: floored to the hour and rounded to the hour."""
    return bars.ohlc_by_offset(
        read_keyed_ticks(spark, data_dir), HOUR_S, [0, HOUR_S // 2]
    )


def ohlc_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly bars aligned with the daily bar boundaries."""
    return bars.calendar_bars(read_keyed_ticks(spark, data_dir))


def ohlc_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute bars from ``events`` (custom columns, naive timestamps, tie-break ID)."""
    events = read_dataset(spark, data_dir, "events")
    return bars.ohlc_from_columns(
        events, 900, symbol="event_type", price="value", time="ts", tie_break="event_id"
    )


def latest_bars(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest 15-minute bars for each symbol, sorted newest first for charting."""
    return bars.sort_newest_first(
        bars.get_latest_bars(bars.ohlc(read_keyed_ticks(spark, data_dir), 900), count)
    )


def filled_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly bars, forward-filling gaps with the previous close for up to one day."""
    return bars.fill_gaps(
        bars.ohlc(read_usable_ticks(spark, data_dir), HOUR_S), HOUR_S, DAY_S
    )


def refresh_bars_incremental(
    spark: SparkSession, data_dir: str, steps: int = 3, root: str | None = None
) -> DataFrame:
    """Write 5-minute bars, then upsert tick batches incrementally; matches a full rebuild."""
    warehouse = open_warehouse(spark, root)
    table = bar_tables.live_bar_table(warehouse, "bars_5m")
    journal = warehouse.delivery_journal("bars_5m")
    history = read_dataset(spark, data_dir, "ticks")
    tick_batches = read_dataset(spark, data_dir, "tick_batches")
    bar_tables.upsert_deliveries(
        table, journal, history, tick_batches, FINEST_WIDTH_S, steps
    )
    return table.read().select(*BAR_COLUMNS)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the hourly bars inserted or updated by the tick batches."""
    tick_batches = filter_keyed_ticks(read_dataset(spark, data_dir, "tick_batches"))
    return bars.revised_bars(read_keyed_ticks(spark, data_dir), tick_batches, HOUR_S)


def backfill_bar_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 3, 1),
    stop: date = date(2024, 3, 8),
    root: str | None = None,
) -> DataFrame:
    """Write 30-minute bars, then backfill a date range to include late-arriving ticks."""
    width_s = 1800
    ticks = read_keyed_ticks(spark, data_dir)
    warehouse = open_warehouse(spark, root)
    table = warehouse.table(
        "bars_30m", COUNTED_BARS_SCHEMA, partitioning=partition_by_day("timestamp")
    )
    if not table.version:
        table.replace(bars.ohlc(ticks, width_s).select(*COUNTED_BAR_COLUMNS))
    late_ticks = read_dataset(spark, data_dir, "tick_batches").select(*TICK_COLUMNS)
    bar_tables.backfill_days(table, ticks.unionByName(late_ticks), width_s, first, stop)
    return table.read()


def merge_archive_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge archived and tick-derived 5-minute bars, preferring tick-derived bars on conflict."""
    archive_path = dataset_path(data_dir, "archive_bars")
    table = open_warehouse(spark, root).table("merged_bars", history=archive_path)
    bar_tables.merge_fresh_bars(table, read_dataset(spark, data_dir, "ticks"))
    return table.read()
