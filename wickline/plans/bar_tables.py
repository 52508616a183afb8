"""Bar table maintenance: full rebuilds, upserts and date-range backfills."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from wickline.functions.clock import (
    BAR_OFFSET_S,
    DAY_S,
    add_seconds,
    bar_label,
    utc_midnight,
)
from wickline.operators.archive import merge_duplicate_bars, upsert_bars
from wickline.operators.bars import live_bars, merge_live_bars, ohlc, roll_up_bars
from wickline.operators.joins import is_broadcastable, split_by_fingerprint, union_all
from wickline.operators.ticks import filter_keyed_ticks, filter_by_symbol
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_TABLES,
    COARSE_WIDTHS_S,
    COUNTED_BAR_COLUMNS,
    FINEST_WIDTH_S,
    LIVE_BAR_COLUMNS,
    LIVE_BARS_SCHEMA,
)
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources.journals import find_missing_rows
from wickline.sources.keyed_tables import KeyedTable
from wickline.sources.landing import split_by_arrival_time
from wickline.sources.tables import Table
from wickline.sources.warehouse import (
    Warehouse,
    partition_bars_by_bar_day,
    partition_by_day,
)


def bars_with_archive(
    warehouse: Warehouse,
    width_s: int,
    symbol: str | None,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Build bars with tick counts from stored ticks and the archive, for all or given bar days."""
    ticks = filter_by_symbol(warehouse.ticks.read(days), symbol)
    if not warehouse.archive.has_files:
        return ohlc(ticks, width_s)
    archived = filter_by_symbol(warehouse.archive.read(days), symbol)
    finest = merge_live_bars(
        archived.unionByName(ohlc(ticks, FINEST_WIDTH_S)), ["ticks"]
    )
    return (
        finest
        if width_s == FINEST_WIDTH_S
        else roll_up_bars(finest, width_s, ["ticks"])
    )


def rebuild_bar_table(warehouse: Warehouse, width_s: int, symbol: str | None) -> Table:
    """Rebuild one bar table from the full tick history and the archived bars of expired ticks.

    If ``symbol`` is ``None``, rebuild the all-symbol table, which has a ``ticks`` count per bar.
    """
    table = warehouse.bars_of(symbol)[width_s]
    bars = bars_with_archive(warehouse, width_s, symbol)
    table.replace(
        bars.select(*(COUNTED_BAR_COLUMNS if symbol is None else BAR_COLUMNS))
    )
    return table


def rebuild_bar_tables(warehouse: Warehouse, symbol: str | None) -> None:
    """Rebuild all six bar tables with one tick scan, rolling finer bars up into coarser ones."""
    finest = rebuild_bar_table(warehouse, FINEST_WIDTH_S, symbol).read()
    if symbol is None:
        _roll_up_cascading(warehouse.market_bars, finest, "ticks")
    else:
        _roll_up_concurrently(warehouse.bars, finest, COARSE_WIDTHS_S)


def repair_market_bars(
    warehouse: Warehouse,
    days: Collection[str],
    tag: str | None = None,
    removed: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> None:
    """Rebuild the given bar days in the six all-symbol tables, dropping bars that have no ticks.

    For days that were up to date before the ``removed`` ticks were deleted, only the affected bars
    are recomputed and the rest are carried over unchanged. Finding those days requires a tick scan
    unless ``counted`` supplies the pre-deletion counts: ``ticks`` per bar label ``timestamp``.
    """
    repairable = set()
    if removed is not None:
        repairable = _find_incrementally_repairable_days(
            warehouse, days, tag, removed, counted
        )
    stale_days, finer = set(days) - repairable, None
    for width_s, table in warehouse.market_bars.items():
        if finer is None:
            bars = bars_with_archive(warehouse, width_s, None, stale_days)
        else:
            bars = roll_up_bars(finer.read(stale_days), width_s, ["ticks"])
        unchanged = None
        if repairable:
            rebuilt, unchanged = _rebuild_affected_bars(
                warehouse, width_s, finer, repairable, removed
            )
            bars = union_all([bars, rebuilt])
        table.replace_partitions(bars, days, tag, unchanged)
        finer = table


def _find_incrementally_repairable_days(
    warehouse: Warehouse,
    days: Collection[str],
    tag: str | None,
    removed: DataFrame,
    counted: DataFrame | None,
) -> set[str]:
    """Return the days where each unrepaired table's tick count equals stored plus removed ticks.

    The result is empty if too many ticks were removed to select their bars without a shuffle.
    """
    if not is_broadcastable(removed.select(xxhash64("symbol"))):
        return set()
    days = set(days) - warehouse.archive.writes_per_partition().keys()
    if counted is None:
        ticks = filter_keyed_ticks(union_all([warehouse.ticks.read(days), removed]))
        label = bar_label("created_at", DAY_S).alias("timestamp")
        counted = ticks.select(label, lit(1).alias("ticks"))
    pending = (
        table
        for table in warehouse.market_bars.values()
        if not (tag and table.has(tag))
    )
    sources = [counted, *(table.read(days) for table in pending)]
    reconciled = (
        union_all(
            df.withColumn("source", lit(index)) for index, df in enumerate(sources)
        )
        .groupBy("source", partition_bars_by_bar_day().value.alias("day"))
        .agg(F.sum("ticks").alias("ticks"))
        .groupBy("day", "ticks")
        .count()
        .filter(col("count") == len(sources))
    )
    return days & {
        day for (day,) in reconciled.select(col("day").cast("string")).collect()
    }


def _rebuild_affected_bars(
    warehouse: Warehouse,
    width_s: int,
    finer: Table | None,
    days: set[str],
    removed: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild affected bars from ``finer`` bars or from ticks; return ``(rebuilt, unchanged)``."""

    def hash_bar_key(time_col: str, offset_s: int) -> Column:
        return xxhash64("symbol", bar_label(time_col, width_s, offset_s))

    tick_key = hash_bar_key("created_at", BAR_OFFSET_S)
    bar_key = hash_bar_key("timestamp", 0)
    affected = removed.select(tick_key)
    _, unchanged = split_by_fingerprint(
        warehouse.market_bars[width_s].read(days), bar_key, affected
    )
    if finer is None:
        ticks, _ = split_by_fingerprint(
            filter_keyed_ticks(warehouse.ticks.read(days)), tick_key, affected
        )
        return ohlc(ticks, width_s), unchanged
    bars, _ = split_by_fingerprint(finer.read(days), bar_key, affected)
    return roll_up_bars(bars, width_s, ["ticks"]), unchanged


def refresh_bar_tables(warehouse: Warehouse, symbol: str) -> None:
    """Incrementally refresh one symbol's six bar tables, with the same result as a full rebuild.

    The symbol's live five-minute bars are stored alongside the tables, tagged with the last
    processed version of the tick table. New ticks are merged into them. Days whose ticks were
    replaced since that version, for example by a correction or an expiry, are rebuilt.
    """
    live = warehouse.table(
        f"live_bars/{sha256(symbol.encode()).hexdigest()[:16]}", LIVE_BARS_SCHEMA
    )
    ticks = warehouse.ticks
    last_version = live.last_step("ticks")
    replaced = ticks.replaced_since(last_version)
    bars = bars_with_archive(warehouse, FINEST_WIDTH_S, symbol, replaced).select(
        *LIVE_BAR_COLUMNS
    )
    if replaced is not None:
        unchanged = live.read().filter(~warehouse.archive.partitioning.is_in(replaced))
        added = live_bars(
            filter_by_symbol(ticks.read_since(last_version), symbol), FINEST_WIDTH_S
        )
        bars = merge_live_bars(union_all([bars, unchanged, added]))
    live.replace(bars, f"ticks.{ticks.version}")
    _roll_up_concurrently(warehouse.bars, live.read(), BAR_TABLES)


def roll_up_archive(archive: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the five roll-ups of five-minute bars; ``bars`` counts the source labels in each."""
    finest = merge_duplicate_bars(archive).withColumn("bars", lit(1))
    _roll_up_cascading(warehouse.rolled_up_bars, finest, "bars")


def _roll_up_cascading(
    tables: Mapping[int, Table], finest: DataFrame, count_col: str
) -> None:
    """Roll up multi-symbol bars in one scan of ``finest``; the first roll-up feeds the rest."""
    first_width_s, *other_widths_s = COARSE_WIDTHS_S
    tables[first_width_s].replace(roll_up_bars(finest, first_width_s, [count_col]))
    _roll_up_concurrently(
        tables, tables[first_width_s].read(), other_widths_s, [count_col]
    )


def _roll_up_concurrently(
    tables: Mapping[int, Table],
    bars: DataFrame,
    widths_s: Iterable[int],
    sum_cols: Sequence[str] = (),
) -> None:
    """Write the roll-up for each width concurrently, which is fastest for small tables."""

    def write_roll_up(width_s: int) -> None:
        tables[width_s].replace(roll_up_bars(bars, width_s, sum_cols))

    run_concurrently(
        bars.sparkSession, *(partial(write_roll_up, width_s) for width_s in widths_s)
    )


def read_bar_tables(tables: Mapping[int, Table]) -> DataFrame:
    """Union the stored bar tables, adding a ``width_s`` column to identify each row's width."""
    return union_all(
        table.read().select(lit(width_s).alias("width_s"), "*")
        for width_s, table in tables.items()
    )


def live_bar_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return an all-symbol table for ``live_bars`` upserts that accepts arbitrarily late ticks."""
    return warehouse.keyed_table(
        name, LIVE_BARS_SCHEMA, BAR_KEY, merge_live_bars, partition_by_day("timestamp")
    )


def upsert_deliveries(
    bars: KeyedTable,
    journal: Table,
    history: DataFrame,
    deliveries: DataFrame,
    width_s: int,
    steps: int = 1,
) -> None:
    """Upsert deliveries into the bar table, with the same result as a full rebuild.

    Only the first run reads ``history``, to seed the table. Deliveries missing from ``journal``,
    regardless of arrival time, are then upserted in at least ``steps`` batches. Each batch is
    journaled after it is applied, so an interrupted run resumes from the first incomplete batch.
    Applying a tick is idempotent.
    """
    if not bars.parts.version:
        bars.upsert(live_bars(filter_keyed_ticks(history), width_s))
    if journal.version:
        deliveries = materialize(find_missing_rows(journal, deliveries))
    for batch in split_by_arrival_time(deliveries, "received_at", steps):
        bars.upsert(live_bars(filter_keyed_ticks(batch), width_s))
        journal.append(batch)


def backfill_days(
    bars: Table, ticks: DataFrame, width_s: int, start_day: date, end_day: date
) -> None:
    """Rebuild only the bars labelled from ``start_day`` (inclusive) to ``end_day`` (exclusive).

    ``bars`` must be partitioned by the day of the label.
    """
    days = [
        str(start_day + timedelta(days=offset))
        for offset in range((end_day - start_day).days)
    ]
    start = utc_midnight(start_day)
    end = utc_midnight(end_day)
    margin_s = width_s + BAR_OFFSET_S
    # The timestamp range allows Parquet predicate pushdown; the label filter sets the exact bounds.
    in_range = col("created_at").between(
        add_seconds(start, -margin_s), add_seconds(end, margin_s)
    )
    rebuilt = ohlc(filter_keyed_ticks(ticks).filter(in_range), width_s)
    label = col("timestamp")
    bars.replace_partitions(rebuilt.filter((label >= start) & (label < end)), days)


def merge_fresh_bars(bars: Table, ticks: DataFrame) -> None:
    """Upsert five-minute bars built from ``ticks`` into the table, keeping one bar per key."""
    bars.replace(
        upsert_bars(bars.read(), ohlc(filter_keyed_ticks(ticks), FINEST_WIDTH_S))
    )
