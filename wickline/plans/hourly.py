"""Hourly jobs: initialize the warehouse, load deliveries and update the daily figures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.operators.bars import merge_live_bars, ohlc
from wickline.operators.indicators import compute_daily_stats
from wickline.operators.ticks import filter_usable_ticks
from wickline.plans.bar_tables import refresh_bar_tables
from wickline.plans.monitor import get_table_stats, timed
from wickline.schemas import (
    BASE_SYMBOL,
    DAILY_STATS_SCHEMA,
    FINEST_WIDTH_S,
    TICK_COLUMNS,
)
from wickline.sources.journals import find_missing_rows
from wickline.sources.tables import Table, new_write_tag
from wickline.sources.warehouse import Warehouse, partition_by_date


def initialize(warehouse: Warehouse, symbol: str = BASE_SYMBOL) -> DataFrame:
    """Build the bar tables if any is missing, publish the run time, and return table statistics.

    An initialized warehouse is not rebuilt, so this can be scheduled as a health check for a new
    cluster and its storage. The ``created`` column flags the tables that were missing.
    """
    missing = [
        name
        for name, table in warehouse.monitored.items()
        if table is not warehouse.ticks and not table.version
    ]
    with timed(warehouse):
        if missing:
            refresh_bar_tables(warehouse, symbol)
    return get_table_stats(warehouse).withColumn(
        "created", col("table_name").isin(missing)
    )


def load_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Append delivered rows that have not been loaded yet, regardless of arrival time.

    Rows are written to a journal first, then to the tick table under the same tag. If a load is
    interrupted between the two writes, the next load completes it.
    """
    journal = warehouse.delivery_journal("loaded")

    def apply_journal_entry(tag: str) -> None:
        warehouse.ticks.append(journal.read_tagged(tag).select(*TICK_COLUMNS), tag)

    if previous_tag := journal.last_append():
        apply_journal_entry(previous_tag)
    journal.append(find_missing_rows(journal, deliveries), tag := new_write_tag("load"))
    apply_journal_entry(tag)


def update_daily_figures(warehouse: Warehouse) -> Table:
    """Update ``daily_figures`` incrementally, recomputing only the days whose ticks changed.

    Expired ticks are included via their archived bars, so late ticks also correct expired days.
    """
    ticks = warehouse.ticks
    figures = warehouse.table(
        "daily_figures", DAILY_STATS_SCHEMA, partitioning=partition_by_date("day")
    )
    last_version = figures.last_step("ticks")
    tag = f"ticks.{ticks.version}"
    if (days := ticks.replaced_since(last_version)) is not None:
        days.update(
            ticks.partitions_of(filter_usable_ticks(ticks.read_since(last_version)))
        )
    tick_bars = ohlc(filter_usable_ticks(ticks.read(days)), FINEST_WIDTH_S)
    bars = merge_live_bars(
        tick_bars.unionByName(warehouse.usable_archive.read(days)), ["ticks"]
    )
    if days is None:
        figures.replace(compute_daily_stats(bars), tag)
    else:
        figures.replace_partitions(compute_daily_stats(bars), days, tag)
    return figures


def load_then_calculate(deliveries: DataFrame, warehouse: Warehouse) -> Table:
    """Run ``load_deliveries``, then ``update_daily_figures``, and publish the run time."""
    with timed(warehouse):
        load_deliveries(deliveries, warehouse)
        return update_daily_figures(warehouse)
