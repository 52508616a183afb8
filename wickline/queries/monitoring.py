"""Monitoring queries for table sizes and metric points."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import metrics, sizing
from wickline.plans import monitor
from wickline.plans.bar_tables import rebuild_bar_tables
from wickline.queries.inputs import (
    read_keyed_ticks,
    open_warehouse,
    open_warehouse_with_history,
)
from wickline.schemas import BASE_SYMBOL
from wickline.sources.datasets import read_dataset


def row_count_monitor(
    spark: SparkSession,
    data_dir: str,
    symbol: str = BASE_SYMBOL,
    root: str | None = None,
) -> DataFrame:
    """Publish the row counts of the tick table and the six bar tables as one metric point."""
    warehouse = open_warehouse_with_history(spark, data_dir, root)
    rebuild_bar_tables(warehouse, symbol)
    return monitor.publish_row_counts(warehouse)


def bar_counts_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks, bars and missing bars per symbol and bar width."""
    return sizing.bar_counts(read_keyed_ticks(spark, data_dir))


def approx_bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row counts of the six bar tables for all symbols without building them."""
    return sizing.estimated_bar_counts(read_keyed_ticks(spark, data_dir))


def approx_active_symbols(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily cardinality sketches and estimate distinct symbol counts per day and week."""
    table = open_warehouse(spark, root).table("symbol_sketches")
    table.replace(sizing.daily_symbol_sketches(read_keyed_ticks(spark, data_dir)))
    return sizing.active_symbols(table.read())


def append_metric_points(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append points of any measurement to the metric table and return one row per field value."""
    warehouse = open_warehouse(spark, root)
    monitor.append_points(read_dataset(spark, data_dir, "metric_points"), warehouse)
    tag_set = metrics.tag_set().alias("tag_set")
    return metrics.readings(warehouse.points.read(), "measurement", tag_set, "time")


def metric_rollup_hourly(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write an hourly rollup of each metric series for dashboards and retention."""
    table = open_warehouse(spark, root).table("metrics_hourly")
    table.replace(metrics.hourly_rollup(read_dataset(spark, data_dir, "metric_points")))
    return table.read()


def row_count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monitored tables whose row count dropped and tick tables that stopped growing."""
    return metrics.detect_row_count_alerts(
        read_dataset(spark, data_dir, "metric_points")
    )


def lost_rows_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cycle's attempted inserts with table growth to find lost or duplicate rows."""
    return metrics.find_row_count_mismatches(
        read_dataset(spark, data_dir, "metric_points")
    )


def missed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps during which a host's 2-minute cycle did not complete."""
    return metrics.find_cycle_gaps(read_dataset(spark, data_dir, "metric_points"))


def run_times_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cluster run times per host and day to help detect slowdowns."""
    return metrics.daily_run_times(read_dataset(spark, data_dir, "metric_points"))


def export_metric_lines(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Export new metric points as line protocol for a time-series database and return the lines.

    Export state is tracked in the warehouse. ``folder`` defaults to its ``exports`` directory.
    """
    warehouse = open_warehouse(spark, root)
    points = read_dataset(spark, data_dir, "metric_points")
    return monitor.export_points(
        points, warehouse, folder or f"{warehouse.root}/exports"
    )
