"""Maintenance jobs for the tick history and the bar archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    xxhash64,
)

from wickline.functions.clock import bar_label
from wickline.operators.archive import summarize_price_mismatches
from wickline.operators.bars import ohlc
from wickline.operators.joins import is_broadcastable, prefilter_by_keys, union_all
from wickline.operators.ticks import deduplicate_with_counts
from wickline.plans import bar_tables, upkeep
from wickline.queries.inputs import (
    read_keyed_ticks,
    open_warehouse,
    open_warehouse_with_history,
)
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_TABLES,
    COUNTED_BAR_COLUMNS,
    FINEST_WIDTH_S,
)
from wickline.sources.datasets import read_dataset


def dedupe_ticks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate ticks by symbol and timestamp; store them with row and distinct price counts."""
    table = open_warehouse(spark, root).table("unique_ticks")
    table.replace(deduplicate_with_counts(read_keyed_ticks(spark, data_dir)))
    return table.read()


def clean_ticks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split ticks into clean and quarantine tables, and return counts by symbol and outcome."""
    warehouse = open_warehouse(spark, root)
    classified_ticks = upkeep.quarantine_invalid_ticks(
        read_dataset(spark, data_dir, "ticks"),
        warehouse.table("clean_ticks"),
        warehouse.table("tick_quarantine"),
    )
    return (
        classified_ticks.groupBy("clean_symbol", "outcome")
        .agg(count("*").alias("ticks"), count_distinct("symbol").alias("spellings"))
        .withColumnRenamed("clean_symbol", "symbol")
    )


def partition_ticks_by_day(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rewrite the tick history partitioned by bar day, and return per-partition statistics."""
    ticks = open_warehouse_with_history(spark, data_dir, root).ticks
    ticks.replace(ticks.read())
    return (
        ticks.read_partitioned()
        .groupBy("day")
        .agg(
            count("*").alias("ticks"),
            count_distinct("symbol").alias("symbols"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .withColumn("day", col("day").cast("date"))
    )


def expire_old_ticks(
    spark: SparkSession,
    data_dir: str,
    before: date = date(2024, 3, 4),
    root: str | None = None,
) -> DataFrame:
    """Replace old ticks with 5-minute bars, and count retained and expired ticks per symbol."""
    warehouse = open_warehouse_with_history(spark, data_dir, root)
    upkeep.expire_ticks(warehouse, before)
    retained_ticks = warehouse.ticks.read().select("symbol")
    archived_bars = warehouse.archive.read().select("symbol", "ticks")
    return (
        union_all([retained_ticks, archived_bars])
        .groupBy("symbol")
        .agg(
            count_if(col("ticks").isNull()).alias("kept"),
            coalesce(F.sum("ticks"), lit(0)).alias("expired"),
            count("ticks").alias("archived_bars"),
        )
    )


def retract_false_ticks(
    spark: SparkSession,
    data_dir: str,
    correction: str = "first",
    root: str | None = None,
) -> DataFrame:
    """Quarantine erroneous ticks, repair bars of all widths, and return the affected bars."""
    warehouse = open_warehouse_with_history(spark, data_dir, root)
    if not warehouse.ticks.version:
        warehouse.ticks.compact()
    if not all(table.version for table in warehouse.market_bars.values()):
        bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    retracted = upkeep.retract_false_ticks(warehouse, correction)
    can_broadcast = is_broadcastable(retracted.select(xxhash64("symbol", "created_at")))

    def read_candidate_bars(width_s: int) -> DataFrame:
        keys = retracted.withColumn("timestamp", bar_label("created_at", width_s))
        bars = bar_tables.read_bar_tables({width_s: warehouse.market_bars[width_s]})
        return prefilter_by_keys(bars, keys, BAR_KEY, can_broadcast)

    bar_timestamp = bar_label("created_at", col("width_s")).alias("timestamp")
    return (
        retracted.withColumn("width_s", explode(lit(list(BAR_TABLES))))
        .groupBy("width_s", bar_timestamp, "symbol")
        .agg(count("*").alias("removed"))
        .join(
            union_all(map(read_candidate_bars, BAR_TABLES)),
            ["width_s", *BAR_KEY],
            "left",
        )
        .select("width_s", *COUNTED_BAR_COLUMNS, "removed")
        .fillna({"ticks": 0})
    )


def validate_archive_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine archived bars that fail validation, and return one row per rule violation."""
    warehouse = open_warehouse(spark, root)
    quarantine = warehouse.table("bar_quarantine")
    archive = read_dataset(spark, data_dir, "archive_bars")
    upkeep.quarantine_invalid_bars(
        archive, FINEST_WIDTH_S, warehouse.table("clean_bars"), quarantine
    )
    return quarantine.read().select(*BAR_COLUMNS, explode("rules").alias("rule"))


def audit_archive_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archived bars with bars recomputed from ticks, as a pre-merge check."""
    recomputed_bars = ohlc(read_keyed_ticks(spark, data_dir), FINEST_WIDTH_S)
    return summarize_price_mismatches(
        read_dataset(spark, data_dir, "archive_bars"), recomputed_bars
    )
