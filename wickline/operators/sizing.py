"""Exact bar counts per symbol, and sketch-based symbol counts, bar counts and quantiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from wickline.functions.clock import DAY_S, bar_label, utc_date
from wickline.schemas import BAR_TABLES, FINEST_WIDTH_S

# 2^14 registers: about 0.8% standard error in at most 16 KB.
SKETCH_BITS = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
SKETCH_GROUPS = 1000
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _sketch(*columns: Column | str) -> Column:
    # Hashing first also counts the empty string, which the sketch itself would skip.
    return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)


def _explode_by_width(values: dict[int, Column], name: str) -> Column:
    """Generate one row per bar width, with ``width_s`` and that width's value as ``name``."""
    structs = (
        struct(lit(w).alias("width_s"), value.alias(name))
        for w, value in values.items()
    )
    return inline(array(*structs))


def bar_counts(ticks: DataFrame) -> DataFrame:
    """Count ticks, bars and missing bars per symbol and width, with the first and last bar label.

    All widths nest within a daily bar, so each is counted from that day's five-minute labels, an
    array of at most a few hundred elements.
    """

    def count_bars_in_day(width_s: int) -> Column:
        resampled_labels = transform(
            "labels", lambda label: bar_label(label, width_s, 0)
        )
        return size(array_distinct(resampled_labels))

    daily_stats = (
        ticks.groupBy("symbol", bar_label("created_at", FINEST_WIDTH_S).alias("label"))
        .agg(count("*").alias("ticks"))
        .groupBy("symbol", bar_label("label", DAY_S, 0))
        .agg(F.sum("ticks").alias("ticks"), collect_list("label").alias("labels"))
    )
    symbol_stats = daily_stats.groupBy("symbol").agg(
        F.sum("ticks").alias("ticks"),
        F.min(array_min("labels")).alias("first"),
        F.max(array_max("labels")).alias("last"),
        *(
            F.sum(count_bars_in_day(width_s)).alias(name)
            for width_s, name in BAR_TABLES.items()
        ),
    )
    width = col("width_s")
    expected_bars = expr(
        "(unix_seconds(last_bar) - unix_seconds(first_bar)) div width_s + 1"
    )
    return (
        symbol_stats.select(
            "*",
            _explode_by_width({w: col(name) for w, name in BAR_TABLES.items()}, "bars"),
        )
        .select(
            "symbol",
            "width_s",
            "ticks",
            "bars",
            bar_label("first", width, 0).alias("first_bar"),
            bar_label("last", width, 0).alias("last_bar"),
        )
        .withColumn("missing", expected_bars - col("bars"))
    )


def estimated_bar_counts(ticks: DataFrame) -> DataFrame:
    """Estimate the bar count for each width in one pass that shuffles six sketches per task."""
    labels = {
        name: bar_label("created_at", width_s) for width_s, name in BAR_TABLES.items()
    }
    sketches = (
        ticks.withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(*(_sketch("symbol", label).alias(name) for name, label in labels.items()))
        .agg(*(hll_union_agg(name).alias(name) for name in labels))
    )
    estimates = {
        width_s: hll_sketch_estimate(name) for width_s, name in BAR_TABLES.items()
    }
    return sketches.select(_explode_by_width(estimates, "bars"))


def daily_symbol_sketches(ticks: DataFrame) -> DataFrame:
    """Return the tick count and a mergeable HyperLogLog ``sketch`` of symbols for each UTC day."""
    return ticks.groupBy(utc_date("created_at").alias("day")).agg(
        count("*").alias("ticks"), _sketch("symbol").alias("sketch")
    )


def active_symbols(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct symbols per day and over a trailing window of ``days`` calendar days."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.max(when(is_current_day, col("ticks"))).alias("ticks"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "symbols_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("in_span"),
        )
        .filter(col("ticks").isNotNull())
        # Estimates of the same set can differ, so clamp the window count to at least the daily one.
        .withColumn(f"symbols_{days}d", greatest("in_span", "symbols_1d"))
        .drop("in_span")
    )


def price_quantiles(ticks: DataFrame, width_s: int = DAY_S) -> DataFrame:
    """Estimate each bar's p05, p50 and p95 prices using a mergeable sketch of bounded size."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx("price", list(quantiles.values()), QUANTILE_ACCURACY)
    return ticks.groupBy(
        "symbol", bar_label("created_at", width_s).alias("timestamp")
    ).agg(
        count("*").alias("ticks"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
