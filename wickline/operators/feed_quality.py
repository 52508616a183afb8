"""Data quality checks for the tick feed: duplicates, gaps, stale prices, spikes and late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    unix_micros,
    when,
)

from wickline.functions.clock import (
    HOUR_S,
    POLL_INTERVAL_S,
    bar_label,
    floor_time,
    seconds_between,
    utc_date,
)
from wickline.functions.prices import is_valid_price, sum_counts_if
from wickline.operators.joins import join_summary, broadcast_if_small, skew_join
from wickline.operators.ranks import exact_percentiles
from wickline.operators.sequences import find_value_runs
from wickline.operators.slices import balanced_slice_number
from wickline.operators.ticks import (
    distinct_ticks,
    filter_keyed_ticks,
    max_price_per_timestamp,
)
from wickline.schemas import BAR_KEY, TICK_COLUMNS
from wickline.scratch import materialize

# A price is a spike if it deviates from its bar's median by more than this fraction of the median.
SPIKE_TOLERANCE = 0.5


def count_daily_quality_issues(ticks: DataFrame) -> DataFrame:
    """Count null and invalid prices, duplicates and price conflicts per symbol and UTC day."""
    price = col("price")
    timestamp_counts = (
        ticks.groupBy("symbol", "created_at", "price")
        .agg(count("*").alias("copies"))
        .groupBy("symbol", "created_at")
        .agg(
            F.sum("copies").alias("ticks"),
            sum_counts_if(price.isNull(), "copies").alias("null_prices"),
            sum_counts_if(price.isNotNull() & ~is_valid_price(price), "copies").alias(
                "bad_prices"
            ),
            F.sum(col("copies") - 1).alias("repeats"),
            count(price).alias("prices"),
        )
    )
    return timestamp_counts.groupBy("symbol", utc_date("created_at").alias("day")).agg(
        *(
            F.sum(name).alias(name)
            for name in ("ticks", "null_prices", "bad_prices", "repeats")
        ),
        count_if(col("created_at").isNotNull() & (col("prices") > 1)).alias(
            "conflicts"
        ),
    )


def find_polling_gaps(
    df: DataFrame,
    key: str = "symbol",
    time: str = "created_at",
    interval_s: int = POLL_INTERVAL_S,
    jitter_s: int = 60,
) -> DataFrame:
    """Find gaps per key that exceed the poll interval plus jitter, and count the missed polls.

    A gap cannot fit inside a time bucket as wide as the threshold, so rows are pre-aggregated to
    the first and last second of each bucket. Even for a hot key, the window partition then holds
    at most one row per bucket: 480 a day by default.
    """
    threshold_s = interval_s + jitter_s
    previous_at = F.lag("last_at").over(Window.partitionBy(key).orderBy("cell"))
    return (
        df.groupBy(key, floor_time(time, threshold_s).alias("cell"))
        .agg(
            floor_time(F.min(time)).alias("first_at"),
            floor_time(F.max(time)).alias("last_at"),
        )
        .select(key, previous_at.alias("gap_start"), col("first_at").alias("gap_end"))
        .withColumn("gap_s", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_s") > threshold_s)
        .withColumn("missed_polls", floor((col("gap_s") - jitter_s) / interval_s))
    )


def find_stale_price_runs(ticks: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive timestamps with an unchanged price."""
    slice_number = balanced_slice_number(ticks, unix_micros("created_at"))
    prices = max_price_per_timestamp(ticks)
    return find_value_runs(
        prices, ["symbol"], ["created_at"], "price", slice_number, min_length
    ).select(
        "symbol",
        col("started_at").alias("run_start"),
        col("ended_at").alias("run_end"),
        "price",
        col("length").alias("times"),
    )


def _has_wide_range(price: Column, tolerance: float) -> Column:
    """Build an aggregate that checks whether a bar's price range is wide enough for a spike."""
    return (F.max(price) / F.min(price) > 1 + tolerance).alias("is_wide")


def detect_spikes(
    ticks: DataFrame,
    width_s: int = HOUR_S,
    tolerance: float = SPIKE_TOLERANCE,
    min_ticks: int = 3,
    screened: bool = False,
) -> DataFrame:
    """Return distinct valid ticks deviating from their bar's exact median by over ``tolerance``.

    The median lies between the low and the high, so only wide-range bars can contain a spike. A
    cheap aggregate filters out the other bars before any tick is shuffled. Set ``screened`` if the
    input has already been filtered.
    """
    bar_timestamp = bar_label("created_at", width_s)
    if not screened:
        labelled = ticks.withColumn("timestamp", bar_timestamp)
        bars = labelled.groupBy(*BAR_KEY).agg(_has_wide_range(col("price"), tolerance))
        ticks = join_summary(labelled, bars.filter("is_wide"), BAR_KEY, "left_semi")
    candidates = materialize(
        distinct_ticks(ticks).withColumn("timestamp", bar_timestamp)
    )
    medians = exact_percentiles(candidates, BAR_KEY, "price", {"median": 50})
    return (
        join_summary(candidates, medians.filter(col("count") >= min_ticks), BAR_KEY)
        .filter(~(col("price") / col("median")).between(1 - tolerance, 1 + tolerance))
        .select("symbol", "created_at", "price", "median")
    )


def find_spike_candidate_bars(ticks: DataFrame) -> DataFrame:
    """Materialize the hourly bars that could contain a spike, with their count of ``ticks``.

    Each hour's other bars are rolled up into one null-symbol row, so every keyed tick is counted.
    """
    valid_price = when(is_valid_price(col("price")), col("price"))
    return materialize(
        filter_keyed_ticks(ticks)
        .groupBy(bar_label("created_at", HOUR_S).alias("timestamp"), "symbol")
        .agg(count("*").alias("ticks"), _has_wide_range(valid_price, SPIKE_TOLERANCE))
        .groupBy("timestamp", when(col("is_wide"), col("symbol")).alias("symbol"))
        .agg(F.sum("ticks").alias("ticks"))
    )


def find_bad_ticks(
    ticks: DataFrame, candidate_bars: DataFrame | None = None
) -> DataFrame:
    """Return ticks with an invalid price or a spike, including duplicates, with a ``reason``.

    Pass ``candidate_bars`` to reuse the result of ``find_spike_candidate_bars`` for these ticks.
    One more scan materializes invalid prices and ticks in wide-range bars; only those are checked.
    """
    candidate_bars = (
        find_spike_candidate_bars(ticks) if candidate_bars is None else candidate_bars
    )
    wide_bars = candidate_bars.filter(col("symbol").isNotNull()).select(*BAR_KEY)
    wide_bars = broadcast_if_small(wide_bars.withColumn("is_wide", lit(True)))
    ticks = filter_keyed_ticks(ticks).select(*TICK_COLUMNS)
    has_valid_price = is_valid_price(col("price"))
    labelled = ticks.withColumn("timestamp", bar_label("created_at", HOUR_S))
    candidate_ticks = materialize(
        skew_join(labelled, wide_bars, BAR_KEY, "left")
        .filter(~has_valid_price | col("is_wide"))
        .select(*TICK_COLUMNS)
    )
    spikes = detect_spikes(candidate_ticks.filter(has_valid_price), screened=True)
    reason = when(~has_valid_price, "bad price").otherwise("spike")
    return (
        join_summary(candidate_ticks, spikes, TICK_COLUMNS, "left")
        .filter(~has_valid_price | col("median").isNotNull())
        .select(*TICK_COLUMNS, reason.alias("reason"))
    )


def hourly_arrival_lag_stats(
    deliveries: DataFrame,
    late_threshold_s: int = 600,
    percentiles: Sequence[int] = (50, 95),
) -> DataFrame:
    """Compute early and late tick counts and exact lag percentiles per arrival hour."""
    lags = deliveries.filter(col("created_at").isNotNull()).select(
        floor_time("received_at", HOUR_S).alias("hour"),
        "batch_id",
        seconds_between("created_at", "received_at").alias("lag"),
    )
    lag = col("lag")
    counts = lags.groupBy("hour").agg(
        count("*").alias("ticks"),
        count_distinct("batch_id").alias("batches"),
        count_if(lag < 0).alias("early"),
        count_if(lag > late_threshold_s).alias("late"),
        F.max(lag).alias("max_s"),
    )
    percentile_columns = {f"p{percentile}_s": percentile for percentile in percentiles}
    return counts.join(
        exact_percentiles(lags, ["hour"], "lag", percentile_columns), "hour"
    ).select("hour", "ticks", "batches", "early", "late", *percentile_columns, "max_s")
