"""Detect anomalous ticks by scoring them against a per-symbol price baseline.

A tick's baseline is the rolling median of the median prices of its own and neighbouring bars, which
is robust to both a spike and an entire bad bar. The typical deviation from that baseline differs a
thousandfold between pegged and volatile symbols, so it is estimated per symbol. Estimation needs
only a small summary of each bar; individual ticks are scored only in the few bars whose high or low
is an outlier. All input ticks must be valid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    sort_array,
    when,
)

from wickline.functions.clock import HOUR_S, bar_label
from wickline.operators.indicators import symbol_window
from wickline.operators.joins import join_summary
from wickline.schemas import BAR_KEY
from wickline.scratch import materialize

WIDTH_S = HOUR_S
NEIGHBOUR_BARS = 2
# The price at each of these quantiles represents a fifth of a bar's ticks.
QUANTILES = [0.1, 0.3, 0.5, 0.7, 0.9]
QUANTILE_ACCURACY = 200
# A symbol's scale is this quantile of its ticks' deviations from the baseline.
TYPICAL_FRACTION = 0.8
# Bin width in log space, so scales are accurate to about five percent.
HISTOGRAM_STEP = 0.05
# Lower bound on the scale, even for tightly pegged symbols.
MIN_SCALE = 0.0005
# Weight of the market-wide prior, as a pseudo-count of ticks.
MARKET_PRIOR_WEIGHT = 20


def _with_bar_label(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("timestamp", bar_label("created_at", WIDTH_S))


def _log_distance(price_col: str) -> Column:
    return F.abs(log(price_col) - log("expected"))


def compute_bar_levels(ticks: DataFrame) -> DataFrame:
    """Compute each bar's tick count, low, high, ``typical`` quantiles and ``expected`` baseline."""
    rolling_window = symbol_window().rowsBetween(-NEIGHBOUR_BARS, NEIGHBOUR_BARS)
    median_price = col("typical")[QUANTILES.index(0.5)]
    return (
        _with_bar_label(ticks)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("ticks"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            percentile_approx("price", QUANTILES, QUANTILE_ACCURACY).alias("typical"),
        )
        .withColumn(
            "middles", sort_array(collect_list(median_price).over(rolling_window))
        )
        .withColumn("expected", expr("middles[size(middles) div 2]"))
        .drop("middles")
    )


def estimate_scales(levels: DataFrame) -> DataFrame:
    """Estimate each symbol's typical deviation from its baseline, as ``scale``.

    The estimate comes from a histogram of log distances with at most a few hundred bins. For
    symbols with few ticks, it is shrunk toward the market median.
    """
    log_distance = log(greatest(_log_distance("price"), lit(MIN_SCALE)))
    bin_edge = ceil(log_distance / HISTOGRAM_STEP) * HISTOGRAM_STEP
    by_symbol = Window.partitionBy("symbol")
    cdf = F.sum("ticks").over(by_symbol.orderBy("cell")) / F.sum("ticks").over(
        by_symbol
    )
    log_scale = F.min(when(col("share") >= TYPICAL_FRACTION, col("cell")))
    stats = materialize(
        levels.withColumn("price", explode("typical"))
        .groupBy("symbol", bin_edge.alias("cell"))
        .agg(F.sum("ticks").alias("ticks"))
        .withColumn("share", cdf)
        .groupBy("symbol")
        .agg((F.sum("ticks") / len(QUANTILES)).alias("ticks"), log_scale.alias("own"))
    )
    prior = stats.select(percentile_approx("own", 0.5)).scalar()
    weight = col("ticks") / (col("ticks") + MARKET_PRIOR_WEIGHT)
    return stats.select(
        "symbol", exp(weight * col("own") + (1 - weight) * prior).alias("scale")
    )


def score_ticks(
    ticks: DataFrame, levels: DataFrame, scales: DataFrame, min_score: float
) -> DataFrame:
    """Return distinct ticks whose ``score`` (log distance / scale) is at least ``min_score``."""
    max_score = greatest(_log_distance("low"), _log_distance("high")) / col("scale")
    outlier_bars = levels.join(scales, "symbol").filter(max_score >= min_score)
    return (
        join_summary(
            _with_bar_label(ticks),
            outlier_bars.select(*BAR_KEY, "expected", "scale"),
            BAR_KEY,
        )
        .withColumn("score", _log_distance("price") / col("scale"))
        .filter(col("score") >= min_score)
        .groupBy("symbol", "created_at", "price", "expected", "scale", "score")
        .agg(count("*").alias("copies"))
    )


def detect_anomalous_ticks(ticks: DataFrame, min_score: float = 10.0) -> DataFrame:
    """Fit baselines and scales on ``ticks`` and return the ticks scoring at least ``min_score``."""
    levels = materialize(compute_bar_levels(ticks))
    return score_ticks(ticks, levels, estimate_scales(levels), min_score)
