"""Cross-symbol views: snapshots, rankings, cross rates and correlations. Ticks must be valid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from wickline.functions.clock import DAY_S, HOUR_S, add_seconds
from wickline.operators.bars import ohlc
from wickline.operators.indicators import log_returns
from wickline.operators.sequences import join_as_of
from wickline.operators.ticks import filter_by_symbol


def snapshot(ticks: DataFrame) -> DataFrame:
    """Return each symbol's last price, with its range and change over the feed's last 24 hours."""
    cutoff = ticks.select(add_seconds(F.max("created_at"), -DAY_S)).scalar()
    is_recent = col("is_recent")
    sort_key = struct("created_at", "price")
    price = col("price")
    return (
        ticks.withColumn("is_recent", col("created_at") > cutoff)
        .groupBy("symbol")
        .agg(
            F.max(sort_key)["created_at"].alias("last_at"),
            F.max(sort_key)["price"].alias("last_price"),
            F.max(when(is_recent, price)).alias("high_24h"),
            F.min(when(is_recent, price)).alias("low_24h"),
            F.max(when(~is_recent, sort_key))["price"].alias("earlier_price"),
        )
        .withColumn("ratio", col("last_price") / col("earlier_price"))
    )


def top_movers(ticks: DataFrame, width_s: int = DAY_S, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers of each bar, ranked by close-to-open ratio.

    Spark applies the limit within each task before shuffling rows for the final ranking.
    """
    ratio = col("ratio")
    rank_window = Window.partitionBy("timestamp", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    return (
        ohlc(ticks, width_s)
        .withColumn("ratio", col("close") / col("open"))
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("timestamp", "side", "position", "symbol", "open", "close", "ratio")
    )


def convert_to_base_units(
    ticks: DataFrame, base_symbol: str, max_age_s: int = 600
) -> DataFrame:
    """Divide the price of each distinct non-base tick by the base price as of its timestamp."""
    base_quotes = filter_by_symbol(ticks, base_symbol).withColumnRenamed(
        "price", "base_price"
    )
    other_ticks = ticks.filter(col("symbol") != base_symbol).select(
        "symbol", "created_at", "price"
    )
    return join_as_of(
        other_ticks, base_quotes, "created_at", "base_price", max_age_s, source=ticks
    ).select(
        *other_ticks.columns,
        col("quoted_at").alias("base_at"),
        (col("price") / col("base_price")).alias("price_in_base"),
    )


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def _correlation(x_col: str, y_col: str) -> Column:
    """Build a Pearson correlation aggregate that yields null, not an error, for constant input."""
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    pearson = try_divide(covar_pop(x_col, y_col), stddev_product)
    return when(_varies(x_col) & _varies(y_col), pearson).alias("correlation")


def betas(
    ticks: DataFrame, base_symbol: str, width_s: int = 4 * HOUR_S, min_pairs: int = 10
) -> DataFrame:
    """Compute the beta and correlation of each symbol's returns against the base symbol's."""
    base_returns = log_returns(filter_by_symbol(ticks, base_symbol), width_s).select(
        "timestamp", col("log_return").alias("base_return")
    )
    returns = log_returns(ticks.filter(col("symbol") != base_symbol), width_s)
    beta = try_divide(covar_pop("log_return", "base_return"), var_pop("base_return"))
    return (
        returns.join(base_returns, "timestamp")
        .groupBy("symbol")
        .agg(
            count("*").alias("pairs"),
            when(_varies("base_return"), beta).alias("beta"),
            _correlation("log_return", "base_return"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def correlation_matrix(
    ticks: DataFrame, watchlist: DataFrame, min_days: int = 3
) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols in ``watchlist``.

    The self-join runs after ticks are filtered to the watchlist and aggregated to daily returns,
    so its size depends on the number of symbols and days, not on tick volume.
    """
    returns = log_returns(
        ticks.join(watchlist.select("symbol"), "symbol", "left_semi"), DAY_S
    )
    returns_a = returns.toDF("symbol_a", "timestamp", "return_a")
    returns_b = returns.toDF("symbol_b", "timestamp", "return_b")
    return (
        returns_a.join(returns_b, "timestamp")
        .filter(col("symbol_a") < col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(count("*").alias("days"), _correlation("return_a", "return_b"))
        .filter(col("days") >= min_days)
    )
