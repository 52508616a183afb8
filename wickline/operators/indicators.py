"""Technical indicators on each symbol's closes. Inputs must be valid ticks or bars built from them.

Ticks are aggregated to closes before any window function runs. Even a high-volume symbol then has
at most one row per bar interval: 8,784 hourly closes in a leap year.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    log,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from wickline.functions.clock import (
    BAR_OFFSET_S,
    DAY_S,
    add_seconds,
    bar_label,
    floor_time,
    seconds_between,
    utc_date,
)
from wickline.operators.bars import bar_ohlc_aggs, ohlc
from wickline.operators.smoothing import exponential_means
from wickline.operators.ticks import max_price_per_timestamp
from wickline.schemas import FINEST_WIDTH_S


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by bar timestamp, oldest first."""
    return Window.partitionBy("symbol").orderBy("timestamp")


def closes(ticks: DataFrame, width_s: int) -> DataFrame:
    """Return the closing price per symbol and bar."""
    return ohlc(ticks, width_s).select("symbol", "timestamp", "close")


def log_returns(ticks: DataFrame, width_s: int) -> DataFrame:
    """Compute the ``log_return`` between closes of adjacent bars, omitting returns across gaps."""
    window = symbol_window()
    return (
        closes(ticks, width_s)
        .select(
            "symbol",
            "timestamp",
            log(col("close") / lag("close").over(window)).alias("log_return"),
            seconds_between(lag("timestamp").over(window), "timestamp").alias("step_s"),
        )
        .filter(col("step_s") == width_s)
        .drop("step_s")
    )


def with_bollinger_bands(
    bar_closes: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Add the moving average and Bollinger Bands; null until ``period`` closes are available."""
    rolling_window = symbol_window().rowsBetween(1 - period, Window.currentRow)
    has_full_window = row_number().over(symbol_window()) >= period
    mean = col(f"mean_{period}")
    band_offset = col("reach")
    rolling_stats = {
        f"mean_{period}": when(has_full_window, avg("close").over(rolling_window)),
        "reach": num_stddevs * stddev_pop("close").over(rolling_window),
    }
    bands = {"upper": mean + band_offset, "lower": mean - band_offset}
    return bar_closes.withColumns(rolling_stats).withColumns(bands).drop("reach")


def with_ema_and_rsi(
    bar_closes: DataFrame,
    fast_period: int = 12,
    slow_period: int = 26,
    rsi_period: int = 14,
) -> DataFrame:
    """Add fast and slow exponential moving averages of the close, and relative strength index."""
    change = col("close") - lag("close").over(symbol_window())
    inputs = bar_closes.withColumn("change", change).select(
        *bar_closes.columns,
        col("close").alias(f"ema_{fast_period}"),
        col("close").alias(f"ema_{slow_period}"),
        when(col("change") <= 0, 0.0).otherwise(col("change")).alias("gain"),
        when(col("change") >= 0, 0.0).otherwise(-col("change")).alias("loss"),
    )
    alphas = {
        f"ema_{fast_period}": 2 / (fast_period + 1),
        f"ema_{slow_period}": 2 / (slow_period + 1),
        "gain": 1 / rsi_period,
        "loss": 1 / rsi_period,
    }
    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    smoothed = exponential_means(inputs, "symbol", "timestamp", alphas)
    return smoothed.withColumn(f"rsi_{rsi_period}", rsi).drop("gain", "loss")


def drawdowns(bar_closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown: its ratio and its peak, trough and recovery times."""
    expanding_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Negate the timestamp so that ties for the peak resolve to the earliest close.
    peak = F.max(struct("close", (-unix_seconds("timestamp")).alias("age"))).over(
        expanding_window
    )
    drawdown = struct(
        (col("close") / col("peak.close")).alias("ratio"), "timestamp", "peak"
    )
    trough = col("worst")
    has_drawdown = trough["ratio"] < 1
    is_recovered = (col("timestamp") > trough["timestamp"]) & (
        col("close") >= trough["peak"]["close"]
    )
    return (
        bar_closes.withColumn("peak", peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.min(trough["ratio"]).alias("ratio"),
            F.min(when(has_drawdown, timestamp_seconds(-trough["peak"]["age"]))).alias(
                "peak_at"
            ),
            F.min(when(has_drawdown, trough["timestamp"])).alias("trough_at"),
            F.min(when(has_drawdown & is_recovered, col("timestamp"))).alias(
                "recovered_at"
            ),
        )
    )


def breakout_trades(
    bars: DataFrame, entry_bars: int = 20, exit_bars: int = 10
) -> DataFrame:
    """Backtest a long-only channel breakout strategy and return its trades.

    A close above the previous ``entry_bars`` closes is an entry signal, and one below the previous
    ``exit_bars`` closes is an exit signal. The latest signal determines the position, so no loop is
    needed. Signals are filled at the next bar's open, or dropped if there is no next bar. Open
    trades have null exit columns.
    """
    if not 0 < exit_bars <= entry_bars:
        raise ValueError(
            "The exit must look back at least one bar, and no further than the entry."
        )
    window, close = symbol_window(), col("close")
    is_new_high = close > F.max(close).over(window.rowsBetween(-entry_bars, -1))
    is_new_low = close < F.min(close).over(window.rowsBetween(-exit_bars, -1))
    signal = when(is_new_high & (row_number().over(window) > entry_bars), True).when(
        is_new_low, False
    )
    fill = lead(struct("timestamp", "open")).over(window)
    return (
        bars.select("symbol", "timestamp", signal.alias("holds"), fill.alias("fill"))
        .filter("holds is not null and fill is not null")
        .withColumn("held", lag("holds", default=False).over(window))
        .filter("holds != held")
        .withColumn("sale", lead("fill").over(window))
        .filter("holds")
        .selectExpr(
            "symbol",
            "fill.timestamp as bought_at",
            "fill.open as buy_price",
            "sale.timestamp as sold_at",
            "sale.open as sell_price",
            "sale.open / fill.open as ratio",
        )
    )


def daily_figures(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks to the finest bar width and apply ``compute_daily_stats``."""
    return compute_daily_stats(ohlc(ticks, FINEST_WIDTH_S))


def compute_daily_stats(finest_bars: DataFrame) -> DataFrame:
    """Compute daily OHLC, tick count and realized volatility per symbol and bar date.

    Volatility is the square root of the sum of squared log returns between the day's five-minute
    closes. It is not annualized.
    """
    day_window = Window.partitionBy("symbol", "day").orderBy("timestamp")
    log_return = col("log_return")
    return (
        finest_bars.withColumn("day", utc_date("timestamp"))
        .withColumn("log_return", log(col("close") / lag("close").over(day_window)))
        .groupBy("symbol", "day")
        .agg(
            *bar_ohlc_aggs(),
            F.sum("ticks").alias("ticks"),
            count(log_return).alias("returns"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )


def time_weighted_means(ticks: DataFrame, width_s: int = DAY_S) -> DataFrame:
    """Compute the time-weighted average price (TWAP) of each bar.

    Each price is weighted by the time until the next tick or the end of the bar. Ticks are first
    downsampled to one per second, so the bar width bounds the size of each window partition.
    """
    next_tick_at = lead("created_at").over(
        Window.partitionBy("symbol", "timestamp").orderBy("created_at")
    )
    valid_until = coalesce(
        next_tick_at, add_seconds("timestamp", width_s - BAR_OFFSET_S)
    )
    return (
        max_price_per_timestamp(
            ticks.withColumn("created_at", floor_time("created_at"))
        )
        .withColumn("timestamp", bar_label("created_at", width_s))
        .withColumn("held_s", seconds_between("created_at", valid_until))
        .groupBy("symbol", "timestamp")
        .agg(
            F.sum("held_s").alias("seconds"),
            (F.sum(col("price") * col("held_s")) / F.sum("held_s")).alias("mean_price"),
        )
    )
