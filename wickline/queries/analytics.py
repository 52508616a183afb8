"""Market analytics over the usable ticks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.clock import HOUR_S, utc_midnight
from wickline.operators import clusters, forecast, indicators, market, sizing
from wickline.operators.bars import ohlc
from wickline.operators.move_bars import move_bars
from wickline.queries.inputs import read_usable_ticks
from wickline.schemas import BASE_SYMBOL
from wickline.sources.datasets import read_dataset


def _hourly_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.closes(read_usable_ticks(spark, data_dir), HOUR_S)


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price with its 24-hour high, low and change."""
    return market.snapshot(read_usable_ticks(spark, data_dir))


def moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly closes with Bollinger Bands (20-bar mean, two standard deviations)."""
    return indicators.with_bollinger_bands(_hourly_closes(spark, data_dir))


def ema_and_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the RSI of hourly closes over the full history."""
    return indicators.with_ema_and_rsi(_hourly_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp from hourly closes."""
    return indicators.drawdowns(_hourly_closes(spark, data_dir))


def backtest_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breakout trades on hourly bars, buying at a 20-bar high and selling at a 10-bar low."""
    return indicators.breakout_trades(ohlc(read_usable_ticks(spark, data_dir), HOUR_S))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per symbol and day from five-minute closes."""
    daily_stats = indicators.daily_figures(read_usable_ticks(spark, data_dir))
    return daily_stats.select("symbol", "day", "returns", "volatility")


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily bar's time-weighted average price (TWAP), unbiased by uneven polling."""
    return indicators.time_weighted_means(read_usable_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quantiles per daily bar, giving a high and low robust to isolated outliers."""
    return sizing.price_quantiles(read_usable_ticks(spark, data_dir))


def price_move_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close on a one percent price move instead of at fixed intervals."""
    return move_bars(read_usable_ticks(spark, data_dir))


def prices_in_btc(
    spark: SparkSession, data_dir: str, base: str = BASE_SYMBOL
) -> DataFrame:
    """Convert ticks to units of the base symbol, using a base price at most ten minutes old."""
    return market.convert_to_base_units(read_usable_ticks(spark, data_dir), base)


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each bar day."""
    return market.top_movers(read_usable_ticks(spark, data_dir))


def beta_to_btc(
    spark: SparkSession, data_dir: str, base: str = BASE_SYMBOL
) -> DataFrame:
    """Compute each symbol's beta to the base symbol from four-hour returns."""
    return market.betas(read_usable_ticks(spark, data_dir), base)


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns for the symbols on the watchlist."""
    watchlist = read_dataset(spark, data_dir, "watchlist")
    return market.correlation_matrix(read_usable_ticks(spark, data_dir), watchlist)


def forecast_volatility(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 11)
) -> DataFrame:
    """Train on hourly returns before ``start`` and forecast the magnitude of each later return."""
    return forecast.forecast_moves(
        read_usable_ticks(spark, data_dir), utc_midnight(start)
    )


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by volatility and co-movement with the market."""
    return clusters.assign_clusters(
        clusters.compute_symbol_features(read_usable_ticks(spark, data_dir))
    )
