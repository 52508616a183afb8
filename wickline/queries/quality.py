"""Data quality reports for the tick feed and quote API responses."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import anomalies, feed_quality, identity, poll_quality, quotes
from wickline.queries.inputs import (
    read_keyed_ticks,
    read_landed_polls,
    read_usable_ticks,
    open_warehouse,
)
from wickline.sources.datasets import read_dataset


def tick_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid prices, duplicates and conflicts that distort bars, per symbol and day."""
    return feed_quality.count_daily_quality_issues(
        read_dataset(spark, data_dir, "ticks")
    )


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over three minutes in each symbol's ticks and count the missed polls."""
    return feed_quality.find_polling_gaps(read_keyed_ticks(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale price runs where a symbol has the same price five or more times in a row."""
    return feed_quality.find_stale_price_runs(read_usable_ticks(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticks that deviate over 50% from their hourly bar's median and skew its high or low."""
    return feed_quality.detect_spikes(read_usable_ticks(spark, data_dir))


def learn_tick_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's typical price deviation and score the ticks that far exceed it."""
    return anomalies.detect_anomalous_ticks(read_usable_ticks(spark, data_dir))


def arrival_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival lag statistics for tick batches to help tune streaming watermarks."""
    return feed_quality.hourly_arrival_lag_stats(
        read_dataset(spark, data_dir, "tick_batches")
    )


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls by outcome and valid quotes dropped by all-or-nothing ingestion, per hour."""
    return poll_quality.hourly_outcomes(read_landed_polls(spark, data_dir))


def missing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested and returned quotes for each asset ID."""
    return poll_quality.request_coverage(read_landed_polls(spark, data_dir))


def quote_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quote record fields, JSON types and first-seen times to detect schema drift."""
    return poll_quality.field_profile(read_dataset(spark, data_dir, "quote_polls"))


def symbol_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the symbol history of each asset ID with validity intervals (SCD Type 2)."""
    table = open_warehouse(spark, root).table("symbol_history")
    table.replace(identity.build_symbol_history(read_landed_polls(spark, data_dir)))
    return table.read()


def symbol_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of assets whose tick histories are mixed due to shared symbols."""
    return identity.asset_families(quotes.sightings(read_landed_polls(spark, data_dir)))
