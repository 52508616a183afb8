"""Incremental aggregates of a live feed that merge in any order, even with late-arriving ticks.

Each has two steps: one function aggregates a batch of ticks, the other merges partial aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    struct,
    timestamp_micros,
    unix_micros,
)

from wickline.functions.clock import add_seconds, floor_time, utc_date

LATEST_PRICES_SCHEMA = (
    "symbol string, created_at timestamp, price double, received_at timestamp"
)
PRICE_RANGES_SCHEMA = "symbol string, window_start timestamp, high double, low double"
DAILY_SESSIONS_SCHEMA = (
    "symbol string, day date, started_at timestamp, ended_at timestamp, ticks bigint"
)


def latest_prices(deliveries: DataFrame) -> DataFrame:
    """Return each symbol's latest tick and its first arrival time, breaking ties by highest price.

    The output is also valid input, so this function merges its own partial results.
    """
    sort_key = struct(
        "created_at", "price", (-unix_micros("received_at")).alias("earliness")
    )
    latest = F.max(sort_key)
    return deliveries.groupBy("symbol").agg(
        latest["created_at"].alias("created_at"),
        latest["price"].alias("price"),
        timestamp_micros(-latest["earliness"]).alias("received_at"),
    )


def price_ranges(ticks: DataFrame, window_s: int, slide_s: int) -> DataFrame:
    """Compute the high and low per symbol and sliding window.

    Ticks are pre-aggregated per slide interval, so few rows are exploded into overlapping windows.
    """
    if window_s % slide_s:
        raise ValueError(
            f"A slide of {slide_s} s does not divide windows of {window_s} s."
        )
    starts = array(
        *(add_seconds("slide", -offset_s) for offset_s in range(0, window_s, slide_s))
    )
    slide_ranges = ticks.groupBy(
        "symbol", floor_time("created_at", slide_s).alias("slide")
    ).agg(F.max("price").alias("high"), F.min("price").alias("low"))
    return merge_price_ranges(slide_ranges.withColumn("window_start", explode(starts)))


def merge_price_ranges(ranges: DataFrame) -> DataFrame:
    """Merge partial price ranges into one row per symbol and window."""
    return ranges.groupBy("symbol", "window_start").agg(
        F.max("high").alias("high"), F.min("low").alias("low")
    )


def build_partial_sessions(ticks: DataFrame, gap_s: int) -> DataFrame:
    """Aggregate ticks per symbol, day and ``gap_s`` bucket; a bucket cannot span two sessions."""
    day = utc_date("created_at").alias("day")
    bucket = floor_time("created_at", gap_s).alias("cell")
    return (
        ticks.groupBy("symbol", day, bucket)
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("ticks"),
        )
        .drop("cell")
    )


def merge_daily_sessions(partial_sessions: DataFrame, gap_s: int) -> DataFrame:
    """Merge partial sessions per symbol and day that overlap or are at most ``gap_s`` apart.

    Even a high-volume symbol has at most one partial and one merged session per ``gap_s`` interval.
    """
    return _merge_adjacent_sessions(partial_sessions, ["symbol", "day"], gap_s)


def merge_sessions_across_days(daily_sessions: DataFrame, gap_s: int) -> DataFrame:
    """Merge sessions across day boundaries, shuffling only those within ``gap_s`` of midnight."""
    padded_start = add_seconds("started_at", -gap_s)
    padded_end = add_seconds("ended_at", gap_s)
    is_within_day = utc_date(padded_start) == utc_date(padded_end)
    merged = _merge_adjacent_sessions(
        daily_sessions.filter(~is_within_day), ["symbol"], gap_s
    )
    return merged.unionByName(daily_sessions.filter(is_within_day).drop("day"))


def _merge_adjacent_sessions(
    sessions: DataFrame, keys: list[str], gap_s: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "breaks", col("started_at") > add_seconds(max_previous_end, gap_s)
        )
        .withColumn("session", count_if("breaks").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("ticks").alias("ticks"),
        )
        .drop("session")
    )
