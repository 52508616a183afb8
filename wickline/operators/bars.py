"""Aggregate ticks into open/high/low/close (OHLC) bars, and roll bars up to coarser intervals.

Every aggregate has fixed-size state and is partially aggregated before the shuffle, so even a bar
with a billion ticks shuffles only one row per task.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    unix_micros,
    when,
)

from wickline.functions.clock import (
    BAR_OFFSET_S,
    DAY_S,
    add_seconds,
    bar_label,
    timestamp_to_ntz,
    seconds_between,
    utc_date,
    ntz_to_timestamp,
)
from wickline.functions.prices import min_price_or_nan
from wickline.operators.joins import prefilter_by_keys
from wickline.operators.ticks import filter_by_symbol
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    LIVE_BAR_COLUMNS,
    PRICE_COLUMNS,
    TICK_COLUMNS,
)


def tick_ohlc_aggs(sort_key: Column, price: Column) -> list[Column]:
    """Return OHLC aggregates for ticks ordered by ``sort_key``, a struct ending in ``price``."""
    return [
        F.min(sort_key)["price"].alias("open"),
        F.max(price).alias("high"),
        min_price_or_nan(price).alias("low"),
        F.max(sort_key)["price"].alias("close"),
    ]


def bar_ohlc_aggs() -> list[Column]:
    """Return OHLC aggregates for bars whose ``timestamp`` is unique within each group."""
    # The null-timestamp bar is alone in its group, but ``min_by`` would skip a null sort key.
    sort_key = coalesce(unix_micros("timestamp"), lit(0))
    return [
        min_by("open", sort_key).alias("open"),
        F.max("high").alias("high"),
        min_price_or_nan("low").alias("low"),
        max_by("close", sort_key).alias("close"),
    ]


def ohlc(
    ticks: DataFrame,
    width_s: int,
    offset_s: int = BAR_OFFSET_S,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Build a bar per symbol and non-empty interval, with ``ticks``, ``opened_at``, ``closed_at``.

    Ticks are ordered by time, then ``tie_break``, then price (nulls first, NaN last), so the result
    never depends on row order. Open and close preserve null prices; high and low ignore nulls and
    are NaN if any price is NaN. Ticks with null timestamps form one bar with a null label.
    """
    label = bar_label("created_at", width_s, offset_s).alias("timestamp")
    return ticks.groupBy(label, "symbol").agg(
        *tick_ohlc_aggs(struct("created_at", *tie_break, "price"), col("price")),
        F.count("*").alias("ticks"),
        F.min("created_at").alias("opened_at"),
        F.max("created_at").alias("closed_at"),
    )


def live_bars(ticks: DataFrame, width_s: int) -> DataFrame:
    """Build partial bars that ``merge_live_bars`` can combine."""
    return ohlc(ticks, width_s).select(*LIVE_BAR_COLUMNS)


def merge_live_bars(parts: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Merge partial bars into one bar per key, summing the ``sums`` columns.

    Duplicate partial bars do not affect prices.
    """
    return parts.groupBy(*BAR_KEY).agg(
        F.min(struct("opened_at", "open"))["open"].alias("open"),
        F.max("high").alias("high"),
        min_price_or_nan("low").alias("low"),
        F.max(struct("closed_at", "close"))["close"].alias("close"),
        F.min("opened_at").alias("opened_at"),
        F.max("closed_at").alias("closed_at"),
        *(F.sum(name).alias(name) for name in sums),
    )


def roll_up_bars(
    bars: DataFrame,
    width_s: int,
    sums: Sequence[str] = (),
    offset_s: Column | int = 0,
    per: Sequence[str] = (),
) -> DataFrame:
    """Roll bars up to ``width_s``, a multiple of their width, summing the ``sums`` columns.

    The input labels already include their offset, so by default it is not applied again.
    """
    label = bar_label("timestamp", width_s, offset_s).alias("label")
    return (
        bars.groupBy(*per, label, "symbol")
        .agg(*bar_ohlc_aggs(), *(F.sum(name).alias(name) for name in sums))
        .withColumnRenamed("label", "timestamp")
    )


def ohlc_by_offset(
    ticks: DataFrame, width_s: int, offsets_s: Sequence[int]
) -> DataFrame:
    """Build bars for several offsets in one scan by rolling up shared, finer-grained bars."""
    if not all(0 <= offset_s < width_s for offset_s in offsets_s):
        raise ValueError(f"Offsets must lie in [0, {width_s}), not {list(offsets_s)}.")
    base_bars = ohlc(ticks, gcd(width_s, *offsets_s), offset_s=0)
    bars_by_offset = base_bars.withColumn("offset_s", explode(lit(list(offsets_s))))
    return roll_up_bars(
        bars_by_offset, width_s, ["ticks"], col("offset_s"), per=["offset_s"]
    )


def calendar_bars(
    ticks: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Build bars per week, month, quarter or year from daily bars, so their boundaries align."""
    day = utc_date("timestamp")
    period_starts = [
        struct(lit(period).alias("period"), trunc(day, period).alias("period_start"))
        for period in periods
    ]
    return (
        ohlc(ticks, DAY_S)
        .select("*", inline(array(*period_starts)))
        .groupBy("period", "period_start", "symbol")
        .agg(*bar_ohlc_aggs(), F.count("*").alias("days"))
    )


def ohlc_from_columns(
    df: DataFrame, width_s: int, *, symbol: str, price: str, time: str, tie_break: str
) -> DataFrame:
    """Build bars using custom column names. A ``timestamp_ntz`` time column yields NTZ labels."""
    is_ntz = dict(df.dtypes)[time] == "timestamp_ntz"
    ticks = df.select(
        col(symbol).alias("symbol"),
        col(price).cast("double").alias("price"),
        (ntz_to_timestamp(col(time)) if is_ntz else col(time)).alias("created_at"),
        col(tie_break).alias("tie_break"),
    )
    bars = ohlc(filter_by_symbol(ticks, None), width_s, tie_break=["tie_break"]).select(
        *BAR_COLUMNS
    )
    if is_ntz:
        return bars.withColumn("timestamp", timestamp_to_ntz(col("timestamp")))
    return bars


def sort_newest_first(bars: DataFrame) -> DataFrame:
    """Sort bars into output order: by symbol, then by descending timestamp."""
    return bars.orderBy("symbol", desc("timestamp"))


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` bars per symbol with their ``position`` (1 is the latest)."""
    position = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("timestamp"))
    )
    ranked = bars.select(
        "symbol", position.alias("position"), "timestamp", *PRICE_COLUMNS
    )
    return ranked.filter(col("position") <= count)


def fill_gaps(bars: DataFrame, width_s: int, max_fill_s: int) -> DataFrame:
    """Forward-fill gaps with flat bars at the previous close, for up to ``max_fill_s`` seconds."""
    next_ts = lead("timestamp").over(Window.partitionBy("symbol").orderBy("timestamp"))
    num_missing = coalesce(
        floor(seconds_between("timestamp", next_ts) / width_s) - 1, lit(0)
    )
    filled = col("step") > 0
    return (
        bars.withColumn("fills", least(num_missing, lit(max_fill_s // width_s)))
        .withColumn("step", explode(sequence(lit(0), "fills")))
        .select(
            "symbol",
            add_seconds("timestamp", col("step") * width_s).alias("timestamp"),
            *(
                when(filled, col("close")).otherwise(col(p)).alias(p)
                for p in PRICE_COLUMNS
            ),
            filled.alias("filled"),
        )
    )


def revised_bars(history: DataFrame, new_ticks: DataFrame, width_s: int) -> DataFrame:
    """Return the bars inserted or updated by ``new_ticks``, with their new and old prices."""
    label = bar_label("created_at", width_s)
    old_ticks = prefilter_by_keys(history, new_ticks, ["symbol", label])
    combined_ticks = old_ticks.select(
        *TICK_COLUMNS, lit(True).alias("is_old")
    ).unionByName(new_ticks.select(*TICK_COLUMNS, lit(False).alias("is_old")))
    is_old = col("is_old")
    sort_key = struct("created_at", "price")
    price = col("price")
    old_prices = struct(*tick_ohlc_aggs(when(is_old, sort_key), when(is_old, price)))
    return (
        combined_ticks.groupBy(label.alias("timestamp"), "symbol")
        .agg(
            struct(*tick_ohlc_aggs(sort_key, price)).alias("new"),
            when(bool_or(is_old), old_prices).alias("old"),
        )
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            *BAR_KEY,
            when(col("old").isNull(), "insert").otherwise("update").alias("change"),
            "new.*",
            *(col("old")[name].alias(f"old_{name}") for name in PRICE_COLUMNS),
        )
    )
