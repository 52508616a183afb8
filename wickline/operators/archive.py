"""Validate, merge and upsert into archived bars whose source ticks are no longer available."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
)

from wickline.functions.clock import utc_date
from wickline.functions.prices import is_valid_price, min_price_or_nan
from wickline.operators.joins import join_summary
from wickline.schemas import BAR_KEY, PRICE_COLUMNS


def _drop_null_keys(bars: DataFrame) -> DataFrame:
    return bars.filter(col("symbol").isNotNull() & col("timestamp").isNotNull())


def merge_duplicate_bars(archive: DataFrame) -> DataFrame:
    """Merge bars with the same symbol and timestamp into one bar covering their full range.

    As with ticks that share a timestamp, the merged bar takes the lowest open (nulls first) and the
    highest close.
    """
    all_have_open = count("open") == count("*")
    return (
        _drop_null_keys(archive)
        .groupBy(*BAR_KEY)
        .agg(
            when(all_have_open, F.min("open")).alias("open"),
            F.max("high").alias("high"),
            min_price_or_nan("low").alias("low"),
            F.max("close").alias("close"),
        )
    )


def upsert_bars(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, returning one bar per key with its ``source``.

    An update replaces the entire bar. Among duplicates on one side, the bar whose prices sort last
    is kept. Existing bars retain any ``source`` they have, so the result can be upserted into again.
    """
    existing_source = col("source") if "source" in existing.columns else lit("archive")

    def build_candidates(bars: DataFrame, priority: int, source: Column) -> DataFrame:
        bar = struct(
            lit(priority).alias("priority"), *PRICE_COLUMNS, source.alias("source")
        )
        return _drop_null_keys(bars).select(*BAR_KEY, bar.alias("bar"))

    return (
        build_candidates(existing, 0, existing_source)
        .unionByName(build_candidates(updates, 1, lit("ticks")))
        .groupBy(*BAR_KEY)
        .agg(F.max("bar").alias("bar"))
        .select(*BAR_KEY, "bar.*")
        .drop("priority")
    )


def with_rule_violations(bars: DataFrame, width_s: int) -> DataFrame:
    """Add ``rules``, the names of the validation rules each bar violates (empty if valid)."""
    duplicates = (
        _drop_null_keys(bars)
        .groupBy(*BAR_KEY)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    prices_valid = reduce(and_, (is_valid_price(col(name)) for name in PRICE_COLUMNS))
    low, high = col("low"), col("high")
    in_range = col("open").between(low, high) & col("close").between(low, high)
    violations = {
        "no key": col("symbol").isNull() | col("timestamp").isNull(),
        "off grid": unix_micros("timestamp") % (width_s * 1_000_000) != 0,
        "bad price": ~prices_valid,
        "out of range": prices_valid & ~in_range,
        "repeated key": col("copies").isNotNull(),
    }
    rules = array_compact(
        array(*(when(failed, rule) for rule, failed in violations.items()))
    )
    return (
        join_summary(bars, duplicates, BAR_KEY, "left")
        .withColumn("rules", rules)
        .drop("copies")
    )


def summarize_price_mismatches(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize what ``upsert_bars`` would overwrite, per symbol and UTC day.

    ``bars`` counts the bars present on both sides, and ``changed`` those that differ in any price.
    ``largest_shift`` is the maximum relative difference between two valid closes.
    """
    prices = struct(*PRICE_COLUMNS)
    old_bars = (
        _drop_null_keys(existing).groupBy(*BAR_KEY).agg(F.max(prices).alias("old"))
    )
    old_close = col("old.close")
    new_close = col("new.close")
    closes_valid = is_valid_price(old_close) & is_valid_price(new_close)
    return (
        old_bars.join(updates.select(*BAR_KEY, prices.alias("new")), list(BAR_KEY))
        .groupBy("symbol", utc_date("timestamp").alias("day"))
        .agg(
            count("*").alias("bars"),
            count_if(col("old") != col("new")).alias("changed"),
            F.max(when(closes_valid, F.abs(new_close / old_close - 1))).alias(
                "largest_shift"
            ),
        )
    )
