"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    when,
    width_bucket,
)

from wickline.operators.joins import skew_join
from wickline.scratch import materialize

# Maximum number of values per group to sort in a single task.
SORT_LIMIT = 500_000
HISTOGRAM_CELLS = 4096


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return each group's ``count`` and named percentiles, at rank ``ceil(percent * count / 100)``.

    Each target rank is tracked as a value range known to contain it. While a range has more than
    ``sort_limit`` rows, a histogram narrows it to one of thousands of buckets; only then are its
    distinct values sorted. Keys must be non-null and values must be finite. ``df`` is scanned once
    per pass, twice in total if no group exceeds the limit.
    """
    target_rank = expr("(percent * size + 99) div 100")
    ranges = (
        df.groupBy(*keys)
        .agg(*_range_aggs(value_col))
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumns({"count": col("size"), "position": greatest(target_rank, lit(1))})
    )
    # The histogram uses doubles, so it cannot separate large integers that cast to the same double.
    can_narrow = col("least").cast("double") < col("greatest").cast("double")
    needs_histogram = (col("size") > sort_limit) & can_narrow
    histogram_bucket = width_bucket(
        value_col, "least", "greatest", lit(HISTOGRAM_CELLS)
    )
    bucket = when(needs_histogram, histogram_bucket).otherwise(col(value_col))
    is_last_pass = False
    while not is_last_pass:
        ranges = materialize(ranges)
        is_last_pass = ranges.filter(needs_histogram).isEmpty()
        ranges = _narrow_ranges(df, ranges, keys, value_col, bucket)
    percentile_aggs = (
        F.max(when(col("percent") == percent, col("least"))).alias(name)
        for name, percent in percentiles.items()
    )
    return ranges.groupBy(*keys, "count").agg(*percentile_aggs)


def _range_aggs(value_col: str) -> list[Column]:
    return [
        count("*").alias("size"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    ]


def _narrow_ranges(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
) -> DataFrame:
    """Narrow each range to the bucket that contains its target rank."""
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys, "percent").orderBy("cell")
    )
    return (
        skew_join(df.select(*keys, value_col), ranges, keys)
        .filter(col(value_col).between(col("least"), col("greatest")))
        .groupBy(*keys, "count", "percent", "position", bucket.alias("cell"))
        .agg(*_range_aggs(value_col))
        .withColumn("position", col("position") - (cumulative_count - col("size")))
        .filter(col("position").between(1, col("size")))
        .drop("cell")
    )
