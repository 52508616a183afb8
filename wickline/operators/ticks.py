"""Operators for filtering, validating and deduplicating ticks."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    translate,
    trim,
    when,
)

from wickline.functions.clock import timestamp_literal
from wickline.functions.prices import is_valid_price
from wickline.operators.joins import prefilter_by_keys
from wickline.schemas import TICK_COLUMNS

KEPT = "kept"


def filter_by_symbol(ticks: DataFrame, symbol: str | None) -> DataFrame:
    """Filter ticks to one symbol, or to all non-null symbols if ``symbol`` is ``None``."""
    return ticks.filter(
        col("symbol").isNotNull() if symbol is None else col("symbol") == symbol
    )


def filter_keyed_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null symbol and timestamp, regardless of price."""
    return ticks.filter(col("symbol").isNotNull() & col("created_at").isNotNull())


def filter_usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol, a timestamp in 1970 or later, and a finite positive price."""
    since_1970 = col("created_at") >= timestamp_literal(0)
    return filter_keyed_ticks(ticks).filter(since_1970 & is_valid_price(col("price")))


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Return the distinct combinations of symbol, price and timestamp."""
    return ticks.select(*TICK_COLUMNS).distinct()


def max_price_per_timestamp(ticks: DataFrame) -> DataFrame:
    """Keep the highest price per symbol and timestamp, matching the tie-break for a bar's close."""
    return ticks.groupBy("symbol", "created_at").agg(F.max("price").alias("price"))


def deduplicate_with_counts(ticks: DataFrame) -> DataFrame:
    """Deduplicate like ``max_price_per_timestamp``, counting ``copies`` and distinct ``prices``."""
    return ticks.groupBy("symbol", "created_at").agg(
        F.max("price").alias("price"),
        count("*").alias("copies"),
        count_distinct("price").alias("prices"),
    )


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``clean_symbol`` and an ``outcome``: ``kept``, or the first rejection reason.

    Only ASCII letters are uppercased, so a Unicode homoglyph never normalizes to a real symbol.
    """
    normalized_symbol = translate(trim("symbol"), ascii_lowercase, ascii_uppercase)
    outcome = (
        when(col("clean_symbol").isNull(), "no symbol")
        .when(col("created_at").isNull(), "no time")
        .when(~is_valid_price(col("price")), "bad price")
        .otherwise(KEPT)
    )
    normalized = ticks.withColumn(
        "clean_symbol", when(trim("symbol") != "", normalized_symbol)
    )
    return normalized.withColumn("outcome", outcome)


def find_new_ticks(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Return distinct delivered ticks missing from ``history``, each with its first ``batch_id``.

    Using a union and aggregation instead of a join gives null-safe and NaN-safe equality, and
    lets partial aggregation collapse heavily duplicated ticks before the shuffle.
    """
    existing = prefilter_by_keys(history, deliveries, ["symbol", "created_at"])
    combined = deliveries.select(
        *TICK_COLUMNS, "batch_id", lit(False).alias("held")
    ).unionByName(
        existing.select(*TICK_COLUMNS, lit(True).alias("held")),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy(*TICK_COLUMNS)
        .agg(F.min("batch_id").alias("batch_id"), bool_or("held").alias("held"))
        .filter(~col("held"))
        .drop("held")
    )
