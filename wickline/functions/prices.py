"""Price parsing, validation and NaN-aware aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, when

# Allows a sign, digits, fraction, exponent and surrounding spaces.
# Rejects commas, hex, "NaN" and type suffixes.
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to the nearest double, or return null if it is malformed."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_valid_price(price: Column) -> Column:
    """Check that a price is finite and positive. Never returns null.

    The ``coalesce`` also stops the negated predicate from being pushed down to Parquet, whose
    row group statistics exclude NaN.
    """
    return coalesce((price > 0) & (price < float("inf")), lit(False))


def min_price_or_nan(price: Column | str) -> Column:
    """Aggregate to the minimum price, propagating NaN as ``max`` does."""
    return when(isnan(F.max(price)), F.max(price)).otherwise(F.min(price))


def sum_counts_if(condition: Column, count_col: Column | str) -> Column:
    """Sum ``count_col`` over rows matching ``condition``, counting other rows as 0."""
    counts = col(count_col) if isinstance(count_col, str) else count_col
    return F.sum(when(condition, counts).otherwise(0))
