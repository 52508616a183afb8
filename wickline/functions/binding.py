"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, binding ``expr`` to a lambda variable so it is evaluated once."""
    return transform(array(expr), func)[0]


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column via a generator to block predicate pushdown on that column."""
    return df.withColumn(col_name, explode(array(expr)))
