"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from wickline.scratch import materialize

# Maximum uncompressed size of a DataFrame that gets a broadcast hint.
BROADCAST_BYTES = 64 * 2**20
# Hash table overhead per row (excluding its fields) and per field (excluding string data).
ROW_BYTES, CELL_BYTES = 24, 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the session allows broadcasts and ``rows`` is small enough to broadcast.

    Size is measured from the data, since file sizes are misleading for highly compressible strings.
    Supports scalar columns and numeric arrays.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    string_bytes = [
        octet_length(name) for name, dtype in rows.dtypes if dtype == "string"
    ]
    array_bytes = [
        F.size(name) * CELL_BYTES
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    fixed_bytes = count("*") * (ROW_BYTES + CELL_BYTES * len(rows.columns))
    sizes = rows.select(fixed_bytes, *map(F.sum, string_bytes + array_bytes)).first()
    return sum(size or 0 for size in sizes) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it, otherwise a sort-merge join hint."""
    return rows.hint("broadcast" if is_broadcastable(rows) else "merge")


def skew_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    AQE does not split them when a downstream aggregate can reuse the join's partitioning. Adding a
    redundant join key and then dropping it prevents that reuse. Key types must match on both sides.
    """
    left, right = (
        side.withColumn("key_hash", xxhash64(*join_keys)) for side in (rows, other)
    )
    return left.join(right, ["key_hash", *join_keys], how).drop("key_hash")


def join_summary(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group summary back to its detail rows.

    The size of an aggregate's output is unknown, so the summary is materialized and measured. If it
    is small enough to broadcast, ``rows`` is not shuffled.
    """
    return skew_join(rows, broadcast_if_small(materialize(summary)), join_keys, how)


def prefilter_by_keys(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[Column | str],
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Drop history rows that cannot match ``changes`` on ``keys``, before they are shuffled.

    This is only an optimization: matching rows, including those with null keys, are always kept,
    and false positives are possible. If the key hashes of ``changes`` are too large to broadcast,
    ``history`` is returned unfiltered. Pass ``can_broadcast`` to skip the size check if it is
    already known whether one hash per change fits in a broadcast.
    """
    key_hash = xxhash64(*keys)
    change_hashes = changes.select(key_hash.alias("fingerprint"))
    if can_broadcast is None:
        can_broadcast = is_broadcastable(change_hashes)
    if not can_broadcast:
        return history
    return history.join(
        broadcast(change_hashes), key_hash == col("fingerprint"), "left_semi"
    )


def split_by_fingerprint(
    rows: DataFrame, fingerprint: Column, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by whether their fingerprint is in ``lookup``.

    ``lookup`` must have a single column and be broadcastable, as ``rows`` is never shuffled.
    """
    lookup = broadcast(lookup.toDF("fingerprint"))
    is_match = fingerprint == col("fingerprint")
    return rows.join(lookup, is_match, "left_semi"), rows.join(
        lookup, is_match, "left_anti"
    )
