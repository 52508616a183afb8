"""Range-partition records into shards of nearly equal size using sampled splitters.

As in sample sort, keys are sampled with probability proportional to record size, and their
quantiles become the range boundaries. Exact range sizes are then computed, and each oversized range
is resampled and split. A shard consists of consecutive ranges. Only samples and range totals are
collected to the driver; they scale with the number of shards and tasks, not of records.
"""

from collections import defaultdict
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    xxhash64,
)

from wickline.llm.frames import uniform_hash, lookup_by_index, materialize_step

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8
# Maximum number of rows that one task ranks.
RANGE_ROWS = 1_000_000
_PARTS = 16
_SAMPLES_PER_PART = 8
# A position is the sort key "<hex key> <hex id>". "!" sorts between the space and the digits.
_AFTER_KEY = "!"


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless zero-based index in its shard by key order.

    ``key`` is compared as a string. It defaults to a hash of ``text``, which randomises the corpus
    order and keeps identical texts adjacent. ``size`` must be positive and defaults to
    ``record_size()``. A shard's size deviates from the mean by at most ``tolerance`` times the
    mean, or by its largest record. Records with the same key are colocated unless that would
    violate this bound, in which case they are split by ``doc_id``.

    Null keys and ids sort first. Duplicate rows get separate slots in the same shard. Shards can be
    empty if the input is small or empty. Existing ``shard`` and ``slot`` columns are overwritten,
    and all others are preserved.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    key = lpad(F.hex(xxhash64("text")), 16, "0") if key is None else key.cast("string")
    size = record_size() if size is None else size.cast("long")
    id_hex = lpad(F.hex(col("doc_id").cast("long")), 16, "0")
    position = concat_ws(
        " ", *(coalesce(part, lit("")) for part in (F.hex(key), id_hex))
    )

    sizes_df = materialize_step(
        records.select(position.alias("position"), size.alias("size"))
    )
    splitters, num_parts = [], _PARTS * shards
    ranges = _collect_range_stats(sizes_df, splitters)
    while oversized := _find_oversized_ranges(ranges, shards, tolerance):
        splitters = sorted(
            {*splitters, *_sample_splitters(sizes_df, splitters, oversized, num_parts)}
        )
        ranges = _collect_range_stats(sizes_df, splitters)
        num_parts = _PARTS

    shard_by_range, slot_offsets = _assign_ranges(ranges, shards)
    range_col = f"range_{uuid4().hex}"
    rank = row_number().over(Window.partitionBy(range_col).orderBy(position)) - 1
    return (
        records.withColumn(range_col, _range_index(position, splitters))
        .withColumns(
            {"shard": _lookup_by_range(range_col, shard_by_range), "slot": rank}
        )
        .withColumn("shard", col("shard").cast("int"))
        .withColumn("slot", col("slot") + _lookup_by_range(range_col, slot_offsets))
        .drop(range_col)
    )


def write_shards(assigned: DataFrame, shards: int, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot. ``path`` must not already exist."""
    partitioned = assigned.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)


def _range_index(position: Column, splitters: Sequence[str]) -> Column:
    """Return the range index of ``position``: the number of splitters at or below it."""

    @arrow_udf("long")
    def search(positions: pa.Array) -> pa.Array:
        sort_keys = positions.to_numpy(zero_copy_only=False)
        return pa.array(
            np.searchsorted(np.array(splitters, object), sort_keys, "right")
        )

    return search(position)


def _lookup_by_range(range_col: str, values: dict[int, int]) -> Column:
    """Look up the value for the range index in ``range_col``, or null if there is none."""
    return lookup_by_index(
        map(values.get, range(max(values, default=0) + 1)), col(range_col)
    )


def _collect_range_stats(sizes_df: DataFrame, splitters: Sequence[str]) -> list[Row]:
    """Collect statistics for each non-empty range, sorted by range index."""
    range_id = _range_index(col("position"), splitters) if splitters else lit(0)
    totals = (
        F.sum("size").alias("size"),
        F.max("size").alias("most"),
        count("*").alias("rows"),
    )
    bounds = (F.min("position").alias("least"), F.max("position").alias("greatest"))
    ranges = (
        sizes_df.withColumn("number", range_id).groupBy("number").agg(*totals, *bounds)
    )
    return sorted(ranges.collect())


def _find_oversized_ranges(
    ranges: Sequence[Row], shards: int, tolerance: float
) -> list[Row]:
    """Return splittable ranges with too many rows for a task, or too large to span two shards."""
    target_size = sum(stats.size for stats in ranges) / shards
    max_record_size = max((stats.most for stats in ranges), default=0)
    oversized, offset = [], 0
    for stats in ranges:
        spans_shards = offset // target_size != (offset + stats.size - 1) // target_size
        size_limit = max(
            tolerance * target_size, max_record_size if _has_single_key(stats) else 0
        )
        is_oversized = stats.rows > RANGE_ROWS or (
            spans_shards and stats.size > size_limit
        )
        if is_oversized and stats.least != stats.greatest:
            oversized.append(stats)
        offset += stats.size
    return oversized


def _sample_splitters(
    sizes_df: DataFrame,
    splitters: Sequence[str],
    oversized: Sequence[Row],
    num_parts: int,
) -> set[str]:
    """Sample size-weighted quantiles that split each oversized range into about ``num_parts``."""
    steps = {
        stats.number: max(stats.size // (num_parts * _SAMPLES_PER_PART), 1)
        for stats in oversized
    }
    sample_df = (
        sizes_df.withColumn("number", _range_index(col("position"), splitters))
        .withColumn("step", _lookup_by_range("number", steps))
        .filter(uniform_hash("position") * col("step") < col("size"))
        .select("number", "position", greatest("size", "step"))
        .distinct()
    )
    samples = defaultdict(list)
    for range_id, position, weight in sorted(sample_df.collect()):
        samples[range_id].append((position, weight))
    new_splitters = set()
    for stats in oversized:
        # The last position is always a splitter, which guarantees progress for any sample.
        positions, weights = zip(*samples[stats.number], (stats.greatest, 1))
        cum_weights = np.cumsum(weights)
        for i in np.searchsorted(
            cum_weights, np.linspace(0, cum_weights[-1], num_parts + 1)[1:]
        ):
            key = _extract_key(positions[i])
            new_splitters |= (
                {positions[i]} if _has_single_key(stats) else {key, key + _AFTER_KEY}
            )
    return new_splitters


def _extract_key(position: str) -> str:
    return position.partition(" ")[0]


def _has_single_key(stats: Row) -> bool:
    return _extract_key(stats.least) == _extract_key(stats.greatest)


def _assign_ranges(
    ranges: Sequence[Row], shards: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Map each range to the shard containing its midpoint and to its first slot in that shard."""
    total_size = sum(stats.size for stats in ranges)
    shard_by_range = {}
    slot_offsets = {}
    rows_per_shard = defaultdict(int)
    offset = 0
    for stats in ranges:
        shard = shard_by_range[stats.number] = (
            (2 * offset + stats.size) * shards // (2 * total_size)
        )
        slot_offsets[stats.number] = rows_per_shard[shard]
        rows_per_shard[shard] += stats.rows
        offset += stats.size
    return shard_by_range, slot_offsets
