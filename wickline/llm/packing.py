"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Based on Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem"
(1999): each sequence takes the multiset of remaining chunk lengths that leaves the least slack.
Planning only needs the length histogram, which has at most one row per length. Spark then assigns
the chunks of each length to the slots that the plan reserves for that length.
"""

import zlib
from collections import Counter
from collections.abc import Mapping
from itertools import chain, pairwise
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wickline.llm.arrays import sizes_to_bounds, bounds_to_segment_ids
from wickline.llm.frames import lookup_by_index, materialize_step, select_texts
from wickline.llm.tokenizing import BulkTokenizer
from wickline.operators.joins import join_summary
from wickline.session import get_shuffle_partitions

CAPACITY = 2048
# The distinct words of a batch are tokenised once, so large batches save work.
_BATCH_BYTES = 16 * 2**20


class PackingPattern(NamedTuple):
    """A combination of chunk ``lengths`` and the number of ``sequences`` that use it."""

    lengths: list[int]
    sequences: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, ``ids_crc32`` (over
    little-endian 32-bit ids), ``doc_tokens`` and ``ids``. Null or empty text yields only the end
    id. Every input row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored, and empty input yields no chunks. The tokenizer file is only needed on the
    driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def chunk_batches(batches):
        tokenizer = BulkTokenizer(tokenizer_json)
        for block, token_lists in chain.from_iterable(map(tokenizer.blocks, batches)):
            bounds = token_lists.offsets.to_numpy()
            ids = np.insert(token_lists.values.to_numpy(), bounds[1:], end_id).astype(
                "<i4", copy=False
            )
            yield _pieces(block["doc_id"], ids, np.diff(bounds) + 1, capacity)

    return select_texts(docs).mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>",
    )


def assign_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add gapless, zero-based ``sequence_id`` and ``offset`` to ``tokenize_and_chunk`` output.

    Chunks of equal length are assigned in hash order, so the result does not depend on input
    ordering or partitioning. The ``ids`` column may be dropped beforehand.
    """
    columns = chunks.columns
    chunks = materialize_step(chunks, _BATCH_BYTES)
    histogram = dict(chunks.groupBy("length").count().collect())
    placements = _build_placements(plan_sequences(histogram, capacity))

    # Salt each length in proportion to its row count to avoid skew, e.g. from full-size chunks.
    rows_per_task = (
        ceil(sum(histogram.values()) / get_shuffle_partitions(chunks.sparkSession)) or 1
    )
    salt_counts = (
        ceil(histogram.get(length, 0) / rows_per_task) for length in range(capacity + 1)
    )
    chunk_hash = xxhash64("doc_id", "start", "ids_crc32")
    salt = pmod(chunk_hash, lookup_by_index(salt_counts, col("length")))
    chunks = chunks.withColumn("lane", salt)
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    rank_offsets = (
        chunks.groupBy("length", "lane")
        .count()
        .withColumn("first", rows_before)
        .drop("count")
    )
    salted_window = Window.partitionBy("length", "lane").orderBy(
        chunk_hash, "doc_id", "start"
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slot_lengths, first_ids, offsets, sizes = placements
        bounds = sizes_to_bounds(sizes)
        global_ranks = (
            bounds[np.searchsorted(slot_lengths, lengths.to_numpy())] + ranks.to_numpy()
        )
        run = np.searchsorted(bounds, global_ranks, "right") - 1
        fields = [first_ids[run] + global_ranks - bounds[run], offsets[run]]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return (
        join_summary(chunks, rank_offsets, ["length", "lane"])
        .withColumn("rank", col("first") + row_number().over(salted_window) - 1)
        .withColumn("place", lookup_placement("length", "rank"))
        .select(*columns, "place.*")
    )


def assemble_sequences(
    assigned: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return ``ids``, padded to ``capacity``, and ``piece_lengths`` for each ``sequence_id``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    padding = array_repeat(lit(pad_id), (capacity - col("used")).cast("int"))
    return (
        assigned.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), padding).alias("ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Compute packing patterns that cover every chunk in a length histogram.

    Each pattern starts with the longest remaining chunk, which would only get harder to place
    (Fleszar and Hindi, 2002), and fills the remaining capacity with minimum slack. A pattern is
    repeated as long as enough chunks remain.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    remaining = {
        length: count for length, count in sorted(histogram.items())[::-1] if count
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        lengths = [longest, *solve_subset_sum(available, capacity - longest)]
        length_counts = Counter(lengths)
        num_sequences = min(
            remaining[length] // count for length, count in length_counts.items()
        )
        patterns.append(PackingPattern(lengths, num_sequences))
        for length, count in length_counts.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
    return patterns


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the lengths with the largest sum up to ``max_sum``, preferring earlier ``counts`` keys.

    Bit ``s`` of ``reachable`` is set if some multiset sums to ``s``. Copies of a length are added
    in groups of 1, 2, 4 and so on (binary splitting), and the solution is found by backtracking.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    for length, count in counts.items():
        count = min(count, max_sum // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((reachable, length, group_size))
            reachable |= reachable << length * group_size & sum_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> max_sum:
            break
    chosen, total = [], reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            chosen += [length] * group_size
            total -= length * group_size
    return chosen[::-1]


def _build_placements(patterns: list[PackingPattern]) -> np.ndarray:
    """Return arrays of length, first sequence id, offset and sequence count, sorted by length."""
    first_ids = sizes_to_bounds([pattern.sequences for pattern in patterns])
    placements = sorted(
        (length, first_id, offset, pattern.sequences)
        for pattern, first_id in zip(patterns, first_ids)
        for length, offset in zip(pattern.lengths, sizes_to_bounds(pattern.lengths))
    )
    return np.array(placements, np.int64).reshape(-1, 4).T


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_bounds = sizes_to_bounds(-(-sizes // capacity))
    doc_indices = bounds_to_segment_ids(doc_bounds)
    starts = (np.arange(len(doc_indices)) - doc_bounds[doc_indices]) * capacity
    lengths = np.minimum(sizes[doc_indices] - starts, capacity)
    bounds = sizes_to_bounds(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds)
            ],
            "doc_tokens": sizes[doc_indices].astype(np.int64),
            "ids": pa.ListArray.from_arrays(bounds, ids),
        }
    )
