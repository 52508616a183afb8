"""Executor-side NumPy and Arrow helpers shared across operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Temporary arrays use roughly 20x this much memory.
BLOCK_BYTES = 4 * 2**20


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, target_bytes):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory so reused workers don't retain peak Arrow and NumPy allocations."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that total less than ``limit``, excluding their last item."""
    return pairwise(find_run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist())


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets.

    Each text is padded with eight spaces so that an 8-byte read never crosses into the next text.
    """
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * 8
    )
    bounds = sizes_to_bounds(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def columns_to_numpy(
    table: pa.Table | pa.RecordBatch, *col_names: str
) -> list[np.ndarray]:
    """Convert the given columns to NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in col_names]


def lists_to_numpy(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return one NumPy view per row of a list column, treating null lists as empty."""
    values = pc.list_flatten(column).to_numpy()
    bounds = sizes_to_bounds(pc.list_value_length(column).fill_null(0).to_numpy())
    return [values[start:stop] for start, stop in pairwise(bounds.tolist())]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Map each position to the index of the segment containing it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand ranges given by ``starts`` and ``sizes`` into a flat array of indices."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a ``(start, stop)`` row for each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def in_ranges(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one range."""
    start_counts, stop_counts = (
        np.bincount(offsets, minlength=length)[:length] for offsets in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts) > 0


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the value for each query key in the sorted ``keys``, defaulting to zero."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[indices] * (keys[indices] == query_keys)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
