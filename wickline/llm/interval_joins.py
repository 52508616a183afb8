"""Find overlaps between matched min-hash windows in a single sweep over each document.

A window covers the start positions ``first`` to ``last`` whose min-hash under hash function
``hash_no`` is at position ``centre``. ``source_id`` is the earliest document with that min-hash,
where its position is offset by ``shift`` tokens. ``common_first`` to ``common_last`` are the start
positions covered by both windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.arrays import (
    columns_to_numpy,
    splitmix64,
    bounds_to_segment_ids,
    find_run_bounds,
)
from wickline.llm.frames import materialize_step

# Start positions per tile. Comparing tiles avoids shuffling a long document once per match.
TILE_TOKENS = 512
_CANDIDATE_COLUMNS = ["doc_id", "source_id", "shift", "tile", "source_tile"]
_BAND_COLUMNS = ["doc_id", "key", "centre", "first", "last"]
_EXACT_CANDIDATE_COLUMNS = ["doc_id", "tile"]
_SHARED_RANGE_COLUMNS = ["doc_id", "first", "last", "is_later"]
_OUTPUT_COLUMN_SETS = (
    _CANDIDATE_COLUMNS,
    _BAND_COLUMNS,
    _EXACT_CANDIDATE_COLUMNS,
    _SHARED_RANGE_COLUMNS,
)


def join_intervals(
    matches: DataFrame, n_hashes: int, min_matches: int, width: int
) -> list[DataFrame]:
    """Return candidate tile pairs, conflicting bands, exact-match candidates and shared ranges.

    See the corresponding ``_find_*`` functions for details. A task holds at most the windows of
    one batch and one document in memory.
    """
    columns = list(
        dict.fromkeys(
            ["kind", *_CANDIDATE_COLUMNS, *_BAND_COLUMNS, *_SHARED_RANGE_COLUMNS]
        )
    )

    def sweep_partition(batches):
        for windows in _rebatch_by_document(batches):
            results = (
                _find_candidates(windows, min_matches),
                _find_conflicting_bands(windows, n_hashes, min_matches),
                _find_exact_candidates(windows, n_hashes),
                _find_shared_ranges(windows, min_matches, width),
            )
            tables = [
                pa.table(
                    [np.full(len(values[0]), kind), *values],
                    ["kind", *_OUTPUT_COLUMN_SETS[kind]],
                )
                for kind, values in enumerate(results)
            ]
            combined = pa.concat_tables(tables, promote_options="default").select(
                columns
            )
            yield from combined.combine_chunks().to_batches()

    matches_by_doc = matches.repartition("doc_id").sortWithinPartitions("doc_id")
    rows = materialize_step(
        matches_by_doc.mapInArrow(
            sweep_partition, ", ".join(f"{name} long" for name in columns)
        )
    )
    return [
        rows.where(rows["kind"] == kind).select(names)
        for kind, names in enumerate(_OUTPUT_COLUMN_SETS)
    ]


def find_overlaps(
    groups: np.ndarray, first: np.ndarray, last: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (group, start, end) arrays of ranges where ``depth`` intervals overlap.

    Overlaps are found within each group. With starts and ends sorted separately, each range runs
    from a start to the end ``depth - 1`` positions earlier.
    """
    starts = np.sort(groups << 32 | first)[depth - 1 :]
    ends = np.sort(groups << 32 | last)[: len(starts)]
    is_overlap = starts <= ends
    return *np.divmod(starts[is_overlap], 2**32), ends[is_overlap] % 2**32


def _rebatch_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``doc_id`` so that no document is split across batches."""
    pending = []
    for batch in filter(len, batches):
        if last_doc_start := find_run_bounds(batch["doc_id"].to_numpy())[-2]:
            yield pa.Table.from_batches(
                [*pending, batch[:last_doc_start]]
            ).combine_chunks()
            pending = []
        pending.append(batch[last_doc_start:])
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def _hash_match_sources(windows: pa.Table) -> np.ndarray:
    """Hash ``source_id`` and ``shift`` to identify a document's windows with the same source."""
    source_ids, shifts = columns_to_numpy(windows, "source_id", "shift")
    return splitmix64(source_ids) + shifts.view(np.uint64)


def _find_candidates(windows: pa.Table, min_matches: int) -> list[np.ndarray]:
    """Find tile pairs where starts ``shift`` apart match on at least ``min_matches`` hashes."""
    doc_ids, source_ids, shifts = columns_to_numpy(
        windows, "doc_id", "source_id", "shift"
    )
    first, last = columns_to_numpy(windows, "common_first", "common_last")
    rows = np.flatnonzero((doc_ids != source_ids) & (first <= last))
    pair_codes, unique_pairs = pd.factorize(
        (splitmix64(_hash_match_sources(windows)) + doc_ids.view(np.uint64))[rows]
    )
    row_by_pair = np.empty(len(unique_pairs), np.int64)
    row_by_pair[pair_codes] = rows
    pair_codes, starts, _ = find_overlaps(
        pair_codes, first[rows], last[rows], min_matches
    )
    rows = row_by_pair[pair_codes]
    tiles = starts // TILE_TOKENS
    source_tiles = (starts + shifts[rows]) // TILE_TOKENS
    run_starts = find_run_bounds((pair_codes << 32) + tiles + source_tiles)[:-1]
    rows = rows[run_starts]
    return [
        doc_ids[rows],
        source_ids[rows],
        shifts[rows],
        tiles[run_starts],
        source_tiles[run_starts],
    ]


def _find_conflicting_bands(
    windows: pa.Table, n_hashes: int, band_size: int
) -> list[np.ndarray]:
    """Find windows where ``band_size`` consecutive hash functions disagree on the source location.

    Documents share a ``key`` only if they have all the band's min-hashes at the same relative
    offsets. Whether the sources agree depends only on that key, so bands without a conflict can be
    skipped on both sides of a match.
    """
    doc_prefixes = (
        bounds_to_segment_ids(find_run_bounds(windows["doc_id"].to_numpy())).astype(
            np.int64
        )
        << 32
    )
    windows = windows.take(np.argsort(doc_prefixes | windows["first"].to_numpy()))
    doc_ids, hash_no, centre = columns_to_numpy(windows, "doc_id", "hash_no", "centre")
    (first, last), source_hashes = columns_to_numpy(
        windows, "first", "last"
    ), _hash_match_sources(windows)
    hash_mask = hash_no == np.arange(n_hashes)[:, None]
    latest_window = np.maximum.accumulate(
        np.where(hash_mask, np.arange(len(windows)), -1), axis=1
    )
    is_active = (latest_window >= 0) & (
        (doc_prefixes | last)[latest_window] >= doc_prefixes | first
    )

    bands = []
    for band_no in range(n_hashes):
        hash_indices = (band_no + np.arange(band_size)) % n_hashes
        rows = np.flatnonzero(
            hash_mask[hash_indices].any(axis=0) & is_active[hash_indices].all(axis=0)
        )
        members = latest_window[hash_indices].take(rows, axis=1)
        has_conflict = (source_hashes[members] != source_hashes[rows]).any(axis=0)
        rows = rows[has_conflict]
        members = members[:, has_conflict]
        keys = np.full(len(rows), band_no, np.uint64)
        anchor = centre[members[0]]
        for member in members:
            min_hash = source_hashes[member] + centre[member].view(np.uint64)
            keys = splitmix64(splitmix64(keys) ^ min_hash) + (
                centre[member] - anchor
            ).view(np.uint64)
        bands.append(
            [
                doc_ids[rows],
                keys.view(np.int64),
                anchor,
                first[rows],
                last[members].min(0),
            ]
        )
    return list(np.concatenate(bands, axis=1))


def _find_exact_candidates(windows: pa.Table, n_hashes: int) -> list[np.ndarray]:
    """Find tiles with a start whose min-hashes are all shared, as an exact duplicate requires."""
    doc_ids, first, last = columns_to_numpy(windows, "doc_id", "first", "last")
    doc_codes, unique_doc_ids = pd.factorize(doc_ids)
    doc_codes, *bounds = find_overlaps(doc_codes, first, last, n_hashes)
    doc_codes, tiles = np.divmod(
        np.unique(doc_codes << 32 | np.stack(bounds) // TILE_TOKENS), 2**32
    )
    return [unique_doc_ids[doc_codes], tiles]


def _find_shared_ranges(
    windows: pa.Table, min_matches: int, width: int
) -> list[np.ndarray]:
    """Merge subsequences with at least ``min_matches`` shared min-hashes into token ranges.

    Ranges run from ``first`` to ``last`` and are computed twice: for min-hashes shared with any
    other document, and for those shared with an earlier document.
    """
    doc_ids, source_ids, first, last = columns_to_numpy(
        windows, "doc_id", "source_id", "first", "last"
    )
    (doc_codes, unique_doc_ids), ranges = pd.factorize(doc_ids), []
    for is_later, rows in enumerate([slice(None), doc_ids != source_ids]):
        overlap_docs, starts, ends = find_overlaps(
            doc_codes[rows], first[rows], last[rows], min_matches
        )
        is_boundary = np.ones(len(overlap_docs) + 1, bool)
        is_boundary[1:-1] = (overlap_docs[1:] != overlap_docs[:-1]) | (
            starts[1:] > ends[:-1] + width
        )
        is_start = is_boundary[:-1]
        is_end = is_boundary[1:]
        flags = np.full(is_start.sum(), is_later)
        ranges.append(
            [
                unique_doc_ids[overlap_docs[is_start]],
                starts[is_start],
                ends[is_end] + width - 1,
                flags,
            ]
        )
    return list(np.concatenate(ranges, axis=1))
