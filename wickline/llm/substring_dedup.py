"""Exact and near-duplicate passage detection and removal across documents.

Tokens are word shingles. For each of several hash functions, every compact window is matched to
the earliest document with the same min-hash. An interval join then finds the start positions that
fall in matching windows for enough hash functions, and those candidates are verified by Jaccard
similarity. Matching only the earliest document keeps the cost linear when millions of documents
share a passage. However, that document may contain only a fragment, which becomes more likely as
the corpus grows. Windows at one start position that point to different sources are therefore also
matched jointly, in bands. The rest of the matching regions is then checked by exact matching, so no
exact duplicate is missed.

This finds most duplicates cheaply, but only compares minimum-length subsequences. For tokens that
remain uncovered, ``span_search`` verifies spans of any length against all earlier documents that
contain them.
"""

from collections.abc import Iterator
from functools import reduce
from operator import or_
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wickline.functions.binding import evaluate_once
from wickline.llm import parcels
from wickline.llm.arrays import (
    sizes_to_bounds,
    columns_to_numpy,
    lists_to_numpy,
    splitmix64,
    bounds_to_segment_ids,
    expand_ranges,
    find_run_bounds,
    split_text_batches,
)
from wickline.llm.compact_windows import compact_windows, sliding_jaccard
from wickline.llm.frames import (
    estimate_word_count,
    deduplicate_by_id,
    materialize_step,
    select_texts,
)
from wickline.llm.interval_joins import TILE_TOKENS, join_intervals
from wickline.llm.span_search import PASSAGES, find_similar_spans
from wickline.llm.words import SHINGLE_WORDS, shingle_hashes, shingles
from wickline.operators.joins import join_summary, broadcast_if_small, skew_join

_TILE_BATCH_SIZE = 100
_TILE = ["doc_id", "tile"]
_SOURCE_TILE = ["source_id", "source_tile"]


def repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    hashes: int = 8,
    min_hashes: int = 3,
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a document with a lower id.

    Each row has ``doc_id``, ``start_word`` and ``end_word`` (zero-based, end-exclusive), the lowest
    ``source_id`` it duplicates, and the minimum ``similarity`` of its merged spans, which is at
    least ``threshold``. Passages in one document never overlap or touch. Case and whitespace are
    ignored. Candidates must match on ``min_hashes`` of the ``hashes`` min-hashes.

    Duplicates within a single document are not reported. Null and short texts yield no passages,
    and long texts are never truncated. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    width = min_words - shingle_words + 1
    if not 1 < width <= TILE_TOKENS:
        raise ValueError(
            f"The shortest passage must have from 2 to {TILE_TOKENS} shingles."
        )
    if not (0 < threshold <= 1 and 0 < min_hashes <= hashes):
        raise ValueError(
            "The threshold and the share of agreeing hashes must lie in (0, 1]."
        )
    docs = deduplicate_by_id(select_texts(docs))
    windows = materialize_step(_find_shared_windows(docs, shingle_words, width, hashes))
    matches = _match_earliest_windows(windows)
    candidates, bands, exact_check_tiles, candidate_ranges = join_intervals(
        matches, hashes, min_hashes, width
    )
    candidates = materialize_step(
        candidates.unionByName(
            _candidate_tile_pairs(_match_earliest_windows(bands))
        ).distinct()
    )
    tile_keys = candidates.select(_TILE).union(candidates.select(_SOURCE_TILE))
    tiles = materialize_step(
        _build_tiles(docs, tile_keys.union(exact_check_tiles), shingle_words, width)
    )
    verified = materialize_step(_verify(candidates, tiles, width, threshold))
    exact_matches = _find_remaining_exact_matches(
        join_summary(tiles, exact_check_tiles, _TILE), verified, width
    )
    word_end = col("end_word") + shingle_words - 1
    passages = materialize_step(
        _merge(verified.unionByName(exact_matches).withColumn("end_word", word_end))
    )
    last_shingle = col("end_word") - shingle_words
    covered_ranges = passages.withColumns(
        {"first": col("start_word"), "last": last_shingle}
    )
    spans = find_similar_spans(
        docs, candidate_ranges, covered_ranges, shingle_words, width, threshold
    )
    return _merge(passages.unionByName(spans.withColumn("end_word", word_end)))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in ``passages`` from ``text``, keeping all rows and columns of ``docs``.

    Whitespace after a removed word is also removed; everything else is preserved. A fully
    duplicated text becomes an empty string.
    """
    endpoints = sort_array(flatten(collect_list(array("start_word", "end_word"))))
    id_col, endpoints_col = (f"{name}_{uuid4().hex}" for name in ("id", "edges"))
    removals = passages.groupBy(col("doc_id").alias(id_col)).agg(
        endpoints.alias(endpoints_col)
    )

    def concat_remaining_words(words: Column) -> Column:
        keep_bounds = array_append(array_prepend(endpoints_col, 0), size(words)).cast(
            "array<int>"
        )
        segments = transform(
            sequence(lit(0), size(endpoints_col), lit(2)),
            lambda i: F.slice(
                words, keep_bounds[i] + 1, keep_bounds[i + 1] - keep_bounds[i]
            ),
        )
        return concat_ws("", flatten(segments))

    deduplicated_text = evaluate_once(
        regexp_extract_all("text", lit(r"\s*\S+\s*"), 0), concat_remaining_words
    )
    return (
        docs.join(
            broadcast_if_small(materialize_step(removals)),
            col("doc_id") == col(id_col),
            "left",
        )
        .withColumn(
            "text", when(col(id_col).isNull(), col("text")).otherwise(deduplicated_text)
        )
        .drop(id_col, endpoints_col)
    )


def _find_shared_windows(
    docs: DataFrame, shingle_words: int, width: int, hashes: int
) -> DataFrame:
    """Return the compact windows whose min-hash ``key`` occurs in multiple documents.

    A window is the range of start positions, ``first`` to ``last``, of its ``width``-token
    subsequences. Chained windows form the candidate ranges searched for longer spans.
    """

    def extract_windows(batches):
        for batch in split_text_batches(batches):
            tokens, bounds = shingles(batch["text"], shingle_words)
            rows, tables = bounds_to_segment_ids(bounds), []
            for hash_no, seed in enumerate(splitmix64(np.arange(hashes))):
                hashed = splitmix64(tokens ^ seed)
                left, centre, right = compact_windows(hashed, bounds, width)
                columns = {
                    "key": hashed[centre].view(np.int64),
                    "doc_id": batch["doc_id"].to_numpy()[rows[centre]],
                    "hash_no": np.full(len(centre), hash_no, np.int16),
                    "centre": centre - bounds[rows[centre]],
                    "to_first": np.minimum(centre - left, width - 1),
                    "to_last": np.maximum(centre + width - right, 0),
                }
                tables.append(pa.table(columns))
            yield pa.concat_tables(tables)

    num_shards = parcels.shard_count(
        docs.sparkSession, estimate_word_count(docs) * hashes * 2 / width
    )
    schema = (
        "key long, doc_id long, hash_no short, centre long, to_first long, to_last long"
    )
    shared_windows = parcels.find_shared_entries(
        docs.sortWithinPartitions("doc_id"), extract_windows, num_shards, schema
    )
    range_exprs = ("centre - to_first as first", "centre - to_last as last")
    return shared_windows.selectExpr("key", "doc_id", "hash_no", "centre", *range_exprs)


def _build_tiles(
    docs: DataFrame, tile_keys: DataFrame, shingle_words: int, width: int
) -> DataFrame:
    """Extract the ``tokens`` of each requested tile, starting at ``offset``.

    Tokens are truncated to 32 bits, which is enough for pairwise comparison. Each tile is padded
    with ``width`` tokens before its start positions and ``2 * width`` after them.
    """

    def extract_tiles(batches):
        for batch in split_text_batches(batches):
            tokens, bounds = shingles(batch["text"], shingle_words)
            tile_ids = batch["tiles"].flatten().to_numpy()
            rows = bounds_to_segment_ids(
                sizes_to_bounds(batch["tiles"].value_lengths().to_numpy())
            )
            offsets = np.maximum(tile_ids * TILE_TOKENS - width, 0)
            stops = np.minimum(
                bounds[rows] + (tile_ids + 1) * TILE_TOKENS + 2 * width,
                bounds[rows + 1],
            )
            tile_tokens = [
                tokens[start:stop].astype(np.int32)
                for start, stop in zip(bounds[rows] + offsets, stops)
            ]
            columns = [
                batch["doc_id"].take(rows),
                tile_ids,
                offsets,
                pa.array(tile_tokens),
            ]
            yield pa.record_batch(columns, ["doc_id", "tile", "offset", "tokens"])

    tile_keys = materialize_step(
        tile_keys.groupBy("doc_id").agg(collect_set("tile").alias("tiles"))
    )
    return docs.join(broadcast_if_small(tile_keys), "doc_id").mapInArrow(
        extract_tiles, "doc_id long, tile long, offset long, tokens array<int>"
    )


def _match_earliest_windows(windows: DataFrame) -> DataFrame:
    """Replace each window's ``key`` with the location of the earliest window with that key."""
    earliest = F.min(struct("doc_id", "centre", "first", "last")).alias("source")
    shift = col("source.centre") - col("centre")
    match_columns = {
        "source_id": col("source.doc_id"),
        "shift": shift,
        "common_first": greatest("first", col("source.first") - shift),
        "common_last": least("last", col("source.last") - shift),
    }
    joined = skew_join(windows, windows.groupBy("key").agg(earliest), ["key"])
    return joined.withColumns(match_columns).drop("key", "source")


def _candidate_tile_pairs(bands: DataFrame) -> DataFrame:
    """Convert band matches to candidate tile pairs. One band implies enough matching hashes."""
    return bands.where("doc_id != source_id and common_first <= common_last").select(
        "doc_id",
        "source_id",
        "shift",
        _tile_index(col("common_first")).alias("tile"),
        _tile_index(col("common_first") + col("shift")).alias("source_tile"),
    )


def _tile_index(start: Column) -> Column:
    return floor(start / TILE_TOKENS)


def _verify(
    candidates: DataFrame, tiles: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the similar spans of each candidate pair. End offsets are in shingles, not words."""

    def compare_tiles(batches):
        for batch in _split_batches(batches, _TILE_BATCH_SIZE):
            sides = [batch["tokens"], batch["source_tokens"]]
            offsets = np.array(columns_to_numpy(batch, "offset", "source_offset"))
            lengths = np.array([side.value_lengths().to_numpy() for side in sides])
            starts = offsets.max(axis=0)
            sizes = (offsets + lengths).min(axis=0) - starts
            aligned = [
                side.flatten().to_numpy()[
                    expand_ranges(sizes_to_bounds(length)[:-1] + starts - offset, sizes)
                ]
                for side, length, offset in zip(sides, lengths, offsets)
            ]
            rows = bounds_to_segment_ids(sizes_to_bounds(sizes))
            positions = expand_ranges(starts, sizes)
            firsts, lasts, similarity = _find_similar_ranges(
                *aligned, rows, width, threshold
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows[firsts]),
                    "start_word": positions[firsts],
                    "end_word": positions[lasts] + 1,
                    "source_id": batch["source_id"].take(rows[firsts]),
                    "similarity": similarity,
                }
            )

    sources = tiles.toDF(*_SOURCE_TILE, "source_offset", "source_tokens")
    sources = join_summary(
        sources, candidates.select(_SOURCE_TILE).distinct(), _SOURCE_TILE
    )
    pairs = skew_join(candidates, sources, _SOURCE_TILE)
    pairs = pairs.withColumn("source_offset", col("source_offset") - col("shift"))
    return pairs.join(tiles, _TILE).mapInArrow(compare_tiles, PASSAGES)


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def _find_similar_ranges(
    tokens: np.ndarray,
    source_tokens: np.ndarray,
    rows: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and last position and maximum similarity of each run of similar windows.

    Each run is trimmed to start and end on shared tokens, and is kept if at least ``width`` tokens
    remain. Isolated tokens that only match far away in the source do not extend a run.
    """
    similarity = sliding_jaccard(tokens, source_tokens, width) * (
        rows[: 1 - width] == rows[width - 1 :]
    )
    endpoints = np.flatnonzero(
        np.diff(similarity >= threshold, prepend=False, append=False)
    )
    starts = endpoints[0::2]
    sizes = endpoints[1::2] - endpoints[0::2] + width - 1
    run_ids, positions = bounds_to_segment_ids(sizes_to_bounds(sizes)), expand_ranges(
        starts, sizes
    )
    keys, source_keys = (
        pd.Index((run_ids << 32) + side[positions]) for side in (tokens, source_tokens)
    )
    is_shared = keys.isin(source_keys)
    tolerance = round((1 - threshold) * width)
    segment_sizes = np.diff(find_run_bounds(2 * run_ids + is_shared))
    isolated = np.flatnonzero(
        is_shared & np.repeat(segment_sizes < tolerance, segment_sizes)
    )
    neighbors = source_tokens.take(
        positions[isolated, None] + np.arange(-tolerance, tolerance + 1), mode="clip"
    )
    is_shared[isolated] = (neighbors == tokens[positions[isolated, None]]).any(axis=1)
    positions, bounds = positions[is_shared], find_run_bounds(run_ids[is_shared])
    firsts = positions[bounds[:-1]]
    lasts = positions[bounds[1:] - 1]
    is_long_enough = lasts - firsts + 1 >= width
    return (
        firsts[is_long_enough],
        lasts[is_long_enough],
        np.maximum.reduceat(similarity, starts)[is_long_enough],
    )


def _find_remaining_exact_matches(
    tiles: DataFrame, verified: DataFrame, width: int
) -> DataFrame:
    """Find ``width``-token runs that exactly match an earlier document.

    Runs fully contained in a verified span are skipped.
    """

    def compute_fingerprints(batches):
        for batch in _split_batches(batches, 10 * _TILE_BATCH_SIZE):
            doc_ids, tile_ids, offsets = columns_to_numpy(
                batch, "doc_id", "tile", "offset"
            )
            bounds = sizes_to_bounds(batch["tokens"].value_lengths().to_numpy())
            tokens = batch["tokens"].flatten().to_numpy().astype(np.int64)
            keys = shingle_hashes(tokens, width).view(np.int64)
            positions = np.arange(len(keys))
            rows = bounds_to_segment_ids(bounds)[: len(keys)]
            starts = positions - bounds[rows] + offsets[rows]
            is_candidate = (positions + width <= bounds[rows + 1]) & (
                starts // TILE_TOKENS == tile_ids[rows]
            )
            for i, endpoints in enumerate(lists_to_numpy(batch["edges"])):
                tile_mask = is_candidate[bounds[i] : bounds[i + 1]]
                for first, last in endpoints.reshape(-1, 2) - offsets[i]:
                    tile_mask[max(first, 0) : last + 1] = False
            entries = pa.table(
                {"key": keys, "doc_id": doc_ids[rows], "start_word": starts}
            )
            yield entries.filter(is_candidate)

    last_start = col("end_word") - width
    overlapping_tiles = sequence(
        _tile_index(col("start_word")), _tile_index(last_start)
    )
    verified_ranges = (
        verified.withColumn("tile", explode(overlapping_tiles))
        .groupBy(_TILE)
        .agg(flatten(collect_list(array("start_word", last_start))).alias("edges"))
    )
    num_shards = parcels.shard_count(
        tiles.sparkSession, tiles.count() * TILE_TOKENS / 2
    )
    sorted_tiles = tiles.join(verified_ranges, _TILE, "left").sortWithinPartitions(
        _TILE
    )
    schema = "key long, doc_id long, start_word long"
    runs = materialize_step(
        parcels.find_shared_entries(
            sorted_tiles, compute_fingerprints, num_shards, schema
        )
    )
    earliest = runs.groupBy("key").agg(F.min("doc_id").alias("source_id"))
    return (
        skew_join(runs, earliest, ["key"])
        .where("doc_id != source_id")
        .withColumns({"end_word": col("start_word") + width, "similarity": lit(1.0)})
        .drop("key")
    )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_new", col("start_word") > prev_max_end)
        .withColumn("passage", count_if("is_new").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            F.min("source_id").alias("source_id"),
            F.min("similarity").alias("similarity"),
        )
        .drop("passage")
    )
