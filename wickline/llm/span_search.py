"""Near-duplicate span search, at any length, for tokens not yet covered by a passage.

A span can only be a near duplicate if most of its tokens also occur in other documents. Such
regions are extracted from the token ranges that share enough min-hashes, which filters out a
boilerplate line surrounded by unique text. Each region with uncovered tokens (a query) is then
compared, as a whole, with the earlier regions that contain one of them (its candidate sources).

Regions are partitioned into size-bounded blocks, with each cluster of variants co-located, so most
queries find their sources in their own block. Unresolved queries are replicated only to the blocks
that contain one of their rarest tokens. ``span_bounds`` selects those tokens and prunes the
candidate sources before alignment.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, floor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    mode,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm import parcels
from wickline.llm.arrays import (
    sizes_to_bounds,
    columns_to_numpy,
    in_ranges,
    lists_to_numpy,
    splitmix64,
    bounds_to_segment_ids,
    expand_ranges,
    release_memory,
    find_run_bounds,
    split_by_size,
    split_text_batches,
    find_true_runs,
)
from wickline.llm.frames import materialize_step
from wickline.llm.span_bounds import UncoveredRegion
from wickline.llm.words import shingles
from wickline.operators.joins import join_summary, broadcast_if_small, skew_join

_REGION = ["doc_id", "offset"]
_OPEN_REGIONS = (
    "doc_id long, offset long, size long, tokens array<long>, open array<long>"
)
_REGIONS = f"{_OPEN_REGIONS}, marks array<long>"
_SEARCHED = (
    f"{_OPEN_REGIONS}, block int, closed array<long>, keys array<long>,"
    " spans array<struct<start_word long, end_word long, source_id long, similarity double>>"
)
PASSAGES = (
    "doc_id long, start_word long, end_word long, source_id long, similarity double"
)
# Initial and maximum number of tokens compared per batch. Neither affects recall.
_TOKENS_AT_FIRST, _TOKENS_AT_ONCE = 4000, 250_000
# Approximate maximum fraction of a block per cluster. Larger clusters are salted across blocks.
_FAMILY_SHARE = 0.25
# Token hashes below this cutoff (a 1/16 sample) determine a region's cluster.
_MARKS_BELOW = -(2**63) + 2**60


def find_similar_spans(
    docs: DataFrame,
    candidate_ranges: DataFrame,
    covered_ranges: DataFrame,
    shingle_words: int,
    width: int,
    threshold: float,
) -> DataFrame:
    """Find spans that nearly duplicate an earlier document and include uncovered tokens.

    ``candidate_ranges`` and ``covered_ranges`` hold inclusive token ranges (``first``, ``last``)
    per ``doc_id``. A span has at least ``width`` tokens and starts and ends with tokens that also
    occur in its source. Its end offset is still in shingles, not words.
    """
    shared_tokens = _find_shared_tokens(
        docs, candidate_ranges.where("is_later = 0"), shingle_words
    )
    texts = (
        shared_tokens.repartition("doc_id")
        .groupBy("doc_id")
        .agg(flatten(collect_list(array("place", "key"))).alias("shared"))
        .where(size("shared") >= 2 * floor(threshold * width))
        .join(
            _collect_ranges(candidate_ranges.where("is_later = 1"), "later"),
            "doc_id",
            "left",
        )
        .join(_collect_ranges(covered_ranges, "covered"), "doc_id", "left")
    )
    regions, num_blocks = _assign_blocks(
        materialize_step(_build_regions(texts, width, threshold))
    )
    block_index = materialize_step(_build_block_index(regions, num_blocks))
    local_results = materialize_step(
        _search_local_blocks(regions, block_index, width, threshold)
    )
    queries = local_results.where(size("keys") > 0)
    cross_block_spans = _search_other_blocks(
        queries, _replicate_to_blocks(queries, block_index), regions, width, threshold
    )
    return local_results.select("doc_id", inline("spans")).unionByName(
        cross_block_spans
    )


def _collect_ranges(rows: DataFrame, output_col: str) -> DataFrame:
    """Collect the token ranges of each ``doc_id`` into a flat array of [start, stop) pairs."""
    endpoints = array("first", col("last") + 1)
    return rows.groupBy("doc_id").agg(
        flatten(collect_list(endpoints)).alias(output_col)
    )


def _find_shared_tokens(
    docs: DataFrame, ranges: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``key`` and ``place`` of tokens that occur in the ranges of multiple documents."""

    def extract_tokens(batches):
        for batch in split_text_batches(batches):
            tokens, bounds = shingles(batch["text"], shingle_words)
            rows = bounds_to_segment_ids(
                sizes_to_bounds(batch["edges"].value_lengths().to_numpy())
            )
            endpoints = batch["edges"].flatten().to_numpy() + bounds[rows]
            positions = np.flatnonzero(
                in_ranges(endpoints[0::2], endpoints[1::2], len(tokens))
            )
            rows = bounds_to_segment_ids(bounds)[positions]
            keys = tokens[positions].view(np.int64)
            doc_ids = batch["doc_id"].to_numpy()[rows]
            yield pa.table(
                {"key": keys, "doc_id": doc_ids, "place": positions - bounds[rows]}
            )

    num_tokens = ranges.select(F.sum(col("last") - col("first") + 1)).first()[0]
    num_shards = parcels.shard_count(docs.sparkSession, num_tokens or 0)
    texts = docs.join(
        broadcast_if_small(materialize_step(_collect_ranges(ranges, "edges"))), "doc_id"
    )
    schema = "key long, doc_id long, place long"
    return parcels.find_shared_entries(
        texts.sortWithinPartitions("doc_id"), extract_tokens, num_shards, schema
    )


def _last_reachable_runs(
    starts: np.ndarray, stops: np.ndarray, group_ids: np.ndarray | int, threshold: float
) -> np.ndarray:
    """For each run of shared tokens, return the last run in its group a similar span can reach.

    At least a ``threshold`` fraction of the span must be shared, even if its source contains no
    other tokens.
    """
    gain, cost = 2**12, floor(threshold * 2**12)
    cum_gain = sizes_to_bounds(stops - starts) * gain
    group_offsets = group_ids * (stops.max(initial=0) + 1) * gain
    start_scores = cum_gain[:-1] - cost * starts - group_offsets
    stop_scores = cum_gain[1:] - cost * stops - group_offsets
    suffix_max = np.maximum.accumulate(stop_scores[::-1])[::-1]
    return np.searchsorted(-suffix_max, -start_scores, side="right") - 1


def _probe_mask(is_uncovered: np.ndarray) -> np.ndarray:
    """Return a mask of tokens to look up: uncovered ones and those next to an interior gap."""
    gaps = find_true_runs(is_uncovered)
    is_probe = is_uncovered.copy()
    is_probe[gaps[(gaps[:, 0] > 0) & (gaps[:, 1] < len(is_uncovered))] - [1, 0]] = True
    return is_probe


def _select_anchors(entries: np.ndarray, regions: np.ndarray, width: int) -> np.ndarray:
    """Filter sorted (token, position) entries to the ends of each run of nearby equal tokens.

    In periodic text, shifting by one more period aligns the same tokens again. Such repeats are
    therefore aligned at their boundaries, where the surrounding text also lines up.
    """
    is_boundary = np.ones(len(entries) + 1, bool)
    is_boundary[1:-1] = (np.diff(entries).view(np.uint64) > width) | (
        np.diff(regions) != 0
    )
    return entries[is_boundary[:-1] | is_boundary[1:]]


def _build_regions(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Extract one row per region, with its ``tokens`` starting at ``offset``.

    ``open`` holds the uncovered positions and ``marks`` the token hashes sampled for clustering.
    Tokens that occur in no other document are replaced by a hash of their position.
    """

    def extract_doc_regions(doc_id, shared, later, covered):
        positions = shared[0::2]
        length = shared[0::2].max() + 1
        is_shared = np.bincount(positions) > 0
        starts, stops = find_true_runs(is_shared).T
        stops = stops[_last_reachable_runs(starts, stops, 0, threshold)]
        if not (is_long_enough := stops - starts >= width).any():
            return
        tokens = splitmix64(
            splitmix64(np.array([doc_id])) + np.arange(length, dtype=np.uint64)
        ).view(np.int64)
        tokens[positions] = shared[1::2]
        is_uncovered = in_ranges(later[0::2], later[1::2], length)
        is_uncovered &= ~in_ranges(covered[0::2], covered[1::2], length)
        for start, stop in find_true_runs(
            in_ranges(starts[is_long_enough], stops[is_long_enough], length)
        ):
            region_tokens = tokens[start:stop]
            uncovered = np.flatnonzero(is_uncovered[start:stop])
            shared_tokens = region_tokens[is_shared[start:stop]]
            sample = np.array(
                sorted(
                    set(
                        shared_tokens[
                            shared_tokens <= max(shared_tokens.min(), _MARKS_BELOW)
                        ].tolist()
                    )
                )
            )
            yield doc_id, start, len(region_tokens), region_tokens, uncovered, sample

    def extract_regions(batches):
        for batch in batches:
            list_columns = (
                lists_to_numpy(batch[name]) for name in ("shared", "later", "covered")
            )
            rows = zip(batch["doc_id"].to_numpy(), *list_columns)
            regions = [region for row in rows for region in extract_doc_regions(*row)]
            yield from _to_arrow_table(regions, schema).to_batches()

    schema = _arrow_schema(_REGIONS)
    return texts.mapInArrow(extract_regions, _REGIONS)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(schema.types)
    ]
    return pa.table(columns, schema=schema)


def _assign_blocks(regions: DataFrame) -> tuple[DataFrame, int]:
    """Assign each region a ``block`` and return the regions with the number of blocks.

    Each sampled token votes for the smallest min-hash among the regions that contain it, and each
    region joins the cluster (``family``) with the most votes. This groups fragments with their
    full text and keeps a boilerplate line from deciding the cluster.
    """
    num_blocks = ceil(
        (regions.select(F.sum("size")).first()[0] or 1) / parcels.SHARD_ENTRIES
    )
    samples = regions.selectExpr(
        *_REGION, "size", "marks[0] as min_hash", "explode(marks) as mark"
    )
    votes = samples.groupBy("mark").agg(F.min("min_hash").alias("vote"))
    clustered = materialize_step(
        skew_join(samples.drop("min_hash"), votes.hint("merge"), ["mark"])
        .groupBy(*_REGION, "size")
        .agg(mode("vote", deterministic=True).alias("family"))
    )
    num_salts = F.ceil(F.sum("size") / (_FAMILY_SHARE * parcels.SHARD_ENTRIES)).alias(
        "parts"
    )
    clustered = skew_join(
        clustered, clustered.groupBy("family").agg(num_salts), ["family"]
    )
    block = pmod(xxhash64("family", pmod(xxhash64(*_REGION), "parts")), lit(num_blocks))
    assignments = clustered.select(*_REGION, block.cast("int").alias("block"))
    return join_summary(regions.drop("marks"), assignments, _REGION), num_blocks


def _build_block_index(regions: DataFrame, blocks: int) -> DataFrame:
    """Build an inverted index of the tokens that occur in multiple blocks.

    Each row has a token ``key``, a ``block`` and the ``earliest`` document there that contains it.
    """

    def deduplicate_tokens(batches):
        for block, group in parcels.group_batches_by(batches, "block"):
            block_regions = pa.Table.from_batches(group)
            tokens = pd.Index(np.concatenate(lists_to_numpy(block_regions["tokens"])))
            is_first = ~tokens.duplicated()
            earliest_ids = np.repeat(
                *columns_to_numpy(block_regions, "doc_id", "size")
            )[is_first]
            columns = [
                tokens.to_numpy()[is_first],
                np.full(len(earliest_ids), block),
                earliest_ids,
            ]
            yield pa.table(columns, ["key", "doc_id", "earliest"])

    partitioned = regions.drop("open").repartitionById(blocks, col("block"))
    partitioned = partitioned.sortWithinPartitions("block", *_REGION)
    schema = "key long, doc_id long, earliest long"
    shared_tokens = parcels.find_shared_entries(
        partitioned, deduplicate_tokens, blocks, schema
    )
    return shared_tokens.select(
        "key", col("doc_id").cast("int").alias("block"), "earliest"
    )


def _search_local_blocks(
    regions: DataFrame, block_index: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Search each region's own block for ``spans``, with newly covered positions in ``closed``.

    ``keys`` holds the lookup tokens for the cross-block search. The source of any remaining span
    contains one of them, or a token that occurs in the same set of blocks.
    """

    def search_block(block_regions, block_stats):
        if not len(
            queries := block_regions.filter(
                [
                    len(positions) > 0
                    for positions in lists_to_numpy(block_regions["open"])
                ]
            )
        ):
            return schema.empty_table()
        region_index = _RegionIndex(block_regions, width, threshold)
        results = []
        key_index = pd.Index(block_stats["key"].to_numpy())
        # Tokens that occur in no other block get index -1, which selects the appended zero.
        block_counts, earliest_ids, block_set_hashes = (
            np.append(column, 0)
            for column in columns_to_numpy(block_stats, "spread", "earliest", "circle")
        )
        list_columns = lists_to_numpy(queries["tokens"]), lists_to_numpy(
            queries["open"]
        )
        for block, doc_id, offset, tokens, uncovered in zip(
            *columns_to_numpy(queries, "block", *_REGION), *list_columns
        ):
            query = UncoveredRegion(tokens, uncovered, width, threshold)
            rows = key_index.get_indexer(tokens)
            spans = list(region_index.spans_of(doc_id, offset, query))
            keys = _select_lookup_keys(
                query,
                block_counts[rows] * (earliest_ids[rows] < doc_id),
                block_set_hashes[rows],
            )
            if len(keys):
                newly_covered = uncovered[~query.is_open[uncovered]]
                region = doc_id, offset, len(tokens), tokens, uncovered
                results.append((*region, block, newly_covered, keys, spans))
            elif spans:
                results.append((doc_id, offset, 0, [], [], block, [], [], spans))
        return _to_arrow_table(results, schema)

    schema = _arrow_schema(_SEARCHED)
    key_window = Window.partitionBy("key")
    token_stats = block_index.select(
        "block",
        "key",
        count("*").over(key_window).alias("spread"),
        F.min("earliest").over(key_window).alias("earliest"),
        bit_xor(xxhash64("block")).over(key_window).alias("circle"),
    )
    return (
        regions.groupBy("block")
        .cogroup(token_stats.groupBy("block"))
        .applyInArrow(search_block, _SEARCHED)
    )


def _select_lookup_keys(
    query: UncoveredRegion, block_counts: np.ndarray, block_set_hashes: np.ndarray
) -> np.ndarray:
    """Select tokens that route the query to every other block containing a source.

    Uses the rarest tokens or the probe tokens, whichever has the smaller fan-out according to
    ``block_counts``. Tokens with equal ``block_set_hashes`` occur in the same blocks, so only one
    of them is kept.
    """
    options = []
    for is_selected in (
        query.rarest(block_counts),
        _probe_mask(query.is_open) & (block_counts > 0),
    ):
        positions = np.flatnonzero(is_selected)
        options.append(
            positions[np.unique(block_set_hashes[positions], return_index=True)[1]]
        )
    return query.tokens[
        min(options, key=lambda positions: block_counts[positions].sum())
    ]


def _replicate_to_blocks(askers: DataFrame, block_index: DataFrame) -> DataFrame:
    """Emit each query's id and ``size`` once per other ``block`` that contains one of its keys."""
    lookups = askers.selectExpr(
        *_REGION, "size", "block as own_block", "explode(keys) as key"
    )
    other_blocks = skew_join(lookups, block_index.hint("merge"), ["key"]).where(
        "block != own_block"
    )
    return materialize_step(other_blocks.select(*_REGION, "size", "block").distinct())


def _search_other_blocks(
    askers: DataFrame,
    visits: DataFrame,
    regions: DataFrame,
    width: int,
    threshold: float,
) -> DataFrame:
    """Find spans for the queries in ``askers`` in the blocks that ``visits`` routes them to.

    Blocks that receive many queries are replicated to reduce skew.
    """

    def search_block(block_regions, queries):
        if not len(queries):
            return schema.empty_table()
        region_index = _RegionIndex(block_regions, width, threshold)
        results = []
        list_columns = (
            lists_to_numpy(queries[name]) for name in ("tokens", "open", "closed")
        )
        for doc_id, offset, tokens, uncovered, newly_covered in zip(
            *columns_to_numpy(queries, *_REGION), *list_columns
        ):
            query = UncoveredRegion(tokens, uncovered, width, threshold)
            query.is_open[newly_covered] = False
            results += [
                (doc_id, *span) for span in region_index.spans_of(doc_id, offset, query)
            ]
        return _to_arrow_table(results, schema)

    schema = _arrow_schema(PASSAGES)
    group_keys = ["block", "copy"]
    num_replicas = F.ceil(F.sum("size") / parcels.SHARD_ENTRIES).alias("copies")
    replica_counts = visits.groupBy("block").agg(num_replicas)
    replicated_regions = join_summary(regions, replica_counts, ["block"]).selectExpr(
        *_REGION, "tokens", "block", "explode(sequence(0L, copies - 1)) as copy"
    )
    salted_queries = (
        join_summary(visits, replica_counts, ["block"])
        .withColumn("copy", pmod(xxhash64(*_REGION), "copies"))
        .join(
            askers.select(*_REGION, "tokens", "open", "closed").hint("merge"), _REGION
        )
    )
    return (
        replicated_regions.groupBy(group_keys)
        .cogroup(salted_queries.groupBy(group_keys))
        .applyInArrow(search_block, PASSAGES)
    )


class _RegionIndex:
    """Inverted index over regions concatenated in id order, keyed by each token's low 32 bits."""

    def __init__(self, regions: pa.Table, width: int, threshold: float):
        release_memory()
        self.width, self.threshold = width, threshold
        regions = regions.sort_by([(name, "ascending") for name in _REGION])
        self.doc_ids = regions["doc_id"].to_numpy()
        token_arrays = lists_to_numpy(regions["tokens"])
        self.tokens = np.concatenate(token_arrays)
        self.bounds = sizes_to_bounds(list(map(len, token_arrays)))
        self.owners = bounds_to_segment_ids(self.bounds)
        self.index = np.sort(self.tokens << 32 | np.arange(len(self.tokens)))
        positions = self.index % 2**32
        self.anchors = _select_anchors(
            self.index, region_ids := self.owners[positions], width
        )
        self.is_new = np.zeros(len(positions), bool)
        self.is_new[positions[find_run_bounds(self.index >> 32, region_ids)[:-1]]] = (
            True
        )
        self.has_repeats = ~np.logical_and.reduceat(self.is_new, self.bounds[:-1])
        # Single-hash Bloom filter that skips most index lookups for tokens absent from a region.
        self.may_hold = np.zeros(2 ** (len(self.tokens).bit_length() + 3), bool)
        self.may_hold[self._slots(self.tokens, self.owners)] = True

    def _slots(self, tokens: np.ndarray, regions: np.ndarray) -> np.ndarray:
        return (tokens + regions) & len(self.may_hold) - 1

    def _earlier(
        self, tokens: np.ndarray, doc_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        """Return the start and stop indices of each token's anchors in earlier documents."""
        cutoff = self.bounds[np.searchsorted(self.doc_ids, doc_ids)]
        return [
            np.searchsorted(self.anchors, tokens << 32 | position)
            for position in (0, cutoff)
        ]

    def spans_of(
        self, doc_id: int, offset: int, query: UncoveredRegion
    ) -> Iterator[tuple]:
        """Yield the query's similar spans, checking earlier regions in growing batches.

        Stops once no remaining candidate could match an uncovered token.
        """
        tokens = query.tokens
        is_uncovered = query.is_open
        was_uncovered = query.was_open
        probes = np.flatnonzero(_probe_mask(was_uncovered))
        entries = np.sort(tokens[probes] << 32 | probes)
        probes = _select_anchors(entries, np.zeros_like(entries), self.width) % 2**32
        cursors, stops = self._earlier(tokens[probes], doc_id)
        seen_pairs = np.empty(0, np.int64)
        batch_size = _TOKENS_AT_FIRST // len(tokens) + 1
        is_candidate = self.doc_ids < doc_id
        prev_num_uncovered = None
        while (
            sizes := np.minimum(stops - cursors, batch_size)
            * _probe_mask(is_uncovered)[probes]
        ).any():
            if prev_num_uncovered != (num_uncovered := np.count_nonzero(is_uncovered)):
                is_candidate = self._promising(query, is_candidate)
                prev_num_uncovered = num_uncovered
                if not is_candidate.any():
                    return
            positions = self.anchors[expand_ranges(cursors, sizes)] & 2**32 - 1
            pairs = self.owners[positions] << 32 | positions - np.repeat(
                probes, sizes
            ) + len(tokens)
            pairs = np.setdiff1d(pairs[is_candidate[pairs >> 32]], seen_pairs)
            regions = pairs >> 32
            shifts = pairs % 2**32 - len(tokens)
            for alignment in self._align(tokens, regions, shifts):
                for start, end, *match in self._verify(query, *alignment):
                    yield offset + start, offset + end, *match
            cursors = cursors + sizes
            seen_pairs = np.append(seen_pairs, pairs)
            batch_size = min(
                8 * batch_size, _TOKENS_AT_ONCE // np.count_nonzero(sizes) + 1
            )

    def _promising(
        self, query: UncoveredRegion, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Prune the candidate mask to regions with enough overlap to match an uncovered token."""

        def find_anchor_bounds(tokens, low, high):
            endpoints = self.bounds[[low, high]]
            return [
                np.searchsorted(self.anchors, tokens << 32 | position)
                for position in endpoints
            ]

        is_viable = np.zeros_like(is_candidate)
        candidate_ids = np.flatnonzero(is_candidate)
        low, high = candidate_ids[0], candidate_ids[-1] + 1
        starts, stops = find_anchor_bounds(query.tokens, low, high)
        useful_positions = np.flatnonzero(query.useful(starts < stops))
        stack = [(low, high, starts[useful_positions], stops[useful_positions])]
        while stack and len(useful_positions):
            low, high, starts, stops = stack.pop()
            if (stops - starts).sum() <= _TOKENS_AT_ONCE:
                source_positions = (
                    self.anchors[expand_ranges(starts, stops - starts)] & 2**32 - 1
                )
                sources = self.owners[source_positions].astype(np.min_scalar_type(high))
                order = np.argsort(sources, kind="stable")
                positions = np.repeat(useful_positions, stops - starts)
                is_viable[
                    query.promising(
                        sources[order], positions[order], source_positions[order]
                    )
                ] = True
            elif high - low > 1:
                halves = (low, (low + high) // 2), ((low + high) // 2, high)
                stack += [
                    (*half, *find_anchor_bounds(query.tokens[useful_positions], *half))
                    for half in halves
                ]
            else:
                is_viable[low] = True
        return is_viable & is_candidate

    def _align(
        self, tokens: np.ndarray, regions: np.ndarray, shifts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (row, position, source position) for tokens in range of each region."""
        left = self.bounds[regions]
        right = self.bounds[regions + 1]
        max_insertions = np.ceil((right - left) * (1 / self.threshold - 1)).astype(
            np.int64
        )
        query_starts = np.maximum(left - shifts - max_insertions, 0)
        sizes = np.minimum(right - shifts + max_insertions, len(tokens)) - query_starts
        # Deduplicate alignments: in a region without repeated tokens, all shifts match alike.
        unique_rows = find_run_bounds(
            regions, query_starts, sizes, shifts * self.has_repeats[regions]
        )[:-1]
        left, right, shifts, query_starts, sizes = np.stack(
            [left, right, shifts, query_starts, sizes]
        )[:, unique_rows]
        for start, stop in split_by_size(sizes, _TOKENS_AT_ONCE):
            rows = start + bounds_to_segment_ids(sizes_to_bounds(sizes[start:stop]))
            positions = expand_ranges(query_starts[start:stop], sizes[start:stop])
            aligned = np.clip(positions + shifts[rows], left[rows], right[rows] - 1)
            yield rows, positions, self._nearest(tokens[positions], aligned)

    def _nearest(self, tokens: np.ndarray, aligned: np.ndarray) -> np.ndarray:
        """Return each token's position nearest to ``aligned`` in that region, or -1 if absent."""
        source_positions = aligned.copy()
        mismatches = np.flatnonzero(self.tokens[aligned] != tokens)
        source_positions[mismatches] = -1
        mismatches = mismatches[
            self.may_hold[
                self._slots(tokens[mismatches], self.owners[aligned[mismatches]])
            ]
        ]
        mismatches = mismatches[
            np.argsort(tokens[mismatches] << 32 | aligned[mismatches])
        ]
        tokens = tokens[mismatches]
        aligned = aligned[mismatches]
        insertion_points = np.searchsorted(self.index, tokens << 32 | aligned)
        neighbors = (
            self.index.take([insertion_points - 1, insertion_points], mode="clip")
            & 2**32 - 1
        )
        is_match = (self.tokens[neighbors] == tokens) & (
            self.owners[neighbors] == self.owners[aligned]
        )
        left_dist, right_dist = np.where(
            is_match, abs(neighbors - aligned), len(self.tokens)
        )
        source_positions[mismatches] = np.where(
            is_match.any(axis=0), np.where(left_dist <= right_dist, *neighbors), -1
        )
        return source_positions

    def _verify(
        self,
        query: UncoveredRegion,
        rows: np.ndarray,
        positions: np.ndarray,
        source_positions: np.ndarray,
    ) -> Iterator[tuple]:
        """From each run of shared tokens, yield the longest span that meets the Jaccard threshold.

        The source span extends from the match of the first token to the match of the last. Yielded
        spans are marked as covered in ``query``. A known passage is only extended if its source
        extends by the same length, not by a phrase that occurs elsewhere in the source.
        """
        tokens = query.tokens
        is_uncovered = query.is_open
        was_uncovered = query.was_open
        bounds = find_run_bounds(
            rows,
            source_positions < 0,
            (source_positions - positions) * (source_positions >= 0),
        )
        is_shared = source_positions[bounds[:-1]] >= 0
        starts = bounds[:-1][is_shared]
        stops = bounds[1:][is_shared]
        last_reachable = _last_reachable_runs(
            starts, stops, rows[starts], self.threshold
        )
        query_starts = positions[starts]
        query_ends = positions[stops - 1] + 1
        cum_shared = sizes_to_bounds(stops - starts)
        source_starts = source_positions[starts]
        source_ends = source_positions[stops - 1] + 1
        cum_uncovered = sizes_to_bounds(is_uncovered)
        max_ends = query_ends[last_reachable]
        runs = np.flatnonzero(
            (max_ends - query_starts >= self.width)
            & (cum_uncovered[max_ends] > cum_uncovered[query_starts])
        )
        if not len(runs):
            return
        span_counts = last_reachable[runs] - runs + 1
        if has_repeats := not query.is_new.all():
            cum_query_only = sizes_to_bounds(
                query.is_new[positions] & (source_positions < 0)
            )
            source_only_at_start, source_only_at_end = self._foreign(
                tokens, source_starts, source_ends - 1
            )
        for start, stop in split_by_size(span_counts, _TOKENS_AT_ONCE):
            head = np.repeat(runs[start:stop], span_counts[start:stop])
            tail = (
                last_reachable[head]
                + head
                - expand_ranges(runs[start:stop], span_counts[start:stop])
            )
            query_lengths = query_ends[tail] - query_starts[head]
            source_lengths = source_ends[tail] - source_starts[head]
            intersection = np.minimum(
                cum_shared[tail + 1] - cum_shared[head], source_lengths
            )
            is_candidate = (
                intersection
                / np.maximum(query_lengths + source_lengths - intersection, 1)
                >= self.threshold
            )
            is_candidate &= (query_lengths == source_lengths) | (
                was_uncovered[query_starts[head]] == was_uncovered[query_ends[tail] - 1]
            )
            is_candidate &= np.minimum(query_lengths, source_lengths) >= self.width
            is_candidate &= (
                cum_uncovered[query_ends[tail]] > cum_uncovered[query_starts[head]]
            )
            head = head[is_candidate]
            tail = tail[is_candidate]
            if has_repeats:
                # Repeated tokens bias the estimate above. Tokens unique to one side count in full.
                num_distinct = query.distinct_in(query_starts[head], query_ends[tail])
                intersection = num_distinct - (
                    cum_query_only[stops[tail]] - cum_query_only[starts[head]]
                )
                union = (
                    num_distinct + source_only_at_end[tail] - source_only_at_start[head]
                )
                head, tail = np.stack([head, tail])[
                    :, intersection / union >= self.threshold
                ]
            for group_start, group_stop in pairwise(find_run_bounds(head).tolist()):
                query_start = query_starts[head[group_start]]
                source_start = source_starts[head[group_start]]
                end_runs = tail[group_start:group_stop]
                if len(
                    end_runs := end_runs[
                        cum_uncovered[query_ends[end_runs]] > cum_uncovered[query_start]
                    ]
                ):
                    lengths = (
                        query_ends[end_runs] - query_start,
                        source_ends[end_runs] - source_start,
                    )
                    similarities = _prefix_jaccards(
                        tokens[query_start:], self.tokens[source_start:], *lengths
                    )
                    for longest in np.flatnonzero(similarities >= self.threshold)[:1]:
                        query_end = query_ends[end_runs[longest]]
                        is_uncovered[query_start:query_end] = False
                        cum_uncovered = sizes_to_bounds(is_uncovered)
                        yield query_start, query_end, self.doc_ids[
                            self.owners[source_start]
                        ], similarities[longest]

    def _foreign(
        self, tokens: np.ndarray, *position_arrays: np.ndarray
    ) -> list[np.ndarray]:
        """Return the running count of distinct source tokens not in ``tokens`` at each position.

        All position arrays must refer to the same regions, element by element.
        """
        regions, rows = np.unique(self.owners[position_arrays[0]], return_inverse=True)
        starts = self.bounds[regions]
        sizes = self.bounds[regions + 1] - self.bounds[regions]
        region_positions = expand_ranges(starts, sizes)
        counts = sizes_to_bounds(
            self.is_new[region_positions]
            & ~pd.Index(self.tokens[region_positions]).isin(tokens)
        )
        return [
            counts[positions + (sizes_to_bounds(sizes)[:-1] - starts)[rows]]
            for positions in position_arrays
        ]


def _prefix_jaccards(
    tokens: np.ndarray,
    source_tokens: np.ndarray,
    lengths: np.ndarray,
    source_lengths: np.ndarray,
) -> np.ndarray:
    """Compute the Jaccard similarity of the two token prefixes for each pair of lengths."""
    prefix = tokens[: lengths.max()]
    source_prefix = source_tokens[: source_lengths.max()]
    codes, uniques = pd.factorize(np.concatenate([prefix, source_prefix]))
    first_positions = np.full((2, len(uniques)), len(codes))
    for side_positions, side_codes in zip(
        first_positions, (codes[: len(prefix)], codes[len(prefix) :])
    ):
        np.minimum.at(side_positions, side_codes, np.arange(len(side_codes)))
    similarities = []
    batch_size = _TOKENS_AT_ONCE // len(uniques) + 1
    for start in range(0, len(lengths), batch_size):
        in_query = first_positions[0] < lengths[start : start + batch_size, None]
        in_source = (
            first_positions[1] < source_lengths[start : start + batch_size, None]
        )
        similarities.append(
            (in_query & in_source).sum(axis=1) / (in_query | in_source).sum(axis=1)
        )
    return np.concatenate(similarities)
