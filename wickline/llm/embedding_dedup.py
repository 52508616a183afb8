"""Near-duplicate embedding detection: prefilter on binary codes, then verify with exact cosines.

Random-hyperplane LSH assigns vectors to buckets of bounded size, using enough hash tables to reach
the target recall. Only the binary codes are shuffled to the buckets, where a pair is pruned if the
upper confidence bound of its estimated cosine similarity is below the threshold. Full vectors are
joined back and compared only for the remaining candidate pairs. Tasks emit edge counts and spanning
edges, never the full list of pairs.

A large cluster of near-duplicates would still have quadratic cost. However, vectors within half the
threshold angle of a leader form a clique, so their edges are counted without pairwise comparison.
"""

from dataclasses import dataclass, field
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickline.llm.arrays import columns_to_numpy, lists_to_numpy
from wickline.llm.binary_codes import Quantizer, estimate_inner_products
from wickline.llm.components import (
    find_connected_components,
    build_star_edges,
    with_component,
)
from wickline.llm.frames import deduplicate_by_id, materialize_step
from wickline.operators.joins import join_summary, skew_join

# Target rows per bucket. Buckets more than twice this size are split into blocks for comparison.
BUCKET_ROWS = 1024
# Tolerance that exceeds the floating-point error of a cosine similarity.
_ROUNDING = 1e-9
_BUCKET = ["dimensions", "table", "bucket"]
_CELL = [*_BUCKET, "low_block", "high_block"]


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.9999,
    deviations: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the minimum id in its
    component) and ``kept``.

    Two ``embedding`` values are linked only if their double-precision cosine similarity is at least
    ``threshold``. A pair exactly at the threshold shares a bucket with probability ``recall``,
    regardless of the data. Confidence bounds are ``deviations`` standard errors from the estimate.

    Identical vectors are deduplicated before comparison. Vectors that are null, empty or zero, or
    contain a null or non-finite element, are never linked, nor are vectors of different lengths.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vector = when(is_finite & exists(vector, lambda x: x != 0), vector).alias(
        "embedding"
    )
    rows = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), valid_vector), "vec_id"
    )
    distinct = rows.dropna().groupBy("embedding")
    distinct = materialize_step(
        distinct.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    bits, tables = choose_lsh_params(distinct.count(), threshold, recall)
    search = _SimilaritySearch(threshold, deviations, seed, bits, tables)
    index = materialize_step(
        distinct.mapInArrow(
            search.index,
            "embedding array<double>, node long, copies long, dimensions long, code binary,"
            " factors array<float>, buckets array<long>",
        )
    )
    cliques = materialize_step(_find_cliques(index, threshold))
    cell_rows = _cells(join_summary(index, cliques.drop("copies"), ["node"], "left"))
    candidates = cell_rows.groupBy(*_CELL).applyInArrow(
        lambda cell: search.screen(cell), cell_rows.schema
    )
    edges = materialize_step(
        candidates.join(index.select("node", "copies", "embedding", "buckets"), "node")
        .groupBy(*_CELL)
        .applyInArrow(
            lambda cell: search.link(cell), "node long, parent long, links long"
        )
        .union(_count_clique_edges(cliques))
    )

    representatives = distinct.select("embedding", "node", "copies")
    members = skew_join(rows, representatives, ["embedding"], "left").drop("embedding")
    members = members.withColumn("node", coalesce("node", "vec_id"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    members = skew_join(members, link_counts, ["node"], "left").fillna(
        {"links": 0, "copies": 1}
    )
    return with_component(
        members, find_connected_components(edges), "node", "component_id"
    ).select(
        "vec_id",
        (col("links") + col("copies") - 1).alias("n_links"),
        "component_id",
        (col("vec_id") == col("component_id")).alias("kept"),
    )


def choose_lsh_params(
    n_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the hyperplanes per table and table count for the target bucket size and recall."""
    bits = max(ceil(log2(max(n_vectors, 1) / BUCKET_ROWS)), 2)
    collision_probability = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - collision_probability))


def _explode_lsh_buckets(index: DataFrame, *columns: str) -> DataFrame:
    table_buckets = posexplode("buckets").alias("table", "bucket")
    return index.select("node", "dimensions", *columns, table_buckets)


def _find_cliques(index: DataFrame, threshold: float) -> DataFrame:
    """Find vectors within half the threshold angle of an oversized bucket's leader (``clique``)."""

    @arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = map(np.stack, zip(lists_to_numpy(vectors), lists_to_numpy(centres)))
        return pa.array(
            [_cosine_similarities(pair, [0], [1])[0] for pair in pairs], pa.float64()
        )

    def choose_leader(column: str) -> Column:
        return min_by(column, xxhash64(column)).alias("clique")

    bucket_stats = (
        _explode_lsh_buckets(index)
        .groupBy(*_BUCKET)
        .agg(choose_leader("node"), count("*").alias("rows"))
    )
    assignments = join_summary(
        _explode_lsh_buckets(index),
        bucket_stats.filter(col("rows") > 2 * BUCKET_ROWS),
        _BUCKET,
    )
    assignments = assignments.groupBy("node").agg(choose_leader("clique"))
    members = materialize_step(
        join_summary(index.select("node", "copies", "embedding"), assignments, ["node"])
    )
    centres = members.selectExpr("node as clique", "embedding as centre")
    return (
        skew_join(members, centres, ["clique"])
        .filter(
            cosine_similarity("embedding", "centre")
            > cos(acos(threshold) / 2) + _ROUNDING
        )
        .select("node", "clique", "copies")
    )


def _count_clique_edges(cliques: DataFrame) -> DataFrame:
    sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    return skew_join(cliques, sizes, ["clique"]).selectExpr(
        "node", "clique", "size - copies"
    )


def _cells(index: DataFrame) -> DataFrame:
    """Assign each code to its comparison cells: whole buckets, or block pairs of oversized buckets.

    The largest clique in an oversized bucket occupies the last blocks, which are never paired with
    each other.
    """
    bucket_rows = _explode_lsh_buckets(index, "clique", "code", "factors")
    clique_size = when(col("clique").isNull(), 0).otherwise(col("count")).alias("rows")
    oversized_buckets = (
        bucket_rows.groupBy(*_BUCKET, "clique")
        .count()
        .groupBy(*_BUCKET)
        .agg(
            F.sum("count").alias("rows"),
            F.max(struct(clique_size, "clique")).alias("main"),
        )
        .filter(col("rows") > 2 * BUCKET_ROWS)
        .select(
            *_BUCKET,
            col("main.clique").alias("main"),
            F.ceil(col("main.rows") / (2 * BUCKET_ROWS)).alias("main_blocks"),
            F.ceil((col("rows") - col("main.rows")) / (2 * BUCKET_ROWS)).alias(
                "blocks"
            ),
        )
    )
    is_main = col("clique") == col("main")
    node_hash = xxhash64("node")
    main_block = col("blocks") + pmod(node_hash, "main_blocks")
    n_replicas = col("blocks") + when(is_main, 0).otherwise(col("main_blocks"))
    return (
        join_summary(bucket_rows, oversized_buckets, _BUCKET, "left")
        .fillna({"blocks": 1, "main_blocks": 0})
        .filter("blocks > 0")
        .withColumn(
            "block", when(is_main, main_block).otherwise(pmod(node_hash, "blocks"))
        )
        .withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("main", "main_blocks", "blocks", "other")
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side steps of the search: indexing, candidate filtering and verification."""

    threshold: float
    deviations: float
    seed: int
    bits: int
    tables: int
    _quantizers: dict[int, Quantizer] = field(default_factory=dict)

    def index(self, batches):
        """Add binary codes, correction factors and LSH buckets to each vector."""
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for dimensions in np.unique(lengths).tolist():
                same_length_rows = batch.filter(lengths == dimensions)
                for start in range(0, len(same_length_rows), BUCKET_ROWS):
                    yield self._indexed(
                        same_length_rows.slice(start, BUCKET_ROWS), dimensions
                    )

    def screen(self, cell: pa.Table) -> pa.Table:
        """Filter a cell to rows in at least one candidate pair, based on their binary codes."""
        cell = cell.sort_by("node")
        is_candidate = np.zeros(len(cell), bool)
        for rows in self._open_pairs(cell):
            is_candidate[rows] = True
        return cell.filter(is_candidate)

    def link(self, cell: pa.Table) -> pa.Table:
        """Return each linked vector's link count and minimum reachable node id within the cell."""
        cell = cell.sort_by("node")
        left, right = self._open_pairs(cell)
        # Count each pair only in the first hash table where it collides.
        for earlier_buckets in _to_matrix(cell["buckets"]).T[
            : cell["table"][0].as_py()
        ]:
            is_new = earlier_buckets[left] != earlier_buckets[right]
            left, right = left[is_new], right[is_new]
        is_link = (
            _cosine_similarities(_to_matrix(cell["embedding"]), left, right)
            >= self.threshold
        )
        left, right = left[is_link], right[is_link]

        nodes, copies = columns_to_numpy(cell, "node", "copies")
        link_counts = np.bincount(left, copies[right], len(cell))
        link_counts = link_counts + np.bincount(right, copies[left], len(cell))
        parents = nodes.copy()
        children, roots = columns_to_numpy(
            build_star_edges(left, right), "node", "parent"
        )
        parents[children] = nodes[roots]
        edges = pa.table(
            {"node": nodes, "parent": parents, "links": link_counts.astype(np.int64)}
        )
        return edges.filter(link_counts > 0)

    def _quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self._quantizers:
            self._quantizers[dimensions] = Quantizer(dimensions, self.seed)
        return self._quantizers[dimensions]

    def _indexed(self, batch: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
        vectors = _rescale(_to_matrix(batch["embedding"]))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        codes, factors = self._quantizer(dimensions).encode(unit_vectors)
        planes = np.random.default_rng(self.seed).normal(
            size=(dimensions, self.tables * self.bits)
        )
        sign_bits = (unit_vectors @ planes > 0).reshape(
            len(batch), self.tables, self.bits
        )
        index_columns = {
            "dimensions": np.full(len(batch), dimensions),
            "code": list(map(bytes, codes)),
            "factors": list(factors),
            "buckets": list(sign_bits @ (1 << np.arange(self.bits))),
        }
        return pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | index_columns
        )

    def _open_pairs(self, cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row index pairs whose upper confidence bound reaches the threshold.

        Pairs within the same clique are excluded.
        """
        quantizer = self._quantizer(cell["dimensions"][0].as_py())
        codes = np.frombuffer(b"".join(cell["code"].to_pylist()), np.uint8).reshape(
            len(cell), -1
        )
        factors = _to_matrix(cell["factors"])
        decoded = quantizer.decode(codes, factors)
        std_error = quantizer.standard_error(
            factors.min(axis=1), factors.min(), self.threshold
        )
        cutoffs = (self.threshold - self.deviations * std_error).astype(np.float32)

        block, low, high = columns_to_numpy(cell, "block", "low_block", "high_block")
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        is_candidate = (
            estimate_inner_products(decoded[left], decoded[right])
            >= cutoffs[left, None]
        )
        clique = cell["clique"].combine_chunks().dictionary_encode().indices
        is_candidate &= clique.fill_null(-1).to_numpy()[left, None] != clique.fill_null(
            -2
        ).take(right)
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if low[0] == high[0] else is_candidate
        )
        return left[rows], right[columns]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(lists).combine_chunks().flatten()
    return flat.to_numpy().reshape(len(lists), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors losslessly by powers of two to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    vectors = _rescale(vectors)
    dot_products = np.empty(len(left))
    chunk_size = max(2**16 // vectors.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        dot_products[chunk] = np.einsum(
            "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
        )
    norms = np.linalg.norm(vectors, axis=1)
    return dot_products / (norms[left] * norms[right])
