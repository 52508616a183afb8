"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF word shingles.

Signatures follow Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010),
and are split into LSH bands. Texts that share a band are candidates, and each edge is verified
exactly. Buckets are never exploded into all pairs: members are first compared with one leader,
which resolves a cluster of near-duplicates in linear time, and any that remain unconnected are
compared block by block within tasks.

TF-IDF alone can miss large clusters of near-duplicates: the larger the cluster, the lower the
weight of its shared text relative to each member's edits. Texts are therefore also compared by raw
shingle counts.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wickline.llm import parcels
from wickline.llm.arrays import (
    sizes_to_bounds,
    columns_to_numpy,
    lists_to_numpy,
    lookup_sorted,
    splitmix64,
    bounds_to_segment_ids,
    split_text_batches,
)
from wickline.llm.components import (
    LINKS,
    find_connected_components,
    build_star_edges,
    with_component,
)
from wickline.llm.frames import (
    estimate_word_count,
    deduplicate_by_id,
    materialize_step,
    select_texts,
    exclude_ids,
)
from wickline.llm.words import SHINGLE_WORDS, shingles
from wickline.operators.joins import join_summary, skew_join

# Weights are fixed-point integers with this scale, so their sums are exact.
WEIGHT_SCALE = 2**16
# Target size of the blocks that one task compares, in texts and in shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 250_000
# Components with at least this many texts get dedicated blocks, not compared with each other.
_OWN_BLOCKS_FROM = 32
# Sentinel key for each text's total shingle count, so the total is returned with the shared keys.
_ALL_SHINGLES = 0
_SAMPLED_AT_ONCE = 256
# Lookup table from 16 random bits to a Gamma(2, 1) value, by inverting the CDF on a fine grid.
_GRID = np.linspace(0, 16, 2**16)
_GAMMA_QUANTILES = np.interp(
    (np.arange(2**16) + 0.5) / 2**16, 1 - (1 + _GRID) * np.exp(-_GRID), _GRID
).astype(np.float32)


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = 25,
    band_rows: int = 5,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each document.

    ``class_id`` is the minimum id in the connected component, and ``kept`` marks that document.

    Texts are connected if they are identical, or if their similarity is at least ``threshold``
    under either of two weightings. A shingle's weight is its count times
    ``1 + ln((1 + texts) / (1 + document frequency))``, computed over distinct texts, or its raw
    count, so that adding duplicates never removes an edge. Case and whitespace are ignored. The
    default bands miss one in 20,000 pairs at a similarity of 0.8.

    A text shorter than a shingle is treated as one shingle. Texts with no words match only
    identical texts, and null texts match nothing. Texts are never truncated. Rows with a null id
    are dropped, and the rest are deduplicated by id. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    docs = deduplicate_by_id(select_texts(docs))
    digests = materialize_step(
        docs.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    )
    canonical_ids = (
        digests.dropna().groupBy("digest").agg(F.min("doc_id").alias("original"))
    )
    id_map = materialize_step(
        skew_join(digests, canonical_ids, ["digest"], "left").drop("digest")
    )
    unique_docs = exclude_ids(docs, id_map.filter("doc_id != original"))

    text_count = id_map.filter("doc_id = original").count()
    components = None
    for vectors in _weighted_vectors(unique_docs, text_count, shingle_words, threshold):
        components = _merge_similar_groups(
            materialize_step(_with_lsh_buckets(vectors, bands, band_rows)),
            components,
            threshold,
        )

    members = id_map.withColumn("original", coalesce("original", "doc_id"))
    return with_component(members, components, "original", "class_id").select(
        "doc_id", "class_id", (col("doc_id") == col("class_id")).alias("kept")
    )


def weighted_minhash_signatures(
    keys: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Compute ``count`` hashes whose collision probability is the weighted Jaccard similarity."""
    seeds = splitmix64(np.arange(count))
    sample_idx = np.arange(count)
    min_log_a = np.full(count, np.inf)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(keys), _SAMPLED_AT_ONCE):
        chunk = slice(start, start + _SAMPLED_AT_ONCE)
        hashes = splitmix64(keys[chunk])
        # In the paper's notation, r and c are Gamma(2, 1), and beta is uniform.
        bits = splitmix64(seeds[:, None] ^ hashes).view(np.uint16)
        beta, *uniforms = ((bits[:, i::4] + np.float32(0.5)) / 2**16 for i in range(3))
        r = _GAMMA_QUANTILES.take(bits[:, 3::4])
        c = -np.log(uniforms[0] * uniforms[1])
        t = np.floor(np.log(weights[chunk]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        candidates = hashes[min_idx] + t[sample_idx, min_idx].astype(np.int64).view(
            np.uint64
        )
        samples = np.where(log_a[sample_idx, min_idx] < min_log_a, candidates, samples)
        min_log_a = np.minimum(log_a[sample_idx, min_idx], min_log_a)
    return splitmix64(samples ^ seeds)


def _merge_similar_groups(
    vectors: DataFrame, components: DataFrame | None, threshold: float
) -> DataFrame:
    """Find connected components of similar vectors, merged with any existing ``components``."""
    members = materialize_step(_non_leader_members(vectors))
    edges = _links_to_leaders(members, vectors, threshold)
    components = find_connected_components(
        edges if components is None else components.unionByName(edges)
    )
    unresolved = materialize_step(_unresolved_members(members, components, threshold))
    if unresolved.isEmpty():
        return components
    return find_connected_components(
        components.union(_links_among(unresolved, vectors, threshold))
    )


def _weighted_vectors(
    docs: DataFrame, text_count: int, shingle_words: int, threshold: float
) -> list[DataFrame]:
    """Build two sets of sparse vectors, one weighted by raw counts and one by TF-IDF.

    Each row has a text's shared ``keys``, their ``weights``, and its ``shared`` and ``private``
    weight totals. Private shingles occur in no other text and cannot match, so only their total is
    kept. Texts whose shared fraction of the weight is below the threshold cannot match any other
    text and are dropped.
    """

    def count_terms(batches):
        for batch in split_text_batches(batches):
            hashes, bounds = shingles(batch["text"], shingle_words)
            doc_ids = batch["doc_id"].to_numpy()
            rows = bounds_to_segment_ids(bounds)
            doc_term_keys = hashes + rows.view(np.uint64)
            _, indices, counts = np.unique(
                doc_term_keys, return_index=True, return_counts=True
            )
            yield pa.table(
                {
                    "key": np.append(
                        hashes[indices].view(np.int64), [_ALL_SHINGLES] * len(batch)
                    ),
                    "doc_id": np.append(doc_ids[rows[indices]], doc_ids),
                    "uses": np.append(counts, np.diff(bounds)),
                }
            )

    def compute_idf(doc_freq: Column) -> Column:
        return F.round(
            (1 + log((1 + text_count) / (1 + doc_freq))) * WEIGHT_SCALE
        ).cast("long")

    shards = parcels.shard_count(docs.sparkSession, estimate_word_count(docs))
    sorted_docs = docs.sortWithinPartitions("doc_id")
    schema = "key long, doc_id long, uses long"
    entries = materialize_step(
        parcels.find_shared_entries(sorted_docs, count_terms, shards, schema)
    )
    is_total = col("key") == _ALL_SHINGLES
    totals = entries.filter(is_total).select("doc_id", col("uses").alias("all_uses"))
    entries = entries.filter(~is_total)
    idf_by_key = entries.groupBy("key").agg(compute_idf(F.count("*")).alias("idf"))
    # Shared shingles have a lower IDF than private ones, so raw counts can safely prune most texts.
    candidates = (
        entries.groupBy("doc_id")
        .agg(F.sum("uses").alias("uses"))
        .join(totals, "doc_id")
        .filter(col("uses") / col("all_uses") >= threshold)
        .select("doc_id", (col("all_uses") - col("uses")).alias("private_uses"))
    )
    doc_terms = materialize_step(
        skew_join(join_summary(entries, candidates, ["doc_id"]), idf_by_key, ["key"])
        .groupBy("doc_id", "private_uses")
        .agg(sort_array(collect_list(struct("key", "uses", "idf"))).alias("terms"))
    )

    def build_vectors(weight_fn: Callable[[Column], Column]) -> DataFrame:
        weights = transform("terms", lambda term: term["uses"] * weight_fn(term["idf"]))
        return doc_terms.select(
            "doc_id",
            aggregate(weights, lit(0).cast("long"), lambda acc, x: acc + x).alias(
                "shared"
            ),
            (col("private_uses") * weight_fn(compute_idf(lit(1)))).alias("private"),
            col("terms.key").alias("keys"),
            weights.alias("weights"),
        ).filter(col("shared") / (col("shared") + col("private")) >= threshold)

    return [
        build_vectors(lambda idf: lit(WEIGHT_SCALE)),
        build_vectors(lambda idf: idf),
    ]


def _with_lsh_buckets(vectors: DataFrame, bands: int, band_rows: int) -> DataFrame:
    """Add an LSH bucket per band. The private weight is hashed as one shingle unique to the text."""

    def hash_bands(batches):
        for batch in batches:
            doc_ids, private_weights = columns_to_numpy(batch, "doc_id", "private")
            rows = zip(
                lists_to_numpy(batch["keys"]),
                lists_to_numpy(batch["weights"]),
                doc_ids,
                private_weights,
            )
            buckets = []
            for keys, weights, doc_id, private_weight in rows:
                if private_weight:
                    keys = np.append(keys, doc_id)
                    weights = np.append(weights, private_weight)
                signature = weighted_minhash_signatures(
                    keys, weights, bands * band_rows
                )
                buckets.append(
                    signature.reshape(bands, band_rows).sum(axis=1).view(np.int64)
                )
            yield batch.append_column(
                "buckets", pa.array(buckets, pa.list_(pa.int64()))
            )

    banded = vectors.mapInArrow(
        hash_bands,
        "doc_id long, shared long, private long, keys array<long>, weights array<long>,"
        " buckets array<long>",
    )
    return banded.withColumn("size", size("keys"))


def _non_leader_members(vectors: DataFrame) -> DataFrame:
    """Return bucket members except the ``leader``, which has the lowest private-to-shared ratio."""
    sort_key = struct((col("private") / col("shared")).alias("oddness"), "doc_id")
    bucket = explode("buckets").alias("bucket")
    members = vectors.select("doc_id", "shared", "private", "size", bucket)
    leaders = members.groupBy("bucket").agg(F.min(sort_key).alias("leader"))
    return skew_join(members, leaders, ["bucket"]).filter("doc_id != leader.doc_id")


def _links_to_leaders(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def alias_vectors(side: str) -> DataFrame:
        exprs = (f"{name} as {side}_{name}" for name in ("keys", "weights"))
        return vectors.selectExpr(
            f"doc_id as {side}", f"shared + private as {side}_total", *exprs
        )

    def verify_pairs(batches):
        for batch in batches:
            names = ("node_keys", "node_weights", "parent_keys", "parent_weights")
            pairs = zip(*(lists_to_numpy(batch[name]) for name in names))
            min_weights = (
                np.minimum(lookup_sorted(*parent, keys), weights)
                for keys, weights, *parent in pairs
            )
            intersection = np.array([weights.sum() for weights in min_weights])
            union = (
                sum(columns_to_numpy(batch, "node_total", "parent_total"))
                - intersection
            )
            yield batch.select(["node", "parent"]).filter(
                intersection / union >= threshold
            )

    pairs = members.selectExpr("doc_id as node", "leader.doc_id as parent").distinct()
    pairs = skew_join(
        pairs.join(alias_vectors("node"), "node"), alias_vectors("parent"), ["parent"]
    )
    return pairs.mapInArrow(verify_pairs, LINKS)


def _unresolved_members(
    members: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return members of multi-component buckets that could still match another member."""
    members = with_component(members, components, "doc_id", "group")
    is_mixed = (F.min("group") != F.max("group")).alias("is_mixed")
    buckets = members.groupBy("bucket").agg(is_mixed, F.min("private").alias("least"))
    max_similarity = col("shared") / (col("shared") + col("private") + col("least"))
    return (
        skew_join(members, buckets.filter("is_mixed"), ["bucket"])
        .filter(max_similarity >= threshold)
        .select("bucket", "doc_id", "group", "size", "leader")
    )


def _links_among(members: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare all unconnected texts that share a bucket, one block pair per task.

    The blocking key (``party``) is the text's component if that is large, and otherwise its
    top-ranked leader. Each pair of keys is compared once, however many buckets they share.
    """
    docs = members.groupBy("doc_id", "group", "size").agg(
        F.min("leader")["doc_id"].alias("leader")
    )
    docs = materialize_step(docs)
    is_large_component = (F.count("*") >= _OWN_BLOCKS_FROM).alias("is_linked")
    representative_id = when(col("is_linked"), col("group")).otherwise(col("leader"))
    docs = skew_join(docs, docs.groupBy("group").agg(is_large_component), ["group"])
    docs = docs.withColumn(
        "party", struct("is_linked", representative_id.alias("founder"))
    )
    num_blocks = ceil(
        greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)
    )
    docs = materialize_step(
        skew_join(
            docs, docs.groupBy("party").agg(num_blocks.alias("blocks")), ["party"]
        )
    )

    blocking_keys = members.select("bucket", "doc_id").join(docs, "doc_id")
    blocking_keys = blocking_keys.select("bucket", "party", "blocks").distinct()
    candidate_blocks = (
        skew_join(
            blocking_keys.drop("blocks"),
            blocking_keys.withColumnRenamed("party", "other"),
            ["bucket"],
        )
        .filter("party != other or not party.is_linked")
        .drop("bucket")
        .distinct()
        .select("party", "other", explode(sequence(lit(1), "blocks")).alias("block"))
        .select("party", struct(col("other").alias("party"), "block").alias("other"))
    )
    block_id = (pmod(xxhash64("doc_id"), "blocks") + 1).alias("block")
    assignments = skew_join(
        docs.withColumn("own", struct("party", block_id)), candidate_blocks, ["party"]
    )
    assignments = assignments.select(
        "doc_id",
        "group",
        sort_array(array("own", "other")).cast("string").alias("meeting"),
        (col("own") <= col("other")).alias("is_left"),
        (col("own") >= col("other")).alias("is_right"),
    )
    terms = vectors.selectExpr("doc_id", "shared + private as total", "keys", "weights")
    return (
        assignments.join(terms, "doc_id")
        .groupBy("meeting")
        .applyInArrow(lambda block_pair: _compare_blocks(block_pair, threshold), LINKS)
    )


def _compare_blocks(texts: pa.Table, threshold: float) -> pa.Table:
    """Return spanning edges between the components of similar texts in the left and right blocks."""
    components, totals, is_left, is_right = columns_to_numpy(
        texts, "group", "total", "is_left", "is_right"
    )
    keys = lists_to_numpy(texts["keys"])
    weights = lists_to_numpy(texts["weights"])
    right = np.flatnonzero(is_right)
    matches = np.zeros((len(texts), len(right)), bool)
    if len(right):
        vocab, inverse = np.unique(
            np.concatenate([keys[i] for i in right]), return_inverse=True
        )
        right_weights = np.concatenate([weights[i] for i in right])
        starts = sizes_to_bounds([len(keys[i]) for i in right])[:-1]
        for left in np.flatnonzero(is_left):
            vocab_idx = np.minimum(np.searchsorted(vocab, keys[left]), len(vocab) - 1)
            in_vocab = vocab[vocab_idx] == keys[left]
            dense = np.zeros(len(vocab), np.int64)
            dense[vocab_idx[in_vocab]] = weights[left][in_vocab]
            intersection = np.add.reduceat(
                np.minimum(dense[inverse], right_weights), starts
            )
            matches[left] = (
                intersection / (totals[left] + totals[right] - intersection)
                >= threshold
            )
    left_idx, right_idx = np.nonzero(matches)
    return build_star_edges(components[left_idx], components[right[right_idx]])
