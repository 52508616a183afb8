"""An interpolated modified Kneser-Ney word trigram model whose counts stay sharded in Spark.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Let ``lift`` be the ratio of an observed n-gram's probability to its backoff
probability. A word's log probability then decomposes into terms that can be looked up separately:

    log p(w | u v) = log p(w) + log backoff(v) + log lift(v w) + log backoff(u v) + log lift(u v w)

The first two terms depend on a single word. The rest are sharded by word pair. Each trigram of a
document is therefore sent only to the shard of ``u v``, which also supplies ``lift(u v)`` for the
previous word, and only per-document sums are shuffled back.

The vocabulary grows with the corpus. The most frequent words would be hot join keys, so they are
broadcast (``shipped``) and assigned IDs by rank. The remaining, rare words get the subsequent IDs
in a table that is joined with the texts once. All later steps read the texts as these compact IDs.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from wickline.llm import parcels
from wickline.llm.arrays import (
    sizes_to_bounds,
    columns_to_numpy,
    lookup_sorted,
    bounds_to_segment_ids,
    release_memory,
    find_run_bounds,
    split_text_batches,
)
from wickline.llm.frames import (
    estimate_word_count,
    uniform_hash,
    lookup_by_index,
    materialize_step,
    materialize_result,
    stored_meanwhile,
    select_texts,
    sanitize_text,
)
from wickline.llm.words import split_words
from wickline.operators.joins import skew_join, union_all

START, END, UNKNOWN, FIRST_WORD = range(4)
# A block of encoded texts. ``log_p`` sums the context-independent terms of each text's rare words.
_NUMBERED = "doc_id array<long>, length array<long>, log_p array<long>, words binary"
# Per-word statistics: the number of bigrams starting with the word that have a continuation count
# of 1, 2, 3, 4 or higher, the sum of those counts, and the number of bigrams ending in the word.
_TALLIES = [
    "after_1",
    "after_2",
    "after_3",
    "after_4",
    "after_more",
    "total",
    "preceding",
]
_COUNTS = ["key", "word", "count", "continuations"]
# Discounts for counts 0, 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])
# Fixed-point unit for log probabilities, which makes their sums independent of summation order.
_LOG_UNIT = 2.0**-16
# Fraction of documents sampled to estimate the load per shard when planning tasks.
_LOAD_SAMPLE = 0.02
# Number of words or n-grams smoothed per chunk. Each needs about twenty temporary values.
_SMOOTHED_AT_ONCE = 2**15


@dataclass(frozen=True)
class SmoothingParams:
    """Unsharded model parameters: discounts, totals, and broadcast word statistics (``tallies``).

    The statistics decrease with rank, so they are stored in chunks, each in its smallest dtype.
    """

    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    bigrams: int
    freed_per_word: float
    unknown_words: int
    tallies: list[np.ndarray]

    def shipped_tallies(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the IDs and statistics of the broadcast words in chunks."""
        for start, tallies in zip(
            sizes_to_bounds([len(part.T) for part in self.tallies]), self.tallies
        ):
            yield start + np.arange(len(tallies.T)), tallies.astype(np.int64)

    def lower_orders(
        self, word_ids: np.ndarray, tallies: np.ndarray
    ) -> list[np.ndarray]:
        """Return each word's unigram probability, context total and context discount mass."""
        bigrams, (total, preceding) = tallies[:5], tallies[5:]
        discounted = preceding - _discount(self.unigram_discounts, preceding)
        # START is never predicted, so it gets probability 1 where it only pads the last bigram.
        unigram = np.where(
            word_ids == START,
            1,
            (discounted + self.freed_per_word) / max(self.bigrams, 1),
        )
        discount_mass = (
            _discount(self.bigram_discounts, np.arange(1, 6))[:, None] * bigrams
        ).sum(axis=0)
        return [unigram, np.maximum(total, 1), np.where(total > 0, discount_mass, 1)]

    def word_terms(self, word_ids: np.ndarray, tallies: np.ndarray) -> np.ndarray:
        """Return fixed-point ``log p(w) + log backoff(w)``; w is also the next word's context."""
        unigram, total, discount_mass = self.lower_orders(word_ids, tallies)
        words_per_id = np.where(word_ids == UNKNOWN, self.unknown_words + 1, 1)
        return _to_log_units(np.log(unigram / words_per_id * discount_mass / total))


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model. ``counts`` holds packed n-grams, sharded by their leading pair's ``key``.

    A trigram entry has its last ``word``, its ``count`` and ``continuations``, the number of
    distinct words preceding its last two. A bigram entry has word START, count 0 and the number of
    distinct words preceding it. ``rare_words`` has the ID (``number``) and ``log_p`` of each known
    word outside the broadcast vocabulary (``shipped``), and ``rare_tallies`` has their packed
    statistics for the shards that need them. Both are None if there are no rare words.
    """

    shipped: np.ndarray
    smoothing: SmoothingParams
    counts: DataFrame
    shards: int
    rare_words: DataFrame | None = None
    rare_tallies: DataFrame | None = None
    rare_count: int = 0

    @property
    def base(self) -> int:
        """The number of word IDs. A word pair's key is ``first * base + second``."""
        return FIRST_WORD + len(self.shipped) + self.rare_count


def fit_trigram_model(
    train_df: DataFrame, max_broadcast_words: int = 250_000
) -> TrigramModel:
    """Fit a trigram model on the ``text`` column without pruning.

    Case and punctuation are preserved. The vocabulary contains every word that occurs at least
    twice. Singletons model unseen words: they map to one unknown token and share its probability
    equally. At most ``max_broadcast_words`` are broadcast and the rest are joined; this limit does
    not affect results. Null texts are treated as empty, and duplicate rows are counted each time.
    """
    texts = train_df.select(lit(0).cast("long").alias("doc_id"), sanitize_text())
    shards = parcels.shard_count(texts.sparkSession, 1.5 * estimate_word_count(texts))
    with stored_meanwhile(_count_words(texts, shards)) as word_counts:
        shipped, rare, num_known, num_unknown = _split_vocabulary(
            word_counts, max_broadcast_words, shards
        )
    size = FIRST_WORD + len(shipped)
    base = FIRST_WORD + num_known
    with _scoped_broadcast(texts.sparkSession, shipped) as vocab_bc:
        counts = materialize_result(
            lambda: _count_ngrams(
                materialize_result(_encode_texts, texts, vocab_bc, rare), base, shards
            )
        )
    with stored_meanwhile(_aggregate_word_stats(counts, base)) as tallies:
        smoothing = _fit_smoothing(counts, tallies, size, num_known, num_unknown)
        if rare is None:
            return TrigramModel(shipped, smoothing, counts, shards)
        rare_stats = tallies.where(col("key") >= size)
        rare = materialize_step(
            rare.drop("log_p").join(
                _rare_word_log_probs(rare_stats, smoothing), "number"
            )
        )
        rare_tallies = materialize_step(
            _shard_word_stats(counts, rare_stats, size, base, shards)
        )
    return TrigramModel(
        shipped, smoothing, counts, shards, rare, rare_tallies, base - size
    )


def compute_perplexities(
    docs: DataFrame, model: TrigramModel, passes: int = 4
) -> DataFrame:
    """Return ``n_words`` and ``perplexity`` per ``doc_id``. Perplexity includes the END token.

    The joins with the rare words and the counts are split into ``passes``, each over a subset of
    the texts or shards, to reduce peak shuffle space. Null texts are treated as empty. Rows with a
    null ID are dropped, and rows with the same ID are scored together.
    """
    texts = select_texts(docs).where("doc_id is not null")
    parts = [texts]
    if model.rare_words is not None:
        parts = [
            texts.where(pmod(xxhash64("doc_id"), passes) == n) for n in range(passes)
        ]
    with _scoped_broadcast(docs.sparkSession, model.shipped) as vocab_bc:
        encoded = union_all(
            materialize_result(_encode_texts, part, vocab_bc, model.rare_words)
            for part in parts
        )
    replicas = _shard_replication_factors(texts, model)
    shard_subsets = [
        range(model.shards)[offset::passes]
        for offset in range(min(passes, model.shards))
    ]
    with _scoped_broadcast(docs.sparkSession, model.smoothing) as smoothing_bc:
        partial_scores = [
            materialize_step(
                _score_shard_subset(encoded, model, smoothing_bc, subset, replicas)
            )
            for subset in shard_subsets
        ]
    rare_terms = encoded.select(inline(arrays_zip("doc_id", "log_p"))).toDF(
        "key", "log_p"
    )
    terms = union_all([rare_terms, *partial_scores])
    return terms.groupBy(col("key").alias("doc_id")).agg(
        (F.sum("predictions") - 1).alias("n_words"),
        exp(-F.sum("log_p") * _LOG_UNIT / F.sum("predictions")).alias("perplexity"),
    )


def discounts(frequencies: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    if not frequencies.all():
        return FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    base = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    estimates = counts - (counts + 1) * base * frequencies[1:] / frequencies[:3]
    return (
        np.concatenate([[0], estimates])
        if (estimates > 0).all()
        else FALLBACK_DISCOUNTS
    )


@contextmanager
def _scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` for the block. Closures would leave a copy per step on every worker."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _count_words(texts: DataFrame, shards: int) -> DataFrame:
    """Count the occurrences (``uses``) of each word hash (``key``)."""

    def emit_occurrences(batches):
        for block in split_text_batches(batches):
            keys = split_words(block["text"]).hashes().view(np.int64)
            yield pa.table({"key": keys, "uses": np.ones_like(keys)})

    return parcels.sums(texts, emit_occurrences, shards, "key long, uses long")


def _split_vocabulary(
    word_counts: DataFrame, size: int, shards: int
) -> tuple[np.ndarray, DataFrame | None, int, int]:
    """Return the ranked hashes to broadcast, the rare words, and known and unknown word counts."""
    # Safe to collect: a corpus of N words has fewer than 2 * sqrt(N) distinct counts.
    histogram = sorted(word_counts.groupBy("uses").count().collect(), reverse=True)
    cumulative = np.cumsum([count for _, count in histogram], dtype=np.int64)
    cutoff = max(
        (freq for (freq, _), n in zip(histogram, cumulative) if n > size), default=1
    )
    keys, freqs = columns_to_numpy(
        word_counts.where(col("uses") > cutoff).toArrow(), "key", "uses"
    )
    num_unknown = dict(histogram).get(1, 0)
    rare = None
    if cutoff > 1:
        rare_counts = word_counts.where(col("uses").between(2, cutoff))
        rare = _assign_word_ids(FIRST_WORD + len(keys), rare_counts, shards)
    return (
        keys[np.lexsort([keys, -freqs])],
        rare,
        int(cumulative.max(initial=0)) - num_unknown,
        num_unknown,
    )


def _assign_word_ids(first: int, words: DataFrame, shards: int) -> DataFrame:
    """Assign each ``key`` a consecutive ID (``number``) and a placeholder ``log_p`` of 0."""
    words = words.withColumn("shard", pmod("key", shards))
    sizes = dict(words.groupBy("shard").count().collect())
    starts = first + sizes_to_bounds([sizes.get(shard, 0) for shard in range(shards)])
    offset = row_number().over(Window.partitionBy("shard").orderBy("key")) - 1
    word_id = (lookup_by_index(starts.tolist(), col("shard")) + offset).cast("int")
    return materialize_step(
        words.select("key", word_id.alias("number"), lit(0).alias("log_p"))
    )


def _with_rare_words(
    texts: DataFrame, shipped: Broadcast, rare: DataFrame
) -> DataFrame:
    """Add a ``rare`` column listing each rare word's ``place``, ``number`` and ``log_p``."""

    def emit_occurrences(batches):
        vocab = pd.Index(shipped.value)
        for block in split_text_batches(batches):
            words = split_words(block["text"])
            hashes = words.hashes().view(np.int64)
            unmatched = np.flatnonzero(vocab.get_indexer(hashes) < 0)
            rows = np.searchsorted(words.bounds, unmatched, side="right") - 1
            columns = [
                hashes[unmatched],
                block["digest"].take(rows),
                unmatched - words.bounds[rows],
            ]
            yield pa.record_batch(columns, ["key", "digest", "place"])

    texts = texts.withColumn("digest", xxhash64("text"))
    occurrences = texts.mapInArrow(
        emit_occurrences, "key long, digest long, place long"
    )
    # Materialize first so the word shuffle is cleaned up before the text shuffle starts.
    rare_by_digest = materialize_step(
        skew_join(occurrences, rare.hint("merge"), ["key"])
        .groupBy("digest")
        .agg(collect_set(struct("place", "number", "log_p")).alias("rare"))
    )
    return skew_join(texts, rare_by_digest.hint("merge"), ["digest"], "left")


def _encode_texts(
    texts: DataFrame, shipped: Broadcast, rare: DataFrame | None
) -> DataFrame:
    """Encode blocks of texts as word IDs, split into four byte planes and compressed."""

    def encode(batches):
        vocab = pd.Index(shipped.value)
        for block in split_text_batches(batches):
            words = split_words(block["text"])
            log_p = np.zeros(len(block), np.int64)
            # Missing words get index -1, which maps to UNKNOWN.
            word_ids = (
                vocab.get_indexer(words.hashes().view(np.int64)) + FIRST_WORD
            ).astype("<i4")
            if "rare" in block.schema.names:
                rows = bounds_to_segment_ids(
                    sizes_to_bounds(
                        block["rare"].value_lengths().fill_null(0).to_numpy()
                    )
                )
                positions, rare_ids, terms = map(
                    np.asarray, block["rare"].flatten().flatten()
                )
                word_ids[words.bounds[rows] + positions] = rare_ids
                np.add.at(log_p, rows, terms)
            planes = word_ids.view(np.uint8).reshape(-1, 4).T.tobytes()
            compressed = pa.compress(planes, "zstd", asbytes=True)
            columns = [
                [block["doc_id"].to_numpy()],
                [np.diff(words.bounds)],
                [log_p],
                [compressed],
            ]
            yield pa.record_batch(columns, ["doc_id", "length", "log_p", "words"])

    if rare is not None:
        texts = _with_rare_words(texts, shipped, rare)
    return texts.mapInArrow(encode, _NUMBERED)


def _sum_entries(entries: pa.Table, group_col: str, value_col: str) -> pa.Table:
    """Sum ``value_col`` by ``key`` and ``group_col``. Equal keys are contiguous in the result."""
    key_codes, group_codes = (
        pd.factorize(column)[0]
        for column in columns_to_numpy(entries, "key", group_col)
    )
    groups = key_codes << 32 | group_codes
    order = np.argsort(groups)
    starts = find_run_bounds(groups[order])[:-1]
    sums = np.add.reduceat(entries[value_col].to_numpy()[order], starts)
    return (
        entries.drop_columns(value_col)
        .take(order[starts])
        .append_column(value_col, pa.array(sums))
    )


def _iter_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield each block's trigrams and doc IDs, padding texts as ``START START words END START``."""
    for batch in batches:
        for doc_ids, lengths, compressed in zip(
            batch["doc_id"], batch["length"], batch["words"]
        ):
            lengths = lengths.values.to_numpy()
            planes = pa.decompress(compressed.as_buffer(), 4 * lengths.sum(), "zstd")
            word_ids = np.stack(
                np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1
            ).view("<i4")
            ends = np.repeat(np.cumsum(lengths), 2)
            word = np.insert(
                word_ids.ravel(), ends, np.tile([END, START], len(lengths))
            )
            first = np.roll(word, 2)
            context = np.roll(word, 1)
            first[first == END] = START
            yield [
                first,
                context,
                word,
                np.repeat(doc_ids.values.to_numpy(), lengths + 2),
            ]
    release_memory()


def _pair_keys(first: np.ndarray, second: np.ndarray, base: int) -> np.ndarray:
    return first.astype(np.int64) * base + second


def _suffix_words(
    keys: np.ndarray, word: np.ndarray, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last two word IDs of each counted n-gram."""
    first, second = np.divmod(keys, base)
    return np.where(word == START, first, second), np.where(word == START, second, word)


def _count_ngrams(encoded: DataFrame, base: int, shards: int) -> DataFrame:
    """Shuffle trigrams by their last two words to count them, then reshard by their first two.

    Blocks are repacked after the second shuffle because closely spaced keys compress better.
    """
    names = ["key", "first", "count"]

    def shard_by_suffix(batches):
        for first, context, word, _ in _iter_trigrams(batches):
            keys = _pair_keys(context, word, base)[word != START]
            entries = pa.table([keys, first[word != START], np.ones_like(keys)], names)
            yield parcels.with_shard_id(_sum_entries(entries, "first", "count"), shards)

    def shard_by_context(batches):
        totals = []
        for entries in parcels.unpack_in_bulk(batches):
            totals = [
                _sum_entries(
                    pa.concat_tables([*totals, entries.select(names)]), "first", "count"
                )
            ]
        for entries in _aggregate_ngrams(totals.pop(), base) if totals else []:
            release_memory()
            yield parcels.with_shard_id(entries, shards)

    partial_counts = parcels.shuffle_blocks(
        parcels.pack_blocks(encoded, shard_by_suffix, shards), shards
    )
    return parcels.merge(
        parcels.pack_blocks(
            partial_counts, parcels.map_shards(shard_by_context), shards
        ),
        shards,
    )


def _aggregate_ngrams(by_suffix: pa.Table, base: int) -> list[pa.Table]:
    """Build the trigram and bigram count tables from trigrams grouped contiguously by suffix."""
    suffixes, first, counts = columns_to_numpy(by_suffix, "key", "first", "count")
    bounds = find_run_bounds(suffixes)
    word = (suffixes % base).astype(np.int32)
    starts = bounds[:-1]
    continuations = np.diff(bounds).astype(np.int32)
    trigrams = [
        _pair_keys(first, suffixes // base, base),
        word,
        counts,
        np.repeat(continuations, continuations),
    ]
    bigrams = [
        suffixes[starts],
        np.full_like(continuations, START),
        np.zeros_like(starts),
        continuations,
    ]
    return [pa.table(columns, _COUNTS) for columns in (trigrams, bigrams)]


def _aggregate_word_stats(counts: DataFrame, base: int) -> DataFrame:
    """Aggregate the statistics for the lower-order models into one row per word ID (``key``)."""

    def emit_partial_stats(batches):
        for entries in parcels.unpack_in_bulk(batches):
            bigrams = entries.filter(entries["count"].to_numpy() == 0)
            keys, continuations = columns_to_numpy(bigrams, "key", "continuations")
            codes, word_ids = pd.factorize(np.append(*np.divmod(keys, base)))
            (first, second), stats = codes.reshape(2, -1), np.zeros(
                (7, len(word_ids)), np.int64
            )
            np.add.at(stats, (np.minimum(continuations, 5) - 1, first), 1)
            np.add.at(stats[5], first, continuations.astype(np.int64))
            np.add.at(stats[6], second, 1)
            yield pa.table([word_ids, *stats], ["key", *_TALLIES])

    shards = parcels.shard_count(counts.sparkSession, len(_TALLIES) * base)
    schema = ", ".join(f"{name} long" for name in ["key", *_TALLIES])
    return parcels.sums(counts, emit_partial_stats, shards, schema)


def _fit_smoothing(
    counts: DataFrame, tallies: DataFrame, size: int, num_known: int, num_unknown: int
) -> SmoothingParams:
    """Estimate the discounts from all n-grams and collect the broadcast words' statistics."""

    def emit_histogram(batches):
        histogram = np.zeros(6, np.int64)
        for entries in parcels.unpack_in_bulk(batches):
            histogram += np.bincount(
                np.minimum(entries["count"].to_numpy(), 5), minlength=6
            )
        yield pa.record_batch({f"times_{n}": histogram[n : n + 1] for n in range(1, 5)})

    def sum_columns(df: DataFrame) -> np.ndarray:
        return np.array([total or 0 for total in df.groupBy().sum().first()])

    trigrams = sum_columns(
        counts.mapInArrow(emit_histogram, ",".join(f"times_{n} long" for n in "1234"))
    )
    indicators = [(least("preceding", lit(5)) == n).cast("long") for n in range(1, 6)]
    sums = sum_columns(
        tallies.select(*indicators, *_TALLIES[:4], "preceding").toDF(
            *map(str, range(10))
        )
    )
    unigrams, bigrams, (distinct_bigrams,) = np.split(sums, [5, 9])
    unigram_discounts = discounts(unigrams[:4])
    discount_mass = _discount(unigram_discounts, np.arange(1, 6)) @ unigrams
    collected = tallies.where(col("key") < size).toArrow()
    stats = np.zeros((len(_TALLIES), size), np.int64)
    stats[:, collected["key"].to_numpy()] = columns_to_numpy(collected, *_TALLIES)
    chunks = np.hsplit(stats, range(_SMOOTHED_AT_ONCE, size, _SMOOTHED_AT_ONCE))
    return SmoothingParams(
        unigram_discounts,
        discounts(bigrams),
        discounts(trigrams),
        distinct_bigrams,
        (discount_mass or 1) / (num_known + FIRST_WORD - 1),
        num_unknown,
        [chunk.astype(np.min_scalar_type(chunk.max())) for chunk in chunks],
    )


def _rare_word_log_probs(tallies: DataFrame, smoothing: SmoothingParams) -> DataFrame:
    """Compute the context-independent ``log_p`` that each occurrence of a word adds to a text."""
    smoothing = replace(smoothing, tallies=[])

    def compute_terms(batches):
        for batch in batches:
            keys, *columns = columns_to_numpy(batch, "key", *_TALLIES)
            log_p = smoothing.word_terms(keys, np.stack(columns))
            yield pa.record_batch({"number": keys, "log_p": log_p})

    return tallies.mapInArrow(compute_terms, "number long, log_p long")


def _shard_word_stats(
    counts: DataFrame, tallies: DataFrame, size: int, base: int, shards: int
) -> DataFrame:
    """Pack, for each shard, the statistics of the rare words in its n-grams' suffixes."""

    def emit_required_words(batches):
        for entries in parcels.unpack_blocks(batches):
            word_ids = np.append(
                *_suffix_words(*columns_to_numpy(entries, "key", "word"), base)
            )
            word_ids = pd.unique(word_ids[word_ids >= size])
            shard = pa.repeat(entries["shard"][0], len(word_ids))
            yield pa.record_batch({"key": word_ids, "shard": shard})

    def to_tables(batches):
        return (pa.Table.from_batches([batch]) for batch in batches)

    required_words = counts.mapInArrow(
        emit_required_words, "key long, shard int"
    ).distinct()
    by_shard = skew_join(required_words, tallies, ["key"]).repartitionById(
        shards, col("shard")
    )
    return parcels.pack_blocks(by_shard, to_tables, shards)


def _discount(discount_table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return discount_table[np.minimum(counts, 3)]


def _to_log_units(terms: np.ndarray) -> np.ndarray:
    return np.rint(terms / _LOG_UNIT).astype(np.int64)


def _iter_column_slices(
    blocks: list[pa.RecordBatch], names: list[str]
) -> Iterator[list[np.ndarray]]:
    """Yield the named columns in chunks, skipping blocks that lack any of them."""
    for entries in parcels.unpack_blocks(blocks):
        if set(names) <= set(entries.column_names):
            yield from (
                columns_to_numpy(part, *names)
                for part in entries.to_batches(_SMOOTHED_AT_ONCE)
            )
    release_memory()


def _load_lower_orders(
    blocks: list[pa.RecordBatch], smoothing: SmoothingParams
) -> tuple[pd.Index, list[np.ndarray]]:
    """Return the IDs and ``lower_orders`` of the broadcast words and the shard's rare words."""
    rare_stats = (
        (keys, np.stack(tallies))
        for keys, *tallies in _iter_column_slices(blocks, ["key", *_TALLIES])
    )
    parts = (
        [word_ids, *smoothing.lower_orders(word_ids, tallies)]
        for word_ids, tallies in chain(smoothing.shipped_tallies(), rare_stats)
    )
    word_ids, *lower_orders = map(np.concatenate, zip(*parts))
    return pd.Index(word_ids), lower_orders


def _distinct_pairs(blocks: list[pa.RecordBatch]) -> np.ndarray:
    """Return the sorted, distinct word pair keys of a shard."""
    parts = (
        keys[find_run_bounds(keys)[:-1]]
        for keys, *_ in _iter_column_slices(blocks, _COUNTS)
    )
    pairs = np.concatenate([np.empty(0, np.int64), *parts])
    pairs.sort()
    return pairs[find_run_bounds(pairs)[:-1]]


def _pair_backoffs(
    blocks: list[pa.RecordBatch], pairs: np.ndarray, discount_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each context pair's discount mass and ``log backoff``, and the number of trigrams."""
    total = np.zeros(len(pairs), np.int64)
    histogram = np.zeros(4 * len(pairs), np.int32)
    for keys, _, count, _ in _iter_column_slices(blocks, _COUNTS):
        pair_idx = np.searchsorted(pairs, keys)
        np.add.at(total, pair_idx, count)
        # Count each discount instead of summing floats, so the result is independent of block order.
        np.add.at(
            histogram, 4 * pair_idx + np.minimum(count, 3), (count > 0).astype(np.int32)
        )
    discount_mass = np.where(
        total > 0, sum(discount_table[n] * histogram[n::4] for n in (1, 2, 3)), 1
    )
    return discount_mass, np.log(discount_mass / np.maximum(total, 1)), histogram.sum()


class _ShardScorer:
    """Computes log probability terms from one shard's counts and rare word statistics.

    The ``blocks`` stay packed and are scanned several times, so only the terms are fully in memory.
    """

    def __init__(
        self, blocks: list[pa.RecordBatch], smoothing: SmoothingParams, base: int
    ):
        # Rare words all map to the trailing 0, since their actual terms are joined with the texts.
        word_terms = (
            smoothing.word_terms(*part) for part in smoothing.shipped_tallies()
        )
        self.word_terms = np.concatenate([*word_terms, [0]])
        self.pairs = _distinct_pairs(blocks)
        self._smooth(blocks, smoothing, base)
        order = np.argsort(self.keys)
        for column in (self.keys, self.trigram_lift):
            column[:] = column[order]

    def _smooth(
        self, blocks: list[pa.RecordBatch], smoothing: SmoothingParams, base: int
    ) -> None:
        """Compute the pair and trigram terms. Pairs are identified by their 1-based index."""
        discount_mass, self.pair_terms, size = _pair_backoffs(
            blocks, self.pairs, smoothing.trigram_discounts
        )
        self.pair_terms = np.append(0, self.pair_terms)
        word_index, (unigram, context_total, context_discount) = _load_lower_orders(
            blocks, smoothing
        )
        self.keys, self.trigram_lift, out_slice = (
            np.empty(size, np.int64),
            np.empty(size),
            slice(0),
        )
        for keys, word, count, continuations in _iter_column_slices(blocks, _COUNTS):
            context, last = map(word_index.get_indexer, _suffix_words(keys, word, base))
            backed_off = context_discount[context] * unigram[last]
            smoothed = (
                continuations
                - _discount(smoothing.bigram_discounts, continuations)
                + backed_off
            )
            pair_idx = np.searchsorted(self.pairs, keys)
            is_bigram = count == 0
            self.pair_terms[pair_idx[is_bigram] + 1] += np.log(
                (smoothed / backed_off)[is_bigram]
            )

            discounted = count - _discount(smoothing.trigram_discounts, count)
            odds = discounted / (
                discount_mass[pair_idx] * (smoothed / context_total[context])
            )
            out_slice = slice(out_slice.stop, out_slice.stop + np.count_nonzero(count))
            self.keys[out_slice] = ((pair_idx + 1) << 32 | word)[~is_bigram]
            self.trigram_lift[out_slice] = np.log1p(odds[~is_bigram])

    def log_terms(self, pairs: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's fixed-point log probability contribution given its context pair."""
        pair_idx = lookup_sorted(self.pairs, np.arange(1, len(self.pairs) + 1), pairs)
        lift = lookup_sorted(self.keys, self.trigram_lift, pair_idx << 32 | word_ids)
        return self.word_terms.take(word_ids, mode="clip") + _to_log_units(
            self.pair_terms[pair_idx] + lift
        )


def _shard_replication_factors(texts: DataFrame, model: TrigramModel) -> np.ndarray:
    """Estimate how many replicas each shard needs to balance trigrams across tasks.

    More replicas are needed when the corpus is larger than the model or a word pair is a hot key.
    """
    base, shards = model.base, model.shards

    def count_shard_loads(batches):
        load = np.zeros(shards, np.int64)
        for first, context, *_ in _iter_trigrams(batches):
            pairs = _pair_keys(first, context, base)
            load += np.bincount(parcels.get_shard_ids(pairs, shards), minlength=shards)
        yield pa.record_batch({"shard": np.arange(shards), "load": load})

    sample = texts.where(uniform_hash(lit("load"), "doc_id") < _LOAD_SAMPLE)
    expected = np.ones(shards)
    with (
        _scoped_broadcast(texts.sparkSession, model.shipped) as vocab_bc,
        stored_meanwhile(_encode_texts(sample, vocab_bc, model.rare_words)) as encoded,
    ):
        sampled_loads = (
            encoded.mapInArrow(count_shard_loads, "shard long, load long")
            .groupBy("shard")
            .sum("load")
        )
        for shard, load in sampled_loads.collect():
            expected[shard] += load / _LOAD_SAMPLE
    # Trigrams are streamed, so a task can process more of them than fit in memory.
    num_tasks = max(parcels.shard_count(texts.sparkSession, expected.sum() / 4), shards)
    return np.maximum(np.rint(expected / expected.sum() * num_tasks), 1).astype(
        np.int64
    )


def _score_shard_subset(
    encoded: DataFrame,
    model: TrigramModel,
    smoothing_bc: Broadcast,
    shard_subset: range,
    replicas_per_shard: np.ndarray,
) -> DataFrame:
    """Sum the log probability terms per document for the trigrams in ``shard_subset``.

    A shard's trigrams are distributed across its replicas by source partition ID.
    """
    base, shards = model.base, model.shards

    def emit_queries(batches):
        for first, context, word, doc_ids in _iter_trigrams(batches):
            keys = _pair_keys(first, context, base)
            shard = parcels.get_shard_ids(keys, shards)
            selected = np.flatnonzero(shard % shard_subset.step == shard_subset.start)
            columns = [column[selected] for column in (keys, word, doc_ids, shard)]
            yield pa.table(columns, ["key", "word", "doc_id", "shard"])

    def score_queries(batches):
        blocks = []
        for is_query, group in parcels.group_batches_by(batches, "is_question"):
            if is_query:
                scorer, blocks = _ShardScorer(blocks, smoothing_bc.value, base), None
                yield from (
                    _score_trigrams(scorer, trigrams)
                    for trigrams in parcels.unpack_in_bulk(group)
                )
            else:
                blocks = list(group)

    subset_idx = floor(col("shard") / shard_subset.step)
    subset_replicas = replicas_per_shard[shard_subset]
    *task_offsets, num_tasks = sizes_to_bounds(subset_replicas).tolist()
    replicas = lookup_by_index(subset_replicas.tolist(), subset_idx)
    model_blocks = union_all(
        part for part in (model.counts, model.rare_tallies) if part is not None
    )
    counts = model_blocks.where(
        col("shard") % shard_subset.step == shard_subset.start
    ).withColumns(
        {"is_question": lit(False), "copy": explode(sequence(lit(0), replicas - 1))}
    )
    queries = parcels.pack_blocks(encoded, emit_queries, shards).withColumns(
        {"is_question": lit(True), "copy": spark_partition_id() % replicas}
    )
    task_id = (lookup_by_index(task_offsets, subset_idx) + col("copy")).cast("int")
    copartitioned = counts.unionByName(queries).repartitionById(num_tasks, task_id)
    schema = "key long, log_p long, predictions long"
    return parcels.sums(
        copartitioned.sortWithinPartitions("is_question"),
        score_queries,
        num_tasks // 4 + 1,
        schema,
    )


def _score_trigrams(scorer: _ShardScorer, trigrams: pa.Table) -> pa.Table:
    keys, word_ids, doc_ids = columns_to_numpy(trigrams, "key", "word", "doc_id")
    return pa.table(
        {
            "key": doc_ids,
            "log_p": scorer.log_terms(keys, word_ids.astype(np.int64)),
            "predictions": (word_ids != START).astype(np.int64),
        }
    )
