"""Test that sharded perplexities match a reference model and noisy text exceeds the thresholds."""

import tracemalloc
from collections import Counter, defaultdict
from math import exp, log
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    BLANK,
    EMPTY,
    LONG,
    NULL,
    EDGE_CASE_ROWS,
    REPEATED,
    index_by_id,
    documents,
    generate_text,
)
from wickline.llm import kneser_ney, parcels
from wickline.llm.fluency import classify_by_perplexity
from wickline.llm.kneser_ney import fit_trigram_model, compute_perplexities
from wickline.llm.words import split_words


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        word_counts = Counter(word for text in texts for word in text.split())
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown = len(word_counts) - len(self.known)
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[order] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = (
            ["<s>"] * 2
            + [w if w in self.known else "<unk>" for w in text.split()]
            + ["</s>"]
        )
        return list(zip(words, words[1:], words[2:]))

    def p(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        if not (counts := self.followers.get(ngram[:-1])):
            return self.p(ngram[1:])
        discount = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff = sum(discount[min(c, 3)] for c in counts.values())
        return (count - discount[min(count, 3)] + backoff * self.p(ngram[1:])) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        oov_penalty = sum(ngram[-1] == "<unk>" for ngram in ngrams) * log(
            self.unknown + 1
        )
        return exp(
            (oov_penalty - sum(log(self.p(ngram)) for ngram in ngrams)) / len(ngrams)
        )


@pytest.mark.parametrize(
    ("texts", "shipped_words", "tasks"), [(150, 1000, 3), (4, 20, 5)]
)
def test_perplexities_match_reference(spark, monkeypatch, texts, shipped_words, tasks):
    trusted = [generate_text(n, 100) for n in range(texts)] + ["", "once"]
    reference = ReferenceKneserNey(trusted)
    vocabulary = [*reference.known, "<unk>", "</s>"]
    assert sum(reference.p(("ka", "lo", word)) for word in vocabulary) == pytest.approx(
        1
    )

    model = fit_trigram_model(documents(spark, enumerate(trusted)), shipped_words)
    monkeypatch.setattr(parcels, "shard_count", lambda spark, entries: tasks)
    eval_texts = [
        trusted[0],
        generate_text("new", 300),
        generate_text(0, 9, "bb"),
        "ka",
        "ka lo " * 200,
        "",
        None,
    ]
    actual = index_by_id(
        compute_perplexities(documents(spark, enumerate(eval_texts)), model, passes=2)
    )
    for doc_id, text in enumerate(eval_texts):
        assert actual[doc_id].n_words == len((text or "").split())
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text or ""), rel=1e-4
        )


def test_vocabulary_grows_with_training_corpus(spark):
    trusted = [" ".join(f"t{n}w{i}" for i in range(1000)) for n in range(260)] * 2
    reference = ReferenceKneserNey(trusted)
    model = fit_trigram_model(documents(spark, enumerate(trusted)))
    eval_texts = ["t7w0 t7w1 t7w2", "t9w5 t3w8 t3w9", "never seen before"]
    actual = index_by_id(
        compute_perplexities(documents(spark, enumerate(eval_texts)), model, passes=1)
    )
    assert 100 * actual[0].perplexity < actual[2].perplexity
    for doc_id, text in enumerate(eval_texts):
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-4
        )


def test_rare_word_counts_use_no_more_space_than_broadcast_word_counts(spark):
    docs = documents(spark, [(n, generate_text(n, 500)) for n in range(200)])
    partial, full = (
        fit_trigram_model(docs, broadcast_words) for broadcast_words in (20, 1000)
    )
    sizes = [
        model.counts.selectExpr("sum(length(parcel))").first()[0]
        for model in (partial, full)
    ]
    assert full.rare_words is None and sizes[0] < 1.15 * sizes[1]


def test_shard_scorer_memory_per_ngram_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(parcels, "shard_count", lambda spark, entries: 1)
    model = fit_trigram_model(
        documents(spark, [(n, generate_text(n, 6000)) for n in range(100)])
    )
    num_ngrams = sum(
        map(len, parcels.unpack_blocks(model.counts.toArrow().to_batches()))
    )
    peak_bytes = spark.sparkContext.accumulator(0)

    class TracedShardScorer(kneser_ney._ShardScorer):
        def __init__(self, *args):
            tracemalloc.start()
            super().__init__(*args)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    monkeypatch.setattr(kneser_ney, "_ShardScorer", TracedShardScorer)
    compute_perplexities(documents(spark, [(0, generate_text(0, 50))]), model).collect()
    assert 0 < peak_bytes.value < 60 * num_ngrams


def test_perplexities_are_independent_of_shard_batch_size(spark, monkeypatch):
    trusted = [generate_text(n, 100) for n in range(30)]
    monkeypatch.setattr(kneser_ney, "_SMOOTHED_AT_ONCE", 7)
    monkeypatch.setattr(parcels, "BULK_BYTES", 500)
    reference = ReferenceKneserNey(trusted)
    model = fit_trigram_model(documents(spark, enumerate(trusted)), 20)
    eval_texts = [trusted[0], generate_text("new", 300)]
    actual = index_by_id(
        compute_perplexities(documents(spark, enumerate(eval_texts)), model, passes=1)
    )
    for doc_id, text in enumerate(eval_texts):
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-4
        )


def test_extra_passes_do_not_rebroadcast_model(spark):
    texts = [" ".join(f"t{n}w{i}" for i in range(1000)) for n in range(30)] * 2
    model = fit_trigram_model(documents(spark, enumerate(texts)))
    sc = spark.sparkContext
    broadcast_counts = []
    for passes in (1, 3):
        with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
            compute_perplexities(
                documents(spark, [(0, texts[0])]), model, passes
            ).collect()
        broadcast_counts.append(broadcast_spy.call_count)
    assert broadcast_counts[0] == broadcast_counts[1] > 0


def test_shard_with_hot_bigram_gets_more_tasks(spark):
    docs = documents(
        spark, [(n, generate_text(n, 40) + " hot" * 20) for n in range(2000)]
    )
    word_hashes = (
        split_words(pa.array([generate_text(0, 5000)])).hashes().view(np.int64)
    )
    model = kneser_ney.TrigramModel(np.unique(word_hashes), None, None, shards=30)
    *other_factors, hot_factor = sorted(
        kneser_ney._shard_replication_factors(docs.select("doc_id", "text"), model)
    )
    assert hot_factor >= 8 and max(other_factors) <= 2


def test_rejects_noisy_text_with_per_language_thresholds(spark):
    clean = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["aa"] * 250 + ["bb"] * 100)
    ]
    # Simulate noisy text by appending symbols to the words.
    noisy = [
        (1000 + n, generate_text(-n, 80).replace(" ", "$$ "), "aa")
        for n in range(1, 11)
    ]
    trusted_ids = spark.range(0, 350, 2).toDF("doc_id")
    actual = index_by_id(
        classify_by_perplexity(
            documents(spark, clean + noisy + EDGE_CASE_ROWS), trusted_ids
        )
    )
    assert not any(actual[doc_id].kept for doc_id, *_ in noisy)
    assert sum(actual[doc_id].kept for doc_id, *_ in clean) >= 0.93 * len(clean)
    assert actual[0].threshold == actual[1].threshold != actual[349].threshold
    assert [actual[n].kept for n in (NULL, EMPTY, BLANK, LONG)] == [
        False,
        False,
        False,
        True,
    ]
    assert (actual[LONG].n_words, actual[REPEATED].n_words) == (60_001, 70)
    assert None not in actual


@pytest.mark.parametrize(
    "texts", [[], ["ka", "lo mi $$", generate_text(0, 50), *["tu tu"] * 9]]
)
def test_keeps_all_nonblank_documents_without_training_data(spark, texts):
    decisions_df = classify_by_perplexity(
        documents(spark, enumerate(texts)), documents(spark, [])
    )
    assert [row.kept for row in decisions_df.collect()] == [True] * len(texts)
