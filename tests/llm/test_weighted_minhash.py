"""Tests for weighted MinHash similarity estimates, and for duplicate classes against brute force."""

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    min_component_ids,
    generate_text,
)
from tests.support import assert_rows
from wickline.llm import weighted_minhash
from wickline.llm.weighted_minhash import (
    weighted_minhash_signatures,
    near_duplicate_classes,
)


def brute_force_dedup(rows):
    texts = {doc_id: text for doc_id, text, *_ in rows if doc_id is not None}
    counts = {}
    for text in set(texts.values()) - {None}:
        words = text.lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        counts[text] = Counter(" ".join(words[n : n + 5]) for n in starts)
    doc_freq = Counter(
        shingle for term_freq in counts.values() for shingle in term_freq
    )
    idf = {
        shingle: 1 + log((1 + len(counts)) / (1 + n)) for shingle, n in doc_freq.items()
    }
    total_weights = {
        text: sum(n * idf[s] for s, n in term_freq.items())
        for text, term_freq in counts.items()
    }

    def is_duplicate_pair(a, b):
        if a is None or b is None or a == b:
            return a is not None and a == b
        shared_shingles = counts[a].keys() & counts[b].keys()
        shared_weight = sum(
            min(counts[a][s], counts[b][s]) * idf[s] for s in shared_shingles
        )
        shared_count = sum(min(counts[a][s], counts[b][s]) for s in shared_shingles)
        return shared_weight and (
            shared_weight / (total_weights[a] + total_weights[b] - shared_weight) >= 0.8
            or shared_count / (counts[a].total() + counts[b].total() - shared_count)
            >= 0.8
        )

    edges = [
        pair
        for pair in combinations(texts, 2)
        if is_duplicate_pair(*map(texts.get, pair))
    ]
    return [(n, root, n == root) for n, root in min_component_ids(texts, edges).items()]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_signature_match_rate_estimates_weighted_jaccard(spread):
    keys = np.arange(600)
    weights = np.exp(np.random.default_rng(0).normal(3, spread, (2, 600)))
    signatures = [weighted_minhash_signatures(keys, vector, 3000) for vector in weights]
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.03
    )
    assert (
        weighted_minhash_signatures(keys[::-1], weights[0, ::-1], 3000) == signatures[0]
    ).all()


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:1]])
def test_handles_tables_without_text(spark, rows):
    assert_rows(near_duplicate_classes(documents(spark, rows)), brute_force_dedup(rows))


def test_duplicates_near_duplicates_and_edge_cases_match_brute_force(spark):
    text = generate_text("text", 200)
    texts = [
        text,
        text,
        text.upper(),
        replace_words(text, 50),
        replace_words(text, *range(0, 200, 15)),
    ]
    texts += [
        "Two words",
        "two  WORDS",
        "two",
        "",
        None,
        "la " * 50,
        "la " * 55,
        "la " * 200,
    ]
    texts += [
        replace_words(EDGE_CASE_ROWS[3][1], 59_000),
        replace_words(EDGE_CASE_ROWS[4][1], 0),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = brute_force_dedup(rows)
    assert [root for _, root, _ in expected[:13]] == [
        0,
        0,
        0,
        0,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        10,
        12,
    ]
    assert_rows(near_duplicate_classes(documents(spark, rows)), expected)


def test_large_bucket_unresolved_by_representatives_is_compared_in_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(weighted_minhash, "BLOCK_TEXTS", 16)
    empty_edges = spark.createDataFrame([], weighted_minhash.LINKS)
    rng = random.Random(0)
    texts = [generate_text("crowd", 150)]
    for n in range(200):
        positions = rng.sample(range(150), rng.randint(1, 3))
        texts.append(replace_words(rng.choice(texts[:12]), *positions, mark=f"v{n}x"))
    rows = list(enumerate(texts + [generate_text(n, 8) for n in range(300)]))
    expected = brute_force_dedup(rows)
    assert sum(not is_kept for *_, is_kept in expected) == 200
    assert_rows(near_duplicate_classes(documents(spark, rows)), expected)
    monkeypatch.setattr(weighted_minhash, "_links_among", lambda *_: empty_edges)
    classes_without_fallback = near_duplicate_classes(documents(spark, rows))
    assert classes_without_fallback.filter("kept").count() > sum(
        is_kept for *_, is_kept in expected
    )


def test_large_class_includes_all_near_duplicates_and_excludes_dissimilar_texts(spark):
    text = " ".join(f"w{n}" for n in range(200))
    near_duplicates = [
        replace_words(text, 10 + n % 50, 70 + n % 47, 130 + n % 43, mark=f"n{n}x")
        for n in range(300)
    ]
    dissimilar = [
        replace_words(text, *range(10 + n, 200, 30), mark=f"d{n}x") for n in range(20)
    ]
    classes = near_duplicate_classes(
        documents(spark, enumerate([text, *near_duplicates, *dissimilar]))
    )
    expected = [(n, 0, n == 0) for n in range(301)] + [
        (n, n, True) for n in range(301, 321)
    ]
    assert_rows(classes, expected)
