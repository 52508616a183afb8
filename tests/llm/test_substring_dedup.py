"""Tests for compact windows against brute force, and for repeated passages in synthetic documents."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    write_dataset,
)
from tests.support import assert_rows
from wickline.llm import span_search
from wickline.llm.__main__ import main
from wickline.llm.arrays import sizes_to_bounds, splitmix64
from wickline.llm.compact_windows import compact_windows, sliding_jaccard
from wickline.llm.interval_joins import find_overlaps
from wickline.llm.span_bounds import UncoveredRegion
from wickline.llm.substring_dedup import remove_passages, repeated_passages

TOKENS = st.integers(0, 8)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(TOKENS, max_size=25), max_size=4), st.integers(1, 6))
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, width):
    hashes = splitmix64(np.array(sum(texts, []), np.int64))
    bounds = sizes_to_bounds(list(map(len, texts)))
    actual = [
        (start, stop, hashes[centre])
        for left, centre, right in compact_windows(hashes, bounds, width).T
        for start in range(left, centre + 1)
        for stop in range(max(centre + 1, start + width), right + 1)
    ]
    expected = [
        (start, stop, hashes[start:stop].min())
        for doc_start, doc_end in zip(bounds, bounds[1:])
        for start in range(doc_start, doc_end)
        for stop in range(start + width, doc_end + 1)
    ]
    assert sorted(actual) == expected


def test_single_repeated_token_produces_few_windows():
    assert (
        compact_windows(np.ones(100_000, np.uint64), np.array([0, 100_000]), 50).shape[
            1
        ]
        < 5000
    )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(TOKENS, TOKENS), min_size=4, max_size=25))
def test_sliding_jaccard_matches_set_jaccard(pairs):
    tokens, other_tokens = np.array(pairs).T
    window_sets = [
        (set(tokens[n : n + 4]), set(other_tokens[n : n + 4]))
        for n in range(len(pairs) - 3)
    ]
    assert sliding_jaccard(tokens, other_tokens, 4).tolist() == [
        len(a & b) / len(a | b) for a, b in window_sets
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), TOKENS, TOKENS)), st.integers(1, 4))
def test_overlaps_cover_positions_meeting_min_depth(intervals, min_depth):
    def expand_intervals(*columns):
        return [
            (group, n)
            for group, first, last in zip(*columns)
            for n in range(first, last + 1)
        ]

    groups, starts, extents = np.array(intervals, np.int64).reshape(-1, 3).T
    depths = Counter(expand_intervals(groups, starts, starts + extents))
    actual = expand_intervals(
        *find_overlaps(groups, starts, starts + extents, min_depth)
    )
    assert set(actual) == {pos for pos, count in depths.items() if count >= min_depth}


def make_doc_with_passage(doc_id, passage, before=20):
    """Build a document row with the passage surrounded by unique filler words."""
    filler = [f"d{doc_id}w{n}" for n in range(before + 20)]
    return doc_id, " ".join([*filler[:before], passage, *filler[before:]])


def spans(spark, rows):
    return repeated_passages(documents(spark, rows)).drop("similarity")


def test_detects_only_exact_and_near_duplicate_passages(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    passage = generate_text("passage", 120)
    shortest_match = generate_text("least", 50)
    too_short = generate_text("short", 49)
    words = passage.split()
    long_text = next(text for n, text, _ in EDGE_CASE_ROWS if n == LONG)
    rows = [
        make_doc_with_passage(1, f"{passage} one {shortest_match} two {too_short}"),
        make_doc_with_passage(2, passage.upper().replace(" ", "\n"), before=480),
        make_doc_with_passage(3, replace_words(passage, 40, 90)),
        make_doc_with_passage(4, " ".join(words[:40] + words[41:80])),
        make_doc_with_passage(5, shortest_match),
        make_doc_with_passage(6, too_short),
        make_doc_with_passage(
            7, f"{generate_text('own', 60)} and {generate_text('own', 60)}"
        ),
        make_doc_with_passage(LONG + 100, " ".join(long_text.split()[58_000:59_500])),
    ]
    expected = [(2, 480, 600, 1), (3, 20, 140, 1), (4, 20, 99, 1), (5, 20, 70, 1)]
    assert_rows(
        spans(spark, rows + EDGE_CASE_ROWS), [*expected, (LONG + 100, 20, 1520, LONG)]
    )


def test_fragments_in_earlier_documents_do_not_mask_duplicates(spark):
    words = generate_text("passage", 55).split()
    fragment_docs = [
        make_doc_with_passage(n, " ".join(words[n : n + 5] * 12)) for n in range(51)
    ]
    duplicate_docs = [
        make_doc_with_passage(n, " ".join(words)) for n in range(100, 400)
    ]
    assert_rows(
        spans(spark, fragment_docs + duplicate_docs),
        [(n, 20, 75, 100) for n in range(101, 400)],
    )


@pytest.mark.parametrize("length", [5, 20])
def test_fragments_in_earlier_documents_do_not_mask_near_duplicates(spark, length):
    passages = [[f"p{n}w{pos}" for pos in range(90)] for n in range(20)]
    fragments = [
        words[n : n + length] for words in passages for n in range(91 - length)
    ]
    rows = [
        make_doc_with_passage(n, " ".join(words * (60 // length)))
        for n, words in enumerate(fragments)
    ]
    for n, passage in enumerate(map(" ".join, passages)):
        rows += [
            make_doc_with_passage(5000 + n, passage),
            make_doc_with_passage(6000 + n, replace_words(passage, 45), before=7),
        ]
    assert_rows(spans(spark, rows), [(6000 + n, 7, 97, 5000 + n) for n in range(20)])


def test_detects_long_span_when_no_min_length_window_matches(spark):
    edits = [
        (90, [44, 45]),
        (80, [39, 40, 41]),
        (136, [44, 45, 90, 91]),
        (1500, range(700, 720)),
    ]
    edits.append((80, range(37, 43)))
    rows = []
    for n, (length, positions) in enumerate(edits):
        passage = " ".join(f"p{n}w{pos}" for pos in range(length))
        rows += [
            make_doc_with_passage(n, passage),
            make_doc_with_passage(
                100 + n, replace_words(passage, *positions), before=470
            ),
        ]
    words = [f"w{n}" for n in range(90)]
    longer_variant = [*words[:44], "a", "somewhat", "longer", "phrase", *words[46:]]
    rows += [(50, " ".join(words)), (150, " ".join(longer_variant))]
    expected = [
        (100 + n, 470, 470 + length, n) for n, (length, _) in enumerate(edits[:-1])
    ]
    assert_rows(spans(spark, rows), [*expected, (150, 0, 92, 50)])


def test_spans_across_many_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("wickline.llm.parcels.SHARD_ENTRIES", 70_000)
    values = np.zeros((2000, 70), np.int8)
    values[:, 6:69:7] = np.random.default_rng(0).integers(4, size=(2000, 9))
    rows = [
        make_doc_with_passage(n, " ".join(map("w{}v{}".format, range(70), v)))
        for n, v in enumerate(values)
    ]
    tokens = np.lib.stride_tricks.sliding_window_view(values, 5, axis=1).sum(axis=2)
    first, last = np.triu_indices(66, 45)
    expected = set()
    for doc_id, doc_tokens in enumerate(tokens):
        is_equal = tokens[:doc_id] == doc_tokens
        is_equal = is_equal[is_equal.sum(axis=1) >= 0.8 * 46]
        cumulative_matches = is_equal.cumsum(axis=1)
        overlap = cumulative_matches[:, last] - cumulative_matches[:, first] + 1
        is_similar = overlap / (2 * (last - first + 1) - overlap) >= 0.8
        has_match = (is_similar & is_equal[:, first] & is_equal[:, last]).any(axis=0)
        is_duplicate = (first[has_match, None] <= np.arange(70)) & (
            np.arange(70) < last[has_match, None] + 5
        )
        expected |= {
            (doc_id, 20 + n) for n in np.flatnonzero(is_duplicate.any(axis=0)).tolist()
        }
    detected_spans = spans(spark, rows).collect()
    actual = {
        (doc_id, n)
        for doc_id, start, end, _ in detected_spans
        for n in range(start, end)
    }
    assert expected and (len(expected - actual), len(actual - expected)) == (0, 0)


def test_common_line_does_not_replicate_region_to_every_block(spark, monkeypatch):
    monkeypatch.setattr("wickline.llm.parcels.SHARD_ENTRIES", 1000)
    search_spy = mock.Mock(wraps=span_search._search_other_blocks)
    monkeypatch.setattr(span_search, "_search_other_blocks", search_spy)
    common_line = " ".join(f"line{n}" for n in range(10))
    rows = []
    for n in range(60):
        passage = " ".join([*(f"p{n}w{pos}" for pos in range(80)), common_line])
        edit_positions = [44, 45] if n % 2 else range(40, 49)
        rows += [
            make_doc_with_passage(n, passage),
            make_doc_with_passage(
                100 + n, replace_words(passage, *edit_positions, mark=f"e{n}x")
            ),
        ]
    assert_rows(spans(spark, rows), [(100 + n, 20, 110, n) for n in range(1, 60, 2)])
    assert search_spy.call_args.args[1].count() == 0


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TOKENS, min_size=4, max_size=12), st.data())
def test_bounds_never_prune_source_with_similar_span(tokens, data):
    edit_start, edit_end = sorted(
        data.draw(st.tuples(*[st.integers(0, len(tokens))] * 2))
    )
    source = (
        tokens[:edit_start]
        + data.draw(st.lists(TOKENS, max_size=3))
        + tokens[edit_end:]
    )
    uncovered_pos = data.draw(st.integers(0, len(tokens) - 1))
    pairs = [
        (n, m) for n, a in enumerate(tokens) for m, b in enumerate(source) if a == b
    ]
    region = UncoveredRegion(np.array(tokens), [uncovered_pos], 4, 0.7)
    is_in_source = np.isin(tokens, source)
    for (first, source_first), (last, source_last) in combinations(pairs, 2):
        span = tokens[first : last + 1]
        source_span = source[source_first : source_last + 1]
        overlap = min(is_in_source[first : last + 1].sum(), len(source_span))
        if min(len(span), len(source_span)) < 4 or not first <= uncovered_pos <= last:
            continue
        jaccard = len({*span} & {*source_span}) / len({*span, *source_span})
        if min(jaccard, overlap / (len(span) + len(source_span) - overlap)) >= 0.7:
            assert len(region.promising(np.zeros(len(pairs), int), *np.array(pairs).T))
            assert (region.rarest(np.array(tokens) + 1) & is_in_source).any()
            break


def test_out_of_order_phrase_does_not_extend_short_match(spark):
    words = [f"w{n}" for n in range(80)]
    rows = [
        make_doc_with_passage(1, " ".join(words)),
        make_doc_with_passage(2, " ".join(words[10:58] + words[20:26])),
    ]
    assert_rows(spans(spark, rows), [])


def test_spans_cover_all_exact_matches_with_earlier_documents(spark):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(900)]
    texts = []
    for _ in range(25):
        starts = rng.choices(range(800), k=12)
        texts.append(
            [word for n in starts for word in vocabulary[n : n + rng.randint(20, 90)]]
        )
    detected_spans = spans(spark, enumerate(map(" ".join, texts))).collect()
    actual = {
        (doc_id, n)
        for doc_id, start, end, _ in detected_spans
        for n in range(start, end)
    }
    first_doc_by_ngram, expected = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                expected |= {(doc_id, n) for n in range(start, start + 50)}
    assert expected and expected <= actual and len(actual) <= 1.02 * len(expected)


def test_remove_passages_preserves_other_text_rows_and_columns(spark):
    docs = documents(
        spark, [(1, " é0\t1\n2  3 4\xa04 5 "), (2, "all gone"), *EDGE_CASE_ROWS]
    )
    spans_to_remove = [(1, 4, 5), (1, 1, 3), (2, 0, 2)]
    passages = spark.createDataFrame(
        spans_to_remove, "doc_id long, start_word long, end_word long"
    )
    result = remove_passages(docs, passages)
    assert result.columns == docs.columns
    expected = [(1, " é0\t3 5 ", None), (2, "", None), *EDGE_CASE_ROWS]
    assert_rows(result.select("doc_id", "text", "lang"), expected)


def test_empty_table_returns_no_passages(spark):
    assert_rows(spans(spark, []), [])


def test_job_writes_all_documents_with_removal_stats(spark, tmp_path):
    passage = generate_text("passage", 60)
    output_dir = str(tmp_path / "out")
    data_dir = write_dataset(
        tmp_path, documents=[(1, passage), (2, f"own {passage}"), (3, None)]
    )
    main(["deduplicated_passages", "--data", data_dir, "--out", output_dir])
    expected = [
        (1, passage, 0, 0, None),
        (2, "own ", 1, 60, [1]),
        (3, None, 0, 0, None),
    ]
    assert_rows(spark.read.parquet(output_dir), expected)
