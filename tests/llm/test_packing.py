"""Test that subset sums are optimal and packed sequences contain every token exactly once."""

import struct
from collections import Counter
from itertools import product
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, index_by_id, documents, generate_text
from tests.support import assert_rows, assert_results_equal
from wickline.llm import packing
from wickline.llm.queries import PACKING_TOKENIZER_FILE, get_tokenizer_path

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4)
EDGE_CASE_TEXTS = [
    "It's  İstanbuĺ ́a ΟΔΟΣ 12,5\x1c\x85\xa0語",
    "a<|endoftext|> <|endoftext|>'s",
]
EDGE_CASE_TEXTS += [
    " ".join(f"{char} a{char} {char}A!" for char in map(chr, range(0x250)))
]


@settings(database=None, deadline=None)
@given(HISTOGRAMS, st.integers(0, 90))
def test_subset_sum_matches_brute_force(counts, capacity):
    subsets = product(
        *(range(0, length * n + 1, length) for length, n in counts.items())
    )
    selected = packing.solve_subset_sum(counts, capacity)
    assert sum(selected) == max(
        total for total in map(sum, subsets) if total <= capacity
    )
    assert Counter(selected) <= Counter(counts)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_plan_covers_all_chunks_with_bounded_pattern_count(histogram):
    packed_counts = Counter()
    patterns = packing.plan_sequences(histogram, 40)
    for lengths, num_sequences in patterns:
        assert sum(lengths) <= 40
        for length in lengths:
            packed_counts[length] += num_sequences
    assert packed_counts == histogram and len(patterns) <= 200


def test_plan_beats_first_fit_decreasing():
    assert packing.plan_sequences({3: 2, 2: 4}, 7) == [([3, 2, 2], 2)]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_match_whole_text_tokenization(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    path = get_tokenizer_path(name)
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            checksum = crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start, len(chunk), checksum, len(ids), chunk))
    assert_rows(
        packing.tokenize_and_chunk(documents(spark, rows), path, end_id=1), expected
    )


def make_chunks(spark, rows):
    path = get_tokenizer_path(PACKING_TOKENIZER_FILE)
    return packing.tokenize_and_chunk(
        documents(spark, rows), path, end_id=1, capacity=128
    )


def test_sequences_are_full_contiguous_and_independent_of_input_order(spark):
    rows = (
        [(n, generate_text(n % 90, n % 90)) for n in range(600)]
        + [(None, "same")] * 300
        + EDGE_CASE_ROWS[4:]
    )
    chunks_df = make_chunks(spark, rows)
    assigned_df = packing.assign_chunks(chunks_df, 128)
    assert_results_equal(assigned_df.select(*chunks_df.columns), chunks_df)
    assert_results_equal(
        packing.assign_chunks(make_chunks(spark, rows[::-1]), 128), assigned_df
    )

    sequences = index_by_id(packing.assemble_sequences(assigned_df, -1, 128))
    chunks = assigned_df.collect()
    assert sorted(sequences) == list(range(len(sequences)))
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[chunk.offset :][: chunk.length]
            == chunk.ids
        )
    for _, ids, chunk_lengths in sequences.values():
        assert len(ids) == sum(chunk_lengths) + ids.count(-1) == 128
    assert sum(chunk.length for chunk in chunks) > 0.99 * 128 * len(sequences)


def test_empty_input_produces_no_sequences(spark):
    assert_rows(packing.assign_chunks(make_chunks(spark, []), 128), [])
