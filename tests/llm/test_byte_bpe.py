"""Test that chunked encoding matches whole-text encoding and that decoding restores the bytes."""

import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, write_dataset
from tests.support import assert_rows
from wickline.llm.byte_bpe import SPLIT_PATTERN, decode, encode, load_vocabulary
from wickline.llm.queries import BYTE_RANKS_FILE, token_round_trip, get_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"ab's 1\n\t!é語😀\0\x1c\x85",
    "'ll",
    "'re",
    "  ",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["1" * 40, " " * 40]
# With this pattern, scans that start inside a long number never resynchronize.
GROUPED_DIGITS_PATTERN = r"\p{N}{1,3}| ?\p{L}+|\s*\n+|\s+(?!\S)|\s+|[^\s\p{L}\p{N}]+"


def assert_round_trip(spark, rows, pattern=SPLIT_PATTERN, **chunk_options):
    vocabulary = load_vocabulary(get_tokenizer_path(BYTE_RANKS_FILE), pattern)
    reference = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    encoded_df = encode(documents(spark, rows), vocabulary, **chunk_options)
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    expected = [
        (doc_id, reference.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_rows(encoded_df.select("*", decode(col("ids"), vocabulary)), expected)


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[3], (None, "ab" * 40_000)]]
)
def test_edge_case_rows_round_trip(spark, rows):
    assert_round_trip(spark, rows)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, GROUPED_DIGITS_PATTERN])
@pytest.mark.parametrize(("chunk", "overlap"), [(7, 7), (23, 12)])
def test_chunk_boundaries_do_not_change_token_ids(spark, pattern, chunk, overlap):
    rng = random.Random(chunk)
    weights = [5] * (len(EDGE_CASE_FRAGMENTS) - 2) + [1, 1]
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, weights, k=rng.randrange(70)))
        for _ in range(1500)
    ]
    rows = list(enumerate(texts))
    assert_round_trip(spark, rows, pattern, chunk_chars=chunk, overlap_chars=overlap)


def test_splitting_matches_tiktoken_for_old_and_new_unicode_characters(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = (
        "".join(f"{chr(cp)}'s 1{chr(cp)}" for cp in code_points[start : start + 2000])
        for start in range(0, len(code_points), 2000)
    )
    assert_round_trip(spark, list(enumerate(texts)), chunk_chars=5000, overlap_chars=64)


def test_decode_returns_raw_bytes_for_incomplete_utf8(spark):
    vocabulary = load_vocabulary(get_tokenizer_path(BYTE_RANKS_FILE))
    ids_df = spark.createDataFrame(
        [([vocabulary.ranks[b"\xc3"]],), (None,)], "ids array<int>"
    )
    assert_rows(ids_df.select(decode(col("ids"), vocabulary)), [(b"\xc3",), (b"",)])


def test_round_trip_report_includes_digests(spark, tmp_path):
    report = token_round_trip(
        spark, write_dataset(tmp_path, documents=[(1, "Hello"), (2, None)])
    )
    payloads = ((15496).to_bytes(4, "little"), b"Hello", b"")
    ids_digest, text_digest, empty_digest = (
        sha256(payload).hexdigest() for payload in payloads
    )
    assert_rows(
        report, [(1, 1, ids_digest, text_digest), (2, 0, empty_digest, empty_digest)]
    )
