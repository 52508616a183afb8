"""Byte-level BPE tokenization, parallelized over overlapping chunks for long texts.

A chunk can start mid-word, so its first pre-tokens may be wrong, but the split pattern quickly
resynchronizes. Each chunk therefore overlaps the next. If splitting the full chunk and splitting
only the overlap give the same trailing pre-tokens, the two are in sync and the chunk boundary is
placed before those pre-tokens. Adjacent chunks derive the same boundary from the overlap alone,
so each encodes only the pre-tokens between its boundaries.
"""

import base64
import re
import sys
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, octet_length, xxhash64

from wickline.llm.arrays import (
    sizes_to_bounds,
    lists_to_numpy,
    split_by_size,
    split_text_batches,
)
from wickline.llm.frames import select_texts

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Truncation can corrupt a chunk's last two pre-tokens, so the boundary is one pre-token earlier.
_BOUNDARY_PRETOKENS = 3
_PRETOKEN_CACHE_SIZE = 400_000
_DECODE_BATCH_SIZE = 2**20
_CHUNK_KEY = ("doc_id", "text_hash")
# Placeholders classified as a letter, a number and neither in every Unicode version.
_LETTER, _NUMBER, _NEITHER = "語", "½", "\uffff"


def unicode_stand_ins() -> dict[int, str]:
    """Map code points that ``regex`` and tiktoken classify differently to placeholders.

    Each placeholder has the character class that tiktoken assigns. The libraries use different
    Unicode versions, so a newly added letter in one is a symbol in the other. tiktoken's classes
    can be probed because it drops any text that its pattern does not match.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only, tiktoken_only = {}, {}
    for pattern, placeholder in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER)):
        probe = tiktoken.Encoding(
            "sift", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        tiktoken_chars = set(probe.decode(probe.encode_ordinary(all_chars)))
        regex_chars = set(regex.findall(pattern, all_chars))
        regex_only |= dict.fromkeys(regex_chars - tiktoken_chars, _NEITHER)
        tiktoken_only |= dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return str.maketrans(regex_only | tiktoken_only)


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    stand_ins: Mapping[int, str] = field(default_factory=unicode_stand_ins)

    def tokens(self) -> pa.Array:
        """Return the token bytes, indexed by token id."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)],
            pa.binary(),
        )


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 512,
) -> DataFrame:
    """Tokenize each document without special tokens, returning ``doc_id`` and token ``ids``.

    The result is independent of chunking. If a pre-token spans an entire overlap, the boundary is
    invalid and the rest of the text is re-encoded in one pass from the last valid boundary. Texts
    that fit in one chunk are not shuffled. Null and empty texts produce empty ``ids``; null and
    duplicate document ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")

    def encode_short_texts(batches):
        encoder = _Encoder(vocabulary)
        for batch in split_text_batches(batches):
            ids = [
                encoder.encode(encoder.split(text))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": _to_id_lists(ids)})

    texts = select_texts(docs).fillna({"text": ""})
    is_long = octet_length("text") > chunk_chars + overlap_chars
    chunks = _split_into_chunks(texts.filter(is_long), chunk_chars, overlap_chars)
    encoded_long = _merge_chunks(
        _encode_chunks(chunks, vocabulary, overlap_chars), vocabulary
    )
    encoded_short = texts.filter(~is_long).mapInArrow(
        encode_short_texts, "doc_id long, ids array<int>"
    )
    return encoded_short.unionByName(encoded_long)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, which may not be valid UTF-8. Null input gives empty bytes."""
    tokens = vocabulary.tokens()

    @arrow_udf("binary")
    def concatenate(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = [pa.array([], pa.binary())]
        for start, stop in split_by_size(lengths, _DECODE_BATCH_SIZE):
            token_bytes = tokens.take(id_lists[start:stop].flatten())
            token_lists = pa.ListArray.from_arrays(
                sizes_to_bounds(lengths[start:stop]), token_bytes
            )
            decoded.append(pc.binary_join(token_lists, b""))
        return pa.concat_arrays(decoded)

    return concatenate(ids)


class _Encoder(dict):
    """BPE encoder with a bounded cache mapping pre-tokens to packed 32-bit token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._find_pieces = regex.compile(vocabulary.pattern).findall
        self._stand_ins = vocabulary.stand_ins
        self._find_disputed = _compile_code_point_pattern(
            sorted(vocabulary.stand_ins)
        ).search
        encoding = tiktoken.Encoding(
            "pieces",
            pat_str="(?s).+",
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        self._merge = encoding.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _PRETOKEN_CACHE_SIZE:
            self.clear()
        ids = array("i", self._merge(piece)).tobytes()
        if len(piece) <= 32:
            self[piece] = ids
        return ids

    def split(self, text: str) -> list[str]:
        if text.isascii() or not self._find_disputed(text):
            return self._find_pieces(text)
        lengths = map(len, self._find_pieces(text.translate(self._stand_ins)))
        return [
            text[start:stop] for start, stop in pairwise(accumulate(lengths, initial=0))
        ]

    def encode(self, pretokens: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pretokens))


def _compile_code_point_pattern(code_points: list[int]) -> re.Pattern:
    """Compile a regex for sorted code points that quickly skips characters below the smallest."""
    if not code_points:
        return re.compile("(?!)")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    full_range, *ranges = (
        rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in (code_points, *runs)
    )
    return re.compile(f"[{full_range}](?<=[{''.join(ranges)}])")


def _to_id_lists(encoded: list[bytes]) -> pa.Array:
    bounds = sizes_to_bounds([len(ids) // 4 for ids in encoded])
    return pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(encoded), np.int32))


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into overlapping chunks and deduplicate them, counting occurrences in ``copies``.

    The shuffle also distributes the chunks across the cluster.
    """

    def split_partition(batches):
        for batch in split_text_batches(batches):
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                starts = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
                chunks = {
                    "number": range(len(starts)),
                    "is_last": [start == starts[-1] for start in starts],
                    "text": [
                        text[start : start + chunk_chars + overlap_chars]
                        for start in starts
                    ],
                }
                keys = {
                    name: batch[name].take([row_idx] * len(starts))
                    for name in _CHUNK_KEY
                }
                yield pa.record_batch(keys | chunks)

    schema = "doc_id long, text_hash long, number long, is_last boolean, text string"
    chunks = texts.withColumn("text_hash", xxhash64("text")).mapInArrow(
        split_partition, schema
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def _encode_chunks(
    chunks: DataFrame, vocabulary: Vocabulary, overlap_chars: int
) -> DataFrame:
    """Encode each chunk between its boundaries as ``ids``; ``holds`` flags a valid end boundary."""

    def pretokenize_chunk(
        split, text: str, is_first: bool, is_last: bool
    ) -> tuple[list[str], bool]:
        if not is_first:
            leading_pretokens = split(text[:overlap_chars])[-_BOUNDARY_PRETOKENS:]
            text = "".join(leading_pretokens) + text[overlap_chars:]
        pretokens = split(text)
        if is_last:
            return pretokens, True
        trailing_pretokens = split(text[-overlap_chars:])[-_BOUNDARY_PRETOKENS:]
        if (
            len(trailing_pretokens) == _BOUNDARY_PRETOKENS
            and pretokens[-_BOUNDARY_PRETOKENS:] == trailing_pretokens
        ):
            return pretokens[:-_BOUNDARY_PRETOKENS], True
        return split(text[: -sum(map(len, trailing_pretokens))]), False

    def encode_partition(batches):
        encoder = _Encoder(vocabulary)
        for batch in split_text_batches(batches):
            ids, boundary_flags = [], []
            for chunk in batch.to_pylist():
                position_flags = (chunk["number"] == 0, chunk["is_last"])
                pretokens, is_boundary_valid = pretokenize_chunk(
                    encoder.split, chunk["text"], *position_flags
                )
                ids.append(encoder.encode(pretokens))
                boundary_flags.append(is_boundary_valid)
            keys = {
                name: batch[name]
                for name in (*_CHUNK_KEY, "number", "is_last", "copies")
            }
            yield pa.record_batch(
                {**keys, "holds": boundary_flags, "ids": _to_id_lists(ids)}
            )

    return chunks.mapInArrow(
        encode_partition,
        "doc_id long, text_hash long, number long, is_last boolean, copies long,"
        " holds boolean, ids array<int>",
    )


def _merge_chunks(encoded_chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Concatenate each text's token ids in chunk order.

    From the first chunk with an invalid boundary onward, the ids decode to the correct bytes but
    may be tokenized incorrectly, so they are decoded and re-encoded.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        tokens = vocabulary.tokens()
        valid_ids, pending_bytes = [], []
        for batch in batches:
            chunks = batch.drop_columns("ids").to_pylist()
            for chunk, ids in zip(chunks, lists_to_numpy(batch["ids"])):
                if chunk["holds"] and not pending_bytes:
                    valid_ids.append(ids.tobytes())
                else:
                    pending_bytes.append(b"".join(tokens.take(ids).to_pylist()))
                if chunk["is_last"]:
                    valid_ids.append(
                        encoder.encode(encoder.split(b"".join(pending_bytes).decode()))
                    )
                    doc_id = pa.array([chunk["doc_id"]], pa.int64())
                    merged = pa.record_batch(
                        {"doc_id": doc_id, "ids": _to_id_lists([b"".join(valid_ids)])}
                    )
                    yield from (merged for _ in range(chunk["copies"]))
                    valid_ids, pending_bytes = [], []

    sorted_chunks = encoded_chunks.repartition(*_CHUNK_KEY).sortWithinPartitions(
        *_CHUNK_KEY, "number"
    )
    return sorted_chunks.mapInArrow(merge_partition, "doc_id long, ids array<int>")
