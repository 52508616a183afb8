"""Batch tokenization with ``tokenizers``, encoding each distinct word only once.

Per-word encoding matches full-text encoding only if the tokenizer drops whitespace, ignores case
and splits letters from punctuation. This is checked on a probe text; tokenizers that fail the check
fall back to encoding full texts.
"""

import os
from collections.abc import Callable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from wickline.llm.arrays import (
    sizes_to_bounds,
    release_memory,
    split_by_size,
    split_text_batches,
)

_PROBE_TEXT = " It's  One\tWORD, unsplittability?!\n\ntwo; three: 34 é.x Àíß, "
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[[:punct:]]*)$"
# Byte-level vocabularies map each byte to its Latin-1 character, except these, mapped from U+0122.
_BYTE_TO_CODE_POINT = {
    byte: 0x122 + i for i, byte in enumerate([*range(0x80, 0xA1), 0xAD])
}
_ENCODE_BATCH_SIZE = 2**16
_STEM_BATCH_SIZE = 32
_ID_LIST_TYPE = pa.list_(pa.int32())


class BulkTokenizer:
    """Encodes full texts to token ids without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str):
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._full = Tokenizer.from_str(tokenizer_json)
        self._full.no_truncation()
        self._full.no_padding()
        # Lowercase Latin-1 letters can skip normalization and splitting, which dominate runtime.
        self._bare = Tokenizer(self._full.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        added_tokens = (
            token.content for token in self._full.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [_PROBE_TEXT, *(f"word{char}" for char in punctuation), *added_tokens]
        )
        text_ids = self._texts(pa.array([probe]))
        word_ids = self._words(pa.array(probe.split()))
        self._is_wordwise = text_ids.values.equals(word_ids.values)

    def blocks(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Split the batch into blocks and yield each one with the token ids of its texts."""
        blocks = list(split_text_batches([batch]))
        bounds = []
        segments = []
        for block in blocks:
            segment_lists = self._split(block["text"].fill_null(""))
            bounds.append(segment_lists.offsets.to_numpy())
            segments.append(segment_lists.values.dictionary_encode())
        if not blocks:
            return
        segments = pa.chunked_array(segments).unify_dictionaries().chunks
        release_memory()
        encoded = (self._words if self._is_wordwise else self._texts)(
            segments[0].dictionary
        )
        for block, block_bounds, block_segments in zip(blocks, bounds, segments):
            yield block, _concat_lists(
                encoded.take(block_segments.indices), block_bounds
            )
        release_memory()

    def _split(self, texts: pa.Array) -> pa.ListArray:
        if self._is_wordwise:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)

    def _words(self, words: pa.Array) -> pa.ListArray:
        stems, suffixes = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        encoded_parts = [
            _encode_distinct(self._stems, pc.utf8_lower(stems).fill_null("")),
            _encode_distinct(self._texts, pc.coalesce(suffixes, words)),
        ]
        interleave_order = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return _concat_lists(
            pa.concat_arrays(encoded_parts).take(interleave_order),
            2 * np.arange(len(words) + 1),
        )

    def _texts(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start, stop in split_by_size(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_SIZE
        ):
            chunks.append(_encode(self._full, texts[start:stop].to_pylist()))
        return pa.concat_arrays(chunks)

    def _stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems in batches, terminating each with a delimiter that no stem can contain."""
        delimited = pc.binary_join_element_wise(stems, "", " | ")
        batch_bounds = np.append(np.arange(0, len(stems), _STEM_BATCH_SIZE), len(stems))
        lines = pc.binary_join(
            pa.ListArray.from_arrays(batch_bounds, delimited), ""
        ).to_pylist()
        translation_table = [_BYTE_TO_CODE_POINT.get(byte, byte) for byte in range(256)]
        lines = [
            line.encode().decode("latin-1").translate(translation_table)
            for line in lines
        ]
        chunks = [
            _encode(self._bare, lines[i : i + 256])
            for i in range(0, len(lines) + 1, 256)
        ]
        ids = pa.concat_arrays(chunks).values.to_numpy()
        is_delimiter = ids == ids[-1:]
        sizes = np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        if len(sizes) != len(stems):
            return self._texts(stems)
        return pa.ListArray.from_arrays(sizes_to_bounds(sizes), ids[~is_delimiter])


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


def _encode_distinct(
    encode: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    distinct = texts.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
