"""Tokenize batches of texts into 64-bit hashes of words and word shingles.

A word is a maximal run of characters other than ASCII whitespace. A null text has no words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wickline.llm.arrays import sizes_to_bounds, splitmix64, concat_text_bytes

SHINGLE_WORDS = 5
# Words up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0xD1342543DE82EF95


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into one integer."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(splitmix64(lengths) ^ self.packed(self.starts, lengths))
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            chunk = self.packed(
                self.starts[remaining] + offset, lengths[remaining] - offset
            )
            hashes[remaining] = splitmix64(hashes[remaining] ^ chunk)
            remaining = remaining[lengths[remaining] > offset + 8]
        for i in remaining:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def split_words(texts: pa.Array) -> Words:
    """Split texts into words without normalizing them."""
    return split_words_from_bytes(*concat_text_bytes(texts))


def split_words_from_bytes(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split the output of ``concat_text_bytes`` or ``letter_bytes`` into words."""
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``concat_text_bytes``, but lowercase and replace ASCII non-letters with spaces."""
    data, bounds = concat_text_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    return np.maximum(data * is_letter, 32), bounds


def shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of all ``width``-word shingles, and their bounds per text.

    Shorter texts are padded to form a single shingle. Texts with no words have no shingles.
    """
    words = split_words(pc.utf8_lower(texts))
    counts = np.diff(words.bounds)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    window_hashes = shingle_hashes(word_hashes, width)
    text_ends = np.repeat(np.cumsum(counts + padding), counts + padding)[
        : len(window_hashes)
    ]
    in_bounds = np.arange(len(window_hashes)) + width <= text_ends
    return window_hashes[in_bounds], sizes_to_bounds(
        np.maximum(counts + padding - width + 1, 0)
    )


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + num_windows].view(np.uint64)
    return splitmix64(combined)
