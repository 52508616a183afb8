"""Compact windows, which group all subsequences of a text by MinHash value.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree of a text's token hashes, a node at
``centre`` whose subtree spans ``left:right`` has the minimum hash in that span. Every subsequence
within the span that includes the centre therefore has the same MinHash. For ``n`` tokens, only
about ``2 n / width`` nodes span at least ``width`` tokens.
"""

import numpy as np

# Hash ties are broken by position times this multiplier, modulo 2**32. Using the golden ratio
# (Fibonacci hashing) keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_MASK = 2**32 - 1


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return ``left``, ``centre`` and ``right`` rows for nodes spanning at least ``width`` tokens.

    ``bounds`` holds the boundary offsets of the texts in ``hashes``. The trees for all texts are
    built together, top-down, one level per iteration.
    """
    positions = np.arange(len(hashes) + 1, dtype=np.uint32)
    keys = np.append(hashes, np.uint64(0)) >> 32 << 32 | positions * np.uint32(
        _HASH_MULTIPLIER
    )
    spans = np.stack([bounds[:-1], bounds[1:]], axis=1)
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        left, right = spans.T
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], spans.ravel())[::2]
        centre = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).astype(np.int64)
        nodes.append(np.stack([left, centre, right]))
        spans = np.stack([left, centre, centre + 1, right], axis=1).reshape(-1, 2)
    return np.concatenate(nodes, axis=1)


def sliding_jaccard(
    left_tokens: np.ndarray, right_tokens: np.ndarray, width: int
) -> np.ndarray:
    """Compute the Jaccard similarity of aligned sliding windows of ``width`` 32-bit tokens."""
    interleaved = np.stack([left_tokens, right_tokens], axis=1).ravel()
    union_sizes = _sliding_distinct_count(interleaved, 2 * width)[::2]
    return (
        _sliding_distinct_count(left_tokens, width)
        + _sliding_distinct_count(right_tokens, width)
        - union_sizes
    ) / union_sizes


def _sliding_distinct_count(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in each sliding window.

    A token is counted only in windows that contain it but not its previous occurrence.
    """
    positions = np.arange(len(tokens))
    prev_positions = np.full(len(tokens), -1)
    sorted_keys = np.sort(tokens.astype(np.int64) << 32 | positions)
    duplicate_idx = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    prev_positions[sorted_keys[duplicate_idx + 1] & _LOW_32_MASK] = (
        sorted_keys[duplicate_idx] & _LOW_32_MASK
    )
    entry_counts = np.bincount(
        np.maximum(prev_positions, positions - width) + 1, minlength=len(tokens)
    )
    return (np.cumsum(entry_counts) - positions)[: len(tokens) - width + 1]
