"""Overlap bounds that a source must meet to match a span containing an uncovered token of a region.

The bounds only prune sources that would fail verification, so they cause no false negatives.
"""

import numpy as np

from wickline.llm.arrays import (
    sizes_to_bounds,
    in_ranges,
    find_run_bounds,
    find_true_runs,
)

# Subtracted from the threshold so that rounding errors cannot prune a span that just meets it.
_ROUNDING_TOLERANCE = 1e-5


class UncoveredRegion:
    """A region's ``tokens`` and their coverage by passages.

    ``was_open`` marks the initially uncovered tokens, and ``is_open`` those still uncovered.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        uncovered_positions: np.ndarray,
        width: int,
        threshold: float,
    ):
        self.tokens = tokens
        self.width = width
        self.share = threshold - _ROUNDING_TOLERANCE
        self.was_open = np.bincount(uncovered_positions, minlength=len(tokens)) > 0
        self.is_open = self.was_open.copy()
        order = np.argsort(tokens, kind="stable")
        run_bounds = find_run_bounds(tokens[order])
        # Prefix counts of the tokens' first and last occurrences before each position.
        self._distinct, self._bygone = (
            sizes_to_bounds(np.bincount(order[endpoints], minlength=len(tokens)))
            for endpoints in (run_bounds[:-1], run_bounds[1:] - 1)
        )
        self.is_new = np.diff(self._distinct) > 0

    def useful(self, is_matched: np.ndarray) -> np.ndarray:
        """Return a mask of matched tokens that could be in a span if one source had them all."""
        starts, ends = find_true_runs(is_matched).T
        runs, max_ends = self._reach(np.zeros_like(starts), starts, ends)
        return is_matched & in_ranges(starts[runs], max_ends, len(is_matched))

    def rarest(self, frequencies: np.ndarray) -> np.ndarray:
        """Return a mask of probe tokens such that every matching source contains at least one.

        Tokens with frequency 0 are assumed absent from all sources. The rarest tokens are selected
        until the rest cannot form a span, so a frequent line is only selected if a span could match
        without the rarer text around it.
        """
        is_remaining = frequencies > 0
        is_selected = np.zeros(len(frequencies), bool)
        while (is_remaining := self.useful(is_remaining)).any():
            is_selected |= is_remaining & (
                frequencies < 2 * frequencies[is_remaining].min()
            )
            is_remaining &= ~is_selected
        return is_selected

    def promising(
        self, sources: np.ndarray, positions: np.ndarray, source_positions: np.ndarray
    ) -> np.ndarray:
        """Return the candidate sources that could contain a matching span.

        The region's tokens at ``positions`` occur in ``sources`` at ``source_positions``. The
        arrays must be sorted by source, then position, then source position.
        """
        pair_bounds = find_run_bounds(sources, positions)
        min_source_pos = max_source_pos = source_positions
        if len(pair_bounds) <= len(positions):
            sources = sources[pair_bounds[:-1]]
            positions = positions[pair_bounds[:-1]]
            min_source_pos = source_positions[pair_bounds[:-1]]
            max_source_pos = source_positions[pair_bounds[1:] - 1]
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (sources[1:] != sources[:-1]) | (np.diff(positions) > 1)
        is_boundary[1:-1] |= (np.diff(min_source_pos) > 1) | (
            np.diff(max_source_pos) > 1
        )
        run_bounds = np.flatnonzero(is_boundary)
        first_idx = run_bounds[:-1]
        last_idx = run_bounds[1:] - 1
        sources = sources[first_idx].astype(np.int64)
        source_bounds = (max_source_pos[first_idx], min_source_pos[last_idx] + 1)
        return sources[
            self._reach(
                sources, positions[first_idx], positions[last_idx] + 1, source_bounds
            )[0]
        ]

    def distinct_in(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of distinct tokens in each range."""
        return self._distinct[ends] - self._bygone[starts]

    def _reach(
        self,
        sources: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        source_bounds: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs of matched tokens that can start a span, and each span's maximum end.

        A span needs enough overlap in both positions and distinct tokens. If ``source_bounds`` is
        omitted, the runs are assumed to be contiguous in the source.
        """
        cum_matched = sizes_to_bounds(ends - starts)
        cum_distinct = self._distinct
        cum_new = sizes_to_bounds(cum_distinct[ends] - cum_distinct[starts])
        source_starts, source_ends = source_bounds or (
            cum_matched[:-1],
            cum_matched[1:],
        )
        recurring = cum_distinct[starts] - self._bygone[starts]
        last_by_positions = _last_index_at_least(
            sources,
            cum_matched[:-1] - self.share * (starts + source_starts - cum_matched[:-1]),
            cum_matched[1:] - self.share * (ends + source_ends - cum_matched[1:]),
        )
        last_by_tokens = _last_index_at_least(
            sources,
            cum_new[:-1] - recurring - self.share * (cum_distinct[starts] - recurring),
            cum_new[1:] - self.share * cum_distinct[ends],
        )
        last_run = np.minimum(last_by_positions, last_by_tokens)
        cum_uncovered = sizes_to_bounds(self.is_open)
        max_ends = np.where(
            last_run >= np.arange(len(last_run)), ends[last_run], starts
        )
        runs = np.flatnonzero(
            (max_ends - starts >= self.width)
            & (cum_uncovered[max_ends] > cum_uncovered[starts])
        )
        return runs, max_ends[runs]


def _last_index_at_least(
    groups: np.ndarray, targets: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each row, return the last index in its group whose value is at least the row's target.

    ``groups`` must be sorted, and values are compared at a precision of 1/64. If no row qualifies,
    the result is an index before the start of the group.
    """
    targets, values = (
        (64 * array // 1).astype(np.int64) for array in (targets, values)
    )
    group_offsets = groups * (values.max(initial=0) - targets.min(initial=0) + 1)
    suffix_min = np.minimum.accumulate((group_offsets - values)[::-1])[::-1]
    return np.searchsorted(suffix_min, group_offsets - targets, side="right") - 1
