"""A learned index for looking up values by rank in a long ascending sequence.

A piecewise linear model predicts each value within a fixed error bound, and a residual of a few bits makes the
prediction exact (Boffa, Ferragina and Vinciguerra, 2021). The original sequence is not stored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_INITIAL_WINDOW_SIZE = 128


@dataclass(frozen=True)
class RankIndex:
    """Piecewise linear index. Segment ``s`` starts at ``(first_ranks[s], first_values[s])`` with slope ``slopes[s]``."""

    first_ranks: np.ndarray
    first_values: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        segment_ids = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        deltas = np.rint(
            self.slopes[segment_ids] * (ranks - self.first_ranks[segment_ids])
        )
        return self.first_values[segment_ids] + deltas.astype(np.int64)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact values at the zero-based ``ranks``."""
        return self.predict(ranks) + self.residuals[ranks]


def fit_rank_index(values: np.ndarray, max_error: int) -> RankIndex:
    """Fit a piecewise linear index that predicts all ``values`` within ``max_error``, in linear time."""
    if max_error < 0:
        raise ValueError(f"max_error must not be negative, not {max_error}")
    first_ranks, slopes, start = [], [], 0
    while start < len(values):
        length, slope = _fit_longest_segment(values[start:], max_error)
        first_ranks.append(start)
        slopes.append(slope)
        start += length
    residuals = np.empty(0, np.min_scalar_type(-max_error - 1))
    index = RankIndex(
        np.array(first_ranks, np.int64),
        values[first_ranks],
        np.array(slopes),
        residuals,
    )
    return replace(
        index,
        residuals=(values - index.predict(np.arange(len(values)))).astype(
            residuals.dtype
        ),
    )


def _fit_longest_segment(values: np.ndarray, max_error: int) -> tuple[int, float]:
    """Return the length and slope of the longest segment through the first value that stays within ``max_error``.

    Each value shrinks the cone of feasible slopes, and the segment ends when the cone is empty.
    """
    if len(values) == 1:
        return 1, 0.0
    window_size = _INITIAL_WINDOW_SIZE
    while True:
        value_deltas = values[1:window_size] - values[0]
        rank_deltas = np.arange(1, len(value_deltas) + 1)
        min_slopes = np.maximum.accumulate((value_deltas - max_error) / rank_deltas)
        max_slopes = np.minimum.accumulate((value_deltas + max_error) / rank_deltas)
        n_feasible = np.count_nonzero(min_slopes <= max_slopes)
        if n_feasible < len(value_deltas) or window_size >= len(values):
            return (
                n_feasible + 1,
                (min_slopes[n_feasible - 1] + max_slopes[n_feasible - 1]) / 2,
            )
        window_size *= 4
