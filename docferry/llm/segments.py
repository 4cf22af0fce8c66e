"""Find all maximal scoring segments of sequences and estimate their statistical significance.

In a random sequence of ``n`` scores with a negative mean, the number of segments scoring at least ``s`` is
Poisson with mean ``rate * n * exp(-decay * s)`` (Karlin and Altschul, 1990). The maximum segment score therefore
follows a Gumbel distribution, and longer texts need higher scores to be significant.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from docferry.llm.arrays import lengths_to_offsets


class Segments(NamedTuple):
    """Scored segments. Segment ``i`` belongs to sequence ``owners[i]`` and spans ``[starts[i], stops[i])``."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    scores: np.ndarray


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Return each sequence's top-scoring segment and, recursively, those on either side, ordered by position.

    ``scores`` holds the concatenated integer sequences. A single pass over the positive scores finds all
    segments (Ruzzo and Tompa, 1999). Each segment links to the nearest earlier one that starts at a lower
    cumulative score, and merges with that predecessor if it also ends at a higher cumulative score.
    """
    prefix_sums = lengths_to_offsets(scores)
    positions = np.flatnonzero(scores > 0)
    seq_ids = np.searchsorted(offsets, positions, side="right") - 1
    stack, current_seq_id, seq_start_idx = [], -1, 0
    for seq_id, position, low, high in np.stack(
        [seq_ids, positions, prefix_sums[positions], prefix_sums[positions + 1]], axis=1
    ).tolist():
        if seq_id != current_seq_id:
            current_seq_id, seq_start_idx = seq_id, len(stack)
        start, prev_idx = position, len(stack) - 1
        while prev_idx >= seq_start_idx:
            _, prev_start, _, prev_low, prev_high, prev_link = stack[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev_idx:]
            prev_idx = prev_link
        stack.append((seq_id, start, position + 1, low, high, prev_idx))
    seq_ids, starts, stops, lows, highs, _ = np.array(stack, np.int64).reshape(-1, 6).T
    return Segments(seq_ids, starts, stops, highs - lows)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores in random sequences."""

    rate: float
    decay: float

    def log_expected(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log of the E-value, the expected number of segments scoring at least this high at this length."""
        return np.log(self.rate * lengths) - self.decay * scores

    def surprise(
        self, seq_ids: np.ndarray, scores: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the joint surprisal (negative log probability) of each sequence's segments, floored at 0.

        If the r-th best segment has E-value ``e``, the probability of ``r`` such segments is below
        ``e^r / r!``. The most significant ``r`` is used. Segments with equal scores are treated as duplicates.
        """
        neg_log_e = -self.log_expected(scores, lengths[seq_ids])
        seq_ids, sorted_log_e = np.unique(
            [seq_ids[neg_log_e > 0], -neg_log_e[neg_log_e > 0]], axis=1
        )
        seq_ids = seq_ids.astype(np.int64)
        ranks = np.arange(len(seq_ids)) - np.searchsorted(seq_ids, seq_ids) + 1
        log_factorials = np.cumsum(np.log(np.arange(1, len(seq_ids) + 1)))
        surprisal = np.zeros(len(lengths))
        np.maximum.at(
            surprisal, seq_ids, log_factorials[ranks - 1] - ranks * sorted_log_e
        )
        return surprisal


def fit_extreme_value_distribution(
    maxima: np.ndarray, n_sequences: np.ndarray, lengths: np.ndarray
) -> ExtremeValueDistribution:
    """Fit the distribution by maximum likelihood, given the sequence count and total length per maximum score.

    A maximum of 0 means the sequence has no segments. A pseudo-observation of length 1 and score 1 keeps the
    fit defined when there are no segments at all, giving a decay of 1, as expected for exact log-odds.
    """
    maxima, n_sequences, lengths = (
        np.append(values, 1.0) for values in (maxima, n_sequences, lengths)
    )
    n_observed = n_sequences[maxima > 0].sum()
    decays = np.geomspace(0.05, 20, 1_201)
    rates = n_observed / (np.exp(-np.outer(decays, maxima)) @ lengths)
    log_likelihoods = n_observed * np.log(rates * decays) - decays * (
        n_sequences @ maxima
    )
    return ExtremeValueDistribution(
        float(rates[log_likelihoods.argmax()]), float(decays[log_likelihoods.argmax()])
    )
