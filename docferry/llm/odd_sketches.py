"""Compute shingle sets, MinHash samples and odd sketches for Jaccard similarity estimation.

An odd sketch flips one bit for each sample. Samples that two documents share cancel in the XOR of
their sketches, so its population count depends only on the few that differ. This makes even a small
sketch accurate at high similarity (Mitzenmacher, Pagh and Pham, 2014).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docferry.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

N_SAMPLES = 512
SKETCH_BITS = 1024
_EMPTY_SAMPLE = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words, but at least one, yields one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    n_words = np.diff(words.offsets)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    lengths = np.repeat(np.minimum(n_words, width), counts)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(width):
        word_hashes = hashes.take(starts + i, mode="clip")
        shingles = np.where(i < lengths, mix64(shingles + word_hashes), shingles)
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def minhash_samples(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``N_SAMPLES`` MinHash samples per set, with collision probability equal to Jaccard similarity.

    Each round hashes every shingle to one slot, which keeps the smallest hash from the earliest round.
    A large set fills all slots in the first round, so the cost is not multiplied by the number of
    samples (Dahlgaard, Knudsen and Thorup, 2017).
    """
    sizes = np.diff(offsets)
    samples = np.full((len(sizes), N_SAMPLES), _EMPTY_SAMPLE)
    pending, next_round = np.flatnonzero(sizes), 0
    while len(pending):
        rounds = np.arange(
            next_round, next_round + 1 + next_round // 2, dtype=np.uint64
        )
        hashes = mix64(
            shingles[concat_ranges(offsets[pending], sizes[pending])]
            + rounds[:, None] * GOLDEN_GAMMA
        )
        slots = np.repeat(pending * N_SAMPLES, sizes[pending]) + (
            hashes & np.uint64(N_SAMPLES - 1)
        ).astype(np.int64)
        ranks = (rounds[:, None] << np.uint64(48)) | (hashes >> np.uint64(16))
        np.minimum.at(samples.reshape(-1), slots.ravel(), ranks.ravel())
        pending = pending[samples[pending].max(axis=1) == _EMPTY_SAMPLE]
        next_round = next_round + len(rounds)
    return samples


def band_keys(samples: np.ndarray, n_bands: int, band_width: int) -> np.ndarray:
    """Hash each LSH band of samples to a key. Documents that share a key are candidate duplicates."""
    bands = samples[:, : n_bands * band_width].reshape(
        len(samples), n_bands, band_width
    )
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for i in range(band_width):
        keys = mix64(keys + bands[:, :, i])
    return keys


def build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build an odd sketch for each row of samples, packed into ``SKETCH_BITS / 64`` uint64 words."""
    bits = (mix64(samples) & np.uint64(SKETCH_BITS - 1)).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(samples))[:, None]
    parity = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    return (
        np.packbits(parity.astype(bool))
        .view(np.uint64)
        .reshape(len(samples), SKETCH_BITS // 64)
    )


def estimate_similarity(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity between one set and each candidate from their odd sketches."""
    odd_bits = np.bitwise_count(sketch ^ candidates).sum(axis=-1)
    parity_bias = np.maximum(1 - 2 * odd_bits / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(parity_bias), 0.0)
