"""Split texts into case-insensitive alphanumeric tokens with hashes and character offsets."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from docferry.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

# Unicode character name prefixes for scripts that do not separate words with spaces.
UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
# Prefixes of these lengths approximate the stem shared by a token's inflected forms.
STEM_LENGTHS = (4, 5, 7)
_CODE_POINT_BITS = 21


class Tokens(NamedTuple):
    """Tokenized texts. Text ``i`` has tokens ``offsets[i]:offsets[i + 1]``, with positions in its own code points.

    ``hashes`` has one row for the full tokens, followed by one row for each of ``STEM_LENGTHS``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_tokens(texts: pa.Array) -> Tokens:
    """Tokenize ``texts`` into runs of letters, marks and digits, or single characters for unspaced scripts."""
    decoded = [
        text.decode(errors="replace") + "\n"
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        "".join(["\n", *decoded]).encode("utf-32-le"), np.uint32
    )
    lowercase_table, is_spaced = _build_character_tables(code_points)
    chars = lowercase_table[code_points]
    is_joinable = is_spaced[code_points]
    in_token = chars > 0
    continues_token = is_joinable[:-1] & is_joinable[1:]
    starts = np.flatnonzero(in_token[1:] & ~continues_token)
    ends = np.flatnonzero(in_token[:-1] & ~continues_token)

    lengths = ends - starts
    positional_codes = chars[in_token] + (
        concat_ranges(np.zeros_like(lengths), lengths) << _CODE_POINT_BITS
    )
    prefix_sums = np.cumsum(np.pad(mix64(positional_codes.view(np.uint64)), (1, 0)))
    char_offsets = lengths_to_offsets(lengths)[:-1]
    hashes = (
        prefix_sums[
            char_offsets
            + [
                lengths,
                *(np.minimum(lengths, stem_length) for stem_length in STEM_LENGTHS),
            ]
        ]
        - prefix_sums[char_offsets]
    )
    hashes[0] += GOLDEN_GAMMA
    text_starts = lengths_to_offsets(np.array([len(text) for text in decoded]))
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return Tokens(
        hashes.view(np.int64), starts - base_offsets, ends - base_offsets, offsets
    )


def compute_token_stats(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token and stem hashes, their document frequencies, and sketches of their preceding tokens.

    Each preceding token sets one bit in a 64-bit sketch, so sketches can be merged with bitwise OR.
    """
    text_ids = np.repeat(np.arange(len(tokens.offsets) - 1), np.diff(tokens.offsets))
    prev_hashes = np.where(
        np.diff(text_ids, prepend=-1) == 0, np.roll(tokens.hashes[0], 1), 0
    )
    unique_hashes, codes = np.unique(tokens.hashes.ravel(), return_inverse=True)
    sketches = np.zeros(len(unique_hashes), np.int64)
    np.bitwise_or.at(
        sketches, codes, np.tile(1 << (prev_hashes & 63), len(tokens.hashes))
    )
    pair_keys = np.sort(
        codes * len(tokens.offsets) + np.tile(text_ids, len(tokens.hashes))
    )
    return (
        unique_hashes,
        np.bincount(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0] // len(tokens.offsets)
        ),
        sketches,
    )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for the lowercase form (0 for separators) and the spaced-script flag."""
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    lowercase_table = np.zeros(len(is_present), np.int32)
    is_spaced = np.zeros(len(is_present), bool)
    for code_point in np.flatnonzero(is_present).tolist():
        if unicodedata.category(character := chr(code_point))[0] in "LMN":
            lowercase_table[code_point] = ord(character.lower()[0])
            is_spaced[code_point] = not unicodedata.name(character, "").startswith(
                UNSPACED_SCRIPTS
            )
    return lowercase_table, is_spaced
