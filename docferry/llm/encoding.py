"""Encode batches of texts as token ids, minimizing tokenizer work where its configuration allows."""

from __future__ import annotations

import os
import re
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from docferry.llm.arrays import lengths_to_offsets, concat_ranges, split_words

# A worker clears its cache of tokenized words once it exceeds this many entries.
REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 128
# Control character inserted between words to mark where each word's token ids end.
_SEPARATOR = "\x01"
_PROBE_TEXT = "It's  a\tProbe,\n\nin 2 lines. "
# Latin-1 letters, none of which are combining characters, and the trailing punctuation allowed in a simple word.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKS = ".,;:!?"


class TextEncoder:
    """Tokenizer wrapper that caches token ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider, text_ids, *ids_per_word = _encode(
            self._tokenizer, [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self._by_word = text_ids == list(chain.from_iterable(ids_per_word))
        self._plain = SimpleWordEncoder.of(self._tokenizer) if self._by_word else None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            ids, lengths = _flatten_token_ids(
                _encode(self._tokenizer, texts.to_pylist())
            )
            return ids, lengths_to_offsets(lengths)
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        words = split_words(texts)
        vocabulary = words.vocabulary.cast(pa.large_string())
        part_arrays = self._plain.cut(vocabulary) if self._plain else [vocabulary]
        word_parts = pa.concat_arrays(part_arrays).dictionary_encode()
        cache_indices = self._entries(word_parts.dictionary)[
            word_parts.indices.to_numpy()
        ].reshape(len(part_arrays), -1)
        ids, offsets = _gather_segments(
            self._ids, lengths_to_offsets(self._lengths), cache_indices.T.ravel()
        )
        ids, offsets = _gather_segments(ids, offsets[:: len(part_arrays)], words.codes)
        return ids, offsets[words.offsets]

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        # Build the hash table on the small side and probe with the large side, which is much cheaper.
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        routes = [(misses, self._encode_divided)]
        if self._plain:
            is_simple = pc.match_substring_regex(
                words.take(misses), f"^{_LETTER}+$"
            ).to_numpy(zero_copy_only=False)
            routes = [
                (misses[is_simple], self._plain.encode),
                (misses[~is_simple], self._encode_divided),
            ]
        for indices, encode_fn in routes:
            cache_indices[indices] = len(self._known) + np.arange(len(indices))
            new_words = words.take(indices)
            word_list = new_words.to_numpy(zero_copy_only=False).tolist()
            encoded_batches = (
                encode_fn(word_list[start : start + _WORDS_PER_CALL])
                for start in range(0, len(word_list), _WORDS_PER_CALL)
            )
            ids, lengths = map(
                np.concatenate,
                zip((self._ids, self._lengths), *encoded_batches, strict=True),
            )
            self._known, self._ids, self._lengths = (
                pa.concat_arrays([self._known, new_words]),
                ids,
                lengths,
            )
        return cache_indices

    def _encode_divided(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word counts. Encodes one joined string for speed, unless the separator is ambiguous."""
        ids = np.array(
            _encode(self._tokenizer, [f" {_SEPARATOR} ".join([*words, ""])])[0], "<u4"
        )
        separator_positions = (
            np.flatnonzero(ids == self._divider[0]) if len(self._divider) == 1 else ()
        )
        if len(separator_positions) == len(words):
            return (
                np.delete(ids, separator_positions),
                np.diff(separator_positions, prepend=-1) - 1,
            )
        return _flatten_token_ids(_encode(self._tokenizer, words))

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._lengths = np.empty(0, "<u4"), np.empty(0, np.int64)


class SimpleWordEncoder:
    """Fast path for simple words: letters followed by at most one punctuation mark.

    Normalization and pre-tokenization dominate tokenizer runtime. Here they are precomputed per letter, and
    words go directly to the tokenizer's model, whose end-of-word suffix marks where each word's ids end.
    """

    def __init__(self, tokenizer: Tokenizer, translation_table: dict[int, str]) -> None:
        self._spelling = translation_table
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        vocabulary = self._model.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> SimpleWordEncoder | None:
        """Return None unless the tokenizer marks word ends, ignores case, and splits simple words only at punctuation."""
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            normalizer is None
            or pre_tokenizer is None
            or not getattr(tokenizer.model, "end_of_word_suffix", None)
        ):
            return None
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            re.fullmatch(f"{_LETTER}*[{_MARKS}]?", token.content)
            for token in added_tokens
        ):
            return None
        letters = re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
        pieces_by_letter = {
            letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in letters
        }
        encoder = cls(
            tokenizer,
            {
                ord(letter): "".join(piece for piece, _ in pieces)
                for letter, pieces in pieces_by_letter.items()
            },
        )

        base_words = [*letters, "".join(letters), "".join(reversed(letters))]
        probe_words = [
            *base_words,
            *(word + mark for word, mark in zip(base_words, cycle(_MARKS))),
        ]
        stems, punctuation = (
            part.to_pylist() for part in encoder.cut(pa.array(probe_words))
        )
        for stem, punctuation_ids, expected_ids in zip(
            stems,
            _encode(tokenizer, punctuation),
            _encode(tokenizer, probe_words),
            strict=True,
        ):
            ids, lengths = encoder.encode([stem])
            if (
                lengths.tolist() != [len(ids)]
                or [*ids.tolist(), *punctuation_ids] != expected_ids
            ):
                return None
        return encoder

    def cut(self, words: pa.Array) -> list[pa.Array]:
        """Split simple words into ASCII-lowercased letters and trailing punctuation. Other words are left intact."""
        is_simple = pc.match_substring_regex(words, f"^{_LETTER}+[{_MARKS}]?$")
        stems = pc.if_else(
            is_simple, pc.ascii_lower(pc.ascii_rtrim(words, _MARKS)), words
        )
        has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
        return [
            stems,
            pc.if_else(
                has_punctuation,
                pc.utf8_slice_codeunits(words, -1),
                pa.scalar("", words.type),
            ),
        ]

    def encode(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts for letter-only words."""
        ids = np.array(
            _encode(self._model, [" ".join(stems).translate(self._spelling)])[0], "<u4"
        )
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _flatten_token_ids(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(sequences), "<u4"), np.fromiter(
        map(len, sequences), np.int64
    )


def _gather_segments(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated segments of ``ids`` selected by ``indices``, and their new offsets."""
    lengths = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)
