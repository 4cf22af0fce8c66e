"""Tests that the encoder produces the same token ids as the tokenizer, with or without its fast paths."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from docferry.llm import encoding, queries
from docferry.llm.encoding import SimpleWordEncoder, TextEncoder
from docferry.llm.packing import resolve_tokenizer_path

TEXTS = [
    "",
    "Straße, STRASSE. straße",
    "word Word. WORD!? word.word word's",
    "Élan; élan ÿŸ a×b",
    " . , ",
]
FRAGMENTS = [
    *"aBzÄéßÿŸİΣ×µ́ \n\xa0.,;!?'-7\x01語",
    "'s",
    "the",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
RULE_CHANGES = {
    "keeps case": lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
    "keeps marks on words": lambda tokenizer: setattr(
        tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
    ),
    "cuts long words": lambda tokenizer: setattr(
        tokenizer,
        "pre_tokenizer",
        pre_tokenizers.Split(Regex(r"\p{L}{1,5}|\S"), "removed", invert=True),
    ),
    "has a token of its own for a word": lambda tokenizer: tokenizer.add_tokens(
        ["ord"]
    ),
}


def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))


def assert_encoding_matches(
    encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.fixture(scope="module")
def pair() -> tuple[TextEncoder, Tokenizer]:
    tokenizer = word_tokenizer()
    assert SimpleWordEncoder.of(tokenizer) is not None
    return TextEncoder(tokenizer.to_str()), tokenizer


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_matches_tokenizer_on_arbitrary_texts(pair, texts):
    assert_encoding_matches(*pair, texts)


def test_matches_tokenizer_on_all_latin1_character_pairs(pair):
    characters = bytes(range(256)).decode("latin-1")
    assert_encoding_matches(
        *pair,
        [" ".join(first + second for second in characters) for first in characters],
    )


def test_reencodes_words_after_cache_eviction(pair, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 3)
    for text in TEXTS * 2:
        assert_encoding_matches(*pair, [text])


@pytest.mark.parametrize("rule", RULE_CHANGES)
def test_fast_path_is_disabled_for_unsupported_tokenizer_rules(rule):
    tokenizer = word_tokenizer()
    RULE_CHANGES[rule](tokenizer)
    assert SimpleWordEncoder.of(tokenizer) is None
    assert_encoding_matches(TextEncoder(tokenizer.to_str()), tokenizer, TEXTS)
