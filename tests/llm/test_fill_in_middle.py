from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docferry.llm.fill_in_middle import (
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from docferry.llm.queries import infilling_examples
from docferry.llm.rank_index import fit_rank_index
from docferry.llm.tables import save
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_physical_plan,
)

UNIT_PATTERNS = {
    "lines": r"[^\n]*\n|[^\n]+",
    "words": r"(?a)\S+\s*|\s+",
    "characters": r"(?s).",
}
RESULT_COLUMNS = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
ADVERSARIAL_TEXTS = [
    "a <P> b\nc",
    "<S>",
    "x\n<M>",
    "<\nP>\n<\nS\n>\n<",
    "<p>\n<<\n>>\nM>",
    "\n",
    "\n" * 9,
    "🙂\né\n" * 5,
]
TEXTS = [
    *EDGE_CASE_TEXTS * 3,
    *ADVERSARIAL_TEXTS * 3,
    *map(prose, range(30)),
    "long line " * 30_000 + "\n" + "short\n" * 40_000,
]


def reference_fill_in_middle(doc_id, text, infilling):
    text, (prefix_token, suffix_token, middle_token) = text or "", infilling.sentinels
    units = re.findall(UNIT_PATTERNS[infilling.unit], text)
    digest = hashlib.sha256(
        f"{infilling.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in infilling.sentinels)
        or draws[2] % 100 >= infilling.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    form = "psm"
    context = prefix_token + prefix + suffix_token + suffix
    if draws[3] % 100 < infilling.suffix_first_percent:
        form = "spm"
        context = suffix_token + suffix + prefix_token + prefix
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + middle_token + middle,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 10**9), max_size=400),
    st.sampled_from([0, 1, 127, 128, 4_095]),
)
def test_rank_index_predicts_within_max_error_and_selects_exact_values(gaps, max_error):
    values = np.cumsum(gaps, dtype=np.int64)
    ranks = np.arange(len(gaps))
    index = fit_rank_index(values, max_error)
    assert np.abs(index.predict(ranks) - values).max(initial=0) <= max_error
    assert index.select(ranks).tolist() == values.tolist()


def test_rank_index_uses_one_segment_per_linear_run():
    values = np.cumsum([80] * 5_000 + [3] * 5_000) + np.arange(10_000) % 2
    index = fit_rank_index(values, 7)
    assert len(index.slopes) == 2 and index.residuals.nbytes == 10_000


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(max_error=0, seed=1),
        InfillingConfig("words", percent=60, suffix_first_percent=20),
        InfillingConfig("characters", sentinels=Sentinels("[pre]", "[suf]", "[mid]")),
    ],
)
def test_output_matches_python_reference_and_round_trips(spark, infilling):
    ids = [None, 5, 5, -3, *range(4, len(TEXTS))]
    result = save(fill_in_middle(documents(spark, TEXTS, ids), infilling=infilling))
    assert_same_rows(
        result.select(RESULT_COLUMNS),
        [
            reference_fill_in_middle(*row, infilling)
            for row in zip(ids, TEXTS, strict=True)
        ],
    )
    restored = result.select(
        restore_text(F.col("output"), F.col("form"), infilling.sentinels)
    )
    assert_same_rows(restored, [(text or "",) for text in TEXTS])


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    docs = with_clashing_columns(documents(spark, [prose(1)] * 3, ids=[None, 8, 8]))
    result = fill_in_middle(
        docs.withColumns(
            dict.fromkeys(["cuts", "form", "output", "first"], F.lit("stray"))
        )
    )
    expected = [
        (*reference_fill_in_middle(doc_id, prose(1), InfillingConfig()), "stray")
        for doc_id in (None, 8, 8)
    ]
    assert_same_rows(result.select(*RESULT_COLUMNS, "cuts"), expected)


def test_empty_input_returns_no_rows_without_shuffle(spark):
    result = fill_in_middle(save(documents(spark, [])))
    assert result.isEmpty() and "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("cuts_of(") == 1


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("<P>", "P", "<M>"), ("|p|", "<S>", "<M>"), ("", "a", "b")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=Sentinels(*marks))


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        infilling_examples, infilling_examples(spark, sample_dir), sample_dir
    )
