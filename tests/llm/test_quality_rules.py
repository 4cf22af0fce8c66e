from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docferry.llm import queries
from docferry.llm.quality_rules import (
    apply_quality_rules,
    fit_references,
    jensen_shannon_distance,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    read_table_records,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_corpus_metrics_match_reference_and_verdicts_agree_with_labels(
    spark, sample_dir
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        reference_base_metrics(row["doc_id"], row["text"])
        for row in read_table_records(sample_dir, "documents")
    ]
    assert_same_rows(verdicts_df.select(BASE_COLUMNS), expected)
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_records(sample_dir, "labels")
    }
    confusion = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in records(verdicts_df)
        if not row["base_failed"]
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 4 * confusion[0, True]
    )


def test_handles_edge_case_long_and_duplicate_texts_with_clashing_columns(spark):
    passage = prose(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 9,
        "a " * 50_000,
        prose(2, 100_000),
        "x" * 300_000,
    ]
    texts += [f"{passage} #1 {prose(3, 40)} <{passage} {passage}"]
    result_df = apply_quality_rules(with_clashing_columns(documents(spark, texts)))
    assert_same_rows(
        result_df.select(BASE_COLUMNS),
        [reference_base_metrics(*row) for row in enumerate(texts)],
    )
    assert (
        result_df.filter("kept AND base_failed").isEmpty()
        and result_df.first()["a.b"] == "stray"
    )


def test_divergence_rejects_low_quality_text_unless_data_is_insufficient(spark):
    clean = prose(4, 300)
    long_words = [word for word in clean.split() if len(word) > 4]
    cases = [
        (clean, "en", True),
        (clean, None, True),
        (clean, "de", False),
        (clean.upper(), "en", False),
        (clean.upper(), None, False),
        (clean.upper(), "no reference", False),
        (clean.replace(" ", "$$$ "), "en", False),
        (" ".join(str(number**3) for number in range(200)), "en", False),
        (" ".join(long_words), "en", False),
        (" ".join(long_words[:30]), "en", True),
    ]
    texts, langs, expected_kept = zip(*cases, strict=True)
    verdicts_df = apply_quality_rules(documents(spark, texts, langs=langs))
    assert_same_rows(verdicts_df.select("doc_id", "kept"), enumerate(expected_kept))


def test_rejects_noise_for_any_language_tag_and_keeps_prose_in_any_script(spark):
    # Both the clean and the noisy texts are synthetic.
    clean_by_lang = {
        "it": "La città si sveglia presto, e il mercato apre prima delle sette. Gli abitanti comprano pane, frutta e"
        " formaggio, poi tornano a casa lungo il fiume.",
        "ru": "Город просыпается рано, и рынок открывается до семи часов. Жители покупают хлеб, фрукты и сыр, а потом"
        " идут домой вдоль тихой реки.",
        "zh-Hans": "\n".join(
            f"第{n}天，城市醒得很早，市场在七点以前就开门了。" for n in range(1, 25)
        ),
        "EN_us": prose(4, 300),
    }
    noise, long_words_text = " ".join(f"#{n}$%&|<>" for n in range(300)), " ".join(
        w for w in prose(4, 300).split() if len(w) > 4
    )
    cases = [
        (text, tag, True)
        for lang, text in clean_by_lang.items()
        for tag in (lang, None)
    ]
    cases += [(noise, tag, False) for tag in ("EN", "en-US", "it", "zh", "", None)]
    texts, langs, expected_kept = zip(
        *cases,
        (clean_by_lang["ru"].upper(), "ru", False),
        (long_words_text, " En-GB", False),
        strict=True,
    )
    verdicts_df = apply_quality_rules(documents(spark, texts, langs=langs))
    assert_same_rows(verdicts_df.select("doc_id", "kept"), enumerate(expected_kept))


def test_fitted_references_match_corpus_frequencies_and_apply_to_unseen_text(spark):
    texts = [prose(seed, 300)[::-1] for seed in range(30)]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, None, "untagged"], langs=["XX-y"] * 31 + [None])
    )
    references = fit_references(docs_df)
    counts = Counter(words(" ".join(texts).lower()))
    percentages = {word: 100 * n / counts.total() for word, n in counts.items()}
    assert list(references) == ["xx"] and not fit_references(documents(spark, []))
    assert references["xx"].words == pytest.approx(
        {word: pct for word, pct in percentages.items() if pct >= 0.5}
    )
    unseen = prose(99, 300)[::-1]
    held_out_df = documents(
        spark,
        [unseen, " ".join(w for w in unseen.split() if len(w) > 4)],
        langs=["xx"] * 2,
    )
    verdicts_df = apply_quality_rules(held_out_df, references=references)
    assert_same_rows(verdicts_df.select("doc_id", "kept"), [(0, True), (1, False)])


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [1, 0, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_filter_plan_has_no_shuffle_python_udf_or_recomputed_metrics(spark, sample_dir):
    plan = get_physical_plan(
        apply_quality_rules(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        ).filter("kept")
    )
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("array_join") <= 2
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
