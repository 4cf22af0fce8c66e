"""The insults in this module are invented words used as test data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docferry.llm import tables, toxicity
from docferry.llm.arrays import lengths_to_offsets
from docferry.llm.queries import toxicity_scores
from docferry.llm.segments import (
    ExtremeValueDistribution,
    fit_extreme_value_distribution,
    find_maximal_segments,
)
from docferry.llm.tables import save
from docferry.llm.tokens import find_tokens
from docferry.llm.toxicity import (
    CLEAN,
    SCALE,
    TOXIC,
    UNSEEN,
    Priors,
    score_toxicity,
    train_toxicity_model,
)
from docferry.operators import joins
from docferry.operators.distribute import SCAN_PARALLELISM
from docferry.session import materialize, session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    read_table_records,
)

INSULTS = ["grobwit", "zurkface", "blägg", "vexpig"]
TOXIC_TEXT = "Grobwit and ZURKFACE, you blägg"


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


TEXTS = [make_toxic_text(seed) if seed % 5 == 0 else prose(seed) for seed in range(300)]
LABELS = [(seed, int(seed % 5 == 0)) for seed in range(300)]
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"doc_id": doc_id, "toxic": label} for doc_id, label in rows], LABEL_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        documents(spark, TEXTS), create_labels_df(spark, LABELS)
    )


def reference_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple[int, int, int]]:
    """Find maximal segments by brute force: take the highest-scoring (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, stop + 1), 2)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        []
        if score <= 0
        else [
            *reference_maximal_segments(scores, start, a),
            (a, b, score),
            *reference_maximal_segments(scores, b, stop),
        ]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.integers(-5, 5), max_size=25), max_size=4))
def test_maximal_segments_match_brute_force(sequences):
    scores = sum(sequences, [])
    offsets = lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))
    segments = find_maximal_segments(np.array(scores, np.int32), offsets)
    expected = [
        (n, *segment)
        for n in range(len(sequences))
        for segment in reference_maximal_segments(scores, offsets[n], offsets[n + 1])
    ]
    assert list(zip(*segments, strict=True)) == expected


def test_distribution_fitted_on_short_sequences_predicts_long_sequence_maxima():
    def sample_max_scores(n_sequences: int, length: int) -> np.ndarray:
        scores = (
            np.random.default_rng(length)
            .normal(-500, 1_000, n_sequences * length)
            .astype(np.int64)
        )
        segments = find_maximal_segments(scores, np.arange(n_sequences + 1) * length)
        max_scores = np.zeros(n_sequences)
        np.maximum.at(max_scores, segments.owners, segments.scores / 1_000)
        return max_scores

    distribution = fit_extreme_value_distribution(
        sample_max_scores(2_000, 200), np.ones(2_000), np.full(2_000, 200)
    )
    assert distribution.decay == pytest.approx(1, abs=0.08)
    p_values = -np.expm1(
        -np.exp(distribution.log_expected(sample_max_scores(500, 2_000), 2_000))
    )
    assert np.mean(p_values <= 0.2) == pytest.approx(0.2, abs=0.07)


def test_additional_segments_increase_significance_unless_duplicated():
    sequence_ids = np.array([0, 1, 1, 2, 2, 3])
    scores = np.array([5.0, 5.0, 5.0, 5.0, 4.0, 5.0])
    significance = ExtremeValueDistribution(0.01, 1).surprise(
        sequence_ids, scores, np.array([100, 100, 100, 10**6, 0])
    )
    assert significance == pytest.approx([5, 5, 8 + math.log(2), 0, 0])


def test_tokenizer_ignores_case_and_punctuation_and_uses_code_point_offsets():
    texts = ["🙂 Été, été!", "", "a1-b 你好x", "ab ba"]
    tokens = find_tokens(pa.array(texts))
    spans_by_text = np.split(
        np.stack([tokens.starts, tokens.ends], axis=1), tokens.offsets[1:-1]
    )
    actual = [
        [text[start:end] for start, end in spans]
        for text, spans in zip(texts, spans_by_text, strict=True)
    ]
    assert actual == [["Été", "été"], [], ["a1", "b", "你", "好", "x"], ["ab", "ba"]]
    assert (
        tokens.hashes[0, 0] == tokens.hashes[0, 1] and len(set(tokens.hashes[0])) == 8
    )


def reference_document_frequencies(label: int) -> Counter:
    """Count documents per token or stem hash, capped by a linear-counting estimate of distinct preceding tokens."""
    doc_ids_by_hash = defaultdict(set)
    context_sketches = defaultdict(set)
    for doc_id in (doc_id for doc_id, doc_label in LABELS if doc_label == label):
        previous_hash = 0
        for hashes in find_tokens(pa.array([TEXTS[doc_id]])).hashes.T.tolist():
            for term_hash in hashes:
                doc_ids_by_hash[term_hash].add(doc_id)
                context_sketches[term_hash].add(previous_hash % 64)
            previous_hash = hashes[0]
    limits = {
        term_hash: round(-64 * math.log(max(1 - len(bits) / 64, 1e-99)))
        for term_hash, bits in context_sketches.items()
    }
    return Counter(
        {
            term_hash: min(len(doc_ids), limits[term_hash])
            for term_hash, doc_ids in doc_ids_by_hash.items()
        }
    )


def test_weights_match_full_and_leave_one_out_log_odds(model):
    toxic_counts = reference_document_frequencies(TOXIC)
    clean_counts = reference_document_frequencies(CLEAN)
    toxic_prior = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())

    def compute_weight(n_toxic: int, n_clean: int) -> float:
        classes = (n_toxic, toxic_prior), (n_clean, 1 - toxic_prior)
        g_statistic = 2 * sum(
            n * math.log(n / prior / (n_toxic + n_clean)) for n, prior in classes if n
        )
        log_odds = math.log((n_toxic + toxic_prior) / toxic_prior) - math.log(
            (n_clean + 1 - toxic_prior) / (1 - toxic_prior)
        )
        return (
            log_odds
            * (g_statistic >= Priors.min_statistic and log_odds >= Priors.min_log_odds)
            - Priors.token_cost
        )

    *term_weights, default_weights = (
        model.lexicon.weights[[CLEAN, TOXIC, UNSEEN]].T / SCALE
    ).tolist()
    actual = dict(zip(model.lexicon.hashes.tolist(), term_weights, strict=True))
    count_pairs = [
        (n, clean_counts[term_hash]) for term_hash, n in toxic_counts.items()
    ]
    expected = [
        (
            compute_weight(a, max(b - 1, 0)),
            compute_weight(a - 1, b),
            compute_weight(a, b),
        )
        for a, b in count_pairs
    ]
    assert set(actual) <= set(toxic_counts) and np.allclose(
        [actual.get(term_hash, default_weights) for term_hash in toxic_counts],
        expected,
        atol=1e-3,
    )


def test_detects_unseen_insult_inflections_by_stem(model):
    predictions = model.judge(
        pa.array([prose(999) + " Grobwits, zurkfaced!"]), 0.01
    ).to_pylist()
    assert predictions[0]["score"] > 0.5 and len(predictions[0]["passages"]) == 1


def test_finds_all_toxic_passages_at_correct_offsets_in_long_text(spark, model):
    filler = " 🙂 " + prose(999, 60_000) + " "
    texts = [TOXIC_TEXT + filler + TOXIC_TEXT + filler + TOXIC_TEXT, filler]
    rows_by_id = {
        row["doc_id"]: row
        for row in records(score_toxicity(documents(spark, texts), model))
    }
    assert [
        texts[0][passage["start"] : passage["end"]]
        for passage in rows_by_id[0]["passages"]
    ] == [TOXIC_TEXT] * 3
    assert (
        rows_by_id[0]["score"] > 0.9
        and rows_by_id[1]["score"] < 0.1
        and not rows_by_id[1]["passages"]
    )


def test_handles_edge_case_texts_duplicate_rows_and_clashing_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, make_toxic_text(1_000), make_toxic_text(1_000)]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[None] * len(EDGE_CASE_TEXTS) + [1, 1])
    )
    rows = records(score_toxicity(docs_df, model))
    assert len(rows) == len(texts) and len({row["score"] for row in rows}) == 2
    assert all(
        (row["score"] >= 0.3) == bool(row["passages"]) == (row["doc_id"] == 1)
        for row in rows
    )
    assert all(row["record"] == "stray" for row in rows)


def test_training_ignores_duplicates_and_invalid_labels(spark, model):
    texts = [*TEXTS, *[TEXTS[0]] * 50, TOXIC_TEXT, TOXIC_TEXT, TOXIC_TEXT]
    docs_df = documents(
        spark, texts, ids=[*range(300), *[0] * 25, *range(300, 325), 325, 326, None]
    )
    labels = [
        *LABELS,
        *LABELS,
        *((n, 1) for n in range(300, 325)),
        (325, None),
        (326, 7),
        (None, 0),
        (999, 1),
    ]
    retrained = train_toxicity_model(
        with_clashing_columns(docs_df),
        with_clashing_columns(create_labels_df(spark, labels)),
    )
    assert np.array_equal(retrained.lexicon.weights, model.lexicon.weights)
    assert (retrained.chance, retrained.intercept, retrained.slope) == (
        model.chance,
        model.intercept,
        model.slope,
    )


def set_bloom_filter_bits(monkeypatch, bits: int) -> None:
    for module in (joins, toxicity):
        monkeypatch.setattr(module, "SIEVE_BITS", bits)


@pytest.mark.parametrize(
    ("sieve_bits", "n_shuffles"),
    [(joins.SIEVE_BITS, 0), (len(TEXTS), 0), (len(TEXTS) - 1, 1)],
)
def test_shuffles_texts_only_when_count_exceeds_bloom_filter_bits(
    spark, model, monkeypatch, capsys, sieve_bits, n_shuffles
):
    docs_df = save(documents(spark, TEXTS))
    set_bloom_filter_bits(monkeypatch, sieve_bits)
    monkeypatch.setattr(
        tables, "materialize", lambda df: df.explain("formatted") or materialize(df)
    )
    with session_settings(spark, {SCAN_PARALLELISM: "3"}):
        retrained = train_toxicity_model(docs_df, create_labels_df(spark, LABELS))
    shuffle_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert (
        shuffle_inputs
        and sum("text#" in columns for columns in shuffle_inputs) == n_shuffles
    )
    assert np.array_equal(retrained.lexicon.weights, model.lexicon.weights)
    assert (retrained.chance, retrained.intercept, retrained.slope) == (
        model.chance,
        model.intercept,
        model.slope,
    )


@pytest.mark.parametrize("sieve_bits", [joins.SIEVE_BITS, 4])
@pytest.mark.parametrize("id", ["doc_id", "concat('page-', doc_id)"])
def test_deduplicates_texts_and_resolves_labels_by_majority_vote(
    spark, monkeypatch, id, sieve_bits
):
    ids_by_text = {
        "a tie": [1, 2],
        "outvoted by a repeated row": [3, 3, 4],
        "shares an id with another text": [4],
        "labelled three times": [5],
        None: [6],
        "": [7],
        "A tie": [8],
        "has no usable label": [None, 9, 10, 11, 1 + joins.SIEVE_BITS],
    }
    label_rows = [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 0),
        (5, 0),
        (5, 1),
        (6, 1),
        (7, 0),
        (8, 0),
        (9, None),
        (10, 7),
    ]
    texts, ids = zip(
        *(
            (text, doc_id)
            for text, doc_ids in ids_by_text.items()
            for doc_id in doc_ids
        ),
        strict=True,
    )
    input_dfs = documents(spark, texts, ids), create_labels_df(
        spark, [*label_rows, (None, 1), (99, 1)]
    )
    examples, count_tokens = [], toxicity.count_tokens
    set_bloom_filter_bits(monkeypatch, sieve_bits)
    monkeypatch.setattr(
        toxicity,
        "count_tokens",
        lambda df: examples.extend(records(df)) or count_tokens(df),
    )
    train_toxicity_model(*(df.withColumn("doc_id", F.expr(id)) for df in input_dfs))
    toxic_texts = ["a tie", "shares an id with another text", ""]
    clean_texts = ["outvoted by a repeated row", "labelled three times", "A tie"]
    assert_same_rows(
        examples,
        [
            *((text, TOXIC) for text in toxic_texts),
            *((text, CLEAN) for text in clean_texts),
        ],
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    texts = [*TEXTS, *(f"{prose(500)} {TOXIC_TEXT} {number}" for number in range(40))]
    labels_df = create_labels_df(
        spark, [*LABELS, *((doc_id, 1) for doc_id in range(300, 340))]
    )
    predictions = train_toxicity_model(documents(spark, texts), labels_df).judge(
        pa.array([prose(500)]), 0.01
    )
    assert predictions.to_pylist()[0]["score"] < 0.3


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 0), (2, 0), (3, 0)], 0.2), ([(0, 1), (3, 0)], 0.5)],
)
def test_score_is_constant_when_either_class_has_no_tokens(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_labels_df(spark, labels))
    )
    assert [row["score"] for row in records(scored_df)] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_scoring_empty_input_returns_no_rows_and_has_no_shuffle(spark, model):
    scored_df = score_toxicity(save(documents(spark, [])), model)
    assert scored_df.isEmpty() and "Exchange" not in get_physical_plan(scored_df)


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_records(data_dir, "labels")
    }
    held_out_rows = [
        row
        for row in records(toxicity_scores(spark, data_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    confusion = Counter(
        (labels[row["doc_id"]], row["predicted"]) for row in held_out_rows
    )
    assert (
        confusion[1, 1] >= 19 * confusion[1, 0]
        and confusion[0, 0] > 99 * confusion[0, 1]
    )
