from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from docferry.llm import language_model, queries
from docferry.llm.language_model import (
    BUCKETS_PER_ORDER,
    LanguageModelConfig,
    fit_weights,
    score_texts,
)
from docferry.llm.tables import save
from docferry.operators.joins import hash_bucket
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import records, read_table_records


def trigrams(text):
    padded = [" start", " start", *words(lower_ascii(text)), " end"]
    return [tuple(padded[i : i + 3]) for i in range(len(padded) - 2)]


def reference_counts(training_texts):
    ngrams = [
        gram[3 - order :]
        for text in training_texts
        for gram in trigrams(text)
        for order in (1, 2, 3)
    ]
    counts = Counter(ngrams)
    return (
        counts,
        Counter(gram[:-1] for gram in ngrams),
        sum(len(gram) == 1 for gram in counts),
    )


def reference_estimates(gram, counts, context_counts, vocab_size):
    ngrams = [
        gram[3 - order :] for order in (1, 2, 3) if context_counts[gram[3 - order : -1]]
    ]
    bucket = (
        len(ngrams) * BUCKETS_PER_ORDER
        + context_counts[ngrams[-1][:-1]].bit_length()
        - 1
    )
    return bucket, [
        1 / (vocab_size + 1),
        *(counts[ngram] / context_counts[ngram[:-1]] for ngram in ngrams),
    ]


def reference_scores(training_texts, texts, weights):
    counts, context_counts, vocab_size = reference_counts(training_texts)

    def probability(gram):
        bucket, estimates = reference_estimates(
            gram, counts, context_counts, vocab_size
        )
        return np.dot(weights[bucket][: len(estimates)], estimates)

    for grams in map(trigrams, texts):
        base_score = sum(
            math.log10((counts[gram[2:]] + 1) / (context_counts[()] + vocab_size + 1))
            for gram in grams
        )
        n_in_vocab = sum(counts[gram[2:]] > 0 for gram in grams)
        yield len(grams), n_in_vocab, context_counts[()], base_score, sum(
            math.log10(probability(gram)) for gram in grams
        )


@pytest.mark.parametrize("max_fan_out", [256, 3])
def test_scores_match_reference_across_blocks_and_shards(
    spark, monkeypatch, max_fan_out
):
    captured_weights = []
    learn_weights = language_model._learn_weights
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda *args: captured_weights.append(learn_weights(*args))
        or captured_weights[0],
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(seed % 70, 60) for seed in range(120)),
        prose(1, 30_000),
        "a " * 20_000,
    ]
    is_training = F.when(F.col("doc_id") % 4 > 0, F.col("doc_id") % 4 > 1)
    config = LanguageModelConfig(
        deleted_one_in=3,
        block_bytes=4_000,
        tokens_per_shard=5_000,
        max_fan_out=max_fan_out,
    )
    scored = score_texts(
        with_clashing_columns(documents(spark, texts)), is_training, model=config
    )
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4 > 1]
    rows = scored.orderBy("doc_id").collect()
    for row, expected in zip(
        rows, reference_scores(training_texts, texts, captured_weights[0]), strict=True
    ):
        assert row["trains"] == (row["doc_id"] % 4 > 1) and row[2:-1] == pytest.approx(
            expected
        )
    assert (
        captured_weights[0].sum(axis=1) == pytest.approx(1)
        and len(np.unique(captured_weights[0], axis=0)) > 6
    )
    for doc_id in (2, 3, 4, 18, 22, 134):
        leave_one_out_texts = [
            text for i, text in enumerate(texts) if i % 4 > 1 and i != doc_id
        ]
        *_, expected = next(
            reference_scores(leave_one_out_texts, [texts[doc_id]], captured_weights[0])
        )
        assert rows[doc_id]["left_out_score"] == pytest.approx(expected)


def test_interpolation_weights_match_reference_em_on_held_out_texts(spark, monkeypatch):
    captured_weights = []
    learn_weights = language_model._learn_weights
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda *args: captured_weights.append(learn_weights(*args))
        or captured_weights[0],
    )
    texts = [f"{prose(seed % 9, 20)} {prose(seed, 40)}" for seed in range(300)]
    docs = documents(spark, texts)
    score_texts(docs, F.lit(True), model=LanguageModelConfig(deleted_one_in=3))
    held_out_ids = {
        row.doc_id
        for row in docs.filter(
            hash_bucket(3, F.lit("deleted"), "doc_id") == 0
        ).collect()
    }
    ngram_stats = reference_counts(
        [text for n, text in enumerate(texts) if n not in held_out_ids]
    )
    by_bucket = defaultdict(list)
    for bucket, estimates in (
        reference_estimates(gram, *ngram_stats)
        for n in held_out_ids
        for gram in trigrams(texts[n])
    ):
        by_bucket[bucket].append(estimates)
    for bucket, rows in by_bucket.items():
        weights = np.full(len(rows[0]), 1 / len(rows[0]))
        for _ in range(language_model.EM_STEPS):
            joint_probs = weights * np.array(rows)
            soft_counts = (joint_probs / joint_probs.sum(axis=1, keepdims=True)).sum(
                axis=0
            ) + language_model.PRIOR_COUNT
            weights = soft_counts / soft_counts.sum()
        assert captured_weights[0][bucket][: len(weights)] == pytest.approx(
            weights, abs=0.1 if len(rows) > 100 else 0.25
        )


def test_message_count_is_bounded_by_max_fan_out(spark, monkeypatch):
    message_counts = []
    original_answers = language_model._answers
    monkeypatch.setattr(
        language_model,
        "_answers",
        lambda *args: message_counts.append(args[0].count()) or original_answers(*args),
    )
    texts = documents(spark, [prose(seed, 400) for seed in range(144)]).selectExpr(
        "doc_id AS id", "0 AS role", "text"
    )
    language_model._count_ngrams(
        save(language_model._encode_blocks(texts, 1_000)),
        2,
        n_shards=144,
        max_fan_out=12,
    )
    assert len(message_counts) == 2 and max(message_counts) <= 12 * 144


def test_model_outperforms_add_one_unigrams_on_held_out_texts(spark, sample_dir):
    rows = records(queries.language_model_scores(spark, sample_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert (
        len(rows) == len(read_table_records(sample_dir, "documents"))
        and 0.1 < len(held_out) / len(rows) < 0.2
    )
    assert (
        sum(row["base_score"] for row in held_out)
        < sum(row["score"] for row in held_out)
        < 0
    )


def test_em_recovers_known_mixture_weights():
    components = np.array([[0.7, 0.1, 0.2], [0.2, 0.8, 0.1], [0.1, 0.1, 0.7]])
    assert fit_weights(components, 1e6 * components @ [0.5, 0.3, 0.2]) == pytest.approx(
        [0.5, 0.3, 0.2], abs=1e-3
    )


def test_handles_null_and_duplicate_ids_empty_training_set_and_empty_input(spark):
    docs = documents(spark, ["a b", "a b", "a b"], [None, 1, 1])
    assert [row["train_tokens"] for row in records(score_texts(docs, F.lit(True)))] == [
        9
    ] * 3
    assert {
        (row["base_score"], row["score"])
        for row in records(score_texts(docs, F.lit(False)))
    } == {(0, 0)}
    assert score_texts(documents(spark, []), F.lit(True)).isEmpty()
