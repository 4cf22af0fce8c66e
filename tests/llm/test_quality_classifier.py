from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm import queries
from docferry.llm.quality_classifier import (
    CHUNK,
    PADDING,
    STRIDE,
    TrainingConfig,
    fit_network,
    compute_gradients,
    score_quality,
    train_quality_classifier,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import records, read_table_records

SHORT_TRAINING = TrainingConfig(steps=60)


def junk(seed):
    """Generate synthetic low-quality text by corrupting prose."""
    return prose(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def network(spark):
    texts = [*map(prose, range(40)), *map(junk, range(40, 80)), None, ""]
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(82)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    return train_quality_classifier(
        *map(with_clashing_columns, (documents(spark, texts), labels_df)),
        training=SHORT_TRAINING,
    )


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_records(sample_dir, "labels")
    }
    rows = records(queries.quality_scores(spark, sample_dir))
    assert len(rows) == len(read_table_records(sample_dir, "documents"))
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_scores_edge_case_long_and_duplicate_texts(spark, network):
    texts = [
        prose(100),
        junk(101),
        prose(102, 100_000),
        prose(102, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = records(
        score_quality(with_clashing_columns(documents(spark, texts)), network).orderBy(
            "doc_id"
        )
    )
    scores = [row["score"] for row in rows]
    assert (
        scores[0] > 0.9 and scores[1] < 0.1 and all(0 <= score <= 1 for score in scores)
    )
    assert scores[2] == pytest.approx(scores[3]) and scores[4] == pytest.approx(
        scores[5]
    )


@pytest.mark.parametrize("text", ["", "é short", "x" * CHUNK, prose(3, 60)])
def test_score_matches_reference_convolution(network, text):
    byte_values, filters = [*text.encode()], network.filters.tolist()
    byte_values += [PADDING] * (CHUNK - len(byte_values))
    chunk_starts = [
        *range(0, len(byte_values) - CHUNK, STRIDE),
        len(byte_values) - CHUNK,
    ]
    activations = []
    for start in chunk_starts:
        windows = [
            byte_values[i : i + len(filters)]
            for i in range(start, start + CHUNK - len(filters) + 1)
        ]
        pooled = [
            max(
                sum(
                    filters[offset][byte][channel] for offset, byte in enumerate(window)
                )
                for window in windows
            )
            for channel in range(len(network.hidden))
        ]
        activations.append(
            np.tanh(np.dot(pooled, network.hidden) + network.hidden_bias)
        )
    log_odds = (
        np.dot(np.mean(activations, axis=0), network.output) + network.output_bias[0]
    )
    assert network.score(pa.array([text]))[0] == pytest.approx(
        1 / (1 + math.exp(-log_odds)), rel=1e-4
    )


def test_trains_on_full_megabyte_texts_across_shards(spark):
    texts = [
        (make_text(seed) * 2_000)[: 1 << 20]
        for seed in range(8)
        for make_text in (junk, prose)
    ]
    labels_df = spark.range(16).selectExpr("id AS doc_id", "id % 2 AS quality")
    model = train_quality_classifier(documents(spark, texts), labels_df)
    clean_score, corrupted_score = model.score(pa.array([prose(100), junk(100)]))
    assert clean_score > 0.6 and corrupted_score < 0.4


def test_corruption_at_any_offset_changes_score(network):
    text = prose(7, 150)
    corrupted_texts = [
        text[:i] + "!! X" + text[i + 4 :] for i in range(0, len(text) - 3, 17)
    ] + [text[:-1] + "!"]
    assert (
        network.score(pa.array(corrupted_texts)) != network.score(pa.array([text]))
    ).all()
    assert network.score(pa.array([text + junk(8) * 10]))[0] < 0.5


def test_training_learns_from_corruption_throughout_long_texts(spark):
    def make_text_pair(seed):
        """Return a synthetic 24-chunk text and a copy with corruption in every other chunk."""
        text = corrupted = prose(seed, 700)[: CHUNK + 23 * STRIDE]
        for offset in range(20, len(text), 2 * STRIDE):
            corrupted = (
                corrupted[:offset] + junk(offset)[:80] + corrupted[offset + 80 :]
            )
        return text, corrupted

    docs_df = documents(
        spark, [text for seed in range(20) for text in make_text_pair(seed)]
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    clean_score, corrupted_score = train_quality_classifier(docs_df, labels_df).score(
        pa.array(make_text_pair(100))
    )
    assert clean_score > 0.9 and corrupted_score < 0.1


def test_batch_gradient_weights_texts_equally_regardless_of_length():
    rng = np.random.default_rng(0)
    examples = [
        rng.integers(97, 110, (n_chunks, CHUNK), np.uint8) for n_chunks in (1, 300, 7)
    ]
    targets = np.array([0.0, 1, 1])
    network = fit_network(examples, targets, TrainingConfig(steps=3, batch_size=3))
    grads_by_example = [
        compute_gradients(network, examples[i : i + 1], targets[i : i + 1])
        for i in range(3)
    ]
    for batch_grad, *example_grads in zip(
        compute_gradients(network, examples, targets), *grads_by_example, strict=True
    ):
        assert np.allclose(batch_grad, np.mean(example_grads, axis=0), atol=1e-6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    examples = rng.integers(97, 110, (4, 2, CHUNK), np.uint8)
    targets = np.array([0.0, 1, 1, 0])
    network = fit_network(examples, targets, TrainingConfig(steps=3))
    network.filters = network.filters.astype(float)

    def compute_loss():
        activations = network.evidence(
            network.responses(examples.reshape(-1, CHUNK)).max(axis=0)
        )
        probabilities = network.probabilities(
            activations.reshape(4, 2, -1).mean(axis=1)
        )
        return -np.mean(
            np.log(np.where(targets == 1, probabilities, 1 - probabilities))
        )

    for weights, grads in zip(
        vars(network).values(),
        compute_gradients(network, examples, targets),
        strict=True,
    ):
        max_grad_index = np.abs(grads).argmax()
        baseline_loss = compute_loss()
        weights.flat[max_grad_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            np.ravel(grads)[max_grad_index], rel=1e-2
        )


def test_handles_empty_training_and_scoring_inputs(spark):
    untrained = train_quality_classifier(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_quality(documents(spark, ["text"]), untrained).first()["score"] == 0.5
    assert score_quality(documents(spark, []), untrained).isEmpty()
