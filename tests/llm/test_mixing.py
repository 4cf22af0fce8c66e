from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docferry.llm import mixing, queries
from docferry.llm.mixing import Target
from docferry.llm.topics import fit_topics, compute_term_vectors, with_topics
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns, words
from tests.support import assert_same_rows, read_table_records


@pytest.fixture(scope="module")
def skewed(spark):
    """A skewed corpus where one source has half the rows, and language and topic are correlated with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 = 1 THEN NULL ELSE concat('s', id % 3) END AS source",
        "IF(pmod(hash(id, 1), 10) < IF(id % 2 = 0, 8, 5), 'en', 'de') AS lang",
        "IF(pmod(hash(id, 2), 10) < IF(id % 3 = 0, 2, 4), 'law', 'general') AS topic",
        "pmod(hash(id, 3), 200) AS n_tokens",
    )


def sum_weighted_tokens_by(df, group_col, weight_col):
    return dict(
        df.groupBy(group_col)
        .agg(F.sum(F.col("n_tokens") * F.col(weight_col).cast("double")))
        .collect()
    )


def test_mixture_matches_all_target_marginals(skewed):
    targets = {
        "source": Target({"hot": 3, "s0": 2, "s1": 2, "s2": 2}, rest=1),
        "lang": Target({"en": 1, "de": 1}),
        "topic": Target({"law": 0.4, "general": 0.6}),
    }
    result = mixing.sample_mixture(skewed, mixing.fit_mixture(skewed, targets, 0.4))
    budget = 0.4 * skewed.agg(F.sum("n_tokens")).first()[0]
    for column, target in targets.items():
        weights = {**target.weights, **({None: target.rest} if target.rest else {})}
        expected = {
            value: budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert sum_weighted_tokens_by(result, column, "probability") == pytest.approx(
            expected, rel=1e-6
        )
        assert sum_weighted_tokens_by(result, column, "sampled") == pytest.approx(
            expected, rel=0.06
        )


def test_fully_samples_undersized_source_and_excludes_untargeted_sources(skewed):
    targets = {"source": Target({"hot": 1, "s0": 9, "absent": 5})}
    result = mixing.sample_mixture(
        skewed, mixing.fit_mixture(skewed, targets, 0.4)
    ).withColumn("whole", F.lit(1))
    expected_tokens = sum_weighted_tokens_by(result, "source", "probability")
    total_tokens = sum_weighted_tokens_by(result, "source", "whole")
    assert (
        expected_tokens["s0"] == pytest.approx(total_tokens["s0"])
        and expected_tokens["s1"] == expected_tokens[None] == 0
    )
    assert sum(expected_tokens.values()) == pytest.approx(
        0.4 * sum(total_tokens.values())
    )


def test_conflicting_targets_yield_finite_factors_and_last_takes_precedence():
    cell_values = np.array([[0, 1], [0, 1]])
    factors, expected_tokens, error = mixing.rake(
        cell_values,
        np.array([100.0, 100.0]),
        [np.array([9.0, 1]), np.array([1.0, 9])],
        50,
    )
    assert (
        np.isfinite(factors).all()
        and expected_tokens[1] == pytest.approx([5, 45])
        and error == pytest.approx(8)
    )


def test_unmet_targets_raise_unless_last_prevails_is_set(spark):
    docs = spark.range(2).selectExpr("id AS source", "id AS lang", "100 AS n_tokens")
    targets = {"lang": Target({"0": 9, "1": 1}), "source": Target({"0": 1, "1": 9})}
    with pytest.raises(mixing.TargetsNotMetError, match="800.00%"):
        mixing.fit_mixture(docs, targets, 0.25)
    assert mixing.fit_mixture(
        docs, targets, 0.25, last_prevails=True
    ).miss == pytest.approx(8)


def test_probabilities_match_reference_raking(skewed):
    docs = skewed.filter("doc_id < 500 AND source IS NOT NULL")
    shares = {
        "source": {"hot": 0.4, "s0": 0.2, "s1": 0.2, "s2": 0.2},
        "lang": {"en": 0.5, "de": 0.5},
    }
    shares["topic"] = {"law": 0.4, "general": 0.6}
    rows = docs.collect()
    probs, budget = dict.fromkeys(rows, 1.0), 0.2 * sum(row.n_tokens for row in rows)
    for column, value in [
        (column, value) for column in shares for value in shares[column]
    ] * 50:
        group = [row for row in rows if row[column] == value]
        factor = (
            budget
            * shares[column][value]
            / sum(row.n_tokens * probs[row] for row in group)
        )
        probs |= {row: factor * probs[row] for row in group}
    mixture = mixing.fit_mixture(
        docs, {column: Target(weights) for column, weights in shares.items()}, 0.2
    )
    actual = dict(
        mixing.sample_mixture(docs, mixture).select("doc_id", "probability").collect()
    )
    assert (
        actual == pytest.approx({row.doc_id: prob for row, prob in probs.items()})
        and mixture.miss < 1e-8
    )


def test_topics_cluster_by_subject_not_language(spark):
    def make_text(seed: int) -> str:
        vocabulary = [f"subject{seed % 3}-{n}" for n in range(20)] + [
            f"lang{seed % 2}-{n}" for n in range(60)
        ]
        return " ".join(random.Random(seed).choices(vocabulary, k=200))

    docs = documents(spark, list(map(make_text, range(240))), langs=["aa", "bb"] * 120)
    assignments = (
        with_topics(docs, fit_topics(docs, n_topics=3))
        .select(F.col("doc_id") % 3, "topic")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({topic for _, topic in assignments}) == 3


def test_baselines_and_centroids_are_fitted_on_all_documents(spark):
    def make_text(seed: int) -> str:
        return " ".join(
            random.Random(seed).choices(
                [f"subject{seed % 3}-{n}" for n in range(20)], k=30
            )
        )

    texts = list(map(make_text, range(9_000)))
    langs = ["rare" if i < 40 else "lone" if i < 43 else "common" for i in range(9_000)]
    topics = fit_topics(documents(spark, texts, langs=langs).repartition(5), n_topics=3)

    vectors = compute_term_vectors(pa.array(texts))[1].astype(float)
    means = {
        None: vectors.mean(axis=0),
        "rare": vectors[:40].mean(axis=0),
        "common": vectors[43:].mean(axis=0),
    }
    assert topics.baselines.keys() == means.keys()
    assert all(
        topics.baselines[lang] == pytest.approx(mean, abs=1e-12)
        for lang, mean in means.items()
    )
    points = topics.distinctive(vectors, langs)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    for subject in range(3):
        total = points[subject::3].sum(axis=0)
        assert (
            np.abs(topics.centres - total / np.linalg.norm(total)).max(axis=1).min()
            < 1e-9
        )


def test_tempered_target_assigns_weight_per_value(spark):
    sizes = [("a", 81), ("b", 16), ("c", 9), (None, 4), ("d", None)]
    cells = spark.createDataFrame(sizes, "source string, n_tokens int")
    assert dict(mixing.tempered_target(cells, "source", 0.5).collect()) == {
        "a": 9,
        "b": 4,
        "c": 3,
        None: 2,
    }


def test_meets_per_source_targets_with_many_skewed_sources(spark):
    sizes = {f"site{i}": 4 if i % 2 else 400 + i for i in range(600)}
    docs = documents(
        spark, ["word " * size for size in sizes.values()], sources=list(sizes)
    )
    large_source_weights = {
        source: size**0.5 for source, size in sizes.items() if size > 4
    }
    scale = (0.6 * sum(sizes.values()) - 4 * 300) / sum(large_source_weights.values())
    expected = {
        source: (
            scale * large_source_weights[source]
            if source in large_source_weights
            else 4
        )
        for source in sizes
    }
    assert sum_weighted_tokens_by(
        queries.draw_balanced_mixture(docs), "source", "probability"
    ) == pytest.approx(expected, rel=1e-6)


def test_mixture_is_unchanged_when_too_large_to_collect_or_broadcast(
    spark, monkeypatch
):
    docs = spark.range(1_200, numPartitions=2).selectExpr(
        "id AS doc_id",
        "CASE id % 300 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE concat('s', id % 300) END AS source",
        "CASE id DIV 300 WHEN 0 THEN 'de' WHEN 1 THEN 'xx' ELSE 'en' END AS lang",
        "IF(id % 3 = 0, 1, 400 + id % 300) AS n_tokens",
        "'kept' AS salt",
    )
    targets = {
        "lang": Target({"en": 2, "de": 1}),
        "source": mixing.tempered_target(docs, "source", 0.5),
    }
    driver_result = mixing.sample_mixture(docs, mixing.fit_mixture(docs, targets, 0.3))
    monkeypatch.delattr(mixing, "rake")
    mixture = mixing.fit_mixture(docs, targets, 0.3, max_bytes=1_000)
    distributed_result = mixing.sample_mixture(docs, mixture, max_bytes=1_000)
    assert_same_rows(
        distributed_result.drop("probability"), driver_result.drop("probability")
    )
    for column in ("doc_id", *targets):
        assert sum_weighted_tokens_by(
            distributed_result, column, "probability"
        ) == pytest.approx(sum_weighted_tokens_by(driver_result, column, "probability"))
    expected_tokens = dict(
        mixture.factors["source"].select("value", "expected_tokens").collect()
    )
    assert expected_tokens == pytest.approx(
        sum_weighted_tokens_by(distributed_result, "source", "probability")
    )


def test_rake_fully_samples_smallest_cell_of_undersized_category():
    cell_values = np.array([[0, 1, 0, 1], [0, 0, 1, 1]])
    sizes = np.array([1e6, 1.0, 1e8, 1e8])
    factors, *_ = mixing.rake(
        cell_values, sizes, [np.array([9.0, 1]), np.array([1.0, 1])], 5e7
    )
    assert factors[0][1] * factors[1][0] >= 1 - 1e-6


def test_sample_corpus_mixture_meets_token_budget(spark, sample_dir):
    result = queries.mixture_sample(spark, sample_dir)
    token_counts = [
        (row["doc_id"], len(words(row["text"])))
        for row in read_table_records(sample_dir, "documents")
    ]
    assert_same_rows(result.select("doc_id", "n_tokens"), token_counts)
    assert sum(
        sum_weighted_tokens_by(result, "lang", "probability").values()
    ) == pytest.approx(0.6 * sum(n for _, n in token_counts))
    assert (
        result.first()["target_miss"] < 1e-6
        and len(sum_weighted_tokens_by(result, "topic", "sampled")) == 8
    )


@pytest.mark.parametrize(("dropped", "topic"), [([], "stray"), (["topic"], "topic 0")])
def test_handles_edge_case_rows_and_column_name_collisions(spark, dropped, topic):
    texts = [
        *EDGE_CASE_TEXTS,
        "The Court ruled on the license of the software",
        "word " * 200_000,
        "twin",
        "twin",
    ]
    ids = [None, *range(len(texts) - 3), 99, 99]
    nullable_values = [None] * 3 + ["x"] * (len(texts) - 3)
    docs = with_clashing_columns(
        documents(spark, texts, ids, nullable_values, nullable_values[::-1])
    )
    result = queries.draw_balanced_mixture(
        docs.select(*(f"`{name}`" for name in docs.columns if name not in dropped))
    )
    assert_same_rows(
        result.select("doc_id", "n_tokens"),
        zip(ids, (len(words(text)) for text in texts), strict=True),
    )
    assert result.filter(
        "probability BETWEEN 0 AND 1 AND sampled IS NOT NULL"
    ).count() == len(texts)
    assert (
        result.filter(F.col("topic") != topic).isEmpty()
        and result.filter("doc_id = 99").distinct().count() == 1
    )


def test_handles_empty_input_and_zero_token_documents(spark):
    assert queries.draw_balanced_mixture(documents(spark, [])).isEmpty()
    assert_same_rows(
        queries.draw_balanced_mixture(documents(spark, [None, ""])).select("sampled"),
        [(False,)] * 2,
    )
