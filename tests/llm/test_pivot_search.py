from __future__ import annotations

import math
import operator

import numpy as np
import pytest
from pyspark.sql import functions as F

from docferry.llm import pivot_search, queries
from docferry.llm.pivot_search import (
    PivotIndex,
    build_pivot_table,
    quantize_vectors,
    top_inner_products,
)
from tests.llm.corpora import with_clashing_columns
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_table_records,
)

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scores = {
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        }
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_sample_nearest_neighbours_match_brute_force(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_reference_sql(queries.nearest_embeddings, result_df, sample_dir)
    embeddings = read_table_records(sample_dir, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    assert_same_rows(
        result_df, brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    )


def test_large_norm_vectors_score_exactly_and_overflow_raises_only_in_top_k(spark):
    raw_rows = [
        (0, [1.0, 0, 0]),
        (1, [1e7, 0, 0]),
        (2, [2.0, 1e30, -1e30]),
        (3, [0.5, 1, 1]),
        (4, [-1e30, 0, 0]),
    ]
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in raw_rows
    ]
    float_rows = [(vec_id, list(map(float, vector))) for vec_id, vector in raw_rows]
    vectors_df = quantize_vectors(
        spark.createDataFrame(float_rows, "vec_id long, embedding array<double>"),
        "embedding",
        256,
    )
    queries_df = vectors_df.filter("vec_id < 4")
    assert_same_rows(
        top_inner_products(queries_df, vectors_df, k=3, block_rows=2),
        brute_force_top_k(rows[:4], rows, 3),
    )
    with pytest.raises(Exception, match="overflows a long"):
        top_inner_products(queries_df, vectors_df, k=4).collect()


def test_queries_prune_blocks_of_other_clusters(spark, monkeypatch):
    rng = np.random.default_rng(1)
    visits = []
    original_fn = pivot_search._further_visits
    monkeypatch.setattr(
        pivot_search,
        "_further_visits",
        lambda *args: visits.append(original_fn(*args)) or visits[0],
    )
    points = np.repeat(rng.integers(-200, 200, (20, 32)), 100, axis=0) + rng.integers(
        -5, 6, (2_000, 32)
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=5, block_rows=100
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::20], rows, 5))
    assert visits[0].select(F.explode("asked")).count() < 0.05 * 100 * 19


def test_handles_multiple_blocks_ties_duplicates_and_mixed_dimensions(spark):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.integers(-3, 4, (400, 4)).tolist()))
    rows += [(400 + i, [3, 3, 3, 3]) for i in range(200)]
    rows += [
        rows[0],
        rows[401],
        (700, []),
        (710, [5]),
        (720, [1, 1, 1, 1, 10**9]),
        (730, [0, 0, 0, 0, -(10**9)]),
    ]
    rows += [(820, [2**40])]
    invalid_rows = [(None, [9, 9, 9, 9]), (800, None), (810, [9, None, 9, 9])]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows + invalid_rows, VECTOR_SCHEMA)
    )
    queries_df = vectors_df.filter("vec_id IS NULL OR vec_id % 10 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, k=3, n_pivots=4, block_rows=50
    )
    assert_same_rows(
        result_df,
        set(brute_force_top_k([row for row in rows if row[0] % 10 == 0], rows, 3)),
    )


def test_pivot_index_prunes_most_clustered_vectors_with_full_recall():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-200, 200, (40, 32)), 100, axis=0) + rng.integers(
        -5, 6, (4_000, 32)
    )
    index = PivotIndex(np.arange(4_000), vectors, *build_pivot_table(vectors, 32))
    for query_id in range(0, 4_000, 200):
        scores = np.where(
            np.arange(4_000) == query_id, -(10**9), vectors @ vectors[query_id]
        )
        top_ids, _ = index.search(query_id, vectors[query_id], 5)
        assert top_ids.tolist() == np.argsort(-scores, kind="stable")[:5].tolist()
    assert index.n_scored < 20 * 4_000 / 4


def test_quantization_floors_components_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, math.inf, None, 2.0**100],)], "embedding array<float>"
    )
    assert quantize_vectors(df, "embedding", 256).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        2.0**108,
    ]


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = spark.createDataFrame([(1, [1]), (2, [-2])], VECTOR_SCHEMA)
    empty_df = vectors_df.filter(F.lit(False))
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, k=5), [(1, 1, 2, -2), (2, 1, 1, -2)]
    )
    assert top_inner_products(vectors_df.limit(1), vectors_df.limit(1), k=5).isEmpty()
    assert (
        top_inner_products(empty_df, vectors_df, k=5).isEmpty()
        and top_inner_products(vectors_df, empty_df, k=5).isEmpty()
    )
