"""Check that a hot key with a third of all rows overloads no task, even with auto-broadcast disabled."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.operators import graphs, joins, profile, reconcile
from docferry.operators.repair import apply_repair, plan_repair
from docferry.session import materialize, session_settings
from tests.support import assert_same_rows, to_multiset, get_shuffle_row_counts

N_DISTINCT, N_COPIES = 40_000, 20_000


@pytest.fixture(autouse=True)
def beyond_broadcast(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def documents(spark, start_id: int, crowd: int | None = None) -> DataFrame:
    """Build documents with sequential IDs from ``start_id``, plus ``N_COPIES`` rows for the optional hot key ``crowd``."""
    ids_df = spark.range(start_id, start_id + N_DISTINCT, numPartitions=4)
    if crowd is not None:
        ids_df = ids_df.union(
            spark.range(N_COPIES, numPartitions=4).select(F.lit(crowd).alias("id"))
        )
    columns = {"owner": F.col("id") % 2, "text": F.when(F.col("id") % 5 != 0, "text")}
    return materialize(ids_df.withColumns(columns))


@pytest.mark.parametrize("crowd", [-5, 500])
def test_find_unmatched_rows_reports_hot_key_rows_without_shuffling_them(spark, crowd):
    source_df = documents(spark, 0)
    index_df = documents(spark, 10, crowd)
    unmatched_df = reconcile.find_unmatched_rows(source_df, index_df).rows.select(
        "side", "id"
    )
    expected = [("missing", n) for n in range(10)] + [
        ("unexpected", N_DISTINCT + n) for n in range(10)
    ]
    assert_same_rows(
        unmatched_df, expected + [("unexpected", crowd)] * N_COPIES * (crowd < 0)
    )
    assert max(get_shuffle_row_counts(unmatched_df)) <= N_DISTINCT


def test_hot_keys_over_broadcast_limit_fall_back_to_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_CROWDS", 1)
    index_df = documents(spark, 0, -1).union(documents(spark, 0, -2))
    unmatched_df = reconcile.find_unmatched_rows(documents(spark, 0), index_df).rows
    assert to_multiset(unmatched_df.select("id")) == {(-1,): N_COPIES, (-2,): N_COPIES}


@pytest.mark.parametrize("crowd", [-5, 500])
def test_repair_drops_hot_key_duplicates_without_shuffling_them(spark, crowd):
    source_df = documents(spark, 0)
    index_df = documents(spark, 10, crowd)
    repaired_df = apply_repair(index_df, materialize(plan_repair(source_df, index_df)))
    assert_same_rows(repaired_df, source_df)
    assert max(get_shuffle_row_counts(repaired_df)) <= N_DISTINCT


@pytest.mark.parametrize("sample_is_small", [True, False])
def test_spot_check_counts_hot_key_rows_without_shuffling_them(
    spark, monkeypatch, sample_is_small
):
    monkeypatch.setattr(profile, "fits_broadcast", lambda _: sample_is_small)
    source_df = documents(spark, 0).filter("id < 4")
    index_df = documents(spark, 1, crowd=2)
    result_df = profile.spot_check(
        source_df, index_df, "id", "owner", per_group=5
    ).select("id", "n_index_docs")
    assert_same_rows(result_df, [(0, 0), (1, 1), (2, N_COPIES + 1), (3, 1)])
    assert max(get_shuffle_row_counts(result_df)) <= (
        20 if sample_is_small else N_DISTINCT
    )


def test_salted_join_distributes_hot_key_across_partitions_and_preserves_rows(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_join(
            skewed_df, lookup_df, "key", "id", "left"
        ).withColumn("task", F.spark_partition_id())
        assert (
            max(to_multiset(joined_df.filter("task >= 0").select("task")).values())
            < 30_000 / 4
        )
    assert_same_rows(joined_df.drop("task"), skewed_df.join(lookup_df, "key", "left"))


def test_graph_operators_handle_high_degree_root_and_hub(spark):
    nodes_df = spark.range(33_000).selectExpr(
        "id", "CASE id % 3 WHEN 1 THEN 0 WHEN 2 THEN id - 1 END AS parent"
    )
    roots_df = graphs.resolve_roots(nodes_df, "id", "parent").select(
        "id", "root_id", "depth"
    )
    assert_same_rows(roots_df, [(n, 0 if n % 3 else n, n % 3) for n in range(33_000)])
    edges_df = nodes_df.filter("parent IS NOT NULL").union(spark.sql("SELECT 0, -1"))
    hops = to_multiset(
        graphs.find_shortest_paths(edges_df, "id", "parent").select("hops")
    )
    assert hops == {(1,): 22_001, (2,): 22_000, (3,): 11_000}
