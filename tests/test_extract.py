from __future__ import annotations

from collections import Counter

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from docferry import IndexNotFoundError, StageError, extract
from docferry.jobs.extracting import partitions, views
from docferry.operators.distribute import summarize_key_distribution
from docferry.session import session_settings
from tests.support import assert_same_rows, records, read_table_records


def count_started_jobs(spark) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().nextJobId()


def test_lazy_extract_reports_without_running_spark_jobs(spark, store):
    store.write(spark.range(0, 10, numPartitions=2).withColumn("a.b", F.lit(1)), "docs")
    jobs_before = count_started_jobs(spark)
    result = extract(
        store, "docs", "view", params={"any": "thing"}, partition_by=["a.b"]
    )
    assert count_started_jobs(spark) == jobs_before
    assert result.report == {
        "input": "docs",
        "outputView": "view",
        "params": {"any": "thing"},
        "inputFiles": 2,
        "outputColumns": 2,
        "numPartitions": None,
    }
    assert spark.table("view").count() == 10


def test_persist_caches_at_given_storage_level(spark, store):
    store.write(spark.range(10), "docs")
    result = extract(
        store, "docs", "view", persist=True, storage_level=StorageLevel.DISK_ONLY
    )
    try:
        assert result.report["records"] == 10
        assert spark.catalog.isCached("view")
        assert result.rows.storageLevel == StorageLevel.DISK_ONLY
    finally:
        result.rows.unpersist()


def test_read_error_includes_settings(store):
    with pytest.raises(StageError) as exc_info:
        extract(store, "absent", "view", name="read it")
    assert isinstance(exc_info.value.__cause__, IndexNotFoundError)
    assert exc_info.value.detail == {
        "name": "read it",
        "input": "absent",
        "outputView": "view",
        "params": {},
    }


def test_unknown_partition_key_fails_before_view_is_registered(spark, store):
    store.write(spark.range(1), "docs")
    with pytest.raises(StageError, match="absent"):
        extract(store, "docs", "never_published", partition_by=["absent"])
    assert not spark.catalog.tableExists("never_published")


def test_partition_key_can_be_nested_field(spark, store):
    store.write(
        spark.sql("SELECT named_struct('owner', id % 3) AS meta FROM range(30)"), "docs"
    )
    df = extract(
        store, "docs", "view", num_partitions=4, partition_by=["meta.owner"]
    ).rows
    distribution_df = summarize_key_distribution(
        df.select("meta.owner"), F.spark_partition_id(), ["owner"]
    )
    assert_same_rows(
        distribution_df.drop("partition_no"), [(owner, 10, 1) for owner in range(3)]
    )


def test_streaming_extract_does_not_read_index(spark, store):
    extract(store, "absent", "view", streaming=True, num_partitions=2)
    assert (spark.table("view").columns, spark.table("view").count()) == ([], 0)
    with pytest.raises(StageError, match="no columns to partition by"):
        extract(store, "absent", "view", streaming=True, partition_by=["id"])


def test_filtered_extract_leaves_view_unfiltered(spark, odd_dir):
    views.filtered_extract(spark, odd_dir).collect()
    assert spark.table("docs").count() == len(read_table_records(odd_dir, "index_rows"))


def test_extract_reports_metrics(spark, data_dir):
    n_documents = len(read_table_records(data_dir, "index_rows"))
    expected = [
        ("index_rows", "docs", 1, 12, 3, n_documents),
        ("breeds", "sheets", 1, 5, 2, None),
    ]
    assert_same_rows(views.extract_metrics(spark, data_dir), expected)


def test_rows_are_evenly_distributed_across_partitions(spark, data_dir):
    partition_stats = records(partitions.extract_repartition_n(spark, data_dir))
    total = len(read_table_records(data_dir, "index_rows"))
    assert sorted(row["partition_no"] for row in partition_stats) == list(range(7))
    assert (
        {row["total_rows"] for row in partition_stats}
        == {total}
        == {sum(row["n_rows"] for row in partition_stats)}
    )
    assert all(abs(row["n_rows"] - total / 7) <= 1 for row in partition_stats)


def test_equal_keys_share_a_partition(spark, data_dir):
    # Disable AQE coalescing, which would put this small dataset in one partition and make the test pass trivially.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key_stats = records(partitions.extract_repartition_keys(spark, data_dir))
    expected_counts = Counter(
        row["tenant_id"] for row in read_table_records(data_dir, "doc_changes")
    )
    assert {row["tenant_id"]: row["n_rows"] for row in key_stats} == expected_counts
    assert {row["n_partitions"] for row in key_stats} == {1}
    assert len({row["partition_no"] for row in key_stats}) > 1


def test_repartition_by_composite_key_yields_exactly_n_partitions(spark, data_dir):
    key_stats = records(partitions.extract_repartition_n_keys(spark, data_dir))
    expected_counts = Counter(
        (row["tenant_id"], row["boolean_datum"])
        for row in read_table_records(data_dir, "index_rows")
    )
    assert {
        (row["tenant_id"], row["boolean_datum"]): row["n_rows"] for row in key_stats
    } == expected_counts
    assert {(row["n_partitions"], row["view_partitions"]) for row in key_stats} == {
        (1, 5)
    }
    assert {row["partition_no"] for row in key_stats} <= set(range(5))


def test_keyed_extract_reports_partition_count_only_when_known(spark, store):
    store.write(spark.range(100), "docs")
    assert (
        extract(store, "docs", "keyed", partition_by=["id"]).report["numPartitions"]
        is None
    )
    cached = extract(store, "docs", "keyed", partition_by=["id"], persist=True)
    assert cached.report["numPartitions"] == spark.table("keyed").rdd.getNumPartitions()
    cached.rows.unpersist()
