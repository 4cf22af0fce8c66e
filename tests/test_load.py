from __future__ import annotations

import json
import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docferry import FileStore, IndexExistsError, StageError, extract, load, load_routed
from docferry.jobs.loading import writers
from docferry.operators.distribute import summarize_key_distribution
from docferry.operators.quarantine import rejection_reason
from docferry.session import session_settings
from docferry.sources.files import document_write_task_id
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    read_table_records,
)


def test_loaded_data_is_readable_by_plain_spark(spark, store):
    spark.sql(
        "SELECT 1 AS id, 'v1' AS _index, DATE '1969-12-31' AS day"
    ).createOrReplaceTempView("rows")
    result = load(store, "rows", "docs", name="first", description="why")
    assert_same_rows(
        spark.read.parquet(*store.read("docs").inputFiles()), [(1, -86_400_000)]
    )
    assert_same_rows(result.rows, [(1, -86_400_000)])
    assert spark.table("rows").columns == ["id", "_index", "day"]
    assert result.report == {
        "name": "first",
        "description": "why",
        "inputView": "rows",
        "output": "docs",
        "params": {},
        "partitionBy": [],
        "saveMode": "overwrite",
        "outputMode": "append",
        "drop": {"Unsupported": ["_index"]},
        "numPartitions": 1,
        "records": 1,
    }


def test_report_is_logged_as_single_json_line(spark, store, caplog):
    with caplog.at_level(logging.INFO, "docferry"):
        result = load(store, spark.range(3), "docs")
    assert json.loads(caplog.records[-1].message) == result.report


def test_load_does_not_shuffle_by_default(spark, store):
    result = load(store, spark.range(0, 30, numPartitions=3), "docs")
    assert "Exchange" not in get_physical_plan(result.rows)
    assert result.report["numPartitions"] == 3


def test_load_error_includes_settings_and_cause(spark, store):
    spark.range(2).createOrReplaceTempView("rows")
    load(store, "rows", "docs")
    with pytest.raises(StageError) as exc_info:
        load(store, "rows", "docs", save_mode="ErrorIfExists")
    assert isinstance(exc_info.value.__cause__, IndexExistsError)
    settings = [
        exc_info.value.detail[key] for key in ("inputView", "output", "saveMode")
    ]
    assert settings == ["rows", "docs", "errorifexists"]


def test_skipped_load_reports_zero_records(spark, store):
    load(store, spark.range(2), "docs")
    report = load(store, spark.range(5), "docs", save_mode="Ignore").report
    assert (report["skipped"], report["records"]) == (True, 0)


@pytest.mark.parametrize(
    "settings",
    [
        {"partition_by": ["absent"]},
        {"num_partitions": 0},
        {"save_mode": "append"},
        {"output_mode": "All"},
    ],
)
def test_invalid_settings_fail_before_writing(spark, store, settings):
    with pytest.raises(StageError):
        load(store, spark.range(2), "docs", **settings)
    assert not Path(store.root).exists()


def test_accepts_hyphenated_and_qualified_view_names(spark, store):
    load(store, spark.range(2), "first")
    extract(store, "first", "first-docs").rows.createOrReplaceGlobalTempView(
        "first_docs"
    )
    for view in ("first-docs", "global_temp.first_docs"):
        assert load(store, view, "second").report["records"] == 2


def test_missing_view_raises_stage_error(store):
    with pytest.raises(StageError, match="no_such_view"):
        load(store, "no_such_view", "docs")


def test_secrets_are_redacted_in_reports_and_errors(spark, store):
    # These are dummy credentials for the test.
    params = {
        "auth.pass": "hunter2",
        "apiKey": "hunter2",
        "nodes": "https://me:hunter2@a.example/x",
    }
    with pytest.raises(StageError) as exc_info:
        load(
            store,
            spark.range(1),
            "docs",
            params={**params, "port": "9200"},
            num_partitions=-1,
        )
    assert "hunter2" not in str(exc_info.value)
    assert exc_info.value.detail["params"] == {
        "auth.pass": "***",
        "apiKey": "***",
        "nodes": "https://***@a.example/x",
        "port": "9200",
    }


def test_params_are_passed_to_writer_and_unknown_params_are_ignored(spark, tmp_path):
    store = FileStore(spark, str(tmp_path), "json")
    load(
        store,
        spark.range(4),
        "docs",
        params={"compression": "gzip", "never.heard.of": "it"},
    )
    assert {path.read_bytes()[:2] for path in tmp_path.rglob("part-*")} == {b"\x1f\x8b"}


def test_partitioning_uses_stored_key_values(spark, store):
    timestamps_df = spark.range(2000).select(F.timestamp_micros("id").alias("moment"))
    load(store, timestamps_df, "docs", num_partitions=5, partition_by=["moment"])
    distribution_df = summarize_key_distribution(
        store.read("docs"), document_write_task_id(), ["moment"]
    )
    assert_same_rows(distribution_df.drop("partition_no"), [(0, 1000, 1), (1, 1000, 1)])


def test_routed_load_reports_target_indexes(spark, store):
    df = spark.sql("SELECT id, 'old' AS _index FROM range(5)")
    report = load_routed(
        store, df, F.concat(F.lit("part-"), (F.col("id") % 2).cast("string"))
    ).report
    assert (report["output"], report["records"]) == (["part-0", "part-1"], 5)
    assert store.read("part-1").columns == ["id"]


def test_rows_are_evenly_distributed_across_write_tasks(spark, data_dir):
    task_stats = records(writers.write_repartition_n(spark, data_dir))
    total = len(read_table_records(data_dir, "doc_changes"))
    assert sorted(row["slice_no"] for row in task_stats) == list(range(8))
    assert (
        {row["total_docs"] for row in task_stats}
        == {total}
        == {sum(row["n_docs"] for row in task_stats)}
    )
    assert all(abs(row["n_docs"] - total / 8) <= 1 for row in task_stats)


def test_empty_write_tasks_are_listed(spark, empty_dir):
    assert_same_rows(
        writers.write_repartition_n(spark, empty_dir), [(n, 0, 0) for n in range(8)]
    )


def test_equal_keys_share_a_write_task(spark, data_dir):
    key_stats = records(writers.write_repartition_n_keys(spark, data_dir))
    expected_counts = Counter(
        (row["tenant_id"], row["op_type"])
        for row in read_table_records(data_dir, "doc_changes")
    )
    assert {
        (row["tenant_id"], row["op_type"]): row["n_docs"] for row in key_stats
    } == expected_counts
    assert {row["n_slices"] for row in key_stats} == {1}
    assert {row["slice_no"] for row in key_stats} == set(range(6))


@pytest.mark.parametrize("split", [False, True])
def test_hot_key_is_split_across_write_tasks_only_when_enabled(spark, store, split):
    owner = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 200)
    skewed_df = spark.range(60_000, numPartitions=8).select(
        owner.alias("owner"), F.xxhash64("id").alias("load")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        load(store, skewed_df, "docs", partition_by=["owner"], split_hot_keys=split)
    stored_df = store.read("docs")
    hot_key_counts = records(
        stored_df.filter("owner = -1").groupBy(document_write_task_id()).count()
    )
    max_count = max(row["count"] for row in hot_key_counts)
    assert max_count <= 7_500 if split else max_count == 20_000
    assert_same_rows(stored_df, skewed_df)


def test_splitting_hot_keys_preserves_all_changes(spark, data_dir):
    tenant_stats = records(writers.write_split_hot_keys(spark, data_dir))
    expected_counts = Counter(
        row["tenant_id"] for row in read_table_records(data_dir, "doc_changes")
    )
    assert {row["tenant_id"]: row["n_docs"] for row in tenant_stats} == expected_counts


def test_rejection_reason_detects_nested_invalid_values(spark):
    df = spark.sql(
        "SELECT named_struct('inner', array(number)) AS nested, array(map('key', repeat('x', size))) AS listed"
        " FROM VALUES (1D, 1), (double('NaN'), 40000), (NULL, 40000), (NULL, NULL) AS rows(number, size)"
    )
    reasons = [row[0] for row in df.select(rejection_reason(df.schema)).collect()]
    assert reasons == [None, "not_finite", "too_long", None]
