"""Test ``ConnectorStore`` with Spark's built-in data sources, since no search cluster is available."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docferry import ConnectorStore, StageError, VerificationError, extract, load
from docferry.jobs.loading.connectors import connector_roundtrip_job
from docferry.operators.transfers import round_trip
from docferry.streaming.sinks import AVAILABLE_NOW_TRIGGER
from docferry.streaming.sources import replay_table
from tests.support import assert_same_rows


def test_connection_and_stage_params_are_passed_to_connector(spark, tmp_path):
    store = ConnectorStore(spark, "csv", {"header": "true", "sep": ";"})
    index = str(tmp_path / "docs")
    load(
        store,
        spark.sql("SELECT 'a' AS x, 'old' AS _index, 'b' AS y"),
        index,
        params={"sep": "|"},
    )
    assert [part.read_text() for part in Path(index).glob("part-*")] == ["x|y\na|b\n"]
    assert_same_rows(
        extract(store, index, "view", params={"sep": "|"}).rows, [("a", "b")]
    )


def test_partitioning_and_temporal_types_are_delegated_to_connector(spark, tmp_path):
    store = ConnectorStore(spark, "orc")
    index = tmp_path / "docs"
    df = spark.sql("SELECT id % 2 AS owner, DATE '2025-01-01' AS day FROM range(4)")
    report = load(store, df, str(index), partition_by=["owner"]).report
    assert sorted(partition_dir.name for partition_dir in index.glob("owner=*")) == [
        "owner=0",
        "owner=1",
    ]
    assert dict(store.read(str(index)).dtypes)["day"] == "date"
    assert report["records"] == 4


def test_partition_keys_can_be_passed_as_connector_param(spark, tmp_path):
    store = ConnectorStore(spark, "csv", keys_param="nullValue")
    index = tmp_path / "docs"
    load(
        store,
        spark.sql("SELECT 1 AS owner, CAST(NULL AS string) AS shown"),
        str(index),
        partition_by=["owner"],
    )
    assert [part.read_text() for part in index.glob("part-*")] == ["1,owner\n"]


@pytest.mark.parametrize(
    ("settings", "n_partitions"),
    [({}, 7), ({"partition_by": ["id"]}, 7), ({"num_partitions": 2}, 2)],
)
def test_batch_load_reports_partition_and_record_counts(
    spark, tmp_path, settings, n_partitions
):
    df = spark.sql("SELECT id % 2 AS id, 'x' AS text FROM range(3)").repartition(7)
    report = load(
        ConnectorStore(spark, "orc"), df, str(tmp_path / "docs"), **settings
    ).report
    assert (report["numPartitions"], report["records"]) == (n_partitions, 3)


def test_round_trip_job_fails_on_lossy_connector(spark, odd_dir):
    with pytest.raises(VerificationError):
        connector_roundtrip_job(spark, odd_dir, "csv", {"header": "true"})


def test_save_modes_are_delegated_to_connector(spark, tmp_path):
    store = ConnectorStore(spark, "orc", counts_records=True)
    index = str(tmp_path / "docs")
    modes = ["ErrorIfExists", "Overwrite", "Append", "Ignore"]
    record_counts = [
        load(store, spark.range(3), index, save_mode=mode).report["records"]
        for mode in modes
    ]
    assert (record_counts, store.read(index).count()) == ([3, 3, 3, 0], 6)
    with pytest.raises(StageError, match="already exists"):
        load(store, spark.range(3), index, save_mode="ErrorIfExists")


def test_streaming_load_uses_connector_sink(spark, tmp_path, odd_dir):
    store = ConnectorStore(spark, "orc", stream_format="json")
    index = tmp_path / "docs"
    tenants = replay_table(spark, f"{odd_dir}/tenants.parquet")
    with pytest.raises(StageError, match="give a checkpoint"):
        load(store, tenants, str(index))
    settings = {
        "checkpoint": str(tmp_path / "progress"),
        "trigger": AVAILABLE_NOW_TRIGGER,
    }
    load(store, tenants, str(index), params={"compression": "gzip"}, **settings).wait()
    assert spark.read.json(str(index)).count() == 4
    assert all(part.name.endswith(".json.gz") for part in index.glob("part-*"))


def test_repr_omits_connection_options(spark):
    # Dummy password for this test only.
    assert "hunter2" not in repr(ConnectorStore(spark, "orc", {"pass": "hunter2"}))


def test_round_trip_reports_whether_values_are_preserved(spark, tmp_path, odd_dir):
    source_df = spark.read.parquet(f"{odd_dir}/source_rows.parquet")
    assert round_trip(
        ConnectorStore(spark, "parquet"), source_df, str(tmp_path / "exact")
    ).is_equal
    padded_df = spark.range(1).select(F.lit(" padded ").alias("text"))
    trimming_store = ConnectorStore(spark, "csv", {"header": "true"})
    comparison = round_trip(trimming_store, padded_df, str(tmp_path / "lossy"))
    assert (comparison.n_missing, comparison.n_unexpected) == (1, 1)
