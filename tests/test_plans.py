"""Check that physical plans are suitable for large inputs."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from docferry.jobs.catalog import discover_jobs
from docferry.operators.distribute import SCAN_PARALLELISM, repartition_to_cores
from docferry.session import (
    CHECKPOINT_DIR,
    materialize,
    create_scratch_dir,
    session_settings,
)
from tests.support import get_physical_plan

JOBS = discover_jobs()
FULL_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, odd_dir):
    """Return a function that builds a job's physical plan.

    It defaults to one core so that single-file tables saturate the cluster, as large inputs would.
    """

    def get_job_plan(name: str, cores: int = 1) -> str:
        with session_settings(spark, {**FULL_PLAN_CONF, SCAN_PARALLELISM: str(cores)}):
            return get_physical_plan(JOBS[name](spark, odd_dir))

    return get_job_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Reused)(?<!, )(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(
    ("name", "n_scans", "n_shuffles"),
    [
        ("index_scan", 1, 0),
        ("cast_all_to_string", 1, 0),
        ("rows_to_json", 1, 0),
        ("row_fingerprint", 1, 0),
        ("nested_array_extract", 1, 0),
        ("search_hit_count", 1, 0),
        ("search_hits_to_rows", 1, 0),
        ("stage_definition_errors", 1, 0),
        ("search_health_report", 1, 1),
        ("multi_index_extract", 1, 1),
        ("out_of_order_audit", 1, 1),
        ("roundtrip_except", 2, 1),
        ("keyed_diff", 2, 1),
        ("control_totals", 2, 1),
        ("approx_hot_keys", 1, 2),
        ("approx_field_cardinality", 1, 2),
        ("stream_gap_audit", 1, 4),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_slow_operators(
    plan_of, name, n_scans, n_shuffles
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (n_scans, n_shuffles)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "search_hits_to_rows",
        "search_health_report",
        "stale_hit_audit",
        "index_schema",
        "multi_index_extract",
    ],
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_small_input_is_filtered_then_repartitioned_before_parsing(plan_of):
    plan = plan_of("multi_index_extract", cores=4)
    assert (
        plan.index("from_json(")
        < plan.index("RoundRobinPartitioning(4)")
        < plan.index("FileScan")
    )
    assert "StringStartsWith(_index,applog-)" in plan


def test_input_with_enough_partitions_is_not_repartitioned(spark, tmp_path):
    spark.range(100, numPartitions=4).write.parquet(str(tmp_path / "rows"))
    with session_settings(spark, {SCAN_PARALLELISM: "4"}):
        for df in (
            spark.read.parquet(str(tmp_path / "rows")),
            spark.range(100, numPartitions=5),
        ):
            assert repartition_to_cores(df) is df


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("filtered_extract")
    scan_match = re.search(r"PushedFilters: \[(.*?)\], ReadSchema: struct<(.*)>", plan)
    assert "EqualTo(boolean_datum" in scan_match[1]
    assert "GreaterThanOrEqual(timestamp_datum" in scan_match[1]
    assert "LessThan(timestamp_datum" in scan_match[1]
    assert len(scan_match[2].split(",")) == 5
    assert "StringStartsWith(_index,applog-)" in plan_of("multi_index_extract")
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of("control_totals"))
    assert [sorted(fields.split(",")) for fields in read_schemas] == [
        ["long_datum:bigint", "tenant_id:bigint"]
    ] * 2


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "table")
