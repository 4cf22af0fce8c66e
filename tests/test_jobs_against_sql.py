"""Tests that every built-in job with a reference SQL query returns exactly that query's result."""

from __future__ import annotations

import pytest

from docferry.jobs.catalog import expected_sql, discover_jobs
from tests.support import assert_matches_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]
# Jobs that take a separate code path on empty input.
EMPTY_INPUT_SPECIAL_CASES = [
    "as_of_version_lookup",
    "connector_roundtrip_job",
    "dataset_diff",
    "drift_range_audit",
    "incremental_load",
    "index_change_capture",
    "index_export_job",
    "index_lineage",
    "load_verify_job",
    "monthly_index_load",
    "option_passthrough",
    "partial_update_load",
    "root_routing_load",
    "roundtrip_except",
    "stream_bucket_compaction",
    "stream_complete",
    "stream_dedup_load",
    "stream_load_job",
    "stream_monthly_load",
    "stream_partial_update",
    "stream_quarantine_load",
    "stream_running_totals",
    "stream_session_load",
    "stream_summary_refresh",
    "stream_update",
    "stream_window_rollup",
    "stream_write_delete_match",
    "version_history_load",
    "write_overwrite",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference_sql(JOBS[name], JOBS[name](spark, data_dir), data_dir)
    assert not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in JOBS.values())
