"""Test that job definition audits match the jobs' runtime behavior."""

from __future__ import annotations

import json

from docferry import StageError, load, run_job
from docferry.plans.audit import find_overwrite_conflicts, find_unregistered_views
from tests.support import assert_same_rows


def stage(stage_type: str, environments: list[str] | None, **keys: str) -> dict:
    return {
        "type": stage_type,
        "name": "stage",
        **keys,
        **({} if environments is None else {"environments": environments}),
    }


def create_jobs_df(spark, definitions: list[str]):
    return spark.createDataFrame(
        list(enumerate(definitions)), "job_id bigint, definition string"
    )


def test_unregistered_view_audit_matches_runtime_failures(spark, store):
    load(store, spark.range(1), "source")
    env_cases = [
        (None, None),
        (None, ["test"]),
        (["test"], None),
        (["test"], ["live"]),
        ([], None),
        (["test"], []),
    ]
    definitions, failures = [], []
    for job_id, (extract_envs, load_envs) in enumerate(env_cases):
        extract_stage = stage(
            "IndexExtract", extract_envs, input="source", outputView="audited"
        )
        load_stage = stage("IndexLoad", load_envs, inputView="audited", output="copy")
        definitions.append(json.dumps({"stages": [extract_stage, load_stage]}))
        for environment in {*(extract_envs or []), *(load_envs or []), None}:
            spark.catalog.dropTempView("audited")
            try:
                run_job(store, definitions[-1], environment or "any other")
            except StageError:
                failures.append((job_id, environment))
    assert_same_rows(failures, [(2, None), (3, "live"), (4, None)])
    assert_same_rows(
        find_unregistered_views(create_jobs_df(spark, definitions)).select(
            "job_id", "environment"
        ),
        failures,
    )


def test_load_without_environments_conflicts_in_every_environment(spark):
    load_stages = [
        stage("IndexLoad", None, output="both"),
        stage("IndexLoad", None, output="both"),
        stage("IndexLoad", None, output="mixed", saveMode="Append"),
        stage("IndexLoad", ["live"], output="mixed"),
        stage("IndexLoad", [], output="mixed"),
    ]
    conflicts = find_overwrite_conflicts(
        create_jobs_df(spark, [json.dumps({"stages": [spec]}) for spec in load_stages])
    )
    assert_same_rows(conflicts, [(None, "both", 2, 2, 0), ("live", "mixed", 2, 1, 3)])
