"""Run a job definition and audit all stored definitions."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from docferry.jobs.workspace import open_store, read_table
from docferry.plans.audit import (
    find_definition_errors,
    compute_lineage,
    find_overwrite_conflicts,
    find_unregistered_views,
)
from docferry.plans.runner import run_job

MIRROR_JOB = Path(__file__).with_name("mirror_job.json")


def job_file_run(
    spark: SparkSession, data_dir: str, environment: str = "production"
) -> DataFrame:
    """Run the mirror job twice to simulate scheduled runs, and return its copy of the text export.

    Each run overwrites the copy. The job's third stage, which appends, runs only in the ``test`` environment.
    """
    store = open_store(spark, data_dir)
    for _ in range(2):
        run_job(store, MIRROR_JOB.read_text(encoding="utf-8"), environment)
    return store.read("mirror")


def stage_definition_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every unknown, missing or invalid key in the extract and load stages of all stored jobs.

    All errors in a stage are reported, not just the first. A definition that cannot be parsed yields one
    row.
    """
    return find_definition_errors(read_table(spark, data_dir, "job_files"))


def job_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load stages that would fail in an environment because their view is not registered there.

    A stage with no environment list runs in all environments; a null environment means any not named by the job.
    """
    return find_unregistered_views(read_table(spark, data_dir, "job_files"))


def job_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexes where one job would overwrite data loaded by other jobs.

    Overwrite is the default save mode, so omitting the save mode can cause this conflict.
    """
    return find_overwrite_conflicts(read_table(spark, data_dir, "job_files"))


def index_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lineage between indexes, with the number of job hops, to show what to reload after a change."""
    return compute_lineage(read_table(spark, data_dir, "job_files"))
