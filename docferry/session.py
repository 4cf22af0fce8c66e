"""Spark session utilities: temporary config overrides, scratch directories and literal DataFrames."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docferry.sources.filesystem import SharedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory that all executors can access until the application ends.

    It is created under ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """
    scratch_dir = (
        SharedPath(spark, _get_scratch_root(spark))
        / f"docferry-{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary_folder()
    return str(scratch_dir)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"file://{tempfile.gettempdir()}"


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a scratch directory and reading it back.

    The copy survives executor loss. It also gives Spark accurate size statistics, so a join
    broadcasts it only when it is small and can split skewed partitions otherwise.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed in the same pass as the next write of ``df``.

    The metrics are exact under task retries as long as there is no shuffle between them and the write.
    """
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *aliased_metrics), observation


def create_report_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of report records without starting Python workers."""
    parsed_records = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed_records))
