"""Run job stages sequentially, passing data between them through named views."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from docferry.operators.extract import extract, publish
from docferry.operators.load import load
from docferry.operators.stage import StageResult, new_report, running
from docferry.plans.definition import Stage, parse_stages
from docferry.plans.rules import EXTRACT, LOAD, runs_in
from docferry.sources.store import IndexStore
from docferry.streaming.sinks import Trigger


def run_job(
    store: IndexStore,
    definition: str,
    environment: str,
    *,
    streaming: bool = False,
    immutable_views: bool = False,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    trigger: Trigger | None = None,
) -> list[StageResult]:
    """Validate all stages of a JSON job definition, then run those enabled for ``environment`` in order.

    A stage without an environment list runs in every environment. Streaming loads are left running.
    """
    results = []
    for stage in parse_stages(definition):
        if not runs_in(stage.get("environments"), environment):
            continue
        stage_kwargs = _build_stage_kwargs(stage)
        if stage["type"] == EXTRACT:
            result = extract(
                store,
                stage_kwargs.pop("input"),
                streaming=streaming,
                immutable_views=immutable_views,
                storage_level=storage_level,
                **stage_kwargs,
            )
        elif stage["type"] == LOAD:
            view = stage_kwargs.pop("input_view")
            index = stage_kwargs.pop("output")
            result = load(store, view, index, trigger=trigger, **stage_kwargs)
        else:
            result = transform(
                store.spark, immutable_views=immutable_views, **stage_kwargs
            )
        results.append(result)
    return results


def transform(
    spark: SparkSession,
    sql: str,
    output_view: str,
    *,
    immutable_views: bool = False,
    name: str | None = None,
    description: str | None = None,
) -> StageResult:
    """Register a SQL query over existing views as ``output_view``. It is evaluated lazily, when loaded."""
    report = new_report(name, description, outputView=output_view)
    with running(report):
        df = spark.sql(sql)
        publish(df, output_view, immutable_views)
    return StageResult(df, report)


def reindex(
    store: IndexStore,
    source: str,
    sql: str,
    target: str,
    source_view: str = "documents",
) -> StageResult:
    """Overwrite ``target`` with the result of ``sql``, which queries ``source`` as ``source_view``.

    The three stages form a single Spark plan, so column pruning limits the read to fields the query uses.
    """
    extract(store, source, source_view)
    transform(store.spark, sql, f"{source_view}_transformed")
    return load(store, f"{source_view}_transformed", target)


def _build_stage_kwargs(stage: Stage) -> dict[str, Any]:
    """Convert a stage's config to snake_case keyword arguments. Omitted keys use the stage's defaults."""
    stage_kwargs = {
        re.sub("([A-Z])", r"_\1", key).lower(): value
        for key, value in stage.items()
        if key not in ("type", "environments")
    }
    if "params" in stage_kwargs:
        stage_kwargs["params"] = {
            key: value if isinstance(value, str) else json.dumps(value)
            for key, value in stage_kwargs["params"].items()
        }
    return stage_kwargs
