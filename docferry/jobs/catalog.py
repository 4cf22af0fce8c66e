"""Discover the built-in jobs and their reference SQL queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import docferry.jobs

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir)`` functions in the subpackages of ``docferry.jobs``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(docferry.jobs.__path__, "docferry.jobs."):
        module = importlib.import_module(module_info.name)
        if module.__package__ != __package__:
            jobs |= {
                name: function
                for name, function in inspect.getmembers(module, inspect.isfunction)
                if function.__module__ == module.__name__ and _is_job(function)
            }
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for ``job``, if any. It reads views named after the input tables."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
