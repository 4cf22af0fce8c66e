"""Command-line interface: validate or run a job definition, test a cluster, or run a built-in job."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from docferry.errors import StageError, VerificationError
from docferry.jobs.catalog import discover_jobs
from docferry.jobs.workspace import OUTPUT_ROOT
from docferry.operators.extract import publish
from docferry.operators.transfers import round_trip
from docferry.plans.definition import JobDefinitionError, parse_stages
from docferry.plans.runner import run_job
from docferry.session import session_settings
from docferry.sources.connector import ConnectorStore
from docferry.sources.files import FileStore
from docferry.sources.filesystem import SharedPath
from docferry.sources.store import IndexStore
from docferry.streaming.sinks import AVAILABLE_NOW_TRIGGER
from docferry.streaming.sources import LandingFolder

STORAGE_LEVELS = [
    name
    for name, level in vars(StorageLevel).items()
    if isinstance(level, StorageLevel)
]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except (JobDefinitionError, StageError, VerificationError) as error:
        print(error, file=sys.stderr)
        return 1


def _check_command(options: argparse.Namespace) -> int:
    stages = parse_stages(options.definition.read_text(encoding="utf-8"))
    print(f"{options.definition}: {len(stages)} valid stages")
    return 0


def _run_command(options: argparse.Namespace) -> int:
    definition = options.definition.read_text(encoding="utf-8")
    store = _create_store(options)
    for view, path in options.stream:
        schema = store.spark.read.parquet(path).schema
        publish(LandingFolder(store.spark, path, schema).stream(), view)
    results = run_job(
        store,
        definition,
        options.environment,
        streaming=bool(options.stream),
        immutable_views=options.immutable_views,
        storage_level=getattr(StorageLevel, options.storage_level),
        trigger=AVAILABLE_NOW_TRIGGER if options.catch_up else None,
    )
    for result in results:
        print(json.dumps(result.wait().report))
    return 0


def _round_trip_command(options: argparse.Namespace) -> int:
    store = _create_store(options)
    comparison = round_trip(
        store, store.spark.read.parquet(options.table), options.index
    )
    print(json.dumps({**asdict(comparison), "is_equal": comparison.is_equal}))
    return 0 if comparison.is_equal else 1


def _job_command(options: argparse.Namespace) -> int:
    spark = _session()
    if options.root and SharedPath(spark, options.root).names():
        raise FileExistsError(f"{options.root} is not empty")
    with session_settings(spark, {OUTPUT_ROOT: options.root} if options.root else {}):
        result_df = discover_jobs()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _list_jobs_command(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")
    return 0


def _session() -> SparkSession:
    return SparkSession.builder.appName("docferry").getOrCreate()


def _create_store(options: argparse.Namespace) -> IndexStore:
    if options.connector:
        return ConnectorStore(
            _session(), options.connector, dict(options.param), options.stream_format
        )
    return FileStore(_session(), options.root, options.format, options.tables)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    store_parser = argparse.ArgumentParser(add_help=False)
    backend_group = store_parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--root", help="the folder that holds file indexes")
    backend_group.add_argument(
        "--connector", help="the Spark format name of a search cluster's connector"
    )
    store_parser.add_argument(
        "--format", default="parquet", help="the file format under --root"
    )
    store_parser.add_argument(
        "--tables", help="a folder of Parquet tables to read as indexes"
    )
    store_parser.add_argument(
        "--stream-format", help="the connector's streaming format, if it differs"
    )
    store_parser.add_argument(
        "--param",
        **key_value_kwargs,
        metavar="NAME=VALUE",
        help="a connector param for all stages",
    )

    parser = argparse.ArgumentParser(prog="docferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    check_parser = subparsers.add_parser(
        "check", help="list the errors of a job definition"
    )
    check_parser.add_argument("definition", type=Path)
    check_parser.set_defaults(command=_check_command)

    run_parser = subparsers.add_parser(
        "run", parents=[store_parser], help="run a job definition"
    )
    run_parser.add_argument("definition", type=Path)
    run_parser.add_argument("--environment", required=True)
    run_parser.add_argument(
        "--immutable-views", action="store_true", help="fail if a view name is taken"
    )
    run_parser.add_argument(
        "--storage-level", choices=STORAGE_LEVELS, default="MEMORY_AND_DISK"
    )
    run_parser.add_argument(
        "--stream",
        **key_value_kwargs,
        metavar="VIEW=FOLDER",
        help="follow Parquet files as a view",
    )
    run_parser.add_argument(
        "--catch-up", action="store_true", help="stop streams once all input is in"
    )
    run_parser.set_defaults(command=_run_command)

    round_trip_parser = subparsers.add_parser(
        "round-trip", parents=[store_parser], help="load a table and compare it back"
    )
    round_trip_parser.add_argument("table", help="a Parquet table")
    round_trip_parser.add_argument("index", help="the index to overwrite")
    round_trip_parser.set_defaults(command=_round_trip_command)

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job over a folder of tables"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--root", help="a new folder that keeps the indexes and checkpoints of the job"
    )
    job_parser.add_argument(
        "--output", help="a new folder for the result; without it, some rows are shown"
    )
    job_parser.set_defaults(command=_job_command)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs_command
    )
    return parser
