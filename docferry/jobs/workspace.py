"""Shared helpers for the built-in jobs: store setup, table access and field lists."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docferry.errors import StageError
from docferry.functions.documents import drop_reserved_column
from docferry.operators.extract import publish
from docferry.session import create_scratch_dir
from docferry.sources.files import FileStore
from docferry.streaming.sinks import AVAILABLE_NOW_TRIGGER

# Session config key for the next job's output location, which should be a new directory.
OUTPUT_ROOT = "spark.docferry.outputRoot"
# The fields of a typed record, in output column order.
RECORD_FIELDS = (
    "doc_id",
    "tenant_id",
    "boolean_datum",
    "date_datum",
    "decimal_datum",
    "double_datum",
    "integer_datum",
    "long_datum",
    "string_datum",
    "time_datum",
    "timestamp_datum",
    "null_datum",
)
# The fields that the change feed can set.
CHANGED_FIELDS = (
    "tenant_id",
    "boolean_datum",
    "decimal_datum",
    "integer_datum",
    "string_datum",
)
BREED_FIELDS = (
    "breed",
    "height_low_inches",
    "height_high_inches",
    "weight_low_lbs",
    "weight_high_lbs",
)


def output_folder(spark: SparkSession) -> str:
    """Return the directory for a job's indexes and checkpoints: ``OUTPUT_ROOT`` if set, else a scratch directory."""
    return spark.conf.get(OUTPUT_ROOT, None) or create_scratch_dir(spark, "indexes")


def open_store(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "parquet",
    root: str | None = None,
) -> FileStore:
    """Open the job's store, which exposes the tables in ``data_dir`` as readable indexes."""
    return FileStore(spark, root or output_folder(spark), file_format, tables=data_dir)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_source_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the source and index tables, dropping the source's reserved column, which indexes cannot store."""
    source = drop_reserved_column(read_table(spark, data_dir, "source_rows"))
    return source, read_table(spark, data_dir, "index_rows")


def register_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as a view and return the view name for use as a load's input."""
    publish(df, name)
    return name


def available_now_options(store: FileStore, index: str) -> dict[str, Any]:
    """Return options for a stream that checkpoints next to its index and stops after processing all available input."""
    return {
        "checkpoint": store.progress_folder(index, "stream"),
        "trigger": AVAILABLE_NOW_TRIGGER,
    }


def capture_stage_error(stage: Callable[[], object]) -> StageError | None:
    """Run ``stage`` and return the ``StageError`` it raises, or None if it succeeds."""
    try:
        stage()
    except StageError as error:
        return error
    return None
