"""Jobs that apply each save mode to new and existing indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.jobs.workspace import (
    RECORD_FIELDS,
    capture_stage_error,
    open_store,
    register_view,
)
from docferry.operators.extract import extract
from docferry.operators.load import load
from docferry.sources.store import SaveMode


def index_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed without a shuffle and return the rows as written.

    Downstream stages can use these rows without reading the index back.
    """
    store = open_store(spark, data_dir)
    return load(
        store, register_view(store.read("doc_changes"), "changes"), "changes"
    ).rows


def write_auto_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the text export to a missing index, creating it automatically."""
    store = open_store(spark, data_dir)
    index_existed = store.exists("exports")
    load(
        store,
        register_view(store.read("string_rows"), "exports"),
        "exports",
        save_mode=SaveMode.APPEND,
    )
    return store.read("exports").withColumn("was_created", F.lit(not index_existed))


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an index with a view that has fewer columns, replacing both its documents and schema."""
    store = open_store(spark, data_dir)
    load(store, register_view(store.read("index_rows"), "mirrored"), "records")
    projected_df = store.read("source_rows").select(
        "doc_id", "tenant_id", "integer_datum", "timestamp_datum"
    )
    load(store, register_view(projected_df, "staged"), "records")
    return extract(store, "records", "docs").rows


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two views to one index. Fields are matched by name, and no documents are merged."""
    store = open_store(spark, data_dir)
    for table in ("index_rows", "source_rows"):
        load(
            store,
            register_view(store.read(table), "staged"),
            "records",
            save_mode=SaveMode.APPEND,
        )
    return store.read("records").select(*RECORD_FIELDS)


def append_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append documents with a different schema, evolving the index to include both sets of fields."""
    store = open_store(spark, data_dir)
    load(
        store,
        store.read("source_rows").select("doc_id", "tenant_id", "integer_datum"),
        "mixed",
    )
    changes_df = store.read("doc_changes").select("doc_id", "op_type", "event_ts")
    load(store, changes_df, "mixed", save_mode=SaveMode.APPEND)
    return extract(store, "mixed", "docs").rows


def write_error_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice in ``ERROR_IF_EXISTS`` mode; the second load fails and leaves the index unchanged."""
    return _load_twice(
        spark, data_dir, SaveMode.ERROR_IF_EXISTS, "index_rows", "source_rows"
    )


def write_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice in ``IGNORE`` mode; the first load seeds the index and the second is a no-op."""
    return _load_twice(spark, data_dir, SaveMode.IGNORE, "source_rows", "index_rows")


def _load_twice(
    spark: SparkSession,
    data_dir: str,
    save_mode: SaveMode,
    first_table: str,
    second_table: str,
) -> DataFrame:
    store = open_store(spark, data_dir)
    load(
        store,
        register_view(store.read(first_table), "staged"),
        "records",
        save_mode=save_mode,
    )
    second_view = register_view(store.read(second_table), "restaged")
    error = capture_stage_error(
        lambda: load(store, second_view, "records", save_mode=save_mode)
    )
    return store.read("records").select(
        *RECORD_FIELDS, F.lit(error is not None).alias("second_load_failed")
    )
