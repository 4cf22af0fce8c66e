from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docferry import (
    FieldConflictError,
    FileStore,
    IndexExistsError,
    IndexNotFoundError,
    SaveMode,
)
from docferry.sources.files import document_index_name
from tests.support import assert_same_rows, records


def ids(store: FileStore, index: str) -> list[int]:
    return sorted(row["id"] for row in records(store.read(index)))


@pytest.mark.parametrize("save_mode", SaveMode)
def test_every_save_mode_creates_missing_index(spark, store, save_mode):
    assert not store.exists("docs")
    assert store.write(spark.range(2), "docs", save_mode)
    assert ids(store, "docs") == [0, 1]


def test_empty_index_exists_and_preserves_schema(spark, store):
    store.write(spark.range(3), "docs")
    store.write(spark.range(0).withColumn("note", F.lit("x")), "docs")
    assert store.read("docs").columns == ["id", "note"]
    assert ids(store, "docs") == []
    assert not store.write(spark.range(1), "docs", SaveMode.IGNORE)


def test_reading_missing_index_raises(store):
    with pytest.raises(IndexNotFoundError):
        store.read("docs")


def test_index_can_be_overwritten_from_itself(spark, store):
    store.write(spark.range(4), "docs")
    original_df = store.read("docs")
    store.write(original_df.filter("id > 1"), "docs")
    assert ids(store, "docs") == [2, 3]
    assert original_df.count() == 4


@pytest.mark.parametrize("save_mode", [SaveMode.OVERWRITE, SaveMode.APPEND])
def test_failed_write_leaves_index_unchanged(spark, store, save_mode):
    store.write(spark.range(2), "docs")
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("x"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.write(failing_df.toDF("id"), "docs", save_mode)
    assert ids(store, "docs") == [0, 1]


def test_append_merges_schema_at_any_depth(spark, store):
    store.write(
        spark.sql("SELECT 1 AS id, array(named_struct('a', 1)) AS items"), "docs"
    )
    new_df = spark.sql(
        "SELECT array(named_struct('b', 'x')) AS items, 2 AS ID, true AS `is.new`"
    )
    store.write(new_df, "docs", SaveMode.APPEND)
    assert store.read("docs").columns == ["id", "items", "is.new"]
    assert_same_rows(
        store.read("docs"),
        [(1, [{"a": 1, "b": None}], None), (2, [{"a": None, "b": "x"}], True)],
    )


def test_append_rejects_incompatible_type_change(spark, store):
    store.write(spark.sql("SELECT named_struct('size', 1) AS box"), "docs")
    with pytest.raises(
        FieldConflictError, match="box.size is int in the index, not string"
    ):
        store.write(
            spark.sql("SELECT named_struct('size', 'L') AS box"),
            "docs",
            SaveMode.APPEND,
        )
    assert store.read("docs").count() == 1


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_widens_integer_types(spark, tmp_path, file_format):
    store = FileStore(spark, str(tmp_path), file_format)
    for literal in ("1Y", "9007199254740993L", "3"):
        store.write(
            spark.sql(f"SELECT {literal} AS id, array({literal}) AS ids"),
            "docs",
            SaveMode.APPEND,
        )
    assert_same_rows(
        store.read("docs"), [(value, [value]) for value in (1, 2**53 + 1, 3)]
    )
    assert store.read("docs").filter(f"id > {2**40}").count() == 1


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_null_type_field_adopts_first_concrete_type(spark, tmp_path, file_format):
    store = FileStore(spark, str(tmp_path), file_format)
    store.write(spark.sql("SELECT 1 AS id, NULL AS note"), "docs")
    assert_same_rows(store.read("docs"), [(1, None)])
    store.write(spark.sql("SELECT 2 AS id, 'x' AS note"), "docs", SaveMode.APPEND)
    store.write(spark.sql("SELECT 3 AS id, NULL AS note"), "docs", SaveMode.APPEND)
    assert_same_rows(store.read("docs"), [(1, None), (2, "x"), (3, None)])


def test_labeled_write_is_idempotent_across_overwrite(spark, store):
    assert store.write(spark.range(2), "docs", SaveMode.APPEND, label="batch-1.a")
    store.write(store.read("docs"), "docs")
    assert not store.write(spark.range(2), "docs", SaveMode.APPEND, label="batch-1.a")
    assert ids(store, "docs") == [0, 1]


def test_superseded_folders_are_listed_but_not_deleted(spark, store):
    store.write(spark.range(1), "docs")
    (first_folder,) = {
        Path(name).parent.name for name in store.read("docs").inputFiles()
    }
    store.write(spark.range(2), "docs")
    store.write(spark.range(3), "docs", SaveMode.APPEND)
    (superseded,) = map(Path, store.superseded_folders("docs"))
    assert superseded.name == first_folder and superseded.is_dir()


def test_index_patterns_union_matching_indexes(spark, store):
    store.write(spark.sql("SELECT 1 AS id"), "logs-01")
    store.write(spark.sql("SELECT 2 AS id, 'x' AS note"), "logs-02")
    store.write(spark.sql("SELECT 3 AS id"), "other")
    logs_df = store.read("logs-*").withColumn("index", document_index_name())
    assert_same_rows(logs_df, [(1, None, "logs-01"), (2, "x", "logs-02")])
    assert ids(store, "logs-01,oth*") == [1, 3]
    with pytest.raises(IndexNotFoundError, match="absent"):
        store.read("logs-01,absent")


def test_routed_rows_can_be_read_by_index_name(spark, store):
    parity = F.when(F.col("id") % 2 == 0, "even").otherwise("odd.1")
    for _ in range(2):
        assert store.write_routed(spark.range(4), parity) == ["even", "odd.1"]
    assert ids(store, "even") == [0, 0, 2, 2]
    assert store.read("odd.1").columns == ["id"]


@pytest.mark.parametrize("name", ["../up", None])
def test_routed_write_with_invalid_name_leaves_indexes_unchanged(spark, store, name):
    index = F.when(F.col("id") == 0, "fine").otherwise(F.lit(name))
    with pytest.raises(Exception, match="not a usable index name"):
        store.write_routed(spark.range(2), index)
    assert not store.exists("fine")


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_loads", "a*"])
def test_rejects_path_traversal_and_invalid_index_names(spark, store, name):
    with pytest.raises(ValueError):
        store.write(spark.range(1), name)


def test_tables_are_read_in_place_and_read_only(spark, tmp_path, odd_dir):
    store = FileStore(spark, str(tmp_path), tables=odd_dir)
    assert store.read("tenants").count() == 4
    with pytest.raises(IndexExistsError, match="read-only"):
        store.write(spark.range(1), "tenants")


@pytest.mark.parametrize(
    ("file_format", "params"), [("orc", {}), ("json", {}), ("csv", {"header": "true"})]
)
def test_other_file_formats(spark, tmp_path, file_format, params):
    store = FileStore(spark, str(tmp_path), file_format)
    df = spark.sql("SELECT 'a, b' AS name")
    for _ in range(2):
        store.write(df, "docs", SaveMode.APPEND, params)
    assert_same_rows(store.read("docs", params), [("a, b",)] * 2)
