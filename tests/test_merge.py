from __future__ import annotations

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from docferry import StageError, load
from docferry.jobs.maintaining.merges import content_id_load
from docferry.operators.incremental import (
    IncrementalLoadResult,
    load_increment,
    get_high_watermark,
)
from docferry.operators.lookup import enrich, prepare_lookup
from docferry.operators.merge import (
    ChangeFeed,
    apply_changes,
    load_by_content_hash,
    upsert,
)
from docferry.operators.retention import mark_expired
from docferry.session import session_settings
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    get_shuffle_row_counts,
    read_table_records,
)

FEED = ChangeFeed(["colour", "size"])
TARGET_SCHEMA = "doc_id long, colour string, size int"
CHANGE_SCHEMA = "doc_version long, change_id long, op_type string, doc_id long, colour string, size int"


def replay(
    target_rows: list[tuple], changes: list[tuple], operations: set[str]
) -> list[tuple]:
    """Apply changes one at a time in version order."""
    documents = {doc_id: (*values, None) for doc_id, *values in target_rows}
    for version, _, operation, doc_id, *values in sorted(set(changes)):
        if operation not in operations:
            continue
        if operation == "delete":
            documents.pop(doc_id, None)
            continue
        if operation == "update":
            old_values = documents.get(doc_id, (None, None, None))[:-1]
            values = [
                old if new is None else new
                for old, new in zip(old_values, values, strict=True)
            ]
        documents[doc_id] = (*values, version)
    return [(doc_id, *values) for doc_id, values in documents.items()]


@pytest.mark.parametrize(
    ("merge", "operations"),
    [(upsert, {"index", "delete"}), (apply_changes, {"index", "delete", "update"})],
)
def test_merge_matches_replay_and_is_idempotent(spark, merge, operations):
    rng = random.Random(1)

    def random_values() -> tuple:
        return rng.choice([None, "", "red"]), rng.choice([None, 0, 7])

    target_rows = [(doc_id, *random_values()) for doc_id in range(150)]
    op_types = ["index", "update", "update", "delete", "noop"]
    changes = [
        (
            rng.randrange(3),
            n,
            rng.choice(op_types),
            rng.randrange(50, 250),
            *random_values(),
        )
        for n in range(600)
    ]
    changes_df = spark.createDataFrame([*changes, *changes[::3]], CHANGE_SCHEMA)
    merged_df = merge(
        spark.createDataFrame(target_rows, TARGET_SCHEMA), changes_df, FEED
    )
    assert_same_rows(merged_df, replay(target_rows, changes, operations))
    assert_same_rows(merge(merged_df, changes_df, FEED), merged_df)


def test_update_preserves_source_only_and_target_only_columns(spark):
    target_df = spark.sql("SELECT id AS doc_id, 'kept' AS note FROM range(4)")
    changes_df = spark.sql(
        "VALUES (1, 1, 'update', 'a'), (2, 1, 'index', 'b'), (3, 1, 'delete', NULL), (3, 2, 'update', 'c')"
    ).toDF("doc_id", "doc_version", "op_type", "text")
    merged_df = apply_changes(
        target_df, changes_df.withColumn("change_id", F.lit(0)), ChangeFeed(["text"])
    )
    assert merged_df.columns == ["doc_id", "note", "text", "doc_version"]
    assert_same_rows(
        merged_df,
        [
            (0, "kept", None, None),
            (1, "kept", "a", 1),
            (2, None, "b", 1),
            (3, None, "c", 2),
        ],
    )


def test_small_feed_avoids_index_shuffle_and_large_feed_is_not_broadcast(
    spark, monkeypatch
):
    target_rows = [(doc_id or None, "red", 1) for doc_id in range(2_000)]
    changes = [
        (1, 1, "update", 7, None, 2),
        (1, 2, "delete", 8, None, None),
        (1, 3, "update", 5_000, "blue", None),
    ]
    input_dfs = spark.createDataFrame(
        target_rows, TARGET_SCHEMA
    ), spark.createDataFrame(changes, CHANGE_SCHEMA)
    expected = replay(target_rows, changes, {"update", "delete"})
    merged_df = apply_changes(*input_dfs, FEED)
    assert_same_rows(merged_df, expected)
    assert max(get_shuffle_row_counts(merged_df)) <= len(changes)

    monkeypatch.setattr("docferry.operators.merge.fits_broadcast", lambda df: False)
    merged_df = apply_changes(*input_dfs, FEED)
    assert "Broadcast" not in get_physical_plan(merged_df)
    assert_same_rows(merged_df, expected)


def test_failed_merge_leaves_index_unchanged(spark, store):
    load(store, spark.createDataFrame([(1, "red", 1)], TARGET_SCHEMA), "docs")
    changes_df = spark.createDataFrame([(1, 1, "index", 1, "blue", 2)], CHANGE_SCHEMA)
    failing_df = changes_df.withColumn("colour", F.raise_error("fault").cast("string"))
    with pytest.raises(StageError):
        load(store, upsert(store.read("docs"), failing_df, FEED), "docs")
    assert_same_rows(store.read("docs"), [(1, "red", 1)])


def test_load_by_content_hash_is_idempotent(spark, store):
    initial_df = spark.sql(
        "SELECT * FROM VALUES ('a', NULL), ('a', NULL), (NULL, 'a') AS rows(x, y)"
    )
    extended_df = initial_df.union(spark.sql("SELECT 'a', ''"))
    inserted_counts = [
        load_by_content_hash(store, df, "docs").report["records"]
        for df in (initial_df, initial_df, extended_df)
    ]
    assert inserted_counts == [2, 0, 1]


def test_content_id_load_deduplicates_rows_and_assigns_unique_ids(spark, data_dir):
    stored_rows = records(content_id_load(spark, data_dir))
    content_ids = {row.pop("content_id") for row in stored_rows}
    assert len(content_ids - {None}) == len(stored_rows)
    assert_same_rows(
        stored_rows,
        {(*row.values(), 1) for row in read_table_records(data_dir, "breeds")},
    )


def test_failed_incremental_load_can_be_retried(spark, store):
    def create_source_df(n: int):
        return spark.range(-2, n).withColumn("arrived", F.timestamp_micros("id"))

    assert load_increment(
        store, create_source_df(-2), "docs", "arrived"
    ) == IncrementalLoadResult(0, None)
    assert load_increment(
        store, create_source_df(0), "docs", "arrived"
    ) == IncrementalLoadResult(2, -1)
    failing_df = create_source_df(3).withColumn(
        "note", F.raise_error("fault").cast("string")
    )
    with pytest.raises(StageError):
        load_increment(store, failing_df, "docs", "arrived")
    assert get_high_watermark(store, "docs") == -1
    load(store, store.read("docs"), "docs")
    assert load_increment(
        store, create_source_df(5), "docs", "arrived"
    ) == IncrementalLoadResult(5, 4)
    assert_same_rows(store.read("docs").select("id"), [(n,) for n in range(-2, 5)])


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100).withColumn("name", F.lit("x"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            df.join(prepare_lookup(lookup_df), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(prepare_lookup(lookup_df, max_bytes=100), "id")
        )
    assert enrich(df, lookup_df, "id", "found").filter("found").count() == 100


def test_document_expires_only_when_older_than_retention_cutoff(spark):
    documents_df = spark.sql(
        "SELECT 1 AS owner, timestamp_micros(id) AS moment FROM range(-1, 1)"
    )
    marked_df = mark_expired(
        documents_df,
        spark.sql("SELECT 1 AS owner, 2 AS days"),
        key="owner",
        days="days",
        timestamp="moment",
        as_of=datetime(1970, 1, 3, tzinfo=UTC),
    )
    assert_same_rows(
        marked_df.select(F.unix_micros("moment"), "is_expired"),
        [(-1, True), (0, False)],
    )
