"""Tests for index rewrites under concurrent loads, and correction feeds for indexes that cannot be rewritten."""

from __future__ import annotations

from collections import Counter

import pytest

from docferry import FileStore, IndexChangedError, load
from docferry.operators.merge import ChangeFeed, apply_changes, merge_into, upsert
from docferry.operators.repair import (
    compact_index,
    build_correction_feed,
    deduplicate_index,
    repair_index,
)
from tests.support import assert_same_rows, to_multiset, records


def before_next_publish(monkeypatch, action) -> None:
    """Run ``action`` after the next rewrite has read and written its documents, just before it commits."""
    original_publish = FileStore._publish

    def publish_with_hook(store, index, mode, *args):
        if mode.startswith("rewrite"):
            monkeypatch.setattr(FileStore, "_publish", original_publish)
            action()
        original_publish(store, index, mode, *args)

    monkeypatch.setattr(FileStore, "_publish", publish_with_hook)


@pytest.mark.parametrize(
    "rewrite",
    [
        compact_index,
        deduplicate_index,
        lambda store, index: repair_index(store, store.spark.range(6), index, "plan"),
    ],
)
def test_rewrite_preserves_concurrent_append(spark, store, monkeypatch, rewrite):
    load(store, spark.range(3), "docs")
    appended_df = (
        spark.range(3, 6)
        if rewrite in (compact_index, deduplicate_index)
        else spark.range(0)
    )
    before_next_publish(
        monkeypatch,
        lambda: load(store, appended_df, "docs", save_mode="Append", label="late"),
    )
    rewrite(store, "docs")
    assert_same_rows(store.read("docs").select("id"), spark.range(6))
    assert [entry.label == "late" for entry in store.current("docs")] == [False, True]
    assert ("n_copies" in store.read("docs").columns) == (rewrite is deduplicate_index)


@pytest.mark.parametrize("merge", [upsert, apply_changes])
def test_merge_preserves_concurrent_append(spark, store, monkeypatch, merge):
    docs_df = spark.range(6).selectExpr("id AS doc_id", "'stored' AS text")
    load(store, docs_df.filter("doc_id < 3"), "docs")
    before_next_publish(
        monkeypatch,
        lambda: load(store, docs_df.filter("doc_id >= 3"), "docs", save_mode="Append"),
    )
    changes_df = spark.sql(
        "SELECT 0L AS doc_id, 1 AS doc_version, 1 AS change_id, 'index' AS op_type, 'new' AS text"
    )
    merge_into(store, "docs", changes_df, ChangeFeed(["text"]), merge)
    assert_same_rows(
        store.read("docs").drop("doc_version"),
        [(0, "new"), *((n, "stored") for n in range(1, 6))],
    )


@pytest.mark.parametrize(
    "rival",
    [
        lambda store: load(store, store.spark.range(9), "docs"),
        lambda store: compact_index(store, "docs"),
    ],
)
def test_rewrite_fails_on_write_conflict_without_modifying_index(
    spark, store, monkeypatch, rival
):
    load(store, spark.range(9), "docs")
    before_next_publish(monkeypatch, lambda: rival(store))
    with pytest.raises(IndexChangedError):
        store.rewrite("docs", lambda df: df.limit(1))
    assert_same_rows(store.read("docs"), spark.range(9))


def test_applying_correction_feed_to_replica_reproduces_source(spark):
    schema = "id int, text string"
    source = [
        (1, "same"),
        (2, "new"),
        (3, "missing"),
        (4, "doubled"),
        (None, "wanted"),
        (None, "absent"),
    ]
    index = [
        (1, "same"),
        (2, "old"),
        (4, "doubled"),
        (4, "doubled"),
        (5, "gone"),
        (None, "wanted"),
    ]
    index += [(None, "stray")] * 2
    replica = Counter(index)
    for change in records(
        build_correction_feed(
            *(spark.createDataFrame(rows, schema) for rows in (source, index)), "id"
        )
    ):
        document = change["id"], change["text"]
        assert change["op_type"] != "delete" or change["id"] is not None
        if change["id"] is not None:
            replica = Counter(
                {row: n for row, n in replica.items() if row[0] != change["id"]}
            )
        replica[document] += {"index": 1, "delete": 0, "delete_by_content": -1}[
            change["op_type"]
        ]
    assert +replica == to_multiset(source)
