"""Tests for time travel and net changes on keyed indexes, bucketed sums, and derived totals."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import FileStore, load
from docferry.errors import IndexChangedError, StageError
from docferry.operators.merge import ChangeFeed
from docferry.streaming.change_log import BucketedIndex, BucketedSumIndex, PatchedIndex
from docferry.streaming.derived import DerivedTotals
from docferry.streaming.versions import (
    Version,
    get_changes_between,
    read_documents_at_version,
    get_current_version,
)
from tests.support import assert_same_rows, get_physical_plan, get_shuffle_row_counts

CHANGE_COLUMNS = ["doc_id", "doc_version", "change_id", "op_type", "owner", "n"]


def table(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    return spark.sql(
        f"VALUES {', '.join(map(repr, rows))}".replace("None", "CAST(NULL AS INT)")
    ).toDF(*columns)


def replay_changes(changes: list[tuple]) -> dict:
    """Apply changes sequentially and return ``(doc_version, change_id, owner, n)`` for each live document."""
    live_docs = {}
    for key, version, change_id, operation, *values in sorted(
        changes, key=lambda change: change[1:3]
    ):
        old_values = live_docs.pop(key, [None] * 4)[2:]
        if operation == "update":
            values = [
                old if new is None else new
                for old, new in zip(old_values, values, strict=True)
            ]
        if operation != "delete":
            live_docs[key] = (version, change_id, *values)
    return live_docs


def make_derived_totals(index, **layout_options: int) -> DerivedTotals:
    return DerivedTotals(
        index,
        "totals",
        {"owner": F.col("owner")},
        {"total": F.col("n")},
        n_buckets=2,
        **layout_options,
    )


def test_changes_and_totals_handle_out_of_order_feed_and_compaction(spark, store):
    index = PatchedIndex(store, "docs", ChangeFeed(["owner", "n"]), n_buckets=2)
    totals = make_derived_totals(index, max_loads=2)
    pick = random.Random(5).choice
    feed = []
    states = {Version(): {}}
    for batch_id in range(3):
        batch_rows = feed[:5] + [
            (
                pick([None, *range(20)]),
                pick(range(9)),
                40 * batch_id + offset,
                pick(["index", "update", "delete"]),
            )
            + (pick([None, 1, 2, 3]), pick([None, 0, 7, -(2**31)]))
            for offset in range(40)
        ]
        feed += batch_rows
        index.append(table(spark, batch_rows, CHANGE_COLUMNS))
        states[get_current_version(index)] = replay_changes(feed)
        if batch_id == 1:
            index.compact()
        totals.refresh()

    empty, first, _, last = states
    assert_same_rows(
        read_documents_at_version(index, first),
        [(key, *values) for key, values in states[first].items()],
    )
    for since in (empty, first):
        pairs = {
            key: (states[since].get(key), states[last].get(key))
            for key in states[since] | states[last]
        }
        expected = [
            (
                (key,),
                old,
                new,
                "created" if old is None else "deleted" if new is None else "updated",
            )
            for key, (old, new) in pairs.items()
            if old != new
        ]
        assert_same_rows(get_changes_between(index, since, last).collect(), expected)
    live_docs = states[last].values()
    counts = Counter(owner for *_, owner, _ in live_docs)
    sums = {
        owner: sum(n or 0 for *_, doc_owner, n in live_docs if doc_owner == owner)
        for owner in counts
    }
    assert_same_rows(
        totals.documents(), [(owner, counts[owner], sums[owner]) for owner in counts]
    )
    assert totals.version() == last and totals.refresh() is None


def test_changes_shuffle_only_modified_documents_and_ignore_compaction(spark, store):
    index = BucketedIndex(store, "docs", ["id"], ["sign"], n_buckets=2)
    index.append(spark.range(20_000).withColumn("sign", F.lit(1)))
    initial_version = get_current_version(index)
    index.compact()
    assert get_changes_between(
        index, initial_version, get_current_version(index)
    ).isEmpty()
    index.append(spark.range(3).withColumns({"sign": F.lit(2), "a.b": F.lit("new")}))
    changes = get_changes_between(index, initial_version, get_current_version(index))
    assert_same_rows(
        changes.collect(),
        [((key,), (1, None), (2, "new"), "updated") for key in range(3)],
    )
    assert max(get_shuffle_row_counts(changes)) <= 6
    with pytest.raises(ValueError, match="later"):
        get_changes_between(index, get_current_version(index), initial_version)
    with pytest.raises(ValueError, match="has not reached"):
        read_documents_at_version(index, Version(9, 0))


def test_totals_recover_from_failed_publish_and_detect_deletes_from_rewrite(
    spark, store, monkeypatch
):
    index = BucketedIndex(store, "docs", ["id"], ["n"], n_buckets=2)
    columns = ["id", "owner", "n"]
    totals = make_derived_totals(index)
    index.append(table(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3)], columns))
    totals.refresh()
    store.rewrite("docs", lambda documents: documents.filter("id != 2"))
    with monkeypatch.context() as patch, pytest.raises(StageError):
        patch.setattr(FileStore, "_publish", lambda *_: 1 / 0)
        totals.refresh()
    assert totals.refresh().report["records"] == 1
    assert_same_rows(totals.documents(), [("a", 1, 1), ("c", 1, 3)])
    load(store, totals.documents(), totals.name, save_mode="Append")
    with pytest.raises(IndexChangedError):
        totals.refresh()


def test_sums_do_not_double_count_rewritten_buckets_for_any_bucket_count(spark, store):
    sums = BucketedSumIndex(store, "sums", ["id"], n_buckets=4)
    amounts = spark.range(40).selectExpr("id", "1L AS n")

    def assert_sums(index: BucketedSumIndex, first_key_sum: int) -> None:
        assert_same_rows(
            index.documents(), [(0, first_key_sum), *((key, 1) for key in range(1, 40))]
        )

    for label, batch_df in [
        ("all", amounts),
        *[("first", amounts.filter("id = 0"))] * 2,
    ]:
        sums.append(batch_df, label)
        sums.compact()
    assert_sums(sums, 2)
    assert len(store.current("sums")) == 2 and "Exchange" not in get_physical_plan(
        sums.documents()
    )
    load(store, amounts.filter("id = 0"), "sums", save_mode="Append")
    rebucketed = replace(sums, n_buckets=2)
    assert_sums(rebucketed, 3)
    rebucketed.compact()
    assert_sums(rebucketed, 3)
    with pytest.raises(ValueError, match="added up again"):
        sums.follow(amounts, "Update")
