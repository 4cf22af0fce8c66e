"""Tests that out-of-order changes produce the same index as replaying them in version order."""

from __future__ import annotations

import random

import pytest

from docferry.streaming.change_log import PatchedIndex, UpsertIndex
from tests.support import assert_same_rows, get_physical_plan, get_shuffle_row_counts
from tests.test_merge import CHANGE_SCHEMA, FEED, TARGET_SCHEMA, replay
from tests.test_streaming import Feed


@pytest.mark.parametrize(
    ("kind", "operations"),
    [(PatchedIndex, {"index", "delete", "update"}), (UpsertIndex, {"index", "delete"})],
)
def test_out_of_order_and_duplicate_changes_with_late_backfill_match_replay(
    spark, store, tmp_path, kind, operations
):
    rng = random.Random(2)

    def random_values() -> tuple:
        return rng.choice([None, "", "red", "blue"]), rng.choice([None, 0, 7, 9])

    snapshot_rows = [(doc_id, *random_values()) for doc_id in range(150)]
    op_types = ["index", "update", "update", "delete", "noop"]
    doc_ids = [None, *range(50, 250)]
    changes = [
        (
            rng.randrange(4),
            n,
            rng.choice(op_types),
            rng.choice(doc_ids),
            *random_values(),
        )
        for n in range(900)
    ]
    unordered_changes = rng.sample([*changes, *changes[::3]], 1_200)

    feed = Feed(spark, tmp_path, CHANGE_SCHEMA)
    index = kind(store, "docs", FEED, max_loads=2, n_buckets=2)
    for run in range(3):
        feed.landing.deliver(
            spark.createDataFrame(unordered_changes[run::3], CHANGE_SCHEMA).repartition(
                1
            )
        )
        index.follow(feed.landing.stream(), **feed.settings).wait()
        if run == 0:
            index.compact()
            index.append(
                FEED.snapshot_writes(
                    spark.createDataFrame(snapshot_rows, TARGET_SCHEMA),
                    feed.landing.stream(),
                )
            )
    documents_df = index.documents().select("doc_id", "colour", "size", "doc_version")
    assert_same_rows(documents_df, replay(snapshot_rows, changes, operations))
    assert "Exchange" not in get_physical_plan(documents_df)


def test_hot_key_changes_are_partially_aggregated_before_shuffle(spark, store):
    changes_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc_version", "id AS change_id", "'update' AS op_type", "1L AS doc_id"
    )
    changes_df = changes_df.selectExpr(
        "*", "if(change_id = 5, 'red', NULL) AS colour", "int(change_id) AS size"
    )
    index = PatchedIndex(store, "docs", FEED, n_buckets=2)
    aggregated_df = index.append(changes_df).rows
    assert (
        len(aggregated_df.collect()) == 1
        and max(get_shuffle_row_counts(aggregated_df)) == 4
    )
    assert_same_rows(index.documents(), [(1, 29_999, 29_999, "red", 29_999)])
