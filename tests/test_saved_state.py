"""Tests for auditing the IDs in a stopped stream's checkpoint against its index."""

from __future__ import annotations

import pytest

from docferry import load
from docferry.streaming.change_log import start_deduplicated_load
from docferry.streaming.saved_state import audit_saved_ids, read_dedup_state_keys
from tests.support import assert_same_rows
from tests.test_streaming import Feed


def test_audit_reports_lost_and_untracked_ids_without_modifying_files(
    spark, store, tmp_path
):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    feed = Feed(spark, tmp_path)
    for values in ("(1), (2), (2)", "(2), (3)"):
        start_deduplicated_load(
            store,
            feed.arrive(values),
            "docs",
            "id",
            state_partitions=2,
            **feed.settings,
        ).wait()
    assert audit_saved_ids(store, "docs", str(feed.progress), "id").isEmpty()

    store.rewrite(
        "docs",
        lambda df: df.filter("id != 2").union(
            spark.sql("VALUES (3), (9), (9), (NULL)")
        ),
    )
    mtimes_before = get_file_mtimes()
    audit_df = audit_saved_ids(store, "docs", str(feed.progress), "id")
    assert_same_rows(
        audit_df, [(2, "lost", 0, 3), (9, "untracked", 2, 3), (None, "untracked", 1, 3)]
    )
    assert get_file_mtimes() == mtimes_before

    start_deduplicated_load(
        store, feed.arrive("(2)"), "docs", "id", **feed.settings
    ).wait()
    assert store.read("docs").filter("id = 2").isEmpty()


def test_reading_dedup_state_fails_without_dedup_operator(spark, store, tmp_path):
    feed = Feed(spark, tmp_path)
    totals_df = feed.arrive("(1)").groupBy("id").count()
    load(
        store,
        totals_df,
        "docs",
        output_mode="Complete",
        state_partitions=1,
        **feed.settings,
    ).wait()
    with pytest.raises(ValueError, match="in 0 places"):
        read_dedup_state_keys(spark, str(feed.progress))
