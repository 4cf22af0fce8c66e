"""Test that bucketed index reads avoid shuffles and compaction rewrites only modified buckets."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docferry import FileStore, load
from docferry.sources.filesystem import SharedPath
from docferry.streaming.change_log import BucketedIndex
from tests.support import assert_same_rows, get_physical_plan
from tests.test_rewrites import before_next_publish
from tests.test_streaming import Feed

N_BUCKETS = 8


class VersionedIndexHarness:
    """Streams rows into a bucketed index and tracks the expected state in a dictionary."""

    def __init__(self, store: FileStore, feed_dir: Path, **index_options: int) -> None:
        self.index = BucketedIndex(
            store, "docs", ["a.b"], ["n"], **{"n_buckets": N_BUCKETS} | index_options
        )
        self.feed = Feed(store.spark, feed_dir, "`a.b` bigint, n bigint")
        self.expected = {}

    def write(self, keys: list[int | None], version: int) -> None:
        self.expected |= {
            key: max(version, self.expected.get(key, version)) for key in keys
        }
        values = ", ".join(
            f"({'NULL' if key is None else key}, {version})" for key in keys
        )
        self.index.follow(self.feed.arrive(values), **self.feed.settings).wait()

    def check(self) -> None:
        documents = self.index.documents()
        assert_same_rows(documents, self.expected.items())
        assert "Exchange" not in get_physical_plan(documents)

    def files(self) -> list[list[Path]]:
        store = self.index.store
        return [
            sorted(Path(store.root, "docs", entry.folder).glob("part-*"))
            for entry in store.current("docs")
        ]


@pytest.fixture
def versions(store, tmp_path) -> VersionedIndexHarness:
    versions = VersionedIndexHarness(store, tmp_path)
    versions.write([None, *range(200)], 1)
    return versions


def test_each_trigger_lists_history_once_and_read_avoids_shuffle(
    spark, store, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path, "id bigint, n bigint")
    index = BucketedIndex(store, "docs", ["id"], ["n"], n_buckets=2)
    df = spark.range(200, numPartitions=1).selectExpr("id % 30 AS id", "id AS n")
    df.write.option("maxRecordsPerFile", 1).mode("append").parquet(feed.landing.path)
    listed_paths = []
    original_names = SharedPath.names
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda path: listed_paths.append(str(path)) or original_names(path),
    )
    index.follow(feed.landing.stream(batch_bytes=1), **feed.settings).wait()

    n_listings = len(listed_paths)
    n_compactions = len(store.history("docs")) - 200
    assert n_compactions == 3 and n_listings == 200 + 2 * n_compactions
    documents = index.documents()
    assert_same_rows(
        documents, [(version % 30, version) for version in range(170, 200)]
    )
    assert "Exchange" not in get_physical_plan(documents)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_compaction_rewrites_only_modified_bucket_and_reads_skip_superseded_file(
    versions,
):
    versions.index.compact()
    (base_files,) = versions.files()
    versions.write([7], 2)
    versions.check()
    versions.index.compact()
    retained_files, (rewritten_file,) = versions.files()
    assert retained_files == base_files and len(base_files) == N_BUCKETS

    (superseded_file,) = (
        path
        for path in base_files
        if path.name.endswith(rewritten_file.name.rpartition("_")[2])
    )
    superseded_file.write_bytes(b"spoiled for the test")
    versions.check()


def test_repeated_compaction_bounds_load_count_and_preserves_data(store, tmp_path):
    versions = VersionedIndexHarness(store, tmp_path, max_loads=3)
    rng = random.Random(1)
    versions.write(list(range(100)), 3)
    for _ in range(6):
        versions.index.compact()
        assert len(store.current("docs")) <= 3
        versions.write([rng.randrange(110)], rng.randrange(9))
    versions.check()
    versions.write(list(range(100)), 4)
    versions.index.compact()
    history = store.history("docs")
    versions.index.compact()
    assert len(store.current("docs")) == 1 and store.history("docs") == history
    versions.check()


def test_batch_committed_during_compaction_is_preserved(versions, monkeypatch):
    versions.index.compact()
    versions.write([7], 2)
    before_next_publish(monkeypatch, lambda: versions.write([7, 8, None], 3))
    versions.index.compact()
    assert versions.expected[None] == 3
    versions.check()


def test_key_lookup_prunes_to_one_bucket(versions):
    result_df = versions.index.documents().filter(F.col("`a.b`") == 7)
    assert_same_rows(result_df, [(7, 1)])
    assert f"SelectedBucketsCount: 1 out of {N_BUCKETS}" in get_physical_plan(result_df)


def test_compaction_restores_bucketing_after_external_load_or_bucket_count_change(
    spark, versions
):
    store = versions.index.store
    load(store, spark.sql("SELECT 7 AS `a.b`, 5L AS n"), "docs", save_mode="Append")
    versions.expected[7] = 5
    for n_buckets in (N_BUCKETS, 3):
        versions.index = BucketedIndex(
            store, "docs", ["a.b"], ["n"], n_buckets=n_buckets
        )
        assert_same_rows(versions.index.documents(), versions.expected.items())
        versions.index.compact()
        versions.check()
        assert [len(load_files) for load_files in versions.files()] == [n_buckets]


def test_streaming_aggregate_is_bucketed_in_path_with_special_characters(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path)
    index = BucketedIndex(
        FileStore(spark, str(tmp_path / "it's 100% here")),
        "totals",
        ["id"],
        n_buckets=2,
    )
    for values in ("(1), (1), (2), (NULL)", "(1), (3)"):
        index.follow(
            feed.arrive(values).groupBy("id").count(), "Update", **feed.settings
        ).wait()
    assert_same_rows(index.documents(), [(1, 3), (2, 1), (3, 1), (None, 1)])
    assert "Exchange" not in get_physical_plan(index.documents())
