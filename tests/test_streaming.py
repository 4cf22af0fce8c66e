from __future__ import annotations

import logging
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry import FileStore, SaveMode, StageError, load, load_each_batch, load_routed
from docferry.jobs.streams.appends import rate_source
from docferry.jobs.streams.restarts import stream_stop_job
from docferry.operators.merge import ChangeFeed
from docferry.operators.quarantine import load_or_quarantine
from docferry.operators.repair import compact_index
from docferry.streaming import change_log
from docferry.streaming.change_log import (
    KeyedIndex,
    SummedIndex,
    UpsertIndex,
    start_deduplicated_load,
)
from docferry.streaming.rollups import classify_lateness
from docferry.streaming.sinks import (
    REVISION,
    ROCKSDB_STATE_STORE_CONF,
    AVAILABLE_NOW_TRIGGER,
)
from docferry.streaming.sources import LandingFolder, replay_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    get_shuffle_row_counts,
    read_table_records,
)


class Feed:
    """A test streaming source that writes SQL VALUES rows to a landing directory and provides load settings."""

    def __init__(self, spark, base_dir: Path, schema: str = "id int") -> None:
        (base_dir / "landing").mkdir()
        self.landing = LandingFolder(
            spark, str(base_dir / "landing"), StructType.fromDDL(schema)
        )
        self.progress = base_dir / "progress"
        self.settings = {
            "checkpoint": str(self.progress),
            "trigger": AVAILABLE_NOW_TRIGGER,
        }

    def arrive(self, values: str):
        schema = self.landing.schema
        df = self.landing.spark.sql(f"VALUES {values}").toDF(*schema.names).to(schema)
        self.landing.deliver(df.coalesce(1))
        return self.landing.stream()


def crash_after_writing(monkeypatch) -> None:
    """Fail the next micro-batch after it writes one index but before the stream commits its checkpoint."""
    original_publish = FileStore._publish

    def publish_then_crash(*args):
        monkeypatch.setattr(FileStore, "_publish", original_publish)
        original_publish(*args)
        raise ConnectionError("lost the cluster")

    monkeypatch.setattr(FileStore, "_publish", publish_then_crash)


def test_replayed_batch_is_not_written_twice(spark, store, tmp_path, monkeypatch):
    feed = Feed(spark, tmp_path)
    crash_after_writing(monkeypatch)
    with pytest.raises(StageError, match="lost the cluster") as exc_info:
        load(store, feed.arrive("(1), (1)"), "docs", **feed.settings).wait()
    assert exc_info.value.detail["output"] == "docs"
    load(store, feed.arrive("(2)"), "docs", **feed.settings).wait()
    assert_same_rows(store.read("docs"), [(1,), (1,), (2,)])


def test_replayed_batch_updates_aggregation_state(spark, store, tmp_path, monkeypatch):
    feed = Feed(spark, tmp_path)
    index = KeyedIndex(store, "totals", ["id"])

    def load_counts(values: str) -> None:
        totals_df = feed.arrive(values).groupBy("id").count()
        load(
            store,
            totals_df,
            index.name,
            output_mode="Update",
            state_partitions=2,
            **feed.settings,
        ).wait()

    crash_after_writing(monkeypatch)
    with pytest.raises(StageError):
        load_counts("(1), (1), (2)")
    load_counts("(1)")
    assert_same_rows(index.documents(), [(1, 3), (2, 1)])
    assert_same_rows(
        store.read("totals").filter(F.col(REVISION) == 2).drop(REVISION), [(1, 3)]
    )
    assert len(list((feed.progress / "state" / "0").glob("[0-9]*"))) == 2
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def route(store, batch, label):
    return load_routed(
        store, batch, F.when(F.col("id") > 0, "docs").otherwise("rejects"), label=label
    )


def screen(store, batch, label):
    flagged_df = batch.withColumn("reason", F.when(F.col("id") < 0, "negative"))
    return load_or_quarantine(
        store, flagged_df, "docs", "rejects", save_mode="Append", label=label
    )


@pytest.mark.parametrize("stage", [route, screen])
def test_crash_between_index_writes_causes_no_data_loss_or_duplicates(
    spark, store, tmp_path, monkeypatch, stage
):
    feed = Feed(spark, tmp_path)
    crash_after_writing(monkeypatch)
    with pytest.raises(StageError, match="lost the cluster"):
        load_each_batch(
            feed.arrive("(1), (-1)"), partial(stage, store), **feed.settings
        ).wait()
    assert store.exists("docs") and not store.exists("rejects")
    load_each_batch(
        feed.arrive("(2), (-2)"), partial(stage, store), **feed.settings
    ).wait()
    assert_same_rows(store.read("docs"), [(1,), (2,)])
    assert_same_rows(store.read("rejects").select("id"), [(-1,), (-2,)])


def test_new_checkpoint_reprocesses_input(spark, store, tmp_path):
    stream_df = Feed(spark, tmp_path).arrive("(1)")
    for name in ("first", "second"):
        load(
            store,
            stream_df,
            "docs",
            checkpoint=str(tmp_path / name),
            trigger=AVAILABLE_NOW_TRIGGER,
        ).wait()
    assert_same_rows(store.read("docs"), [(1,), (1,)])


def test_checkpoint_is_stored_with_index_by_default(spark, store, tmp_path):
    feed = Feed(spark, tmp_path)
    for values in ("(1)", "(2)"):
        feed.arrive(values).createOrReplaceTempView("arrivals")
        load(store, "arrivals", "docs", trigger=AVAILABLE_NOW_TRIGGER).wait()
    assert_same_rows(store.read("docs"), [(1,), (2,)])
    assert Path(store.progress_folder("docs", "arrivals"), "commits", "1").exists()


def test_streaming_load_ignores_batch_settings_but_applies_params(
    spark, tmp_path, caplog
):
    store = FileStore(spark, str(tmp_path / "indexes"), "json")
    feed = Feed(spark, tmp_path)
    store.write(spark.sql("SELECT 0 AS id"), "docs")
    settings = {
        "save_mode": "Overwrite",
        "num_partitions": 3,
        "params": {"compression": "gzip"},
    }
    with caplog.at_level(logging.WARNING, "docferry"):
        load(
            store, feed.arrive("(1), (2), (3)"), "docs", **settings, **feed.settings
        ).wait()
    assert "ignores its partition settings" in caplog.text
    assert store.read("docs").count() == 4
    assert sum(path.endswith(".gz") for path in store.read("docs").inputFiles()) == 1


def test_complete_mode_requires_aggregation(spark, store, tmp_path):
    feed = Feed(spark, tmp_path)
    with pytest.raises(StageError, match="(?i)complete"):
        load(store, feed.arrive("(1)"), "docs", output_mode="Complete", **feed.settings)


def test_deduplicates_across_restarts_and_backfills(spark, store, tmp_path):
    feed = Feed(spark, tmp_path)
    load(store, spark.sql("SELECT 1 AS id"), "docs")
    for values in ("(1), (2), (2)", "(9)", "(2), (3), (9)"):
        start_deduplicated_load(
            store, feed.arrive(values), "docs", "id", **feed.settings
        ).wait()
    assert_same_rows(store.read("docs"), [(1,), (2,), (3,), (9,)])


def test_deduplicated_load_fails_on_null_ids(spark, store, tmp_path):
    feed = Feed(spark, tmp_path)
    with pytest.raises(StageError, match="a row has no id"):
        start_deduplicated_load(
            store, feed.arrive("(1), (NULL), (NULL)"), "docs", "id", **feed.settings
        ).wait()
    assert not store.exists("docs")


def test_late_write_does_not_undo_delete_even_after_compaction(spark, store, tmp_path):
    feed = Feed(
        spark,
        tmp_path,
        "doc_id int, doc_version int, change_id int, op_type string, text string",
    )
    index = UpsertIndex(store, "docs", ChangeFeed(["text"]), max_loads=2)
    for values in (
        "(1, 5, 1, 'delete', ''), (2, 5, 2, 'index', 'new'), (2, 4, 3, 'index', 'old')",
        "(3, 1, 4, 'index', 'kept'), (3, 2, 5, 'update', 'ignored')",
        "(1, 4, 6, 'index', 'late'), (2, 1, 7, 'delete', '')",
    ):
        index.follow(feed.arrive(values), **feed.settings).wait()
    assert_same_rows(index.documents(), [(2, 5, 2, "new"), (3, 1, 4, "kept")])
    assert [entry.mode.partition("-")[0] for entry in store.current("docs")] == [
        "rewrite",
        "append",
    ]
    index.compact()
    index.follow(
        feed.arrive("(1, 3, 8, 'index', 'later still')"), **feed.settings
    ).wait()
    assert_same_rows(index.documents(), [(2, 5, 2, "new"), (3, 1, 4, "kept")])


def test_replay_table_splits_input_into_micro_batches(spark, store, tmp_path):
    for n_files in (1, 6):
        path = str(tmp_path / f"table-{n_files}")
        index = f"docs-{n_files}"
        spark.range(0, 60, numPartitions=n_files).write.parquet(path)
        query = (
            load(store, replay_table(spark, path), index, trigger=AVAILABLE_NOW_TRIGGER)
            .wait()
            .query
        )
        assert [batch["numInputRows"] for batch in query.recentProgress] == [20, 20, 20]
        assert (path in query.lastProgress["sources"][0]["description"]) == (
            n_files == 6
        )


def test_replay_table_respects_max_batch_bytes(spark, store, tmp_path):
    spark.range(0, 60, numPartitions=12).write.parquet(str(tmp_path / "table"))
    max_file_bytes = max(part.stat().st_size for part in tmp_path.glob("table/part-*"))
    stream_df = replay_table(
        spark, str(tmp_path / "table"), max_batch_bytes=2 * max_file_bytes
    )
    query = load(store, stream_df, "docs", trigger=AVAILABLE_NOW_TRIGGER).wait().query
    assert [batch["numInputRows"] for batch in query.recentProgress] == [10] * 6


@pytest.fixture
def loads_read(monkeypatch) -> list[int]:
    """Record the number of loads opened by each ``FileStore`` read."""
    counts, original_read = [], FileStore._read_loads

    def count_and_read(store, loads, *args):
        counts.append(sum(map(len, loads.values())))
        return original_read(store, loads, *args)

    monkeypatch.setattr(FileStore, "_read_loads", count_and_read)
    return counts


def test_deduplicated_load_never_reads_index_and_reads_each_batch_once(
    spark, store, tmp_path, loads_read
):
    feed = Feed(spark, tmp_path)
    for doc_id in range(1, 7):
        feed.arrive(f"(0), ({doc_id})")
    stream_df = feed.landing.stream(batch_bytes=1)
    query = (
        start_deduplicated_load(
            store, stream_df, "docs", "id", state_partitions=1, **feed.settings
        )
        .wait()
        .query
    )
    assert (
        not loads_read
        and [batch["numInputRows"] for batch in query.recentProgress] == [2] * 6
    )
    assert_same_rows(store.read("docs"), [(doc_id,) for doc_id in range(7)])


@pytest.mark.parametrize("kind", [partial(KeyedIndex, order=["n"]), SummedIndex])
def test_trigger_merges_recent_batches_without_rewriting_base_load(
    spark, store, tmp_path, loads_read, kind
):
    feed = Feed(spark, tmp_path, "id bigint, n bigint")
    index = kind(store, "docs", ["id"], max_loads=3)
    load(store, spark.sql("SELECT id, 0L AS n FROM range(1000)"), "docs")
    base_load = store.current("docs")[0]
    for doc_id in range(10):
        feed.arrive(f"({doc_id}, 5)")
    load(
        store,
        feed.landing.stream(batch_bytes=1),
        "docs",
        each_batch=index.merge_step,
        **feed.settings,
    ).wait()
    assert (
        loads_read == [3, 3, 3]
        and store.current("docs")[0] == base_load
        and len(store.current("docs")) == 5
    )
    assert_same_rows(
        index.documents(), [(doc_id, 5 * (doc_id < 10)) for doc_id in range(1000)]
    )


@pytest.mark.parametrize(
    "kind, merged", [(partial(KeyedIndex, order=["n"]), 5), (SummedIndex, 6)]
)
def test_only_keys_changed_since_compaction_are_reaggregated(
    spark, store, monkeypatch, kind, merged
):
    index = kind(store, "docs", ["a.b"])
    load(
        store,
        spark.sql("SELECT nullif(id, 0) AS `a.b`, 1L AS n FROM range(1000)"),
        "docs",
    )
    index.compact()
    assert "Exchange" not in get_physical_plan(index.documents())

    changes_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 5L), (7L, 5L), (1000L, 5L) AS rows(`a.b`, n)"
    )
    load(store, changes_df, "docs", save_mode=SaveMode.APPEND)
    expected = [
        (None, merged),
        (1000, 5),
        *((key, merged if key == 7 else 1) for key in range(1, 1000)),
    ]
    docs_df = index.documents()
    assert_same_rows(docs_df, expected)
    assert max(get_shuffle_row_counts(docs_df)) <= 5

    monkeypatch.setattr(change_log, "fits_broadcast", lambda df: False)
    assert "Broadcast" not in get_physical_plan(index.documents())
    assert_same_rows(index.documents(), expected)


def test_rewrite_not_merged_by_same_keys_is_reaggregated(spark, store):
    load(store, spark.sql("SELECT 1 AS id, id AS part, 2L AS n FROM range(3)"), "docs")
    for rewrite in (
        partial(compact_index, store, "docs"),
        SummedIndex(store, "docs", ["id", "part"]).compact,
    ):
        rewrite()
        assert_same_rows(SummedIndex(store, "docs", ["id"]).documents(), [(1, 3, 6)])


def test_stopped_stream_resumes_and_persists_index_under_given_root(
    spark, data_dir, tmp_path
):
    results = records(stream_stop_job(spark, data_dir, root=str(tmp_path / "kept")))
    tick_counts = Counter(
        (tick["run_id"], tick["tick_value"])
        for tick in read_table_records(data_dir, "rate_ticks")
    )
    assert {
        (row["run_id"], row["tick_value"]): row["n_docs"] for row in results
    } == tick_counts
    assert all(
        row["was_running"] and row["n_at_stop"] <= row["n_docs"] for row in results
    )
    assert (
        0 < sum(row["n_at_stop"] for row in results) < tick_counts.total()
        and not spark.streams.active
    )
    assert (
        FileStore(spark, str(tmp_path / "kept")).read("ticks").count()
        == tick_counts.total()
    )
    assert list(tmp_path.glob("kept/ticks/_progress/*/commits/*"))


def test_empty_stream_can_be_stopped_and_resumed(spark, empty_dir):
    assert stream_stop_job(spark, empty_dir).isEmpty()


def test_lateness_is_classified_independently_per_row(spark):
    events_df = spark.sql(
        "SELECT timestamp_micros(event) AS event, timestamp_micros(1000000) AS arrival"
        " FROM VALUES (NULL), (-1), (0), (9000000) AS rows(event)"
    )
    reasons_df = events_df.select(
        classify_lateness("event", "arrival", timedelta(seconds=1))
    )
    assert [row[0] for row in reasons_df.collect()] == ["undated", "late", None, None]


def test_rate_source_emits_each_tick_once_in_timestamp_order(spark, data_dir):
    ticks = sorted(
        records(rate_source(spark, data_dir)), key=lambda tick: tick["tick_value"]
    )
    assert [tick["tick_value"] for tick in ticks] == list(
        range(len(read_table_records(data_dir, "rate_ticks")))
    )
    timestamps = [tick["tick_ts"] for tick in ticks]
    assert timestamps == sorted(timestamps)
