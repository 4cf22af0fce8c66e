"""Streaming jobs that stop and resume from a checkpoint while input keeps arriving."""

from __future__ import annotations

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docferry.functions.temporal import timestamp_literal, utc_date
from docferry.jobs.workspace import (
    CHANGED_FIELDS,
    available_now_options,
    open_store,
    register_view,
)
from docferry.operators.distribute import get_partition_count
from docferry.operators.extract import extract
from docferry.operators.load import load
from docferry.operators.merge import DELETE, UPDATE, WRITE, ChangeFeed
from docferry.session import (
    materialize,
    create_report_df,
    create_scratch_dir,
    session_settings,
)
from docferry.sources.files import FileStore
from docferry.streaming.change_log import BucketedSumIndex, PatchedIndex, UpsertIndex
from docferry.streaming.derived import DerivedTotals
from docferry.streaming.reports import observe_input_rows
from docferry.streaming.sinks import AVAILABLE_NOW_TRIGGER, choose_state_partition_count
from docferry.streaming.sources import LandingFolder, StagedBatches
from docferry.streaming.versions import get_changes_between, get_current_version

FIRST_RUN_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)
LATE_DELIVERY_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)
N_INPUT_BATCHES = 4


def _split_by_arrival(
    df: DataFrame, arrival_col: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> list[DataFrame]:
    """Split ``df`` into rows that arrived before ``cutoff`` and rows that arrived at or after it."""
    is_before_cutoff = F.col(arrival_col) < timestamp_literal(cutoff)
    return [df.filter(is_before_cutoff), df.filter(~is_before_cutoff)]


def _create_upsert_index(
    store: FileStore, feed: DataFrame, index_cls: type[UpsertIndex] = UpsertIndex
) -> UpsertIndex:
    n_buckets = choose_state_partition_count(store.spark, get_partition_count(feed))
    return index_cls(store, "records", ChangeFeed(CHANGED_FIELDS), n_buckets=n_buckets)


def stream_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in three runs that share a checkpoint, tagging each document with its run number.

    The second run processes only rows that arrived after the first, and the third has no new input.
    """
    store = open_store(spark, data_dir)
    feed = store.read("doc_changes")
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"), feed.schema)
    for run_no, batch in enumerate(
        [*_split_by_arrival(feed, "arrived_ts"), None], start=1
    ):
        if batch is not None:
            landing.deliver(batch)
        view = register_view(
            landing.stream().withColumn("load_run", F.lit(run_no)), "change_stream"
        )
        load(store, view, "changes", **available_now_options(store, "changes")).wait()
    return store.read("changes")


def stream_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a stream using only the session's default checkpoint location.

    Return one row per run with the index's document count after that run.
    """
    store = open_store(spark, data_dir)
    ticks, run_stats = store.read("rate_ticks"), []
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"), ticks.schema)
    checkpoint_conf = {
        "spark.sql.streaming.checkpointLocation": create_scratch_dir(spark, "progress")
    }
    with session_settings(spark, checkpoint_conf):
        for run_no, batch in enumerate(_split_by_arrival(ticks, "tick_ts"), start=1):
            landing.deliver(batch)
            load(
                store,
                register_view(landing.stream(), "tick_stream"),
                "ticks",
                trigger=AVAILABLE_NOW_TRIGGER,
            ).wait()
            run_stats.append(
                {"run_no": run_no, "index_count": store.read("ticks").count()}
            )
    return create_report_df(spark, run_stats, "run_no int, index_count bigint")


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's upserts and deletes to an index across two restarts.

    The highest version wins regardless of batch order, and a late write does not undo a delete.
    Batches are bucketed by id, so reading the index needs no shuffle.
    """
    store = open_store(spark, data_dir)
    feed = store.read("doc_changes")
    index = _create_upsert_index(store, feed)
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"), feed.schema)
    before_restart, after_restart = _split_by_arrival(feed, "arrived_ts")
    for batch in (
        before_restart,
        *_split_by_arrival(after_restart, "arrived_ts", LATE_DELIVERY_CUTOFF),
    ):
        landing.deliver(batch)
        index.follow(
            landing.stream(), **available_now_options(store, index.name)
        ).wait()
    return index.documents()


def stream_partial_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed, including partial updates, to an index and backfill it from a snapshot.

    The source snapshot is loaded between the two streaming runs. It fills in only fields that no change
    has set and never restores deleted documents. Reading the index needs no shuffle.
    """
    store = open_store(spark, data_dir)
    feed = store.read("doc_changes")
    index = _create_upsert_index(store, feed, PatchedIndex)
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"), feed.schema)

    def ingest_batch(batch: DataFrame) -> None:
        landing.deliver(batch)
        index.follow(
            landing.stream(), **available_now_options(store, index.name)
        ).wait()

    before_restart, after_restart = _split_by_arrival(feed, "arrived_ts")
    ingest_batch(before_restart)
    index.append(index.feed.snapshot_writes(store.read("source_rows"), feed))
    ingest_batch(after_restart)
    return index.documents()


def stream_bucket_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an upsert index after each of two streaming runs, and count its documents per run and tenant.

    Only modified buckets are rewritten. Tombstones are retained, so a late write in the second run
    cannot restore a document deleted in the first.
    """
    store = open_store(spark, data_dir)
    feed, snapshots = store.read("doc_changes"), []
    index = _create_upsert_index(store, feed)
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"), feed.schema)
    for run_no, batch in enumerate(
        _split_by_arrival(feed, "arrived_ts", LATE_DELIVERY_CUTOFF), start=1
    ):
        landing.deliver(batch)
        index.follow(
            landing.stream(), **available_now_options(store, index.name)
        ).wait()
        index.compact()
        snapshots.append(index.documents().withColumn("run_no", F.lit(run_no)))
    agg_exprs = F.count("*").alias("n_docs"), F.max("change_id").alias("last_change_id")
    return (
        snapshots[0]
        .unionByName(snapshots[1])
        .groupBy("run_no", "tenant_id")
        .agg(*agg_exprs)
    )


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per document and operation type with a stateless stream, across a restart and a compaction.

    Each micro-batch stores only its partial aggregates, bucketed by id, so reading the totals needs no shuffle.
    """
    store = open_store(spark, data_dir)
    feed = store.read("doc_changes").select(
        "doc_id", "op_type", "integer_datum", "arrived_ts"
    )
    totals = BucketedSumIndex(
        store,
        "activity",
        ["doc_id"],
        n_buckets=choose_state_partition_count(spark, get_partition_count(feed)),
    )
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"), feed.schema)
    count_exprs = [
        (F.col("op_type") == op_type).cast("long").alias(f"n_{op_type}")
        for op_type in (WRITE, UPDATE, DELETE)
    ]
    for batch in _split_by_arrival(feed, "arrived_ts", LATE_DELIVERY_CUTOFF):
        if store.exists(totals.name):
            totals.compact()
        landing.deliver(batch)
        increments = landing.stream().select(
            "doc_id", *count_exprs, F.col("integer_datum").alias("integer_sum")
        )
        totals.follow(increments, **available_now_options(store, totals.name)).wait()
    return totals.documents()


def index_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents created, updated or deleted by a stream's second run, for downstream CDC consumers.

    These are net changes: duplicate writes, stale writes and documents created then deleted in the run are omitted.
    """
    store = open_store(spark, data_dir)
    feed, versions = store.read("doc_changes"), []
    index = _create_upsert_index(store, feed)
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"), feed.schema)
    for batch in _split_by_arrival(feed, "arrived_ts", LATE_DELIVERY_CUTOFF):
        landing.deliver(batch)
        index.follow(
            landing.stream(), **available_now_options(store, index.name)
        ).wait()
        versions.append(get_current_version(index))
    old_values = [
        F.col("before")[name].alias(f"old_{name}")
        for name in ("doc_version", "tenant_id")
    ]
    return get_changes_between(index, *versions).select(
        "key.doc_id", "change", *old_values, "after.*"
    )


def stream_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain per-tenant counts and totals of live documents as a stream writes and deletes them.

    After each run, only the changed documents have their old values subtracted and their new values added.
    """
    store = open_store(spark, data_dir)
    feed = store.read("doc_changes")
    index = _create_upsert_index(store, feed)
    measures = {
        "integer_sum": F.col("integer_datum"),
        "text_bytes": F.octet_length("string_datum"),
    }
    totals = DerivedTotals(
        index, "tenant-usage", {"tenant_id": F.col("tenant_id")}, measures, n_buckets=1
    )
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"), feed.schema)
    for batch in _split_by_arrival(feed, "arrived_ts", LATE_DELIVERY_CUTOFF):
        landing.deliver(batch)
        index.follow(
            landing.stream(), **available_now_options(store, index.name)
        ).wait()
        totals.refresh()
    return totals.documents()


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed one month at a time, filtering out no-ops, and return the load's per-batch progress metrics.

    The stream restarts after the first month. Metrics are stored with the checkpoint, so they survive the restart.
    """
    store = open_store(spark, data_dir)
    arrival_date = utc_date(F.col("arrived_ts"))
    monthly_batches = StagedBatches(
        store.read("doc_changes"), 12 * F.year(arrival_date) + F.month(arrival_date)
    )
    view = register_view(
        observe_input_rows(monthly_batches.stream()).filter("NOT op_type <=> 'noop'"),
        "change_stream",
    )
    for run in (monthly_batches.numbers[:1], monthly_batches.numbers[1:]):
        streaming_load = load(
            store, view, "changes", checkpoint=store.progress_folder("changes", view)
        )
        try:
            for month in run:
                monthly_batches.release(month)
                streaming_load.query.processAllAvailable()
        finally:
            streaming_load.stop()
    cumulative_window = Window.orderBy("batchId")
    return (
        streaming_load.batches()
        .filter("inputRows > 0")
        .select(
            F.row_number().over(cumulative_window).alias("batch_no"),
            F.col("inputRows").alias("input_rows"),
            "records",
            F.sum("records").over(cumulative_window).alias("total_records"),
            F.col("durationMs").alias("duration_ms"),
            F.lit(store.read("changes").count()).cast("bigint").alias("index_count"),
        )
    )


def stream_stop_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stop an unbounded stream mid-run, resume it, and count each tick at the stop and at the end.

    The ticks arrive in four batches. The query is stopped as it picks up the second, without waiting for it
    to finish. If given, ``root`` is a new directory that retains the index, checkpoint and input files.
    """
    store = open_store(spark, data_dir, root=root)
    ticks = store.read("rate_ticks")
    batch_no_expr = (
        F.monotonically_increasing_id() + F.spark_partition_id()
    ) % N_INPUT_BATCHES
    batched_ticks = materialize(ticks.withColumn("portion", batch_no_expr))
    batches = [
        batched_ticks.filter(F.col("portion") == batch_no).drop("portion")
        for batch_no in range(N_INPUT_BATCHES)
    ]
    landing = LandingFolder(spark, f"{store.root}/_arrivals", ticks.schema)
    landing.deliver(ticks.limit(0))

    def run_until_stopped(
        batches_to_process: list[DataFrame], in_flight_batch: DataFrame | None
    ) -> tuple[DataFrame, bool]:
        query = load(
            store, register_view(landing.stream(), "tick_stream"), "ticks"
        ).query
        try:
            for batch in batches_to_process:
                landing.deliver(batch)
            query.processAllAvailable()
            if in_flight_batch is not None:
                landing.deliver(in_flight_batch)
                _await_next_batch(query)
            was_running = query.isActive
        finally:
            query.stop()
        return extract(store, "ticks", "ticks").rows, was_running

    ticks_at_stop, was_running_at_stop = run_until_stopped(
        batches[:1], in_flight_batch=batches[1]
    )
    ticks_at_end, was_running_at_end = run_until_stopped(
        batches[2:], in_flight_batch=None
    )
    is_final = F.col("is_final")
    return (
        ticks_at_end.withColumn("is_final", F.lit(True))
        .union(ticks_at_stop.withColumn("is_final", F.lit(False)))
        .groupBy("run_id", "tick_value")
        .agg(
            F.max("tick_ts").alias("tick_ts"),
            F.count_if(is_final).alias("n_docs"),
            F.count_if(~is_final).alias("n_at_stop"),
        )
        .withColumn("was_running", F.lit(was_running_at_stop and was_running_at_end))
    )


def _await_next_batch(query: StreamingQuery, timeout_seconds: float = 1.0) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not query.status["isDataAvailable"] and time.monotonic() < deadline:
        time.sleep(0.01)
