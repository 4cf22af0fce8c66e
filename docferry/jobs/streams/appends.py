"""Streaming jobs that append rows to an index."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.errors import VerificationError
from docferry.functions.temporal import timestamp_literal
from docferry.jobs.workspace import (
    available_now_options,
    open_store,
    table_path,
    register_view,
)
from docferry.operators.distribute import get_partition_count
from docferry.operators.extract import extract
from docferry.operators.gaps import find_counter_gaps
from docferry.operators.load import load
from docferry.operators.lookup import enrich
from docferry.operators.repair import compact_index
from docferry.streaming.change_log import start_deduplicated_load
from docferry.streaming.sinks import choose_state_partition_count
from docferry.streaming.sources import create_counter_stream, replay_table

BACKFILL_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)
MAX_TICKS_PER_BATCH = 1_000_000_000


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream nested documents into an index, storing them exactly as a batch load would."""
    store = open_store(spark, data_dir)
    view = register_view(
        replay_table(spark, table_path(data_dir, "nested_docs")), "thread_stream"
    )
    load(store, view, "threads", **available_now_options(store, "threads")).wait()
    return store.read("threads")


def stream_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream recorded ticks into a new index, then verify that it is non-empty if the stream had input."""
    store = open_store(spark, data_dir)
    view = register_view(
        replay_table(spark, table_path(data_dir, "rate_ticks")), "tick_stream"
    )
    query = (
        load(store, view, "ticks", **available_now_options(store, "ticks")).wait().query
    )
    loaded_ticks = store.read("ticks")
    if (
        any(progress["numInputRows"] for progress in query.recentProgress)
        and loaded_ticks.isEmpty()
    ):
        raise VerificationError("the stream had input, but its index is empty")
    return loaded_ticks


def rate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test a streaming load with synthetic ticks, matching the row count of the recorded streams.

    The source is unbounded, so the load runs one micro-batch at a time, resuming from the checkpoint.
    """
    store = open_store(spark, data_dir)
    n_ticks = store.read("rate_ticks").count()
    n_batches = max(2, math.ceil(n_ticks / MAX_TICKS_PER_BATCH))
    counter_stream = create_counter_stream(
        spark, rows_per_batch=max(1, math.ceil(n_ticks / n_batches))
    )
    ticks = counter_stream.selectExpr("value AS tick_value", "timestamp AS tick_ts")
    view = register_view(ticks.filter(F.col("tick_value") < n_ticks), "generated_ticks")
    for _ in range(n_batches):
        load(store, view, "ticks", **available_now_options(store, "ticks")).wait()
    return store.read("ticks")


def stream_dedup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once change stream so the index stores each change exactly once.

    Duplicates are detected across any number of micro-batches, and late changes are never dropped.
    """
    store = open_store(spark, data_dir)
    view = register_view(
        replay_table(spark, table_path(data_dir, "doc_changes")), "change_stream"
    )
    n_state_partitions = choose_state_partition_count(
        spark, get_partition_count(store.read("doc_changes"))
    )
    options = {
        "state_partitions": n_state_partitions,
        **available_now_options(store, "changes"),
    }
    start_deduplicated_load(store, view, "changes", "change_id", **options).wait()
    return store.read("changes")


def stream_enrich_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes into an index, enriched with the tenant name and plan where the tenant is known.

    The tenant lookup table is extracted in batch mode before the stream starts.
    """
    store = open_store(spark, data_dir)
    tenants = extract(store, "tenants", "tenants").rows.select(
        "tenant_id", "tenant_name", "plan_name"
    )
    columns = ["change_id", "doc_id", "tenant_id", "arrived_ts"]
    changes = replay_table(spark, table_path(data_dir, "doc_changes"), columns)
    enriched = enrich(changes, tenants, "tenant_id", found_as="tenant_known")
    load(
        store,
        register_view(enriched, "enriched_stream"),
        "changes",
        **available_now_options(store, "changes"),
    ).wait()
    return store.read("changes")


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ticks before ``BACKFILL_CUTOFF`` in batch mode, then stream the rest into the same index."""
    store = open_store(spark, data_dir)
    is_history = F.col("tick_ts") < timestamp_literal(BACKFILL_CUTOFF)
    history = store.read("rate_ticks").filter(is_history)
    load(store, history.withColumn("loaded_by", F.lit("batch")), "ticks")
    recent_ticks = replay_table(spark, table_path(data_dir, "rate_ticks")).filter(
        ~is_history
    )
    view = register_view(
        recent_ticks.withColumn("loaded_by", F.lit("stream")), "tick_stream"
    )
    load(store, view, "ticks", **available_now_options(store, "ticks")).wait()
    ticks = extract(store, "ticks", "ticks").rows
    return ticks.groupBy("run_id", "loaded_by").agg(
        F.count("*").alias("n_docs"),
        F.min("tick_value").alias("first_value"),
        F.max("tick_value").alias("last_value"),
    )


def stream_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stream's many small loads into one, and return the document count per run.

    Every trigger adds small files, which slow down reads. ``n_loads`` is 1 after compaction.
    """
    store = open_store(spark, data_dir)
    view = register_view(
        replay_table(spark, table_path(data_dir, "rate_ticks")), "tick_stream"
    )
    load(store, view, "ticks", **available_now_options(store, "ticks")).wait()
    compact_index(store, "ticks")
    run_counts = store.read("ticks").groupBy("run_id").agg(F.count("*").alias("n_docs"))
    return run_counts.withColumn("n_loads", F.lit(len(store.current("ticks"))))


def stream_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of each counter stream that are missing from the index.

    Each run should contain every value from 0 to its maximum. Late and replayed ticks do not count as gaps.
    """
    ticks = open_store(spark, data_dir).read("rate_ticks")
    return find_counter_gaps(ticks, "run_id", "tick_value")
