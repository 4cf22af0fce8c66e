"""Streaming aggregations that maintain a summary index."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.jobs.workspace import (
    available_now_options,
    open_store,
    table_path,
    register_view,
)
from docferry.operators.distribute import get_partition_count
from docferry.operators.load import load, load_each_batch
from docferry.operators.stage import StageResult
from docferry.sources.store import OutputMode, SaveMode
from docferry.streaming.change_log import BucketedIndex, SummedIndex
from docferry.streaming.rollups import hourly_totals, classify_lateness
from docferry.streaming.sinks import choose_state_partition_count
from docferry.streaming.sources import replay_table

WATERMARK_DELAY = timedelta(hours=1)


def stream_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per tenant in complete mode. There are few tenants, so each trigger rewrites all rows."""
    store = open_store(spark, data_dir)
    columns = ["tenant_id", "op_type", "event_ts"]
    changes = replay_table(spark, table_path(data_dir, "doc_changes"), columns)
    totals = changes.groupBy("tenant_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("op_type") == "delete").alias("n_deletes"),
        F.max("event_ts").alias("last_event_ts"),
    )
    load(
        store,
        register_view(totals, "tenant_totals"),
        "tenant-totals",
        output_mode=OutputMode.COMPLETE,
        state_partitions=choose_state_partition_count(spark),
        **available_now_options(store, "tenant-totals"),
    ).wait()
    return store.read("tenant-totals")


def stream_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per document in update mode. Cardinality is high, so only updated rows are written.

    The index's buckets match the state partitioning, so neither writing a batch nor reading the index needs a shuffle.
    """
    store = open_store(spark, data_dir)
    columns = ["doc_id", "doc_version", "integer_datum", "arrived_ts"]
    changes = replay_table(spark, table_path(data_dir, "doc_changes"), columns)
    totals = changes.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"),
        F.max("doc_version").alias("max_version"),
        F.sum("integer_datum").alias("integer_sum"),
        F.max("arrived_ts").alias("last_arrived_ts"),
    )
    n_buckets = choose_state_partition_count(
        spark, get_partition_count(store.read("doc_changes"))
    )
    index = BucketedIndex(store, "document-totals", ["doc_id"], n_buckets=n_buckets)
    index.follow(
        register_view(totals, "document_totals"),
        OutputMode.UPDATE,
        **available_now_options(store, index.name),
    ).wait()
    return index.documents()


def stream_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals per operation, routing changes that are late or lack an event time to a quarantine index.

    Each micro-batch is read once and split, so every row goes to exactly one of the two outputs. A batch
    updates only the hourly windows that it has rows for.
    """
    store = open_store(spark, data_dir)
    totals = SummedIndex(store, "hourly-totals", ["window_start", "op_type"])
    agg_exprs = F.count("*").alias("n_rows"), F.sum("integer_datum").alias(
        "integer_sum"
    )

    def aggregate_or_quarantine(batch: DataFrame, label: str) -> StageResult:
        classified = batch.withColumn(
            "reason", classify_lateness("event_ts", "arrived_ts", WATERMARK_DELAY)
        ).persist()
        try:
            load(
                store,
                classified.filter("reason IS NOT NULL"),
                "set-aside",
                save_mode=SaveMode.APPEND,
                label=label,
            )
            batch_totals = hourly_totals(
                classified.filter("reason IS NULL"), "event_ts", ["op_type"], *agg_exprs
            )
            return load(
                store,
                totals.compact_if_due(batch_totals),
                totals.name,
                save_mode=SaveMode.APPEND,
                label=label,
            )
        finally:
            classified.unpersist()

    changes = replay_table(spark, table_path(data_dir, "doc_changes"))
    load_each_batch(
        changes, aggregate_or_quarantine, **available_now_options(store, totals.name)
    ).wait()
    totals.compact()
    return store.read(totals.name)
