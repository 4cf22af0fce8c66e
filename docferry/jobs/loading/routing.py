"""Jobs that route each document to an index or writer based on its content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.temporal import utc_month
from docferry.jobs.workspace import (
    available_now_options,
    open_store,
    table_path,
    register_view,
)
from docferry.operators.graphs import resolve_roots
from docferry.operators.load import load_each_batch, load_routed
from docferry.operators.quarantine import REASON, load_or_quarantine
from docferry.session import create_report_df
from docferry.sources.files import FileStore, document_index_name
from docferry.streaming.sources import replay_table


def monthly_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route changes to monthly indexes by event time and summarise each index.

    This allows old months to be dropped or moved as a unit. Changes without an event time go to
    ``changes-undated``.
    """
    store = open_store(spark, data_dir)
    load_routed(
        store, register_view(store.read("doc_changes"), "changes"), _monthly_index()
    )
    stored_df = _read_monthly_changes(store)
    return stored_df.groupBy("index_name").agg(
        F.count("*").alias("n_docs"),
        F.count_distinct("change_id").alias("n_changes"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def stream_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes, including late arrivals, into indexes by event month and return each change's index."""
    store = open_store(spark, data_dir)
    target_index = _monthly_index()
    load_each_batch(
        replay_table(spark, table_path(data_dir, "doc_changes")),
        lambda batch_df, label: load_routed(store, batch_df, target_index, label=label),
        **available_now_options(store, "changes"),
    ).wait()
    return _read_monthly_changes(store)


def _monthly_index() -> Column:
    month = utc_month(F.timestamp_millis("event_ts"), "yyyy.MM")
    return F.concat(F.lit("changes-"), F.coalesce(month, F.lit("undated")))


def _read_monthly_changes(store: FileStore) -> DataFrame:
    """Read ``index_name, change_id, event_ts`` from all monthly indexes; none exist if the feed was empty."""
    if not store.matching("changes-*"):
        return create_report_df(
            store.spark, [], "index_name string, change_id bigint, event_ts bigint"
        )
    return store.read("changes-*").select(
        document_index_name().alias("index_name"), "change_id", "event_ts"
    )


def root_routing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load threads partitioned by root id, quarantining cyclic threads because they have no root.

    A parent and its descendants must share a shard to be searched together. A thread with a missing
    ancestor is marked ``orphaned`` and keyed by its topmost existing document.
    """
    store = open_store(spark, data_dir)
    nodes_df = store.read("nested_docs")
    with_roots_df = nodes_df.join(
        resolve_roots(nodes_df, "node_id", "parent_id"), "node_id"
    )
    flagged_df = with_roots_df.withColumn(
        REASON, F.when(F.col("status") == "cyclic", "cyclic")
    )
    load_or_quarantine(
        store, flagged_df, "threads", "rejects", partition_by=["root_id"]
    )
    fields = ["node_id", "root_id", "depth", "status"]
    return (
        store.read("threads").select(fields).union(store.read("rejects").select(fields))
    )
