"""Bringing new or changed documents into an index that already exists."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.temporal import timestamp_literal
from docferry.jobs.workspace import BREED_FIELDS, CHANGED_FIELDS, open_store, read_table
from docferry.operators.dumps import filter_by_index_pattern, get_latest_documents
from docferry.operators.incremental import load_increment
from docferry.operators.load import load
from docferry.operators.merge import (
    ChangeFeed,
    Merge,
    apply_changes,
    load_by_content_hash,
    merge_into,
    find_order_conflicts,
    upsert,
)
from docferry.session import create_report_df

# Arrival-time cutoff for each scheduled run; None means all records have arrived.
SCHEDULE = (
    datetime(2025, 3, 1, tzinfo=UTC),
    datetime(2025, 5, 1, tzinfo=UTC),
    None,
    None,
)


def upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's full-document upserts and deletes into the index, keeping the highest version.

    The merge is idempotent and independent of delivery order, so a feed can be replayed after a
    failure.
    """
    return _merge_feed(spark, data_dir, upsert)


def partial_update_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all changes to the index in version order, including partial updates.

    An update sets only its non-null fields, and inserts the document if it does not exist.
    """
    return _merge_feed(spark, data_dir, apply_changes)


def _merge_feed(spark: SparkSession, data_dir: str, merge_fn: Merge) -> DataFrame:
    store = open_store(spark, data_dir)
    feed = ChangeFeed(CHANGED_FIELDS)
    load(store, store.read("source_rows").select(feed.key, *feed.fields), "records")
    merge_into(store, "records", store.read("doc_changes"), feed, merge_fn)
    return store.read("records")


def out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that would be incorrect if changes were applied in feed order instead of by version."""
    return find_order_conflicts(
        read_table(spark, data_dir, "doc_changes"), ChangeFeed(CHANGED_FIELDS)
    )


def content_id_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load keyless rows twice, deduplicating them with a content hash as the id.

    Without an id, a retried load would duplicate every document.
    """
    store = open_store(spark, data_dir)
    breeds_df = store.read("breeds")
    for _ in range(2):
        load_by_content_hash(store, breeds_df, "sheets")
    return (
        store.read("sheets")
        .groupBy(*BREED_FIELDS, "content_id")
        .agg(F.count("*").alias("n_docs"))
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four scheduled incremental loads of the change feed and report what each run added.

    Each run appends the records that arrived after the saved high-water mark, regardless of event time.
    The fourth run finds no new records.
    """
    store = open_store(spark, data_dir)
    changes_df, runs = store.read("doc_changes"), []
    for run_no, cutoff in enumerate(SCHEDULE, start=1):
        arrived_df = (
            changes_df
            if cutoff is None
            else changes_df.filter(F.col("arrived_ts") < timestamp_literal(cutoff))
        )
        result = load_increment(store, arrived_df, "changes", "arrived_ts")
        index_count = store.read("changes").count() if store.exists("changes") else 0
        runs.append(
            {
                "run_no": run_no,
                "records": result.records,
                "index_count": index_count,
                "mark_ts": result.mark,
            }
        )
    report_df = create_report_df(
        spark, runs, "run_no int, records bigint, index_count bigint, mark_ts bigint"
    )
    return report_df.withColumn("mark_ts", F.timestamp_micros("mark_ts"))


def index_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all catalog indexes into one, keeping the latest version of each product.

    Version ties go to the index name that sorts last. ``n_origins`` counts the source indexes that
    contained the product.
    """
    store = open_store(spark, data_dir)
    load(
        store,
        get_latest_documents(
            filter_by_index_pattern(store.read("index_docs"), "catalog-*")
        ),
        "catalog",
    )
    return store.read("catalog")
