"""Jobs that repair index drift. Repairs apply to a working copy; the input index is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.temporal import temporal_to_millis
from docferry.jobs.workspace import RECORD_FIELDS, open_store, read_source_and_index
from docferry.operators.load import load
from docferry.operators.repair import (
    build_correction_feed,
    deduplicate_index,
    repair_index,
)


def index_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index with its source using the fewest changes, and return change counts per document id.

    The repair plan is saved, applied to a working copy and verified, including duplicate counts.
    """
    store = open_store(spark, data_dir)
    load(store, store.read("index_rows"), "records")
    plan = repair_index(store, store.read("source_rows"), "records", "repair-plan")
    return plan.groupBy("doc_id").agg(
        F.sum("n_deleted").alias("n_deleted"), F.sum("n_inserted").alias("n_inserted")
    )


def drift_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writes and deletes, keyed by id, needed to sync a live index with its source.

    Documents without an id cannot be looked up by key, so they are returned in full for deletion by content.
    """
    source, index = map(temporal_to_millis, read_source_and_index(spark, data_dir))
    return build_correction_feed(source, index, "doc_id")


def index_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite an index in place to remove exact duplicates caused by retries.

    Documents that share an id but differ in other fields are all kept. ``n_copies`` is each document's
    count before deduplication.
    """
    store = open_store(spark, data_dir)
    load(store, store.read("index_rows"), "records")
    deduplicate_index(store, "records")
    return store.read("records").select(*RECORD_FIELDS, "n_copies")
