"""Jobs for event-time version history and point-in-time lookups on the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.jobs.workspace import CHANGED_FIELDS, open_store, read_table
from docferry.operators.as_of import as_of_join, build_version_history
from docferry.operators.load import load
from docferry.operators.merge import DELETE, UPDATE, WRITE, ChangeFeed


def version_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a history index with every document version and its validity interval (SCD Type 2).

    Changes without an event time are excluded and written to the ``undated`` index.
    """
    store = open_store(spark, data_dir)
    changes_df = store.read("doc_changes")
    load(
        store,
        build_version_history(changes_df, ChangeFeed(CHANGED_FIELDS), "event_ts"),
        "history",
    )
    load(store, changes_df.filter("event_ts IS NULL"), "undated")
    return store.read("history")


def as_of_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each partial update to the latest write or delete as of its event time.

    The status is ``live`` if the document existed at that time, ``deleted`` or ``unwritten`` if it did
    not, and ``undated`` if the update has no event time.
    """
    changes_df = read_table(spark, data_dir, "doc_changes")
    op_type = F.col("op_type")
    columns = ["change_id", "doc_id", "event_ts"]
    updates_df = changes_df.filter(op_type == UPDATE).select(columns).distinct()
    base_df = changes_df.filter(op_type.isin(WRITE, DELETE)).select(
        *columns, "doc_version", op_type, "string_datum"
    )
    joined_df = as_of_join(
        updates_df,
        base_df.distinct(),
        ["doc_id"],
        "event_ts",
        ["doc_version", "change_id"],
        "base",
    )
    status = (
        F.when(F.col("event_ts").isNull(), "undated")
        .when(F.col("base").isNull(), "unwritten")
        .when(F.col("base.op_type") == DELETE, "deleted")
        .otherwise("live")
    )
    return joined_df.select(
        "change_id",
        "doc_id",
        F.unix_millis("event_ts").alias("event_ts"),
        status.alias("status"),
        F.col("base.change_id").alias("base_change_id"),
        F.col("base.doc_version").alias("base_version"),
        F.unix_millis("base.event_ts").alias("base_ts"),
        F.col("base.string_datum").alias("base_string"),
    )
