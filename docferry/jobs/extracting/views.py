"""Jobs that extract an index into a lazy or cached temp view, under a new or existing name."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.temporal import timestamp_literal
from docferry.jobs.workspace import capture_stage_error, open_store
from docferry.operators.extract import extract, publish
from docferry.operators.load import load
from docferry.operators.nesting import flatten
from docferry.operators.reconcile import require_equal
from docferry.session import create_report_df


def index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an index unchanged, one row per document, without shuffling or caching.

    Duplicates and documents without an id are kept, and timestamps retain microsecond precision.
    """
    return extract(open_store(spark, data_dir), "index_rows", "docs").rows


def view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename and reorder the fields of an extracted index in SQL, including nested fields."""
    extract(open_store(spark, data_dir), "nested_docs", "threads")
    return spark.sql(
        "SELECT _id AS document_id, origin._index AS origin_index, parent_id, node_id FROM threads"
    )


def filtered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the flagged documents from March 2025, with predicate pushdown and column pruning."""
    extract(open_store(spark, data_dir), "index_rows", "docs")
    start, end = (
        timestamp_literal(datetime(2025, month, 1, tzinfo=UTC)) for month in (3, 4)
    )
    timestamp_col = F.col("timestamp_datum")
    return (
        spark.table("docs")
        .filter(
            F.col("boolean_datum") & (timestamp_col >= start) & (timestamp_col < end)
        )
        .select("doc_id", "tenant_id", "string_datum", "timestamp_datum")
    )


def nested_array_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested visits array into the ``visits`` view, one row per visit."""
    threads_df = extract(open_store(spark, data_dir), "nested_docs", "threads").rows
    with_origin_df = threads_df.withColumn("origin_index", F.col("origin._index"))
    flattened_df = flatten(
        with_origin_df, "visits", "visit_no", keep=["node_id", "origin_index"]
    )
    columns = [
        "node_id",
        "visit_no",
        "origin_index",
        "visit_ts",
        "channel",
        "dwell_seconds",
    ]
    publish(flattened_df.select(columns), "visits")
    return spark.table("visits")


def index_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an index into a cached view, query it in SQL and verify that it matches the source.

    The index is written directly through the store, so a load bug cannot mask an extract bug.
    """
    store = open_store(spark, data_dir)
    source_df = store.read("breeds")
    store.write(source_df, "sheets")
    result = extract(store, "sheets", "sheets", persist=True)
    try:
        extracted_df = spark.sql(
            "SELECT breed, height_high_inches, height_low_inches, weight_high_lbs, weight_low_lbs"
            " FROM sheets"
        )
        require_equal(source_df, extracted_df)
    finally:
        result.rows.unpersist()
    return extracted_df.withColumn(
        "records", F.lit(result.report["records"]).cast("bigint")
    )


def persist_count(
    spark: SparkSession,
    data_dir: str,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Cache the change feed and split it into three indexes by operation type.

    Reading the source only once reduces load on a live cluster and gives all three loads the same
    snapshot.
    """
    store = open_store(spark, data_dir)
    op_type = F.col("op_type")
    target_index = F.when(op_type.isin("index", "update"), "written").when(
        op_type == "delete", "deleted"
    )
    indexes = ("written", "deleted", "other")
    result = extract(
        store, "doc_changes", "changes", persist=True, storage_level=storage_level
    )
    try:
        was_cached = spark.catalog.isCached("changes")
        for index in indexes:
            load(
                store,
                spark.table("changes").filter(target_index.otherwise("other") == index),
                index,
            )
    finally:
        result.rows.unpersist()
    written_count_df, deleted_count_df, other_count_df = (
        store.read(index).select(
            F.lit(index).alias("index_name"), F.count("*").alias("n_docs")
        )
        for index in indexes
    )
    return (
        written_count_df.union(deleted_count_df)
        .union(other_count_df)
        .withColumns(
            {
                "records": F.lit(result.report["records"]).cast("bigint"),
                "was_cached": F.lit(was_cached),
            }
        )
    )


def view_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a cached view by extracting a second index under the same name.

    Returns the view's document count per tenant and its column count, which reflect only the new index.
    """
    store = open_store(spark, data_dir)
    first_result = extract(store, "source_rows", "docs", persist=True)
    error = capture_stage_error(lambda: extract(store, "index_rows", "docs"))
    first_result.rows.unpersist()
    return _count_docs_per_tenant(
        spark, "count(DISTINCT doc_id) AS n_ids", error is not None
    )


def view_immutable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract twice into an immutable view; the second extract fails and leaves the view unchanged.

    This protects a long job from view name collisions between stages. Returns the view's document count
    per tenant.
    """
    store = open_store(spark, data_dir)
    spark.catalog.dropTempView("docs")
    extract(store, "source_rows", "docs", immutable_views=True)
    error = capture_stage_error(
        lambda: extract(store, "index_rows", "docs", immutable_views=True)
    )
    return _count_docs_per_tenant(
        spark, "count(DISTINCT _index) AS n_origins", error is not None
    )


def _count_docs_per_tenant(
    spark: SparkSession, agg_expr: str, second_extract_failed: bool
) -> DataFrame:
    summary_df = spark.sql(
        f"SELECT tenant_id, count(*) AS n_docs, {agg_expr} FROM docs GROUP BY tenant_id"
    )
    return summary_df.select(
        "*",
        F.lit(len(spark.table("docs").columns)).alias("view_columns"),
        F.lit(second_extract_failed).alias("second_extract_failed"),
    )


def extract_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of a cached and a lazy extract. Only the cached extract computes a row count."""
    store = open_store(spark, data_dir)
    cached_result = extract(store, "index_rows", "docs", num_partitions=3, persist=True)
    cached_result.rows.unpersist()
    lazy_result = extract(store, "breeds", "sheets", num_partitions=2)
    return create_report_df(
        spark,
        [cached_result.report, lazy_result.report],
        "input string, outputView string, inputFiles int, outputColumns int, numPartitions int,"
        " records bigint",
    ).toDF(
        "index_name",
        "view_name",
        "input_files",
        "output_columns",
        "num_partitions",
        "records",
    )


def stream_extract_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same extract in batch mode and in streaming mode, where it yields an empty batch view.

    An index cannot be used as a streaming source, so a streaming job never opens it.
    """
    store = open_store(spark, data_dir)
    metrics = []
    for job_mode in ("batch", "streaming"):
        view_name = f"docs_in_{job_mode}"
        result = extract(
            store,
            "index_rows",
            view_name,
            persist=True,
            streaming=job_mode == "streaming",
        )
        view_df = spark.table(view_name)
        metrics.append(
            {
                "job_mode": job_mode,
                "n_columns": len(view_df.columns),
                "n_rows": view_df.count(),
                "records": result.report["records"],
                "is_stream": view_df.isStreaming,
            }
        )
        result.rows.unpersist()
    schema = "job_mode string, n_columns int, n_rows bigint, records bigint, is_stream boolean"
    return create_report_df(spark, metrics, schema)
