"""Jobs that derive a new index or an export from an existing index."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.documents import to_json_document
from docferry.functions.json_values import as_string
from docferry.jobs.workspace import RECORD_FIELDS, open_store, output_folder, read_table
from docferry.operators.dumps import DOCUMENT, filter_by_index_pattern, read_fields
from docferry.operators.export import EXPORT_MONTH, export_by_month
from docferry.operators.extract import extract
from docferry.operators.fill import held_out_accuracy, predict_labels
from docferry.operators.load import load
from docferry.operators.restore import KEY_COLUMNS, restore_by_schema
from docferry.operators.retention import mark_expired
from docferry.operators.stage import logger
from docferry.plans.runner import reindex
from docferry.session import materialize, observe_metrics, create_report_df
from docferry.sources.files import FileStore, decoded_document_index_name

RETENTION_DATE = datetime(2025, 7, 1, tzinfo=UTC)

# Derive the month from epoch days so it is independent of the session time zone.
MONTHLY_SUMMARY = """
    SELECT tenant_id,
           date_format(date_from_unix_date(floor(unix_seconds(timestamp_datum) / 86400)), 'yyyy-MM')
               AS doc_month,
           count(*) AS n_docs,
           count(DISTINCT doc_id) AS n_ids,
           count_if(boolean_datum) AS n_true,
           sum(integer_datum) AS integer_sum,
           max(decimal_datum) AS decimal_max,
           max(timestamp_datum) AS last_ts
    FROM documents
    GROUP BY tenant_id, doc_month
"""


def reindex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the index, aggregate it by tenant and month in SQL, and load the result into a new index.

    The stages form a single Spark plan, so no intermediate results are materialized and unused columns
    are pruned.
    """
    store = open_store(spark, data_dir)
    reindex(store, "index_rows", MONTHLY_SUMMARY, "monthly-summary")
    return store.read("monthly-summary")


def retention_reindex(
    spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_DATE
) -> DataFrame:
    """Reindex with each tenant's retention period applied, and count retained and expired documents.

    Documents without a timestamp, a known tenant or a retention period are retained.
    """
    store = open_store(spark, data_dir)
    documents_df = mark_expired(
        extract(store, "index_rows", "docs").rows,
        extract(store, "tenants", "tenants").rows,
        key="tenant_id",
        days="retention_days",
        timestamp="timestamp_datum",
        as_of=as_of,
    )
    is_expired = F.col("is_expired")
    load(store, documents_df.filter(~is_expired).drop("is_expired"), "retained")
    retained_df = store.read("retained").select(
        "tenant_id", "timestamp_datum", F.lit(False).alias("is_expired")
    )
    expired_df = documents_df.filter(is_expired).select("tenant_id", "is_expired")
    return (
        retained_df.unionByName(expired_df, allowMissingColumns=True)
        .groupBy("tenant_id")
        .agg(
            F.count_if(~is_expired).alias("n_kept"),
            F.count_if(is_expired).alias("n_expired"),
            F.min("timestamp_datum").alias("oldest_kept_ts"),
        )
    )


def index_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index losslessly, partitioned by month, and read the export back.

    Unlike a load, an export does no type conversion, so timestamps keep their type and microsecond precision.
    """
    store = open_store(spark, data_dir)
    documents_df = extract(store, "index_rows", "docs").rows
    exported_df = export_by_month(documents_df, store, "export", "timestamp_datum")
    return exported_df.select(*RECORD_FIELDS, EXPORT_MONTH)


def dump_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each index in the raw dump as a separate typed index with an inferred schema.

    JSON objects and arrays become structs and arrays. Indexes that share a schema are loaded and read
    together. Because schemas differ between groups, each document's typed ``fields`` are returned as JSON.
    """
    store = FileStore(spark, output_folder(spark))
    restored_dfs = [
        create_report_df(
            spark,
            [],
            "index_name string, document_id string, doc_version bigint, fields string",
        )
    ]
    for index_group in restore_by_schema(
        store, read_table(spark, data_dir, "index_docs")
    ):
        documents_df = store.read(",".join(index_group))
        fields_json = to_json_document(documents_df.drop(*KEY_COLUMNS).columns)
        restored_dfs.append(
            documents_df.select(
                decoded_document_index_name(), *KEY_COLUMNS, fields_json
            )
        )
    return reduce(DataFrame.union, restored_dfs)


def category_fill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its title and load the result as a new index.

    Existing categories are preserved. Accuracy on the holdout set is logged.
    """
    store = open_store(spark, data_dir)
    dump_df = filter_by_index_pattern(
        extract(store, "index_docs", "dump").rows, "catalog-*"
    )
    products_df = read_fields(
        dump_df,
        {name: as_string(F.col(DOCUMENT)[name]) for name in ("title", "category")},
    )
    predictions_df = predict_labels(
        materialize(products_df), "document_id", "title", "category"
    )
    observed_df, observation = observe_metrics(
        predictions_df, accuracy=held_out_accuracy("category")
    )
    load(store, observed_df, "catalog-filled")
    logger.info(
        "held-out accuracy of the predicted categories: %s", observation.get["accuracy"]
    )
    return store.read("catalog-filled").drop("title")
