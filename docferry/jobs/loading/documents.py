"""Jobs that convert typed, nested and relational rows into documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions import documents
from docferry.jobs.workspace import open_store, read_table, register_view
from docferry.operators.load import load
from docferry.operators.nesting import nest_children


def typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed records with default settings and return the contents of the new index.

    ``_index`` is dropped, dates and timestamps become epoch milliseconds, and other columns are unchanged.
    """
    store = open_store(spark, data_dir)
    load(
        store,
        register_view(store.read("source_rows"), "staged"),
        "records",
        name="load records",
    )
    return store.read("records")


def temporal_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nested documents, converting dates and timestamps in structs and arrays to epoch milliseconds."""
    store = open_store(spark, data_dir)
    load(store, register_view(store.read("nested_docs"), "threads"), "threads")
    return store.read("threads").select("node_id", "origin", "review_dates", "visits")


def cast_all_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every column of the typed records to string, for a text-only index or export.

    The cast is lossless: timestamps are formatted in UTC with microseconds, decimals keep full precision,
    and nulls are preserved.
    """
    return documents.cast_all_to_string(read_table(spark, data_dir, "source_rows"))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each nested row to the compact JSON document that would be sent to an index."""
    df = read_table(spark, data_dir, "nested_docs")
    return df.select("node_id", documents.to_json_document(df.columns).alias("doc"))


def nested_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one document per order, with the customer name and sorted line items.

    Indexes do not support joins, so all searchable data is denormalized into the document. An order
    without line items gets an empty array.
    """
    store = open_store(spark, data_dir)
    orders_df = (
        store.read("orders")
        .join(store.read("customer"), F.col("o_custkey") == F.col("c_custkey"), "left")
        .selectExpr(
            "o_orderkey AS order_id",
            "o_orderdate AS order_ts",
            "c_name AS customer_name",
        )
    )
    line_items_df = store.read("lineitem").selectExpr(
        "l_orderkey AS order_id",
        "l_linenumber AS line_no",
        "l_partkey AS part_id",
        "l_shipdate AS ship_ts",
    )
    # Convert line items before nesting so they are sorted by their stored values.
    nested_df = nest_children(
        orders_df, store.as_stored(line_items_df), "order_id", "order_lines"
    )
    documents_df = nested_df.select(
        *orders_df.columns, F.size("order_lines").alias("n_lines"), "order_lines"
    )
    load(store, documents_df, "order-documents")
    return store.read("order-documents")
