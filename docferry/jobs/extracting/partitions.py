"""Extract jobs that repartition their rows and report the partition distribution of the resulting view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.jobs.workspace import open_store
from docferry.operators.distribute import (
    summarize_key_distribution,
    get_partition_count,
    count_rows_per_partition,
)
from docferry.operators.extract import extract


def extract_repartition_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition an index evenly into seven partitions, regardless of storage layout, and count the rows in each.

    Shards and files are often skewed, and the largest would otherwise cause a straggler in every downstream stage.
    """
    extract(open_store(spark, data_dir), "index_rows", "docs", num_partitions=7)
    docs_df = spark.table("docs")
    return count_rows_per_partition(
        docs_df, F.spark_partition_id(), get_partition_count(docs_df)
    )


def extract_repartition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition changes by tenant and report each tenant's partition.

    Downstream per-tenant operations then need no extra shuffle. ``n_partitions`` is measured on the view and
    is always 1, even for a hot tenant.
    """
    partition_keys = ["tenant_id"]
    extract(
        open_store(spark, data_dir),
        "doc_changes",
        "changes",
        partition_by=partition_keys,
    )
    return summarize_key_distribution(
        spark.table("changes"), F.spark_partition_id(), partition_keys
    )


def extract_repartition_n_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-partition by a composite key into exactly five partitions and report each key's partition.

    Null is treated as a regular key value, and ``view_partitions`` includes empty partitions.
    """
    partition_keys = ["tenant_id", "boolean_datum"]
    extract(
        open_store(spark, data_dir),
        "index_rows",
        "docs",
        num_partitions=5,
        partition_by=partition_keys,
    )
    docs_df = spark.table("docs")
    distribution_df = summarize_key_distribution(
        docs_df, F.spark_partition_id(), partition_keys
    )
    return distribution_df.withColumn(
        "view_partitions", F.lit(get_partition_count(docs_df))
    )
