"""Jobs that profile the change feed, the dump and the mirrored records with sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.functions.temporal import temporal_to_millis
from docferry.jobs.workspace import read_table, read_source_and_index
from docferry.operators import profile

# Midpoint between a key frequency that must be reported (0.8%) and one that must not be (0.4%).
HOT_KEY_THRESHOLD = 0.006
ROWS_PER_TENANT = 5


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and approximate cardinality of each column in the change feed."""
    return profile.estimate_field_cardinalities(
        read_table(spark, data_dir, "doc_changes")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot tenant and document ids that would cause data skew if used as partition keys."""
    changes_df = read_table(spark, data_dir, "doc_changes")
    return profile.find_hot_keys(changes_df, ["tenant_id", "doc_id"], HOT_KEY_THRESHOLD)


def approx_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the document size distribution of each index, for sizing write batches and partitions."""
    return profile.profile_document_sizes(read_table(spark, data_dir, "index_docs"))


def approx_diff_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rows differ between source and index, to decide whether to repair or reload."""
    return profile.estimate_differences(
        *map(temporal_to_millis, read_source_and_index(spark, data_dir))
    )


def sampled_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five source rows per tenant and count their matches in the index.

    A count of 0 means a missing document and above 1 a duplicate. Stratifying also covers small
    tenants.
    """
    source_df, index_df = read_source_and_index(spark, data_dir)
    sample_df = profile.spot_check(
        source_df, index_df, "doc_id", "tenant_id", ROWS_PER_TENANT
    )
    return sample_df.withColumnRenamed("group_rows", "tenant_rows")
