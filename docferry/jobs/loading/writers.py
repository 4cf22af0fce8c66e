"""Jobs covering write partitioning, writer options and load metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.schemas import select_text_fields
from docferry.jobs.workspace import open_store, register_view
from docferry.operators.distribute import (
    summarize_key_distribution,
    count_rows_per_partition,
)
from docferry.operators.extract import extract
from docferry.operators.load import load
from docferry.session import create_report_df
from docferry.sources.files import document_write_task_id
from docferry.sources.store import SaveMode


def write_repartition_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed in eight partitions and count the documents written by each.

    A cluster supports a limited number of concurrent writers. In the result, a slice is the output of
    one write task; empty partitions are reported with a count of 0.
    """
    store = open_store(spark, data_dir)
    result = load(
        store,
        register_view(store.read("doc_changes"), "changes"),
        "changes",
        num_partitions=8,
    )
    counts_df = count_rows_per_partition(
        store.read("changes"), document_write_task_id(), result.report["numPartitions"]
    )
    return counts_df.toDF("slice_no", "n_docs", "total_docs")


def write_repartition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load breeds partitioned by height and report the key distribution in the output files.

    Key values are not normalized, so ``'020'``, ``'20'``, ``''`` and null remain four distinct keys.
    """
    store = open_store(spark, data_dir)
    keys = ["height_low_inches"]
    load(
        store,
        register_view(store.read("breeds"), "sheets"),
        "sheets",
        partition_by=keys,
    )
    distribution_df = summarize_key_distribution(
        store.read("sheets"), document_write_task_id(), keys
    )
    return distribution_df.drop("partition_no").toDF(*keys, "n_docs", "n_slices")


def write_repartition_n_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load changes in six partitions keyed by tenant and operation, and report each key's partition.

    Rows with the same key always go to the same writer, which prevents races between their changes.
    """
    store = open_store(spark, data_dir)
    keys = ["tenant_id", "op_type"]
    changes_view = register_view(store.read("doc_changes"), "changes")
    load(store, changes_view, "changes", num_partitions=6, partition_by=keys)
    distribution_df = summarize_key_distribution(
        store.read("changes"), document_write_task_id(), keys
    )
    return distribution_df.toDF(*keys, "n_docs", "n_slices", "slice_no")


def write_split_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load changes partitioned by tenant, splitting hot keys across writers to reduce skew.

    ``n_slices`` is the number of writers that stored a tenant's changes.
    """
    store = open_store(spark, data_dir)
    keys = ["tenant_id"]
    changes_view = register_view(store.read("doc_changes"), "changes")
    load(store, changes_view, "changes", partition_by=keys, split_hot_keys=True)
    distribution_df = summarize_key_distribution(
        store.read("changes"), document_write_task_id(), keys
    )
    return distribution_df.drop("partition_no").toDF(*keys, "n_docs", "n_slices")


def option_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gzipped JSON and read it back as strings, using pass-through writer and reader options."""
    store = open_store(spark, data_dir, "json")
    fields = ["doc_id", "boolean_datum", "long_datum", "string_datum"]
    staged_view = register_view(store.read("source_rows").select(fields), "staged")
    load(store, staged_view, "records", params={"compression": "gzip"})
    documents_df = extract(
        store, "records", "docs", params={"primitivesAsString": "true"}
    ).rows
    # The reader infers the codec from the file extension, so a readable .gz file must be gzip.
    is_compressed = all(path.endswith(".gz") for path in documents_df.inputFiles())
    return select_text_fields(documents_df, fields).withColumn(
        "compressed", F.lit(is_compressed)
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads and return their metrics. Record counts are per load, not cumulative."""
    store = open_store(spark, data_dir)
    records_view, breeds_view = (
        register_view(store.read(name), name) for name in ("source_rows", "breeds")
    )
    partition_options = {
        "num_partitions": 2,
        "partition_by": ["breed", "height_low_inches"],
    }
    reports = [
        load(store, records_view, "records", num_partitions=4).report,
        load(
            store, breeds_view, "sheets", save_mode=SaveMode.APPEND, **partition_options
        ).report,
        load(
            store, breeds_view, "sheets", save_mode=SaveMode.APPEND, **partition_options
        ).report,
    ]
    return create_report_df(
        spark,
        [
            {
                "load_no": load_no,
                "view_name": report["inputView"],
                "index_name": report["output"],
                "save_mode": report["saveMode"],
                "output_mode": report["outputMode"],
                "partition_by": ",".join(report["partitionBy"]),
                "num_partitions": report["numPartitions"],
                "dropped": ",".join(report["drop"].get("Unsupported", [])),
                "records": report["records"],
            }
            for load_no, report in enumerate(reports, start=1)
        ],
        "load_no int, view_name string, index_name string, save_mode string, output_mode string,"
        " partition_by string, num_partitions int, dropped string, records bigint",
    )
