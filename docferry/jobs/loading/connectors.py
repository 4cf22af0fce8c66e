"""Jobs that load and extract through a caller-specified connector."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.jobs.workspace import output_folder, read_table, table_path, register_view
from docferry.operators.load import load
from docferry.operators.transfers import extract_verified
from docferry.sources.connector import ConnectorStore
from docferry.sources.store import Params
from docferry.streaming.sinks import AVAILABLE_NOW_TRIGGER
from docferry.streaming.sources import replay_table

VIEW_PARTITIONS = 7
# With ``partitionBy``, Parquet would create a directory per key value, unlike a search index.
KEYS_PARAMS = {"parquet": "routing"}


def connector_roundtrip_job(
    spark: SparkSession,
    data_dir: str,
    connector: str = "parquet",
    params: Params | None = None,
    index_prefix: str | None = None,
) -> DataFrame:
    """Validate a connector with four concurrent loads: plain, keyed, keyed with five partitions, and streaming.

    Each index is read back and must match the source. Returns per-tenant aggregates with the metrics of
    each load. Index names are ``index_prefix`` plus the case name; they default to paths in the job's
    output directory, so a Spark file format can be used as the connector.
    """
    store = ConnectorStore(spark, connector, keys_param=KEYS_PARAMS.get(connector))
    output_dir = output_folder(spark)
    source_df = read_table(spark, data_dir, "source_rows")
    batch_view = register_view(source_df.repartition(VIEW_PARTITIONS), "records")
    stream_view = register_view(
        replay_table(spark, table_path(data_dir, "source_rows")), "record_stream"
    )
    cases = {
        "plain": (batch_view, {}),
        "keyed": (batch_view, {"partition_by": ["tenant_id"]}),
        "keyed_n": (batch_view, {"partition_by": ["tenant_id"], "num_partitions": 5}),
        "stream": (
            stream_view,
            {"checkpoint": f"{output_dir}/_progress", "trigger": AVAILABLE_NOW_TRIGGER},
        ),
    }

    @inheritable_thread_target(spark)
    def run_round_trip(case: str) -> DataFrame:
        (view, load_options), index = (
            cases[case],
            f"{index_prefix or output_dir + '/'}{case}",
        )
        report = load(store, view, index, params=params, **load_options).wait().report
        extracted_df = extract_verified(
            store, index, source_df, params, view=f"extracted_{case}"
        )
        totals_df = extracted_df.groupBy(
            F.lit(case).alias("load_case"), "tenant_id"
        ).agg(
            F.count("*").alias("n_docs"),
            F.sum("integer_datum").alias("integer_sum"),
            F.max("timestamp_datum").alias("last_ts"),
        )
        return totals_df.select(
            "*",
            F.lit(report.get("numPartitions")).cast("int").alias("num_partitions"),
            F.lit(report.get("records")).cast("bigint").alias("records"),
        )

    with ThreadPoolExecutor(len(cases)) as pool:
        return reduce(DataFrame.union, pool.map(run_round_trip, cases))
