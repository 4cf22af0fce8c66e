"""Repartition DataFrames and measure how rows are distributed across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field

# Spark's target number of tasks per scan; defaults to the number of cores.
SCAN_PARALLELISM = "spark.sql.leafNodeDefaultParallelism"


def distribute(
    df: DataFrame,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
    split_hot_keys: bool = False,
) -> DataFrame:
    """Repartition only if requested: round-robin for ``num_partitions`` alone, or by hash of ``partition_by``.

    A key is a column name or a nested field path; an unknown key fails immediately. Hash partitioning
    sends all rows of a hot key to one partition. With ``split_hot_keys``, Spark instead sizes partitions
    at runtime and splits skewed ones, so ``num_partitions`` is only the initial count.
    """
    if num_partitions is not None and num_partitions < 1:
        raise ValueError(
            f"the number of partitions must be at least 1, not {num_partitions}"
        )
    keys = [field(name) if name in df.columns else F.col(name) for name in partition_by]
    partition_args = keys if num_partitions is None else [num_partitions, *keys]
    if split_hot_keys:
        return df.hint("rebalance", *partition_args)
    return df.repartition(*partition_args) if partition_args else df


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, such as parsing JSON.

    Spark sizes scan tasks by compressed bytes and cannot split a row group, so a few files can keep
    one core busy for minutes. Input with enough files or splits for every core is not shuffled.
    """
    spark = df.sparkSession
    cores = int(
        spark.conf.get(SCAN_PARALLELISM, None) or spark.sparkContext.defaultParallelism
    )
    if (
        df.isStreaming
        or len(df.inputFiles()) >= cores
        or get_partition_count(df) > cores
    ):
        return df
    return df.repartition(cores)


def get_partition_count(df: DataFrame) -> int:
    """Return the planned partition count of ``df``, including empty partitions, without executing it.

    Adaptive query execution (AQE) would run every shuffle to determine the count, so the query is
    planned in a cloned session with AQE disabled.
    """
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set("spark.sql.adaptive.enabled", "false")
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    jdf = dataset_class.ofRows(cloned_session, df._jdf.queryExecution().analyzed())
    return jdf.queryExecution().toRdd().getNumPartitions()


def count_rows_per_partition(
    df: DataFrame, partition_id: Column, num_partitions: int
) -> DataFrame:
    """Return ``partition_no, n_rows, total_rows`` for every partition, including empty ones."""
    counts_df = (
        df.select(partition_id.alias("partition_no")).groupBy("partition_no").count()
    )
    sizes_df = counts_df.agg(
        F.map_from_entries(F.collect_list(F.struct("partition_no", "count"))).alias(
            "sizes"
        ),
        F.zeroifnull(F.sum("count")).alias("total_rows"),
    )
    all_partition_ids = F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    return sizes_df.withColumn("partition_no", all_partition_ids).select(
        "partition_no",
        F.zeroifnull(F.try_element_at("sizes", "partition_no")).alias("n_rows"),
        "total_rows",
    )


def summarize_key_distribution(
    df: DataFrame, partition_id: Column, keys: Sequence[str]
) -> DataFrame:
    """Return each key's ``n_rows``, the ``n_partitions`` it spans, and its lowest ``partition_no``."""
    key_partitions_df = df.select(*keys, partition_id.alias("partition_no"))
    return (
        key_partitions_df.groupBy(*keys, "partition_no")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_partitions"),
            F.min("partition_no").alias("partition_no"),
        )
    )
