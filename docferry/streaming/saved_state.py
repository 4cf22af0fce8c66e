"""Reconcile a stream's deduplication state with its index, without starting the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.session import materialize, observe_metrics
from docferry.sources.store import IndexStore


def read_dedup_state_keys(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the stream's deduplication keys as of its last completed batch, using one task per state store."""
    operators_df = spark.read.format("state-metadata").load(checkpoint)
    operator_ids = (
        operators_df.filter(F.col("operatorName").startswith("dedupe"))
        .select("operatorId")
        .distinct()
        .collect()
    )
    if len(operator_ids) != 1:
        raise ValueError(
            f"the stream at {checkpoint} drops duplicates in {len(operator_ids)} places, not in one"
        )
    return (
        spark.read.format("statestore")
        .option("operatorId", operator_ids[0][0])
        .load(checkpoint)
        .select("key.*")
    )


def audit_saved_ids(
    store: IndexStore, index: str, checkpoint: str, id_column: str
) -> DataFrame:
    """Return ids found only in state or only in the index, with ``status``, ``n_docs`` and ``n_remembered``.

    An id is ``lost`` if it is in state but missing from the index, so a redelivery would never restore it.
    It is ``untracked`` if it is only in the index, so only an index lookup can prevent a duplicate.
    Both sides are read once and neither is modified. Only ids are shuffled, after partial aggregation.
    """
    state_ids_df = read_dedup_state_keys(store.spark, checkpoint).select(
        field(id_column), F.lit(False).alias("_stored")
    )
    all_ids_df = state_ids_df.union(
        store.read(index).select(field(id_column), F.lit(True))
    )
    per_id_df = all_ids_df.groupBy(field(id_column)).agg(
        F.count_if("_stored").alias("n_docs"),
        F.bool_or(~F.col("_stored")).alias("_known"),
    )
    observed_df, observation = observe_metrics(
        per_id_df, n_remembered=F.count_if("_known")
    )
    status = F.when(F.col("n_docs") == 0, "lost").when(~F.col("_known"), "untracked")
    mismatches_df = materialize(
        observed_df.filter(status.isNotNull()).select(
            field(id_column), status.alias("status"), "n_docs"
        )
    )
    return mismatches_df.withColumn(
        "n_remembered", F.lit(observation.get["n_remembered"]).cast("bigint")
    )
