"""Helpers for truncating lineage between operator steps and assigning row numbers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.session import materialize, session_settings

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def save(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage, clean up its shuffle files, and read it back."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def with_rank(materialized_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, a consecutive zero-based row number sorted by ``order``, to a materialized DataFrame.

    Each task numbers one range partition, and the driver only sums one count per partition. Tied rows
    can span partitions, so duplicate sort keys do not cause skew.
    """
    partitioned_df = materialized_df.withColumn(
        "rank", F.monotonically_increasing_id()
    ).repartitionByRange(*order, "rank")
    return save_ranked(partitioned_df.sortWithinPartitions(*order, "rank"))


def save_ranked(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a consecutive zero-based ``rank`` in its current order, without shuffling the rows."""
    numbered_df = save(df.withColumn("rank", F.monotonically_increasing_id()))
    partition_id = F.shiftright("rank", _ROW_BITS).cast("int")
    row_counts = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<long>"), partition_id
    )
    return numbered_df.withColumn(
        "rank", partition_offset + F.col("rank") % (1 << _ROW_BITS)
    )
