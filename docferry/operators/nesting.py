"""Convert between relational rows and documents with nested arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field


def nest_children(
    parents: DataFrame, children: DataFrame, key: str, array_column: str
) -> DataFrame:
    """Collect each parent's children into the sorted ``array_column``, joining on the parent's unique ``key``.

    A parent without children gets an empty array, and children without a parent are dropped. Each
    parent is a single row, so the job fails if its children exceed Spark's 2 GB row size limit.
    """
    child_struct = F.struct(*[field(name) for name in children.columns if name != key])
    # Partial aggregation does not reduce the size of collected lists, so shuffle the raw rows instead.
    by_parent = children.repartition(field(key)).groupBy(field(key))
    arrays = by_parent.agg(
        F.sort_array(F.collect_list(child_struct)).alias(array_column)
    ).hint("merge")
    return parents.join(arrays, key, "left").withColumn(
        array_column, F.coalesce(field(array_column), F.array())
    )


def flatten(
    documents: DataFrame, array_column: str, position_column: str, keep: Sequence[str]
) -> DataFrame:
    """Explode ``array_column`` into one row per struct, with its 1-based position and its fields as columns.

    A null or empty array produces a single row with a null position and null fields.
    """
    parent_columns = [field(name) for name in keep]
    exploded = documents.select(
        *parent_columns,
        F.posexplode_outer(field(array_column)).alias("_place", "_element"),
    )
    return exploded.select(
        *parent_columns, (F.col("_place") + 1).alias(position_column), "_element.*"
    )
