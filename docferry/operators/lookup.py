"""Enrich a large table or a stream with the fields of a lookup index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast


def prepare_lookup(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure a lookup table and add a broadcast hint if it fits within ``max_bytes``.

    A broadcast join does not shuffle the other side, so hot keys cause no skew. A larger lookup falls
    back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup) if fits_broadcast(lookup, max_bytes) else lookup


def enrich(df: DataFrame, lookup: DataFrame, key: str, found_as: str) -> DataFrame:
    """Left join ``lookup`` on its unique ``key``, flagging matched rows in the column ``found_as``."""
    flagged_lookup = prepare_lookup(lookup.withColumn(found_as, F.lit(True)))
    lookup_columns = [field(name) for name in lookup.columns if name != key]
    return df.join(flagged_lookup, key, "left").select(
        *map(field, df.columns),
        *lookup_columns,
        field(found_as).isNotNull().alias(found_as),
    )
