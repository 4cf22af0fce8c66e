"""Flag documents that are older than their owner's retention period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.operators.lookup import prepare_lookup

SECONDS_PER_DAY = 86_400


def mark_expired(
    documents: DataFrame,
    owners: DataFrame,
    *,
    key: str,
    days: str,
    timestamp: str,
    as_of: datetime,
) -> DataFrame:
    """Add ``is_expired``, true if ``timestamp`` is more than the owner's ``days`` before ``as_of``.

    Documents with no timestamp, owner or retention period never expire. ``as_of`` is truncated to
    whole seconds to avoid overflow even with extremely long retention periods.
    """
    cutoff = (
        F.lit(int(as_of.timestamp())) - field(days).cast("bigint") * SECONDS_PER_DAY
    )
    cutoffs_df = prepare_lookup(owners.select(field(key), cutoff.alias("_cutoff")))
    is_expired = F.coalesce(
        F.unix_seconds(field(timestamp)) < F.col("_cutoff"), F.lit(False)
    )
    return documents.join(cutoffs_df, key, "left").select(
        *map(field, documents.columns), is_expired.alias("is_expired")
    )
