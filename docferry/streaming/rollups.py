"""Hourly event-time aggregations that never silently drop late rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.functions.temporal import utc_hour


def classify_lateness(
    event_time_col: str, arrival_time_col: str, allowed_lateness: timedelta
) -> Column:
    """Classify each row as ``undated``, ``late``, or null if it is on time.

    Uses only the row's event and arrival times. A watermark would make the result depend on batch boundaries.
    """
    delay_micros = F.unix_micros(field(arrival_time_col)) - F.unix_micros(
        field(event_time_col)
    )
    is_late = delay_micros > allowed_lateness // timedelta(microseconds=1)
    return F.when(field(event_time_col).isNull(), "undated").when(is_late, "late")


def hourly_totals(
    df: DataFrame, event_time_col: str, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Aggregate ``totals`` by UTC hour and ``keys``. On a stream, state grows with hours rather than rows."""
    hour = utc_hour(field(event_time_col)).alias("window_start")
    return df.groupBy(hour, *map(field, keys)).agg(*totals)
