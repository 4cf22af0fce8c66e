"""Incremental batch loads that append only the rows newer than the high watermark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.operators.load import load
from docferry.sources.files import FileStore
from docferry.sources.store import SaveMode

WATERMARK_LABEL_PREFIX = "mark_"


@dataclass(frozen=True)
class IncrementalLoadResult:
    """The number of records a run wrote and the resulting watermark, in epoch microseconds."""

    records: int
    mark: int | None


def get_high_watermark(store: FileStore, index: str) -> int | None:
    """Return the latest arrival time loaded into ``index``, in epoch microseconds."""
    labels = (
        label
        for label in store.labels(index)
        if label.startswith(WATERMARK_LABEL_PREFIX)
    )
    return max(
        (int(label.removeprefix(WATERMARK_LABEL_PREFIX)) for label in labels),
        default=None,
    )


def load_increment(
    store: FileStore, df: DataFrame, index: str, arrival_column: str
) -> IncrementalLoadResult:
    """Append the rows newer than the saved watermark. ``arrival_column`` must be a non-null timestamp.

    The new watermark is stored as the load label, so it is committed atomically with the rows: an
    interrupted run commits neither and is safe to retry. Both bounds are pushed down to the scan.
    """
    watermark = get_high_watermark(store, index)
    if watermark is not None:
        df = df.filter(field(arrival_column) > F.timestamp_micros(F.lit(watermark)))
    new_watermark = df.agg(F.unix_micros(F.max(field(arrival_column)))).first()[0]
    if new_watermark is None:
        return IncrementalLoadResult(0, watermark)
    increment = df.filter(
        field(arrival_column) <= F.timestamp_micros(F.lit(new_watermark))
    )
    result = load(
        store,
        increment,
        index,
        save_mode=SaveMode.APPEND,
        label=f"{WATERMARK_LABEL_PREFIX}{new_watermark}",
    )
    return IncrementalLoadResult(result.report["records"], new_watermark)
