"""The index storage interface used by the extract and load stages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

Params = Mapping[str, str]


class SaveMode(StrEnum):
    """Behavior of a batch load when the target index already exists."""

    APPEND = "Append"
    ERROR_IF_EXISTS = "ErrorIfExists"
    IGNORE = "Ignore"
    OVERWRITE = "Overwrite"


class OutputMode(StrEnum):
    """Controls which rows a streaming load writes at each trigger."""

    APPEND = "Append"
    COMPLETE = "Complete"
    UPDATE = "Update"


class IndexStore(Protocol):
    """A collection of named document indexes.

    ``counts_records`` indicates whether Spark can observe the rows consumed by the store's writer.
    """

    spark: SparkSession
    counts_records: bool

    def read(self, index: str, params: Params | None = None) -> DataFrame:
        """Read an index lazily, using its declared schema."""

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert values that the store's writer does not convert automatically."""

    def write(
        self,
        df: DataFrame,
        index: str,
        save_mode: SaveMode = SaveMode.OVERWRITE,
        params: Params | None = None,
        *,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> bool:
        """Write ``df`` without conversion. Return True if it was written, or False if the write was skipped.

        ``partition_by`` lists the keys that ``df`` is already partitioned by. Stores that track labels
        treat ``label`` as an idempotency key and skip repeated writes.
        """
