"""Streaming sources: a stored table replayed in batches, a landing folder, or a generated counter."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.functions.schemas import field
from docferry.session import create_scratch_dir
from docferry.sources.filesystem import SharedPath

MAX_BATCH_BYTES = 64 << 30
# File sizes vary, so a batch may exceed an even share of its table by this factor.
FILE_SIZE_SLACK = 1.1


@dataclass(frozen=True)
class LandingFolder:
    """A folder that continuously receives Parquet files with a known schema."""

    spark: SparkSession
    path: str
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def stream(self, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream existing and new files once each, reading up to ``batch_bytes`` but at least one file per batch."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self.path)


class StagedBatches:
    """Partitions a table by the integer ``batch_id_expr`` in one pass and releases batches to a stream on demand.

    Each batch's folder is moved atomically, so no micro-batch sees only part of it. Like checkpointing, this
    requires scratch space with atomic renames. An empty table produces one empty batch.
    """

    def __init__(self, df: DataFrame, batch_id_expr: Column) -> None:
        self.spark = df.sparkSession
        self._schema = df.schema
        self._waiting = (
            SharedPath(self.spark, create_scratch_dir(self.spark, "portions")) / "rows"
        )
        self._released = SharedPath(
            self.spark, create_scratch_dir(self.spark, "landing")
        )
        df.withColumn("_portion", batch_id_expr).write.partitionBy("_portion").parquet(
            str(self._waiting)
        )
        self.numbers = sorted(
            int(name.partition("=")[2]) for name in self._waiting.names() if "=" in name
        )
        if not self.numbers:
            df.write.parquet(str(self._waiting / "_portion=0"))
            self.numbers = [0]

    def release(self, batch_id: int) -> None:
        (self._waiting / f"_portion={batch_id}").move_to(self._released / str(batch_id))

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(str(self._released))


def split_table_by_arrival(
    spark: SparkSession,
    path: str,
    arrival_time_col: str,
    batches: int = 3,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> StagedBatches:
    """Split a Parquet table by arrival time into ``batches`` or more even batches of up to about ``batch_bytes``."""
    df = spark.read.parquet(path)
    arrival_micros = F.unix_micros(field(arrival_time_col))
    n_batches = max(
        batches, math.ceil(_get_file_size_stats(spark, path)[0] / batch_bytes)
    )
    quantiles = [(i + 1) / n_batches for i in range(n_batches)]
    upper_bounds = sorted(
        set(
            df.agg(
                F.percentile_approx(arrival_micros, quantiles, 100 * n_batches)
            ).first()[0]
            or [0]
        )
    )

    def bucketize(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(
            arrival_micros <= upper_bounds[mid], bucketize(low, mid)
        ).otherwise(bucketize(mid + 1, high))

    return StagedBatches(df, bucketize(0, len(upper_bounds) - 1))


def replay_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a stored Parquet table, or some of its ``columns``, in ``batches`` or more batches.

    No batch exceeds its share of the table or ``max_batch_bytes``. A batch reads at least one whole
    file, so a table with an oversized file is first rewritten as smaller files in scratch space.
    """
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*map(field, columns))
    total_bytes, max_file_bytes = _get_file_size_stats(spark, path)
    n_batches = max(batches, math.ceil(total_bytes / max_batch_bytes))
    if max_file_bytes > FILE_SIZE_SLACK * total_bytes / n_batches:
        path = f"{create_scratch_dir(spark, 'replay')}/rows"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
        total_bytes, _ = _get_file_size_stats(spark, path)
    batch_bytes = min(
        math.ceil(FILE_SIZE_SLACK * total_bytes / n_batches), max_batch_bytes
    )
    return LandingFolder(spark, path, df.schema).stream(batch_bytes)


def _get_file_size_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a table's total size and largest file size in bytes, without opening any files."""
    return tuple(
        spark.read.format("binaryFile")
        .load(path)
        .agg(F.sum("length"), F.max("length"))
        .first()
    )


def create_counter_stream(spark: SparkSession, rows_per_batch: int) -> DataFrame:
    """Generate ``timestamp, value`` rows with values starting at 0, exactly ``rows_per_batch`` per trigger.

    Timestamps start at the current time and advance by one second per batch.
    """
    options = {
        "rowsPerBatch": rows_per_batch,
        "startTimestamp": time.time_ns() // 1_000_000,
    }
    return spark.readStream.format("rate-micro-batch").options(**options).load()
