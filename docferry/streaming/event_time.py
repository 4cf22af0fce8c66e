"""Stateful event-time loads with bounded state and results independent of micro-batch boundaries.

A watermark alone silently drops late rows, and which rows it drops depends on batch boundaries. This module
classifies each row by its own event and arrival times, and routes rejected rows to a side index. If rows are
processed in arrival order, the watermark stays behind every accepted row and is used only to evict state.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from docferry.errors import VerificationError
from docferry.functions.schemas import field
from docferry.functions.temporal import to_micros
from docferry.operators.stage import StageResult, failures_carry
from docferry.sources.filesystem import SharedPath
from docferry.streaming.sources import LandingFolder

# Watermark column: event time shifted forward by exactly 2,000 years, because Spark's watermark starts in 1970.
CLOCK = "_clock"
CLOCK_OFFSET = timedelta(days=5 * 146_097)
END_OF_TIME = timedelta(days=50 * 146_097)
# No-data micro-batches are unnecessary during backlog replay: each batch writes the results the previous one finalized.
DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


def format_duration(duration: timedelta) -> str:
    """Format a window or watermark duration in microseconds, since days would depend on the session time zone."""
    return f"{to_micros(duration)} microseconds"


@dataclass(frozen=True)
class EventClock:
    """Classifies a row as on time if its ``event`` time is at most ``tolerance`` before or after its ``arrival``."""

    event: str
    arrival: str
    tolerance: timedelta

    def fault(self) -> Column:
        """Return the rejection reason (``undated``, ``late`` or ``early``), or null for on-time rows."""
        delay = F.unix_micros(field(self.arrival)) - F.unix_micros(field(self.event))
        limit = to_micros(self.tolerance)
        return (
            F.when(delay.isNull(), "undated")
            .when(delay > limit, "late")
            .when(delay < -limit, "early")
        )

    def set_aside(self, stream_df: DataFrame) -> DataFrame:
        """Return the rejected rows with a ``reason`` column."""
        return stream_df.withColumn("reason", self.fault()).filter("reason IS NOT NULL")

    def on_time(self, stream_df: DataFrame, sentinel_df: DataFrame) -> DataFrame:
        """Return the on-time rows, watermarked on ``CLOCK``, plus sentinel rows that have only ``CLOCK`` set."""
        shifted_time = F.timestamp_micros(
            F.unix_micros(field(self.event)) + to_micros(CLOCK_OFFSET)
        )
        valid_df = stream_df.filter(self.fault().isNull()).withColumn(
            CLOCK, shifted_time
        )
        # One row can be early by the full tolerance and the next equally late. Watermarks have millisecond precision.
        delay = 2 * self.tolerance + timedelta(milliseconds=2)
        return valid_df.unionByName(
            sentinel_df, allowMissingColumns=True
        ).withWatermark(CLOCK, format_duration(delay))


def get_end_of_input_folder(spark: SparkSession, checkpoint: str) -> LandingFolder:
    """Create and return the landing folder used to signal end of input to a load."""
    folder = SharedPath(spark, checkpoint) / "end"
    folder.create_folder()
    return LandingFolder(spark, str(folder), StructType().add(CLOCK, TimestampType()))


@dataclass(frozen=True)
class EventTimeLoad:
    """Running loads for a main index and its side index. Exiting a ``with`` block stops both; they can be resumed."""

    main: StageResult
    set_aside: StageResult
    end: LandingFolder

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all available input is processed and all finalized results are written."""
        for stage in (self.main, self.set_aside):
            with failures_carry(stage.report):
                stage.query.processAllAvailable()

    def stop(self) -> None:
        for stage in (self.main, self.set_aside):
            stage.stop()

    def finish(self) -> None:
        """Signal end of input and flush all remaining state. The load cannot be resumed afterward.

        Raises ``VerificationError`` if any rows were dropped because they were processed out of arrival order.
        """
        self.catch_up()
        sentinel_df = self.end.spark.range(1, numPartitions=1).select(
            F.timestamp_micros(F.lit(to_micros(END_OF_TIME)))
        )
        # The first batch advances the watermark, which only takes effect in the second.
        for _ in range(2):
            self.end.deliver(sentinel_df.toDF(CLOCK))
            self.catch_up()
        self.stop()
        if not self.main.batches().filter("droppedAsLate > 0").isEmpty():
            raise VerificationError(
                "rows were dropped because they did not come in the order of their arrival"
            )
