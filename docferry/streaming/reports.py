"""Per-batch metrics for a streaming load, stored with its checkpoint so that they persist across runs.

This library's sinks record their write metrics before the batch is committed, and Spark's progress event
supplies the rest right after. Each partial report is a separate small file. Reports are merged by batch id
on read, so a replayed batch is still reported once.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, listener

from docferry.session import create_report_df
from docferry.sources.filesystem import SharedPath

METRIC_NAMES = (
    "inputRows",
    "records",
    "durationMs",
    "droppedAsLate",
    "removedFromState",
)
# Names of the observed row counts in a query's progress.
INPUT = "docferry_input"
OUTPUT = "docferry_output"


def observe_input_rows(stream: DataFrame) -> DataFrame:
    """Count ``inputRows`` at this point in the plan. The default count excludes rows skipped by filter pushdown."""
    return stream.observe(INPUT, F.count("*"))


def observe_output_rows(stream: DataFrame) -> DataFrame:
    """Count ``records`` for a sink that does not report them."""
    return stream.observe(OUTPUT, F.count("*"))


def read_batch_reports(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return ``batchId`` and the ``METRIC_NAMES`` columns for each batch, across all runs on ``checkpoint``.

    After a crash between a batch's commit and its progress event, only ``records`` and ``durationMs`` are available.
    """
    folder = _folder(spark, checkpoint)
    schema = ", ".join(f"{name} bigint" for name in ("batchId", *METRIC_NAMES))
    reports_df = (
        spark.read.json(str(folder), schema)
        if folder.exists()
        else create_report_df(spark, [], schema)
    )
    return reports_df.groupBy("batchId").agg(
        *(F.max(name).alias(name) for name in METRIC_NAMES)
    )


class ProgressReporter(listener.StreamingQueryListener):
    """Writes batch reports for one run of a streaming query and logs each to the ``docferry`` logger."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.checkpoint = checkpoint
        self._session, self._query = spark, None
        self._reported = set()
        self._turn = threading.Lock()

    def follow(self, query: StreamingQuery) -> StreamingQuery:
        """Listen to a newly started query until it terminates."""
        self._query = query
        self._session.streams.addListener(self)
        if not query.isActive:
            self._session.streams.removeListener(self)
        self.catch_up()
        return query

    def catch_up(self) -> None:
        """Report any completed batches that are still unreported, since listeners receive progress asynchronously."""
        for progress in self._query.recentProgress:
            self._report(progress)

    def batches(self) -> DataFrame:
        self.catch_up()
        return read_batch_reports(self._session, self.checkpoint)

    def note(self, batch_id: int, **metrics: int | None) -> None:
        """Write and log a batch's non-null metrics. The file is hidden from readers until fully written."""
        folder = _folder(self._session, self.checkpoint)
        filename = f"{batch_id}-{uuid.uuid4().hex}.json"
        report = {"batchId": batch_id} | {
            key: value for key, value in metrics.items() if value is not None
        }
        (folder / f"_{filename}").create_file(json.dumps(report))
        (folder / f"_{filename}").move_to(folder / filename)
        logging.getLogger("docferry").info(
            json.dumps({"checkpoint": self.checkpoint} | report)
        )

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        """Do nothing, as the tracked query has already started."""

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._query.runId:
            self._report(event.progress)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if str(event.runId) == self._query.runId:
            self._session.streams.removeListener(self)

    def _report(self, progress: listener.StreamingQueryProgress) -> None:
        observed_counts = {
            name: row[0] for name, row in progress.observedMetrics.items()
        }
        metrics = {
            "inputRows": observed_counts.get(INPUT, progress.numInputRows),
            "records": observed_counts.get(OUTPUT),
            "durationMs": progress.batchDuration,
            "droppedAsLate": sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ),
            "removedFromState": sum(
                state.numRowsRemoved for state in progress.stateOperators
            ),
        }
        with self._turn:
            if (
                "addBatch" in progress.durationMs
                and progress.batchId not in self._reported
            ):
                self.note(progress.batchId, **metrics)
                self._reported.add(progress.batchId)


def _folder(spark: SparkSession, checkpoint: str) -> SharedPath:
    return SharedPath(spark, checkpoint) / "reports"
