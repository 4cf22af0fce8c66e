"""Streaming sinks that write to an index in Append, Update or Complete output mode."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docferry.session import session_settings
from docferry.sources.connector import ConnectorStore
from docferry.sources.counting import write_with_metrics
from docferry.sources.files import FileStore, listing_once
from docferry.sources.store import IndexStore, OutputMode, Params, SaveMode
from docferry.streaming.reports import ProgressReporter, observe_output_rows


class BatchOutcome(NamedTuple):
    """The number of documents a micro-batch wrote, if known, and whether an earlier attempt already wrote them."""

    records: int | None
    is_replay: bool = False


BatchTransform = Callable[[DataFrame], DataFrame]
# Writes a micro-batch under a label.
BatchWriter = Callable[[DataFrame, str], BatchOutcome]
Trigger = Mapping[str, Any]

# Process all available data, in as many batches as the source requires, then stop.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# Column added to a file index in Update mode. The row with the highest revision per key is current.
REVISION = "_revision"
# Keeps aggregation state on executor disks instead of the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_load(
    store: IndexStore,
    rows: DataFrame,
    index: str,
    output_mode: OutputMode,
    params: Params | None,
    *,
    reporter: ProgressReporter,
    trigger: Trigger | None = None,
    each_batch: BatchTransform | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start writing ``rows`` to ``index``, using the connector's native sink if possible, else ``foreachBatch``."""
    use_native_sink = isinstance(store, ConnectorStore) and each_batch is None
    rows = observe_output_rows(rows) if use_native_sink else rows
    with _configure_stream_writer(
        rows, output_mode, reporter.checkpoint, trigger, state_partitions
    ) as writer:
        if use_native_sink:
            return reporter.follow(store.start_stream(writer, index, params))
        sink = IndexSink(store, index, output_mode, params, each_batch)
        return reporter.follow(
            writer.options(**(params or {}))
            .foreachBatch(_make_idempotent_writer(sink, reporter))
            .start()
        )


def start_foreach_batch(
    rows: DataFrame,
    write_batch: BatchWriter,
    *,
    reporter: ProgressReporter,
    trigger: Trigger | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start an Append-mode query that passes each micro-batch to ``write_batch``."""
    with _configure_stream_writer(
        rows, OutputMode.APPEND, reporter.checkpoint, trigger, state_partitions
    ) as writer:
        return reporter.follow(
            writer.foreachBatch(_make_idempotent_writer(write_batch, reporter)).start()
        )


@dataclass(frozen=True)
class IndexSink:
    """Writes each micro-batch to one index as a batch load.

    Append mode appends the batch and Complete mode overwrites the index. Update mode appends the batch as a
    new revision, so the cost of a trigger scales with its changes rather than with the size of the index.
    """

    store: IndexStore
    index: str
    output_mode: OutputMode
    params: Params | None = None
    each_batch: BatchTransform | None = None

    def __call__(self, batch_df: DataFrame, label: str) -> BatchOutcome:
        output_df = self.each_batch(batch_df) if self.each_batch else batch_df
        if self.output_mode == OutputMode.UPDATE and isinstance(self.store, FileStore):
            revision = len(self.store.history(self.index)) + 1
            output_df = output_df.withColumn(REVISION, F.lit(revision).cast("bigint"))
        is_complete = self.output_mode == OutputMode.COMPLETE
        save_mode = SaveMode.OVERWRITE if is_complete else SaveMode.APPEND
        if metrics := write_with_metrics(
            self.store, output_df, self.index, save_mode, self.params, label=label
        ):
            return BatchOutcome(metrics.records)
        previous_loads = [
            load for load in self.store.history(self.index) if load.label == label
        ]
        return BatchOutcome(
            self.store.read_loads(self.index, previous_loads, self.params).count(),
            is_replay=True,
        )


def label_prefix(batch_df: DataFrame) -> str:
    """Return the label prefix shared by all batches of the query. Only valid while writing a micro-batch."""
    return f"stream-{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-"


def _make_idempotent_writer(
    write_batch: BatchWriter, reporter: ProgressReporter
) -> Callable[[DataFrame, int], None]:
    """Label each write with its query id and batch id, so that replays after a crash are idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with listing_once():
            n_records, is_replay = write_batch(
                batch_df, f"{label_prefix(batch_df)}{batch_id}"
            )
        if is_replay:
            # A replayed batch must still be evaluated, or its state updates would be lost.
            batch_df.write.format("noop").mode("append").save()
        reporter.note(
            batch_id,
            records=n_records,
            durationMs=round(1000 * (time.monotonic() - start_time)),
        )

    return process_batch


def choose_state_partition_count(spark: SparkSession, input_splits: int = 0) -> int:
    """Choose one state partition per core, or per input split when state grows with the input.

    Every state store commits on every trigger, so extra partitions only add overhead. The result is capped
    at ``spark.sql.shuffle.partitions``.
    """
    target_partitions = max(spark.sparkContext.defaultParallelism, input_splits)
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def _configure_stream_writer(
    rows: DataFrame,
    output_mode: OutputMode,
    checkpoint: str,
    trigger: Trigger | None,
    state_partitions: int | None = None,
) -> Iterator[DataStreamWriter]:
    """Yield a configured writer. Start it inside the block, as a query copies the session config on start."""
    spark = rows.sparkSession
    writer = rows.writeStream.outputMode(output_mode.lower()).option(
        "checkpointLocation", checkpoint
    )
    settings = {
        key: spark.conf.get(key, default)
        for key, default in ROCKSDB_STATE_STORE_CONF.items()
    }
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_settings(spark, settings):
        yield writer.trigger(**trigger) if trigger else writer
