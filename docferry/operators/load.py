"""The load stage, which writes a batch or streaming view to an index as documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.documents import RESERVED_FIELD, drop_reserved_column
from docferry.functions.schemas import view_identifier
from docferry.operators.distribute import distribute, get_partition_count
from docferry.operators.stage import (
    Report,
    StageResult,
    logger,
    mask_secrets,
    new_report,
    running,
)
from docferry.session import observe_metrics
from docferry.sources.counting import write_with_metrics
from docferry.sources.files import FileStore
from docferry.sources.store import IndexStore, OutputMode, Params, SaveMode
from docferry.streaming.reports import ProgressReporter
from docferry.streaming.sinks import (
    BatchOutcome,
    BatchTransform,
    Trigger,
    start_foreach_batch,
    start_load,
)


def load(
    store: IndexStore,
    source: str | DataFrame,
    index: str,
    *,
    save_mode: str = SaveMode.OVERWRITE,
    output_mode: str = OutputMode.APPEND,
    params: Params | None = None,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
    split_hot_keys: bool = False,
    label: str | None = None,
    checkpoint: str | None = None,
    trigger: Trigger | None = None,
    each_batch: BatchTransform | None = None,
    state_partitions: int | None = None,
    name: str | None = None,
    description: str | None = None,
) -> StageResult:
    """Write a view, given by name or as a DataFrame, to ``index``, creating the index if needed.

    The column ``_index`` is dropped and reported, and dates and timestamps are stored as epoch
    milliseconds. ``params`` are passed to the writer unchanged. The result holds the rows as written.

    A batch load uses ``save_mode``, which **defaults to Overwrite**, and shuffles only for
    ``num_partitions``, ``partition_by`` or ``split_hot_keys``; see ``distribute``. Its ``records``
    are counted by the write tasks. Unless set explicitly, ``numPartitions`` is the view's partition
    count for a connector, and the number of writers for a file index. A ``label`` makes the load
    idempotent: a file store skips a label it has already committed.

    A streaming load uses ``output_mode`` and ``trigger``, and saves its progress at ``checkpoint``.
    The default location is per index and view name, so two unnamed streams writing to the same index
    each need their own. ``each_batch`` can transform each micro-batch before it is written.
    ``state_partitions`` sets the number of state store partitions, which cannot change for an existing
    checkpoint. The query is left running; ``result.wait()`` waits for it, and ``result.batches()``
    reports each batch.
    """
    report = _build_load_report(source, index, params, name, description)
    report.update(
        partitionBy=list(partition_by),
        saveMode=save_mode.lower(),
        outputMode=output_mode.lower(),
    )
    query = reporter = None
    with running(report):
        save_mode, output_mode = SaveMode(save_mode), OutputMode(output_mode)
        df = _prepare_documents(store, source, report)
        if df.isStreaming:
            if num_partitions is not None or partition_by:
                logger.warning(
                    "the stream into %s ignores its partition settings", index
                )
            reporter = ProgressReporter(
                df.sparkSession,
                checkpoint or _get_checkpoint_location(store, index, source),
            )
            query = start_load(
                store,
                df,
                index,
                output_mode,
                params,
                reporter=reporter,
                trigger=trigger,
                each_batch=each_batch,
                state_partitions=state_partitions,
            )
        else:
            is_file_index = isinstance(store, FileStore)
            report["numPartitions"] = num_partitions or (
                None if is_file_index else get_partition_count(df)
            )
            df = distribute(df, num_partitions, partition_by, split_hot_keys)
            metrics = write_with_metrics(
                store,
                df,
                index,
                save_mode,
                params,
                partition_by=partition_by,
                label=label,
            )
            if metrics is None:
                report.update(skipped=True, records=0)
            else:
                report["records"] = metrics.records
                if is_file_index:
                    report["numPartitions"] = num_partitions or metrics.writers
    return StageResult(df, report, query, reporter)


def load_routed(
    store: FileStore,
    source: str | DataFrame,
    index: Column,
    *,
    save_mode: str = SaveMode.APPEND,
    params: Params | None = None,
    label: str | None = None,
    name: str | None = None,
    description: str | None = None,
) -> StageResult:
    """Route each row to the index named by the ``index`` expression, in a single pass.

    The expression is evaluated on rows in their stored format, so timestamps are epoch milliseconds.
    Indexes are created as needed, and the report lists the loaded ones under ``output``. An index
    that has already committed ``label`` is skipped.
    """
    report = _build_load_report(source, [], params, name, description) | {
        "saveMode": save_mode.lower()
    }
    with running(report):
        df = _prepare_documents(store, source, report)
        observed, metrics = observe_metrics(df, records=F.count("*"))
        report["output"] = store.write_routed(
            observed, index, SaveMode(save_mode), params, label=label
        )
        report["records"] = metrics.get["records"]
    return StageResult(df, report)


def load_each_batch(
    stream: DataFrame,
    stage: Callable[[DataFrame, str], StageResult],
    *,
    checkpoint: str,
    trigger: Trigger | None = None,
    state_partitions: int | None = None,
    name: str | None = None,
    description: str | None = None,
) -> StageResult:
    """Start a streaming query that runs a batch stage, such as ``load_routed``, on each micro-batch.

    ``stage`` receives the batch and its load label. A replayed batch has the same label, so a stage
    that failed between two indexes skips the first and resumes with the second.
    """

    def write_batch(batch: DataFrame, label: str) -> BatchOutcome:
        batch_report = stage(batch, label).report
        return (
            BatchOutcome(None, is_replay=True)
            if batch_report.get("skipped")
            else BatchOutcome(batch_report.get("records"))
        )

    report = new_report(name, description, outputMode=OutputMode.APPEND.lower())
    reporter = ProgressReporter(stream.sparkSession, checkpoint)
    with running(report):
        query = start_foreach_batch(
            stream,
            write_batch,
            reporter=reporter,
            trigger=trigger,
            state_partitions=state_partitions,
        )
    return StageResult(stream, report, query, reporter)


def _build_load_report(
    source: str | DataFrame,
    output: str | list[str],
    params: Params | None,
    name: str | None,
    description: str | None,
) -> Report:
    view = source if isinstance(source, str) else None
    return new_report(
        name, description, inputView=view, output=output, params=mask_secrets(params)
    )


def _prepare_documents(
    store: IndexStore, source: str | DataFrame, report: Report
) -> DataFrame:
    df = (
        store.spark.table(view_identifier(source))
        if isinstance(source, str)
        else source
    )
    report["drop"] = (
        {"Unsupported": [RESERVED_FIELD]} if RESERVED_FIELD in df.columns else {}
    )
    return store.as_stored(drop_reserved_column(df))


def _get_checkpoint_location(
    store: IndexStore, index: str, source: str | DataFrame
) -> str:
    """Return a default checkpoint location on shared storage that is stable across restarts."""
    stream_name = source if isinstance(source, str) else "stream"
    if base_path := store.spark.conf.get(
        "spark.sql.streaming.checkpointLocation", None
    ):
        return f"{base_path.rstrip('/')}/{index}/{stream_name}"
    if isinstance(store, FileStore):
        return store.progress_folder(index, stream_name)
    raise ValueError("give a checkpoint or set spark.sql.streaming.checkpointLocation")
