"""The extract stage: read an index and register it as a temporary view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from docferry.functions.schemas import view_identifier
from docferry.operators.distribute import distribute, get_partition_count
from docferry.operators.stage import StageResult, mask_secrets, new_report, running
from docferry.sources.store import IndexStore, Params


def extract(
    store: IndexStore,
    index: str,
    output_view: str,
    *,
    params: Params | None = None,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
    persist: bool = False,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    immutable_views: bool = False,
    streaming: bool = False,
    name: str | None = None,
    description: str | None = None,
) -> StageResult:
    """Register ``index`` as the temporary view ``output_view``, using the index's declared schema.

    The view is lazy, so downstream filters and projections are pushed down to the source. With
    ``persist`` it is cached and counted eagerly instead; the caller releases it with
    ``result.rows.unpersist()``. ``params`` are passed to the reader unchanged. With ``partition_by`` alone,
    Spark determines the partition count at runtime, so it is reported only for a cached view.

    An index cannot be read as a stream. In a ``streaming`` job it is therefore not opened, and
    the view has no rows or columns.
    """
    report = new_report(
        name,
        description,
        input=index,
        outputView=output_view,
        params=mask_secrets(params),
    )
    with running(report):
        if streaming and partition_by:
            raise ValueError(
                "the empty extract of a streaming job has no columns to partition by"
            )
        documents = (
            store.spark.range(0).select() if streaming else store.read(index, params)
        )
        df = distribute(documents, num_partitions, partition_by)
        report["inputFiles"] = len(documents.inputFiles())
        report["outputColumns"] = len(df.columns)
        report["numPartitions"] = num_partitions or (
            None if partition_by else get_partition_count(df)
        )
        publish(df, output_view, immutable_views)
        if persist:
            report["records"] = df.persist(storage_level).count()
            report["numPartitions"] = (
                report["numPartitions"] or df.select("*").rdd.getNumPartitions()
            )
    return StageResult(df, report)


def publish(df: DataFrame, view: str, immutable_views: bool = False) -> None:
    """Register ``df`` as a temporary view. Replace an existing view, or fail if ``immutable_views`` is set."""
    if immutable_views:
        df.createTempView(view_identifier(view))
    else:
        df.createOrReplaceTempView(view_identifier(view))
