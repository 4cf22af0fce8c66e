"""Count documents inside the write tasks, so the view is scanned only once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.session import observe_metrics
from docferry.sources.files import FileStore
from docferry.sources.store import IndexStore, Params, SaveMode

MetricsGetter = Callable[[], dict[str, int | None]]


class WriteMetrics(NamedTuple):
    """Number of documents the writer consumed, and of write tasks up to the last non-empty partition."""

    records: int
    writers: int


def write_with_metrics(
    store: IndexStore,
    rows: DataFrame,
    index: str,
    save_mode: SaveMode,
    params: Params | None = None,
    *,
    partition_by: Sequence[str] = (),
    label: str | None = None,
) -> WriteMetrics | None:
    """Call ``store.write`` and return its metrics, or None if the store skipped the write.

    Only successful task attempts are counted. If a connector skips the write itself, the count is zero.
    """
    if isinstance(store, FileStore) and store.buckets:
        rows = store.buckets.deal(rows)
    observe = _observe_in_plan if store.counts_records else _observe_in_separate_plan
    observed_df, get_metrics = observe(
        rows, records=F.count("*"), writers=F.max(F.spark_partition_id() + 1)
    )
    if not store.write(
        observed_df, index, save_mode, params, partition_by=partition_by, label=label
    ):
        return None
    return WriteMetrics(**{name: value or 0 for name, value in get_metrics().items()})


def _observe_in_plan(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, MetricsGetter]:
    observed_df, observation = observe_metrics(rows, **metrics)
    return observed_df, lambda: observation.get


def _observe_in_separate_plan(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, MetricsGetter]:
    """Observe metrics for a writer that re-plans its input, which would leave a regular observation at zero.

    The query is planned here and the writer receives that plan's output RDD, so its tasks update this
    plan's accumulators however it reads the data. Rows stay in the JVM, but any shuffles run eagerly.
    """
    spark, name = rows.sparkSession, uuid.uuid4().hex
    execution = rows.observe(
        name, *(metric.alias(key) for key, metric in metrics.items())
    )._jdf.queryExecution()
    planned_jdf = spark._jsparkSession.internalCreateDataFrame(
        execution.toRdd(), rows._jdf.schema(), False
    )
    return DataFrame(planned_jdf, spark), lambda: json.loads(
        execution.observedMetrics().apply(name).json()
    )
