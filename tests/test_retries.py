"""Check that each document is written and counted exactly once when a failed task is retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry import load, load_routed
from docferry.operators.graphs import resolve_roots
from docferry.streaming.sinks import AVAILABLE_NOW_TRIGGER
from docferry.streaming.sources import replay_table
from tests.support import assert_same_rows

N_ROWS = 60_000
ALL_IDS = [(doc_id,) for doc_id in range(N_ROWS)]


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has yielded all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost the executor")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.fixture
def rows(spark) -> DataFrame:
    return spark.range(N_ROWS, numPartitions=2)


@pytest.mark.parametrize(
    "layout", [{}, {"num_partitions": 3}, {"partition_by": ["id"]}]
)
def test_batch_load_writes_exactly_once_on_retry(store, rows, layout):
    assert (
        load(store, fail_first_task_attempt(rows), "docs", **layout).report["records"]
        == N_ROWS
    )
    assert_same_rows(store.read("docs"), ALL_IDS)


def test_routed_load_writes_exactly_once_on_retry(store, rows):
    index_name = F.format_string("part-%d", F.col("id") % 3)
    assert (
        load_routed(store, fail_first_task_attempt(rows), index_name).report["records"]
        == N_ROWS
    )
    assert_same_rows(store.read("part-*"), ALL_IDS)


def test_streaming_load_writes_exactly_once_on_retry(spark, store, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "table"))
    stream_df = replay_table(spark, str(tmp_path / "table"), batches=2)
    load(
        store, fail_first_task_attempt(stream_df), "docs", trigger=AVAILABLE_NOW_TRIGGER
    ).wait()
    assert_same_rows(store.read("docs"), ALL_IDS)


def test_iterative_job_is_correct_on_retry(spark):
    chain_df = spark.range(20, numPartitions=2).withColumn(
        "parent", F.nullif(F.col("id") - 1, F.lit(-1))
    )
    roots_df = resolve_roots(fail_first_task_attempt(chain_df), "id", "parent")
    assert_same_rows(
        roots_df, [(node_id, 0, node_id, "rooted") for node_id in range(20)]
    )
