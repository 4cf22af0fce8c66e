"""Stateful streaming jobs that correlate changes by event time and evict state once results are final."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.jobs.workspace import open_store, table_path
from docferry.operators.distribute import get_partition_count
from docferry.operators.merge import DELETE, UPDATE, WRITE
from docferry.session import session_settings
from docferry.streaming.event_time import (
    DISABLE_NO_DATA_BATCHES_CONF,
    EventClock,
    EventTimeLoad,
)
from docferry.streaming.matches import load_matches
from docferry.streaming.sessions import load_sessions
from docferry.streaming.sinks import choose_state_partition_count
from docferry.streaming.sources import StagedBatches, split_table_by_arrival

FEED_CLOCK = EventClock("event_ts", "arrived_ts", tolerance=timedelta(hours=1))
SESSION_GAP = timedelta(minutes=30)
SHORT_LIVED_THRESHOLD = timedelta(hours=24)


def stream_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize changes per tenant and load each session as it closes, after more than 30 minutes of inactivity.

    Changes whose event time is missing or over an hour from their arrival time go to a quarantine index. They are
    aggregated into one row per tenant with null session times, so the totals cover the entire feed.
    """
    store = open_store(spark, data_dir)
    feed = split_table_by_arrival(
        spark, table_path(data_dir, "doc_changes"), FEED_CLOCK.arrival
    )
    agg_exprs = F.count("*").alias("n_rows"), F.count_if(
        F.col("op_type") == DELETE
    ).alias("n_deletes")
    start_load = partial(
        load_sessions,
        store,
        feed.stream(),
        "sessions",
        clock=FEED_CLOCK,
        keys=["tenant_id"],
        gap=SESSION_GAP,
        totals=agg_exprs,
        set_aside="set-aside",
        checkpoint=store.progress_folder("sessions", "stream"),
        state_partitions=choose_state_partition_count(spark),
    )
    _replay_feed(feed, start_load, [feed.numbers])
    quarantined_totals = store.read("set-aside").groupBy("tenant_id").agg(*agg_exprs)
    return store.read("sessions").unionByName(
        quarantined_totals, allowMissingColumns=True
    )


def stream_write_delete_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short-lived documents by matching each write to its document's first delete within 24 hours, if any.

    Writes and deletes are separate streams. The load is restarted halfway, and earlier writes still match later
    deletes. Changes whose event time is missing or over an hour from their arrival time go to a quarantine index.
    """
    store = open_store(spark, data_dir)
    op_type = F.col("op_type")
    feed = split_table_by_arrival(
        spark, table_path(data_dir, "doc_changes"), FEED_CLOCK.arrival
    )
    changes = feed.stream()
    start_load = partial(
        load_matches,
        store,
        changes.filter(op_type.isin(WRITE, UPDATE)),
        changes.filter(op_type == DELETE),
        "matches",
        clock=FEED_CLOCK,
        key="doc_id",
        id="change_id",
        within=SHORT_LIVED_THRESHOLD,
        set_aside="set-aside",
        checkpoint=store.progress_folder("matches", "stream"),
        state_partitions=choose_state_partition_count(
            spark, get_partition_count(store.read("doc_changes"))
        ),
    )
    midpoint = (len(feed.numbers) + 1) // 2
    _replay_feed(feed, start_load, [feed.numbers[:midpoint], feed.numbers[midpoint:]])
    return store.read("matches").selectExpr(
        "change_id AS write_id",
        "doc_id",
        "event_ts AS write_ts",
        "follower.change_id AS delete_id",
        "follower.event_ts AS delete_ts",
    )


def _replay_feed(
    feed: StagedBatches, start_load: Callable[[], EventTimeLoad], runs: list[list[int]]
) -> None:
    """For each run, start the load, process its batches one at a time and stop. The last run finalizes the load."""
    with session_settings(feed.spark, DISABLE_NO_DATA_BATCHES_CONF):
        for run in runs:
            with start_load() as streaming_load:
                for batch_no in run:
                    feed.release(batch_no)
                    streaming_load.catch_up()
                if run is runs[-1]:
                    streaming_load.finish()
