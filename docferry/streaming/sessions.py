"""Streaming sessionization: each session is written once when it closes, then evicted from state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.operators.load import load
from docferry.session import session_settings
from docferry.sources.store import IndexStore
from docferry.streaming.event_time import (
    CLOCK,
    EventClock,
    EventTimeLoad,
    format_duration,
    get_end_of_input_folder,
)

# Merge sessions within each partition first, so even a hot key with a third of all rows shuffles only a few.
MERGE_BEFORE_SHUFFLE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def load_sessions(
    store: IndexStore,
    stream: DataFrame,
    index: str,
    *,
    clock: EventClock,
    keys: Sequence[str],
    gap: timedelta,
    totals: Sequence[Column],
    set_aside: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> EventTimeLoad:
    """Start appending one document per session: its ``keys``, ``first_ts``, ``last_ts`` and ``totals``.

    A session ends after more than ``gap`` of inactivity and has no maximum length. Null keys are grouped like
    any other. State holds one aggregate row per open session. Rows that are not on time by ``clock`` are routed
    to the ``set_aside`` index, so every row is accounted for in exactly one of the two indexes.
    """
    end_folder = get_end_of_input_folder(store.spark, checkpoint)
    time_bounds = F.min(field(clock.event)).alias("first_ts"), F.max(
        field(clock.event)
    ).alias("last_ts")
    per_session = clock.on_time(stream, end_folder.stream()).groupBy(
        *map(field, keys), F.session_window(CLOCK, format_duration(gap))
    )
    sessions_df = per_session.agg(*time_bounds, *totals).drop("session_window")
    with session_settings(store.spark, MERGE_BEFORE_SHUFFLE_CONF):
        main_load = load(
            store,
            sessions_df,
            index,
            checkpoint=f"{checkpoint}/main",
            state_partitions=state_partitions,
        )
    rejected_load = load(
        store, clock.set_aside(stream), set_aside, checkpoint=f"{checkpoint}/set-aside"
    )
    return EventTimeLoad(main_load, rejected_load, end_folder)
