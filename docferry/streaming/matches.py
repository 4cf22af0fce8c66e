"""Stream-stream as-of join: match each row of one stream to the next row of the other within a time bound.

Spark's native stream-stream join would produce every in-range pair of rows for a key, all in one task.
Here state is only a buffer. Each row is stored under its own id until the time window in which it can
match has closed. The window's rows from both streams are then emitted in the same batch and matched with
an as-of join. State and work are therefore evenly distributed and scale with row count, regardless of key skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.functions.temporal import to_micros
from docferry.operators.as_of import as_of_join
from docferry.operators.load import load, load_each_batch
from docferry.operators.sequences import SLICE_ROWS
from docferry.operators.stage import StageResult
from docferry.sources.store import IndexStore, SaveMode
from docferry.streaming.event_time import (
    CLOCK,
    EventClock,
    EventTimeLoad,
    format_duration,
    get_end_of_input_folder,
)


def load_matches(
    store: IndexStore,
    leaders: DataFrame,
    followers: DataFrame,
    index: str,
    *,
    clock: EventClock,
    key: str,
    id: str,
    within: timedelta,
    set_aside: str,
    checkpoint: str,
    settle_every: timedelta | None = None,
    state_partitions: int | None = None,
) -> EventTimeLoad:
    """Start appending one document per leader: its ``id``, ``key`` and event time, and those of its ``follower``.

    The follower is the earliest row with the same key that is strictly later, by at most ``within``, or null
    if there is none. Ties are broken by lowest id. A follower may match many leaders, null keys never match, and
    redelivered rows are deduplicated. Rows that are not on time by ``clock`` are routed to the ``set_aside`` index.

    Leaders are written every ``settle_every`` of event time, which defaults to ``within``. A shorter interval
    reduces latency, but each follower is buffered in ``1 + within / settle_every`` windows.
    """
    end_folder = get_end_of_input_folder(store.spark, checkpoint)
    slide = settle_every or within
    columns = [field(name) for name in (id, key, clock.event)]
    sentinel_stream = end_folder.stream()

    def prepare_side(stream: DataFrame, is_leader: bool) -> DataFrame:
        return clock.on_time(stream, sentinel_stream).select(
            *columns, F.lit(is_leader).alias("_leads"), CLOCK
        )

    window = F.window(CLOCK, format_duration(slide + within), format_duration(slide))
    windowed_df = (
        prepare_side(leaders, True)
        .union(prepare_side(followers, False))
        .withColumn("_window", window)
    )
    in_first_slide = F.unix_micros(CLOCK) - F.unix_micros("_window.start") < to_micros(
        slide
    )
    finalized_df = (
        windowed_df.filter(in_first_slide | ~F.col("_leads"))
        .groupBy("_window", "_leads", *columns)
        .count()
    )

    def join_and_load_batch(batch_df: DataFrame, label: str) -> StageResult:
        batch_df.persist()
        try:
            sides = (
                batch_df.filter(predicate).select(columns)
                for predicate in ("_leads", "NOT _leads")
            )
            join_options = {"forward": True, "strict": True, "within": within}
            slice_rows = SLICE_ROWS if batch_df.count() > SLICE_ROWS else None
            joined_df = as_of_join(
                *sides,
                [key],
                clock.event,
                [id],
                "follower",
                slice_rows=slice_rows,
                **join_options,
            )
            return load(store, joined_df, index, save_mode=SaveMode.APPEND, label=label)
        finally:
            batch_df.unpersist()

    main_load = load_each_batch(
        finalized_df,
        join_and_load_batch,
        checkpoint=f"{checkpoint}/main",
        state_partitions=state_partitions,
    )
    rejected_df = clock.set_aside(
        leaders.unionByName(followers, allowMissingColumns=True)
    )
    return EventTimeLoad(
        main_load,
        load(store, rejected_df, set_aside, checkpoint=f"{checkpoint}/set-aside"),
        end_folder,
    )
