"""Tests that sessions and matches are written once final, evicted from state, and recovered after a restart."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from docferry import VerificationError
from docferry.streaming.event_time import EventClock
from docferry.streaming.matches import load_matches
from docferry.streaming.sessions import load_sessions
from tests.support import assert_same_rows, to_multiset
from tests.test_streaming import Feed

SECOND = 1_000_000
CLOCK = EventClock("event", "arrival", tolerance=timedelta(seconds=10))


class ChangeStreamHarness(Feed):
    """Test stream that accepts ``id, key, event, arrival`` rows, with times in epoch seconds."""

    def __init__(self, spark, base_dir) -> None:
        super().__init__(
            spark, base_dir, "id int, key int, event timestamp, arrival timestamp"
        )

    def send(self, stream_load, *rows: tuple) -> None:
        def to_sql_row(row_id, key, *times) -> str:
            timestamps = [
                f"timestamp_micros({'NULL' if time is None else round(time * SECOND)})"
                for time in times
            ]
            return (
                f"({row_id}, {'NULL' if key is None else key}, {', '.join(timestamps)})"
            )

        self.arrive(", ".join(to_sql_row(*row) for row in rows))
        stream_load.catch_up()

    def state(self):
        return self.landing.spark.read.format("statestore").load(
            f"{self.progress}/main"
        )


@pytest.fixture
def changes(spark, tmp_path) -> ChangeStreamHarness:
    return ChangeStreamHarness(spark, tmp_path)


def sessions(store, changes):
    settings = {
        "clock": CLOCK,
        "set_aside": "aside",
        "checkpoint": str(changes.progress),
        "state_partitions": 2,
    }
    session_options = {
        "keys": ["key"],
        "gap": timedelta(seconds=30),
        "totals": [F.count("*").alias("n")],
    }
    return load_sessions(
        store, changes.landing.stream(), "sessions", **session_options, **settings
    )


def matches(store, changes, **match_options):
    """Start a streaming match with positive IDs as leader events and negative IDs as follower events."""
    settings = {
        "clock": CLOCK,
        "set_aside": "aside",
        "checkpoint": str(changes.progress),
        "state_partitions": 2,
    }
    streams = [
        changes.landing.stream().filter(predicate) for predicate in ("id > 0", "id < 0")
    ]
    match_options |= {"key": "key", "id": "id", "within": timedelta(seconds=100)}
    return load_matches(store, *streams, "matches", **match_options, **settings)


def test_closed_sessions_are_written_and_evicted_from_state(store, changes):
    initial_rows = [
        (1, 1, -60, -60),
        (2, 1, -30, -30),
        (3, 1, 0.000001, 0),
        *((4, key, 0, 0) for key in range(10, 30)),
    ]
    closed_sessions = [
        (1, -60_000, -30_000, 2),
        (1, 0, 0, 1),
        *((key, 0, 0, 1) for key in range(10, 30)),
    ]
    with sessions(store, changes) as stream_load:
        changes.send(stream_load, *initial_rows)
        assert changes.state().count() == 22
        changes.send(
            stream_load,
            (5, None, 60, 60),
            (6, 2, 110, 100),
            (7, 2, None, 100),
            (8, 2, 110.000001, 100),
        )
        assert_same_rows(store.read("sessions"), closed_sessions)
        assert changes.state().count() == 2
    with sessions(store, changes) as stream_load:
        changes.send(
            stream_load,
            (9, None, 90, 100),
            (9, None, 90, 100),
            (10, None, 89.999999, 100),
        )
        stream_load.finish()
    assert_same_rows(
        store.read("sessions"),
        [*closed_sessions, (None, 60_000, 90_000, 3), (2, 110_000, 110_000, 1)],
    )
    assert_same_rows(
        store.read("aside").select("id", "reason"),
        [(7, "undated"), (8, "early"), (10, "late")],
    )


def test_row_dropped_for_out_of_order_arrival_fails_verification(store, changes):
    with sessions(store, changes) as stream_load, pytest.raises(
        VerificationError, match="order of their arrival"
    ):
        changes.send(stream_load, (1, 1, 1_000, 1_000))
        changes.send(stream_load, (2, 1, 5, 5))
        stream_load.finish()


@pytest.mark.parametrize("step", [None, timedelta(seconds=30)])
def test_leaders_match_first_follower_across_restart(store, changes, step):
    def on_time(*rows):
        return [(row_id, key, time, time) for row_id, key, time in rows]

    def read_matches():
        return store.read("matches").select(
            "id", F.col("follower.id").alias("follower")
        )

    initial_rows = on_time(
        (1, 1, -50),
        (1, 1, -50),
        (2, 1, 0),
        (-1, 1, 0),
        (-2, 1, 100),
        (-3, 1, 100),
        (-3, 1, 100),
    )
    initial_rows += on_time((3, 2, 0), (-4, 2, 100.000001), (4, None, 0), (-5, None, 1))
    with matches(store, changes, settle_every=step) as stream_load:
        changes.send(
            stream_load,
            *initial_rows,
            *on_time((5, 3, 1_099), (-6, 4, 1_099)),
            (6, 3, 900, 1_099),
        )
        assert_same_rows(read_matches(), [(1, -1), (2, -3), (3, None), (4, None)])
        assert {row[0] for row in changes.state().select("key.id").collect()} == {5, -6}
    with matches(store, changes, settle_every=step) as stream_load:
        changes.send(
            stream_load,
            *on_time((5, 3, 1_099), (-7, 3, 1_199), (7, 4, 1_200)),
            (8, 4, 1_089, 1_099),
        )
        stream_load.finish()
    assert_same_rows(
        read_matches(),
        [(1, -1), (2, -3), (3, None), (4, None), (5, -7), (7, None), (8, -6)],
    )
    assert_same_rows(store.read("aside").select("id", "reason"), [(6, "late")])


def test_pending_rows_of_hot_key_are_spread_across_state_partitions(store, changes):
    with matches(store, changes) as stream_load:
        changes.send(stream_load, *((row_id, 1, 5, 5) for row_id in range(1, 401)))
    assert max(to_multiset(changes.state().select("partition_id")).values()) < 250
