"""Test as-of joins and version histories against brute-force results, including hot keys split into slices."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docferry.operators import sequences
from docferry.operators.as_of import as_of_join, build_version_history
from docferry.operators.merge import ChangeFeed
from docferry.session import materialize, session_settings
from tests.support import assert_same_rows, to_multiset, get_physical_plan


def table(spark, rows: list[tuple], columns: str):
    return materialize(
        spark.createDataFrame(
            pa.table(list(map(list, zip(*rows, strict=True))), columns.split())
        )
    )


def generate_events(seed: int, count: int) -> list[tuple]:
    """Generate ``(key, time, id)`` rows with a hot key, many ties, nulls and duplicates."""
    rng = random.Random(seed)
    keys = [None, *[0] * 20, *range(20)]
    times = [None, *[50] * 20, *range(-20, 100, 1 + seed)]
    rows = [
        (rng.choice(keys), rng.choice(times), event_id) for event_id in range(count)
    ]
    return rows + rows[:20]


@pytest.fixture(scope="module")
def sides(spark):
    return [
        table(spark, rows, "key time id")
        for rows in (generate_events(0, 600), generate_events(6, 80))
    ]


@pytest.mark.parametrize("slice_rows", [sequences.SLICE_ROWS, 9])
@pytest.mark.parametrize(
    ("forward", "strict", "within"),
    [(False, False, None), (False, True, 7), (True, False, 0), (True, True, None)],
)
def test_as_of_join_matches_brute_force_search(
    sides, slice_rows, forward, strict, within
):
    def find_nearest_version(key, time):
        key_versions = [
            row for row in versions if None not in (*row, key, time) and row[0] == key
        ]
        distances = {
            row: (row[1] - time) * (1 if forward else -1) for row in key_versions
        }
        candidates = [
            row
            for row, gap in distances.items()
            if strict <= gap and (within is None or gap <= within)
        ]
        nearest = (min if forward else max)(candidates, default=None)
        return nearest and dict(zip(("key", "time", "id"), nearest, strict=True))

    versions = generate_events(6, 80)
    settings = {"forward": forward, "strict": strict, "within": within}
    joined_df = as_of_join(
        *sides, ["key"], "time", ["id"], slice_rows=slice_rows, **settings
    )
    assert_same_rows(
        joined_df,
        [
            (*probe, find_nearest_version(*probe[:2]))
            for probe in generate_events(0, 600)
        ],
    )
    assert ("_slice" in get_physical_plan(joined_df)) == (slice_rows == 9)


def test_one_day_tolerance_is_24_hours_across_dst_transition(spark):
    def make_df(*times: str):
        return spark.sql(
            "VALUES " + ", ".join(f"(1, TIMESTAMP '{time}Z')" for time in times)
        ).toDF("key", "time")

    probes = make_df("2025-03-09 12:00:00", "2025-03-09 12:00:00.000001")
    versions = make_df("2025-03-08 12:00:00")
    joined_df = as_of_join(
        probes, versions, ["key"], "time", [], within=timedelta(days=1)
    ).orderBy("time")
    assert [row[0] for row in joined_df.select(F.isnotnull("version")).collect()] == [
        True,
        False,
    ]


def test_empty_inputs_follow_left_join_semantics(sides):
    probes, versions = sides
    assert (
        as_of_join(probes, versions.limit(0), ["key"], "time", ["id"])
        .filter("version IS NULL")
        .count()
        == 620
    )
    assert as_of_join(probes.limit(0), versions, ["key"], "time", ["id"]).isEmpty()


@pytest.mark.parametrize("max_cuts", [sequences.MAX_CUTS, 150])
def test_hot_key_with_identical_timestamps_is_spread_across_tasks(
    spark, monkeypatch, max_cuts
):
    monkeypatch.setattr(sequences, "MAX_CUTS", max_cuts)
    probes = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "5L AS time", "id"
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = as_of_join(
            probes, probes.filter("id < 4"), ["key"], "time", ["id"], slice_rows=100
        )
        task_row_counts = to_multiset(
            materialize(joined_df.withColumn("task", F.spark_partition_id())).select(
                "version.id", "task"
            )
        )
    hot_key_counts = [
        count for (version, _), count in task_row_counts.items() if version == 3
    ]
    assert sum(hot_key_counts) == 10_000 and max(hot_key_counts) < 10_000 / 3


@pytest.mark.parametrize("slice_rows", [sequences.SLICE_ROWS, 5])
def test_version_history_matches_sequential_replay(spark, slice_rows):
    rng = random.Random(3)
    operations = ["index", "delete", "noop", *["update"] * 30]
    texts = [None] * 9 + ["", "x"]
    changes = [
        (
            time,
            rng.randrange(3),
            change_id,
            key,
            rng.choice(operations),
            *rng.choices(texts, k=2),
        )
        for key, time, change_id in generate_events(0, 500)[:500]
    ]
    expected = []
    states = defaultdict(lambda: [None, None])
    open_versions = {}
    for time, version, change_id, key, operation, *values in sorted(
        row for row in changes if row[0] is not None
    ):
        if operation != "noop":
            open_versions.pop(key, {})[4] = time
            previous = states[key] if operation == "update" else [None, None]
            states[key] = [
                old if new is None or operation == "delete" else new
                for old, new in zip(previous, values)
            ]
        if operation in ("index", "update"):
            expected.append([change_id, key, version, time, None, *states[key]])
            open_versions[key] = expected[-1]

    changes_df = table(
        spark,
        changes + changes[::5],
        "time doc_version change_id doc_id op_type a.b text",
    )
    assert_same_rows(
        build_version_history(
            changes_df, ChangeFeed(["a.b", "text"]), "time", slice_rows
        ),
        expected,
    )
