from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docferry.operators.gaps import find_counter_gaps
from docferry.operators.graphs import resolve_roots, find_shortest_paths
from docferry.session import session_settings
from tests.support import assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def walk_to_root(parents: dict[int, int | None], node: int) -> tuple:
    path = [node]
    while (parent := parents[path[-1]]) in parents:
        if parent in path:
            return node, None, None, "cyclic"
        path.append(parent)
    return node, path[-1], len(path) - 1, "rooted" if parent is None else "orphaned"


def test_resolved_roots_match_reference_traversal(spark):
    rng = random.Random(2)
    parents = {
        node: rng.choice([None, -1, *rng.choices(range(300), k=60)])
        for node in range(300)
    }
    parents |= {1000: None, **{node: node - 1 for node in range(1001, 1257)}}
    parents |= {2000 + offset: 2000 + (offset + 1) % 64 for offset in range(64)}
    nodes_df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            resolve_roots(nodes_df, "id", "parent"),
            [walk_to_root(parents, node) for node in parents],
        )


@pytest.mark.parametrize("length", [0, 3, 4, 5, 17])
def test_chain_ending_at_iteration_boundary_is_distinguished_from_cycle(spark, length):
    parents = {node: node - 1 for node in range(length)} | {
        100: 101,
        101: 100,
        102: 100,
    }
    nodes_df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert_same_rows(
        resolve_roots(nodes_df, "id", "parent"),
        [walk_to_root(parents, node) for node in parents],
    )


def test_resolves_root_of_deep_chain(spark):
    nodes_df = spark.range(5000).select(
        "id", F.nullif(F.col("id") - 1, F.lit(-1)).alias("parent")
    )
    assert_same_rows(
        resolve_roots(nodes_df, "id", "parent"),
        [(n, 0, n, "rooted") for n in range(5000)],
    )


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(80)]
    edges += [(node, node + 1) for node in range(100, 132)]
    adjacency = defaultdict(set)
    for start, end in edges:
        adjacency[start].add(end)
    expected = []
    for start in list(adjacency):
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {end for node in frontier for end in adjacency[node]} - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(start, end, hops) for end in frontier]
    with session_settings(spark, NO_BROADCAST_CONF):
        paths_df = find_shortest_paths(
            spark.createDataFrame(edges, "a int, b int"), "a", "b"
        )
    assert_same_rows(paths_df, expected)


def test_finds_gaps_across_word_and_block_boundaries(spark):
    rng = random.Random(4)
    boundaries = [0, 2**21, 2**22, 2**42, 2**42 + 2**21]
    runs = {
        run: {
            boundary + offset
            for boundary in boundaries
            for offset in range(-140, 140)
            if rng.random() < density
        }
        for run, density in enumerate([0.02, 0.5, 0.99, 1.0])
    }
    expected = []
    for run, values in runs.items():
        present = [-1, *sorted(value for value in values if value >= 0)]
        expected += [
            (run, a + 1, b - 1, b - a - 1)
            for a, b in zip(present, present[1:])
            if b > a + 1
        ]
    counters_df = spark.createDataFrame(
        [(run, n) for run in runs for n in runs[run]] * 2, "run int, n long"
    )
    assert_same_rows(find_counter_gaps(counters_df, "run", "n"), expected)
