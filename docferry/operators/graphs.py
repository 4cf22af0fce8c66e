"""Graph traversal with no depth limit, for document hierarchies and index lineage.

Both operators at least double the distance covered per iteration, so a chain of a million edges takes
at most twenty. Each iteration materializes only its changes to shared storage, which truncates the plan and
tolerates executor loss. Joins are salted because roots and hub nodes become hot keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.operators.joins import HOT_KEY_THRESHOLD, salted_join
from docferry.session import materialize, observe_metrics

# Number of unsalted joins per iteration once too few walks are active to cause skew.
LATE_JUMPS = 3


def resolve_roots(nodes: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Return the ``root_id``, ``depth`` and ``status`` of each node's ancestor chain.

    A chain is ``rooted`` if it ends at a node with a null parent, and ``orphaned`` if it ends at a node
    whose parent is missing. A chain that never ends is ``cyclic`` and has a null root and depth.
    """
    active = _init_walks(nodes, node_column, parent_column)
    finished = []
    depth_limit = 1
    while True:
        materialized, n_unfinished = _save_walks(active, depth_limit)
        finished.append(materialized.filter("status IS NOT NULL"))
        active = materialized.filter("status IS NULL")
        if not n_unfinished:
            break
        lookup = reduce(DataFrame.union, finished, active).toDF(
            "reached", "reached_next", "depth_next", "status_next"
        )
        if n_unfinished >= HOT_KEY_THRESHOLD:
            active = _extend_walks(salted_join(active, lookup, "reached", "node"))
            depth_limit = 2 * depth_limit
        else:
            for _ in range(LATE_JUMPS):
                active = _extend_walks(active.join(lookup, "reached"))
            depth_limit *= LATE_JUMPS + 1
    resolved = reduce(DataFrame.union, finished).select(
        "node", F.col("reached").alias("root_id"), F.col("depth").cast("int"), "status"
    )
    cyclic = active.select("node", F.lit("cyclic").alias("status"))
    return resolved.unionByName(cyclic, allowMissingColumns=True).withColumnRenamed(
        "node", node_column
    )


def _init_walks(nodes: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Start one walk per node. ``reached`` is ``depth`` hops above ``node``; ``status`` is null while active."""
    edges = nodes.select(
        field(node_column).alias("node"), field(parent_column).alias("parent")
    )
    parent_lookup = edges.select(
        F.col("node").alias("parent"), F.col("node").alias("found")
    )
    matched_parent = F.col("found")
    status = F.when(F.col("parent").isNull(), "rooted").when(
        matched_parent.isNull(), "orphaned"
    )
    return salted_join(edges, parent_lookup, "parent", "node", "left").select(
        "node",
        F.coalesce(matched_parent, F.col("node")).alias("reached"),
        matched_parent.isNotNull().cast("bigint").alias("depth"),
        status.alias("status"),
    )


def _extend_walks(joined: DataFrame) -> DataFrame:
    """Extend each walk by the walk of its ``reached`` node (pointer jumping). Finished walks are unchanged."""
    return joined.select(
        "node",
        F.col("reached_next").alias("reached"),
        (F.col("depth") + F.col("depth_next")).alias("depth"),
        F.col("status_next").alias("status"),
    )


def _save_walks(walks: DataFrame, depth_limit: int) -> tuple[DataFrame, int]:
    """Materialize ``walks`` and return them with the number that may still finish.

    All walks with a depth below ``depth_limit`` must have finished. A deeper chain has a node at every
    depth, so if no walk finished at ``depth_limit - 1``, all active walks are cyclic.
    """
    is_active = F.col("status").isNull()
    at_frontier = ~is_active & (F.col("depth") == depth_limit - 1)
    observed, metrics = observe_metrics(
        walks, n_open=F.count_if(is_active), n_at_edge=F.count_if(at_frontier)
    )
    materialized = materialize(observed)
    return materialized, metrics.get["n_open"] if metrics.get["n_at_edge"] else 0


def find_shortest_paths(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return every pair of distinct nodes connected by a path, with the minimum number of ``hops``.

    Once all paths of up to n hops are known, every longer path of up to 2n is a path of exactly n
    followed by a known path. Extending only that frontier avoids joining all pairs of known paths.
    """
    paths = edges.select(
        field(src_column).alias("start"),
        field(dst_column).alias("end"),
        F.lit(1).alias("hops"),
    )
    known_paths, max_hops = None, 1
    while True:
        shortest = (
            paths.filter("start <> end")
            .groupBy("start", "end")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = (
            shortest
            if known_paths is None
            else shortest.join(known_paths, ["start", "end"], "left_anti")
        )
        observed, metrics = observe_metrics(
            new_paths, n_longest=F.count_if(F.col("hops") == max_hops)
        )
        new_paths = materialize(observed)
        known_paths = new_paths if known_paths is None else known_paths.union(new_paths)
        if metrics.get["n_longest"] == 0:
            return known_paths.toDF(src_column, dst_column, "hops")
        frontier = new_paths.filter(F.col("hops") == max_hops).select(
            "start", F.col("end").alias("via")
        )
        extended = salted_join(
            frontier, known_paths.withColumnRenamed("start", "via"), "via", "start"
        )
        paths = extended.select(
            "start", "end", (F.col("hops") + max_hops).alias("hops")
        )
        max_hops *= 2
