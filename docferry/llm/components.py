"""Connected components over an edge table, or over edges defined implicitly by a pairwise match predicate."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.arrays import lengths_to_offsets
from docferry.llm.tables import save
from docferry.operators.joins import join_salted_summary, aggregate_with_salts

# Takes a tile's payloads and returns a predicate indicating which ``candidates`` match the member at index ``probe``.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
# This many edges take 4 MB, and a single task merges them faster than another shuffle round can start.
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given ``id, root`` edges, return one ``id, root`` row per node, excluding each component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star.
    The iteration count grows with the logarithm of component size, not with diameter. Both steps are
    salted to handle arbitrary degree skew. Once at most ``edges_per_task`` edges remain, a single task
    computes the same result without further shuffles.
    """
    canonical_edges = edges.select(
        F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")
    )
    edges = save(canonical_edges.filter("id != root").distinct())
    while edges.count() > edges_per_task:
        symmetric_edges = edges.union(edges.select("root", "id")).toDF(
            "node", "neighbour"
        )
        node_stats = aggregate_with_salts(
            symmetric_edges,
            "node",
            "neighbour",
            least=F.min("neighbour"),
            degree=F.count("*"),
        )
        if not node_stats.filter("least < node AND degree > 1").count():
            return edges
        reversed_edges = edges.select(
            F.col("root").alias("node"), F.col("id").alias("neighbour")
        )
        large_star = join_salted_summary(
            reversed_edges, node_stats, "node", "neighbour"
        ).select(F.col("neighbour").alias("id"), F.least("node", "least").alias("root"))
        small_star = join_salted_summary(
            large_star,
            aggregate_with_salts(large_star, "id", "root", least=F.min("root")),
            "id",
            "root",
        ).select(
            F.when(F.col("root") == F.col("least"), F.col("id"))
            .otherwise(F.col("root"))
            .alias("id"),
            F.col("least").alias("root"),
        )
        edges = save(small_star.distinct())
    return save(edges.coalesce(1).mapInArrow(_contract_to_stars, "id long, root long"))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach each tree to its smallest adjacent root and compress paths, until no edge spans two trees."""
    endpoints = [np.array([batch["id"], batch["root"]], np.int64) for batch in batches]
    nodes, node_indices = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    edges = node_indices.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch({"id": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def link_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return ``id, root`` edges that form the same components as all matching pairs within each group.

    ``members`` has ``group, id, weight`` and ``payloads`` has ``id, payload``. Pairs are never materialized:
    a task compares the members of a tile, skips those already connected, and emits one row per member.

    A group whose weight exceeds ``block_weight`` is split into blocks, with three anchors replicated to each.
    In a large group of near-duplicates almost every member matches an anchor, so the cost is linear. Only
    unmatched members, those outside the group's largest component, are then compared with all other blocks.
    """
    anchors = F.array(F.min("id"), F.max("id"), F.min_by("id", F.xxhash64("id")))
    group_stats = aggregate_with_salts(
        members,
        "group",
        "id",
        size=F.count("*"),
        blocks=_block_count(block_weight),
        anchors=anchors,
    )
    enriched_members = join_salted_summary(
        members, group_stats.filter("size > 1"), "group", "id"
    ).join(payloads, "id")
    first_pass = assign_blocks(enriched_members).withColumns(
        {"root": F.col("id"), "probes": F.lit(True)}
    )
    merged = save(_merge_tiles(first_pass, ["group", "block"], matcher))
    edges = merged.select("id", "root")
    multi_block_members = merged.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return edges
    return edges.union(
        link_unmatched_members(multi_block_members, payloads, matcher, block_weight)
    )


def assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one of its group's ``blocks``. Replicate ``anchors`` to all blocks, flagged as ``leads``."""
    is_anchor = F.array_contains("anchors", F.col("id"))
    block_ids = F.when(is_anchor, _all_block_ids("blocks")).otherwise(
        F.array(_hash_block_id("blocks"))
    )
    return members.withColumn("leads", is_anchor).withColumn(
        "block", F.explode(block_ids)
    )


def link_unmatched_members(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges found by comparing members outside each group's largest component with the whole group.

    ``members`` has ``group, id, weight, blocks`` and the ``root`` of each member's current component.
    """
    components = members.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    largest = F.max(F.struct("weight", "root"))
    n_unmatched_blocks = F.ceil((F.sum("weight") - largest["weight"]) / block_weight)
    group_stats = components.groupBy("group").agg(
        largest["root"].alias("main"), n_unmatched_blocks.alias("stray_blocks")
    )
    # Few groups are split, so replicate each summary row across all salts.
    group_stats = group_stats.filter("stray_blocks > 0").withColumn(
        "salts", F.lit(-1).cast("long")
    )
    enriched_members = join_salted_summary(members, group_stats, "group", "id").join(
        payloads, "id"
    )

    def build_assignment(
        unmatched_block: Column, block: Column, is_probe: bool
    ) -> Column:
        return F.struct(
            unmatched_block.alias("stray_block"),
            block.alias("block"),
            F.lit(is_probe).alias("probes"),
        )

    member_assignments = F.transform(
        _all_block_ids("stray_blocks"),
        lambda block_id: build_assignment(block_id, _hash_block_id("blocks"), False),
    )
    probe_assignments = F.transform(
        _all_block_ids("blocks"),
        lambda block_id: build_assignment(
            _hash_block_id("stray_blocks"), block_id, True
        ),
    )
    assignments = F.when(F.col("root") == F.col("main"), member_assignments).otherwise(
        F.concat(member_assignments, probe_assignments)
    )
    tiles = enriched_members.select("*", F.inline(assignments)).withColumn(
        "leads", F.col("probes")
    )
    merged = _merge_tiles(tiles, ["group", "stray_block", "block"], matcher)
    return merged.filter("former_root != root").select(
        F.col("former_root").alias("id"), "root"
    )


def _block_count(block_weight: int) -> Column:
    return F.ceil(F.sum("weight") / block_weight)


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _hash_block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "id"), F.col(count_col))


def _merge_tiles(
    assignments: DataFrame, tile_keys: list[str], matcher: Matcher
) -> DataFrame:
    """Merge components within each tile. ``leads`` rows sort first, and a component takes its first member's root."""
    member = F.struct(
        ~F.col("leads"), "id", "root", "weight", "blocks", "group", "probes", "payload"
    )
    tiles = (
        assignments.groupBy(*tile_keys)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("members")
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            offsets = lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            ).tolist()
            former_roots = members.field("root").to_numpy()
            payloads = members.field("payload")
            is_probe = members.field("probes").to_numpy(zero_copy_only=False)
            roots = former_roots.copy()
            for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
                merge_matches(
                    roots[start:stop],
                    int(is_probe[start:stop].sum()),
                    matcher(payloads[start:stop]),
                )
            passthrough_cols = {
                name: members.field(name)
                for name in ("group", "id", "weight", "blocks")
            }
            yield pa.record_batch(
                {**passthrough_cols, "former_root": former_roots, "root": roots}
            )

    return tiles.mapInArrow(
        merge_partition,
        "group long, id long, weight long, blocks long, former_root long, root long",
    )


def merge_matches(
    roots: np.ndarray, n_probes: int, match_fn: Callable[[int, np.ndarray], np.ndarray]
) -> None:
    """Merge ``roots`` in place by comparing each probe with later members outside its component."""
    for probe in range(min(n_probes, len(roots) - 1)):
        candidates = probe + 1 + np.flatnonzero(roots[probe + 1 :] != roots[probe])
        if len(candidates):
            matched = candidates[match_fn(probe, candidates)]
            if len(matched):
                merge_mask = (roots == roots[probe]) | np.isin(roots, roots[matched])
                roots[merge_mask] = roots[merge_mask.argmax()]
        elif (roots == roots[0]).all():
            return
