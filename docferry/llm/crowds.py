"""Split large groups of near-duplicate candidates, such as pages sharing a template, without losing any edges.

Each member is compared with a few anchors from its group, including the most central member, which resolves true
near-duplicates. If few unmatched members remain, they are compared with all other members to finish the group.

Otherwise prefix filtering is applied (Xiao et al., 2008). Each member's shingles are sorted by frequency among the
anchors, so template shingles come last. Two sets can only meet the similarity threshold if they share an early shingle
with enough shingles remaining in both. Pages that share only a template are pruned and never compared.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.arrays import lengths_to_offsets, concat_ranges
from docferry.llm.components import (
    Matcher,
    connected_components,
    link_unmatched_members,
    merge_matches,
    assign_blocks,
)
from docferry.llm.odd_sketches import shingle_sets
from docferry.llm.tables import save
from docferry.operators.joins import join_salted_summary, aggregate_with_salts

N_RANDOM_ANCHORS = 5
# Run another pass only if the previous one left at most this fraction of the candidate pairs.
MIN_PAYOFF_RATIO = 0.75


def split_large_groups(
    members: DataFrame,
    texts: DataFrame,
    matcher: Matcher,
    *,
    shingle_words: int,
    min_percent: int,
    max_size: int,
    block_weight: int,
) -> tuple[list[DataFrame], DataFrame]:
    """Return ``id, root`` edge tables, plus smaller groups that contain all remaining edges of the input groups.

    ``members`` has ``id, group, weight, centrality`` and ``texts`` has ``id, payload``. Groups of up to
    ``max_size`` are left unchanged, as are larger groups in which nearly all members may really be similar.
    """
    edge_dfs = []
    small_group_dfs = []
    n_pairs = math.inf
    # Among pages sharing a template, the shortest is the most similar to all others.
    # Among edited copies, it is the one closest to the original.
    anchor_sort_keys = [F.struct("weight", "id"), F.struct(-F.col("centrality"), "id")]
    anchor_sort_keys += [
        F.xxhash64("id", F.lit(seed)) for seed in range(N_RANDOM_ANCHORS)
    ]
    group_aggs = {
        "size": F.count("*"),
        "blocks": F.ceil(F.sum("weight") / block_weight),
        "anchors": F.array(
            *(F.min_by("id", sort_key) for sort_key in anchor_sort_keys)
        ),
    }
    while True:
        large_groups = save(
            aggregate_with_salts(members, "group", "id", **group_aggs).filter(
                F.col("size") > max_size
            )
        )
        prev_n_pairs = n_pairs
        n_pairs = large_groups.agg(F.sum(F.pow("size", 2))).first()[0]
        if not n_pairs or n_pairs > MIN_PAYOFF_RATIO * prev_n_pairs:
            return edge_dfs, (
                save(reduce(DataFrame.unionByName, small_group_dfs, members))
                if small_group_dfs
                else members
            )
        enriched_members = join_salted_summary(
            members, large_groups, "group", "id", "left"
        )
        small_group_dfs.append(
            enriched_members.filter("size IS NULL").select(members.columns)
        )
        assignments = assign_blocks(
            enriched_members.filter("size IS NOT NULL").join(texts, "id")
        )
        probed = save(_probe(assignments, matcher, shingle_words, min_percent))
        edge_dfs.append(probed.select("id", "root"))
        unmatched_counts = save(_count_unmatched_members(probed))
        groups_to_resolve = unmatched_counts.filter(F.col("strays") <= max_size)
        groups_to_split = unmatched_counts.filter(F.col("strays") > max_size)
        if not groups_to_resolve.isEmpty():
            members_to_resolve = join_salted_summary(
                probed.drop("prefix"), groups_to_resolve, "group", "id"
            )
            edge_dfs.append(
                link_unmatched_members(members_to_resolve, texts, matcher, block_weight)
            )
        if groups_to_split.isEmpty():
            return edge_dfs, save(reduce(DataFrame.unionByName, small_group_dfs))
        components = connected_components(
            _possible_links(
                join_salted_summary(probed, groups_to_split, "group", "id"), min_percent
            )
        )
        regrouped = components.union(components.select("root", "root").distinct()).toDF(
            "id", "group"
        )
        members = save(regrouped.join(members.drop("group"), "id"))


def _probe(
    assignments: DataFrame, matcher: Matcher, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each member's ``root`` after anchor matching, its shingle count ``size``, and its shingle ``prefix``."""

    def probe_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("leads", "descending"), ("id", "ascending")])
        payloads = block["payload"].combine_chunks()
        roots = block["id"].to_numpy().copy()
        n_anchors = int(block["leads"].to_numpy().sum())
        merge_matches(roots, n_anchors, matcher(payloads))

        shingles, offsets = shingle_sets(payloads, shingle_words)
        sizes = np.diff(offsets)
        anchor_shingles = np.sort(shingles[: offsets[n_anchors]])
        anchor_counts = np.searchsorted(
            anchor_shingles, shingles, "right"
        ) - np.searchsorted(anchor_shingles, shingles)
        sorted_shingles = shingles[
            np.lexsort((anchor_counts, np.repeat(np.arange(len(sizes)), sizes)))
        ].view(np.int64)
        # No candidate is smaller than the shortest anchor, so every match needs at least this many shared shingles.
        min_overlap = -(-min_percent * (sizes + sizes.min()) // (100 + min_percent))
        prefix_lengths = np.minimum(
            np.minimum(sizes * (100 - min_percent) // 100, sizes - min_overlap) + 1,
            sizes,
        )
        prefix_shingles = sorted_shingles[concat_ranges(offsets[:-1], prefix_lengths)]
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths).astype(np.int32), prefix_shingles
        )
        passthrough_cols = {
            name: block[name] for name in ("group", "id", "weight", "blocks")
        }
        return pa.table(
            {**passthrough_cols, "root": roots, "size": sizes, "prefix": prefixes}
        )

    blocks = assignments.select(
        "group", "block", "id", "weight", "blocks", "leads", "payload"
    ).groupBy("group", "block")
    schema = "group long, id long, weight long, blocks long, root long, size long, prefix array<long>"
    return blocks.applyInArrow(probe_block, schema)


def _count_unmatched_members(probed: DataFrame) -> DataFrame:
    """For each group that still has multiple components, count the members outside the largest as ``strays``."""
    component_sizes = probed.groupBy("group", "root").count()
    group_stats = component_sizes.groupBy("group").agg(
        (F.sum("count") - F.max("count")).alias("strays")
    )
    # There are few large groups, so replicate each summary row across all salts.
    return group_stats.filter("strays > 0").withColumn("salts", F.lit(-1).cast("long"))


def _possible_links(probed: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate edges that link unconnected, potentially similar members via each shingle's smallest member id.

    Positional filtering: the overlap of two sets is at most what remains in each from their first shared shingle
    onward. This bounds the size of a match, so each set's size must be within the other's ``reach``.
    """
    postings = probed.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).select(
        *("id", "root", "size"),
        F.xxhash64("group", "shingle").alias("shingle"),
        F.expr(f"{100 + min_percent} * (size - place) div {min_percent} - size").alias(
            "reach"
        ),
    )
    shingle_aggs = {
        "smallest": F.min("size"),
        "widest": F.max("reach"),
        "is_open": F.min("root") != F.max("root"),
    }
    shingle_stats = aggregate_with_salts(
        postings, "shingle", "id", first=F.min("id"), **shingle_aggs
    ).filter("is_open AND smallest <= widest")
    candidates = join_salted_summary(
        postings, save(shingle_stats), "shingle", "id"
    ).filter("smallest <= reach AND size <= widest")
    return candidates.select("id", F.col("first").alias("root"))
