"""Merkle manifest of a dataset: one root that commits to every row, with an inclusion proof for any row.

The rows of each group, ordered by id, are the leaves of a tree. The roots of these trees, the
subroots, are the leaves of a top tree. Digests are SHA-256 in lowercase hex, and a parent node is
the digest of its children's concatenated hex digests.

Texts are hashed map-side, so only digests are shuffled. Trees and proofs are built in blocks of
adjacent leaves, which supports arbitrarily skewed groups and any number of groups.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.octopus import expand_proofs, missing_nodes
from docferry.llm.tables import save, with_rank
from docferry.operators.joins import (
    join_salted_summary,
    salted_join,
    aggregate_with_salts,
)

# Id of the top tree, whose leaves are the subroots.
TOP_TREE_ID = -1
NODE_KEY_COLUMNS = ["tree", "level", "position"]
# Columns a manifest stores for each row, in addition to its id and group.
LEAF_COLUMNS = ["leaf", "rank", "tree", "position", "width"]
_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset, as tables in shared storage.

    ``leaves`` has one row per input row: its digest ``leaf``, its ``rank`` among all leaves, its ``tree``,
    its ``position`` in that tree and the tree's ``width`` in leaves. ``nodes`` has the ``digest`` at
    each ``tree, level, position``. ``root`` is None if there are no rows.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_trees: int
    arity: int
    id: str
    fields: Sequence[str]


def leaf_digest(values: Sequence[Column]) -> Column:
    """Hash the values as strings, prefixing each with its byte length so that the encoding is unambiguous."""

    def add_length_prefix(value: Column) -> list[Column]:
        return [
            F.coalesce(
                F.concat(F.octet_length(value).cast("string"), F.lit(":")), F.lit("-")
            ),
            value,
        ]

    return F.sha2(
        F.concat_ws(
            "",
            *(
                part
                for value in values
                for part in add_length_prefix(value.cast("string"))
            ),
        ),
        256,
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str],
    id: str = "doc_id",
    group: str = "lang",
    arity: int = 8,
    block_nodes: int = 4_096,
) -> Manifest:
    """Build a manifest that commits to the ``fields`` of every row. Leaves keep the ``id`` and ``group`` columns.

    Every ``arity`` adjacent nodes share a parent, as does any remainder, even a single node. A tree with one
    leaf has that leaf as its root. Groups are sorted as strings, in byte order. ``block_nodes`` sets how many
    nodes of a level are processed together; it does not affect the result.

    Null hashes differently from every other value, including the empty string. Null groups and ids sort first.
    Rows with the same id are ordered by digest, and each duplicate row gets its own leaf. Texts are hashed in
    full regardless of length. Other columns are ignored, and empty input gives a manifest with no leaves or root.
    """
    if arity < 2:
        raise ValueError(f"a node needs room for at least two children, not {arity}")
    if {id.lower(), group.lower()} & set(LEAF_COLUMNS):
        raise ValueError(
            f"the id and the group must not be named {', '.join(LEAF_COLUMNS)}"
        )
    hashed = docs.select(
        F.coalesce(F.concat(F.lit("="), field(group).cast("string")), F.lit("")).alias(
            "group"
        ),
        field(id).alias("id"),
        leaf_digest([field(name) for name in fields]).alias("leaf"),
        F.struct(*map(field, dict.fromkeys([id, group]))).alias("row"),
    )
    ranked = with_rank(save(hashed), ["group", "id", "leaf"])
    groups = save(
        aggregate_with_salts(
            ranked, "group", "rank", first=F.min("rank"), width=F.count("*")
        )
    )
    n_trees, max_width = groups.agg(F.count("*"), F.max("width")).first()
    trees = with_rank(groups, ["first"]).withColumnRenamed("rank", "tree")
    positioned = join_salted_summary(ranked, trees, "group", "rank").withColumn(
        "position", F.col("rank") - F.col("first")
    )
    leaves = save(positioned.select("row", *LEAF_COLUMNS))

    leaf_nodes = leaves.select(
        "tree",
        F.lit(0).alias("level"),
        "position",
        "width",
        F.col("leaf").alias("digest"),
    )
    forest = _build_tree_levels(leaf_nodes, max_width or 0, arity, block_nodes)
    subroots = forest.filter("width = 1").select(
        F.lit(TOP_TREE_ID).cast("long"),
        F.lit(0),
        "tree",
        F.lit(n_trees).cast("long"),
        "digest",
    )
    top_tree = _build_tree_levels(
        save(subroots.toDF(*leaf_nodes.columns)), n_trees, arity, block_nodes
    )
    root = top_tree.filter("width = 1").agg(F.max("digest")).first()[0]
    return Manifest(
        _unpack_row(leaves, LEAF_COLUMNS),
        forest.union(top_tree).drop("width"),
        root,
        n_trees,
        arity,
        id,
        fields,
    )


def add_inclusion_proofs(
    manifest: Manifest, leaves: DataFrame | None = None, block_leaves: int = 2_048
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to all leaves of a manifest, or to the subset given in ``leaves``.

    A proof holds the ``left`` and ``right`` sibling digests at each level of the path to the root. Each block
    of adjacent leaves requests the nodes it cannot derive, fetches them in one join, and expands its proofs
    locally. Leaves that do not hash to the manifest's root raise an error. Duplicate leaves get the same
    proof, columns with the same name as an output are replaced, and empty input produces empty output.
    """
    leaves = manifest.leaves if leaves is None else leaves
    block = F.expr(f"rank div {block_leaves}").alias("block")
    blocks = leaves.select(
        block, "tree", "position", "width", "leaf", F.struct("*").alias("row")
    )
    # Nodes near the root are hot keys requested by every block, so the join is salted.
    requests = save(
        required_proof_nodes(manifest, blocks).select(
            "block", F.struct(*NODE_KEY_COLUMNS).alias("node")
        )
    )
    stored_nodes = manifest.nodes.select(
        F.struct(*NODE_KEY_COLUMNS).alias("node"), "digest"
    )
    proof_nodes = salted_join(requests, stored_nodes, "node", "block").select(
        "block", "node.*", "digest"
    )
    root = manifest.root
    n_trees = manifest.n_trees
    arity = manifest.arity

    def build_block_proofs(block_rows: pa.Table, nodes: pa.Table) -> pa.Table:
        digests = defaultdict(dict)
        for tree, level, position, digest in _to_tuples(
            nodes, *NODE_KEY_COLUMNS, "digest"
        ):
            digests[tree][level, position] = digest
        subroots, proofs = {}, {}
        for (tree, width), leaf_digests in _group_by_tree(block_rows, "leaf").items():
            subroots[tree], proofs[tree] = expand_proofs(
                leaf_digests, digests[tree], width, arity
            )
        computed_root, top_proofs = expand_proofs(
            subroots, digests[TOP_TREE_ID], n_trees, arity
        )
        if computed_root != root:
            raise ValueError("these leaves do not belong to the manifest")
        leaf_keys = _to_tuples(block_rows, "tree", "position")
        return pa.table(
            {
                "row": block_rows["row"],
                "subroot": [subroots[tree] for tree, _ in leaf_keys],
                "proof": pa.array(
                    [
                        proofs[tree][position] + top_proofs[tree]
                        for tree, position in leaf_keys
                    ],
                    _PROOF_TYPE,
                ),
            }
        )

    schema = f"{blocks.select('row').schema.toDDL()}, subroot string, proof array<struct<left: string, right: string>>"
    with_proofs = (
        blocks.groupBy("block")
        .cogroup(proof_nodes.groupBy("block"))
        .applyInArrow(build_block_proofs, schema)
    )
    return _unpack_row(
        with_proofs.withColumn("root", F.lit(root).cast("string")),
        ["subroot", "root", "proof"],
    )


def verify_copy(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Return every leaf with its proof, the ``folded_root`` of its row in ``copy_df``, and a ``verified`` flag.

    Rows are matched by id with null-safe equality. If several share an id, an unchanged row is preferred, then
    the one with the smallest digest. A leaf with no matching row has a null folded root and is not verified.
    Rows with no matching leaf are omitted; they change the root of the copy's own manifest. Other columns are ignored.
    """

    def make_join_key(*values: Column) -> Column:
        return F.struct(
            *(value.alias(f"part_{i}") for i, value in enumerate(values))
        ).alias("key")

    id, copy_digest = F.col("id"), F.col("presented")
    digest = leaf_digest([field(name) for name in manifest.fields])
    hashed_copy = save(
        copy_df.select(
            field(manifest.id).alias("id"), digest.alias("presented")
        ).distinct()
    )
    leaves = manifest.leaves.select(
        field(manifest.id).alias("id"), "leaf", "rank", F.struct("*").alias("row")
    )
    expected = leaves.withColumn("key", make_join_key(id, F.col("leaf")))
    actual = hashed_copy.select(make_join_key(id, copy_digest), copy_digest)
    joined = save(salted_join(expected, actual, "key", "rank", "left").drop("key"))
    unmatched = (
        joined.filter(copy_digest.isNull())
        .drop("presented")
        .withColumn("key", make_join_key(id))
    )
    changed = salted_join(
        unmatched,
        hashed_copy.groupBy(make_join_key(id)).agg(
            F.min(copy_digest).alias("presented")
        ),
        "key",
        "rank",
        "left",
    )
    resolved = save(
        joined.filter(copy_digest.isNotNull())
        .unionByName(changed.drop("key"))
        .select("row", "presented")
    )
    with_proofs = add_inclusion_proofs(manifest, _unpack_row(resolved, ["presented"]))
    with_roots = with_proofs.withColumn(
        "folded_root", folded_root(copy_digest, F.col("proof"))
    ).drop("presented")
    return with_roots.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def required_proof_nodes(manifest: Manifest, blocks: DataFrame) -> DataFrame:
    """Return the ``tree, level, position`` of the proof nodes that each ``block`` cannot derive from its own leaves."""
    n_trees, arity = manifest.n_trees, manifest.arity
    schema = pa.schema(
        {
            "block": pa.int64(),
            "tree": pa.int64(),
            "level": pa.int32(),
            "position": pa.int64(),
        }
    )

    def build_node_requests(block_rows: pa.Table) -> pa.Table:
        trees = _group_by_tree(block_rows, "position")
        trees[TOP_TREE_ID, n_trees] = [tree for tree, _ in trees]
        requests = [
            dict(
                zip(
                    schema.names,
                    (block_rows["block"][0].as_py(), tree, *node),
                    strict=True,
                )
            )
            for (tree, width), known_positions in trees.items()
            for node in missing_nodes(known_positions, width, arity)
        ]
        return pa.Table.from_pylist(requests, schema)

    leaf_positions = blocks.select("block", "tree", "position", "width")
    return leaf_positions.groupBy("block").applyInArrow(
        build_node_requests, "block long, tree long, level int, position long"
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _build_tree_levels(
    nodes: DataFrame, max_width: int, arity: int, block_nodes: int
) -> DataFrame:
    """Return ``nodes`` and all levels above them. Each shuffle groups enough nodes to hash several levels."""
    n_levels = max(1, round(math.log(block_nodes, arity)))
    block_size = arity**n_levels
    all_nodes = nodes
    level = 0
    while max_width > 1:
        block_start = (F.col("position") - F.col("position") % block_size).alias(
            "first"
        )
        digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
            "digest"
        ].alias("digests")
        frontier = nodes.filter((F.col("level") == level) & (F.col("width") > 1))
        blocks = frontier.groupBy("tree", "level", "width", block_start).agg(digests)
        blocks = blocks.select(
            "tree",
            F.array(F.struct("level", "first", "width", "digests")).alias("layers"),
        )
        for _ in range(n_levels):
            blocks = blocks.withColumn(
                "layers",
                F.array_append(
                    "layers", _parent_nodes(F.element_at("layers", -1), arity)
                ),
            )
        layers = blocks.select(
            "tree", F.inline(F.array_compact(F.slice("layers", 2, n_levels)))
        )
        exploded = layers.select("*", F.posexplode("digests").alias("place", "digest"))
        nodes = save(
            exploded.selectExpr(
                "tree", "level", "first + place AS position", "width", "digest"
            )
        )
        all_nodes = all_nodes.union(nodes)
        level = level + n_levels
        max_width = -(-max_width // block_size)
    return all_nodes


def _parent_nodes(layer: Column, arity: int) -> Column:
    """Return the parents of a block's nodes on one level, or null if that level is the root."""
    starts = F.sequence(F.lit(1), F.size(layer["digests"]), F.lit(arity))
    digests = F.transform(
        starts,
        lambda start: F.sha2(
            F.array_join(F.slice(layer["digests"], start, arity), ""), 256
        ),
    )
    parents = F.struct(
        (layer["level"] + 1).alias("level"),
        F.call_function("div", layer["first"], F.lit(arity)).alias("first"),
        F.call_function("div", layer["width"] + arity - 1, F.lit(arity)).alias("width"),
        digests.alias("digests"),
    )
    return F.when(layer["width"] > 1, parents)


def _unpack_row(df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Flatten the ``row`` struct, which protects the caller's columns from name collisions, and append ``extra_cols``."""
    row_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in row_cols), *extra_cols
    )


def _group_by_tree(leaves: pa.Table, value_col: str) -> dict:
    """Group leaves by ``tree, width``, mapping each position to its value in ``value_col``."""
    trees = defaultdict(dict)
    for tree, width, position, value in _to_tuples(
        leaves, "tree", "width", "position", value_col
    ):
        trees[tree, width][position] = value
    return trees


def _to_tuples(table: pa.Table, *names: str) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in names), strict=True))
