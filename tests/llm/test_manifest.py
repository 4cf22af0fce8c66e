from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docferry.llm.manifest import (
    verify_copy,
    build_manifest,
    required_proof_nodes,
    add_inclusion_proofs,
)
from docferry.llm.octopus import expand_proofs, missing_nodes
from docferry.llm.queries import DOCUMENT_FIELDS
from docferry.llm.tables import save, with_rank
from docferry.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_same_rows, to_multiset, records


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in DOCUMENT_FIELDS]
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [
                sha256_hex(*nodes[start : start + arity])
                for start in range(0, len(nodes), arity)
            ]
        )
    return levels


def build_merkle_proof(
    levels: list[list[str]], position: int, arity: int
) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        start = position - position % arity
        steps.append(
            (
                "".join(nodes[start:position]),
                "".join(nodes[position + 1 : start + arity]),
            )
        )
        position //= arity
    return steps


def build_reference_proofs(rows: list[dict], arity: int = 8) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each row, using full in-memory Merkle trees."""
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    ):
        groups[row["lang"] is not None, (row["lang"] or "").encode()].append(row)
    sorted_groups = [groups[key] for key in sorted(groups)]
    subtrees = [
        build_merkle_levels(list(map(leaf_of, group)), arity) for group in sorted_groups
    ]
    top_tree = build_merkle_levels([tree[-1][0] for tree in subtrees], arity)
    return [
        (
            row["doc_id"],
            leaf_of(row),
            tree[-1][0],
            top_tree[-1][0],
            build_merkle_proof(tree, position, arity)
            + build_merkle_proof(top_tree, n, arity),
        )
        for n, (group, tree) in enumerate(zip(sorted_groups, subtrees, strict=True))
        for position, row in enumerate(group)
    ]


def collect_proofs(proofs_df) -> list[tuple]:
    rows = records(proofs_df.select("doc_id", "leaf", "subroot", "root", "proof"))
    return [
        (*list(row.values())[:4], [tuple(step.values()) for step in row["proof"]])
        for row in rows
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with null and duplicate IDs, group sizes around powers of the arity, and keys that sort differently in UTF-16."""
    sizes = {
        "en": 150,
        None: 9,
        "": 8,
        "Z": 1,
        "é": 64,
        "～": 2,
        "🙂": 65,
        **{f"l{n}": 1 for n in range(12)},
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2_000_000,
        *["same"] * 40,
        *(f"text {n}" for n in range(len(langs) - 48)),
    ]
    ids = [None, None, -1, 3, 3, 3, 4, 5, *[6] * 40, *range(len(langs), 48, -1)]
    return save(
        documents(spark, texts, ids, langs, [None, "a:b"] * (len(langs) // 2) + ["-"])
    )


@pytest.fixture(scope="module")
def manifest(docs):
    return build_manifest(with_clashing_columns(docs), DOCUMENT_FIELDS)


@settings(deadline=None, database=None)
@given(st.integers(1, 200), st.integers(2, 9), st.data())
def test_missing_nodes_are_sufficient_and_minimal(n_leaves, arity, data):
    levels = build_merkle_levels([sha256_hex(str(i)) for i in range(n_leaves)], arity)
    known_leaves = {
        position: levels[0][position]
        for position in data.draw(st.sets(st.integers(0, n_leaves - 1), min_size=1))
    }
    requested = list(missing_nodes(known_leaves, n_leaves, arity))
    fetched = {
        (level, position): levels[level][position] for level, position in requested
    }
    assert len(fetched) == len(requested)
    expected = levels[-1][0], {
        position: build_merkle_proof(levels, position, arity)
        for position in known_leaves
    }
    assert expand_proofs(known_leaves, fetched, n_leaves, arity) == expected
    covered_leaves = [
        leaf
        for level, position in requested
        for leaf in range(n_leaves)
        if leaf // arity**level == position
    ]
    assert sorted([*covered_leaves, *known_leaves]) == list(range(n_leaves))


def test_proofs_match_in_memory_reference(docs, manifest):
    assert_same_rows(
        collect_proofs(add_inclusion_proofs(manifest)),
        build_reference_proofs(records(docs)),
    )


def test_proofs_match_reference_with_small_blocks_and_shuffle_joins(spark, docs):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        proofs = collect_proofs(
            add_inclusion_proofs(
                build_manifest(docs, DOCUMENT_FIELDS, arity=3, block_nodes=9),
                block_leaves=7,
            )
        )
    assert_same_rows(proofs, build_reference_proofs(records(docs), arity=3))


def test_builds_proofs_for_leaf_subset_and_rejects_forged_leaves(docs, manifest):
    subset = manifest.leaves.filter("doc_id % 7 = 0")
    expected = [
        row
        for row in build_reference_proofs(records(docs))
        if row[0] is not None and row[0] % 7 == 0
    ]
    assert_same_rows(
        collect_proofs(
            add_inclusion_proofs(
                manifest, subset.union(subset).withColumn("root", F.lit(1))
            )
        ),
        expected * 2,
    )
    with pytest.raises(Exception, match="do not belong"):
        add_inclusion_proofs(
            manifest, subset.withColumn("leaf", F.lit(sha256_hex("forged")))
        ).collect()


def test_block_fetches_only_boundary_nodes(manifest):
    assert required_proof_nodes(
        manifest, manifest.leaves.withColumn("block", F.lit(0).cast("long"))
    ).isEmpty()
    requests = required_proof_nodes(
        manifest, manifest.leaves.withColumn("block", F.expr("rank div 100"))
    )
    assert (
        max(to_multiset(requests).values()) == 1
        and max(to_multiset(requests.select("block")).values()) < 30
    )


def test_verify_copy_flags_only_modified_or_missing_rows(docs, manifest):
    modified_text = F.expr(
        "CASE WHEN doc_id = 3 AND text = 'one' THEN 'One' WHEN text IS NULL THEN '' ELSE text END"
    )
    copy = with_clashing_columns(
        docs.withColumn("text", modified_text).filter("NOT doc_id <=> 100")
    )
    audited = save(verify_copy(manifest, copy))
    failed = audited.filter("NOT verified").select("doc_id", F.isnull("folded_root"))
    assert_same_rows(failed, [(3, False), (None, False), (100, True)])
    assert audited.count() == docs.count()


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(spark, texts):
    docs = documents(spark, texts)
    manifest = build_manifest(docs, DOCUMENT_FIELDS)
    leaves = list(map(leaf_of, records(docs)))
    assert manifest.root == (leaves[0] if texts else None)
    audited = verify_copy(manifest, docs).select("subroot", "proof", "verified")
    assert_same_rows(audited, [(leaf, [], True) for leaf in leaves])


def test_with_rank_distributes_duplicate_keys_across_tasks(spark):
    df = save(
        spark.range(9_000).select(F.greatest(F.col("id"), F.lit(6_000)).alias("key"))
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked = with_rank(df, ["key"])
    assert_same_rows(ranked, [(max(i, 6_000), i) for i in range(9_000)])
    assert max(to_multiset(ranked.select(F.input_file_name())).values()) < 2_000
