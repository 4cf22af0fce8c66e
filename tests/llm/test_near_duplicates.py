from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm import crowds, near_duplicates, odd_sketches, queries
from docferry.llm.components import connected_components
from docferry.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower_ascii,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, read_table_records


def shingles(text):
    tokens = words(lower_ascii(text))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def build_component_lookup(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def brute_force_clusters(texts_by_id):
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_id.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 75 * (len(shingles_by_id[a]) + len(shingles_by_id[b]) - n)
    ]
    find_root = build_component_lookup(edges)
    return [
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, doc_shingles in shingles_by_id.items()
    ]


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(sample_dir, "documents")
    }
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir), brute_force_clusters(texts)
    )


def test_handles_edge_case_texts_transitive_matches_and_threshold_pairs(spark):
    at_threshold = [numbered_words(0, 79), numbered_words(0, 104)]
    below_threshold = [numbered_words(200, 278), numbered_words(200, 304)]
    chain = [numbered_words(1000 + 10 * step, 1100 + 10 * step) for step in range(25)]
    long_text = prose(1, 60_000)
    shared_prefix_text = long_text[:100_000] + prose(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        *at_threshold,
        *below_threshold,
        *chain,
    ]
    texts += [long_text, apply_random_edits(long_text, 500, 3), shared_prefix_text]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    result = group_near_duplicates(with_clashing_columns(documents(spark, texts, ids)))
    expected = brute_force_clusters(dict(zip(ids, texts, strict=True)))
    assert_same_rows(result, expected)
    component_by_text = dict(zip(texts, (row[2] for row in expected), strict=True))
    assert (
        len({component_by_text[text] for text in at_threshold})
        == len({component_by_text[text] for text in chain})
        == 1
    )
    assert len({component_by_text[text] for text in below_threshold}) == 2


def test_splitting_large_cluster_into_blocks_preserves_components(spark):
    """The edits put many documents near the threshold, so some are connected to the cluster by only a few edges."""
    base = prose(5, 150)
    variants = [apply_random_edits(base, 1 + seed % 5, seed) for seed in range(90)]
    edited_variants = [
        apply_random_edits(variants[seed], 3, 1000 + seed) for seed in range(60)
    ]
    texts = [*variants, *edited_variants, *[base] * 100, *map(prose, range(10, 60))]
    random.Random(1).shuffle(texts)
    small_block_config = SimilarityConfig(
        sketches_per_block=8, shingles_per_block=1_500
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert_same_rows(
        group_near_duplicates(documents(spark, texts), similarity=small_block_config),
        expected,
    )


def test_finds_near_duplicates_in_templated_pages_without_all_pairs_comparison(
    spark, monkeypatch
):
    n_compared = spark.sparkContext.accumulator(0)
    exact_matcher = near_duplicates._exact_matcher(SimilarityConfig())

    def counting_matcher(payloads):
        matches = exact_matcher(payloads)
        return lambda probe, candidates: n_compared.add(len(candidates)) or matches(
            probe, candidates
        )

    monkeypatch.setattr(near_duplicates, "_exact_matcher", lambda _: counting_matcher)
    # Any two pages have a Jaccard similarity of about 0.7.
    pages = [
        f"{numbered_words(0, 165)} {numbered_words(1_000 * n, 1_000 * n + 35)}"
        for n in range(1, 4_001)
    ]
    texts = pages + [
        apply_random_edits(page, 2, seed) for seed, page in enumerate(pages[:1_000])
    ]
    result = group_near_duplicates(documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(doc_id, doc_id % 4_000) for doc_id in range(5_000)])
    assert n_compared.value < 8 * len(texts)


def test_splitting_clusters_of_variable_length_pages_near_threshold_preserves_components(
    spark,
):
    rng, texts = random.Random(4), []
    for i in range(1, 400):
        template_start = 200 * (i % 2) + rng.randrange(8)
        section_start = 500 + 20 * rng.randrange(25)
        unique_suffix = numbered_words(1_000 * i, 1_000 * i + rng.randrange(2, 30))
        texts.append(
            f"{numbered_words(template_start, template_start + 80)} {numbered_words(section_start, section_start + 12)} {unique_suffix}"
        )
    result = group_near_duplicates(
        documents(spark, texts), similarity=SimilarityConfig(texts_per_cluster=8)
    )
    assert_same_rows(result, brute_force_clusters(dict(enumerate(texts))))


def test_clusters_variants_via_original_without_exploding_shingles(spark, monkeypatch):
    """Each variant matches the original but rarely another variant. Each edited variant matches its source variant."""
    original = numbered_words(0, 150).split()

    def replace_tokens(tokens, positions, prefix):
        return [
            f"{prefix}-{position}" if position in positions else token
            for position, token in enumerate(tokens)
        ]

    variants = [
        replace_tokens(original, random.Random(n).sample(range(10, 140, 5), 4), f"c{n}")
        for n in range(300)
    ]
    edited_variants = [replace_tokens(variants[n], [4, 145], f"o{n}") for n in range(5)]
    texts = [
        " ".join(tokens)
        for tokens in (*variants[:150], original, *variants[150:], *edited_variants)
    ]
    monkeypatch.setattr(
        crowds,
        "_possible_links",
        lambda *_: pytest.fail("the shingles of a crowd were listed"),
    )
    result = group_near_duplicates(
        documents(spark, texts), similarity=SimilarityConfig(shingles_per_block=10_000)
    )
    assert_same_rows(
        result, [(doc_id, 146, 0, doc_id == 0) for doc_id in range(len(texts))]
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b = prose(1), prose(2)
    docs = documents(
        spark, [text_a, text_a, text_a, text_b, text_b, text_a], [None, 5, 5, 5, 7, 9]
    )
    result = group_near_duplicates(docs).drop("n_shingles")
    assert_same_rows(
        result, [(None, None, True), *[(5, 5, True)] * 3, (7, 5, False), (9, 5, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("n_shingles", [8, 100, 2_000])
def test_odd_sketch_estimates_at_threshold_are_within_margin(n_shingles):
    texts = []
    for pair in range(150):
        start = pair * 10_000
        texts += [
            numbered_words(start, start + n_shingles + 4),
            numbered_words(start, start + n_shingles * 3 // 4 + 4),
        ]
    sketches = odd_sketches.build_odd_sketches(
        odd_sketches.minhash_samples(*odd_sketches.shingle_sets(pa.array(texts), 5))
    )
    estimates = odd_sketches.estimate_similarity(sketches[::2], sketches[1::2])
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < SimilarityConfig().sketch_margin / 5.5
    assert odd_sketches.estimate_similarity(sketches[0], sketches[2:]).max() < 0.5


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 899)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    find_root = build_component_lookup(edges)
    expected = [
        (node, find_root(node))
        for node in {node for edge in edges for node in edge}
        if find_root(node) != node
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "id long, root long")),
        expected,
    )


@pytest.mark.parametrize("links_per_task", [0, 280, 1_000])
def test_connected_components_are_independent_of_links_per_task(spark, links_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 0), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(800, 899)),
    ]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    find_root = build_component_lookup(edges)
    expected = [
        (node, find_root(node))
        for node in {node for edge in edges for node in edge}
        if find_root(node) != node
    ]
    result = connected_components(
        spark.createDataFrame(edges, "id long, root long"), links_per_task
    )
    assert_same_rows(result, expected)
