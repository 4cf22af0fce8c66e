from __future__ import annotations

from docferry.llm import queries
from docferry.llm.line_dedup import remove_boilerplate
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_physical_plan,
)


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    cleaned = queries.texts_without_boilerplate(spark, sample_dir)
    assert_matches_reference_sql(queries.texts_without_boilerplate, cleaned, sample_dir)
    assert "Python" not in get_physical_plan(cleaned)


def test_removes_lines_by_distinct_site_count(spark):
    rows = [
        (1, "menu\nown one\n\n  menu\t\nsite footer", "a", "own one\n\nsite footer", 2),
        (2, "menu\r\nown two\n", "", "own two\n", 1),
        (3, "menu", "c", "", 1),
        (3, "own three\nmenu\npair", "c", "own three\npair", 1),
        (None, "pair\nmenu\n", None, "pair\n", 1),
        (5, "pair\n\n", "a", "pair\n\n", 0),
        *[(6, "site footer", "a", "site footer", 0)] * 50,
    ]
    ids, texts, sites, expected_texts, removed_counts = zip(*rows, strict=True)
    cleaned = remove_boilerplate(
        with_clashing_columns(documents(spark, texts, ids, sources=sites)), min_sites=3
    )
    expected = [
        (*row, "stray", "stray")
        for row in zip(ids, expected_texts, removed_counts, strict=True)
    ]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_removed", "row", "unwanted"), expected
    )


def test_keep_mirrors_preserves_mirrored_pages(spark):
    page = "first half\n\nsecond half\nmenu\n"
    texts = [page, page, page, "own words\nmenu", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, sources=["a", "b"] + ["c"] * (len(texts) - 2))
    assert (
        remove_boilerplate(docs, min_sites=3).filter("doc_id = 0").first()["text"]
        == "\n"
    )
    expected = (
        [(page, 0)] * 3 + [("own words", 1)] + [(text, 0) for text in EDGE_CASE_TEXTS]
    )
    assert_same_rows(
        remove_boilerplate(docs, min_sites=3, keep_mirrors=True).select(
            "text", "n_removed"
        ),
        expected,
    )


def test_falls_back_to_exact_counts_near_threshold(spark):
    """With so few registers, the sketch alone would misclassify many of these lines."""
    site_counts = range(170, 231)
    texts = [
        "\n".join(f"on {n_sites} sites" for n_sites in site_counts if site < n_sites)
        for site in range(230)
    ]
    docs = documents(spark, texts, sources=list(map(str, range(230))))
    cleaned = remove_boilerplate(docs, min_sites=200, precision=7)
    assert cleaned.filter("doc_id = 0").first()["text"] == "\n".join(
        f"on {n_sites} sites" for n_sites in range(170, 200)
    )


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text.replace("\n", "\nmenu\n") + "\nmenu" * 100_000,
        "menu",
    ]
    sources = ["a"] * (len(texts) - 1) + ["b"]
    cleaned = remove_boilerplate(documents(spark, texts, sources=sources), min_sites=2)
    assert_same_rows(
        cleaned.select("doc_id", "text"), enumerate([*EDGE_CASE_TEXTS, long_text, ""])
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
