from __future__ import annotations

import json
import logging
import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docferry.jobs.extracting.raw_documents import ranked_text_extract
from docferry.jobs.maintaining.copies import category_fill_load
from docferry.operators.fill import predict_labels
from docferry.operators.text_search import search
from tests.support import assert_same_rows, records, read_table_records


def parse_source_fields(source: str) -> dict:
    try:
        document = json.loads(source)
    except json.JSONDecodeError:
        return {}
    return document if isinstance(document, dict) else {}


def extract_strings(value) -> list[str]:
    if isinstance(value, dict | list):
        return [
            text
            for item in (value.values() if isinstance(value, dict) else value)
            for text in extract_strings(item)
        ]
    return [value] if isinstance(value, str) else []


def tokenize(text: str) -> list[str]:
    """Split text into lowercase tokens of letters, digits and combining marks; other characters are delimiters."""
    return "".join(
        char if unicodedata.category(char)[0] in "LMN" else " " for char in text.lower()
    ).split()


def reference_scores(
    dump: list[dict], params: dict[str, str]
) -> dict[tuple[str, str], float]:
    terms = set(params["q"].lower().split())
    indexes = defaultdict(dict)
    for row in dump:
        fields = parse_source_fields(row["_source"]).items()
        texts = extract_strings(
            [
                value
                for name, value in fields
                if name in params.get("fields", name).split(",")
            ]
        )
        indexes[row["_index"]][row["_id"]] = tokenize(" ".join(texts))
    scores = {}
    for index, documents in indexes.items():
        avg_doc_length = sum(map(len, documents.values())) / len(documents)
        doc_freq = Counter(
            term for tokens in documents.values() for term in terms & set(tokens)
        )
        for doc_id, tokens in documents.items():
            matched_terms = terms & set(tokens)
            if matched_terms == terms or (
                matched_terms and params.get("operator") != "and"
            ):
                scores[index, doc_id] = sum(
                    math.log(
                        1
                        + (len(documents) - doc_freq[term] + 0.5)
                        / (doc_freq[term] + 0.5)
                    )
                    * tokens.count(term)
                    * 2.2
                    / (
                        tokens.count(term)
                        + 1.2 * (0.25 + 0.75 * len(tokens) / avg_doc_length)
                    )
                    for term in matched_terms
                )
    return scores


@pytest.mark.parametrize(
    "params",
    [
        {"q": "checkout error"},
        {"q": "Checkout ERROR error", "operator": "and"},
        {"q": "checkout error kibble", "fields": "service,title"},
    ],
)
def test_scores_match_reference_bm25(spark, data_dir, params):
    hits = records(ranked_text_extract(spark, data_dir, params))
    dump = read_table_records(data_dir, "index_docs")
    expected = reference_scores(dump, params)
    assert len(hits) == len(expected) > 0
    assert {
        (hit["index_name"], hit["document_id"]): hit["score"] for hit in hits
    } == pytest.approx(expected)
    sources = {(row["_index"], row["_id"]): row["_source"] for row in dump}
    assert all(
        hit["doc_source"] == sources[hit["index_name"], hit["document_id"]]
        for hit in hits
    )


@pytest.mark.parametrize("params", [{"q": " ?! "}, {"q": "word", "operator": "xor"}])
def test_search_rejects_empty_query_or_unknown_operator(spark, odd_dir, params):
    with pytest.raises(ValueError):
        search(spark.read.parquet(f"{odd_dir}/index_docs.parquet"), params)


def test_category_fill_preserves_labels_and_predicts_for_every_product(spark, data_dir):
    results = records(category_fill_load(spark, data_dir))
    expected = {
        (row["_index"], row["_id"], label if isinstance(label, str) else None)
        for row in read_table_records(data_dir, "index_docs")
        if row["_index"].startswith("catalog-")
        for label in [parse_source_fields(row["_source"]).get("category")]
    }
    assert_same_rows(
        [(row["index_name"], row["document_id"], row["category"]) for row in results],
        expected,
    )
    train_labels = {row["category"] for row in results if not row["held_out"]} - {None}
    assert {row["predicted"] for row in results} <= train_labels
    assert not any(row["held_out"] for row in results if row["category"] is None)


def test_held_out_accuracy_beats_majority_baseline_and_is_deterministic(
    spark, sample_dir, caplog
):
    with caplog.at_level(logging.INFO, "docferry"):
        results = records(category_fill_load(spark, sample_dir))
    labelled = [row for row in results if row["category"]]
    held_out = [row for row in labelled if row["held_out"]]
    assert len(held_out) / len(labelled) == pytest.approx(0.2, abs=0.06)
    train_ids = {row["document_id"] for row in labelled if not row["held_out"]}
    assert train_ids.isdisjoint(row["document_id"] for row in held_out)

    accuracy = sum(row["predicted"] == row["category"] for row in held_out) / len(
        held_out
    )
    baseline_accuracy = max(
        Counter(row["category"] for row in held_out).values()
    ) / len(held_out)
    assert accuracy >= baseline_accuracy + 0.25
    assert caplog.records[-1].args[0] == pytest.approx(accuracy)
    assert_same_rows(category_fill_load(spark, sample_dir), results)


def test_held_out_labels_do_not_leak_into_predictions(spark):
    df = spark.range(200).selectExpr(
        "id", "'word' || id % 2 || ' own' || id AS text", "'l' || id % 2 AS label"
    )
    baseline_df = predict_labels(df, "id", "text", "label")
    corrupted_df = baseline_df.withColumn(
        "label", F.when(F.col("held_out"), "false").otherwise(F.col("label"))
    )
    predictions_df = predict_labels(
        corrupted_df.select(df.columns), "id", "text", "label"
    )
    assert_same_rows(predictions_df.select("id", "predicted"), df.select("id", "label"))


@pytest.mark.parametrize("label", [None, "only"])
def test_prediction_is_constant_with_fewer_than_two_labels(spark, label):
    df = spark.range(20).select(
        "id", F.lit("x").alias("text"), F.lit(label).cast("string").alias("label")
    )
    assert {
        row["predicted"] for row in records(predict_labels(df, "id", "text", "label"))
    } == {label}


def test_predicts_high_cardinality_labels(spark):
    df = spark.range(6_000).selectExpr(
        "id", "'common word' || id % 300 AS text", "string(id % 300) AS label"
    )
    assert_same_rows(
        predict_labels(df, "id", "text", "label").select("id", "predicted"),
        df.select("id", "label"),
    )


def test_search_matches_nested_strings_but_not_field_names_or_numbers(spark):
    sources = [
        '{"tags": "checkout"}',
        '{"tags": ["a", "checkout"]}',
        '{"client": {"host": "eu.checkout.example"}}',
        '{"a": [{"b": ["say \\"x\\":\\ncheckout"]}]}',
        '{"checkout": {"checkout": 500}}',
    ]
    rows = [("docs", str(doc_id), 1, source) for doc_id, source in enumerate(sources)]
    dump_df = spark.createDataFrame(
        rows, "_index string, _id string, _version bigint, _source string"
    )
    assert_same_rows(
        search(dump_df, {"q": "checkout 500"}).select("document_id"), map(tuple, "0123")
    )
