"""Check that operator results are unchanged when every task that reads the corpus fails once and is retried."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docferry.llm import queries, warc
from docferry.llm.fill_in_middle import fill_in_middle
from docferry.llm.language_model import score_texts
from docferry.llm.line_dedup import remove_boilerplate
from docferry.llm.manifest import verify_copy, build_manifest
from docferry.llm.near_duplicates import group_near_duplicates
from docferry.llm.packing import pack_chunks
from docferry.llm.pivot_search import top_inner_products
from docferry.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality_classifier,
)
from docferry.llm.tables import save
from docferry.llm.toxicity import score_toxicity, train_toxicity_model
from docferry.session import create_scratch_dir
from tests.llm.corpora import documents, apply_random_edits, prose
from tests.support import assert_same_rows
from tests.test_retries import fail_first_task_attempt


def archived(docs):
    archive_dir = create_scratch_dir(docs.sparkSession, "archives")
    warc.write_archives(
        docs, archive_dir, id="doc_id", url="source", html="text", archive_bytes=20_000
    )
    return warc.read_archives(docs.sparkSession, archive_dir).drop(
        "archive", "offset", "date"
    )


def scored(docs):
    return score_texts(docs, F.col("doc_id") % 3 > 0).withColumn(
        "score", F.round("score", 6)
    )


def packed(docs):
    return pack_chunks(queries.build_training_chunks(docs))


def classified(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = train_quality_classifier(
        docs,
        labels,
        training=TrainingConfig(steps=6, steps_per_round=3, shard_examples=20),
    )
    return score_quality(docs, model).withColumn("score", F.round("score", 9))


def searched(docs):
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(hash(text) % 50, hash(source) % 50) AS embedding"
    )
    return top_inner_products(vectors, vectors, k=2, block_rows=20)


def judged(docs):
    labels = docs.select(
        "doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")
    )
    return score_toxicity(docs, train_toxicity_model(docs, labels))


def audited(docs):
    return verify_copy(
        build_manifest(docs, queries.DOCUMENT_FIELDS, group="source"), docs
    )


OPERATORS = [
    group_near_duplicates,
    remove_boilerplate,
    queries.draw_balanced_mixture,
    fill_in_middle,
]


@pytest.mark.parametrize(
    "operator",
    [*OPERATORS, archived, scored, packed, classified, searched, judged, audited],
)
def test_results_are_unchanged_after_task_retries(spark, operator):
    texts = [
        apply_random_edits(prose(seed % 20), seed % 2, seed) + "\nfooter"
        for seed in range(60)
    ]
    docs = save(documents(spark, texts, sources=[f"site{i % 7}" for i in range(60)]))
    assert_same_rows(operator(fail_first_task_attempt(docs)), operator(docs))
