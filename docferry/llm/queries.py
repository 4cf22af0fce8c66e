"""Queries that run the corpus operators on a directory of tables with production settings.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.jobs.workspace import read_table
from docferry.llm import mixing, packing, pivot_search, warc
from docferry.llm.columns import text_or_empty, split_on_whitespace
from docferry.llm.fill_in_middle import fill_in_middle, restore_text
from docferry.llm.language_model import score_texts
from docferry.llm.line_dedup import remove_boilerplate
from docferry.llm.manifest import Manifest, build_manifest
from docferry.llm.near_duplicates import group_near_duplicates
from docferry.llm.personal_data import find_personal_data
from docferry.llm.quality_classifier import score_quality, train_quality_classifier
from docferry.llm.quality_rules import apply_quality_rules
from docferry.llm.topics import fit_topics, with_topics
from docferry.llm.toxicity import score_toxicity, train_toxicity_model
from docferry.operators.distribute import repartition_to_cores
from docferry.operators.stage import logger
from docferry.session import create_scratch_dir

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
# Large sources are downweighted the most, followed by large languages and then large topics.
MIXTURE_EXPONENTS = {"topic": 0.8, "lang": 0.7, "source": 0.5}
MIXTURE_SHARE = 0.6
# Favour recall: a missed toxic document costs more than a false positive.
TOXICITY_THRESHOLD = 0.3
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 75% of their five-word shingles, for deduplication."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, holding out a third of the labels for evaluation, and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    model = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(confident_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    confident_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(confident_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record metadata."""

    def parse_page_id(record_id_col: str) -> Column:
        return F.replace(record_id_col, F.lit(warc.RECORD_ID_PREFIX)).try_cast("long")

    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir, payloads=False).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the length, repetition and language-similarity quality rules to every document."""
    return apply_quality_rules(
        _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines", "n_removed")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, quantizing vectors in steps of 1/256."""
    vectors = pivot_search.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", 256
    )
    return pivot_search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and sampled flag for a balanced mixture of 60% of the tokens."""
    mixture_df = draw_balanced_mixture(_read_documents(spark, data_dir))
    return mixture_df.select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "probability",
        "sampled",
        "target_miss",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = build_training_chunks(_read_documents(spark, data_dir))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model, holding out a seventh of the corpus for evaluation, and score every document."""
    scores = score_texts(_read_documents(spark, data_dir), trains=~_in_fold(7, 2))
    return scores.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels, then score every document and list its toxic passages."""
    held_out = _in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(_read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle to every document, with digests of the transformed and restored text."""
    return fill_in_middle(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> Manifest:
    """Build a manifest of all documents, with one Merkle tree per language."""
    return build_manifest(_read_documents(spark, data_dir), DOCUMENT_FIELDS)


def draw_balanced_mixture(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``probability`` and ``sampled`` to ``docs``, balancing by ``MIXTURE_EXPONENTS``.

    A topic model is fitted unless ``docs`` already has a ``topic`` column. If the targets conflict, for example
    when each source has a single language, the source targets take precedence and a warning is logged.
    ``target_miss`` always holds the largest deviation of any value from its target share.
    """
    if "topic" in docs.columns:
        annotated_df = docs.withColumn(
            "n_tokens", F.size(split_on_whitespace(text_or_empty("text"))).cast("long")
        )
    else:
        annotated_df = with_topics(docs, fit_topics(docs))
    token_counts = mixing.aggregate_token_counts(annotated_df, list(MIXTURE_EXPONENTS))
    targets = {
        column: mixing.tempered_target(token_counts, column, exponent)
        for column, exponent in MIXTURE_EXPONENTS.items()
    }
    mixture = mixing.fit_mixture(
        token_counts, targets, MIXTURE_SHARE, last_prevails=True
    )
    if mixture.miss > mixing.CONVERGENCE_TOLERANCE:
        logger.warning(
            "the targets of the mixture contradict each other; one is missed by %.1f%%",
            100 * mixture.miss,
        )
    return mixing.sample_mixture(annotated_df, mixture).withColumn(
        "target_miss", F.lit(mixture.miss)
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and split the token ids into chunks that each fit in one training sequence."""
    return packing.tokenize_and_chunk(
        docs,
        packing.resolve_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "documents"))


def _in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
