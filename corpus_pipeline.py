"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read back,
so losing an executor recomputes at most one stage's tasks. All stages except the last return only
``DOCUMENT_COLUMNS``, and all of them accept an empty table. No stage truncates text, regardless of
length; only packing splits it, into chunks that together contain all of its tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry.jobs.workspace import read_table
from docferry.llm.line_dedup import remove_boilerplate
from docferry.llm.near_duplicates import group_near_duplicates
from docferry.llm.packing import pack_chunks
from docferry.llm.quality_rules import apply_quality_rules
from docferry.llm.queries import (
    SEQUENCE_TOKENS,
    draw_balanced_mixture,
    build_training_chunks,
)
from docferry.llm.tables import save
from docferry.operators.distribute import repartition_to_cores

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    There is no maximum length, and duplicate rows get the same result.
    """
    return (
        apply_quality_rules(repartition_to_cores(docs))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. Mirrored pages are left intact for the next stage to deduplicate.

    ``n_chars`` is recomputed for every modified text. Other rows, including null and empty texts, are unchanged.
    """
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    return (
        remove_boilerplate(docs, keep_mirrors=True)
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group, then deduplicate by ``doc_id``.

    Rows sharing an ID are ranked by text, language, source and ``n_chars``, all descending. Long texts are compared
    in full, and texts without words never match. Rows with a null ID cannot be grouped and are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    retained_ids_df = (
        group_near_duplicates(repartition_to_cores(docs))
        .filter("kept")
        .select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*map(F.desc, DOCUMENT_COLUMNS[1:]))
    )
    return (
        docs.join(retained_ids_df, "doc_id", "semi")
        .withColumn("turn", row_number)
        .filter("turn = 1")
        .drop("turn")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for a balanced mixture. Null sources and languages form their own stratum.

    Documents are weighted by word count and sampled whole, even if empty or very long. Duplicate rows share one
    sampling decision. The topics used for balancing are learned from all documents that reach this stage.
    """
    return (
        draw_balanced_mixture(repartition_to_cores(docs))
        .filter("sampled")
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token IDs and its position in a sequence.

    Null or empty text yields one end token, long text yields several chunks, and duplicate rows are each packed.
    """
    return pack_chunks(
        build_training_chunks(repartition_to_cores(docs)), SEQUENCE_TOKENS
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
