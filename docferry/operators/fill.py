"""Predict missing labels with a text classifier trained on the labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.operators.joins import salted_join, hash_bucket
from docferry.operators.text_search import words
from docferry.session import materialize

HOLDOUT_MODULUS = 5
SMOOTHING = 0.05
# Log values are summed as integer multiples of this (fixed point), so sums do not depend on row order.
PRECISION = 1e-6


def predict_labels(
    documents: DataFrame, key: str, text_col: str, label_col: str
) -> DataFrame:
    """Add ``held_out`` and ``predicted`` to every document, leaving ``label_col`` unchanged.

    A fifth of the labelled documents is held out by a hash of ``key``, so all versions of a document
    fall in the same split. Naive Bayes is trained on the rest. Its counts stay in DataFrames, so it
    scales to any number of labels and words. Each text is scored against the labels that share a word with
    it, falling back to the most frequent label if there are none. ``documents`` is read several times, so
    materialize it first.
    """
    is_labelled = field(label_col).isNotNull()
    split_df = documents.withColumn(
        "held_out", is_labelled & (hash_bucket(HOLDOUT_MODULUS, field(key)) == 0)
    )
    text_key = F.xxhash64(field(text_col))
    training_df = split_df.filter(is_labelled & ~F.col("held_out")).select(
        field(label_col).alias("label"),
        words(F.coalesce(field(text_col), F.lit(""))).alias("words"),
    )
    label_stats = materialize(
        training_df.groupBy("label").agg(
            F.count("*").alias("n_docs"), F.sum(F.size("words")).alias("n_words")
        )
    )
    majority_class = label_stats.orderBy(F.desc("n_docs"), "label").first()
    texts_df = split_df.select(
        text_key.alias("text_key"), field(text_col).alias("text")
    ).distinct()
    predictions_df = materialize(
        _predict_naive_bayes(texts_df, training_df, label_stats)
    )
    joined_df = salted_join(
        split_df.withColumn("text_key", text_key),
        predictions_df,
        "text_key",
        key,
        "left",
    )
    predicted = F.coalesce(
        "best_label", F.lit(majority_class and majority_class["label"])
    )
    return joined_df.select(*map(field, split_df.columns), predicted.alias("predicted"))


def _predict_naive_bayes(
    texts_df: DataFrame, training_df: DataFrame, label_stats: DataFrame
) -> DataFrame:
    """Pick each text's best label: score all words as unseen, then add the log-likelihood gain of the seen ones."""
    word_counts = materialize(
        training_df.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    vocab_size = word_counts.select("word").distinct().count()
    gain = F.round(F.log1p(F.col("count") / SMOOTHING) / PRECISION).cast("long")
    tokens_df = texts_df.select("text_key", words(F.col("text")).alias("words")).select(
        "text_key", F.size("words").alias("length"), F.explode("words").alias("word")
    )
    gains_df = (
        salted_join(tokens_df, word_counts, "word", "text_key")
        .groupBy("text_key", "length", "label")
        .agg((F.sum(gain) * PRECISION).alias("gain"))
    )
    unseen_log_prob = F.log(SMOOTHING / (F.col("n_words") + SMOOTHING * vocab_size))
    score = F.log("n_docs") + F.col("length") * unseen_log_prob + F.col("gain")
    candidates_by_text = salted_join(
        materialize(gains_df), label_stats, "label", "text_key"
    ).groupBy("text_key")
    return candidates_by_text.agg(
        F.min(F.struct(-score, "label"))["label"].alias("best_label")
    )


def held_out_accuracy(label_col: str) -> Column:
    """Return an aggregate expression for the holdout accuracy of the ``predict_labels`` output."""
    return F.avg(
        F.when(
            F.col("held_out"), (field(label_col) == F.col("predicted")).cast("double")
        )
    )
