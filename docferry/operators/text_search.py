"""Full-text search over the documents of a dump, with BM25 scoring."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.json_values import extract_nested_strings
from docferry.operators.dumps import DOCUMENT, DOCUMENT_KEY, parse_documents
from docferry.session import materialize
from docferry.sources.store import Params

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of letters, digits and combining marks."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def search(dump: DataFrame, params: Params) -> DataFrame:
    """Return all matching documents as ``index_name, document_id, score, n_terms_matched, doc_source``.

    ``params["q"]`` is the query text. ``fields`` is an optional comma-separated list of top-level
    fields to search, defaulting to all. Strings nested at any depth are included. If ``operator``
    is ``and``, a document must contain every query term; otherwise any term matches. Term
    statistics are computed per index.

    Each document is parsed once and reduced to its length and query term frequencies.
    Only matching documents retain their source text in the deduplication shuffle.
    """
    query_tokens = F.array_distinct(words(F.lit(params["q"])))
    terms = dump.sparkSession.range(1).select(query_tokens).first()[0]
    mode = params.get("operator", "or").lower()
    if not terms or mode not in ("and", "or"):
        raise ValueError("a search needs a word in q, and an operator of 'and' or 'or'")
    term_indices = range(len(terms))
    min_matches = len(terms) if mode == "and" else 1

    term_freqs_df = materialize(
        _compute_term_frequencies(dump, terms, params.get("fields"), min_matches)
    )
    index_stats_df = term_freqs_df.groupBy("index_name").agg(
        F.count("*").alias("n_docs"),
        F.avg("length").alias("mean_length"),
        F.array(*[F.count_if(F.col("counts")[i] > 0) for i in term_indices]).alias(
            "n_holding"
        ),
    )
    matches_df = term_freqs_df.filter(F.col("n_terms_matched") >= min_matches)
    return matches_df.join(materialize(index_stats_df), "index_name").select(
        "index_name",
        "document_id",
        reduce(operator.add, map(_term_score, term_indices)).alias("score"),
        "n_terms_matched",
        "doc_source",
    )


def _compute_term_frequencies(
    dump: DataFrame, terms: list[str], fields: str | None, min_matches: int
) -> DataFrame:
    document = F.col(DOCUMENT)
    tokens = F.col("words")
    counts = F.col("counts")
    if fields:
        values = F.array(*[document[name.strip()] for name in fields.split(",")])
    else:
        values = F.map_values(document)
    term_freqs = [
        F.size(tokens) - F.size(F.array_remove(tokens, term)) for term in terms
    ]
    term_freqs_df = (
        parse_documents(dump)
        .withColumn("words", words(F.concat_ws(" ", extract_nested_strings(values))))
        .withColumn("counts", F.array(*term_freqs))
        .withColumn("n_terms_matched", F.size(F.array_remove(counts, 0)))
    )
    return term_freqs_df.select(
        *DOCUMENT_KEY,
        F.size(tokens).alias("length"),
        counts,
        "n_terms_matched",
        F.when(F.col("n_terms_matched") >= min_matches, F.col("_source")).alias(
            "doc_source"
        ),
    ).distinct()


def _term_score(place: int) -> Column:
    term_freq = F.col("counts")[place]
    doc_freq = F.col("n_holding")[place]
    idf = F.log1p((F.col("n_docs") - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / F.col("mean_length"))
    return idf * term_freq * (K1 + 1) / (term_freq + length_norm)
