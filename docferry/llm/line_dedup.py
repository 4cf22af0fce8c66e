"""Remove boilerplate: lines that appear on many different sites.

Raw line frequency is a poor signal, since one site may repeat a line on every page. Instead, each
line's distinct site count is estimated with a HyperLogLog sketch, which has a fixed size however
common the line is. Exact counts are computed only for lines whose estimate is close to the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.columns import (
    NON_WHITESPACE_PATTERN,
    let,
    index_range,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from docferry.llm.tables import save
from docferry.operators.joins import join_salted_summary, aggregate_with_salts

# Minimum distance from the threshold, in standard errors, for an estimate to be used without an exact count.
ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = 5,
    precision: int = 12,
    keep_mirrors: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on ``\\n`` and compared by a 64-bit hash, ignoring leading and trailing whitespace.
    Remaining lines keep their content and order. Each sketch has ``2 ** precision`` registers.

    Every line of a widely mirrored page counts as boilerplate, so all its copies would be emptied. With
    ``keep_mirrors``, a text that would lose all its words is left unchanged, so that near-duplicate
    removal can choose one copy. Texts are processed in full regardless of length.

    Every row is returned, with an empty text if all its lines are removed. Blank lines are never
    removed, and null and empty texts are unchanged. A null site is not counted, but its documents are
    still cleaned. Duplicate lines and rows do not increase the site count, and ids may be null or
    duplicated. Input columns with the same name as an output are replaced, and all others are
    preserved. Empty input produces empty output.
    """
    # The key includes the text, so rows with the same key also have the same positions to remove.
    row_key = F.xxhash64(field(id), field(text))
    lines = save(
        docs.select(
            row_key.alias("row"),
            field(site).cast("string").alias("site"),
            F.posexplode(F.transform(F.split(field(text), "\n"), _line_key)).alias(
                "position", "line"
            ),
        ).filter(F.col("line").isNotNull())
    )
    boilerplate = _find_boilerplate_lines(lines, min_sites, precision)
    key_col = unique_column_name(docs, "row")
    removals_col = unique_column_name(docs, "unwanted")
    removals = (
        join_salted_summary(lines.drop("site"), boilerplate, "line", "row")
        .groupBy(F.col("row").alias(key_col))
        .agg(F.collect_set("position").alias(removals_col))
    )
    # The removals grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    joined = docs.withColumn(key_col, row_key).join(
        save(removals).hint("shuffle_hash"), key_col, "left"
    )

    def remove_lines(text_lines: Column) -> Column:
        def build_result(cleaned_text: Column) -> Column:
            is_changed = (
                cleaned_text.rlike(NON_WHITESPACE_PATTERN)
                if keep_mirrors
                else cleaned_text.isNotNull()
            )
            return F.struct(
                F.when(is_changed, cleaned_text).otherwise(field(text)).alias(text),
                F.when(text_or_empty(text) == "", 0)
                .otherwise(F.size(text_lines))
                .cast("long")
                .alias("n_lines"),
                F.when(is_changed, F.size(removals_col))
                .otherwise(0)
                .cast("long")
                .alias("n_removed"),
            )

        remaining_lines = F.transform(
            F.array_except(index_range(F.size(text_lines)), removals_col),
            lambda i: text_lines[i],
        )
        return let(
            F.when(
                F.col(removals_col).isNotNull(), F.array_join(remaining_lines, "\n")
            ),
            build_result,
        )

    return with_struct_fields(
        joined, let(F.split(text_or_empty(text), "\n"), remove_lines)
    ).drop(key_col, removals_col)


def _line_key(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\v\f\r"))
    return let(trimmed, lambda content: F.when(content != "", F.xxhash64(content)))


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    margin = max(1.0, min_sites * ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**precision))
    # Hash the site because the sketch ignores empty strings.
    site_key = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    estimates = aggregate_with_salts(
        lines,
        "line",
        "row",
        sites=F.hll_sketch_estimate(F.hll_sketch_agg(site_key, precision)),
    )
    # Prevent a broadcast join: Spark's file-based size estimate misses the row replication from salting.
    candidates = save(estimates.filter(F.col("sites") >= min_sites - margin)).hint(
        "shuffle_hash"
    )
    is_above_margin = F.col("sites") >= min_sites + margin
    borderline = candidates.filter(~is_above_margin)
    confirmed = (
        join_salted_summary(lines, borderline.select("line", "salts"), "line", "row")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    boilerplate = candidates.filter(is_above_margin).unionByName(
        borderline.join(confirmed, "line", "semi")
    )
    return boilerplate.select("line", "salts").hint("shuffle_hash")
