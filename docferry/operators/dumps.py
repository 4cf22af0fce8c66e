"""Operators for raw index dumps: rows of ``_index, _id, _version`` and the JSON string ``_source``.

A dump may contain duplicates of a document, always with identical content. Operators project only the
values they need before deduplicating, so a large dump is never shuffled in its raw form.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.json_paths import walk_json
from docferry.functions.json_values import kind, to_json_type, with_json_object
from docferry.functions.schemas import prevent_filter_pushdown, field
from docferry.operators.distribute import repartition_to_cores
from docferry.operators.merge import get_latest_by_key

# Column holding the top-level fields of ``_source``, for the expressions passed to ``read_fields``.
DOCUMENT = "document"
DOCUMENT_KEY = ("index_name", "document_id")


def filter_by_index_pattern(dump: DataFrame, pattern: str) -> DataFrame:
    """Keep documents whose index name matches ``pattern``, where ``*`` is a wildcard."""
    like_pattern = re.sub(r"([%_\\])", r"\\\1", pattern).replace("*", "%")
    return dump.filter(F.col("_index").like(like_pattern))


def parse_documents(dump: DataFrame) -> DataFrame:
    """Rename the key columns to ``index_name, document_id`` and add ``DOCUMENT``. Does not deduplicate."""
    renamed_df = dump.withColumnsRenamed(
        dict(zip(("_index", "_id"), DOCUMENT_KEY, strict=True))
    )
    return with_json_object(repartition_to_cores(renamed_df), "_source", DOCUMENT)


def read_fields(dump: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return one row per document with its key and ``fields``, which are expressions over ``DOCUMENT``."""
    value_cols = [value.alias(name) for name, value in fields.items()]
    return parse_documents(dump).select(*DOCUMENT_KEY, *value_cols).distinct()


def count_field_kinds(dump: DataFrame) -> DataFrame:
    """Return ``index_name, field_name, value_kind, n_docs`` for top-level fields; nulls have a null ``value_kind``."""
    field_types = F.transform(
        F.map_entries(DOCUMENT),
        lambda entry: F.struct(
            entry["key"].alias("field_name"), kind(entry["value"]).alias("value_kind")
        ),
    )
    return (
        read_fields(dump, {"shape": field_types})
        .select("index_name", F.inline_outer("shape"))
        .filter(F.col("field_name").isNotNull())
        .groupBy("index_name", "field_name", "value_kind")
        .agg(F.count("*").alias("n_docs"))
    )


def discover_schemas(dump: DataFrame) -> DataFrame:
    """Infer a common type for the values of every field in every index, including rare fields.

    A field with a single type keeps it. A mix of ``long`` and ``double`` widens to ``double``, any other
    mix becomes ``string``, and a field that is always null has type ``null``.
    """
    value_types = F.sort_array(F.collect_set("value_kind"))
    field_type = (
        F.when(F.size(value_types) == 0, "null")
        .when(F.size(value_types) == 1, value_types[0])
        .when(value_types == F.array(F.lit("double"), F.lit("long")), "double")
        .otherwise("string")
    )
    non_null_count = F.when(F.col("value_kind").isNotNull(), F.col("n_docs")).otherwise(
        0
    )
    per_field = count_field_kinds(dump).groupBy("index_name", "field_name")
    return per_field.agg(
        field_type.alias("field_type"), F.sum(non_null_count).alias("n_filled")
    )


def discover_nested_paths(dump: DataFrame) -> DataFrame:
    """List all JSON paths per index, through objects and arrays at any depth, including rare ones; see ``json_paths``.

    ``value_kinds`` lists the types found at each path. ``n_values`` counts non-null values, and ``n_docs`` counts
    documents with at least one. A source that is not a single complete JSON object has no paths.
    """
    return _aggregate_paths(read_fields(dump, {"outline": _document_path_types()}))


def discover_nested_paths_from_json(
    df: DataFrame, json_col: str, index_name: str | None = None
) -> DataFrame:
    """Like ``discover_nested_paths``, but for a JSON column. Every row counts as a document, including duplicates."""
    documents = with_json_object(
        repartition_to_cores(df.select(field(json_col).alias("_source"))),
        "_source",
        DOCUMENT,
    )
    index_name_col = F.lit(index_name).cast("string").alias("index_name")
    return _aggregate_paths(
        documents.select(
            index_name_col,
            prevent_filter_pushdown(_document_path_types()).alias("outline"),
        )
    )


def _document_path_types() -> Column:
    """Return a sorted array with the path and type of each value in ``DOCUMENT``."""

    def build_entry(path: Column, type_name: Column, _: Column) -> Column:
        return F.struct(path.alias("path"), type_name.alias("type"))

    return F.sort_array(
        walk_json(F.col(DOCUMENT), build_entry, "struct<path: string, type: string>")
    )


def _aggregate_paths(documents: DataFrame) -> DataFrame:
    """Aggregate per path, counting each document at its first value to avoid shuffling ids. ``VOID`` sorts last."""

    def flag_first_occurrence(entry: Column, i: Column) -> Column:
        is_first = ~F.get("outline", i - 1)["path"].eqNullSafe(entry["path"])
        return entry.withField("is_first", is_first)

    values_df = documents.select(
        "index_name", F.inline_outer(F.transform("outline", flag_first_occurrence))
    ).filter("path IS NOT NULL")
    per_type = values_df.groupBy("index_name", "path", "type").agg(
        F.count("*").alias("n_values"), F.count_if("is_first").alias("n_docs")
    )
    json_type = to_json_type(F.col("type"))
    return per_type.groupBy("index_name", F.col("path").alias("field_path")).agg(
        F.array_join(F.sort_array(F.collect_set(json_type)), ",").alias("value_kinds"),
        *(
            F.sum(F.when(json_type.isNull(), 0).otherwise(F.col(name))).alias(name)
            for name in ("n_values", "n_docs")
        ),
    )


def find_type_conflicts(dump: DataFrame) -> DataFrame:
    """For each field with conflicting types, report how often and where each type occurs."""
    per_type = (
        count_field_kinds(dump)
        .filter(F.col("value_kind").isNotNull())
        .groupBy("field_name", "value_kind")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.count("*").alias("n_indexes"),
            F.min("index_name").alias("first_index"),
            F.max("index_name").alias("last_index"),
        )
    )
    # There are only six value types, so the collected lists stay small.
    type_stats = F.collect_list(F.struct(*per_type.columns[1:])).alias("kinds")
    per_field = per_type.groupBy("field_name").agg(type_stats)
    return per_field.filter(F.size("kinds") > 1).select("field_name", F.inline("kinds"))


def get_latest_documents(dump: DataFrame) -> DataFrame:
    """Return the latest document per id, by version and then index name, with its origin index and origin count."""
    documents = dump.select(
        F.col("_id").alias("document_id"),
        F.col("_index").alias("origin_index"),
        F.col("_version").alias("doc_version"),
        F.col("_source").alias("doc_source"),
    )
    n_origins = F.size(F.collect_set("origin_index")).cast("bigint").alias("n_origins")
    return get_latest_by_key(
        documents, ["document_id"], ["doc_version", "origin_index"], n_origins
    )
