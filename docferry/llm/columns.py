"""Column expressions for text, and helpers that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty(name: str) -> Column:
    return F.coalesce(field(name), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    # Splitting on a single character bypasses the regex engine, which is only needed for tabs and line breaks.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def total(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it matches no column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names.

    The struct passes through ``explode`` so the optimizer cannot inline it into each downstream reference.
    """
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, F.explode(F.array(struct_expr)))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
