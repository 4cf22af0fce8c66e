"""Read CSV data from files with a header or from a DataFrame of raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docferry.session import materialize
from docferry.sources.store import Params

# Matches a double-quoted field, in which a backslash escapes the next character.
QUOTED_FIELD = r'(?s)"(?:[^"\\]++|\\.)*+"'


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    params: Params | None = None,
) -> DataFrame:
    """Read all CSV files under ``path`` as string columns, skipping each file's header.

    Values are not trimmed or cast, and empty fields are null. Fields map to ``columns`` by position;
    if it is omitted, column names come from the header. Large files are read in parallel splits.
    """
    reader = spark.read.options(
        **{"header": "true", "recursiveFileLookup": "true", **(params or {})}
    )
    if columns is not None:
        reader = reader.schema(_text_schema(columns))
    return reader.csv(path)


def drop_headers_and_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header from a DataFrame of ``file_id, line_no, line_text``.

    Headers are found with a partial aggregation and removed with an anti join on the unique key
    ``file_id, line_no``, so no single task has to process an entire file.
    """
    non_blank_df = lines_df.filter(F.trim("line_text") != "")
    headers_df = materialize(
        non_blank_df.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    )
    return non_blank_df.join(headers_df, ["file_id", "line_no"], "left_anti")


def field_count(line: Column) -> Column:
    """Count the comma-separated fields in a line, ignoring commas inside quotes."""
    unquoted_text = F.when(
        line.contains('"'), F.regexp_replace(line, QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted_text)
        - F.octet_length(F.replace(unquoted_text, F.lit(",")))
        + 1
    )


def split_line(line: Column, columns: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of string fields, using the same rules as ``read_csv``."""
    return F.from_csv(line, F.lit(_text_schema(columns).toDDL()))


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
