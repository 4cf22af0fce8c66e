"""Loads that are verified by reading the index back and comparing it with the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType

from docferry.functions.documents import drop_reserved_column
from docferry.functions.schemas import INTEGRAL_TYPES, field
from docferry.functions.temporal import temporal_to_millis
from docferry.operators.extract import extract, publish
from docferry.operators.load import load
from docferry.operators.reconcile import ReconciliationResult, require_equal, verify
from docferry.sources.csv_files import read_csv
from docferry.sources.store import IndexStore, Params


def load_csv(
    store: IndexStore,
    path: str,
    index: str,
    columns: Sequence[str] | None = None,
    view: str = "csv_rows",
) -> DataFrame:
    """Overwrite ``index`` with the CSV files under ``path``, read as strings, and return the stored rows.

    Fails if any distinct row appears only in the files or only in the index.
    """
    csv_df = read_csv(store.spark, path, columns)
    publish(csv_df, view)
    written_df = load(store, view, index).rows
    stored_df = store.read(index).select(*map(field, written_df.columns))
    require_equal(written_df, stored_df)
    return stored_df


def round_trip(
    store: IndexStore, df: DataFrame, index: str, view: str = "round_trip"
) -> ReconciliationResult:
    """Overwrite ``index`` with ``df``, extract it again and compare the two.

    This is the acceptance test for a new cluster or connector: it exercises the nodes, port and TLS
    params for reads and writes and checks that all values are preserved. Temporal values are compared
    as epoch milliseconds, regardless of the type they are read back as.
    """
    load(store, df, index)
    extracted_df = extract(store, index, view).rows
    return verify(
        temporal_to_millis(drop_reserved_column(df)), temporal_to_millis(extracted_df)
    )


def extract_verified(
    store: IndexStore,
    index: str,
    source: DataFrame,
    params: Params | None = None,
    view: str = "extracted",
) -> DataFrame:
    """Extract an index that was loaded from ``source``; fail if any distinct row appears on only one side.

    Temporal values are returned as epoch milliseconds. A connector may infer narrower integer types or
    ``NullType``, so those columns are cast to the source types. It may also create no index for empty input.
    """
    expected_df = temporal_to_millis(drop_reserved_column(source))
    if expected_df.isEmpty():
        return expected_df
    actual_df = temporal_to_millis(extract(store, index, view, params=params).rows)
    for column in expected_df.schema:
        inferred_type = (
            actual_df.schema[column.name].dataType
            if column.name in actual_df.columns
            else None
        )
        if inferred_type == NullType() or (
            inferred_type in INTEGRAL_TYPES and column.dataType in INTEGRAL_TYPES
        ):
            actual_df = actual_df.withColumn(
                column.name, field(column.name).cast(column.dataType)
            )
    require_equal(expected_df, actual_df)
    return actual_df
