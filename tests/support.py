"""Helpers for exact, order-independent comparison of Spark results with DuckDB and plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from docferry.jobs.catalog import Job, expected_sql


def comparable(value: Any) -> Any:
    """Normalize a value to a hashable form in which NaNs compare equal and aware datetimes are in UTC."""
    if isinstance(value, dict):
        return tuple((key, comparable(item)) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC)
    return value


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, using Arrow so the result does not depend on the system time zone."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable[Any]) -> Counter:
    """Normalize rows to tuples and count the occurrences of each."""
    if isinstance(rows, DataFrame):
        rows = records(rows)
    return Counter(
        comparable(tuple(row.values()) if isinstance(row, dict) else row)
        for row in rows
    )


def read_table_records(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[Any], expected: DataFrame | Iterable[Any]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert actual_counts == expected_counts, (
        f"only found: {str(list(actual_counts - expected_counts)[:3])[:1500]}\n"
        f"only wanted: {str(list(expected_counts - actual_counts)[:3])[:1500]}"
    )


def assert_matches_reference_sql(job: Job, result_df: DataFrame, data_dir: str) -> None:
    expected = run_sql(data_dir, expected_sql(job))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Return each shuffle's row count, to three significant digits. ``df`` must already have been evaluated."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", plan.getvalue()
        )
    ]
