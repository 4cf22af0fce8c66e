from __future__ import annotations

import hashlib
import json
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import Any

import pytest
from pyspark.sql import functions as F

from docferry.functions.documents import (
    cast_all_to_string,
    document_digest,
    drop_reserved_column,
    fingerprint,
    row_hash,
)
from docferry.functions.temporal import temporal_to_millis
from docferry.jobs.loading import documents
from docferry.jobs.reconciling.comparisons import row_fingerprint
from docferry.operators.nesting import nest_children
from docferry.session import session_settings
from tests.support import assert_same_rows, records, read_table_records


def as_json(value: Any) -> str:
    """Serialize a value to the document JSON format, as a pure-Python reference implementation."""
    if isinstance(value, dict):
        fields = [
            f"{as_json(name)}:{as_json(item)}"
            for name, item in value.items()
            if item is not None
        ]
        return "{" + ",".join(fields) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    if isinstance(value, datetime):
        return as_json(value.isoformat(timespec="milliseconds").replace("+00:00", "Z"))
    if isinstance(value, date):
        return as_json(value.isoformat())
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\(?:u(....)|.)",
        lambda match: f"\\u{match[1].upper()}" if match[1] else match[0],
        text,
    )


def as_text(value: Any) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Decimal):
        return f"{value:.18f}"
    if isinstance(value, datetime):
        naive_utc = value.astimezone(UTC).replace(tzinfo=None)
        return naive_utc.isoformat(" ", "microseconds").rstrip("0").removesuffix(".")
    return None if value is None else str(value)


def test_drops_only_exact_reserved_column_name(spark):
    df = spark.sql(
        "SELECT 1 AS _index, 2 AS _INDEX, named_struct('_index', 3) AS inner, 4 AS `a.b`"
    )
    assert records(drop_reserved_column(df)) == [
        {"_INDEX": 2, "inner": {"_index": 3}, "a.b": 4}
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_temporal_to_millis_converts_nested_values_in_any_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.sql("""
            SELECT TIMESTAMP '1969-12-31 23:59:59.999999Z' AS `just.before`,
                   TIMESTAMP_NTZ '2025-03-09 02:30:00.000999' AS skipped_hour,
                   map('k', array(named_struct('a.b', DATE '9999-12-31'), NULL), 'none', NULL) AS deep,
                   map(DATE '1970-01-02', 'x') AS by_day,
                   CAST(NULL AS struct<day: date>) AS absent
            """)
        assert records(temporal_to_millis(df)) == [
            {
                "just.before": -1,
                "skipped_hour": 1_741_487_400_000,
                "deep": [("k", [{"a.b": 253_402_214_400_000}, None]), ("none", None)],
                "by_day": [(86_400_000, "x")],
                "absent": None,
            }
        ]


def test_casts_all_columns_to_string(spark, data_dir):
    actual = records(documents.cast_all_to_string(spark, data_dir))
    for row in actual:
        if row["double_datum"] is not None:
            row["double_datum"] = str(float(row["double_datum"]))
    source = read_table_records(data_dir, "source_rows")
    assert_same_rows(actual, [tuple(map(as_text, row.values())) for row in source])


def test_decimals_avoid_scientific_notation_without_ansi_mode(spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        zero_df = spark.sql("SELECT CAST(0 AS decimal(38,18)) AS zero")
        assert_same_rows(cast_all_to_string(zero_df), [("0." + "0" * 18,)])


def test_serializes_rows_to_json(spark, data_dir):
    expected = [
        (row["node_id"], as_json(row))
        for row in read_table_records(data_dir, "nested_docs")
    ]
    assert_same_rows(documents.rows_to_json(spark, data_dir), expected)


def test_fingerprint_is_sha512_of_json_with_sorted_keys(spark, data_dir):
    expected = [
        (
            *row.values(),
            hashlib.sha512(as_json(dict(sorted(row.items()))).encode()).hexdigest(),
        )
        for row in read_table_records(data_dir, "breeds")
    ]
    assert_same_rows(row_fingerprint(spark, data_dir), expected)


SIMILAR_ROWS_SQL = """
    SELECT * FROM VALUES
        ('ab', 'c', 0D, array(1), TIMESTAMP '2025-01-01 00:00:00Z'),
        ('a', 'bc', 0D, array(1), TIMESTAMP '2025-01-01 00:00:00Z'),
        ('a', NULL, 0D, array(1), NULL), (NULL, 'a', 0D, array(1), NULL), ('a', '', 0D, array(1), NULL),
        ('a', NULL, -0D, array(1), NULL), ('a', NULL, double('NaN'), array(1), NULL),
        ('a', NULL, NULL, array(1, NULL), NULL), ('a', NULL, NULL, array(NULL, 1), NULL),
        ('a', NULL, NULL, array(), NULL), ('a', NULL, NULL, NULL, NULL),
        ('ab', 'c', 0D, array(1), TIMESTAMP '2025-01-01 00:00:00.0009Z')
    AS rows(first, second, number, items, moment)
"""


def test_document_digest_distinguishes_same_rows_as_fingerprint(spark):
    df = spark.sql(SIMILAR_ROWS_SQL)
    hashes_df = df.select(
        fingerprint(df.columns).alias("slow"), document_digest(df.schema).alias("fast")
    )
    distinct_counts = [
        hashes_df.select(cols).distinct().count()
        for cols in (["slow"], ["fast"], ["slow", "fast"])
    ]
    assert distinct_counts == [11, 11, 11]


def test_row_hash_distinguishes_same_rows_as_grouping(spark):
    df = spark.sql(SIMILAR_ROWS_SQL)
    assert (
        df.select(row_hash(df.schema)).distinct().count() == df.distinct().count() == 11
    )
    maps_df = spark.sql(
        "SELECT explode(array(map(1, 2, 3, 4), map(3, 4, 1, 2), map(1, 4, 3, 2))) AS pairs"
    )
    assert maps_df.select(row_hash(maps_df.schema)).distinct().count() == 2


def test_nest_children_is_lazy_and_returns_one_document_per_parent_across_partitions(
    spark,
):
    parents = spark.sql("SELECT id AS parent, 'p' || id AS name FROM range(3)")
    parent_key = F.when(F.col("id") < 90, 0).when(F.col("id") < 95, 1)
    children = spark.range(0, 100, numPartitions=4).select(
        parent_key.cast("long").alias("parent"), "id"
    )
    nest_children(
        parents,
        children.filter(F.raise_error("read too early").isNull()),
        "parent",
        "children",
    )
    nested_rows = records(nest_children(parents, children, "parent", "children"))
    actual = [
        (row["name"], [child["id"] for child in row["children"]]) for row in nested_rows
    ]
    assert_same_rows(
        actual, [("p0", list(range(90))), ("p1", list(range(90, 95))), ("p2", [])]
    )
