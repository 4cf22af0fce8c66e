"""Tests for casting strings, parsing CSV and JSON, and quarantining rows. All malformed input is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docferry.functions.json_values import kind, with_json_object
from docferry.functions.text_types import ColumnSpec, parse_column_specs
from docferry.operators.quarantine import (
    load_or_quarantine,
    rejection_reason,
    cast_columns,
)
from docferry.operators.transfers import load_csv
from docferry.sources.csv_files import field_count, read_csv, split_line
from tests.support import assert_same_rows, records


def texts(spark, *values):
    return spark.range(1).select(F.explode(F.lit(list(values))).alias("text"))


@pytest.mark.parametrize(
    ("spec", "cases"),
    [
        (
            {"type": "boolean", "true_values": ["y", "1"], "false_values": ["n"]},
            {" y ": True, "1": True, "n": False, "Y": None},
        ),
        (
            {"type": "date", "formatters": ["dd/MM/yyyy", "d MMM yyyy"]},
            {
                "04/03/2025": date(2025, 3, 4),
                "4 Mar 2025": date(2025, 3, 4),
                "4/3/2025": None,
            },
        ),
        (
            {
                "type": "timestamp",
                "formatters": ["yyyy-MM-dd HH:mm"],
                "timezone_id": "Asia/Tokyo",
            },
            {
                "2025-03-04 09:00": datetime(2025, 3, 4, tzinfo=UTC),
                "2025-03-04 24:00": None,
            },
        ),
        (
            {"type": "time", "formatters": ["HH'h'mm"]},
            {"07h05": "07:05:00", "7h05": None},
        ),
        (
            {"type": "decimal", "precision": 4, "scale": 2},
            {"-99.99": Decimal("-99.99"), "100": None, "0.125": None},
        ),
        ({"type": "integer", "trim": False}, {"7": 7, " 7": None}),
        ({"type": "string", "pattern": "[a-z]+"}, {"abc": "abc", "abc\n": None}),
    ],
)
def test_casts_strings_according_to_column_spec(spark, spec, cases):
    typed_df = cast_columns(texts(spark, *cases), [ColumnSpec("text", **spec)])
    expected = [
        (value, {"text": text}, "text" if value is None else None)
        for text, value in cases.items()
    ]
    assert_same_rows(typed_df, expected)


def test_parses_column_specs_and_metadata_from_json(spark):
    specs = parse_column_specs(
        '[{"name": "text", "type": "long", "nullableValues": ["-"], "metadata": {"private": true}}]'
    )
    typed_df = cast_columns(texts(spark, "-", "5"), specs)
    assert typed_df.schema["text"].metadata == {"private": True}
    assert_same_rows(typed_df.drop("raw"), [(None, None), (5, None)])
    with pytest.raises(ValueError, match="type must be one of"):
        parse_column_specs('[{"name": "text", "type": "money"}]')


def test_quarantined_rows_are_stored_unmodified_and_counted(spark, store):
    df = spark.sql("""
        SELECT *, 'old' AS _index, TIMESTAMP '1970-01-01 00:00:00.000001Z' AS moment
        FROM VALUES (1D, 'éé'), (NULL, NULL), (double('-inf'), 'too long'), (0D, 'ééx') AS rows(size, text)
        """)
    flagged_df = df.withColumn("reason", rejection_reason(df.schema, max_bytes=4))
    report = load_or_quarantine(store, flagged_df, "docs", "rejects").report
    assert (report["records"], report["quarantined"]) == (2, 2)
    assert_same_rows(store.read("docs"), [(1.0, "éé", 0), (None, None, 0)])
    timestamp = datetime(1970, 1, 1, 0, 0, 0, 1, UTC)
    assert_same_rows(
        store.read("rejects"),
        [
            (float("-inf"), "too long", "old", timestamp, "not_finite"),
            (0.0, "ééx", "old", timestamp, "too_long"),
        ],
    )


def test_load_csv_reads_string_columns_named_by_header(spark, store, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        'Breed,size\n"Hound, \\"Tall\\"",020\n\nTerrier'
    )
    (tmp_path / "csv" / "b.csv").write_text("Breed,size\n")
    store.write(spark.range(1), "sheets")
    loaded_df = load_csv(store, str(tmp_path / "csv"), "sheets")
    assert loaded_df.dtypes == [("Breed", "string"), ("size", "string")]
    assert_same_rows(loaded_df, [('Hound, "Tall"', "020"), ("Terrier", None)])


def test_split_line_matches_csv_reader(spark, tmp_path):
    long_field = 'x\\",' * 20_000
    field_counts = {
        '"a,\\"b", c,': 3,
        '"",': 2,
        "one": 1,
        "1,2,3,4": 4,
        f'"{long_field}",2': 2,
    }
    (tmp_path / "a.csv").write_text("\n".join(["x,y,z", *field_counts]))
    lines_df = texts(spark, *field_counts)
    parsed_df = lines_df.select(
        split_line(F.col("text"), ["x", "y", "z"]).alias("row")
    ).select("row.*")
    assert_same_rows(parsed_df, read_csv(spark, str(tmp_path), ["x", "y", "z"]))
    assert_same_rows(
        lines_df.withColumn("n", field_count(F.col("text"))), field_counts.items()
    )


def test_parses_only_single_complete_json_objects(spark):
    valid = ["{}", ' {"a": [1]}\n']
    invalid = [
        "",
        "null",
        "[{}]",
        "{",
        "{}}",
        "{} {}",
        "{},{}",
        "{}]",
        '{"a":NaN}',
        "{'a':1}",
        '{"a":1,}',
    ]
    parsed_df = with_json_object(texts(spark, *valid, *invalid), "text", "fields")
    assert_same_rows(
        parsed_df.filter("fields IS NOT NULL").select("text"),
        [(text,) for text in valid],
    )


def test_fuzzed_json_parsing_matches_python_parser(spark):
    rng = random.Random(0)
    valid_json = [
        '{"a":true,"bb":[1.5,null,"x"]}',
        '{"a":{"bb":-10,"ccc":"\\u00e9\\""}}',
        "{ }",
    ]
    fuzz_tokens = ["", "", *"{}[],:\"\\ \t\f-+.e0t/'\x00\u00a0", "null", ",{}", "/**/"]

    def mutate(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(fuzz_tokens)
            + text[position + rng.randrange(2) :]
        )

    def parse_field_names(text: str) -> list[str] | None:
        try:
            document = json.loads(text)
        except json.JSONDecodeError:
            return None
        return list(document) if isinstance(document, dict) else None

    cases = {mutate(rng.choice(valid_json)) for _ in range(3_000)}
    df = spark.createDataFrame(pa.table({"text": sorted(cases)}))
    parsed_df = with_json_object(df, "text", "fields").select(
        "text", F.map_keys("fields")
    )
    assert_same_rows(parsed_df, [(text, parse_field_names(text)) for text in cases])


def test_infers_json_value_types(spark):
    expected_types = {
        "true": "boolean",
        "-9223372036854775808": "long",
        "9223372036854775808": "double",
        "1.0": "double",
        "1e2": "double",
        '"1"': "string",
        '[1, "a"]': "array",
        '{"a<(": 1}': "object",
        "null": None,
    }
    results = records(
        texts(spark, *expected_types).withColumn("kind", kind(F.parse_json("text")))
    )
    assert {row["text"]: row["kind"] for row in results} == expected_types
