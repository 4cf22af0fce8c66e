"""Tests that restoring a raw dump as typed indexes preserves every document and its content."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from pyspark.sql.types import ArrayType, StructType

from docferry.jobs.maintaining.copies import dump_restore
from docferry.operators import restore
from docferry.operators.restore import restore_dump
from tests.support import assert_same_rows, records, read_table_records
from tests.test_nested_paths import DUMP_SCHEMA, random_json_object


def create_dump_df(spark, *sources: str, index: str = "docs"):
    return spark.createDataFrame(
        [(index, str(doc_id), 7, source) for doc_id, source in enumerate(sources)],
        DUMP_SCHEMA,
    )


def exact(text: str):
    return json.loads(text, parse_float=Decimal)


def without_null_fields(value):
    if isinstance(value, dict):
        return {
            name: without_null_fields(item)
            for name, item in value.items()
            if item is not None
        }
    return list(map(without_null_fields, value)) if isinstance(value, list) else value


def reconstruct_json_value(value, data_type, is_json: bool = False):
    """Reconstruct the original JSON value from a typed value using only its schema."""
    if value is None:
        return None
    if isinstance(data_type, ArrayType):
        return [
            reconstruct_json_value(item, data_type.elementType, is_json)
            for item in value
        ]
    if not isinstance(data_type, StructType):
        return (
            exact(value)
            if is_json
            else Decimal(repr(value)) if isinstance(value, float) else value
        )
    non_null_fields = [
        field for field in data_type if field.metadata and value[field.name] is not None
    ]
    values = [
        reconstruct_json_value(
            value[field.name], field.dataType, field.metadata["is_json"]
        )
        for field in non_null_fields
    ]
    names = [field.metadata.get("field") for field in non_null_fields]
    return values[0] if names == [None] else dict(zip(names, values, strict=True))


def assert_sources_round_trip(store, dump_df) -> None:
    """Assert that each source document can be reconstructed from its typed row, ignoring null fields."""
    restored = {}
    for name, index in restore_dump(store, dump_df).items():
        documents_df = store.read(index)
        for row in records(documents_df):
            fields = without_null_fields(
                reconstruct_json_value(row, documents_df.schema)
            )
            assert (name, row["_id"]) not in restored
            restored[name, row["_id"]] = row["_version"], row["_unparsed"], fields
    rows = records(dump_df.distinct())
    assert len(restored) == len(rows)
    for row in rows:
        version, unparsed, fields = restored[row["_index"], row["_id"]]
        assert version == row["_version"]
        if unparsed != row["_source"]:
            assert fields == without_null_fields(exact(row["_source"]))


def test_restores_all_documents_of_all_indexes(spark, store, data_dir):
    assert_sources_round_trip(
        store, spark.read.parquet(f"{data_dir}/index_docs.parquet")
    )
    keys = {
        (row["_index"], row["_id"], row["_version"])
        for row in read_table_records(data_dir, "index_docs")
    }
    assert_same_rows(dump_restore(spark, data_dir).drop("fields"), keys)


def test_empty_dump_restores_no_rows(spark, empty_dir):
    assert dump_restore(spark, empty_dir).isEmpty()


def test_infers_lossless_type_for_each_field(spark, store):
    dump_df = create_dump_df(
        spark,
        '{"a":1,"b":9007199254740993,"c":true,"d":200,"e":[1],"f":1e3,"g":0.12345678901234567890123456789012345678}',
        '{"a":2,"b":0.5,"d":"200","e":null,"h":12345678901234567890.123456789012345678,"i":0.0000000001}',
        '{"h":1' + "0" * 37 + "}",
    )
    assert_sources_round_trip(store, dump_df)
    types = dict(store.read("docs").dtypes)
    assert [types[name] for name in "abcdefi"] == [
        *(
            "bigint",
            "decimal(17,1)",
            "boolean",
            "string",
            "array<bigint>",
            "double",
            "decimal(10,10)",
        )
    ]
    assert (
        store.read("docs").filter("_id = '1'").first()["_unparsed"]
        == records(dump_df)[1]["_source"]
    )


def test_preserves_wide_documents_colliding_names_and_unparsable_sources(spark, store):
    wide_json = json.dumps({f"field{i}": i for i in range(300)})
    colliding_json = '{"level":"a","Level":"b","_id":1,"_index":"x","":2,"a.b":3,"`":4}'
    assert_sources_round_trip(
        store,
        create_dump_df(
            spark,
            wide_json,
            colliding_json,
            "[1]",
            "{cut",
            "{}",
            '{"n":' + "9" * 50 + "}",
        ),
    )
    assert len(store.read("docs").columns) == 311


def test_indexes_keep_distinct_names_and_schemas(spark, store):
    names = ["a/b", "a-b", "A-b", "0x612f62", ".hidden", ""]
    dump_df = spark.createDataFrame(
        [(name, "1", 1, f'{{"own{i}":1}}') for i, name in enumerate(names)], DUMP_SCHEMA
    )
    restored = restore_dump(store, dump_df)
    assert [store.read(restored[name]).columns[2:-1] for name in names] == [
        [f"own{n}"] for n in range(len(names))
    ]


def test_infers_types_of_nested_objects_and_arrays(spark, store):
    dump_df = create_dump_df(
        spark,
        '{"client":{"host":"h","tls":true},"visits":[{"at":[1,2.5]},null,{}],"tags":["a"],"grid":[[1],[]]}',
        '{"client":{"Host":7,"geo":{"lat":1e0}},"visits":[],"tags":"b","grid":null,"mixed":[1,"1"]}',
    )
    assert_sources_round_trip(store, dump_df)
    assert dict(store.read("docs").dtypes[2:-1]) == {
        "client": "struct<geo:struct<lat:double>,host:string,tls:boolean,Host_:bigint>",
        "grid": "array<array<bigint>>",
        "mixed": "array<string>",
        "tags": "struct<array:array<string>,value:string>",
        "visits": "array<struct<at:array<decimal(2,1)>>>",
    }


def test_random_nested_documents_round_trip(spark, store):
    assert_sources_round_trip(
        store,
        create_dump_df(
            spark,
            *(
                json.dumps(random_json_object(random.Random(seed), 2))
                for seed in range(40)
            ),
        ),
    )


def test_map_like_and_deeply_nested_objects_remain_json_strings(spark, store):
    prices = [json.dumps({"prices": {f"sku{i}": {"n": i}}}) for i in range(1_001)]
    assert_sources_round_trip(
        store, create_dump_df(spark, *prices, '{"a":' * 40 + "1" + "}" * 40)
    )
    types = dict(store.read("docs").dtypes)
    assert (
        types["prices"] == "string"
        and types["a"].count("struct") == restore.MAX_TYPED_DEPTH - 1
    )


def test_500_indexes_with_same_schema_use_single_write(spark, store, monkeypatch):
    writes, load_routed = [], restore.load_routed
    monkeypatch.setattr(
        restore,
        "load_routed",
        lambda *args, **kwargs: writes.append(args) or load_routed(*args, **kwargs),
    )
    rows = [(f"day-{i}", "1", 1, json.dumps({"at": {"n": i}})) for i in range(500)]
    (schema_group,) = restore.restore_by_schema(
        store, spark.createDataFrame(rows, DUMP_SCHEMA)
    )
    assert len(writes) == 1 and sorted(schema_group) == sorted(row[0] for row in rows)
    assert_same_rows(store.read("day-7,day-499").select("at.n"), [(7,), (499,)])
