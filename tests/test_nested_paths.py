"""Tests nested path discovery in raw JSON documents against a recursive Python reference implementation."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from collections.abc import Iterator
from typing import Any

from docferry.operators.dumps import (
    discover_nested_paths,
    discover_nested_paths_from_json,
)
from tests.support import assert_same_rows, get_physical_plan

DUMP_SCHEMA = "_index string, _id string, _version bigint, _source string"
JSON_TYPE_NAMES = {
    bool: "boolean",
    int: "long",
    float: "double",
    str: "string",
    list: "array",
    dict: "object",
}
FIELD_NAMES = ["a", "A", "a.b", "a/b", "~", "~*", "~1", "", "é", "0"]
SCALAR_VALUES = [None, True, 1, -(2**63), 2**63, 1.0, 0.25, "", "1"]


def random_json_value(rng: random.Random, depth: int) -> Any:
    value_kind = rng.randrange(3) if depth else 0
    if value_kind == 1:
        return [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        random_json_object(rng, depth - 1) if value_kind else rng.choice(SCALAR_VALUES)
    )


def random_json_object(rng: random.Random, depth: int) -> dict[str, Any]:
    return {
        name: random_json_value(rng, depth)
        for name in rng.sample(FIELD_NAMES, rng.randrange(4))
    }


def iter_nested_paths(value: Any, path: str) -> Iterator[tuple[str, Any]]:
    children = [("~*", item) for item in value] if isinstance(value, list) else []
    if isinstance(value, dict):
        children = [
            (name.replace("~", "~0").replace("/", "~1"), item)
            for name, item in value.items()
        ]
    for segment, item in children:
        yield f"{path}/{segment}", item
        yield from iter_nested_paths(item, f"{path}/{segment}")


def reference_path_stats(documents: list[dict], index: str | None) -> list[tuple]:
    occurrences_by_path = defaultdict(list)
    for doc_id, document in enumerate(documents):
        for path, value in iter_nested_paths(document, ""):
            occurrences_by_path[path] += (
                []
                if value is None
                else [
                    (
                        doc_id,
                        "double" if value == 2**63 else JSON_TYPE_NAMES[type(value)],
                    )
                ]
            )
    return [
        (
            index,
            path,
            ",".join(sorted({type_name for _, type_name in occurrences})),
            len(occurrences),
            len(dict(occurrences)),
        )
        for path, occurrences in occurrences_by_path.items()
    ]


def test_paths_match_reference_for_random_documents_with_duplicates(spark):
    documents = [random_json_object(random.Random(seed), 4) for seed in range(300)]
    rows = [
        ("docs", str(doc_id), 1, json.dumps(document))
        for doc_id, document in enumerate(documents)
    ]
    paths_df = discover_nested_paths(
        spark.createDataFrame(rows + rows[:50], DUMP_SCHEMA)
    )
    assert get_physical_plan(paths_df).count("from_json(") == 1
    assert_same_rows(paths_df, reference_path_stats(documents, "docs"))


def test_counts_deep_and_wide_documents_and_skips_malformed_json(spark):
    deep_document = json.loads('{"a":[' * 100 + "1" + "]}" * 100)
    documents = [
        deep_document,
        deep_document,
        {"wide": [{"n": i} for i in range(20_000)]},
    ]
    # These inputs are deliberately invalid or exceed the parser's limits.
    invalid_texts = [
        None,
        "",
        "[1]",
        '{"a":{"b":1}',
        '{"a":1} x',
        '{"a":' + "[" * 5_000 + "]" * 5_000 + "}",
    ]
    json_df = spark.createDataFrame(
        [(text,) for text in [*map(json.dumps, documents), *invalid_texts]],
        "document string",
    )
    assert_same_rows(
        discover_nested_paths_from_json(json_df, "document"),
        reference_path_stats(documents, None),
    )
    duplicate_keys_df = spark.createDataFrame(
        [('{"a":1,"a":2}',), ('{"b":{"a":1,"a":2}}',)], "body string"
    )
    assert "/a" in [
        row.field_path
        for row in discover_nested_paths_from_json(duplicate_keys_df, "body").collect()
    ]
