"""Traverse a JSON document to any depth in a single column expression.

A value's path is its JSON Pointer (RFC 6901) with every array index replaced by ``~*``, for example
``/hits/hits/~*/_id``. This cannot collide with a field name, because JSON Pointer escapes a tilde as ``~0``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ELEMENT = "~*"
# Levels are traversed in passes, so a flat document finishes after the first pass. The counts sum to the
# maximum nesting depth that Spark's parser accepts.
_LEVELS_PER_PASS = (3, 5, 24, 968)
_NODES_SCHEMA = "array<struct<path: string, value: variant, fields: map<string, variant>, elements: array<variant>>>"


def walk_json(
    document: Column,
    visitor: Callable[[Column, Column, Column], Column],
    result_type: str,
) -> Column:
    """Apply ``visitor(path, type, value)`` to every value in a document and return an array of ``result_type``.

    ``document`` maps top-level keys to variants; a null document yields an empty array. Objects and arrays are also
    visited. ``type`` is the Spark type name without parameters, such as ``OBJECT``, ``DECIMAL`` or ``VOID`` for null.
    """
    empty_nodes = F.array().cast(_NODES_SCHEMA)

    def build_node(path: Column, value: Column) -> Column:
        fields = F.try_variant_get(value, "$", "map<string, variant>").alias("fields")
        elements = F.try_variant_get(value, "$", "array<variant>").alias("elements")
        return F.struct(path.alias("path"), value.alias("value"), fields, elements)

    def build_field_nodes(path: Column, fields: Column) -> Column:
        return F.transform(
            F.map_entries(fields),
            lambda entry: build_node(
                F.concat(path, F.lit("/"), _escape_path_segment(entry["key"])),
                entry["value"],
            ),
        )

    def get_children(parent: Column) -> Column:
        element_nodes = F.transform(
            parent["elements"],
            lambda item: build_node(
                F.concat(parent["path"], F.lit(f"/{ELEMENT}")), item
            ),
        )
        return F.coalesce(
            build_field_nodes(parent["path"], parent["fields"]),
            element_nodes,
            empty_nodes,
        )

    def visit_node(node: Column) -> Column:
        # Calling schema_of_variant on an object or array would infer the types of all nested values.
        scalar_type = F.coalesce(
            F.substring_index(F.schema_of_variant(node["value"]), "(", 1), F.lit("VOID")
        )
        type_name = F.when(node["fields"].isNotNull(), "OBJECT").when(
            node["elements"].isNotNull(), "ARRAY"
        )
        return visitor(node["path"], type_name.otherwise(scalar_type), node["value"])

    def build_state(nodes: Column, results: Column) -> Column:
        return F.struct(nodes.alias("level"), results.alias("done"))

    def visit_level(acc: Column, _: Column) -> Column:
        nodes = acc["level"]
        return build_state(
            F.flatten(F.transform(nodes, get_children)),
            F.concat(acc["done"], F.transform(nodes, visit_node)),
        )

    def run_pass(acc: Column, n_levels: Column) -> Column:
        next_state = F.aggregate(F.sequence(F.lit(1), n_levels), acc, visit_level)
        return F.when(F.size(acc["level"]) > 0, next_state).otherwise(acc)

    initial_state = build_state(
        F.coalesce(build_field_nodes(F.lit(""), document), empty_nodes),
        F.array().cast(f"array<{result_type}>"),
    )
    return F.aggregate(
        F.lit(list(_LEVELS_PER_PASS)), initial_state, run_pass, lambda acc: acc["done"]
    )


def leaf_field_name(path: str) -> str:
    """Return the unescaped field name in the last segment of a path."""
    return path.rpartition("/")[2].replace("~1", "/").replace("~0", "~")


def _escape_path_segment(name: Column) -> Column:
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
