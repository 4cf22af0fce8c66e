"""Read JSON with schema drift, where fields may be added, removed or change type.

Text is parsed once into a map from top-level key to variant. Accessors return a value only if it has
the requested type, and null otherwise, so a number is never coerced to a string.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import prevent_filter_pushdown

# Maps Spark variant type names to JSON types. A number is a long if it has no fraction or
# exponent and fits in 64 bits.
JSON_TYPES = {
    "BOOLEAN": "boolean",
    "BIGINT": "long",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
# Matches a string in compact JSON, including the trailing colon if it is an object key.
STRING_OR_KEY_PATTERN = r'"(?:[^"\\]++|\\.)*+":?'
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the map ``output_col``; null unless the input is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is parsed
    as the first element of an array whose second element must be a sentinel object keyed by the text's hash.
    """
    sentinel_key = F.xxhash64(input_col).cast("string")
    wrapped_json = F.concat(
        F.lit("["), input_col, F.lit(',{"'), sentinel_key, F.lit('":0}]')
    )
    parsed = F.from_json(
        wrapped_json, "array<map<string,variant>>", STRICT_JSON_OPTIONS
    )
    is_valid = F.map_contains_key(F.get(output_col, 1), sentinel_key)
    return df.withColumn(output_col, prevent_filter_pushdown(parsed)).withColumn(
        output_col, F.when(is_valid, F.get(output_col, 0))
    )


def kind(value: Column) -> Column:
    """Return the JSON type: ``boolean``, ``long``, ``double``, ``string``, ``array`` or ``object``; null for null."""
    return to_json_type(
        F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)
    )


def to_json_type(type_name: Column) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain(*JSON_TYPES.items()))), type_name
    )


def get_path(value: Column, path: str) -> Column:
    """Return the value at a path such as ``$.total.value``. Keys are matched exactly."""
    return F.try_variant_get(value, path, "variant")


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def as_string(value: Column) -> Column:
    return _cast_if_type(value, "STRING")


def as_long(value: Column) -> Column:
    return _cast_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    return _cast_if_type(value, "BOOLEAN")


def as_number(value: Column) -> Column:
    return F.when(kind(value).isin("long", "double"), value.try_cast("double"))


def elements(value: Column, path: str = "$") -> Column:
    """Return the elements of the JSON array at ``path`` as variants."""
    return F.try_variant_get(value, path, "array<variant>")


def object_elements(value: Column) -> Column:
    """Return the elements of a JSON array as maps from key to variant; non-object elements become null."""
    return F.try_variant_get(value, "$", "array<map<string,variant>>")


def select_element_fields(value: Column, path: str, *names: str) -> Column:
    """Select the named fields from each element of the array at ``path``, without copying other fields."""
    fields = ", ".join(f"`{name}`: variant" for name in names)
    return F.try_variant_get(value, path, f"array<struct<{fields}>>")


def array_length(value: Column, path: str = "$") -> Column:
    return F.array_size(select_element_fields(value, path))


def extract_strings(values: Column) -> Column:
    """Return the string elements of a variant array, preserving order."""
    return F.array_compact(F.transform(values, as_string))


def extract_nested_strings(values: Column) -> Column:
    """Return the string values at any depth in a variant array, excluding object keys."""
    tokens = F.regexp_extract_all(F.to_json(values), F.lit(STRING_OR_KEY_PATTERN), 0)
    joined_strings = F.array_join(
        F.filter(tokens, lambda token: ~token.endswith(":")), ","
    )
    return F.from_json(
        F.concat(F.lit("["), joined_strings, F.lit("]")), "array<string>"
    )


def _cast_if_type(value: Column, type_name: str) -> Column:
    return F.when(F.schema_of_variant(value) == type_name, value.try_cast(type_name))
