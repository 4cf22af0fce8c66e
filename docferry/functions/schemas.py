"""Helpers for field names and types that handle special characters in names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from docferry.errors import FieldConflictError

# Ordered from narrowest to widest; each type can represent all values of the preceding ones.
INTEGRAL_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())


def quoted(name: str) -> str:
    """Quote a top-level field name as a SQL identifier, since document field names often contain dots."""
    return "`" + name.replace("`", "``") + "`"


def field(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quoted(name))


def view_identifier(name: str) -> str:
    """Quote a view name for SQL. Names containing a dot or backtick are assumed to be SQL identifiers already."""
    return name if "." in name or "`" in name else quoted(name)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that filters on it do not recompute it.

    Spark pushes a filter below a projection by inlining the expression into the filter. It does not do this
    for generators, and this generator yields exactly one row.
    """
    return F.explode(F.array(value))


def select_text_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select text fields by name, filling missing columns with nulls."""
    null_string = F.lit(None).cast("string")
    return df.select(
        [
            field(name) if name in df.columns else null_string.alias(name)
            for name in names
        ]
    )


def null_type_fields(schema: StructType) -> list[str]:
    """Return the names of the top-level ``NullType`` fields."""
    return [f.name for f in schema if f.dataType == NullType()]


def merge_types(stored: DataType, new: DataType, path: str = "") -> DataType:
    """Merge two types: struct fields are unioned, integral types are widened, and all other types must match.

    A top-level ``NullType`` field adopts the first concrete type it is merged with.
    """
    match stored, new:
        case StructType(), StructType():
            return _merge_structs(stored, new, path)
        case ArrayType(), ArrayType():
            return ArrayType(merge_types(stored.elementType, new.elementType, path))
        case MapType(), MapType():
            key_type = merge_types(stored.keyType, new.keyType, path)
            return MapType(key_type, merge_types(stored.valueType, new.valueType, path))
    if stored in INTEGRAL_TYPES and new in INTEGRAL_TYPES:
        return max(stored, new, key=INTEGRAL_TYPES.index)
    if stored != new:
        raise FieldConflictError(
            f"field {path} is {stored.simpleString()} in the index, not {new.simpleString()}"
        )
    return stored


def _merge_structs(stored: StructType, new: StructType, path: str) -> StructType:
    """Merge fields case-insensitively, as Spark resolves them, keeping the first casing of each name."""
    merged: dict[str, StructField] = {}
    for struct_field in [*stored, *new]:
        existing = merged.get(struct_field.name.lower(), struct_field)
        if not path and NullType() in (existing.dataType, struct_field.dataType):
            data_type = (
                struct_field.dataType
                if existing.dataType == NullType()
                else existing.dataType
            )
        else:
            data_type = merge_types(
                existing.dataType,
                struct_field.dataType,
                f"{path}.{struct_field.name}".lstrip("."),
            )
        merged[struct_field.name.lower()] = StructField(
            existing.name, data_type, metadata=existing.metadata
        )
    return StructType(list(merged.values()))
