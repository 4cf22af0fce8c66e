"""Convert rows to documents: reserved names, string casts, JSON serialization and content hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

from docferry.functions.schemas import field
from docferry.functions.temporal import to_epoch_millis, to_utc_ntz

# Metadata field that identifies a document's index; documents must not contain it.
RESERVED_FIELD = "_index"
JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}


def drop_reserved_column(df: DataFrame) -> DataFrame:
    """Drop the top-level column named exactly ``_index``.

    Columns are selected by position, because dropping by name would also remove ``_INDEX``.
    """
    if RESERVED_FIELD not in df.columns:
        return df
    names_by_alias = {
        f"column_{position}": name for position, name in enumerate(df.columns)
    }
    retained_columns = [
        F.col(alias).alias(name)
        for alias, name in names_by_alias.items()
        if name != RESERVED_FIELD
    ]
    return df.toDF(*names_by_alias).select(retained_columns)


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Losslessly cast every column to string, with timestamps in UTC and decimals in plain notation."""
    return df.select(
        [_cast_to_string(field(f.name), f.dataType).alias(f.name) for f in df.schema]
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        value = to_utc_ntz(value)
    # Unlike cast, try_cast formats decimals the same way whether or not ANSI mode is enabled.
    return value.try_cast("string")


def to_json_document(columns: Sequence[str]) -> Column:
    """Serialize the columns to a compact JSON object, omitting nulls and using millisecond UTC timestamps."""
    return F.to_json(F.struct(*map(field, columns)), JSON_OPTIONS)


def fingerprint(columns: Sequence[str], bits: int = 512) -> Column:
    """Return the hex SHA-2 hash of a row's JSON document, with columns sorted by name."""
    return F.sha2(to_json_document(sorted(columns)), bits)


def document_digest(schema: StructType) -> Column:
    """Return a 128-bit digest that matches whenever ``fingerprint`` does, but is much cheaper to compute.

    JSON serialization is skipped for values that can be hashed directly. Use it to match rows within one
    job; it is not meant to be persisted and is not cryptographically secure.
    """
    hash_inputs = []
    for struct_field in sorted(schema, key=lambda f: f.name):
        value = to_epoch_millis(field(struct_field.name), struct_field.dataType)
        if isinstance(struct_field.dataType, StructType | ArrayType | MapType):
            value = F.to_json(value, JSON_OPTIONS)
        elif isinstance(struct_field.dataType, DoubleType | FloatType):
            # Spark gives 0.0 and -0.0 the same hash, but their JSON differs.
            hash_inputs.append(F.when(value == 0, value.cast("string")))
        hash_inputs += [value.isNull(), value]
    return F.struct(
        *[F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low")]
    )


def value_hash(value: Column, data_type: DataType) -> Column:
    """Return a fast 64-bit hash that is equal for values Spark would group together.

    Spark's built-in hash skips nulls, so ``(null, 1)`` and ``(1, null)`` would collide. Hashing each
    nested value separately first preserves its position.
    """
    match data_type:
        case StructType():
            child_hashes = [value_hash(value[f.name], f.dataType) for f in data_type]
        case ArrayType():
            child_hashes = [
                F.transform(value, lambda item: value_hash(item, data_type.elementType))
            ]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            entry_hashes = F.transform(
                F.map_entries(value), lambda entry: value_hash(entry, entry_type)
            )
            child_hashes = [F.sort_array(entry_hashes)]
        case _:
            return F.xxhash64(value)
    return F.xxhash64(value.isNull(), *child_hashes)


def row_hash(schema: StructType) -> Column:
    """Combine the ``value_hash`` of every field in ``schema``, independent of column order."""
    sorted_fields = sorted(schema, key=lambda f: f.name)
    return F.xxhash64(*[value_hash(field(f.name), f.dataType) for f in sorted_fields])


def row_digest(schema: StructType) -> tuple[Column, Column]:
    """Return a 128-bit key for matching rows: ``row_hash`` and a salted hash of the fields in reverse order."""
    field_hashes = [
        value_hash(field(f.name), f.dataType)
        for f in sorted(schema, key=lambda f: f.name)
    ]
    return row_hash(schema), F.xxhash64(F.lit("second"), *reversed(field_hashes))
