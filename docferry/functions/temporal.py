"""UTC date and time helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docferry.functions.schemas import field

MILLIS_PER_DAY = 86_400_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def temporal_to_millis(rows: DataFrame) -> DataFrame:
    """Convert every date and timestamp, at any depth, to epoch milliseconds, rounding down.

    Dates are treated as midnight UTC, and timestamps without a time zone as UTC. Nulls,
    empty collections, names and order are preserved.
    """
    if not _contains_temporal_type(rows.schema):
        return rows

    def convert_field(struct_field: StructField) -> Column:
        if not _contains_temporal_type(struct_field.dataType):
            return field(struct_field.name)
        return to_epoch_millis(field(struct_field.name), struct_field.dataType).alias(
            struct_field.name, metadata=struct_field.metadata
        )

    return rows.select(*map(convert_field, rows.schema))


def to_epoch_millis(value: Column, data_type: DataType) -> Column:
    """Recursively convert the dates and timestamps in a value of ``data_type`` to epoch milliseconds."""
    if not _contains_temporal_type(data_type):
        return value
    match data_type:
        case DateType():
            return F.unix_date(value).cast("bigint") * MILLIS_PER_DAY
        case TimestampType():
            return F.unix_millis(value)
        case TimestampNTZType():
            # A cast or timestampdiff would interpret the value in the session time zone.
            elapsed = value - F.expr(EPOCH_NTZ)
            micros = F.call_function(
                "div", elapsed, F.expr("INTERVAL '0.000001' SECOND")
            )
            return F.unix_millis(F.timestamp_micros(micros))
        case ArrayType():
            return F.transform(
                value, lambda item: to_epoch_millis(item, data_type.elementType)
            )
        case MapType():
            with_converted_keys = F.transform_keys(
                value, lambda key, _: to_epoch_millis(key, data_type.keyType)
            )
            return F.transform_values(
                with_converted_keys,
                lambda _, item: to_epoch_millis(item, data_type.valueType),
            )
    converted_fields = [
        to_epoch_millis(value[f.name], f.dataType).alias(f.name) for f in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*converted_fields))


def _contains_temporal_type(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return any(_contains_temporal_type(f.dataType) for f in data_type)
        case ArrayType():
            return _contains_temporal_type(data_type.elementType)
        case MapType():
            return _contains_temporal_type(
                data_type.keyType
            ) or _contains_temporal_type(data_type.valueType)
    return isinstance(data_type, DateType | TimestampType | TimestampNTZType)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(EPOCH_NTZ))


def utc_date(timestamp: Column) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def utc_month(timestamp: Column, pattern: str = "yyyy-MM") -> Column:
    return F.date_format(utc_date(timestamp), pattern)


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a microsecond-precision literal that supports filter pushdown."""
    return F.timestamp_micros(F.lit((dt - EPOCH) // timedelta(microseconds=1)))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
