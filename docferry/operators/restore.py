"""Restore a raw dump as typed indexes, inferring each index's schema from its documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from docferry.functions.documents import RESERVED_FIELD
from docferry.functions.json_paths import ELEMENT, leaf_field_name, walk_json
from docferry.functions.json_values import elements, kind, with_json_object
from docferry.operators.dumps import DOCUMENT, parse_documents
from docferry.operators.load import load_routed
from docferry.session import materialize, create_scratch_dir
from docferry.sources.files import (
    ROUTE,
    FileStore,
    decode_index_name,
    encode_index_name,
)
from docferry.sources.store import SaveMode

KEY_COLUMNS = ("_id", "_version")
UNPARSED = "_unparsed"
# Run loads concurrently, since most schemas have too few documents to saturate the cluster.
MAX_CONCURRENT_LOADS = 8
# Wider nested objects are assumed to have dynamic keys. They stay JSON strings, as does anything nested too deeply.
MAX_STRUCT_FIELDS, MAX_TYPED_DEPTH = 1_000, 12
MAX_DECIMAL_DIGITS = 38
# Matches numbers with more digits than the parser's decimals or doubles can represent.
OVERLONG_NUMBER = r"[0-9][0-9.]{38}|[0-9.]{17}[eE]|[0-9][eE][+-]?[0-9]{3}"


def restore_dump(store: FileStore, dump: DataFrame) -> dict[str, str]:
    """Restore each index of a dump separately, and return a mapping from dump names to store names.

    Documents keep ``_id`` and ``_version``. At every depth, each field gets a type that represents all its values
    losslessly: boolean, long, decimal, double, string, array or struct. Mixed scalar types become JSON strings,
    so ``200`` and ``"200"`` remain distinct. Objects or arrays mixed with other types become a struct with one
    field per kind, named ``object``, ``array`` and ``value``. Null and missing fields are stored identically.

    Name collisions are resolved by appending underscores. Field metadata records the original name in ``field``
    and whether strings are JSON-encoded in ``is_json``. A source that is not an object, or contains a number too
    long to parse exactly, is also stored verbatim in ``_unparsed``.
    """
    return {
        decode_index_name(index): index
        for group in restore_by_schema(store, dump)
        for index in group
    }


def restore_by_schema(store: FileStore, dump: DataFrame) -> list[list[str]]:
    """Like ``restore_dump``, but return store names grouped by schema, so each group can be read as one table.

    Each distinct schema is collected to the driver once, and a single job loads all indexes that share it.
    """
    spark = store.spark
    staging_dir = f"{create_scratch_dir(store.spark, 'restore')}/dump"
    schemas_df = materialize(
        infer_index_schemas(dump).withColumn(
            "part", F.concat(F.lit("p"), F.sha2(F.to_json("shape"), 256))
        )
    )
    staging_df = dump.distinct().join(
        schemas_df.select(F.col("index_name").alias("_index"), "part"), "_index"
    )
    # Rebalance each index into as few tasks as its size allows to avoid writing many small files.
    staging_df.hint("rebalance", "part", "_index").write.partitionBy("part").parquet(
        staging_dir
    )

    @inheritable_thread_target(spark)
    def restore_partition(partition: Row) -> list[str]:
        partition_df = spark.read.schema(dump.schema).parquet(
            f"{staging_dir}/part={partition.part}"
        )
        columns = (
            encode_index_name(F.col("_index")).alias(ROUTE),
            *KEY_COLUMNS,
            *_ColumnBuilder(partition.shape).columns(),
        )
        documents = with_json_object(partition_df, "_source", DOCUMENT).select(*columns)
        return load_routed(
            store, documents, F.col(ROUTE), save_mode=SaveMode.OVERWRITE
        ).report["output"]

    with ThreadPoolExecutor(MAX_CONCURRENT_LOADS) as pool:
        return list(
            pool.map(
                restore_partition,
                schemas_df.select("part", "shape").distinct().collect(),
            )
        )


def infer_index_schemas(dump: DataFrame) -> DataFrame:
    """Infer a schema (``shape``) per ``index_name``: each typed ``path``, its ``containers`` and ``scalar`` type."""

    def describe_value(path: Column, type_name: Column, value: Column) -> Column:
        number = F.when(type_name.isin("BIGINT", "DECIMAL"), value.cast("string"))
        return F.struct(
            path.alias("path"), type_name.alias("type"), number.alias("number")
        )

    nodes = walk_json(
        F.col(DOCUMENT),
        describe_value,
        "struct<path: string, type: string, number: string>",
    )
    is_container = F.col("type").isin("OBJECT", "ARRAY")
    stats_df = (
        parse_documents(dump)
        .select("index_name", F.inline_outer(nodes))
        .groupBy("index_name", "path")
        .agg(
            F.sort_array(F.collect_set(F.when(is_container, F.lower("type")))).alias(
                "containers"
            ),
            F.collect_set(F.when(~is_container, F.nullif("type", F.lit("VOID")))).alias(
                "types"
            ),
            F.max(
                F.length(F.ltrim(F.substring_index("number", ".", 1), F.lit("-0")))
            ).alias("whole_digits"),
            F.max(F.length(F.split_part("number", F.lit("."), F.lit(2)))).alias(
                "scale"
            ),
        )
    )
    paths_df = materialize(
        stats_df.select(
            "index_name", "path", "containers", _exact_type().alias("scalar")
        )
    )

    parent = F.regexp_extract("path", "(?s)^.*/", 0).alias("parent")
    wide_objects_df = paths_df.groupBy(
        F.col("index_name").alias("owner"), parent
    ).count()
    wide_objects_df = wide_objects_df.filter(
        (F.col("count") > MAX_STRUCT_FIELDS) & (F.col("parent") != "/")
    )
    is_descendant = (F.col("index_name") == F.col("owner")) & F.col("path").startswith(
        F.col("parent")
    )
    within_max_depth = F.regexp_count("path", F.lit("/")) <= MAX_TYPED_DEPTH
    schema = F.sort_array(
        F.collect_list(
            F.when(within_max_depth, F.struct("path", "containers", "scalar"))
        )
    )
    return (
        paths_df.join(wide_objects_df, is_descendant, "anti")
        .groupBy("index_name")
        .agg(schema.alias("shape"))
    )


def _exact_type() -> Column:
    types = F.col("types")
    precision = F.greatest(F.col("whole_digits") + F.col("scale"), F.lit(1))
    is_exact_numeric = F.size(F.array_except(types, F.lit(["BIGINT", "DECIMAL"]))) == 0
    return (
        F.when(F.size(types) == 0, None)
        .when((F.size(types) == 1) & (types[0] != "DECIMAL"), F.lower(types[0]))
        .when(
            is_exact_numeric & (precision <= MAX_DECIMAL_DIGITS),
            F.format_string("decimal(%d,%d)", precision, "scale"),
        )
        .otherwise("json")
    )


class _TypeConversion(NamedTuple):
    """The target type for a JSON path and the function that converts a variant to it."""

    data_type: DataType
    convert: Callable[[Column], Column]
    is_json: bool = False


_AS_JSON = _TypeConversion(
    StringType(),
    lambda value: F.when(~F.is_variant_null(value), F.to_json(value)),
    is_json=True,
)


class _ColumnBuilder:
    """Builds typed column expressions from the paths of an inferred schema."""

    def __init__(self, paths: Sequence[Row]) -> None:
        self._children = defaultdict(dict)
        for row in paths:
            parent, _, segment = row.path.rpartition("/")
            self._children[parent][segment] = row

    def columns(self) -> list[Column]:
        document = F.col(DOCUMENT)
        source = F.col("_source")
        typed_columns = [
            convert(document)
            .cast(struct_field.dataType)
            .alias(struct_field.name, metadata=struct_field.metadata)
            for struct_field, convert in self._members(
                "", taken={*KEY_COLUMNS, UNPARSED, RESERVED_FIELD, ROUTE, "_metadata"}
            )
        ]
        return [
            *typed_columns,
            F.when(document.isNull() | source.rlike(OVERLONG_NUMBER), source).alias(
                UNPARSED
            ),
        ]

    def _members(
        self, path: str, taken: Iterable[str] = ()
    ) -> list[tuple[StructField, Callable[[Column], Column]]]:
        """Return each field of the objects at ``path`` with a function that extracts it from a map of variants."""
        children = {
            leaf_field_name(segment): row
            for segment, row in self._children[path].items()
            if segment != ELEMENT
        }
        taken, members = {"", *taken}, []
        for original_name in sorted(
            children, key=lambda name: (name != name.lower(), name)
        ):
            name, conversion = original_name, self._typing(children[original_name])
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
            struct_field = StructField(
                name,
                conversion.data_type,
                metadata={"field": original_name, "is_json": conversion.is_json},
            )
            members.append(
                (
                    struct_field,
                    lambda fields, key=original_name, conversion=conversion: conversion.convert(
                        fields[key]
                    ),
                )
            )
        return members

    def _typing(self, one: Row) -> _TypeConversion:
        conversions = {
            name: self._object(one.path) if name == "object" else self._array(one.path)
            for name in one.containers
        }
        if one.scalar or not conversions:
            conversions["value"] = (
                _AS_JSON
                if one.scalar == "json"
                else _cast_to(DataType.fromDDL(one.scalar or "string"))
            )
        return (
            _union_conversion(conversions)
            if len(conversions) > 1
            else next(iter(conversions.values()))
        )

    def _object(self, path: str) -> _TypeConversion:
        if not (members := self._members(path)):
            return _AS_JSON

        def convert(value: Column) -> Column:
            # Wrap the object in an array so it is converted to a map once rather than once per field.
            wrapped_map = F.array_compact(
                F.array(F.try_variant_get(value, "$", "map<string, variant>"))
            )
            return F.get(
                F.transform(
                    wrapped_map,
                    lambda fields: F.struct(
                        *(extract(fields) for _, extract in members)
                    ),
                ),
                0,
            )

        return _TypeConversion(
            StructType([struct_field for struct_field, _ in members]), convert
        )

    def _array(self, path: str) -> _TypeConversion:
        element = self._children[path].get(ELEMENT)
        data_type, convert, is_json = self._typing(element) if element else _AS_JSON
        return _TypeConversion(
            ArrayType(data_type),
            lambda value: F.transform(elements(value), convert),
            is_json,
        )


def _cast_to(data_type: DataType) -> _TypeConversion:
    return _TypeConversion(data_type, lambda value: value.cast(data_type))


def _union_conversion(conversions: dict[str, _TypeConversion]) -> _TypeConversion:
    """Build a conversion to a struct in which only the field matching the value's JSON kind is populated."""

    def convert(value: Column) -> Column:
        def build_struct(json_kind: Column) -> Column:
            member_name = F.when(
                json_kind.isin("object", "array"), json_kind
            ).otherwise("value")
            return F.struct(
                *(
                    F.when(member_name == name, conversion.convert(value))
                    for name, conversion in conversions.items()
                )
            )

        return F.get(
            F.transform(F.array_compact(F.array(kind(value))), build_struct), 0
        )

    members = [
        StructField(
            name, conversion.data_type, metadata={"is_json": conversion.is_json}
        )
        for name, conversion in conversions.items()
    ]
    return _TypeConversion(StructType(members), convert)
