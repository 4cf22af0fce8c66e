"""Load valid rows and quarantine the rest, so that a bad row does not fail the load."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from docferry.functions.schemas import prevent_filter_pushdown, field
from docferry.functions.text_types import ColumnSpec
from docferry.operators.distribute import repartition_to_cores
from docferry.operators.load import load
from docferry.operators.stage import StageResult, failures_carry, logger
from docferry.session import observe_metrics
from docferry.sources.files import FileStore
from docferry.sources.store import SaveMode

REASON = "reason"
# Maximum length of a single term in a search index, in UTF-8 bytes.
MAX_TERM_BYTES = 32_766


def load_or_quarantine(
    store: FileStore,
    df: DataFrame,
    index: str,
    quarantine_index: str,
    *,
    reason: str = REASON,
    to_documents: Callable[[DataFrame], DataFrame] = lambda accepted: accepted,
    save_mode: str = SaveMode.OVERWRITE,
    label: str | None = None,
    **load_options: Any,
) -> StageResult:
    """Load the rows whose ``reason`` column is null, and write the rest unchanged to ``quarantine_index``.

    ``to_documents`` transforms the accepted rows, and ``load_options`` are passed to ``load``. ``save_mode``
    and ``label`` apply to both writes, which the report counts as ``records`` and ``quarantined``.
    Each write scans ``df`` once, so materialize it first if it is expensive to compute.
    """
    accepted = to_documents(df.filter(field(reason).isNull()).drop(reason))
    result = load(
        store, accepted, index, save_mode=save_mode, label=label, **load_options
    )
    with failures_carry(result.report):
        rejected, metrics = observe_metrics(
            df.filter(field(reason).isNotNull()), n=F.count("*")
        )
        was_written = store.write(
            rejected, quarantine_index, SaveMode(save_mode), label=label
        )
        result.report["quarantined"] = metrics.get["n"] if was_written else 0
    logger.info(
        "%s rows meant for %s went to %s",
        result.report["quarantined"],
        index,
        quarantine_index,
    )
    return result


def rejection_reason(schema: StructType, max_bytes: int = MAX_TERM_BYTES) -> Column:
    """Return why an index would reject a row: ``not_finite``, else ``too_long``, else null. Includes nested values."""
    checks = {
        "not_finite": (
            (DoubleType, FloatType),
            lambda number: F.isnan(number) | (F.abs(number) == float("inf")),
        ),
        "too_long": ((StringType,), lambda text: F.octet_length(text) > max_bytes),
    }
    reasons = [
        F.when(
            _any_nested_value_matches(
                field(struct_field.name), struct_field.dataType, *check
            ),
            reason,
        )
        for reason, check in checks.items()
        for struct_field in schema
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def _any_nested_value_matches(
    value: Column,
    data_type: DataType,
    types: tuple[type, ...],
    predicate: Callable[[Column], Column],
) -> Column:
    """Check whether ``value``, or any value nested in it, has one of ``types`` and satisfies ``predicate``."""
    match data_type:
        case StructType():
            matches = (
                _any_nested_value_matches(
                    value[child.name], child.dataType, types, predicate
                )
                for child in data_type
            )
            return reduce(operator.or_, matches, F.lit(False))
        case ArrayType():
            return F.exists(
                value,
                lambda item: _any_nested_value_matches(
                    item, data_type.elementType, types, predicate
                ),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _any_nested_value_matches(
                F.map_entries(value), ArrayType(entry_type), types, predicate
            )
    return predicate(value) if isinstance(data_type, types) else F.lit(False)


def cast_columns(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Cast string columns to the types given in ``specs``. Invalid values become null.

    Adds ``raw``, a struct of the original strings, and ``bad_columns``, the sorted, comma-separated
    names of the invalid columns, or null if there are none.
    """
    typed_df = repartition_to_cores(df).withColumn(
        "raw", F.struct(*[field(spec.name) for spec in specs])
    )
    # One projection per column also keeps the generated code small enough for the JVM to compile.
    for spec in specs:
        typed_df = typed_df.withColumn(
            spec.name,
            prevent_filter_pushdown(spec.typed(spec.cleaned(field(spec.name)))),
        )
    invalid_names = [
        F.when(
            spec.is_bad(spec.cleaned(F.col("raw")[spec.name]), field(spec.name)),
            spec.name,
        )
        for spec in sorted(specs, key=lambda spec: spec.name)
    ]
    column_metadata = {spec.name: dict(spec.metadata) for spec in specs}
    return typed_df.select(
        *[
            field(name).alias(name, metadata=column_metadata.get(name))
            for name in typed_df.columns
        ],
        F.nullif(F.concat_ws(",", *invalid_names), F.lit("")).alias("bad_columns"),
    )
