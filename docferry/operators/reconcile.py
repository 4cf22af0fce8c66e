"""Reconcile an index with its source, from a cheap checksum comparison to a row-level diff.

Columns are matched by name. Unless a function says otherwise, equality follows Spark's grouping
semantics: null equals null, NaN equals NaN, 0.0 equals -0.0, and strings must match exactly. Pass
both sides through ``temporal_to_millis`` to compare timestamps at the precision an index stores.

Most comparisons union the two sides and aggregate instead of joining them. This takes one shuffle,
and partial aggregation collapses duplicate rows and hot keys before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.errors import FieldConflictError, VerificationError
from docferry.functions.documents import document_digest, row_hash, value_hash
from docferry.functions.schemas import field, merge_types
from docferry.operators.joins import HOT_KEY_THRESHOLD, select_top_hot_keys
from docferry.session import materialize, observe_metrics
from docferry.sources.store import IndexStore

IN_SOURCE = "_in_source"
# The high and low halves of a row's digest.
DIGEST_COLUMNS = ["_high", "_low"]


@dataclass(frozen=True)
class ReconciliationResult:
    """Reconciliation counts. Row counts include duplicates; difference counts are of distinct rows."""

    source_count: int
    index_count: int
    n_missing: int
    n_unexpected: int

    @property
    def is_equal(self) -> bool:
        return self.n_missing == 0 and self.n_unexpected == 0


@dataclass(frozen=True)
class Diff:
    """Unmatched rows, each labeled with its ``side``. ``is_equal`` is true if there are none."""

    rows: DataFrame
    is_equal: bool


def union_sides(source: DataFrame, index: DataFrame) -> DataFrame:
    """Union the source and index, flagging each row's origin in ``_in_source``.

    Column names and types must match. Otherwise Spark would implicitly cast one side, hiding
    differences such as the string ``'01'`` being read back as the number 1.
    """
    if unmatched_columns := sorted(set(source.columns) ^ set(index.columns)):
        raise VerificationError(
            f"columns on one side only: {', '.join(unmatched_columns)}"
        )
    try:
        merge_types(index.schema, source.schema)
    except FieldConflictError as conflict:
        raise VerificationError(str(conflict)) from conflict
    return source.withColumn(IN_SOURCE, F.lit(True)).unionByName(
        index.withColumn(IN_SOURCE, F.lit(False))
    )


def side(in_source: Column) -> Column:
    """Label source-only rows as ``missing`` and index-only rows as ``unexpected``."""
    return F.when(in_source, "missing").otherwise("unexpected")


def compare_checksums(source: DataFrame, index: DataFrame) -> tuple[int, int, bool]:
    """Return both row counts and whether the sides contain the same rows, including duplicates.

    The checksum is a sum of row hashes, so each side is scanned once and no rows are shuffled. The
    probability of a false match is about one in 2^64.
    """
    combined_df = union_sides(source, index)
    digest = row_hash(combined_df.drop(IN_SOURCE).schema).cast("decimal(20,0)")
    sign = F.when(F.col(IN_SOURCE), 1).otherwise(-1)
    source_count, index_count, checksum_diff = combined_df.agg(
        *_side_counts(), F.sum(digest * sign)
    ).first()
    return source_count, index_count, source_count == index_count and not checksum_diff


def count_row_occurrences(source: DataFrame, index: DataFrame) -> DataFrame:
    """Return each distinct row with its count on each side: ``source_count, index_count``."""
    return (
        union_sides(source, index)
        .groupBy(*map(field, source.columns))
        .agg(*_side_counts())
    )


def find_distinct_differences(
    source: DataFrame, index: DataFrame, side_as: str = "side"
) -> DataFrame:
    """Return the distinct rows found on only one side, with the side label in column ``side_as``."""
    unmatched_df = count_row_occurrences(source, index).filter(
        "source_count = 0 OR index_count = 0"
    )
    return unmatched_df.select(
        side(F.col("index_count") == 0).alias(side_as), *map(field, source.columns)
    )


def verify(
    source: DataFrame,
    index: DataFrame,
    keep_in: IndexStore | None = None,
    keep_as: str = "differences",
) -> ReconciliationResult:
    """Count distinct unmatched rows, optionally writing them with their ``_side`` to ``keep_in``.

    In the common case of a correct load, the checksums match and no rows are shuffled.
    """
    source_count, index_count, checksums_match = compare_checksums(source, index)
    diff_df = find_distinct_differences(source, index, side_as="_side")
    if keep_in is not None:
        keep_in.write(diff_df.limit(0) if checksums_match else diff_df, keep_as)
        diff_df = keep_in.read(keep_as)
    if checksums_match:
        return ReconciliationResult(source_count, index_count, 0, 0)
    counts_df = diff_df.agg(
        *[F.count_if(F.col("_side") == label) for label in ("missing", "unexpected")]
    )
    return ReconciliationResult(source_count, index_count, *counts_df.first())


def require_equal(source: DataFrame, index: DataFrame) -> ReconciliationResult:
    """Raise ``VerificationError`` if any distinct row appears on only one side."""
    result = verify(source, index)
    if not result.is_equal:
        raise VerificationError(f"the index differs from its source: {result}")
    return result


def find_unmatched_rows(source: DataFrame, index: DataFrame) -> Diff:
    """Find all rows, including duplicates, whose JSON document is absent from the other side.

    As in JSON, timestamps have millisecond precision and 0.0 differs from -0.0. Only digests are
    shuffled to find the mismatches; a second scan then fetches the rows, which Spark can do with a
    broadcast join when there are few differences. Heavily duplicated rows are never shuffled.
    """
    combined_df = union_sides(source, index)
    digest = document_digest(combined_df.drop(IN_SOURCE).schema)
    hashed_df = combined_df.withColumns(
        dict(zip(DIGEST_COLUMNS, (digest["high"], digest["low"]), strict=True))
    )
    digests_df, is_equal = _find_unmatched_or_hot_digests(hashed_df)
    unmatched_keys = digests_df.filter("is_alone")
    hot_keys = select_top_hot_keys(digests_df, "n_copies")

    hot_df = hashed_df.join(
        F.broadcast(hot_keys.filter("is_alone")), DIGEST_COLUMNS, "left_semi"
    )
    non_hot_df = hashed_df.join(
        F.broadcast(hot_keys), DIGEST_COLUMNS, "left_anti"
    ).join(unmatched_keys, DIGEST_COLUMNS, "left_semi")
    diff_df = non_hot_df.union(hot_df).select(
        side(F.col(IN_SOURCE)).alias("side"), *map(field, source.columns)
    )
    return Diff(diff_df, is_equal)


def _find_unmatched_or_hot_digests(hashed_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the unmatched or heavily duplicated digests, and whether the two sides match."""
    counts_df = hashed_df.groupBy(DIGEST_COLUMNS).agg(
        (F.min(IN_SOURCE) == F.max(IN_SOURCE)).alias("is_alone"),
        F.count("*").alias("n_copies"),
    )
    digests_df = counts_df.filter(
        F.col("is_alone") | (F.col("n_copies") >= HOT_KEY_THRESHOLD)
    )
    observed_df, observation = observe_metrics(
        digests_df, n_alone=F.count_if("is_alone")
    )
    return materialize(observed_df), observation.get["n_alone"] == 0


def find_differences_by_key(source: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Classify each ``key`` whose index documents do not match exactly one source row.

    Returns ``key, status, n_index_docs, changed_columns``, where the status is ``missing``,
    ``unexpected``, ``changed`` or ``repeated``. Keys must be unique in the source. A column has
    changed if its 64-bit hashes differ within the key, so only a few numbers per key are shuffled,
    regardless of document width or how many documents share the key.
    """
    combined_df = union_sides(source, index)
    value_fields = [
        combined_df.schema[name] for name in sorted(source.columns) if name != key
    ]
    hash_columns = {f"_hash_{i}": column for i, column in enumerate(value_fields)}
    hashed_df = combined_df.select(
        field(key),
        IN_SOURCE,
        *[
            value_hash(field(column.name), column.dataType).alias(name)
            for name, column in hash_columns.items()
        ],
    )
    changed_names = [
        F.when(F.min(name) != F.max(name), column.name)
        for name, column in hash_columns.items()
    ]
    per_key_df = hashed_df.groupBy(field(key)).agg(
        *_side_counts(), F.concat_ws(",", *changed_names).alias("_changed")
    )
    status = (
        F.when(F.col("index_count") == 0, "missing")
        .when(F.col("source_count") == 0, "unexpected")
        .when(F.col("_changed") != "", "changed")
        .when(F.col("index_count") > 1, "repeated")
    )
    return per_key_df.filter(status.isNotNull()).select(
        field(key),
        status.alias("status"),
        F.col("index_count").alias("n_index_docs"),
        F.when(status == "changed", F.col("_changed"))
        .otherwise("")
        .alias("changed_columns"),
    )


def control_totals(
    source: DataFrame, index: DataFrame, group: str, amount: str
) -> DataFrame:
    """Compute each side's row count and exact sum of the integer column ``amount`` per ``group``."""
    combined_df = union_sides(
        *(df.select(field(group), field(amount)) for df in (source, index))
    )
    decimal_amount = field(amount).cast("decimal(38,0)")
    totals_df = combined_df.groupBy(field(group)).agg(
        *_side_counts(),
        F.zeroifnull(F.sum(F.when(F.col(IN_SOURCE), decimal_amount))).alias(
            "source_sum"
        ),
        F.zeroifnull(F.sum(F.when(~F.col(IN_SOURCE), decimal_amount))).alias(
            "index_sum"
        ),
    )
    return totals_df.withColumn(
        "is_match", F.expr("source_count = index_count AND source_sum = index_sum")
    )


def _side_counts() -> list[Column]:
    return [
        F.count_if(F.col(IN_SOURCE)).alias("source_count"),
        F.count_if(~F.col(IN_SOURCE)).alias("index_count"),
    ]
