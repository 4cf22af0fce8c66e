"""Repair, deduplicate and compact indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.errors import VerificationError
from docferry.functions.documents import drop_reserved_column, row_digest
from docferry.functions.schemas import field
from docferry.operators.joins import select_top_hot_keys
from docferry.operators.merge import DELETE, WRITE
from docferry.operators.reconcile import (
    DIGEST_COLUMNS,
    IN_SOURCE,
    compare_checksums,
    find_differences_by_key,
    union_sides,
)
from docferry.session import materialize
from docferry.sources.files import FileStore

# Operation type for deleting a document that has no key.
DELETE_BY_CONTENT = "delete_by_content"


def plan_repair(source: DataFrame, index: DataFrame) -> DataFrame:
    """Compute the minimal changes that make the index contain exactly the distinct source rows.

    Returns one row per distinct document to repair: its values, ``n_deleted``, ``n_inserted``, and
    ``is_wanted``, which is true if one copy belongs in the repaired index. Only digests are shuffled
    to find these documents; a second scan fetches their values, by broadcast join if there are few.
    """
    hashed_df = _with_digest(union_sides(source, index), source.columns)
    in_source = F.bool_or(IN_SOURCE)
    count_diff = F.count_if(~F.col(IN_SOURCE)) - in_source.cast("int")
    counts_df = hashed_df.groupBy(DIGEST_COLUMNS).agg(
        count_diff.alias("_surplus"), in_source.alias("is_wanted")
    )
    mismatched_df = materialize(counts_df.filter("_surplus != 0"))
    hot_df, non_hot_df = _split_hot_rows(hashed_df, mismatched_df, "_surplus")
    affected_df = hot_df.union(
        non_hot_df.join(mismatched_df, DIGEST_COLUMNS, "left_semi")
    ).dropDuplicates(DIGEST_COLUMNS)
    return affected_df.join(mismatched_df, DIGEST_COLUMNS).select(
        *map(field, source.columns),
        F.greatest("_surplus", F.lit(0)).alias("n_deleted"),
        F.greatest(-F.col("_surplus"), F.lit(0)).alias("n_inserted"),
        "is_wanted",
    )


def apply_repair(index: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents unaffected by the plan, plus one copy of each marked ``is_wanted``."""
    columns = list(map(field, index.columns))
    widened_df = index.unionByName(plan.select(columns).limit(0))
    deletes_df = materialize(
        _with_digest(plan.filter("n_deleted > 0"), index.columns).select(
            *DIGEST_COLUMNS, "n_deleted"
        )
    )
    _, non_hot_df = _split_hot_rows(
        _with_digest(widened_df, index.columns), deletes_df, "n_deleted"
    )
    return (
        non_hot_df.join(deletes_df, DIGEST_COLUMNS, "left_anti")
        .select(columns)
        .union(plan.filter("is_wanted").select(columns))
    )


def _with_digest(df: DataFrame, columns: list[str]) -> DataFrame:
    digest = row_digest(df.select(*map(field, columns)).schema)
    return df.withColumns(dict(zip(DIGEST_COLUMNS, digest, strict=True)))


def _split_hot_rows(
    df: DataFrame, counts_df: DataFrame, count_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split heavily duplicated rows from the rest. Only a bounded list of digests is broadcast."""
    hot_keys = F.broadcast(
        select_top_hot_keys(
            counts_df.select(*DIGEST_COLUMNS, count_column), count_column
        )
    )
    return df.join(hot_keys, DIGEST_COLUMNS, "left_semi"), df.join(
        hot_keys, DIGEST_COLUMNS, "left_anti"
    )


def repair_index(
    store: FileStore, source: DataFrame, index: str, plan_index: str
) -> DataFrame:
    """Rewrite ``index`` to match ``source``, which must have no duplicates, and return the saved plan.

    If there are few changes, the index is rewritten without a shuffle. Concurrently appended
    documents are preserved, and the final verification fails if they are not in the source.
    """
    expected_df = store.as_stored(drop_reserved_column(source))

    def repair(documents: DataFrame) -> DataFrame:
        store.write(plan_repair(expected_df, documents), plan_index)
        return apply_repair(documents, store.read(plan_index))

    store.rewrite(index, repair)
    source_count, index_count, checksums_match = compare_checksums(
        expected_df, store.read(index)
    )
    if not checksums_match:
        raise VerificationError(
            f"{index} still differs from its source: {index_count} documents for {source_count} rows"
        )
    return store.read(plan_index)


def build_correction_feed(source: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Build a change feed of ``op_type`` and document columns that repairs an index keyed by ``key``.

    Use this on a live cluster, where the index cannot be rewritten. Missing, changed and duplicate
    keys are upserted, and keys absent from the source are deleted. Documents with a null key are
    emitted in full: extra ones as ``delete_by_content`` and missing ones as writes.
    """
    has_key = field(key).isNotNull()
    diff_df = find_differences_by_key(
        source.filter(has_key), index.filter(has_key), key
    )
    mismatched_df = materialize(diff_df.select(field(key), "status"))
    is_unexpected = F.col("status") == "unexpected"
    columns = list(map(field, source.columns))
    keyless_source, keyless_index = (
        df.filter(~has_key).select(columns) for df in (source, index)
    )
    upserts_df = source.join(
        mismatched_df.filter(~is_unexpected), key, "left_semi"
    ).unionByName(keyless_source.exceptAll(keyless_index))
    deletes_df = mismatched_df.filter(is_unexpected).select(
        field(key), F.lit(DELETE).alias("op_type")
    )
    return (
        upserts_df.select(F.lit(WRITE).alias("op_type"), "*")
        .unionByName(
            keyless_index.exceptAll(keyless_source).withColumn(
                "op_type", F.lit(DELETE_BY_CONTENT)
            )
        )
        .unionByName(deletes_df, allowMissingColumns=True)
    )


def compact_index(store: FileStore, index: str) -> None:
    """Compact all loads of an index into one with evenly sized files. Concurrent streaming appends are safe."""
    store.rewrite(index, lambda documents: documents.hint("rebalance"))


def deduplicate_index(store: FileStore, index: str, count_as: str = "n_copies") -> None:
    """Deduplicate an index, storing each document's occurrence count in ``count_as``.

    Counts from earlier runs are summed, so the job can be rerun after further appends.
    """

    def deduplicate(documents: DataFrame) -> DataFrame:
        occurrences = (
            F.coalesce(field(count_as), F.lit(1))
            if count_as in documents.columns
            else F.lit(1)
        )
        content_columns = [
            field(name) for name in documents.columns if name != count_as
        ]
        return documents.groupBy(content_columns).agg(
            F.sum(occurrences).alias(count_as)
        )

    store.rewrite(index, deduplicate)
