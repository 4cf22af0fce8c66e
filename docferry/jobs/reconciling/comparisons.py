"""Jobs that compare the source records with the index that should mirror them."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from docferry.functions.documents import fingerprint
from docferry.functions.temporal import temporal_to_millis
from docferry.jobs.workspace import (
    open_store,
    read_table,
    read_source_and_index,
    register_view,
)
from docferry.operators import checksums, reconcile
from docferry.operators.load import load
from docferry.operators.stage import logger
from docferry.session import create_report_df

AUDIT_WIDTHS = (65_536, 1_024, 16)


def load_verify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a freshly loaded index and the existing index against the source.

    Mismatched rows for each target are written to a separate index, ``<target>-differences``.
    """
    store = open_store(spark, data_dir)
    source_df = load(
        store, register_view(store.read("source_rows"), "staged"), "fresh"
    ).rows
    targets = {
        "fresh": store.read("fresh"),
        "existing": store.as_stored(store.read("index_rows")),
    }
    reports = []
    for target, target_df in targets.items():
        result = reconcile.verify(
            source_df, target_df, keep_in=store, keep_as=f"{target}-differences"
        )
        reports.append(
            {"target": target, **asdict(result), "is_equal": result.is_equal}
        )
    return create_report_df(
        spark,
        reports,
        "target string, source_count bigint, index_count bigint, n_missing bigint,"
        " n_unexpected bigint, is_equal boolean",
    )


def roundtrip_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of source and index, comparing timestamps to the microsecond.

    A changed document appears twice, as ``missing`` and as ``unexpected``. Duplicates are ignored.
    Only id ranges with mismatched checksums are compared row by row.
    """
    return checksums.find_distinct_drifted_rows(
        *read_source_and_index(spark, data_dir), "doc_id"
    )


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a SHA-512 fingerprint to each breed row, independent of column order.

    The hash is computed over the row's JSON with fields sorted by name, so other systems can reproduce
    it.
    """
    breeds_df = read_table(spark, data_dir, "breeds")
    return breeds_df.withColumn("fingerprint", fingerprint(breeds_df.columns))


def dataset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose fingerprint exists on only one side, and log whether source and index match.

    All duplicates of an unmatched row are returned, but extra duplicates of a matched row are not.
    """
    diff = checksums.find_drifted_rows(
        *read_source_and_index(spark, data_dir), "doc_id"
    )
    logger.info("source and index are %s", "equal" if diff.is_equal else "different")
    return diff.rows


def drift_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the id ranges, from coarse to fine, where the index has drifted from its source and needs reloading.

    Writes all range checksums to the ``drift-checksums`` index and unmatched rows to ``drift-rows``.
    Logs whether source and index match.
    """
    source_df, index_df = read_source_and_index(spark, data_dir)
    audit = checksums.audit_ranges(
        source_df, index_df, "doc_id", AUDIT_WIDTHS, keep_in=open_store(spark, data_dir)
    )
    logger.info("source and index are %s", "equal" if audit.is_equal else "different")
    return audit.rows


def keyed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document ids that are missing, unexpected, changed (with the affected columns) or duplicated."""
    source_df, index_df = map(
        temporal_to_millis, read_source_and_index(spark, data_dir)
    )
    return reconcile.find_differences_by_key(source_df, index_df, "doc_id")


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-tenant counts and sums between source and index, reading only two columns.

    Identifies tenants that need a detailed comparison. Sums are exact even beyond the 64-bit range.
    """
    return reconcile.control_totals(
        *read_source_and_index(spark, data_dir), "tenant_id", "long_datum"
    )
