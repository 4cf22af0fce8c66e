from __future__ import annotations

import pytest

from docferry import VerificationError
from docferry.operators import reconcile
from docferry.operators.export import export_by_month
from docferry.operators.load import load
from docferry.operators.repair import (
    build_correction_feed,
    deduplicate_index,
    repair_index,
)
from tests.support import assert_same_rows


def table(spark, values: str, columns: str = "id, text"):
    return spark.sql(f"SELECT * FROM VALUES {values} AS rows({columns})")


def test_checksum_ignores_order_but_detects_changed_duplicates_and_swapped_values(
    spark,
):
    df = table(spark, "(1, 'a'), (1, 'a'), (2, NULL)")
    assert reconcile.compare_checksums(
        df, table(spark, "(NULL, 2), ('a', 1), ('a', 1)", "text, id")
    ) == (3, 3, True)
    assert reconcile.compare_checksums(
        df, table(spark, "(1, 'a'), (2, NULL), (2, NULL)")
    ) == (3, 3, False)
    assert reconcile.compare_checksums(
        df, table(spark, "(1, 'a'), (2, 'a'), (1, NULL)")
    ) == (3, 3, False)


def test_require_equal_ignores_duplicates(spark):
    result = reconcile.require_equal(
        table(spark, "(1, 'a')"), table(spark, "(1, 'a'), (1, 'a')")
    )
    assert result == reconcile.ReconciliationResult(1, 2, 0, 0)


def test_differences_fail_verification_and_are_persisted(spark, store):
    source_df = table(spark, "(1, 'a'), (2, 'b')")
    index_df = table(spark, "(1, 'a '), (2, 'b')")
    with pytest.raises(VerificationError, match="n_missing=1, n_unexpected=1"):
        reconcile.require_equal(source_df, index_df)
    reconcile.verify(source_df, index_df, keep_in=store)
    assert_same_rows(
        store.read("differences"), [("missing", 1, "a"), ("unexpected", 1, "a ")]
    )
    reconcile.verify(source_df, source_df, keep_in=store)
    assert store.read("differences").isEmpty()


def test_verify_rejects_mismatched_columns(spark):
    with pytest.raises(VerificationError, match="note, text"):
        reconcile.verify(table(spark, "(1, 'a')"), table(spark, "(1, 'a')", "id, note"))


def test_verify_rejects_incompatible_types(spark):
    with pytest.raises(VerificationError, match="text is int in the index, not string"):
        reconcile.verify(table(spark, "(1, '01')"), table(spark, "(1, 1)"))
    assert reconcile.verify(
        table(spark, "(1, NULL)"), table(spark, "(1L, string(NULL))")
    ).is_equal


def test_verify_supports_column_named_side(spark):
    source_df = table(spark, "(1, 'buy')", "id, side")
    index_df = table(spark, "(1, 'sell')", "id, side")
    assert reconcile.verify(source_df, index_df) == reconcile.ReconciliationResult(
        1, 1, 1, 1
    )


def test_find_unmatched_rows_reports_equality_and_differences(spark):
    source_df = table(spark, "(1, 'a'), (2, 'b')")
    equal_result = reconcile.find_unmatched_rows(source_df, source_df.union(source_df))
    assert equal_result.is_equal and equal_result.rows.isEmpty()
    assert reconcile.find_unmatched_rows(
        source_df.filter("false"), source_df.filter("false")
    ).is_equal
    unequal_result = reconcile.find_unmatched_rows(
        source_df, table(spark, "(1, 'a'), (3, 'c'), (3, 'c')")
    )
    assert not unequal_result.is_equal
    assert_same_rows(
        unequal_result.rows,
        [("missing", 2, "b"), ("unexpected", 3, "c"), ("unexpected", 3, "c")],
    )


def test_compares_nested_columns_and_dotted_names(spark):
    source_df = table(spark, "(1, map('k', array(1, NULL))), (2, map())", "id, `a.b`")
    index_df = table(spark, "(1, map('k', array(NULL, 1))), (2, map())", "id, `a.b`")
    assert_same_rows(
        reconcile.find_differences_by_key(source_df, index_df, "id"),
        [(1, "changed", 1, "a.b")],
    )
    assert reconcile.verify(source_df, index_df) == reconcile.ReconciliationResult(
        2, 2, 1, 1
    )


def test_repair_is_idempotent(spark, store, odd_dir):
    source_df = spark.read.parquet(f"{odd_dir}/source_rows.parquet")
    load(store, spark.read.parquet(f"{odd_dir}/index_rows.parquet"), "docs")
    assert not repair_index(store, source_df, "docs", "plan").isEmpty()
    expected_df = load(store, source_df, "fresh").rows
    assert_same_rows(store.read("docs").select(expected_df.columns), expected_df)
    assert repair_index(store, source_df, "docs", "plan").isEmpty()


def test_correction_feed_upserts_or_deletes_each_mismatched_key_once(spark):
    source_df = table(spark, "(1, 'same'), (2, 'new'), (3, 'changed'), (4, 'doubled')")
    index_df = table(
        spark,
        "(1, 'same'), (3, 'stale'), (4, 'doubled'), (4, 'doubled'), (5, 'x'), (5, 'y')",
    )
    assert_same_rows(
        build_correction_feed(source_df, index_df, "id"),
        [
            ("index", 2, "new"),
            ("index", 3, "changed"),
            ("index", 4, "doubled"),
            ("delete", 5, None),
        ],
    )


def test_repeated_deduplication_accumulates_duplicate_counts(spark, store):
    for _ in range(2):
        load(
            store,
            table(spark, "(1, 'a'), (1, 'a'), (1, 'b')"),
            "docs",
            save_mode="Append",
        )
        deduplicate_index(store, "docs")
    assert_same_rows(store.read("docs"), [(1, "a", 4), (1, "b", 2)])


def test_export_partitions_by_month_and_overwrites_previous_export(spark, store):
    df = table(
        spark, "(1, TIMESTAMP '2025-03-01 00:00:00.000001Z'), (2, NULL)", "id, moment"
    )
    for _ in range(2):
        exported_df = export_by_month(df, store, "backup", "moment")
    assert sorted(path.split("/")[-2] for path in exported_df.inputFiles()) == [
        "export_month=2025-03",
        "export_month=undated",
    ]
    assert_same_rows(exported_df.drop("export_month"), df)
