"""Jobs that quarantine invalid rows with a rejection reason instead of failing or coercing values."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.schemas import prevent_filter_pushdown
from docferry.functions.text_types import parse_column_specs
from docferry.jobs.workspace import (
    BREED_FIELDS,
    available_now_options,
    open_store,
    table_path,
)
from docferry.operators.load import load_each_batch
from docferry.operators.quarantine import (
    REASON,
    load_or_quarantine,
    rejection_reason,
    cast_columns,
)
from docferry.operators.stage import StageResult
from docferry.session import materialize
from docferry.sources.csv_files import (
    drop_headers_and_blank_lines,
    field_count,
    split_line,
)
from docferry.sources.files import FileStore
from docferry.sources.store import SaveMode
from docferry.streaming.sources import replay_table

RECORD_SPEC_PATH = Path(__file__).with_name("record_columns.json")


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records, quarantining non-finite numbers and oversized strings, and return each row's outcome.

    An index rejects NaN, infinities and terms over 32,766 bytes, and a single such row would fail the
    entire load.
    """
    store = open_store(spark, data_dir)
    source_df = store.read("source_rows")
    reason = rejection_reason(source_df.select("double_datum", "string_datum").schema)
    load_or_quarantine(
        store, source_df.withColumn(REASON, reason), "records", "rejects"
    )
    return _read_load_outcomes(store, "records", "doc_id")


def stream_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed, quarantining rows with oversized strings so they cannot fail the query."""
    store = open_store(spark, data_dir)
    changes_df = replay_table(spark, table_path(data_dir, "doc_changes"))
    flagged_df = changes_df.withColumn(
        REASON, rejection_reason(changes_df.select("string_datum").schema)
    )

    def load_batch(batch_df: DataFrame, label: str) -> StageResult:
        return load_or_quarantine(
            store,
            batch_df,
            "changes",
            "rejects",
            save_mode=SaveMode.APPEND,
            label=label,
        )

    load_each_batch(
        flagged_df, load_batch, **available_now_options(store, "changes")
    ).wait()
    return _read_load_outcomes(store, "changes", "change_id")


def _read_load_outcomes(store: FileStore, index: str, key: str) -> DataFrame:
    """Return the destination, rejection reason and string byte length of each loaded or quarantined row."""

    def select_outcome(df: DataFrame, destination: str) -> DataFrame:
        string_bytes = F.octet_length("string_datum").alias("string_bytes")
        return df.select(
            key, F.lit(destination).alias("stored_in"), REASON, string_bytes
        )

    valid_df = store.read(index).withColumn(REASON, F.lit(None).cast("string"))
    return select_outcome(valid_df, "index").union(
        select_outcome(store.read("rejects"), "quarantine")
    )


def typed_string_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast a text export using its column specs and load the rows in which every column is valid.

    Invalid rows are quarantined with their raw text. Returns both sets, with values cast where possible.
    """
    store = open_store(spark, data_dir)
    specs = parse_column_specs(RECORD_SPEC_PATH.read_text(encoding="utf-8"))
    typed_df = materialize(cast_columns(store.read("string_rows"), specs))
    load_or_quarantine(
        store,
        typed_df,
        "records",
        "rejects",
        reason="bad_columns",
        to_documents=lambda df: df.drop("raw"),
    )
    valid_df = store.read("records").withColumn("bad_columns", F.lit(""))
    return valid_df.unionByName(store.as_stored(store.read("rejects").drop("raw")))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines with five fields; quarantine and return those a reader would pad or truncate.

    Blank lines and file headers are skipped, and quoted commas are not treated as delimiters.
    """
    store = open_store(spark, data_dir)
    n_fields = prevent_filter_pushdown(field_count(F.col("line_text")))
    lines_df = drop_headers_and_blank_lines(store.read("breed_lines")).withColumn(
        "n_fields", n_fields
    )
    field_count_diff = F.col("n_fields") - len(BREED_FIELDS)
    reason = F.when(field_count_diff < 0, "too_few").when(
        field_count_diff > 0, "too_many"
    )

    def parse_lines(valid_df: DataFrame) -> DataFrame:
        return valid_df.select(
            F.inline(F.array(split_line(F.col("line_text"), BREED_FIELDS)))
        )

    flagged_df = lines_df.withColumn(REASON, reason)
    load_or_quarantine(store, flagged_df, "sheets", "rejects", to_documents=parse_lines)
    return store.read("rejects")
