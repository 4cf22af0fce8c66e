"""Export an index to files from which it can be restored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.errors import VerificationError
from docferry.functions.schemas import field
from docferry.functions.temporal import utc_month
from docferry.sources.files import FileStore

EXPORT_MONTH = "export_month"


def export_by_month(
    documents: DataFrame, target: FileStore, name: str, timestamp_col: str
) -> DataFrame:
    """Write all documents unchanged, partitioned by UTC month, and return the exported data.

    Documents with a null timestamp go to ``undated``. Once complete, the export replaces any earlier one
    of the same name. Rows are rebalanced by month first, so a skewed month is split across many writers
    and a sparse month does not produce one small file per scan task.
    """
    month = F.coalesce(utc_month(field(timestamp_col)), F.lit("undated"))
    rebalanced_df = documents.withColumn(EXPORT_MONTH, month).hint(
        "rebalance", EXPORT_MONTH
    )
    target.write(rebalanced_df, name, subfolders=[EXPORT_MONTH])
    exported_df = target.read(name)
    n_exported = exported_df.count()
    n_documents = documents.count()
    if n_exported != n_documents:
        raise VerificationError(
            f"export {name} holds {n_exported} of {n_documents} documents"
        )
    return exported_df
