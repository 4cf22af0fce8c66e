"""Read and write files bucketed by key, so Spark can aggregate and join them without a shuffle.

Spark stores bucketing metadata only in its catalog, so each read or write temporarily registers its
directories as an external table. Dropping that table leaves the files intact and resolved plans valid.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.functions.schemas import field, quoted


@dataclass(frozen=True)
class BucketSpec:
    """Layout that hashes rows on ``keys`` into ``count`` buckets and sorts each file by those keys."""

    keys: Sequence[str]
    count: int

    def mark(self, schema: StructType) -> str:
        """Return this layout's directory name suffix. It covers key types, as they affect bucket assignment."""
        column_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        return f"-{self.count}x{zlib.crc32(repr([(key, column_types.get(key)) for key in self.keys]).encode())}"

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition, and so one file, per bucket. Skips the shuffle if partitioning matches."""
        return df.repartition(self.count, *map(field, self.keys))

    def save(
        self, spark: SparkSession, writer: DataFrameWriter, output_dir: str
    ) -> None:
        with _temporary_table(spark) as table:
            writer.bucketBy(self.count, *self.keys).sortBy(*self.keys).saveAsTable(
                table, path=output_dir
            )

    def read(
        self,
        spark: SparkSession,
        base_dir: str,
        subdirs: Sequence[str],
        format: str,
        schema: StructType,
    ) -> DataFrame:
        """Read ``subdirs`` of ``base_dir`` as one table. Each task reads one bucket across all of them."""
        keys = ", ".join(map(quoted, self.keys))
        path_glob = f"{base_dir}/{{{','.join(subdirs)}}}"
        location = re.sub(r"(['\\])", r"\\\1", path_glob)
        with _temporary_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING {format}"
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table)


def parse_bucket_ids(file_names: Iterable[str]) -> set[int]:
    """Return the bucket IDs encoded in the file names. Empty buckets have no file."""
    return {
        int(match[1])
        for name in file_names
        if (match := re.match(r"part-.*_([0-9]+)\.", name))
    }


def document_bucket_id() -> Column:
    """Return each row's bucket ID, or null for unbucketed files. Filtering on it prunes non-matching files."""
    return F.substring_index(
        F.substring_index("_metadata.file_name", "_", -1), ".", 1
    ).try_cast("int")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"docferry_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
