"""File-based index storage, with each index stored as directories of Spark output files.

Each load writes to its own directory and is committed by an empty marker file that references it::

    <root>/<index>/<folder>/part-*.parquet
    <root>/<index>/_loads/<number>.<append|overwrite|rewrite-...>.<folder>.<label>

An index consists of its latest overwrite plus subsequent appends. A rewrite replaces exactly the
loads it read, so it can run concurrently with a stream without losing a batch. A failed load leaves
the index unchanged, and replayed batches are detected by label. This module never deletes data;
``superseded_folders`` lists the directories a retention policy can expire. Apart from rewrites, each
index is assumed to have a single writer at a time.
"""

from __future__ import annotations

import fnmatch
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import reduce
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.errors import IndexChangedError, IndexExistsError, IndexNotFoundError
from docferry.functions.schemas import merge_types, null_type_fields
from docferry.functions.temporal import temporal_to_millis
from docferry.sources.buckets import BucketSpec, parse_bucket_ids
from docferry.sources.filesystem import SharedPath
from docferry.sources.store import Params, SaveMode

# Pattern for valid index names and labels. It behaves the same in Python and Spark.
SAFE_NAME = r"[A-Za-z0-9][A-Za-z0-9._-]*"
# Formats with an embedded schema. For other formats, types depend on the reader and its options.
TYPED_FORMATS = ("parquet", "orc")
MARKERS_DIR = "_loads"
FIELDS_FILE = "_fields.json"
ROUTE = "_route"
MAX_CONCURRENT_INDEXES = 16
APPEND = "append"
OVERWRITE = "overwrite"
REWRITE = "rewrite"
# Cached file listing for each marker directory, active within ``listing_once``.
_LISTINGS: ContextVar[dict[str, list[str]]] = ContextVar("listings")


class Load(NamedTuple):
    """A committed write to an index, parsed from its marker file name."""

    number: int
    mode: str
    folder: str
    label: str


@dataclass(frozen=True)
class FileStore:
    """Stores indexes under ``root`` in any file format Spark supports.

    ``tables`` optionally points to a directory of external ``<name>.parquet`` tables, which are exposed
    in place as read-only indexes. If ``buckets`` is set, regular loads and rewrites are bucketed by key,
    and an index containing only bucketed loads is read with a bucketed scan.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    tables: str | None = None
    buckets: BucketSpec | None = None
    counts_records: ClassVar[bool] = True

    def read(self, index: str, params: Params | None = None) -> DataFrame:
        """Read an index, or all indexes matching a pattern such as ``changes-2025.*,archive``."""
        if table_path := self._table(index):
            return self.spark.read.options(**(params or {})).parquet(table_path)
        loads_by_index = {name: self.current(name) for name in self.matching(index)}
        if not loads_by_index or not all(loads_by_index.values()):
            missing = [name for name, loads in loads_by_index.items() if not loads] or [
                index
            ]
            raise IndexNotFoundError(f"no index {', '.join(missing)} under {self.root}")
        return self._read_loads(loads_by_index, params)

    def read_loads(
        self, index: str, loads: Sequence[Load], params: Params | None = None
    ) -> DataFrame:
        """Read a subset of the ``current`` loads as a snapshot, unaffected by later writes to the index."""
        return self._read_loads({index: list(loads)}, params)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert dates and timestamps to epoch milliseconds, matching how a search index stores them."""
        return temporal_to_millis(df)

    def write(
        self,
        df: DataFrame,
        index: str,
        save_mode: SaveMode = SaveMode.OVERWRITE,
        params: Params | None = None,
        *,
        partition_by: Sequence[str] = (),
        label: str | None = None,
        subfolders: Sequence[str] = (),
    ) -> bool:
        """Write ``df`` without conversion. Return True if it was written, or False if the write was skipped.

        ``partition_by`` does not affect the directory layout, because partition paths cannot distinguish ``''``
        from null. Use ``subfolders`` to partition on disk, for indexes that are only ever overwritten.
        """
        schema = self._fields_after(index, save_mode, df.schema, label)
        if schema is None:
            return False
        self._publish(
            index,
            _to_load_mode(save_mode),
            self._save(df, index, params, subfolders),
            schema,
            label,
        )
        return True

    def rewrite(
        self,
        index: str,
        transform: Callable[[DataFrame], DataFrame],
        start: int = 0,
        label: str | None = None,
    ) -> None:
        """Replace the active loads from position ``start`` onward with the result of applying ``transform`` to them.

        Concurrent appends are preserved. If another writer overwrites or rewrites these loads first, its
        write is kept and ``IndexChangedError`` is raised. ``label`` identifies the operation to readers.
        """
        loads = self.current(index)[start:]
        if not loads:
            raise IndexNotFoundError(
                f"no loads of {index} to rewrite under {self.root}"
            )
        self.replace_loads(
            index, start, loads, transform(self.read_loads(index, loads)), label
        )

    def replace_loads(
        self,
        index: str,
        start: int,
        loads: Sequence[Load],
        df: DataFrame,
        label: str | None = None,
    ) -> None:
        """Write and commit a ``rewrite``, for callers that have already computed ``df`` from ``loads``."""
        label = label and _validate_name(label)
        folder = self._save(df, index, None)
        self._list_anew(index)
        if later_loads := self.current(index)[start + len(loads) :]:
            merge_types(df.schema, self._fields(index, later_loads))
        self._publish(
            index,
            f"{REWRITE}-{start}-{len(loads)}-{_hash_loads(loads)}",
            folder,
            df.schema,
            label,
        )
        self._list_anew(index)
        if all(load.folder != folder for load in self.current(index)):
            raise IndexChangedError(
                f"{index} was replaced while it was being rewritten"
            )

    def write_routed(
        self,
        df: DataFrame,
        index_col: Column,
        save_mode: SaveMode = SaveMode.APPEND,
        params: Params | None = None,
        *,
        label: str | None = None,
    ) -> list[str]:
        """Route each row to the index named by ``index_col``, in a single pass without a shuffle.

        Returns the indexes that received rows. No index changes until all rows are staged. Each staged
        directory is then moved into place, which requires a copy on storage without native renames.
        """
        folder = uuid.uuid4().hex
        staging_dir = SharedPath(self.spark, self.root) / "_routed" / folder
        invalid_name_error = F.raise_error(
            F.concat_ws(" ", F.lit("not a usable index name:"), index_col)
        )
        route = F.when(index_col.rlike(rf"\A{SAFE_NAME}\z"), index_col).otherwise(
            invalid_name_error
        )
        self._writer(df.withColumn(ROUTE, route), params).save(
            str(staging_dir), partitionBy=ROUTE
        )

        routes = [
            name.partition("=")[2]
            for name in staging_dir.names()
            if name.startswith(ROUTE)
        ]
        input_schema = df.drop(ROUTE).schema
        resolved = _map_concurrently(
            routes,
            lambda name: self._fields_after(name, save_mode, input_schema, label),
        )
        schemas = {
            name: schema
            for name, schema in zip(routes, resolved, strict=True)
            if schema is not None
        }

        def commit_index(name: str) -> None:
            (staging_dir / f"{ROUTE}={name}").move_to(self._home(name) / folder)
            self._publish(name, _to_load_mode(save_mode), folder, schemas[name], label)

        _map_concurrently(list(schemas), commit_index)
        return list(schemas)

    def exists(self, index: str) -> bool:
        return bool(self._table(index) or self.history(index))

    def matching(self, pattern: str) -> list[str]:
        """Expand a comma-separated list of names and ``*`` patterns into index names."""
        names = set()
        for subpattern in pattern.split(","):
            if "*" not in subpattern:
                names.add(subpattern)
                continue
            matches = fnmatch.filter(
                SharedPath(self.spark, self.root).names(), subpattern
            )
            names.update(
                name
                for name in matches
                if re.fullmatch(SAFE_NAME, name) and self.history(name)
            )
        return sorted(names)

    def history(self, index: str) -> list[Load]:
        """Return all committed loads of an index, oldest first."""
        markers_dir = self._home(index) / MARKERS_DIR
        listings = _LISTINGS.get({})
        if str(markers_dir) not in listings:
            listings[str(markers_dir)] = markers_dir.names()
        markers = (name.split(".", 3) for name in listings[str(markers_dir)])
        return [Load(int(number), *rest) for number, *rest in markers]

    def current(self, index: str) -> list[Load]:
        """Return the active loads, which make up the current contents of the index."""
        return _resolve_active_loads(self.history(index))

    def labels(self, index: str) -> set[str]:
        """Return the labels of all committed loads, including loads superseded by a rewrite."""
        return {load.label for load in self.history(index)}

    def is_bucketed(self, index: str, loads: Sequence[Load]) -> bool:
        """Return whether all ``loads`` match this store's ``buckets`` spec and support a bucketed scan."""
        if not (self.buckets and loads and self.format in TYPED_FORMATS):
            return False
        bucket_suffix = self.buckets.mark(self._fields(index, loads))
        return all(load.folder.endswith(bucket_suffix) for load in loads)

    def filled_buckets(self, index: str, load: Load) -> set[int]:
        return parse_bucket_ids((self._home(index) / load.folder).names())

    def superseded_folders(self, index: str) -> list[str]:
        """List the directories of superseded or failed loads. Call only when the index has no load in progress."""
        index_dir = self._home(index)
        in_use = {load.folder for load in self.current(index)}
        unused = (
            name for name in index_dir.names() if name not in in_use and name[0] != "_"
        )
        return [str(index_dir / name) for name in unused]

    def progress_folder(self, index: str, stream_name: str) -> str:
        """Return the default checkpoint location for a stream writing to ``index``."""
        return str(self._home(index) / "_progress" / stream_name)

    def _read_loads(
        self, loads_by_index: dict[str, list[Load]], params: Params | None = None
    ) -> DataFrame:
        reader = self.spark.read.options(**(params or {}))
        paths = [
            self._folder(index, load)
            for index, loads in loads_by_index.items()
            for load in loads
        ]
        if self.format not in TYPED_FORMATS:
            return reader.load(paths, self.format)
        schema = reduce(
            merge_types,
            (self._fields(index, loads) for index, loads in loads_by_index.items()),
        )
        null_columns = {name: F.lit(None) for name in null_type_fields(schema)}
        file_schema = StructType(
            [field for field in schema if field.name not in null_columns]
        )
        (index, loads), *other_indexes = loads_by_index.items()
        if not other_indexes and not params and self.is_bucketed(index, loads):
            folders = [load.folder for load in loads]
            df = self.buckets.read(
                self.spark, str(self._home(index)), folders, self.format, file_schema
            )
        else:
            df = reader.load(paths, self.format, file_schema)
        return df.withColumns(null_columns) if null_columns else df

    def _save(
        self,
        df: DataFrame,
        index: str,
        params: Params | None,
        subfolders: Sequence[str] = (),
    ) -> str:
        """Write ``df`` to a new directory and return the directory name."""
        if self.buckets is None or subfolders:
            folder = uuid.uuid4().hex
            self._writer(df, params).save(
                str(self._home(index) / folder), partitionBy=list(subfolders) or None
            )
        else:
            folder = uuid.uuid4().hex + self.buckets.mark(df.schema)
            writer = self._writer(self.buckets.deal(df), params)
            self.buckets.save(df.sparkSession, writer, str(self._home(index) / folder))
        return folder

    def _writer(self, df: DataFrame, params: Params | None) -> DataFrameWriter:
        """Build a writer that omits NullType columns, so a later load can determine their type."""
        null_columns = null_type_fields(df.schema)
        typed_df = df.drop(*null_columns) if null_columns else df
        return typed_df.write.format(self.format).options(**(params or {}))

    def _fields_after(
        self, index: str, mode: SaveMode, schema: StructType, label: str | None
    ) -> StructType | None:
        """Return the index schema after loading data with ``schema``, or None if the load should be skipped.

        Save mode violations and type conflicts are raised here, before anything is written.
        """
        if self._table(index):
            raise IndexExistsError(f"{index} is a read-only table in {self.tables}")
        history = self.history(index)
        if label is not None and _validate_name(label) in {
            load.label for load in history
        }:
            return None
        if not history or mode == SaveMode.OVERWRITE:
            return schema
        if mode == SaveMode.APPEND:
            return merge_types(
                self._fields(index, _resolve_active_loads(history)), schema
            )
        if mode == SaveMode.IGNORE:
            return None
        raise IndexExistsError(f"index {index} already exists under {self.root}")

    def _publish(
        self, index: str, mode: str, folder: str, schema: StructType, label: str | None
    ) -> None:
        index_dir = self._home(index)
        (index_dir / folder / FIELDS_FILE).create_file(schema.json())
        load_number = max((load.number for load in self.history(index)), default=0) + 1
        marker = f"{load_number:010d}.{mode}.{folder}.{label or folder}"
        (index_dir / MARKERS_DIR / marker).create_file()
        _LISTINGS.get({}).get(str(index_dir / MARKERS_DIR), []).append(marker)

    def _list_anew(self, index: str) -> None:
        _LISTINGS.get({}).pop(str(self._home(index) / MARKERS_DIR), None)

    def _fields(self, index: str, loads: Sequence[Load]) -> StructType:
        """Return the merged schema of ``loads``.

        An append records the cumulative schema, but may miss fields added by a concurrent rewrite.
        """
        rewrites = [load for load in loads if load.mode.startswith(REWRITE)]
        schema_loads = dict.fromkeys([*rewrites[:1], *rewrites[-1:], loads[-1]])
        json_schemas = (
            (self._home(index) / load.folder / FIELDS_FILE).read_text()
            for load in schema_loads
        )
        return reduce(
            merge_types,
            (StructType.fromJson(json.loads(text)) for text in json_schemas),
        )

    def _folder(self, index: str, load: Load) -> str:
        return str(self._home(index) / load.folder)

    def _home(self, index: str) -> SharedPath:
        return SharedPath(self.spark, self.root) / _validate_name(index)

    def _table(self, index: str) -> str | None:
        if self.tables is None or not re.fullmatch(SAFE_NAME, index):
            return None
        table_path = SharedPath(self.spark, self.tables) / f"{index}.parquet"
        return str(table_path) if table_path.exists() else None


@contextmanager
def listing_once() -> Iterator[None]:
    """Cache each index's marker listing for this thread, updating the cache with the thread's own commits.

    Rewrites still refresh the listing. A load can safely miss a concurrent rewrite, since their commit
    order does not matter.
    """
    token = _LISTINGS.set({})
    try:
        yield
    finally:
        _LISTINGS.reset(token)


def encode_index_name(name: Column) -> Column:
    """Return ``name`` if it is safe on all file systems, otherwise ``0x`` followed by its hex-encoded bytes.

    Distinct names never collide.
    """
    is_safe = (
        name.rlike(rf"\A{SAFE_NAME}\z")
        & (name == F.lower(name))
        & ~name.startswith("0x")
    )
    return F.when(is_safe, name).otherwise(F.concat(F.lit("0x"), F.lower(F.hex(name))))


def decode_index_name(encoded: str) -> str:
    return bytes.fromhex(encoded[2:]).decode() if encoded.startswith("0x") else encoded


def decoded_document_index_name() -> Column:
    """Return ``document_index_name`` with the ``encode_index_name`` encoding reversed."""
    encoded = document_index_name()
    return F.when(
        encoded.startswith("0x"), F.unhex(F.substr(encoded, F.lit(3))).cast("string")
    ).otherwise(encoded)


def document_load_folder() -> Column:
    """Return the source load's directory name for each row read from a ``FileStore``."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)


def document_index_name() -> Column:
    """Return the source index name for each row read from a ``FileStore``."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -3), "/", 1)


def document_write_task_id() -> Column:
    """Return the ID of the task that wrote each row read from a ``FileStore``."""
    return F.substring_index(
        F.substring_index("_metadata.file_name", "-", 2), "-", -1
    ).cast("int")


def _map_concurrently(indexes: Sequence[str], func: Callable[[str], Any]) -> list:
    """Apply ``func`` to each index, using a thread pool to overlap storage I/O when there are many indexes."""
    if len(indexes) <= MAX_CONCURRENT_INDEXES:
        return [func(index) for index in indexes]
    with ThreadPoolExecutor(MAX_CONCURRENT_INDEXES) as pool:
        return [
            future.result()
            for future in [
                pool.submit(copy_context().run, func, index) for index in indexes
            ]
        ]


def _resolve_active_loads(history: Sequence[Load]) -> list[Load]:
    """Replay ``history`` to find the active loads.

    A rewrite applies only if the loads it read are still at the same positions.
    """
    loads: list[Load] = []
    for load in history:
        if load.mode == APPEND:
            loads.append(load)
        elif load.mode == OVERWRITE:
            loads = [load]
        else:
            start, count, digest = map(int, load.mode.split("-")[1:])
            if _hash_loads(loads[start : start + count]) == digest:
                loads[start : start + count] = [load]
    return loads


def _to_load_mode(save_mode: SaveMode) -> str:
    return APPEND if save_mode == SaveMode.APPEND else OVERWRITE


def _hash_loads(loads: Sequence[Load]) -> int:
    return zlib.crc32("".join(load.folder for load in loads).encode())


def _validate_name(name: str) -> str:
    if not re.fullmatch(SAFE_NAME, name):
        raise ValueError(f"{name!r} may only hold letters, digits, '.', '_' and '-'")
    return name
