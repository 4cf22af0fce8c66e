"""Merge-on-read indexes that a stream updates by key without a full rewrite at each trigger."""

from __future__ import annotations

import json
import zlib
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import KW_ONLY, dataclass, replace
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.errors import IndexChangedError, IndexNotFoundError
from docferry.functions.schemas import field, quoted, view_identifier
from docferry.operators.joins import fits_broadcast
from docferry.operators.load import load
from docferry.operators.merge import (
    DELETE,
    ChangeFeed,
    latest_field_update,
    get_latest_by_key,
    select_new_rows,
)
from docferry.operators.stage import StageResult
from docferry.session import materialize
from docferry.sources.buckets import BucketSpec, document_bucket_id
from docferry.sources.files import (
    APPEND,
    REWRITE,
    FileStore,
    Load,
    document_load_folder,
)
from docferry.sources.store import OutputMode, SaveMode
from docferry.streaming.sinks import REVISION, label_prefix

MAX_LOADS = 64
N_BUCKETS = 16
# Label prefix for compactions, which are rewrites that leave all documents unchanged.
COMPACTED_LABEL_PREFIX = "merged-"


@dataclass(frozen=True)
class MergedIndex(ABC):
    """A merge-on-read index where each document is the ``merge`` of all stored rows with the same ``keys``.

    Triggers only append, so their cost is proportional to the batch size. Once ``max_loads`` batches
    accumulate, they are compacted into one load without rewriting older data. ``compact`` performs a full
    compaction and can run as a separate job while the stream is active. Later reads re-aggregate only the
    keys changed since that compaction, provided the key set is small enough to broadcast.
    """

    store: FileStore
    name: str
    keys: Sequence[str]
    _: KW_ONLY
    max_loads: int = MAX_LOADS

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per key, keeping the same columns. The merge must be associative."""

    def documents(self) -> DataFrame:
        loads = self.store.current(self.name)
        if not loads or loads[0].label != self._label:
            return self.merge(self.store.read(self.name)).drop(REVISION)
        df = self.store.read_loads(self.name, loads)
        if len(loads) > 1:
            df = self._merge_changed(df, self.store.read_loads(self.name, loads[1:]))
        return df.drop(REVISION)

    def compact(self) -> None:
        """Rewrite the index with one row per key, without changing its logical contents."""
        self.store.rewrite(self.name, self.merge, label=self._label)

    def compact_if_due(self, batch_df: DataFrame) -> DataFrame:
        """Compact the trailing appends once ``max_loads`` accumulate. Use as a ``load(each_batch=...)`` callback."""
        loads = self.store.current(self.name)
        n_batches = len(
            list(takewhile(lambda load: load.mode == APPEND, reversed(loads)))
        )
        if n_batches >= self.max_loads:
            with suppress(IndexChangedError):
                self._home.rewrite(
                    self.name, self.merge, len(loads) - n_batches, self._label
                )
        return batch_df

    def merge_step(self, batch_df: DataFrame) -> DataFrame:
        """Compact the index if due, then merge the batch by key.

        Use as a ``load(each_batch=...)`` callback when batches may contain duplicate keys.
        """
        return self.merge(self.compact_if_due(batch_df))

    @property
    def _home(self) -> FileStore:
        """The store configured with this index's file layout."""
        return self.store

    @property
    def _label(self) -> str:
        """The label for compacted loads, which are guaranteed to be unique on ``keys``."""
        return f"{COMPACTED_LABEL_PREFIX}{zlib.crc32(repr(list(self.keys)).encode())}"

    def _merge_changed(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the rows whose key appears in ``changes_df``, passing the rest through without a shuffle.

        Falls back to a full merge if the changed key set is too large to broadcast.
        """
        keys_df = changes_df.select(*map(field, self.keys)).distinct()
        if not fits_broadcast(keys_df):
            return self.merge(df)
        df = df.alias("stored")
        keys_df = F.broadcast(keys_df.alias("changed"))
        join_cond = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"changed.{key}"))
            for key in map(quoted, self.keys)
        ]
        return self.merge(df.join(keys_df, join_cond, "semi")).unionByName(
            df.join(keys_df, join_cond, "anti")
        )


@dataclass(frozen=True)
class KeyedIndex(MergedIndex):
    """An index that keeps the latest row per key by ``order``. The default ordering suits Update output mode."""

    order: Sequence[str] = (REVISION,)

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_by_key(df, self.keys, self.order)


@dataclass(frozen=True)
class BucketedIndex(KeyedIndex):
    """A keyed index where every load is bucketed by key into the same ``n_buckets``.

    A single task merges each bucket across all loads, so reads need no shuffle regardless of the batch count, and
    a key lookup scans one bucket. Aim for about 1 GB per bucket. After an external load or a change to
    ``n_buckets``, reads remain correct but require a shuffle until the next ``compact``.
    """

    _: KW_ONLY
    n_buckets: int = N_BUCKETS

    def follow(
        self,
        source: str | DataFrame,
        output_mode: str = OutputMode.APPEND,
        **options: Any,
    ) -> StageResult:
        """Start a streaming load into the index, passing ``options`` to ``load``.

        Streaming aggregations use one state partition per bucket, which avoids a second shuffle on write.
        """
        batch_fn = (
            self.compact_if_due if output_mode == OutputMode.UPDATE else self.merge_step
        )
        options = {"state_partitions": self.n_buckets} | options
        return load(
            self._home,
            source,
            self.name,
            output_mode=output_mode,
            each_batch=batch_fn,
            **options,
        )

    def append(self, df: DataFrame, label: str | None = None) -> StageResult:
        """Append a batch, such as a backfill, with the same bucketing. Skip it if ``label`` is already committed."""
        return load(
            self._home,
            self.merge(df),
            self.name,
            save_mode=SaveMode.APPEND,
            label=label,
        )

    def documents(self) -> DataFrame:
        """Return the current documents, merging only the buckets modified since their last compaction."""
        loads = self.store.current(self.name)
        if not self._home.is_bucketed(self.name, loads):
            return (
                self.merge(self._unhidden(loads)).drop(REVISION)
                if self._layers(loads)
                else super().documents()
            )
        df = self._home.read_loads(self.name, loads)
        layers = self._layers(loads)
        if not layers:
            return self.merge(df).drop(REVISION)
        dirty_buckets = self._touched(loads[len(layers) :])
        documents_df = self._in_force(
            df, loads, layers, set(range(self.n_buckets)) - dirty_buckets
        )
        if dirty_buckets:
            documents_df = self.merge(
                self._in_force(df, loads, layers, dirty_buckets)
            ).unionByName(documents_df)
        return documents_df.drop(REVISION)

    def compact(self) -> None:
        """Rewrite the buckets modified since the last compaction, leaving other buckets' files untouched.

        The result is a layer that replaces the batches and supersedes the same buckets in earlier layers. The
        most recent layers are merged into it if they are fully superseded or the layer count reaches ``max_loads``.
        """
        loads = self.store.current(self.name)
        if not loads:
            raise IndexNotFoundError(f"no index {self.name} under {self.store.root}")
        if not self._home.is_bucketed(self.name, loads):
            self._home.replace_loads(
                self.name,
                0,
                loads,
                self.merge(self._unhidden(loads)),
                self._layer_label,
            )
            return
        layers = self._layers(loads)
        start = len(layers)
        dirty_buckets = self._touched(loads[len(layers) :])
        if start == len(loads):
            return
        while start and (layers[start - 1] <= dirty_buckets or start >= self.max_loads):
            start, dirty_buckets = start - 1, dirty_buckets | layers[start - 1]
        df = self._in_force(
            self._home.read_loads(self.name, loads), loads, layers, dirty_buckets
        )
        self._home.replace_loads(
            self.name, start, loads[start:], self.merge(df), self._layer_label
        )

    @property
    def _home(self) -> FileStore:
        return replace(self.store, buckets=BucketSpec(self.keys, self.n_buckets))

    @property
    def _layer_label(self) -> str:
        return f"{self._label}-layer"

    def _layers(self, loads: Sequence[Load]) -> list[set[int]]:
        """Return the bucket IDs in each compacted layer. Layers always precede all other loads."""
        layers = takewhile(lambda load: load.label == self._layer_label, loads)
        return [self.store.filled_buckets(self.name, layer) for layer in layers]

    def _touched(self, batches: Sequence[Load]) -> set[int]:
        return set().union(
            *(self.store.filled_buckets(self.name, batch) for batch in batches)
        )

    def _in_force(
        self,
        df: DataFrame,
        loads: Sequence[Load],
        layers: Sequence[set[int]],
        buckets: Collection[int],
    ) -> DataFrame:
        """Return the rows in ``buckets`` from each bucket's latest layer onward, pruning all other files."""
        latest_layer = _get_latest_layer_by_bucket(layers)
        starts = [
            latest_layer.get(bucket, 0) if bucket in buckets else len(loads)
            for bucket in range(self.n_buckets)
        ]
        return _filter_from_start_loads(df, loads, starts)

    def _unhidden(self, loads: Sequence[Load]) -> DataFrame:
        """Return all rows not superseded by a later layer, regardless of how layers and later loads are bucketed."""
        latest_layer = _get_latest_layer_by_bucket(self._layers(loads))
        starts = [
            latest_layer.get(bucket, 0)
            for bucket in range(max(latest_layer, default=0) + 1)
        ]
        return _filter_from_start_loads(
            self.store.read_loads(self.name, loads), loads, starts
        )


def _get_latest_layer_by_bucket(layers: Sequence[set[int]]) -> dict[int, int]:
    return {
        bucket: position
        for position, buckets in enumerate(layers)
        for bucket in buckets
    }


def _filter_from_start_loads(
    df: DataFrame, loads: Sequence[Load], starts: Sequence[int]
) -> DataFrame:
    """Keep each bucket's rows from load position ``starts[bucket]`` onward, plus all rows outside these buckets."""
    start = F.zeroifnull(
        F.get(
            F.from_json(F.lit(json.dumps(starts)), "array<int>"), document_bucket_id()
        )
    )
    return df.filter(
        F.array_position(F.lit([load.folder for load in loads]), document_load_folder())
        > start
    )


@dataclass(frozen=True)
class SummedIndex(MergedIndex):
    """An index that sums all non-key columns by key, so each batch writes only its partial sums."""

    def merge(self, df: DataFrame) -> DataFrame:
        totals = [
            F.sum(field(name)).alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(*map(field, self.keys)).agg(*totals)


@dataclass(frozen=True)
class BucketedSumIndex(SummedIndex, BucketedIndex):
    """Running totals for any key cardinality, with a stateless stream and shuffle-free reads.

    Each batch is summed by key and written to the buckets exactly once, even if replayed. A total is null
    until its key receives a non-null value, and null keys are grouped like any other key.
    """

    def follow(
        self,
        source: str | DataFrame,
        output_mode: str = OutputMode.APPEND,
        **options: Any,
    ) -> StageResult:
        """Start summing a stream of amounts, passing ``options`` to ``load``."""
        if OutputMode(output_mode) != OutputMode.APPEND:
            raise ValueError(
                f"a stream in {output_mode} mode repeats its totals, which must not be added up again"
            )
        return super().follow(source, output_mode, **options)


@dataclass(frozen=True)
class UpsertIndex:
    """An index maintained from a stream of full-document upserts and deletes.

    Conflicts are resolved by version rather than arrival order. Deletes are retained as tombstones, so
    a late-arriving older write cannot restore a deleted document. The stream is stateless, and
    documents are stored in a ``BucketedIndex``.
    """

    store: FileStore
    name: str
    feed: ChangeFeed
    max_loads: int = MAX_LOADS
    n_buckets: int = N_BUCKETS

    @property
    def keys(self) -> list[str]:
        return [self.feed.key]

    @property
    def _log(self) -> BucketedIndex:
        layout = {"max_loads": self.max_loads, "n_buckets": self.n_buckets}
        return BucketedIndex(
            self.store, self.name, self.keys, self.feed.order, **layout
        )

    def follow(self, changes_df: DataFrame, **options: Any) -> StageResult:
        """Start merging a change stream, passing ``options`` to ``load``."""
        return self._log.follow(self._entries(changes_df), **options)

    def append(self, changes_df: DataFrame) -> StageResult:
        """Merge a batch of changes between stream runs, such as the ``snapshot_writes`` of a backfill."""
        return self._log.append(self._entries(changes_df))

    def documents(self) -> DataFrame:
        return (
            self._log.documents().filter(self.feed.is_live()).drop(self.feed.operation)
        )

    def compact(self) -> None:
        """Keep only the latest change for each ID, which may be a tombstone."""
        self._log.compact()

    def _entries(self, changes_df: DataFrame) -> DataFrame:
        return self.feed.whole_document_changes(changes_df)


@dataclass(frozen=True)
class PatchedIndex(UpsertIndex):
    """An ``UpsertIndex`` that also supports partial updates, which set only the fields they provide values for.

    Each field is stored with the version that set it and resolved independently. An update can therefore arrive
    before the write it modifies, more than once, or after a compaction, and no trigger reads the stored document.
    Updating a missing or deleted document creates it, without restoring fields from before the delete.
    """

    @property
    def _log(self) -> BucketedIndex:
        return _FieldLog(
            self.store,
            self.name,
            self.keys,
            max_loads=self.max_loads,
            n_buckets=self.n_buckets,
        )

    def documents(self) -> DataFrame:
        """Return each live document's key, the version and position of its latest change, and its fields."""
        last_op = field(self.feed.operation)
        values = [field(name)["value"].alias(name) for name in self.feed.fields]
        order_cols = [last_op["set_by"][name].alias(name) for name in self.feed.order]
        return (
            self._log.documents()
            .filter(last_op["value"] != DELETE)
            .select(field(self.feed.key), *order_cols, *values)
        )

    def _entries(self, changes_df: DataFrame) -> DataFrame:
        return self.feed.field_settings(changes_df)


class _FieldLog(BucketedIndex):
    def merge(self, df: DataFrame) -> DataFrame:
        latest_updates = [
            latest_field_update(field(name)).alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(*map(field, self.keys)).agg(*latest_updates)


def start_deduplicated_load(
    store: FileStore,
    source: str | DataFrame,
    index: str,
    id_column: str,
    **options: Any,
) -> StageResult:
    """Start appending an at-least-once stream to the index, deduplicating on ``id_column``.

    Seen IDs are kept in streaming state, on executor disks and in the checkpoint. The state never expires,
    so duplicates are dropped however late they arrive, without reading the index. Only if another writer
    has also loaded the index, such as a backfill, is each batch checked against the stored IDs in its
    range. A null ID fails the stream, because the row cannot be deduplicated.
    """
    has_id = F.assert_true(
        field(id_column).isNotNull(), f"a row has no {id_column}"
    ).isNull()
    df = (
        store.spark.table(view_identifier(source))
        if isinstance(source, str)
        else source
    )

    def drop_backfilled_rows(batch_df: DataFrame) -> DataFrame:
        stream_prefix = label_prefix(batch_df)
        if all(
            entry.label.startswith(stream_prefix) or entry.mode.startswith(REWRITE)
            for entry in store.history(index)
        ):
            return batch_df
        return select_new_rows(
            store, materialize(batch_df), index, id_column, ids_grow=True
        )

    return load(
        store,
        df.filter(has_id).dropDuplicates([id_column]),
        index,
        each_batch=drop_backfilled_rows,
        **options,
    )
