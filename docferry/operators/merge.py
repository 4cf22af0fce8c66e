"""Merge changes into documents by id.

Versions are always resolved with aggregates that Spark partially computes before the shuffle, so
even a document with a third of all changes causes no task skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.documents import drop_reserved_column, fingerprint
from docferry.functions.schemas import field
from docferry.operators.joins import fits_broadcast
from docferry.operators.load import load
from docferry.operators.stage import StageResult
from docferry.sources.files import FileStore
from docferry.sources.store import SaveMode

# Change feed operations: write a whole document, update its non-null fields, or delete it.
WRITE = "index"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a change feed. Changes are ordered by version, then by position."""

    fields: Sequence[str]
    key: str = "doc_id"
    version: str = "doc_version"
    position: str = "change_id"
    operation: str = "op_type"

    @property
    def order(self) -> list[str]:
        return [self.version, self.position]

    def whole_document_changes(self, changes: DataFrame) -> DataFrame:
        """Return the writes and deletes in ``changes``, with only the columns a merge needs."""
        required_columns = [self.key, *self.order, self.operation, *self.fields]
        return changes.filter(field(self.operation).isin(WRITE, DELETE)).select(
            *map(field, required_columns)
        )

    def is_live(self) -> Column:
        return field(self.operation) != DELETE

    def setting(self, name: str) -> Column:
        """Return a struct of the change's sort key (``set_by``) and the field's new ``value``, or null if not set.

        Writes and deletes set every field; updates set only their non-null fields.
        """
        value = (
            field(name)
            if name == self.operation
            else F.when(self.is_live(), field(name))
        )
        field_update = F.struct(
            F.struct(*map(field, self.order)).alias("set_by"), value.alias("value")
        )
        return F.when(
            (field(self.operation) != UPDATE) | value.isNotNull(), field_update
        )

    def field_settings(self, changes: DataFrame) -> DataFrame:
        """Project each write, update and delete to its key and a ``setting`` for the operation and each field."""
        field_updates = [
            self.setting(name).alias(name) for name in (self.operation, *self.fields)
        ]
        return changes.filter(field(self.operation).isin(WRITE, UPDATE, DELETE)).select(
            field(self.key), *field_updates
        )

    def snapshot_writes(self, documents: DataFrame, changes: DataFrame) -> DataFrame:
        """Convert ``documents`` to unversioned writes, typed like ``changes``, that any change supersedes."""
        unversioned = {
            name: F.lit(None).cast(changes.schema[name].dataType) for name in self.order
        }
        return documents.withColumns(unversioned | {self.operation: F.lit(WRITE)})


Merge = Callable[[DataFrame, DataFrame, ChangeFeed], DataFrame]


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns, along with any extra ``aggregates``."""
    values = F.struct(*[field(name) for name in df.columns if name not in keys])
    latest = F.max_by(values, F.struct(*map(field, order))).alias("_latest")
    grouped = df.groupBy(*map(field, keys)).agg(latest, *aggregates)
    return grouped.select(
        [
            F.col("_latest.*") if name == "_latest" else field(name)
            for name in grouped.columns
        ]
    )


def latest_field_update(field_update: Column) -> Column:
    """Aggregate to a field's latest ``ChangeFeed.setting``. Safe to apply incrementally and to duplicates."""
    return F.max_by(field_update, field_update["set_by"])


def upsert(stored: DataFrame, changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Apply the latest write or delete for each id. Any change supersedes the stored document.

    Stored documents are joined only to the changed ids, so a small feed does not shuffle a large index.
    """
    document_changes = feed.whole_document_changes(changes)
    unchanged = stored.join(
        document_changes.select(field(feed.key)).distinct(), feed.key, "left_anti"
    )
    latest_writes = get_latest_by_key(document_changes, [feed.key], feed.order).filter(
        feed.is_live()
    )
    upserts = latest_writes.select(*map(field, [feed.key, *feed.fields, feed.version]))
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def apply_changes(stored: DataFrame, changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the documents after applying all writes, partial updates and deletes in order.

    Changes are aggregated rather than replayed. A field takes its value from the last change that sets
    it: writes and deletes always do, and updates do when the field is non-null. Stored fields that are
    not in the feed are preserved by updates, but cleared by a write or a delete.

    If the changed ids are few enough to broadcast, only their documents are shuffled; otherwise all are.
    """
    operation = field(feed.operation)
    sort_key = F.struct(*map(field, feed.order))
    net_change = F.struct(
        F.max_by(feed.is_live(), sort_key).alias("is_live"),
        F.struct(
            *[
                latest_field_update(feed.setting(name)).alias(name)
                for name in feed.fields
            ]
        ).alias("fields"),
        F.max(field(feed.version)).alias("version"),
        F.bool_or(operation != UPDATE).alias("is_replaced"),
    )
    valid_changes = changes.filter(operation.isin(WRITE, UPDATE, DELETE))
    changes_by_key = valid_changes.groupBy(field(feed.key)).agg(
        net_change.alias("_change")
    )
    new_fields = [
        name for name in (*feed.fields, feed.version) if name not in stored.columns
    ]
    stored = stored.withColumns(dict.fromkeys(new_fields, F.lit(None)))
    change = F.col("_change")

    def resolve_field(name: str) -> Column:
        if name == feed.version:
            return F.coalesce(change["version"], field(name))
        if name not in feed.fields:
            return F.when(change.isNull() | ~change["is_replaced"], field(name))
        field_update = change["fields"][name]
        return F.when(field_update.isNull(), field(name)).otherwise(
            field_update["value"]
        )

    merged = _full_join(stored, changes_by_key, feed.key).filter(
        change.isNull() | change["is_live"]
    )
    values = [
        resolve_field(name).alias(name) for name in stored.columns if name != feed.key
    ]
    return merged.select(field(feed.key), *values)


def _full_join(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    changed_ids = changes.select(field(key))
    if not fits_broadcast(changed_ids):
        return stored.join(changes, key, "full")
    matched, unchanged = (
        stored.join(F.broadcast(changed_ids), key, how) for how in ("semi", "anti")
    )
    return matched.join(changes, key, "full").unionByName(
        unchanged, allowMissingColumns=True
    )


def merge_into(
    store: FileStore,
    index: str,
    changes: DataFrame,
    feed: ChangeFeed,
    merge: Merge = upsert,
) -> None:
    """Rewrite an index with ``upsert`` or ``apply_changes``. Keeps concurrent appends and loses no data on failure."""
    store.rewrite(index, lambda stored: merge(stored, store.as_stored(changes), feed))


def find_order_conflicts(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Find the documents that would be incorrect if writes and deletes were applied by position alone.

    A plain load by id applies them in that order. ``harm`` is ``stale`` if an older write would
    win, ``lost`` if an older delete would, and ``resurrected`` if a write would undo a newer delete.
    """
    change = F.struct(
        field(feed.version).alias("version"), feed.is_live().alias("is_live")
    )
    per_document = (
        feed.whole_document_changes(changes)
        .groupBy(field(feed.key))
        .agg(
            F.max_by(change, F.struct(*map(field, feed.order))).alias("newest"),
            F.max_by(change, field(feed.position)).alias("last"),
        )
    )
    expected, applied = F.col("newest"), F.col("last")
    conflict_type = (
        F.when(~expected["is_live"], "resurrected")
        .when(~applied["is_live"], "lost")
        .otherwise("stale")
    )
    has_conflict = (applied["version"] < expected["version"]) & (
        expected["is_live"] | applied["is_live"]
    )
    return per_document.filter(has_conflict).select(
        field(feed.key),
        conflict_type.alias("harm"),
        expected["version"].alias("newest_version"),
        applied["version"].alias("last_version"),
    )


def select_new_rows(
    store: FileStore, df: DataFrame, index: str, id_column: str, ids_grow: bool = False
) -> DataFrame:
    """Return one row per id not yet in the index. Rows are deduplicated map-side before a single shuffle by id.

    Only the index's id column is read. Set ``ids_grow`` if ids increase over time to limit the scan to
    the range of incoming ids, which skips older files. The result is the same either way.
    """
    deduplicated = df.dropDuplicates([id_column])
    if not store.exists(index):
        return deduplicated
    existing_ids = store.read(index).select(field(id_column))
    if ids_grow:
        min_id, max_id = df.agg(
            F.min(field(id_column)), F.max(field(id_column))
        ).first()
        existing_ids = existing_ids.filter(field(id_column).between(min_id, max_id))
    return deduplicated.join(existing_ids, id_column, "left_anti").select(
        *map(field, df.columns)
    )


def load_by_content_hash(
    store: FileStore, df: DataFrame, index: str, id_column: str = "content_id"
) -> StageResult:
    """Append rows that have no key, using a content hash as the id so that reloads are idempotent."""
    documents = store.as_stored(drop_reserved_column(df))
    with_ids = documents.withColumn(id_column, fingerprint(documents.columns, bits=256))
    new_rows = select_new_rows(store, with_ids, index, id_column)
    return load(store, new_rows, index, save_mode=SaveMode.APPEND)
