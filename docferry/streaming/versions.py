"""Time travel and change data feed for keyed indexes.

The loads between two versions identify the keys that may have changed. A bitmap of these keys prefilters
both versions before they are merged, so all other documents are scanned but never sorted or shuffled.

A version remains readable until the folders superseded by later loads are expired.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.operators.joins import prefilter_by_bitmap
from docferry.sources.files import APPEND, REWRITE, FileStore, Load
from docferry.streaming.change_log import (
    COMPACTED_LABEL_PREFIX,
    MergedIndex,
    UpsertIndex,
)

VersionedIndex = MergedIndex | UpsertIndex


class Version(NamedTuple):
    """An index version, identified by its write and rewrite counts. ``Version()`` is the initial empty index.

    A compaction may run concurrently with a stream and get the same load number, so one count would be ambiguous.
    """

    writes: int = 0
    rewrites: int = 0


def get_current_version(index: VersionedIndex) -> Version:
    return Version(*map(len, _get_writes_and_rewrites(index)))


def read_documents_at_version(index: VersionedIndex, version: Version) -> DataFrame:
    """Read the documents as of ``version``, ignoring later loads and compactions."""
    if not version.writes:
        return index.documents().limit(0)
    return replace(
        index,
        store=_SnapshotStore(
            **vars(index.store), loads=_get_history_at_version(index, version)
        ),
    ).documents()


def get_changes_between(
    index: VersionedIndex, since: Version, until: Version
) -> DataFrame:
    """Return one row per changed document, with ``key``, ``before`` and ``after`` structs and a ``change`` type.

    The type is ``created``, ``updated`` or ``deleted``, and the side without a document is null. Changes that
    were superseded or reverted are omitted. A field missing from one version is treated as null in that version.
    """
    signed_df = get_signed_changes(index, since, until)
    field_names = signed_df.schema["document"].dataType.names
    key_struct, value_struct = (
        F.struct(*(F.col("document")[name].alias(name) for name in struct_fields))
        for struct_fields in (
            index.keys,
            [name for name in field_names if name not in index.keys],
        )
    )
    row_images = [
        F.first(F.when(F.col("sign") == sign, value_struct), ignorenulls=True)
        for sign in (-1, 1)
    ]
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "created")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    paired_df = (
        signed_df.groupBy(key_struct).agg(*row_images).toDF("key", "before", "after")
    )
    return paired_df.filter(~before.eqNullSafe(after)).withColumn("change", change_type)


def get_signed_changes(
    index: VersionedIndex, since: Version, until: Version
) -> DataFrame:
    """Return each ``document`` that may have changed, with ``sign`` -1 for its pre-image and 1 for its post-image.

    Some unchanged documents may be included, always with both signs. After an overwrite, or a rewrite other
    than a compaction, all documents are included.
    """
    if since.writes > until.writes or since.rewrites > until.rewrites:
        raise ValueError(f"{since} is later than {until}")
    snapshots = [
        read_documents_at_version(index, version) for version in (since, until)
    ]
    new_loads = sorted(
        set(_get_history_at_version(index, until))
        - set(_get_history_at_version(index, since))
    )
    data_change_loads = [
        load
        for load in new_loads
        if not (
            load.mode.startswith(REWRITE)
            and load.label.startswith(COMPACTED_LABEL_PREFIX)
        )
    ]
    if not data_change_loads:
        snapshots = [snapshot.limit(0) for snapshot in snapshots]
    elif since.writes and all(load.mode == APPEND for load in data_change_loads):
        # Cast keys to string so that hashes stay stable if a later load widens the key type.
        key_hash = F.xxhash64(*(field(key).cast("string") for key in index.keys))
        changed_hashes_df = index.store.read_loads(
            index.name, data_change_loads
        ).select(key_hash)
        snapshots = [
            prefilter_by_bitmap(snapshot, key_hash, changed_hashes_df)
            for snapshot in snapshots
        ]
    before_df, after_df = (
        snapshot.select(
            F.struct("*").alias("document"), F.lit(sign).cast("long").alias("sign")
        )
        for snapshot, sign in zip(snapshots, (-1, 1), strict=True)
    )
    return after_df.unionByName(before_df, allowMissingColumns=True)


@dataclass(frozen=True)
class _SnapshotStore(FileStore):
    """A store that reads an index with its history restricted to ``loads``."""

    loads: Sequence[Load] = ()

    def history(self, index: str) -> list[Load]:
        return list(self.loads)


def _get_writes_and_rewrites(index: VersionedIndex) -> list[list[Load]]:
    history = index.store.history(index.name)
    return [
        [load for load in history if load.mode.startswith(REWRITE) == is_rewrite]
        for is_rewrite in (False, True)
    ]


def _get_history_at_version(index: VersionedIndex, version: Version) -> list[Load]:
    writes, rewrites = _get_writes_and_rewrites(index)
    if version.writes > len(writes) or version.rewrites > len(rewrites):
        raise ValueError(f"{index.name} has not reached {version}")
    return sorted(writes[: version.writes] + rewrites[: version.rewrites])
