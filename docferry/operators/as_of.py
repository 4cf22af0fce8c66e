"""As-of (point-in-time) joins and document version history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from docferry.functions.documents import row_hash
from docferry.functions.schemas import field
from docferry.functions.temporal import to_micros
from docferry.operators.merge import DELETE, UPDATE, WRITE, ChangeFeed
from docferry.operators.sequences import SLICE_ROWS, fill_forward_and_backward


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: Sequence[str],
    name: str = "version",
    *,
    forward: bool = False,
    strict: bool = False,
    within: timedelta | float | None = None,
    slice_rows: int | None = SLICE_ROWS,
) -> DataFrame:
    """Left-join each probe row to the latest row of ``versions`` at or before its ``time``, as the struct ``name``.

    Both sides must have ``keys`` and ``time``, which is a timestamp or a number. Ties on time go to the
    greatest ``tie_break``. ``forward`` instead matches the earliest version at or after the probe, with ties
    going to the smallest. ``strict`` excludes exact time matches, and ``within`` sets the maximum time difference.
    The struct is null when there is no match, and a null key or time never matches.

    The sides are unioned and sorted by time to avoid a many-to-many join, and hot keys are split into slices.
    """
    is_timestamp = isinstance(probes.schema[time].dataType, TimestampType)
    to_numeric_time = F.unix_micros if is_timestamp else lambda value: value
    key_aliases = [f"_key_{i}" for i in range(len(keys))]
    key_cols = [
        field(key).alias(alias) for key, alias in zip(keys, key_aliases, strict=True)
    ]
    tie_break_cols = [
        field(column).alias(f"_tie_{i}") for i, column in enumerate(tie_break)
    ]
    # At equal times, versions must sort before the probe if it is allowed to match them.
    probe_sort_flag = forward == strict

    def to_events(
        df: DataFrame, sort_flag: bool, struct_name: str, *extra_sort_cols: Column
    ) -> DataFrame:
        sort_cols = (
            to_numeric_time(field(time)).alias("_time"),
            F.lit(sort_flag).alias("_turn"),
            *extra_sort_cols,
        )
        return df.select(
            *key_cols,
            *sort_cols,
            row_hash(df.schema).alias("_hash"),
            F.struct("*").alias(struct_name),
        )

    valid_versions = versions.filter(
        reduce(and_, (field(column).isNotNull() for column in (*keys, time)))
    )
    version_events = to_events(
        valid_versions, not probe_sort_flag, "_version", *tie_break_cols
    )
    all_events = version_events.unionByName(
        to_events(probes, probe_sort_flag, "_probe"), allowMissingColumns=True
    )
    sort_cols = version_events.columns[len(keys) : -1]
    matched_version = F.col("_found")
    filled_df = fill_forward_and_backward(
        all_events,
        key_aliases,
        sort_cols,
        {"_found": F.col("_version")},
        descending=forward,
        slice_rows=slice_rows,
    )

    is_within_tolerance = F.col("_time").isNotNull()
    if within is not None:
        is_within_tolerance = F.abs(
            F.col("_time") - to_numeric_time(matched_version[time])
        ) <= (to_micros(within) if is_timestamp else within)
    return filled_df.filter(F.col("_turn") == probe_sort_flag).select(
        "_probe.*", F.when(is_within_tolerance, matched_version).alias(name)
    )


def build_version_history(
    changes: DataFrame, feed: ChangeFeed, time: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: the document after each write or update, with ``valid_from`` and ``valid_to``.

    Changes are ordered by ``time``, then by the feed's order. A validity interval ends at the document's next
    change, including a delete, and is open-ended if there is none. An update to a missing document starts from
    nulls. Redelivered changes are deduplicated, and changes with a null time are dropped.

    As in ``apply_changes``, changes are not replayed: each field is forward-filled from the last change that set it.
    """
    operation = field(feed.operation)
    identity_cols = [feed.position, feed.key, feed.version]
    valid_changes = changes.filter(
        operation.isin(WRITE, UPDATE, DELETE) & field(time).isNotNull()
    )
    distinct_changes = valid_changes.select(
        *map(field, [*identity_cols, time, feed.operation, *feed.fields])
    ).distinct()

    def build_assignment(name: str) -> Column:
        value = F.struct(F.when(feed.is_live(), field(name)).alias("value"))
        return F.when((operation != UPDATE) | field(name).isNotNull(), value)

    forward_fills = {name: build_assignment(name) for name in feed.fields}
    backward_fills = {"valid_to": field(time)}
    states_df = fill_forward_and_backward(
        distinct_changes,
        [feed.key],
        [time, *feed.order],
        forward_fills,
        backward_fills,
        slice_rows=slice_rows,
    )
    value_cols = [field(name)["value"].alias(name) for name in feed.fields]
    validity_cols = field(time).alias("valid_from"), "valid_to"
    return states_df.filter(feed.is_live()).select(
        *map(field, identity_cols), *validity_cols, *value_cols
    )
