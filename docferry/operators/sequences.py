"""Skew-tolerant forward fill and lead over the ordered rows of each key.

A plain window would sort all rows of a key in one task. Instead, hot keys are detected by sampling and
range-partitioned into time slices that run in separate tasks. Per-slice summaries propagate the last and
first values to neighbouring slices. Rows are shuffled once, and results do not depend on slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.session import materialize

SLICE_ROWS = 100_000
# Maximum number of slice boundaries to broadcast. Beyond this limit, slices get larger instead.
MAX_CUTS = 100_000
# Keys with fewer boundaries than this are treated as sampling noise rather than hot keys.
MIN_SLICE_BOUNDARIES = 3


def fill_forward_and_backward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fill_columns: Mapping[str, Column],
    lead_columns: Mapping[str, Column] | None = None,
    *,
    descending: bool = False,
    slice_rows: int | None = SLICE_ROWS,
) -> DataFrame:
    """Add ``fill_columns`` forward-filled with the last non-null value, and ``lead_columns`` from the next row.

    Rows are partitioned by ``keys`` and sorted by ``order``; only identical rows may tie. Null is a valid key
    and sorts as the lowest value. Hot keys are split into slices of about ``slice_rows`` rows. Pass None to
    skip sampling when the input is known to be small.
    """
    lead_structs = {
        name: F.struct(value.alias("value"))
        for name, value in (lead_columns or {}).items()
    }
    sort_key = F.struct(*map(field, order))
    key = F.struct(*map(field, keys))

    def build_window(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        sort_columns = [
            field(name).desc() if descending else field(name) for name in order_by
        ]
        return Window.partitionBy(*map(field, partition_by)).orderBy(*sort_columns)

    def apply_window(
        window: WindowSpec,
        fills: Mapping[str, Column],
        leads: Mapping[str, Column],
        frame_end: int,
    ) -> dict:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        forward_filled = {
            name: F.last(value, ignorenulls=True).over(frame)
            for name, value in fills.items()
        }
        return forward_filled | {
            name: F.lead(value).over(window) for name, value in leads.items()
        }

    sliced_df = _with_slices(df, key, sort_key, slice_rows) if slice_rows else None
    if sliced_df is None:
        filled_df = df.withColumns(
            apply_window(build_window(keys, order), fill_columns, lead_structs, 0)
        )
    else:
        last_by, first_by = (F.min_by, F.max_by) if descending else (F.max_by, F.min_by)
        summaries_df = (
            sliced_df.filter("_slice >= 0")
            .groupBy("_key", "_slice")
            .agg(
                *(
                    last_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                    for name, value in fill_columns.items()
                ),
                *(
                    first_by(value, sort_key).alias(name)
                    for name, value in lead_structs.items()
                ),
            )
        )
        summary_columns = (
            {name: field(name) for name in columns}
            for columns in (fill_columns, lead_structs)
        )
        carryover_columns = apply_window(
            build_window(["_key"], ["_slice"]), *summary_columns, -1
        )
        carryover = F.struct(
            *(value.alias(name) for name, value in carryover_columns.items())
        )
        carryover_df = summaries_df.select("_key", "_slice", carryover.alias("_edge"))
        windowed_df = sliced_df.withColumns(
            apply_window(
                build_window(["_key", "_slice"], order), fill_columns, lead_structs, 0
            )
        )
        merged_columns = {
            name: F.coalesce(field(name), F.col("_edge")[name])
            for name in carryover_columns
        }
        filled_df = (
            windowed_df.join(carryover_df, ["_key", "_slice"], "left")
            .withColumns(merged_columns)
            .drop("_key", "_slice", "_edge")
        )
    return filled_df.withColumns({name: field(name)["value"] for name in lead_structs})


def _with_slices(
    df: DataFrame, key: Column, sort_key: Column, slice_rows: int
) -> DataFrame | None:
    """Add ``_key`` and ``_slice`` (-1 for non-hot keys), or return None if there are no hot keys."""
    sample_hash = F.xxhash64(key, sort_key)
    sample_df = (
        df.filter(F.pmod(sample_hash, F.lit(slice_rows)) == 0)
        .select(key, sort_key, sample_hash)
        .toDF("_key", "point", "draw")
    )
    grouped_sample = sample_df.orderBy("draw").limit(MAX_CUTS).groupBy("_key")
    hot_keys = (
        grouped_sample.agg(F.sort_array(F.collect_set("point")).alias("_cuts"))
        .filter(F.size("_cuts") >= MIN_SLICE_BOUNDARIES)
        .persist()
    )
    try:
        max_boundaries = hot_keys.agg(F.max(F.size("_cuts"))).first()[0]
        if max_boundaries is None:
            return None
        boundaries_df = materialize(hot_keys)
    finally:
        hot_keys.unpersist()

    # Binary search, one bit at a time, for the number of boundaries at or before the row's sort key.
    sliced_df = (
        df.withColumn("_key", key)
        .join(F.broadcast(boundaries_df), "_key", "left")
        .withColumn("_slice", F.lit(0))
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        boundary_reached = F.try_element_at("_cuts", candidate_slice) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.when(boundary_reached, candidate_slice).otherwise(F.col("_slice")),
        )
    return sliced_df.withColumn(
        "_slice", F.when(F.col("_cuts").isNull(), -1).otherwise(F.col("_slice"))
    ).drop("_cuts")
