"""Detect gaps in a counter sequence caused by values lost during ingestion into an index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.schemas import field

# Adjacent ranges are compared within blocks of 2^21 values, then 2^42, then across the whole counter.
# Each level emits one range per block, so no window partition exceeds 2^21 rows.
BLOCK_BITS = (21, 42, 63)


def find_counter_gaps(df: DataFrame, run_col: str, counter_col: str) -> DataFrame:
    """Return each run's missing ranges (``gap_start`` to ``gap_end``) between 0 and its maximum counter value.

    Duplicates, row order and negative values do not affect the result. No run is sorted in a single
    task, regardless of its length.
    """
    ranges_df = _find_present_ranges(df, run_col, counter_col)
    gap_dfs = []
    for bits in BLOCK_BITS:
        blocks_df = ranges_df.withColumn(
            "block", F.shiftright("first", bits)
        ).repartition("run", "block")
        # The last level covers whole runs, so it also detects a gap before a run's first value.
        lag_default = -1 if bits == BLOCK_BITS[-1] else None
        window = Window.partitionBy("run", "block").orderBy("first")
        gap_start = F.lag("last", 1, lag_default).over(window) + 1
        gap_end = F.col("first") - 1
        candidates_df = blocks_df.select(
            "run", gap_start.alias("gap_start"), gap_end.alias("gap_end")
        )
        gap_dfs.append(candidates_df.filter("gap_start <= gap_end"))
        ranges_df = blocks_df.groupBy("run", "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return (
        reduce(DataFrame.union, gap_dfs)
        .withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)
        .withColumnRenamed("run", run_col)
    )


def _find_present_ranges(df: DataFrame, run_col: str, counter_col: str) -> DataFrame:
    """Return contiguous ranges (``first`` to ``last``) of observed values, each at most 64 values long.

    Values are packed into 64-bit bitmaps before the shuffle, which deduplicates them and shrinks a gap-free
    run 64-fold. Only bitmaps with an unset bit are unpacked into individual values again.
    """
    values_df = df.select(
        field(run_col).alias("run"), field(counter_col).cast("bigint").alias("value")
    )
    bitmaps_df = (
        values_df.filter("value >= 0")
        .groupBy("run", F.expr("value & ~63L").alias("base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(value & 63)))").alias("bits"))
    )
    offsets_expr = "if(bits = -1, array(0), filter(sequence(0, 63), place -> bit_get(bits, place) = 1))"
    return bitmaps_df.select(
        "*", F.explode(F.expr(offsets_expr)).alias("offset")
    ).selectExpr(
        "run", "base + offset AS first", "base + if(bits = -1, 63, offset) AS last"
    )
