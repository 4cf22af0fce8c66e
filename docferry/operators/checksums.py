"""Locate drift between an index and its source using checksums over progressively narrower id ranges.

A range's checksum is the sum of its row hashes. This allows partial aggregation before the shuffle, and
checksums of narrow ranges roll up into wider ones. Ranges with matching counts and checksums hold the same
rows, barring a 1 in 2^64 chance of collision, so only mismatched ranges need a row-level comparison.

Each task emits few ranges if the tables are roughly sorted by id. Any other ordering gives the same
result, but the widest level may shuffle up to one small partial aggregate per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.functions.documents import document_digest, row_hash
from docferry.functions.schemas import field
from docferry.operators.joins import prefilter_by_bitmap
from docferry.operators.reconcile import (
    IN_SOURCE,
    Diff,
    find_distinct_differences,
    union_sides,
    find_unmatched_rows,
)
from docferry.session import materialize, observe_metrics
from docferry.sources.store import IndexStore

Digest = Callable[[StructType], Column]

# From wide to narrow. All widths are powers of two.
SEARCH_WIDTHS = (256, 16)
RANGE_COLUMNS = ["range_width", "range_start"]
CHECKSUM_COLUMNS = ["source_count", "index_count", "source_checksum", "index_checksum"]
MISMATCH_CONDITION = "source_count != index_count OR source_checksum != index_checksum"


def find_distinct_drifted_rows(
    source: DataFrame, index: DataFrame, key: str | None = None
) -> DataFrame:
    """Run ``find_distinct_differences`` on pruned inputs, so the shuffle scales with drift rather than table size."""
    return find_distinct_differences(
        *prune_matching_ranges(source, index, key, row_hash)
    )


def find_drifted_rows(
    source: DataFrame, index: DataFrame, key: str | None = None
) -> Diff:
    """Run ``find_unmatched_rows`` on pruned inputs, so the shuffle scales with drift rather than table size."""
    return find_unmatched_rows(
        *prune_matching_ranges(source, index, key, _document_hash)
    )


def prune_matching_ranges(
    source: DataFrame,
    index: DataFrame,
    key: str | None,
    digest: Digest,
    widths: Sequence[int] = SEARCH_WIDTHS,
) -> tuple[DataFrame, DataFrame]:
    """Drop most matching rows from both sides without changing the result of comparing them.

    ``key`` must hold integers or nulls. Without a key, ranges are defined over the row hashes. Each width
    costs one scan, which aggregates only the ranges that mismatched at the previous width. The search stops
    when another scan is not worthwhile: nothing differs, over 99% of rows are in mismatched ranges, or those
    ranges average no more rows per side than the next width.
    """
    hash_col = digest(union_sides(source, index).drop(IN_SOURCE).schema)
    range_key = (
        field(key).cast("long")
        if key
        else F.shiftrightunsigned(hash_col, 63 - source.count().bit_length())
    )
    sides = _cast_to_common_types(source, index)
    for width, next_width in zip(widths, [*widths[1:], 0], strict=True):
        row_count = F.col("source_count") + F.col("index_count")
        is_mismatch = F.expr(MISMATCH_CONDITION)
        ranges, metrics = observe_metrics(
            compute_range_checksums(*sides, range_key, hash_col, width),
            n_rows=F.zeroifnull(F.sum(row_count)),
            n_suspects=F.zeroifnull(F.sum(F.when(is_mismatch, row_count))),
            n_ranges=F.count_if(is_mismatch),
        )
        mismatched_ranges = materialize(
            ranges.filter(is_mismatch).select("range_start")
        )
        n_rows, n_candidate_rows, n_ranges = (
            metrics.get[name] for name in ("n_rows", "n_suspects", "n_ranges")
        )
        if 4 * n_candidate_rows <= 3 * n_rows:
            sides = [
                _filter_to_ranges(df, range_key, mismatched_ranges, width)
                for df in sides
            ]
        if (
            n_candidate_rows <= 2 * next_width * n_ranges
            or 100 * n_candidate_rows > 99 * n_rows
        ):
            break
    return tuple(sides)


def compute_range_checksums(
    source: DataFrame, index: DataFrame, range_key: Column, hash_col: Column, width: int
) -> DataFrame:
    """Return ``range_start`` and ``CHECKSUM_COLUMNS`` for each non-empty range. Null keys form their own range."""
    bucketed_df = union_sides(source, index).select(
        _range_start(range_key, width).alias("range_start"),
        hash_col.cast("decimal(20,0)").alias("hash"),
        IN_SOURCE,
    )
    side_conditions = F.col(IN_SOURCE), ~F.col(IN_SOURCE)
    checksums = [
        F.zeroifnull(F.sum(F.when(condition, F.col("hash"))))
        for condition in side_conditions
    ]
    return (
        bucketed_df.groupBy("range_start")
        .agg(*map(F.count_if, side_conditions), *checksums)
        .toDF("range_start", *CHECKSUM_COLUMNS)
    )


def build_checksum_tree(
    source: DataFrame, index: DataFrame, key: str, widths: Sequence[int]
) -> DataFrame:
    """Return ``RANGE_COLUMNS`` and ``CHECKSUM_COLUMNS`` at every width, in one scan per side. Rows are hashed as JSON."""
    hash_col = _document_hash(union_sides(source, index).drop(IN_SOURCE).schema)
    leaf_ranges = compute_range_checksums(
        source, index, field(key).cast("long"), hash_col, min(widths)
    )
    exploded_df = leaf_ranges.select(
        _explode_ranges(F.col("range_start"), widths), *CHECKSUM_COLUMNS
    )
    return exploded_df.groupBy(RANGE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in CHECKSUM_COLUMNS)
    )


def audit_ranges(
    source: DataFrame,
    index: DataFrame,
    key: str,
    widths: Sequence[int],
    keep_in: IndexStore,
    output_prefix: str = "drift",
) -> Diff:
    """Report the ranges at every width that contain an unmatched row, as defined by ``find_unmatched_rows``.

    Each range has ``source_count, index_count, n_missing, n_unexpected``, including duplicates. Ranges that differ
    only in duplicate counts are omitted. The full checksum tree is written to ``keep_in`` as
    ``<output_prefix>-checksums``, and the unmatched rows as ``<output_prefix>-rows``.
    """
    keep_in.write(
        build_checksum_tree(source, index, key, widths), f"{output_prefix}-checksums"
    )
    mismatched_ranges = keep_in.read(f"{output_prefix}-checksums").filter(
        MISMATCH_CONDITION
    )
    range_key = field(key).cast("long")
    leaf_ranges = mismatched_ranges.filter(F.col("range_width") == min(widths))
    diff = find_unmatched_rows(
        *(
            _filter_to_ranges(df, range_key, leaf_ranges, min(widths))
            for df in (source, index)
        )
    )
    keep_in.write(diff.rows, f"{output_prefix}-rows")

    exploded_df = keep_in.read(f"{output_prefix}-rows").select(
        _explode_ranges(range_key, widths), "side"
    )
    counts_df = (
        exploded_df.unionByName(mismatched_ranges, allowMissingColumns=True)
        .groupBy(RANGE_COLUMNS)
        .agg(
            *(F.max(name).alias(name) for name in CHECKSUM_COLUMNS[:2]),
            *(
                F.count_if(F.col("side") == side).alias(f"n_{side}")
                for side in ("missing", "unexpected")
            ),
        )
    )
    return Diff(counts_df.filter("n_missing + n_unexpected > 0"), diff.is_equal)


def _document_hash(schema: StructType) -> Column:
    return document_digest(schema)["high"]


def _cast_to_common_types(source: DataFrame, index: DataFrame) -> list[DataFrame]:
    """Cast both sides to the wider column types, since a number's hash depends on its type."""
    combined_df = union_sides(source, index)
    return [
        combined_df.filter(F.col(IN_SOURCE) == is_source).drop(IN_SOURCE)
        for is_source in (True, False)
    ]


def _filter_to_ranges(
    df: DataFrame, range_key: Column, ranges: DataFrame, width: int
) -> DataFrame:
    """Keep all rows in ``ranges``. Any false-positive range is kept in full and on both sides."""
    return prefilter_by_bitmap(
        df,
        F.shiftright(range_key, _bits(width)),
        ranges.select(F.shiftright("range_start", _bits(width))),
    )


def _explode_ranges(range_key: Column, widths: Sequence[int]) -> Column:
    ranges = [
        F.struct(
            F.lit(width).alias(RANGE_COLUMNS[0]),
            _range_start(range_key, width).alias(RANGE_COLUMNS[1]),
        )
        for width in widths
    ]
    return F.inline(F.array(*ranges))


def _range_start(range_key: Column, width: int) -> Column:
    return range_key.bitwiseAND(-1 << _bits(width))


def _bits(width: int) -> int:
    if width < 1 or width & (width - 1):
        raise ValueError(f"the width of a range must be a power of two, not {width}")
    return width.bit_length() - 1
