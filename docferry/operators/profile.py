"""Data profiling estimates for choosing partition keys, sizing a load and deciding whether to repair an index."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.documents import row_hash, value_hash
from docferry.functions.schemas import field
from docferry.operators.joins import fits_broadcast
from docferry.operators.reconcile import IN_SOURCE, union_sides
from docferry.session import materialize, create_report_df

# Sketches are merged by this many tasks first, so that no task receives one from every scan task.
MERGE_GROUPS = 256
# 2^14 HyperLogLog registers give a standard error of 0.8%.
CARDINALITY_BITS = 14
# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_merge_group")


def estimate_field_cardinalities(df: DataFrame) -> DataFrame:
    """Return exact non-null and null counts and an approximate distinct count for each column."""
    partial_aggs = [F.count("*").alias("n_rows")]
    final_aggs = []
    for i, struct_field in enumerate(df.schema):
        value = field(struct_field.name)
        count_name = f"filled_{i}"
        sketch_name = f"sketch_{i}"
        hashed = F.when(value.isNotNull(), value_hash(value, struct_field.dataType))
        partial_aggs += [
            F.count(value).alias(count_name),
            F.hll_sketch_agg(hashed, CARDINALITY_BITS).alias(sketch_name),
        ]
        final_aggs.append(
            F.struct(
                F.lit(struct_field.name).alias("column_name"),
                F.zeroifnull(F.sum(count_name)).alias("n_filled"),
                F.zeroifnull(F.sum("n_rows") - F.sum(count_name)).alias("n_null"),
                F.hll_sketch_estimate(F.hll_union_agg(sketch_name)).alias(
                    "approx_distinct"
                ),
            )
        )
    sketches = df.select("*", _merge_group()).groupBy("_merge_group").agg(*partial_aggs)
    return sketches.agg(F.array(*final_aggs).alias("columns")).select(
        F.inline("columns")
    )


def find_hot_keys(
    df: DataFrame, key_columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values of each key column, including null, estimated to hold at least ``min_share`` of all rows.

    A single scan builds a frequent-items sketch per column, with an error below a fifth of
    ``min_share``. The ``key_columns`` must have a common type.
    """
    # A sketch tracking k items has an error of at most about 3 / k of the row count.
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    # At most 1 / min_share values can be hot; twice that leaves room for overestimates.
    top_k = F.lit(math.ceil(2 / min_share))
    unpivoted = df.unpivot([], list(map(field, key_columns)), "key_column", "key_value")
    partial_sketches = (
        unpivoted.select("*", _merge_group())
        .groupBy("key_column", "_merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key_value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("n_rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("n_rows").alias("total_rows"),
    )
    frequent_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return merged_sketches.select(
        "key_column", frequent_items.alias("key_value", "approx_rows"), "total_rows"
    ).filter(F.col("approx_rows") >= F.col("total_rows") * min_share)


def profile_document_sizes(
    dump: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Summarize a dump's document sizes in bytes per index: exact count, total and max, and approximate percentiles."""
    sizes = dump.select(
        F.col("_index").alias("index_name"),
        "_id",
        F.octet_length("_source").cast("bigint").alias("bytes"),
    ).distinct()
    quantiles = F.percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return sizes.groupBy("index_name").agg(
        F.count("*").alias("n_docs"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        *[
            quantiles[i].alias(f"p{percentile}_bytes")
            for i, percentile in enumerate(percentiles)
        ],
    )


def estimate_differences(
    source: DataFrame, index: DataFrame, sample_size: int = 2**20
) -> DataFrame:
    """Estimate how many distinct rows are ``missing``, ``unexpected`` and ``matched``.

    Both sides are sampled on the same hash range, so a row is sampled on both sides or on neither,
    and only about ``sample_size`` hashes are shuffled at any scale. If duplicates leave too few
    distinct rows, sampling is repeated with a larger fraction. Results are exact for small
    inputs.
    """
    combined = union_sides(source, index)
    hashes = combined.select(
        row_hash(combined.drop(IN_SOURCE).schema).alias("hash"), IN_SOURCE
    )
    row_counts = {"source_count": source.count(), "index_count": index.count()}
    fraction = min(1.0, sample_size / max(*row_counts.values(), 1))
    sample_counts = _count_sides(hashes, fraction)
    while fraction < 1 and sum(sample_counts.values()) < sample_size / 2:
        fraction = min(
            1.0, fraction * sample_size / max(sum(sample_counts.values()), 1)
        )
        sample_counts = _count_sides(hashes, fraction)
    return create_report_df(
        source.sparkSession,
        [
            {"side": side, "approx_rows": round(n / fraction), **row_counts}
            for side, n in sample_counts.items()
        ],
        "side string, approx_rows bigint, source_count bigint, index_count bigint",
    )


def _count_sides(hashes: DataFrame, fraction: float) -> dict[str, int]:
    if fraction < 1:
        hashes = hashes.filter(F.col("hash") < int(fraction * 2**64) - 2**63)
    sides = hashes.groupBy("hash").agg(
        F.bool_or(IN_SOURCE).alias("in_source"),
        (~F.bool_and(IN_SOURCE)).alias("in_index"),
    )
    totals = sides.agg(
        F.count_if(~F.col("in_index")).alias("missing"),
        F.count_if(~F.col("in_source")).alias("unexpected"),
        F.count_if(F.col("in_source") & F.col("in_index")).alias("matched"),
    )
    return totals.first().asDict()


def spot_check(
    source: DataFrame,
    index: DataFrame,
    key: str,
    group: str,
    per_group: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``per_group`` source rows from each ``group`` and count their matching documents in the index.

    Returns ``key, group, group_rows, n_index_docs``. The rows with the lowest key hashes are selected,
    so the sample is uniform and deterministic. Each task shuffles only its local top rows per group,
    as long as ``per_group`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000).
    """
    df = source.select(field(key), field(group))
    sample_window = Window.partitionBy(field(group)).orderBy(
        F.xxhash64(F.lit(seed), field(key)), field(key)
    )
    top_rows = df.withColumn("_draw", F.row_number().over(sample_window)).filter(
        F.col("_draw") <= per_group
    )
    group_sizes = df.groupBy(field(group).alias("_group")).agg(
        F.count("*").alias("group_rows")
    )
    with_group_sizes = top_rows.join(
        group_sizes, field(group).eqNullSafe(F.col("_group"))
    )
    sample = materialize(with_group_sizes.drop("_draw", "_group"))
    sample_keys = sample.select(field(key))
    index_keys = index.select(field(key))
    # A sample too large to broadcast is joined only after the index keys have been aggregated.
    if fits_broadcast(sample_keys):
        index_keys = index_keys.join(F.broadcast(sample_keys), key, "left_semi")
    doc_counts = index_keys.groupBy(field(key)).agg(F.count("*").alias("n_index_docs"))
    return sample.join(doc_counts, key, "left").fillna(0, ["n_index_docs"])
