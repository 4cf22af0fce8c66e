"""Join helpers for broadcast size checks, bitmap prefiltering and salting hot keys.

Adaptive query execution splits skewed join partitions, but measures them in compressed bytes.
Duplicate rows compress extremely well, so it either misses the skew or splits far too coarsely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.documents import to_json_document
from docferry.functions.schemas import field

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Minimum number of occurrences for a key to count as hot.
HOT_KEY_THRESHOLD = 10_000
MAX_CROWDS = 1_000
# One salt per bit of a long, so a single bitmask records the salts a group uses.
N_SALTS = 64
# Size of the prefilter bitmap. At 64 bits per row of two longs, a full bitmap takes MAX_BROADCAST_BYTES.
SIEVE_BITS = 1 << 27


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure the uncompressed size of ``df`` and return whether it is small enough to broadcast."""
    size_bytes = (
        df.agg(F.sum(F.octet_length(to_json_document(df.columns)))).first()[0] or 0
    )
    return size_bytes <= max_bytes


def prefilter_by_bitmap(
    df: DataFrame, numeric_key: Column, filter_keys: DataFrame
) -> DataFrame:
    """Keep the rows whose ``numeric_key`` may be in the single-column ``filter_keys``, without shuffling ``df``.

    The filter keys, including null, are encoded in a fixed-size bitmap that is broadcast.
    A false positive occurs only when a key equals a filter key modulo ``SIEVE_BITS``.
    """
    return _join_bitmap(df, numeric_key, filter_keys, "semi")


def flag_bitmap_matches(
    df: DataFrame, numeric_key: Column, filter_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking the rows that ``prefilter_by_bitmap`` would keep."""
    joined = _join_bitmap(df, numeric_key, filter_keys, "left")
    return joined.withColumn(flag_column, F.col("_bits").isNotNull()).drop(
        "_word", "_bits"
    )


def _join_bitmap(
    df: DataFrame, numeric_key: Column, filter_keys: DataFrame, how: str
) -> DataFrame:
    def get_word_and_bit(value: Column) -> tuple[Column, Column]:
        slot = F.pmod(F.coalesce(value.cast("long"), F.lit(-1)), F.lit(SIEVE_BITS))
        return F.shiftright(slot, 6), (slot % 64).cast("int")

    word, bit = get_word_and_bit(F.col("number"))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap = (
        filter_keys.toDF("number").groupBy(word.alias("_word")).agg(bits.alias("_bits"))
    )
    word, bit = get_word_and_bit(numeric_key)
    return df.join(
        F.broadcast(bitmap),
        (word == bitmap["_word"]) & (F.bit_get(bitmap["_bits"], bit) == 1),
        how,
    )


def select_top_hot_keys(key_counts: DataFrame, copies: str) -> DataFrame:
    """Return the hot keys with the highest ``copies`` count, to be handled by broadcast before a shuffle.

    The selection is deterministic and limited to ``MAX_CROWDS`` keys. Every key left for the shuffle
    is either below ``HOT_KEY_THRESHOLD`` or holds less than ``1 / MAX_CROWDS`` of all rows.
    """
    hot_keys = key_counts.filter(field(copies) >= HOT_KEY_THRESHOLD)
    return hot_keys.orderBy(
        field(copies).desc(), *map(field, key_counts.columns)
    ).limit(MAX_CROWDS)


def hash_bucket(count: int, *columns: Column | str) -> Column:
    """Hash ``columns`` uniformly into one of ``count`` buckets, deterministically across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(count))


def aggregate_with_salts(
    df: DataFrame, key: str, salt_by: str, **totals: Column
) -> DataFrame:
    """Aggregate by ``key`` for ``join_salted_summary``, recording each group's salts in the bitmask ``salts``."""
    salt_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_by))
    )
    return df.groupBy(key).agg(
        salt_mask.alias("salts"), *(expr.alias(name) for name, expr in totals.items())
    )


def join_salted_summary(
    df: DataFrame, summary: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their group's summary, distributing each group over up to ``N_SALTS`` tasks.

    A summary row is replicated only for the salts its group uses, so small groups add no overhead.
    """
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(N_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    replicated = summary.withColumn("salt", F.explode(used_salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated, [key, "salt"], how)
        .drop("salt")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join that tolerates any ``key`` skew in ``df``. Reads ``df`` twice."""
    return join_salted_summary(
        df, lookup.join(aggregate_with_salts(df, key, salt_by), key), key, salt_by, how
    )


def _salt(salt_by: str) -> Column:
    return hash_bucket(N_SALTS, F.lit("salt"), salt_by).cast("int")
