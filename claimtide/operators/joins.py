"""Join strategies for skewed keys.

Adaptive query execution (AQE) detects skew from compressed shuffle sizes. That works when a hot key's rows differ,
in which case :func:`lookup_join` is enough. Duplicate rows compress so well that the skew can go undetected, so
joins on raw claim ids salt their keys explicitly.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.runtime.scratch import materialize

# Maximum number of narrow rows to broadcast (tens of megabytes).
MAX_BROADCAST_ROWS = 500_000

# Row count above which a key is considered hot, and the number of tasks shared by all hot keys.
HOT_ROWS = 100_000
_HOT_KEY_TASKS = 1000

# Maximum Bloom filter size in 64-bit words, and the number of bits each key sets within one word. Beyond a few
# million keys the filter saturates and its false positive rate rises.
FILTER_WORDS = 500_000
_BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table aggregated by ``key``, allowing AQE to split skewed partitions.

    AQE only optimizes a skewed join if both sides come directly from a shuffle. The lookup table is already
    partitioned by the join key and would not be shuffled, so it is rebalanced first. For the same reason, the
    result must not be grouped directly by the bare ``key``. A small lookup table is still broadcast.
    """
    return df.join(
        lookup.hint("rebalance"), [key] if isinstance(key, str) else list(key), how
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    at_most: int,
    position: Column,
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup`` table whose row count is bounded by ``at_most``.

    A small lookup table is broadcast. Otherwise, hot keys are salted in proportion to their row counts in ``df``.
    """
    if at_most <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, how)
    salts = compute_salt_counts(df.groupBy(key).count(), HOT_ROWS)
    return salted_join(df, lookup, key, how, salts=salts, position=position)


def bloom_filtered_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    keep_unmatched: bool = False,
    at_most: int,
    position: Column,
) -> DataFrame:
    """Run an inner or left :func:`skew_aware_join` on a materialized ``df`` with a low match rate.

    If ``lookup`` is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only the rows that pass
    the filter are counted, shuffled and joined exactly. The join key must have the same type on both sides.
    """
    how = "left" if keep_unmatched else "inner"
    if at_most <= MAX_BROADCAST_ROWS:
        return skew_aware_join(df, lookup, key, how, at_most=at_most, position=position)
    candidates, unmatched = _split_by_bloom_filter(df, lookup, key)
    joined = skew_aware_join(
        candidates, lookup, key, how, at_most=at_most, position=position
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    salts: Column,
    position: Column,
) -> DataFrame:
    """Run an inner or left join that spreads each key's rows over ``salts`` buckets, a count that may vary by key.

    The salt is derived from ``position``, a number that must vary within a key and be stable across task retries.
    """
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return (
        df.withColumn("_salt", F.pmod(position, salts).cast("int"))
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def compute_salt_counts(key_counts: DataFrame, hot_rows: int = HOT_ROWS) -> Column:
    """Build the ``salts`` expression for :func:`salted_join` from a DataFrame of (key, row count).

    Hot keys get salts in proportion to their row counts; all other keys get one. Only the ``_HOT_KEY_TASKS``
    largest keys are collected, since any further key's share would be less than one salt.
    """
    key, row_count = map(F.col, key_counts.columns)
    hot_key_counts = dict(
        key_counts.filter(row_count > hot_rows)
        .orderBy(row_count.desc())
        .head(_HOT_KEY_TASKS)
    )
    rows_per_salt = sum(hot_key_counts.values()) / _HOT_KEY_TASKS
    salt_counts = {
        value: math.ceil(count / rows_per_salt)
        for value, count in hot_key_counts.items()
    }
    # An outer join keeps rows with a null key, so null can be a hot key too.
    default_salts = F.when(key.isNull(), salt_counts.pop(None, 1)).otherwise(1)
    if not salt_counts:
        return default_salts
    salts_by_key = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(key.isin(list(salt_counts)), salts_by_key[key]).otherwise(
        default_salts
    )


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if its row count bound, ``at_most``, is within the broadcast limit."""
    return F.broadcast(df) if at_most <= MAX_BROADCAST_ROWS else df


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key definitely is not."""
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % FILTER_WORDS
    bit_offsets = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(key_mask).alias("_bits"))
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col(key).isNotNull() & F.col("_bits").bitwiseAND(
        key_mask
    ).eqNullSafe(key_mask)
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)
