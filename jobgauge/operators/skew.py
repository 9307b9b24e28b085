"""Join helpers that handle data skew with salting, broadcasts and Bloom filters.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
The lookups in this library join to an aggregate, so they salt hot keys explicitly.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from jobgauge.functions.literals import typed_literal

HOT_KEY_ROWS_CONF = "spark.jobgauge.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

BROADCAST_ROWS_CONF = "spark.jobgauge.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Lower bound on how many of the most frequent keys are considered for salting.
MIN_HOT_KEYS = 1_000

_SAMPLES_PER_HOT_KEY = 100
_SALT_COLUMN = "_salt"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to its number of salt buckets.

    The counts are estimated from a sample. They affect only partitioning, never query results.
    At least four keys per shuffle partition are considered, so a key beyond that limit accounts
    for less than a quarter of an average task's rows.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    sample_threshold = min(threshold, _SAMPLES_PER_HOT_KEY)
    max_buckets = 4 * get_shuffle_partitions(spark)
    top_key_counts = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction=sample_threshold / threshold, seed=0)
        .groupBy("key")
        .count()
        .filter(col("count") > sample_threshold)
        .orderBy(desc("count"))
        .take(max(MIN_HOT_KEYS, max_buckets))
    )
    return {
        key_hash: min(math.ceil(count / sample_threshold), max_buckets)
        for key_hash, count in top_key_counts
    }


def is_hot_key(hot_keys: Mapping[int, int], keys: Sequence[str]) -> Column:
    """Return whether a row's key is among those found by :func:`find_hot_keys`."""
    return xxhash64(*keys).isin(list(hot_keys))


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``df`` and replicate their ``lookup_df`` rows to every salt bucket.

    Returns both sides and the new join keys. Rows with other keys are not replicated.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df, lookup_df, list(keys)
    bucket_counts = map_from_arrays(
        typed_literal(list(hot_keys), "array<bigint>"),
        typed_literal(list(hot_keys.values()), "array<int>"),
    )
    num_buckets = when(
        is_hot_key(hot_keys, keys), bucket_counts[xxhash64(*keys)]
    ).otherwise(1)
    # The partition id spreads out identical rows and, unlike a random salt, is stable across retries.
    salt = pmod(
        pmod(F.hash(*df.columns), num_buckets) + spark_partition_id(), num_buckets
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        df.withColumn(_SALT_COLUMN, salt),
        lookup_df.withColumn(_SALT_COLUMN, all_salts),
        [*keys, _SALT_COLUMN],
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting any hot keys in ``df``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    df, lookup_df, keys = salt_hot_keys(df, lookup_df, keys)
    return df.join(lookup_df, keys, how).drop(_SALT_COLUMN)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    width: int = 1,
) -> DataFrame:
    """Broadcast join a materialised lookup table if it fits; otherwise use :func:`salted_join`."""
    if fits_broadcast(lookup_df, width):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter of the keys in ``keys_df`` to ``df``, without shuffling ``df``.

    Use it before an exact join to keep wide, unmatched rows out of the shuffle. The filter is
    stored as a table of 64-bit words that never exceeds the broadcast row limit. Too many keys
    for its size raise the false positive rate, but there are no false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(max(1, _get_broadcast_row_limit(df.sparkSession))))
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, position) for position in bit_positions],
    )
    cast_keys_df = keys_df.select(
        *[col(key).cast(df.schema[key].dataType) for key in keys]
    )
    bloom_filter_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter_df), might_contain, "left_semi")


def make_semi_join_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies an exact semi join against the materialised ``keys_df``.

    There is no shuffle if the keys can be broadcast. Otherwise a Bloom filter limits the shuffle
    to little more than the matching rows.
    """
    keys = keys_df.columns
    if fits_broadcast(keys_df):
        return lambda df: df.join(broadcast(keys_df), keys, "left_semi")
    return lambda df: prefilter_by_keys(df, keys_df, keys).join(
        keys_df, keys, "left_semi"
    )


def fits_broadcast(df: DataFrame, width: int = 1) -> bool:
    """Return whether a table of fixed-size rows is within the broadcast row limit.

    ``width`` is the row size as a multiple of a narrow row of two or three numeric columns.
    """
    return df.count() * width <= _get_broadcast_row_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it fits; otherwise the join shuffles it."""
    return broadcast(df) if fits_broadcast(df) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
