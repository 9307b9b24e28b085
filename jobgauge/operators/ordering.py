"""Ranks, row numbers and running totals that never sort a large table in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from jobgauge.functions.literals import typed_literal
from jobgauge.session import materialize

RANGE_PARTITION_COLUMN = "_slice"
_LOCAL_INDEX_COLUMN = "_serial"

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Ties beyond the limit are dropped. Spark applies the limit in every task before the shuffle,
    so large groups are cheap.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows into range partitions of similar size, identified by ``RANGE_PARTITION_COLUMN``.

    The result is materialised because the partition boundaries are estimated by sampling and
    must be the same for every consumer.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {
        RANGE_PARTITION_COLUMN: spark_partition_id(),
        _LOCAL_INDEX_COLUMN: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(index_cols))


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers. The driver collects only one summary row per partition."""
    partitioned_df = range_partition(df, order_by)
    partition_stats = sorted(
        partitioned_df.groupBy(RANGE_PARTITION_COLUMN)
        .agg(F.min(_LOCAL_INDEX_COLUMN), count("*"))
        .collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offset_by_partition = {
        partition_id: start - min_index
        for (partition_id, min_index, _), start in zip(partition_stats, starts)
    }
    offsets = [
        offset_by_partition.get(partition_id)
        for partition_id in range(max(offset_by_partition, default=0) + 1)
    ]
    row_number = col(_LOCAL_INDEX_COLUMN) + get(
        typed_literal(offsets, "array<bigint>"), col(RANGE_PARTITION_COLUMN)
    )
    return partitioned_df.select(*df.columns, row_number.alias(output_col))


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` per group, for groups of any size.

    Each range partition computes a local cumulative sum and adds the group's total from preceding
    partitions. The sum over the whole group is added as ``group_total``. The keys must not be
    null, and ``order_by`` must not produce ties.
    """
    partitioned_df = range_partition(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_PARTITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, RANGE_PARTITION_COLUMN)
        .agg(F.sum(value_col).alias("held"))
        .withColumn("carried", coalesce(F.sum("held").over(preceding_window), lit(0)))
        .withColumn("group_total", F.sum("held").over(Window.partitionBy(*keys)))
    )
    local_window = Window.partitionBy(*keys, RANGE_PARTITION_COLUMN).orderBy(*order_by)
    running_total = col("carried") + F.sum(value_col).over(local_window)
    joined_df = partitioned_df.join(offsets_df, [*keys, RANGE_PARTITION_COLUMN])
    return joined_df.select(*df.columns, running_total.alias(output_col), "group_total")
