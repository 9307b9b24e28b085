"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Each dimension is a list of rows sorted by that component. The lists are scanned in lockstep, best
entries first, and the entries seen so far give lower and upper bounds on each row's score. A query
terminates early once no other row can outscore the k rows with the highest lower bounds; exact
scores are then computed for those k (Fagin, Lotem and Naor, "Optimal aggregation algorithms for
middleware", 2001).

Rows are hash-partitioned into shards and queries into blocks. Each task searches one shard for one
block, so neither side is broadcast and task memory is bounded. Spark merges the per-shard results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from jobgauge.operators.ordering import top_n_per_group

# Scan depths, as fractions of the list length, at which the stopping condition is checked.
_CHECKPOINT_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 1)
_MAX_BOUNDS_PER_BATCH = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    rows_per_shard: int = 8_192,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return the ``k`` rows with the highest inner product per query, or all rows if there are fewer.

    Args:
        queries: ``vec_id`` and an integer array ``vector``.
        rows: The vectors to search, with the same columns.
        k: Number of results per query.
        skip_own_id: Whether to exclude the row with the same id as the query.
        rows_per_shard: Target shard size. Together with ``queries_per_block``, sets the task size.
        queries_per_block: Target block size. Each row is shuffled once per block.

    Returns:
        ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically
    greatest vector. Shorter vectors, including empty ones, are zero-padded. Scores are clamped to
    the range of a long. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards = max(1, math.ceil(rows.count() / rows_per_shard))
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        is_valid = isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
        return (
            df.filter(is_valid)
            .groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.max("vector").cast("array<long>").alias("vector"))
            .withColumn(
                partition_col,
                pmod(F.hash("vec_id", lit(partition_col)), lit(num_partitions)),
            )
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = _search_shard(block, shard.sort_by("vec_id"), k, skip_own_id)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], results)))

    grouped_queries = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    grouped_rows = partition_and_replicate(
        rows, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    candidates = grouped_queries.cogroup(grouped_rows).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_sorted_lists(
    queries: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` row indices, unordered, and the scan depth at which it stopped.

    A query scans a list in descending order if its component is positive and in ascending order
    otherwise, so each dimension appears twice, once negated. Ties go to the lower row index.
    """
    num_rows = len(rows)
    weights = np.maximum(np.hstack([queries, -queries]), 0) * num_rows
    tie_breaker = np.arange(num_rows)[::-1].astype(rows.dtype)
    top_indices = np.empty((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for depth, lower_bounds, upper_bounds in _scan_sorted_lists(
        np.hstack([rows, -rows]).T
    ):
        active_queries = np.flatnonzero(depths == 0)
        for batch in np.array_split(
            active_queries,
            math.ceil(len(active_queries) * num_rows / _MAX_BOUNDS_PER_BATCH),
        ):
            min_scores = weights[batch] @ lower_bounds + tie_breaker
            max_scores = weights[batch] @ upper_bounds + tie_breaker
            is_candidate = max_scores >= np.partition(min_scores, -k)[:, [-k]]
            is_resolved = is_candidate.sum(axis=1) == k
            top_indices[batch[is_resolved]] = np.nonzero(is_candidate[is_resolved])[
                1
            ].reshape(-1, k)
            depths[batch[is_resolved]] = depth
        if depths.all():
            break
    return top_indices, depths


def _scan_sorted_lists(
    lists: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan the lists in descending order, yielding the depth and per-entry bounds at each checkpoint.

    An unseen entry is bounded by the list's minimum and its next unread value.
    """
    num_rows = lists.shape[1]
    order = np.argsort(-lists, axis=1)
    sorted_values = np.take_along_axis(lists, order, axis=1)
    lower_bounds = np.repeat(sorted_values[:, [-1]], num_rows, axis=1)
    prev_depth = 0
    for depth in sorted(
        {math.ceil(num_rows * fraction) for fraction in _CHECKPOINT_FRACTIONS}
    ):
        np.put_along_axis(
            lower_bounds,
            order[:, prev_depth:depth],
            sorted_values[:, prev_depth:depth],
            axis=1,
        )
        yield depth, lower_bounds, np.maximum(
            lower_bounds, sorted_values[:, [min(depth, num_rows - 1)]]
        )
        prev_depth = depth


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> np.ndarray:
    """Return the query ids, row ids and scores of each query's top matches within one shard."""
    if not len(block) or not len(shard):
        return np.empty((3, 0), np.int64)
    vectors = _to_padded_matrix(
        pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
    )
    # Doubles represent integers exactly up to 2**53; fall back to Python ints for larger values.
    score_bound = (
        np.abs(vectors.astype(float)).max() ** 2 * vectors.shape[1] * len(shard)
    )
    queries, rows = np.split(
        vectors.astype(float if score_bound < 2**52 else object), [len(block)]
    )

    top_indices, _ = search_sorted_lists(queries, rows, min(k + skip_own_id, len(rows)))
    scores = np.column_stack(
        [(queries * rows[row_indices]).sum(axis=1) for row_indices in top_indices.T]
    )
    row_ids = shard["vec_id"].to_numpy()[top_indices]
    query_ids = np.broadcast_to(block["vec_id"].to_numpy()[:, None], top_indices.shape)
    results = np.stack(
        [
            query_ids,
            row_ids,
            scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
        ]
    )
    return results[:, (row_ids != query_ids) | (not skip_own_id)]


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
