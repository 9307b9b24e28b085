"""Find connected components within groups using a pairwise matcher, without enumerating all pairs.

Each task traverses the members of a group and compares each one only with unvisited members. It
returns a spanning forest, so a group of n duplicates costs n comparisons and n edges.

A group too large for one task is split into blocks. A few members are replicated to every block
so that the per-block forests can be merged. Members still outside the group's largest component
are then compared with the whole group, one pair of blocks (a tile) at a time. The components are
therefore identical to those of an all-pairs comparison within each group, and no task holds more
than two blocks.

The last step is quadratic for a large group whose members are mostly unrelated. Callers that can
split such members into finer groups without separating a relevant pair should pass ``regroup``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from jobgauge.operators.components import connected_components
from jobgauge.operators.skew import get_shuffle_partitions, broadcast_or_salted_join
from jobgauge.session import materialize

# Takes the row indices of a member and its candidates, and returns the candidates that match.
NeighborFinder = Callable[[int, np.ndarray], np.ndarray]
PairMatcher = Callable[[pa.RecordBatch], NeighborFinder]
Regrouper = Callable[[DataFrame], DataFrame]

# Members replicated to every block of a group make up about 1 / _COMMON_SHARE of a block.
_COMMON_SHARE = 16

# Regroup a group when more than this many blocks fall outside its largest component.
_MAX_MINORITY_BLOCKS = 2


def connect_within_groups(
    members: DataFrame,
    matcher: PairMatcher,
    block_load: int,
    regroup: Regrouper | None = None,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that matches a member of one of its groups.

    Args:
        members: Rows with ``group``, ``node``, ``load`` (the row's cost to a task), and the
            columns that the matcher reads. A node may belong to several groups.
        matcher: Builds a symmetric neighbor finder for a batch of members.
        block_load: Target total load per block.
        regroup: Takes a DataFrame of ``node`` and returns those nodes as members of new groups.
    """
    return connected_components(_build_edges(members, matcher, block_load, regroup))


def _build_edges(
    members: DataFrame,
    matcher: PairMatcher,
    block_load: int,
    regroup: Regrouper | None = None,
) -> DataFrame:
    members = materialize(members)
    num_blocks = ceil(F.sum("load") / block_load).alias("blocks")
    large_groups = materialize(
        members.groupBy("group").agg(num_blocks).filter(col("blocks") > 1)
    )
    self_labelled = members.withColumn("label", col("node"))
    if large_groups.isEmpty():
        return _build_spanning_forests(self_labelled, array("group"), matcher)

    with_blocks = broadcast_or_salted_join(
        self_labelled, large_groups, ["group"], "left"
    ).fillna({"blocks": 1})
    bucket = pmod(xxhash64("node", "group"), col("blocks") * _COMMON_SHARE)
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block_ids = when(bucket == 0, all_blocks).otherwise(array(bucket % col("blocks")))
    tiles = transform(block_ids, lambda block: xxhash64("group", block))
    edges = materialize(_build_spanning_forests(with_blocks, tiles, matcher))

    labelled = (
        broadcast_or_salted_join(members, large_groups, ["group"], "left_semi")
        .join(connected_components(edges), "node", "left")
        .select(*members.columns, coalesce("component", "node").alias("label"))
    )
    unresolved = materialize(_assign_minority_blocks(materialize(labelled), block_load))
    is_fragmented = col("stray_blocks") > _MAX_MINORITY_BLOCKS
    if regroup and not unresolved.filter(is_fragmented).isEmpty():
        regrouped = regroup(unresolved.filter(is_fragmented).select("node").distinct())
        edges = edges.union(_build_edges(regrouped, matcher, block_load))
        unresolved = unresolved.filter(~is_fragmented)
    return edges.union(_build_spanning_forests(unresolved, _minority_tiles(), matcher))


def _assign_minority_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Keep multi-component groups and add block counts inside and outside the largest component."""
    component_loads = members.groupBy("group", "label").agg(F.sum("load").alias("load"))
    block_counts = component_loads.groupBy("group").agg(
        max_by("label", struct("load", "label")).alias("largest"),
        ceil(F.max("load") / block_load).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("stray_blocks"),
    )
    return broadcast_or_salted_join(
        members, materialize(block_counts.filter(col("stray_blocks") > 0)), ["group"]
    )


def _minority_tiles() -> Column:
    """Return tile ids pairing each block outside the largest component with all group blocks."""
    num_minority = col("stray_blocks")
    num_main = col("main_blocks")
    is_minority = col("label") != col("largest")
    node_hash = xxhash64("node")
    block = when(is_minority, pmod(node_hash, num_minority)).otherwise(
        num_minority + pmod(node_hash, num_main)
    )
    paired_blocks = sequence(
        lit(0), when(is_minority, num_minority + num_main).otherwise(num_minority) - 1
    )
    return transform(
        paired_blocks,
        lambda other: xxhash64("group", least(block, other), greatest(block, other)),
    )


def _build_spanning_forests(
    members: DataFrame, tiles: Column, matcher: PairMatcher
) -> DataFrame:
    """Shuffle members to their ``tiles`` and return edges between the labels connected in each."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            find_neighbors, labels = matcher(batch), batch["label"].to_numpy()
            _, starts = np.unique(batch["tile"].to_numpy(), return_index=True)
            edges = [
                edge
                for start, stop in pairwise([*starts, len(batch)])
                for edge in _spanning_forest(
                    np.arange(start, stop), labels, find_neighbors
                )
            ]
            endpoints = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    tiled = members.withColumn("tile", explode(tiles))
    partitioned = tiled.repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        find_edges, "a long, b long"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans two batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tiles = buffer["tile"].to_numpy()
        if last_start := np.searchsorted(tiles, tiles[-1]):
            yield buffer[:last_start]
            buffer = buffer[last_start:]
    if buffer is not None:
        yield buffer


def _spanning_forest(
    unvisited: np.ndarray, labels: np.ndarray, find_neighbors: NeighborFinder
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between labels. Members sharing a label are already connected."""
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        reached = labels[unvisited] == root
        frontier = list(unvisited[reached])
        unvisited = unvisited[~reached]
        while frontier and len(unvisited):
            neighbor_labels = list(
                set(labels[find_neighbors(frontier.pop(), unvisited)])
            )
            if neighbor_labels:
                yield from ((root, label) for label in neighbor_labels)
                reached = np.isin(labels[unvisited], neighbor_labels)
                frontier.extend(unvisited[reached])
                unvisited = unvisited[~reached]
