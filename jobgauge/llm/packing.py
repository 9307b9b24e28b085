"""Variable-capacity best-fit packing of documents into training sequences.

Documents are hash-partitioned into shards of bounded size, and each shard is packed by best-fit
decreasing across all allowed lengths at once: an item goes into the open sequence, of any length,
that it fits most tightly. If none has room, a new sequence is opened at the length with the lowest
cost per token. Finally, each sequence is resized to the cheapest length that fits its contents
(Kang and Park, "Algorithms for the variable sized bin packing problem", 2003).

``pack_documents`` returns the layout and shuffles only ids and sizes. ``pack_tokens`` returns the
packed sequences and shuffles every token once.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from jobgauge.llm.expressions import bind_once
from jobgauge.session import materialize

PIECES_SCHEMA = "sequence_id long, capacity long, offset long, doc_id long, copy long, start long, length long"
SEQUENCES_SCHEMA = (
    "sequence_id long, capacity long, tokens array<int>, "
    "doc_ids array<long>, starts array<int>, lengths array<int>"
)


def attention_costs(
    lengths: Iterable[int], overhead: float = 64, attention_span: float = 65_536
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each length.

    Each sequence has a fixed ``overhead``. Attention cost is quadratic in the length and equals
    the linear cost at ``attention_span`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


DEFAULT_COSTS = attention_costs([512, 1024, 2048, 4096, 8192])


def pack_documents(
    documents: DataFrame,
    size: Column,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    documents_per_shard: int = 20_000,
) -> DataFrame:
    """Compute a packing layout that assigns every document token to exactly one sequence.

    Args:
        documents: Rows with a ``doc_id``.
        size: Token count of each row, such as ``tokens.token_count(F.col("text"))``.
        costs: Mapping from each allowed sequence length to the cost of one such sequence.
        documents_per_shard: Target number of rows packed per task.

    Returns:
        One row per piece: the ``length`` tokens from position ``start`` of a document are placed
        at ``offset`` in sequence ``sequence_id``, whose length is ``capacity``. Only documents
        that exceed the maximum sequence length are split into multiple pieces.

    Rows with a null or zero size produce no pieces, and empty input returns an empty result. Rows
    with the same id and size are all packed, and numbered from 0 in ``copy``; a null id is treated
    like any other id. Ties in size are broken by id, so the result does not depend on partitioning.
    """
    cost_by_length = dict(costs)
    max_length = _max_sequence_length(costs)
    doc_sizes = materialize(
        documents.select(col("doc_id").cast("long"), size.alias("size"))
    )
    doc_sizes = doc_sizes.filter(col("size") > 0)
    num_shards = max(1, math.ceil(doc_sizes.count() / documents_per_shard))

    # Distribute the copies of a heavily duplicated row round-robin across shards to avoid skew.
    salts = sequence(lit(0), least("copies", lit(num_shards)) - 1)
    base_shard = pmod(xxhash64("doc_id", "size"), lit(num_shards))
    sharded = (
        doc_sizes.groupBy("doc_id", "size")
        .agg(count("*").alias("copies"))
        .withColumn("lane", explode(salts))
        .withColumn("shard", (base_shard + col("lane")) % num_shards)
    )

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("size", "ascending")])
        pieces = [
            (row["doc_id"], copy, start, min(max_length, row["size"] - start))
            for row in rows.to_pylist()
            for copy in range(row["lane"], row["copies"], num_shards)
            for start in range(0, row["size"], max_length)
        ]
        doc_ids, copies, starts, lengths = zip(*pieces)
        bins, offsets, capacities = pack_best_fit(lengths, cost_by_length)
        columns = {
            "sequence_id": (key[0].as_py() << 32) + bins,
            "capacity": capacities[bins],
            "offset": offsets,
            "doc_id": doc_ids,
            "copy": copies,
            "start": starts,
            "length": lengths,
        }
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    return sharded.groupBy("shard").applyInArrow(pack_shard, PIECES_SCHEMA)


def pack_tokens(
    documents: DataFrame,
    tokens: Column,
    pad_token: int,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    tokens_per_shard: int = 8_000_000,
) -> DataFrame:
    """Pack the documents into padded token sequences that are ready for training.

    Args:
        documents: Rows with a ``doc_id``.
        tokens: Token array of each row, such as ``tokens.token_ids(F.col("text"))``.
        pad_token: Token used to pad each sequence to its capacity.
        costs: Mapping from each allowed sequence length to the cost of one such sequence.
        tokens_per_shard: Approximate number of tokens packed per task. Long documents are split
            before sharding, so their pieces are distributed across shards.

    Returns:
        One row per sequence: ``sequence_id``, ``capacity`` and ``tokens`` padded to that capacity.
        Pieces are contiguous, and ``doc_ids``, ``starts`` and ``lengths`` give the source of each.

    Null and empty arrays produce no pieces, and empty input returns no sequences. Duplicate rows
    are all packed, and a null id is treated like any other id. Ties in size are broken by read
    order: a retried task returns the same rows, but repartitioning the input may change the result.
    """
    cost_by_length = dict(costs)
    max_length = _max_sequence_length(costs)

    def split_into_pieces(doc_tokens: Column) -> Column:
        def build_piece(start: Column) -> Column:
            piece_tokens = F.slice(doc_tokens, start + 1, max_length)
            return struct(start.alias("start"), piece_tokens.alias("tokens"))

        starts = sequence(lit(0), F.size(doc_tokens) - 1, lit(max_length))
        return when(F.size(doc_tokens) > 0, transform(starts, build_piece))

    piece_array = bind_once(tokens.cast("array<int>"), split_into_pieces).alias(
        "pieces"
    )
    pieces = materialize(
        documents.select(col("doc_id").cast("long"), piece_array)
        .select("doc_id", inline("pieces"))
        .withColumn("serial", monotonically_increasing_id())
    )
    (total_tokens,) = pieces.agg(F.sum(F.size("tokens"))).first()
    num_shards = math.ceil((total_tokens or 1) / tokens_per_shard)

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("serial")
        lengths = pc.list_value_length(rows["tokens"]).to_numpy()
        bins, offsets, capacities = pack_best_fit(lengths.tolist(), cost_by_length)
        order = np.lexsort([offsets, bins])
        sorted_rows = rows.take(order)
        piece_offsets = np.searchsorted(bins[order], np.arange(len(capacities) + 1))
        token_offsets = np.cumsum([0, *lengths[order]])[piece_offsets]
        flat_tokens = sorted_rows["tokens"].combine_chunks().flatten()
        return pa.table(
            {
                "sequence_id": (key[0].as_py() << 32) + np.arange(len(capacities)),
                "capacity": capacities,
                "tokens": pa.ListArray.from_arrays(token_offsets, flat_tokens),
                "doc_ids": pa.ListArray.from_arrays(
                    piece_offsets, sorted_rows["doc_id"].combine_chunks()
                ),
                "starts": pa.ListArray.from_arrays(
                    piece_offsets, sorted_rows["start"].combine_chunks()
                ),
                "lengths": pa.ListArray.from_arrays(piece_offsets, lengths[order]),
            }
        )

    sharded = pieces.withColumn("shard", pmod(xxhash64("serial"), lit(num_shards)))
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, SEQUENCES_SCHEMA)
    padding = array_repeat(
        lit(pad_token), (col("capacity") - F.size("tokens")).cast("int")
    )
    return packed.withColumn("tokens", concat("tokens", padding))


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack one shard and return each item's bin and offset, and each bin's final capacity."""
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    bin_loads: list[int] = []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    remaining_tokens = sum(sizes)

    def get_feasible_capacities(num_tokens: int) -> list[int]:
        return sorted(capacity for capacity in costs if capacity >= num_tokens)

    for item in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        size = sizes[item]
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space = min(
                get_feasible_capacities(size),
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return (
        bins,
        offsets,
        np.array(
            [min(get_feasible_capacities(load), key=costs.get) for load in bin_loads]
        ),
    )


def _max_sequence_length(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1:
        raise ValueError(
            "expected at least one sequence length, and only positive ones"
        )
    return max(costs)
