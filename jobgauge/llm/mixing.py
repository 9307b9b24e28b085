"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, repeated up to the allowed limit, and
split into equal-size blocks. Each slot in the mixture (a "seat" in apportionment terms) goes to
the source with the highest quotient ``target / (2 * allocated + 1)``. A source's allocation never
shrinks as the total grows, so a shard's integer quotas are the difference between two cumulative
allocations. Every shard can therefore be computed independently and stays close to the target
weights. A seeded permutation of each source's blocks then selects which ones fill each quota. The
text itself never goes through a shuffle.
"""

import heapq
import math
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    xxhash64,
)

from jobgauge.functions.literals import create_literal_df
from jobgauge.llm.expressions import integer_divide
from jobgauge.operators.ordering import add_running_total
from jobgauge.operators.skew import broadcast_or_salted_join
from jobgauge.schemas import DOUBLE, INT, LONG, TEXT, struct
from jobgauge.session import collect_bounded, materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_SOURCES_SCHEMA = struct(
    code=INT,
    source=TEXT,
    source_size=LONG,
    target=DOUBLE,
    drawn=LONG,
    seats=LONG,
    stride=LONG,
)


@dataclass(frozen=True)
class MixturePlan:
    """The sampling plan for a data mixture.

    Attributes:
        documents: ``doc_id, source, size, source_size, target`` for every document.
        quotas: Number of ``blocks`` that each ``shard`` samples from each ``source``.
        spans: ``shard, source, block, doc_id, copy, start, length``. The block contains ``length``
            tokens from offset ``start`` of the document; ``copy`` is the repetition index.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of tokens sampled including repeats."""
        token_counts = self.spans.groupBy(_null_safe_join_key()).agg(
            F.sum("length").alias("taken")
        )
        joined = self.documents.select("*", _null_safe_join_key()).join(
            token_counts, "_document", "left"
        )
        return joined.drop("_document").fillna({"taken": 0})

    def whole_documents(self, df: DataFrame) -> DataFrame:
        """Return each row of ``df`` once per sampled copy, rounded to the nearest whole copy."""
        copies = F.round(col("taken") / col("size")).cast("int").alias("_copies")
        copy_counts = materialize(
            self.taken().filter(col("taken") > 0).select(_null_safe_join_key(), copies)
        )
        packed = df.select(F.struct("*").alias("row"), _null_safe_join_key())
        joined = broadcast_or_salted_join(packed, copy_counts, ["_document"], width=4)
        return joined.select(inline(array_repeat("row", col("_copies"))))


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_tokens: int = 128,
    blocks_per_shard: int = 32_768,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixturePlan:
    """Plan a mixture containing ``share`` times the corpus token count.

    Args:
        documents: Rows with ``doc_id`` and ``source``.
        size: Token count of each row.
        weights: Weight of each source (0 if omitted), or a function that returns the weights for
            the list of all sources, sorted by code point with null last.
        share: Size of the mixture relative to the corpus.
        max_repeats: Maximum number of times a token is sampled. Any resulting shortfall is
            redistributed to the other sources by weight.
        block_tokens: Tokens per block, the unit of apportionment. A source deviates from its
            target by about half a block.
        blocks_per_shard: Number of blocks in an output shard.
        seed: Random seed for document order and block selection.
        max_sources: Maximum number of sources to collect to the driver. Raises if exceeded.

    Null sources and ids are treated as regular values. A null size counts as 0, and empty documents
    are never sampled. Rows with the same id and source are sampled together as one document of
    their total size. Tied quotients go to the earlier source. Empty input yields an empty plan.
    """
    spark = documents.sparkSession
    doc_sizes = documents.select(
        "doc_id", "source", greatest(size, lit(0)).alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )
    source_sizes = dict(
        collect_bounded(doc_sizes.groupBy("source").sum("size"), max_sources, "sources")
    )
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )

    capacities = [max_repeats * source_sizes[name] for name in names]
    targets = compute_capped_targets(
        source_weights, capacities, Fraction(share) * sum(source_sizes.values())
    )
    limits = [
        -(-capacity // block_tokens) * (target > 0)
        for capacity, target in zip(capacities, targets)
    ]
    total_blocks = min(math.ceil(sum(targets) / block_tokens), sum(limits))
    target_weights = [float(target) for target in targets]
    block_counts = allocate_sainte_lague(target_weights, limits, total_blocks)

    rng = random.Random(seed)
    source_rows = zip(
        range(len(names)),
        names,
        map(source_sizes.get, names),
        target_weights,
        [
            min(count * block_tokens, capacity)
            for count, capacity in zip(block_counts, capacities)
        ],
        block_counts,
        [_pick_coprime_stride(count, rng) for count in block_counts],
    )
    sources = broadcast(create_literal_df(spark, source_rows, _SOURCES_SCHEMA))
    renamed = doc_sizes.withColumnRenamed("source", "name")
    planned_docs = renamed.join(sources, col("name").eqNullSafe(col("source"))).drop(
        "name"
    )
    quotas = _compute_shard_quotas(
        spark, target_weights, limits, total_blocks, blocks_per_shard
    ).join(sources, "code")
    blocks = _split_into_blocks(planned_docs, block_tokens, seed)
    # Force a sort-merge join: the selected blocks are exploded from a few rows, so the optimizer
    # would underestimate their size and broadcast them.
    spans = blocks.join(_select_blocks(quotas).hint("merge"), ["code", "block"])
    return MixturePlan(
        documents=planned_docs.select(
            "doc_id", "source", "size", "source_size", "target"
        ),
        quotas=quotas.select("shard", "source", "blocks"),
        spans=spans.select(
            "shard", "source", "block", "doc_id", "copy", "start", "length"
        ),
    )


def compute_capped_targets(
    weights: Sequence[float], capacities: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Split the budget by weight, redistributing any excess over a source's capacity."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    exact_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(exact_weights.values())
    targets = [Fraction(0)] * len(weights)
    for source in sorted(
        exact_weights, key=lambda source: capacities[source] / exact_weights[source]
    ):
        targets[source] = min(
            Fraction(capacities[source]),
            budget * exact_weights[source] / remaining_weight,
        )
        budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def allocate_sainte_lague(
    weights: Sequence[float], limits: Sequence[int], total_blocks: int
) -> list[int]:
    """Allocate ``total_blocks`` to sources by highest quotient, capping each at its limit.

    Guaranteed blocks are allocated up front, so the work does not grow with ``total_blocks``.
    """
    min_blocks_per_weight = (total_blocks - len(weights)) / (sum(weights) or 1)
    allocated = [
        min(limit, max(0, math.floor(weight * min_blocks_per_weight)))
        for weight, limit in zip(weights, limits)
    ]

    def heap_entry(source: int) -> tuple[float, int]:
        return -weights[source] / (2 * allocated[source] + 1), source

    heap = sorted(
        heap_entry(source)
        for source, limit in enumerate(limits)
        if allocated[source] < limit
    )
    for _ in range(total_blocks - sum(allocated)):
        _, source = heapq.heappop(heap)
        allocated[source] += 1
        if allocated[source] < limits[source]:
            heapq.heappush(heap, heap_entry(source))
    return allocated


def _compute_shard_quotas(
    spark: SparkSession,
    weights: list[float],
    limits: list[int],
    total_blocks: int,
    blocks_per_shard: int,
) -> DataFrame:
    """Return the ``blocks`` per shard and source, and the count allocated to ``earlier`` shards."""

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                before = allocate_sainte_lague(
                    weights, limits, shard * blocks_per_shard
                )
                after = allocate_sainte_lague(
                    weights, limits, min((shard + 1) * blocks_per_shard, total_blocks)
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "shard": shard,
                            "code": code,
                            "earlier": old,
                            "blocks": new - old,
                        }
                        for code, (old, new) in enumerate(zip(before, after))
                        if new > old
                    ]
                )

    shards = spark.range(-(-total_blocks // blocks_per_shard))
    return shards.mapInArrow(
        apportion, "shard long, code long, earlier long, blocks long"
    )


def _select_blocks(quotas: DataFrame) -> DataFrame:
    """Map each quota slot to a block. A stride coprime to the block count selects each once."""
    slot = explode(sequence(col("earlier") + 1, col("earlier") + col("blocks")))
    block = (col("seat").cast("decimal(19, 0)") * col("stride")) % col("seats")
    slots = quotas.withColumn("seat", slot)
    return slots.select("shard", "code", block.cast("long").alias("block"))


def _split_into_blocks(
    planned_docs: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return the document spans that make up the sampled blocks of each source's token stream."""
    sort_key = xxhash64("doc_id", "code", lit(seed))
    keyed_docs = (
        planned_docs.filter(col("size") > 0).drop("target").withColumn("lot", sort_key)
    )
    doc_offset = col("end") - col("size")
    last_copy = integer_divide(col("drawn") - doc_offset - 1, col("source_size"))
    copy_start = col("copy") * col("source_size") + doc_offset
    copy_stop = least(copy_start + col("size"), "drawn")
    blocks = sequence(
        integer_divide(copy_start, block_tokens),
        integer_divide(copy_stop - 1, block_tokens),
    )
    span_start = greatest(copy_start, col("block") * block_tokens)
    span_stop = least(copy_stop, (col("block") + 1) * block_tokens)
    return (
        add_running_total(keyed_docs, ["code"], ["lot", "doc_id"], "size", "end")
        .filter(doc_offset < col("drawn"))
        .withColumn("copy", explode(sequence(lit(0), last_copy)))
        .withColumn("block", explode(blocks))
        .withColumns(
            {"start": span_start - copy_start, "length": span_stop - span_start}
        )
    )


def _pick_coprime_stride(modulus: int, rng: random.Random) -> int:
    while math.gcd(stride := rng.randint(1, max(modulus, 1)), modulus) != 1:
        continue
    return stride


def _null_safe_join_key() -> Column:
    """Return a struct join key so that null ids and null sources compare equal."""
    return F.struct("doc_id", "source").alias("_document")
