"""Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

1. Sketch every text in a single pass. Documents with identical shingle sets become one node.
2. Nodes that share an LSH band are candidates. Only band keys and ids are shuffled.
3. Compare candidates by their packed signatures and cluster those that may be similar.
4. Fetch the texts of clustered nodes only, once each, and verify edges on the full shingle sets.

``group_links`` processes buckets and clusters of any size without truncation. A passage shared by
many documents skews a few buckets with unrelated nodes. Those nodes are re-bucketed by their
rarest shingles (prefix filtering), which never separates a similar pair (Bayardo, Ma and Srikant,
"Scaling up all pairs similarity search", 2007).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from jobgauge.llm.batches import Kernel, iter_slices, map_texts
from jobgauge.llm.group_links import PairMatcher, NeighborFinder, connect_within_groups
from jobgauge.llm.minhash import SKETCH_SCHEMA, MinHash, compute_shingle_sets
from jobgauge.operators.skew import prefilter_by_keys, broadcast_or_salted_join
from jobgauge.session import materialize

# Allowed false-negative rate of the MinHash estimate for a candidate pair right at the threshold.
_ESTIMATE_RISK = 1e-6

# For block sizing, a text counts as one member per this many shingles, rounded up.
_SHINGLES_PER_MEMBER = 256


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_members: int = 4_096,
) -> DataFrame:
    """Group ``doc_id, text`` rows into connected components of near-duplicates.

    Args:
        documents: The corpus. It is scanned twice.
        shingle_words: Number of words per shingle; see :func:`minhash.compute_shingle_sets`.
        threshold: Minimum exact Jaccard similarity for two documents to be linked.
        minhash: The MinHash configuration. Use shorter bands for a threshold well below 0.8.
        block_members: Number of candidates compared per task. It does not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        component) and ``kept`` (whether ``component_id`` equals ``doc_id``).

    Null and empty texts have no shingles and are never linked. Rows with a null id are not linked
    either: they are kept, with a null component. Rows that share an id are each grouped by their
    own text. Empty input returns an empty result.
    """
    assigned = _with_representatives(
        documents, shingle_words, threshold, minhash, block_members
    )
    is_kept = col("leader_id").eqNullSafe(col("doc_id")).alias("kept")
    return assigned.select(
        "doc_id", "n_shingles", col("leader_id").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_members: int = 4_096,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`group_near_duplicates`.

    The row with the smallest id is kept, with ties broken by text hash. Rows that share an id but
    are not near-duplicates are all kept, as are rows with a null id. Rows with the same id and
    text, including empty or null text, are deduplicated to one; only those rows are shuffled to
    select it.
    """
    join_keys = ["doc_id", "version"]
    assigned = _with_representatives(
        documents, shingle_words, threshold, minhash, block_members
    )
    is_leader = (col("doc_id") == col("leader_id")) & (
        col("version") == col("leader_version")
    )
    key_counts = (
        assigned.dropna(subset="doc_id")
        .groupBy(*join_keys, is_leader.alias("kept"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    keyed_rows = documents.select("doc_id", _text_hash(), struct("*").alias("row"))
    flagged = broadcast_or_salted_join(keyed_rows, duplicate_keys, join_keys, "left")
    retained = flagged.filter(isnull("kept")).select("row")
    if not duplicate_keys.filter("kept").isEmpty():
        max_row = max_by("row", to_json("row")).alias("row")
        retained = retained.union(
            flagged.filter("kept").groupBy(*join_keys).agg(max_row).select("row")
        )
    return retained.select("row.*")


def _with_representatives(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    minhash: MinHash,
    block_members: int,
) -> DataFrame:
    """Return each row's id, ``version`` and ``n_shingles`` with its group's representative.

    The representative (``leader_id``, ``leader_version``) is the group's smallest id-version pair.
    """

    def build_sketch_kernel() -> Kernel:
        return lambda texts: minhash.sketch(compute_shingle_sets(texts, shingle_words))

    texts = documents.select("doc_id", "text", _text_hash())
    sketch = map_texts(col("text"), build_sketch_kernel, SKETCH_SCHEMA).alias("sketch")
    sketches = texts.select("doc_id", "version", sketch).select(
        "doc_id", "version", "sketch.*"
    )
    sketches = materialize(sketches)
    is_linkable = isnotnull("doc_id") & (col("n_shingles") > 0)
    nodes = materialize(_deduplicate_shingle_sets(sketches.filter(is_linkable)))
    min_jaccard = Fraction(threshold).limit_denominator(10**6)

    def rebucket_by_rare_shingles(skewed_nodes: DataFrame) -> DataFrame:
        entries = _rarest_shingles(
            _with_texts(skewed_nodes, nodes, texts), shingle_words, min_jaccard
        )
        return _find_candidate_buckets(entries, nodes)

    lsh_buckets = _find_candidate_buckets(
        nodes.select("node", explode("bands").alias("group")), nodes
    )
    minhash_matcher = _build_minhash_matcher(minhash, threshold)
    clusters = connect_within_groups(
        lsh_buckets, minhash_matcher, block_members, rebucket_by_rare_shingles
    )
    cluster_texts = _with_texts(
        clusters.withColumnRenamed("component", "group"), nodes, texts
    )
    exact_matcher = _build_exact_matcher(minhash_matcher, shingle_words, min_jaccard)
    components = connect_within_groups(cluster_texts, exact_matcher, block_members)

    digest = when(is_linkable, col("digest")).alias("digest")
    rows = sketches.select("doc_id", "version", "n_shingles", digest)
    return broadcast_or_salted_join(
        rows, _select_representatives(nodes, components), ["digest"], "left", width=2
    ).select(
        "doc_id",
        "version",
        "n_shingles",
        coalesce("leader_id", "doc_id").alias("leader_id"),
        coalesce("leader_version", "version").alias("leader_version"),
    )


def _text_hash() -> Column:
    """Hash the text into a ``version`` column that distinguishes texts with the same id."""
    return xxhash64("text").alias("version")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with the sketch of its first document."""
    sketch = struct(*sketches.drop("digest").columns)
    first_sketch = min_by(sketch, struct("doc_id", "version")).alias("first")
    distinct_sets = sketches.groupBy("digest").agg(
        first_sketch, count("*").alias("copies")
    )
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
    )


def _find_candidate_buckets(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical members."""
    candidate_buckets = (
        entries.repartition("group")
        .groupBy("group")
        .agg(
            F.min("node").alias("low"),
            F.max("node").alias("high"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .filter(col("low") < col("high"))
        .groupBy("low", "high", "members")
        .agg(F.min("group").alias("group"))
    )
    members = broadcast_or_salted_join(
        entries, materialize(candidate_buckets.select("group")), ["group"], "left_semi"
    )
    return members.join(nodes.select("node", "signature", lit(1).alias("load")), "node")


def _rarest_shingles(
    members: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Index each node by enough of its rarest shingles that any similar set must share one.

    This is prefix filtering, with ``least`` as the minimum Jaccard similarity.
    """

    def to_shingle_arrays(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    shingles = map_texts(col("text"), lambda: to_shingle_arrays, "array<long>").alias(
        "shingles"
    )
    entries = members.select("node", shingles).select(
        "node", explode("shingles").alias("group")
    )
    entries = materialize(entries)
    shared_shingles = materialize(
        entries.groupBy("group").count().filter(col("count") > 1)
    )
    node_window = Window.partitionBy("node")
    set_size = count("*").over(node_window)
    rank = row_number().over(node_window.orderBy("count", "group")) - 1
    in_prefix = (set_size - rank) * least.denominator >= set_size * least.numerator
    ranked = broadcast_or_salted_join(
        entries, shared_shingles, ["group"], "left"
    ).withColumn("needed", in_prefix)
    return materialize(
        ranked.filter(col("needed") & isnotnull("count")).select("node", "group")
    )


def _with_texts(
    selected_nodes: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each selected node to its signature and to one text that has its shingle set."""
    join_keys = ["doc_id", "version"]
    load = ceil(col("n_shingles") / _SHINGLES_PER_MEMBER).alias("load")
    members = selected_nodes.join(nodes, "node").select(
        *selected_nodes.columns, load, "signature", *join_keys
    )
    members = materialize(members)
    return members.join(
        prefilter_by_keys(texts, members, join_keys).dropDuplicates(join_keys),
        join_keys,
    ).drop(*join_keys)


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-document group to the first document of that group."""
    grouped = nodes.join(components, "node", "left").filter(
        isnotnull("component") | (col("copies") > 1)
    )
    group = coalesce("component", "node").alias("group")
    grouped = materialize(grouped.select("digest", "doc_id", "version", group))
    first_document = F.min(struct("doc_id", "version")).alias("first")
    leaders = grouped.groupBy("group").agg(first_document).select("group", "first.*")
    leaders = materialize(leaders.toDF("group", "leader_id", "leader_version"))
    digest_leaders = broadcast_or_salted_join(
        grouped.select("digest", "group"), leaders, ["group"]
    )
    return materialize(digest_leaders.drop("group"))


def _build_minhash_matcher(minhash: MinHash, threshold: float) -> PairMatcher:
    min_estimate = minhash.lowest_estimate(threshold, _ESTIMATE_RISK)

    def build_neighbor_finder(members: pa.RecordBatch) -> NeighborFinder:
        signatures = minhash.unpack(members["signature"])

        def find_neighbors(index: int, candidates: np.ndarray) -> np.ndarray:
            return candidates[
                minhash.similarity(signatures[index], signatures[candidates])
                >= min_estimate
            ]

        return find_neighbors

    return build_neighbor_finder


def _build_exact_matcher(
    minhash_matcher: PairMatcher, shingle_words: int, least: Fraction
) -> PairMatcher:
    numerator, denominator = least.as_integer_ratio()

    def build_neighbor_finder(members: pa.RecordBatch) -> NeighborFinder:
        filter_candidates = minhash_matcher(members)
        chunks = iter_slices(members["text"])
        shingle_sets = [
            shingles
            for chunk in chunks
            for shingles in compute_shingle_sets(chunk, shingle_words)
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])

        def find_neighbors(index: int, candidates: np.ndarray) -> np.ndarray:
            candidates = filter_candidates(index, candidates)
            if not len(candidates):
                return candidates
            candidate_shingles = np.concatenate(
                [shingle_sets[candidate] for candidate in candidates]
            )
            is_shared = (
                shingle_sets[index].take(
                    np.searchsorted(shingle_sets[index], candidate_shingles),
                    mode="clip",
                )
                == candidate_shingles
            )
            offsets = np.cumsum(sizes[candidates]) - sizes[candidates]
            overlap = np.add.reduceat(is_shared, offsets, dtype=np.int64)
            return candidates[
                denominator * overlap
                >= numerator * (sizes[index] + sizes[candidates] - overlap)
            ]

        return find_neighbors

    return build_neighbor_finder
