"""Approximate nearest neighbour search over postings by the Jaccard similarity of their skills.

Postings with identical skills are deduplicated into one set. In each band, the sets are sorted by
MinHash signature so that similar sets are adjacent, and each is compared exactly with the next
few (Bawa, Condie and Ganesan, "LSH forest", 2005). Every set appears in every band and is compared
with a fixed number of others, so the cost is linear in the number of sets, regardless of set size
or skill frequency. Neighbours can be missed, but the reported similarities are exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from jobgauge.operators.ordering import add_global_row_number, top_n_per_group
from jobgauge.operators.skew import salted_join, get_shuffle_partitions
from jobgauge.operators.skill_sets import get_tagged_postings
from jobgauge.session import materialize

_MINHASHES_PER_BAND = 8

# The sorted sets are compared in blocks of this size, which overlap by ``reach`` rows.
_BLOCK_SIZE = 1_024


def similar_postings(
    skills: DataFrame,
    postings: DataFrame,
    limit: int = 5,
    min_similarity: Fraction = Fraction(3, 5),
    bands: int = 24,
) -> DataFrame:
    """Return up to ``limit`` of the most similar other postings for each tagged posting.

    Increasing ``bands`` improves recall at a proportional cost.
    """
    skill_hashes = sort_array(transform("skills", lambda skill: xxhash64(skill)))
    hashed_df = materialize(
        get_tagged_postings(skills, postings).select("id", skill_hashes.alias("codes"))
    )
    # Keep limit + 1 postings per set, because a posting is excluded from its own neighbours.
    skill_sets_df = materialize(
        top_n_per_group(hashed_df, ["codes"], ["id"], limit + 1)
        .groupBy("codes")
        .agg(F.min("id").alias("set_id"), sort_array(collect_list("id")).alias("ids"))
    )
    symmetric_pairs = array(
        struct("one.set_id", "other.ids"), struct("other.set_id", "one.ids")
    )
    candidates_df = (
        score_candidate_pairs(skill_sets_df, bands, reach=limit)
        .filter(col("similarity") >= float(min_similarity))
        .select(inline(symmetric_pairs), "similarity")
        .union(skill_sets_df.select("set_id", "ids", lit(1.0)))
        .withColumn("similar_id", explode("ids"))
        .groupBy("set_id", "similar_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    neighbour_struct = struct("rank", "similar_id", "similarity")
    nearest_df = (
        top_n_per_group(
            candidates_df, ["set_id"], [desc("similarity"), "similar_id"], limit + 1
        )
        .groupBy("set_id")
        .agg(sort_array(collect_list(neighbour_struct)).alias("nearest"))
        .join(skill_sets_df.select("set_id", "codes"), "set_id")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.similar_id != col("id")),
        1,
        limit,
    )
    return (
        salted_join(hashed_df, nearest_df, ["codes"])
        .select("id", posexplode(neighbours).alias("place", "other"))
        .select(
            col("id").alias("posting_id"),
            (col("place") + 1).alias("rank"),
            "other.similar_id",
            "other.similarity",
        )
    )


def score_candidate_pairs(
    skill_sets_df: DataFrame, bands: int, reach: int
) -> DataFrame:
    """Compute the Jaccard ``similarity`` of candidate pairs of sets, ``one`` and ``other``.

    In every band, each set is paired with the next ``reach`` sets in MinHash signature order.
    """

    def minhash(seed: int) -> Column:
        return array_min(
            transform("codes", lambda skill_hash: F.hash(skill_hash, "band", lit(seed)))
        )

    signatures_df = (
        skill_sets_df.repartition(
            get_shuffle_partitions(skill_sets_df.sparkSession), "set_id"
        )
        .withColumn("band", explode(sequence(lit(1), lit(bands))))
        .withColumn("minima", array(*map(minhash, range(_MINHASHES_PER_BAND))))
    )
    primary_block, overlap_block = (
        floor((col("place") - offset) / _BLOCK_SIZE) for offset in (0, reach)
    )
    lookahead_window = (
        Window.partitionBy("stretch").orderBy("place").rowsBetween(1, reach)
    )
    intersection_size = size(array_intersect("one.codes", "other.codes"))
    similarity = intersection_size / (
        size("one.codes") + size("other.codes") - intersection_size
    )
    return (
        add_global_row_number(signatures_df, ["band", "minima", "set_id"], "place")
        .select("place", struct("set_id", "ids", "codes").alias("one"))
        .withColumn("stretch", explode(sequence(overlap_block, primary_block)))
        .withColumn("others", collect_list("one").over(lookahead_window))
        .filter(col("stretch") == primary_block)
        .withColumn("other", explode("others"))
        .select("one", "other", similarity.alias("similarity"))
    )
