"""Cluster postings by their required skills."""

from collections import defaultdict
from collections.abc import Callable
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    greatest,
    lit,
    size,
    when,
)

from jobgauge.functions.literals import typed_literal, create_literal_df
from jobgauge.models.training import with_features
from jobgauge.operators.ordering import top_n_per_group
from jobgauge.operators.skill_sets import (
    count_skill_sets,
    aggregate_by_skill,
    get_tagged_postings,
)
from jobgauge.schemas import DOUBLE, INT, LONG, struct
from jobgauge.session import MAX_SKILLS, collect_bounded, run_in_parallel, materialize

# K-means converges to a local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 3
_MAX_ITERATIONS = 50

_SEGMENTS_SCHEMA = struct(id=LONG, skill_count=INT, segment=INT, distance=DOUBLE)


def cluster_postings(
    skills: DataFrame, postings: DataFrame, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each tagged posting's k-means ``segment`` and squared ``distance`` to its centroid.

    Clustering runs on distinct skill sets weighted by posting count. No segment is left empty
    as long as there are enough distinct sets.
    """
    tagged = materialize(get_tagged_postings(skills, postings))
    skill_sets = materialize(count_skill_sets(tagged))
    skill_names = collect_bounded(
        skill_sets.select(explode("skills")).distinct(), MAX_SKILLS, "skills"
    )
    if not skill_names:
        return create_literal_df(postings.sparkSession, [], _SEGMENTS_SCHEMA)
    segments = min(segments, skill_sets.count())
    assign_clusters = _fit_kmeans(
        skill_sets, sorted(name for (name,) in skill_names), segments, seed
    )
    clustered = assign_clusters(skill_sets)

    segment = col("prediction")
    centroids = _compute_centroids(clustered.withColumn("segment", segment), segments)
    if len(centroids) < segments:
        segment = _fill_empty_segments(
            clustered, sorted(set(range(segments)) - set(centroids))
        )
        centroids = _compute_centroids(
            clustered.withColumn("segment", segment), segments
        )

    # Start from the centroid's squared norm; each skill present replaces m * m with (1 - m) * (1 - m).
    ordered_centroids = [centroids[segment_id] for segment_id in range(segments)]
    centroid = typed_literal(ordered_centroids, "array<map<string,double>>")[
        col("segment")
    ]
    squared_norms = [
        sum(share**2 for share in shares.values()) for shares in ordered_centroids
    ]
    squared_norm = typed_literal(squared_norms, "array<double>")[col("segment")]
    distance = aggregate(
        "skills", squared_norm, lambda acc, skill: acc + 1 - 2 * centroid[skill]
    )
    return (
        assign_clusters(tagged)
        .withColumns({"skill_count": size("skills"), "segment": segment})
        .withColumn("distance", greatest(distance, lit(0.0)))
        .select(*_SEGMENTS_SCHEMA.names)
    )


def _fit_kmeans(
    skill_sets: DataFrame, skill_names: list[str], segments: int, seed: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit k-means and return a function that adds the cluster for ``skills`` as ``prediction``."""
    if segments == 1:
        return lambda df: df.withColumn("prediction", lit(0))
    # Use random initialisation: k-means|| would waste clusters on outliers that list every skill.
    kmeans = KMeans(
        k=segments, initMode="random", maxIter=_MAX_ITERATIONS, weightCol="postings"
    )
    vectors = with_features(skill_sets, skill_names, "skills")
    fit_tasks = [
        partial(kmeans.fit, vectors, {kmeans.seed: seed + i})
        for i in range(_NUM_RESTARTS)
    ]
    model = min(
        run_in_parallel(skill_sets.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return lambda df: model.transform(with_features(df, skill_names, "skills"))


def _compute_centroids(
    skill_sets: DataFrame, segments: int
) -> dict[int, dict[str, float]]:
    """Return the share of postings with each skill for every non-empty segment."""
    totals = aggregate_by_skill(skill_sets, ["segment"], postings=F.sum("postings"))
    centroids = defaultdict(dict)
    for row in collect_bounded(totals, segments * MAX_SKILLS, "segment means"):
        centroids[row.segment][row.skill] = row.postings / row.all_postings
    return centroids


def _fill_empty_segments(clustered: DataFrame, empty_segments: list[int]) -> Column:
    """Return a segment column that moves one skill set to each empty segment, emptying no other."""
    largest_first = [desc("postings"), "skills"]
    ranked = top_n_per_group(
        clustered, ["prediction"], largest_first, len(empty_segments) + 1
    )
    rows_to_move = (
        ranked.filter(col("rank") > 1)
        .orderBy("postings", "skills")
        .take(len(empty_segments))
    )
    segment = col("prediction")
    for segment_id, row in zip(empty_segments, rows_to_move):
        segment = when(col("skills") == lit(row.skills), segment_id).otherwise(segment)
    return segment
