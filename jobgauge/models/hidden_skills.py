"""Predict skills missing from truncated snippets, using postings with a full description."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
)
from pyspark.sql.types import ArrayType

from jobgauge.functions.kernels.words import group_by_row
from jobgauge.functions.text import apply_arrow_kernel
from jobgauge.models.training import in_training_period, prefixed
from jobgauge.operators.skill_sets import explode_skills_with_total
from jobgauge.schemas import DOUBLE, TEXT, struct
from jobgauge.session import collect_bounded
from jobgauge.vocabulary import Vocabulary

# Pseudo-count that smooths each feature toward the base rate, so rare features have little effect.
_PRIOR_POSTINGS = 100

_BIAS_FEATURE = "any"


def suggest_missing_skills(
    postings: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 3,
    max_weights: int = 5_000_000,
) -> DataFrame:
    """Suggest the skills most likely to be in a posting's full description but not its snippet.

    Trains on older postings with both texts to learn how each feature affects a skill's missing
    rate. All other postings with a snippet are scored without using their full description.

    The model has one weight per skill and feature, where a feature is a role or a snippet skill.
    Exceeding ``max_weights`` raises an error; the default allows about 2,200 skills.
    """
    with_snippet = postings.filter(isnotnull("description"))
    is_training = in_training_period(postings) & isnotnull("full_description")

    in_snippet = array_contains("shown", col("skill"))
    examples = (
        _with_features(with_snippet.filter(is_training), vocabulary)
        .withColumn("on_page", vocabulary.find_in(col("full_description")))
        .withColumn("skills", array_union("shown", "on_page"))
        .withColumn("clue", explode("clues"))
        .withColumn("skill", explode_skills_with_total())
    )
    counts = examples.groupBy("clue", "skill").agg(
        count("*").alias("postings"), count_if(in_snippet).alias("shown")
    )
    count_rows = collect_bounded(counts, max_weights, "weights")
    top_suggestions = _rank_suggestions(
        count_rows, sorted(vocabulary.names), limit, max_weights
    )
    return (
        _with_features(with_snippet.filter(~is_training), vocabulary)
        .select("id", top_suggestions.alias("best"))
        .select("id", posexplode("best").alias("place", "suggestion"))
        .select("id", (col("place") + 1).alias("rank"), "suggestion.*")
    )


def _with_features(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    base_features = array(
        lit(_BIAS_FEATURE), concat_ws(":", lit("role"), "search_query")
    )
    with_skills = postings.withColumn("shown", vocabulary.find_in(col("description")))
    return with_skills.withColumn(
        "clues", concat(base_features, prefixed("skill", "shown"))
    )


def _rank_suggestions(
    counts: Sequence[Row], skills: list[str], limit: int, max_weights: int
) -> Column:
    """Return the top suggestions for the features in ``clues``, using tempered naive Bayes."""
    skill_features = [f"skill:{skill}" for skill in skills]
    features = list(
        dict.fromkeys(
            [*skill_features, _BIAS_FEATURE, *sorted(row.clue for row in counts)]
        )
    )
    if len(features) * len(skills) > max_weights:
        raise ValueError(f"expected at most {max_weights:,} weights")
    feature_index = {feature: i for i, feature in enumerate(features)}
    skill_index = {skill: i for i, skill in enumerate(skills)}

    missing_counts, trials = np.zeros((2, len(features), len(skills)))
    for feature, skill, posting_count, snippet_count in counts:
        if skill is None:
            trials[feature_index[feature]] += posting_count
        else:
            trials[feature_index[feature], skill_index[skill]] -= snippet_count
            missing_counts[feature_index[feature], skill_index[skill]] = (
                posting_count - snippet_count
            )

    bias_index = feature_index[_BIAS_FEATURE]
    base_rate = (missing_counts[bias_index] + 0.5) / (trials[bias_index] + 1)
    smoothed_rate = (missing_counts + _PRIOR_POSTINGS * base_rate) / (
        trials + _PRIOR_POSTINGS
    )
    weights = np.log(smoothed_rate / base_rate)
    # Give roles unseen in training zero weight, and exclude skills already in the snippet.
    weights[bias_index] = 0
    np.fill_diagonal(weights, -np.inf)

    def rank_batch(batch: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(batch.flatten(), pa.array(features))
            .fill_null(bias_index)
            .to_numpy()
        )
        sizes = batch.value_lengths().to_numpy()
        weight_sums = np.add.reduceat(weights[indices], sizes.cumsum() - sizes)
        # Features are correlated, so divide their summed weights by the square root of their count.
        scores = base_rate * np.exp(weight_sums / np.sqrt(sizes - 1)[:, None])
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :limit]
        scores = np.take_along_axis(scores, top_indices, axis=1)
        is_valid = scores > 0
        fields = [
            pa.array(skills, pa.string()).take(top_indices[is_valid]),
            scores[is_valid],
        ]
        suggestions = pa.StructArray.from_arrays(fields, ["skill", "score"])
        return group_by_row(is_valid.nonzero()[0], suggestions, len(batch))

    return apply_arrow_kernel(
        rank_batch, ArrayType(struct(skill=TEXT, score=DOUBLE)), col("clues")
    )
