"""Quality filtering that rejects documents that are outliers for their language and source.

Two base rules reject documents that are too short or too repetitive to evaluate. The text
statistics of the remaining documents are transformed into an approximately normal feature vector,
and a document is rejected if that vector lies far from the robust center of its group. Every step
runs in the JVM, and texts are scanned once.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from jobgauge.llm.robust_distance import chi_square_quantile, compute_robust_distances
from jobgauge.llm.text_statistics import compute_text_statistics
from jobgauge.session import materialize

# Minimum standard deviation per feature, so some variation is tolerated in a zero-variance group.
DEFAULT_SPREADS = {
    "log_word_length": 0.12,
    "root_symbols_per_word": 0.06,
    "root_capital_share": 0.06,
    "root_repeated_line_share": 0.15,
    "root_repeated_word_share": 0.15,
}


def evaluate_quality(
    documents: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail_probability: float = 1e-6,
    support_fraction: float = 0.75,
    min_stddevs: Mapping[str, float] = DEFAULT_SPREADS,
) -> DataFrame:
    """Apply the base rules and per-group outlier detection to each document.

    Args:
        documents: The corpus, with ``doc_id``, ``text`` and the ``group_by`` columns.
        group_by: Columns defining the groups within which documents are compared.
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated windows to pass the base rules.
        tail_probability: Fraction of normally distributed data that would be rejected.
        support_fraction: Fraction of each group assumed to be inliers.
        min_stddevs: The features to use, each mapped to its minimum standard deviation.

    Returns:
        One row per input row: ``doc_id``, the counts from :func:`compute_text_statistics`,
        ``base_failed``, the robust ``distance`` (null if the base rules failed) and ``kept``.

    Null and empty texts fail the base rules. A null language or source is a distinct grouping
    value. No outliers are rejected from a group too small to have rows outside its
    ``support_fraction``, by default three documents or fewer. Duplicate rows are each counted and
    get the same result, regardless of their ids. Empty input returns an empty result.
    """
    group_key = struct(*group_by).alias("group")
    text_stats = materialize(compute_text_statistics(documents, "doc_id", group_key))
    fails_base_rules = (col("n_words") < max(min_words, 1)) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    features = _quality_features()
    vector = when(~fails_base_rules, array(*[features[name] for name in min_stddevs]))
    with_features = text_stats.withColumns(
        {"base_failed": fails_base_rules, "vector": vector}
    )
    with_distances = compute_robust_distances(
        with_features, list(min_stddevs.values()), support_fraction
    )
    max_distance = math.sqrt(
        chi_square_quantile(1 - tail_probability, len(min_stddevs))
    )
    is_inlier = coalesce(col("distance") <= max_distance, lit(False))
    return with_distances.drop("group", "vector").withColumn("kept", is_inlier)


def _quality_features() -> dict[str, Column]:
    return {
        "log_word_length": log(try_divide("word_chars", "n_words")),
        "root_symbols_per_word": sqrt(try_divide("n_symbols", "n_words")),
        "root_capital_share": sqrt(try_divide("n_capitals", "word_chars")),
        "root_repeated_line_share": sqrt(try_divide("n_dup_lines", "n_lines")),
        "root_repeated_word_share": sqrt(try_divide("n_repeat_words", "n_words")),
    }
