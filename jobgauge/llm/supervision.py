"""Shared text classifier utilities: bounded sampling of labelled examples and score calibration."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from jobgauge.functions.literals import create_literal_df
from jobgauge.llm.expressions import shingle_hashes, split_on_whitespace
from jobgauge.operators.skew import get_shuffle_partitions
from jobgauge.schemas import DOUBLE, struct
from jobgauge.session import materialize

NUM_FOLDS = 4

# Weight of the raw score in the calibrated score. Preserves ranking where the calibration curve is flat.
_RAW_SHARE = 0.001


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``text``, ``label``, a hash key ``lot`` and its ``fold``.

    ``labels`` has ``doc_id`` and ``label``; labels other than 0 and 1 are ignored. Ids are sampled
    by hash before any text is read. Texts are deduplicated per label by the MinHash of their
    five-word shingles, which catches exact duplicates and most near-duplicates, so a heavily
    duplicated document neither dominates training nor leaks across folds.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    valid_labels = materialize(valid_labels.dropna().distinct())
    sample_hash = xxhash64("doc_id", "label")
    sample_modulus = max(1, valid_labels.count() // (2 * max_examples))
    sampled_labels = (
        valid_labels.filter(sample_hash % sample_modulus == 0)
        .orderBy(sample_hash)
        .limit(max_examples)
    )

    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    minhash = array_min(shingle_hashes(split_on_whitespace(col("text")), 5))
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64(coalesce(minhash, xxhash64("text"))).alias("lot"), "label")
        .agg(F.max(F.struct("text", "doc_id")).alias("member"))
        .select("lot", "label", "member.*")
        # An id may have several texts; keep one per id and label to stay within max_examples.
        .repartition(get_shuffle_partitions(documents.sparkSession), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(F.struct("lot", "text")).alias("example"))
        .select("label", "example.*")
    )
    return materialize(
        examples.withColumn("fold", pmod("lot", lit(NUM_FOLDS)).cast("int"))
    )


@dataclass(frozen=True)
class Calibration:
    """Monotonic piecewise-linear mapping through ``points`` from raw scores in [0, 1] to probabilities."""

    points: tuple[tuple[float, float], ...]

    @classmethod
    def fit(cls, scored: DataFrame) -> "Calibration":
        """Fit an isotonic regression of ``label`` on ``raw`` using held-out examples.

        Anchor points (0, 0) and (1, 1) are added to keep the curve well defined for very small samples.
        """
        schema = struct(raw=DOUBLE, label=DOUBLE)
        anchors = create_literal_df(scored.sparkSession, [(0, 0), (1, 1)], schema)
        training_df = materialize(
            scored.select(F.round("raw", 9).alias("raw"), "label").union(anchors)
        )
        model = IsotonicRegression(featuresCol="raw").fit(training_df)
        return cls(tuple(zip(model.boundaries.tolist(), model.predictions.tolist())))

    def __call__(self, raw: Column) -> Column:
        interpolated = when(raw <= self.points[0][0], self.points[0][1])
        for (x0, y0), (x1, y1) in zip(self.points, self.points[1:]):
            interpolated = interpolated.when(
                raw <= x1, y0 + (raw - x0) * ((y1 - y0) / (x1 - x0))
            )
        blended = (
            interpolated.otherwise(self.points[-1][1]) * (1 - _RAW_SHARE)
            + raw * _RAW_SHARE
        )
        return least(blended, lit(1.0))


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classifier. Scoring depends only on the text and requires no shuffle.

    Attributes:
        add_raw: Adds an uncalibrated ``raw`` score to a DataFrame with a ``text`` column.
        calibration: Maps the raw score to the probability of label 1.
    """

    add_raw: Callable[[DataFrame], DataFrame]
    calibration: Calibration

    @classmethod
    def from_base_rate(cls, examples: DataFrame) -> "TextClassifier":
        """Build a fallback for too little training data that always predicts the smoothed rate of label 1."""
        (base_rate,) = examples.agg(
            (count_if(col("label") == 1) + 0.5) / (count("*") + 1)
        ).first()
        return cls(
            lambda df: df.withColumn("raw", lit(base_rate)),
            Calibration(((0, 0), (1, 1))),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row. Null text is scored as an empty string."""
        return self._scored(documents).select("row.doc_id", "score")

    def filter(
        self, documents: DataFrame, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Return the rows whose score satisfies ``predicate``, with all their original columns."""
        return self._scored(documents).filter(predicate(col("score"))).select("row.*")

    def _scored(self, documents: DataFrame) -> DataFrame:
        raw_scores = self.add_raw(documents.select(F.struct("*").alias("row"), "text"))
        return raw_scores.select("row", self.calibration(col("raw")).alias("score"))
