"""Classify postings by role using the words in their title and snippet."""

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    concat,
    count,
    get,
    isnotnull,
)

from jobgauge.functions.literals import typed_literal, create_literal_df
from jobgauge.functions.text import words
from jobgauge.models.training import Evaluation, Fitted, in_training_period, prefixed
from jobgauge.schemas import DOUBLE, LONG, TEXT, struct
from jobgauge.session import collect_bounded, materialize

log = logging.getLogger(__name__)

_SMOOTHING = 0.05

_METRIC = "accuracy"
_PREDICTIONS_SCHEMA = struct(
    id=LONG, search_query=TEXT, predicted_role=TEXT, confidence=DOUBLE
)


def predict_role(
    postings: DataFrame, max_roles: int = 500, buckets: int = 2**16
) -> Fitted:
    """Train on older postings that have a role and predict the role of all other postings.

    The model is naive Bayes over hashed words, which trains in one pass and has a fixed size:
    one weight per role and hash bucket. Exceeding ``max_roles`` raises an error; to support more
    roles in the same memory, lower ``buckets``.
    """
    is_training = in_training_period(postings) & isnotnull("search_query")
    training = postings.filter(is_training)
    role_counts = dict(
        collect_bounded(training.groupBy("search_query").count(), max_roles, "roles")
    )
    if not role_counts:
        return Fitted(
            create_literal_df(postings.sparkSession, [], _PREDICTIONS_SCHEMA),
            Evaluation(_METRIC),
        )
    roles_by_frequency = sorted(
        role_counts, key=lambda role: (-role_counts[role], role)
    )
    roles = typed_literal(roles_by_frequency, "array<string>")

    label = array_position(roles, col("search_query")) - 1
    examples = _with_hashed_features(training, buckets).withColumn("label", label)
    model = NaiveBayes(smoothing=_SMOOTHING).fit(examples)
    predictions = materialize(
        model.transform(
            _with_hashed_features(postings.filter(~is_training), buckets)
        ).select(
            "id",
            "search_query",
            get(roles, col("prediction").cast("int")).alias("predicted_role"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )
    )

    actual_role = col("search_query")
    metrics = predictions.agg(
        count(actual_role),
        avg((actual_role == col("predicted_role")).cast("int")),
        avg((actual_role == roles_by_frequency[0]).cast("int")),
    )
    evaluation = Evaluation(_METRIC, *metrics.first())
    log.info("%s", evaluation)
    return Fitted(predictions, evaluation)


def _with_hashed_features(postings: DataFrame, buckets: int) -> DataFrame:
    tokenized = postings.withColumns(
        {name: words(col(name)) for name in ("title", "description")}
    )
    tokens = concat(prefixed("title", "title"), "description")
    hashing_tf = HashingTF(
        numFeatures=buckets, binary=True, inputCol="tokens", outputCol="features"
    )
    return hashing_tf.transform(
        tokenized.select("id", "search_query", tokens.alias("tokens"))
    )
