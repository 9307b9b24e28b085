"""Regression model that estimates annual salaries for postings with no advertised pay."""

import logging
import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
)

from jobgauge.functions.fields import PLAUSIBLE_SALARY_RANGE, salary_midpoint, region_of
from jobgauge.functions.literals import create_literal_df
from jobgauge.functions.text import words
from jobgauge.models.training import Evaluation, Fitted, in_training_period, prefixed
from jobgauge.operators.skill_sets import collect_skill_sets
from jobgauge.schemas import DOUBLE, LONG, struct
from jobgauge.session import materialize

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 3e-4

_METRIC = "mean absolute error"
_ESTIMATES_SCHEMA = struct(id=LONG, pay=DOUBLE, estimated_pay=DOUBLE)


def estimate_salary(
    skills: DataFrame, postings: DataFrame, buckets: int = 2**17
) -> Fitted:
    """Train on older postings with a known salary and estimate the salary of all other postings.

    The model is a ridge regression on log salary, so each feature has a multiplicative effect.
    Features are hashed into ``buckets`` weights, with no minimum frequency.
    """
    is_training = in_training_period(postings) & isnotnull("pay")
    hashing_tf = HashingTF(
        numFeatures=buckets, binary=True, inputCol="tokens", outputCol="features"
    )
    featurized = hashing_tf.transform(_build_features(skills, postings)).drop("tokens")
    featurized = materialize(featurized.withColumn("is_training", is_training))
    training = featurized.filter("is_training")
    if training.isEmpty():
        return Fitted(
            create_literal_df(postings.sparkSession, [], _ESTIMATES_SCHEMA),
            Evaluation(_METRIC),
        )

    regression = LinearRegression(
        solver="l-bfgs", regParam=_RIDGE_PENALTY, standardization=False, tol=1e-4
    )
    model = regression.fit(training.withColumn("label", F.log("pay")))
    log_min, log_max = (lit(math.log(bound)) for bound in PLAUSIBLE_SALARY_RANGE)
    estimate = exp(least(greatest("prediction", log_min), log_max))
    holdout = featurized.filter("not is_training")
    estimates = model.transform(holdout).select(
        "id", "pay", estimate.alias("estimated_pay")
    )

    median = training.agg(percentile_approx("pay", 0.5)).scalar()
    errors = [
        avg(F.abs(col("pay") - col(column))) for column in ("estimated_pay", "median")
    ]
    metrics = estimates.withColumn("median", median).agg(count("pay"), *errors)
    evaluation = Evaluation(_METRIC, *metrics.first())
    log.info("%s", evaluation)
    return Fitted(estimates, evaluation)


def _build_features(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each posting's known pay and feature ``tokens``; a null category gets its own token."""
    categoricals = {
        "role": col("search_query"),
        "sector": col("category"),
        "region": region_of(col("location")),
    }
    categorical_tokens = [
        concat_ws(":", lit(name), value) for name, value in categoricals.items()
    ]
    projected = postings.select(
        "id",
        "pulled_date",
        salary_midpoint().alias("pay"),
        array(*categorical_tokens).alias("facts"),
        words(col("title")).alias("title"),
    )
    skill_tags = coalesce("skills", array())
    tokens = concat("facts", prefixed("title", "title"), prefixed("skill", skill_tags))
    return projected.join(collect_skill_sets(skills), "id", "left").select(
        "id", "pulled_date", "pay", array_distinct(tokens).alias("tokens")
    )
