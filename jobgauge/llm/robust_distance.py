"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

The estimate is the mean and covariance of a group's most concentrated subset. It is computed by
concentration steps (C-steps) starting from the coordinate-wise median (Rousseeuw and Van Driessen,
"A fast algorithm for the minimum covariance determinant estimator", 1999), followed by a final
reweighting. Variances are regularised because many features are constant in clean text (Boudt et
al., "The minimum regularized covariance determinant estimator", 2020).

Each C-step needs the rows closest to their group's centre. To avoid sorting the rows, tasks
aggregate moments into narrow distance bins, which are then accumulated in order of distance. Every
step uses all rows, yet a group of any size shuffles only a few hundred rows per task.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    floor,
    isnotnull,
    least,
    lit,
    log,
    log2,
    median,
    rint,
    sqrt,
    struct,
    transform,
    when,
)

from jobgauge.operators.skew import fits_broadcast, salted_join
from jobgauge.session import materialize

# Quantising to this grid makes sums exact in any order and limits the distinct values a median stores.
_GRID_RESOLUTION = 512
_BINS_PER_DOUBLING = 16
_REWEIGHT_QUANTILE = 0.975


def compute_robust_distances(
    df: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float = 0.75,
    max_steps: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``distance``: the Mahalanobis distance of ``vector`` under its ``group``'s MCD estimate.

    Args:
        df: A materialised DataFrame with a non-null ``group`` and an array ``vector``. Rows with a
            null vector are excluded from the fit and get a null distance.
        std_floors: Per-feature standard deviations whose squares are added to the estimated variances.
        support_fraction: Fraction of each group used for the estimate. The rest may be outliers.
        max_steps: Maximum number of concentration steps.
        tolerance: Stop once no group's log determinant decreases by more than this.
    """
    num_features = len(std_floors)
    features = [f"x{index}" for index in range(num_features)]
    quantized = [
        rint(col("vector")[index] * _GRID_RESOLUTION) / _GRID_RESOLUTION
        for index in range(num_features)
    ]
    points = (
        df.filter(isnotnull("vector"))
        .select("group", *quantized)
        .toDF("group", *features)
    )
    squared_distance = _squared_mahalanobis_distance([col(name) for name in features])
    moments = _moment_columns(features)
    moment_sums = [F.sum(value).alias(name) for name, value in moments.items()]

    estimate = materialize(_initialize_from_medians(points, features, std_floors))
    can_broadcast = fits_broadcast(estimate, width=num_features * num_features)

    def join_estimate(table: DataFrame, model: DataFrame) -> DataFrame:
        if can_broadcast:
            return table.join(broadcast(model), "group", "left")
        return salted_join(table, model, ["group"], "left")

    distance_bin = floor(log2(squared_distance + 1 / 64) * _BINS_PER_DOUBLING).alias(
        "ring"
    )
    for _ in range(max_steps):
        binned_moments = (
            join_estimate(points, estimate)
            .groupBy("group", "log_det", distance_bin)
            .agg(*moment_sums)
        )
        core_moments = _compute_core_moments(
            binned_moments, list(moments), support_fraction
        )
        estimate = materialize(
            _estimate_parameters(core_moments, std_floors, support_fraction)
        )
        if estimate.filter(col("gain") > tolerance).isEmpty():
            break

    inliers = join_estimate(points, estimate).filter(
        squared_distance <= chi_square_quantile(_REWEIGHT_QUANTILE, num_features)
    )
    inlier_moments = inliers.groupBy("group", "log_det").agg(*moment_sums)
    estimate = materialize(
        _estimate_parameters(inlier_moments, std_floors, _REWEIGHT_QUANTILE)
    )
    distance = sqrt(F.abs(_squared_mahalanobis_distance(quantized)))
    return join_estimate(df, estimate).select(
        *df.columns, F.round(distance, 6).alias("distance")
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def consistency_factor(fraction: float, num_features: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``fraction``."""
    cutoff = chi_square_quantile(fraction, num_features)
    return fraction / _wilson_hilferty_distribution(num_features + 2).cdf(
        math.cbrt(cutoff / (num_features + 2))
    )


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, math.sqrt(variance))


def _moment_columns(features: Sequence[str]) -> dict[str, Column]:
    pairs = combinations_with_replacement(features, 2)
    products = {left + right: col(left) * col(right) for left, right in pairs}
    return {"n": lit(1.0), **{name: col(name) for name in features}, **products}


def _initialize_from_medians(
    points: DataFrame, features: list[str], std_floors: Sequence[float]
) -> DataFrame:
    axes = range(len(std_floors))
    diagonal_precision = [
        [(row == column) / std_floors[row] ** 2 for column in axes] for row in axes
    ]
    return points.groupBy("group").agg(
        array(*map(median, features)).alias("centre"),
        lit(diagonal_precision).alias("precision"),
        lit(math.inf).alias("log_det"),
    )


def _compute_core_moments(
    binned_moments: DataFrame, moment_names: Sequence[str], support_fraction: float
) -> DataFrame:
    """Sum the moments of each group's closest rows, weighting the boundary bin proportionally."""
    group_window = Window.partitionBy("group")
    preceding_count = F.sum("n").over(group_window.orderBy("ring")) - col("n")
    support_size = ceil(F.sum("n").over(group_window) * support_fraction)
    bin_weight = least(lit(1.0), (support_size - preceding_count) / col("n"))
    return (
        binned_moments.withColumn("part", bin_weight)
        .filter(col("part") > 0)
        .groupBy("group", "log_det")
        .agg(*[F.sum(col(name) * col("part")).alias(name) for name in moment_names])
    )


def _estimate_parameters(
    moments: DataFrame, std_floors: Sequence[float], fraction: float
) -> DataFrame:
    """Estimate centre, precision and log determinant from the moments of a group's central ``fraction``."""
    axes = range(len(std_floors))
    correction = consistency_factor(fraction, len(std_floors))
    means = [col(f"x{axis}") / col("n") for axis in axes]
    entries = {}
    for row, column in combinations_with_replacement(axes, 2):
        scatter = col(f"x{row}x{column}") / col("n") - means[row] * means[column]
        regularization = std_floors[row] ** 2 if row == column else 0.0
        entries[row, column] = entries[column, row] = (
            scatter * correction + regularization
        )
    covariance = array(
        *[array(*[entries[row, column] for column in axes]) for row in axes]
    )
    return moments.withColumn(
        "inverse", _invert_matrix(covariance, len(std_floors))
    ).select(
        "group",
        array(*means).alias("centre"),
        col("inverse.matrix").alias("precision"),
        (col("log_det") - col("inverse.log_det")).alias("gain"),
        "inverse.log_det",
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return the inverse ``matrix`` and ``log_det`` of a positive definite matrix, using Gauss-Jordan."""

    def build_state(entries: Column, log_det: Column) -> Column:
        return struct(entries.alias("matrix"), log_det.alias("log_det"))

    def eliminate(state: Column, k: Column) -> Column:
        current = state["matrix"]
        pivot = current[k][k]

        def update_entry(i: Column, j: Column) -> Column:
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, current[k][j] / pivot)
                .when(j == k, -current[i][k] / pivot)
                .otherwise(current[i][j] - current[i][k] * current[k][j] / pivot)
            )

        updated = transform(
            current, lambda row, i: transform(row, lambda _, j: update_entry(i, j))
        )
        return build_state(updated, state["log_det"] + log(pivot))

    return aggregate(lit(list(range(size))), build_state(matrix, lit(0.0)), eliminate)


def _squared_mahalanobis_distance(values: Sequence[Column]) -> Column:
    deviations = [value - col("centre")[axis] for axis, value in enumerate(values)]
    terms = [
        deviations[i] * deviations[j] * col("precision")[i][j] * (1 if i == j else 2)
        for i, j in combinations_with_replacement(range(len(values)), 2)
    ]
    return reduce(add, terms)
