"""Approximate aggregates over the full sightings feed, using fixed-size mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from jobgauge.functions.fields import has_valid_source_id, salary_midpoint, pull_week

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000

# A frequent-items sketch of this size has a count error of at most about 0.02% of all rows.
_MAX_TRACKED_COMPANIES = 10_000
_MERGE_FAN_IN = 256


def approx_market_reach(sightings: DataFrame) -> DataFrame:
    """Estimate distinct advert and company counts, to about 1%, in a cube over week and role.

    One sketch is built per week and role. Subtotals are computed by merging those sketches.
    """
    # Values are hashed first because the sketch would ignore an empty string.
    hashed_cols = {
        "adverts": when(has_valid_source_id(), xxhash64("source_id")),
        "companies": when(isnotnull("company"), xxhash64("company")),
    }
    sketches = [
        hll_sketch_agg(hashed_cols[name], _REGISTER_BITS).alias(name)
        for name in hashed_cols
    ]
    return (
        sightings.filter(isnotnull("search_query"))
        .groupBy(pull_week(), "search_query")
        .agg(*sketches)
        .cube("week", "search_query")
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_cols
            ]
        )
    )


def approx_salary_quantiles(sightings: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 salary per week and role, over distinct sightings."""
    salaries_df = sightings.select(
        "sighting_id", pull_week(), "search_query", salary_midpoint().alias("pay")
    )
    quantiles = percentile_approx("pay", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        salaries_df.dropna()
        .distinct()
        .groupBy("week", "search_query")
        .agg(
            count("*").alias("sightings"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ],
        )
    )


def approx_heavy_companies(sightings: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return companies with an estimated ``min_share`` or more of the sightings that have a company.

    This avoids a shuffle by company: each task builds one sketch, and the sketches are merged in
    a two-level tree aggregation.
    """
    partial_sketches_df = (
        sightings.filter(isnotnull("company"))
        .select(
            "company",
            (spark_partition_id() / _MERGE_FAN_IN).cast("int").alias("branch"),
        )
        .groupBy("branch")
        .agg(
            expr(f"approx_top_k_accumulate(company, {_MAX_TRACKED_COMPANIES})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    top_k = min(math.ceil(2 / min_share), _MAX_TRACKED_COMPANIES)
    merge_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_COMPANIES})"
    # Group by a constant so that empty input, whose sketch cannot be merged, produces no rows.
    return (
        partial_sketches_df.groupBy(lit("all"))
        .agg(expr(merge_sql).alias("sketch"), F.sum("rows").alias("rows"))
        .select("rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .select(
            col("item").alias("company"),
            col("count").alias("sightings"),
            (col("count") / col("rows")).alias("share"),
        )
        .filter(col("share") >= min_share)
    )
