"""Advertised annual salary statistics by role and by skill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, least, try_divide, when

from jobgauge.functions.fields import salary_midpoint
from jobgauge.operators.dashboard import posting_counts
from jobgauge.operators.ordering import add_running_total
from jobgauge.operators.roles import (
    sum_postings_by_role_option,
    add_role_placeholder_row,
)
from jobgauge.operators.skill_sets import aggregate_by_skill, get_tagged_postings

QUARTILES = {"p25": 0.25, "median_pay": 0.5, "p75": 0.75}


def salary_by_role(postings: DataFrame) -> DataFrame:
    """Compute the mean salary and exact quartiles for each role option.

    Spark's exact percentile collects all of a group's values in one task. To avoid that, distinct
    values are counted and sorted across tasks, and quartiles are derived from the cumulative counts.
    """
    counts_df = posting_counts(postings.withColumn("pay", salary_midpoint()), "pay")
    salary_count = when(isnotnull("pay"), col("postings")).otherwise(0)
    histogram_df = sum_postings_by_role_option(counts_df, "pay").withColumn(
        "paid", salary_count
    )
    cumulative_df = add_running_total(
        histogram_df, ["role"], ["pay"], "paid", "up_to_here"
    )
    return (
        add_role_placeholder_row(cumulative_df)
        .groupBy("role")
        .agg(
            F.sum("postings").alias("postings"),
            F.sum("paid").alias("with_pay"),
            try_divide(F.sum(col("pay") * col("paid")), F.sum("paid")).alias(
                "mean_pay"
            ),
            *[
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ],
        )
        .fillna({"postings": 0, "with_pay": 0})
    )


def skill_salary_premium(
    skills: DataFrame, postings: DataFrame, min_postings: int = 5
) -> DataFrame:
    """Compare the mean salary of tagged postings with and without each skill, per role."""
    with_salary_df = postings.withColumn("pay", salary_midpoint()).dropna(
        subset=["pay", "search_query"]
    )
    tagged_df = get_tagged_postings(skills, with_salary_df, "search_query", "pay")
    count_with_skill = col("postings")
    count_without_skill = col("all_postings") - col("postings")
    return (
        aggregate_by_skill(tagged_df, ["search_query"], pay=F.sum("pay"))
        .filter(least(count_with_skill, count_without_skill) >= min_postings)
        .select(
            "search_query",
            "skill",
            count_with_skill.alias("with_skill"),
            count_without_skill.alias("without_skill"),
            (col("pay") / count_with_skill).alias("mean_with"),
            ((col("all_pay") - col("pay")) / count_without_skill).alias("mean_without"),
        )
        .withColumn("pay_ratio", col("mean_with") / col("mean_without"))
    )


def _interpolate_quantile(quantile: float) -> Column:
    """Linearly interpolate the salary at position ``quantile * (n - 1)`` of the sorted values."""
    position = quantile * (col("group_total") - 1)
    lower, upper = (
        F.min(when(col("up_to_here") > index, col("pay")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))
