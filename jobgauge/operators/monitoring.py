"""Volume and data quality monitoring of each search query's weekly pull against a baseline."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    last,
    lit,
    make_interval,
    sequence,
    struct,
    when,
)

from jobgauge.functions.fields import has_valid_source_id, pull_week
from jobgauge.session import materialize

ALERT_STATUSES = ("missed", "low", "high", "degraded")

# A sighting is incomplete if one of these is null or empty.
EXPECTED_FIELDS = ("source_id", "title", "company", "description", "redirect_url")


def monitor_pulls(
    sightings: DataFrame,
    baseline_weeks: int,
    low_ratio: Fraction,
    high_ratio: Fraction,
    degraded_margin: Fraction,
) -> DataFrame:
    """Return a ``status`` per search query and calendar week, starting at the query's first week.

    The baseline is the query's previous ``baseline_weeks`` weeks that had sightings. A week is
    ``low`` below ``low_ratio`` times the baseline mean, ``high`` above ``high_ratio`` times that
    mean, and ``degraded`` if its share of incomplete sightings exceeds the baseline's by more than
    ``degraded_margin``. It is ``missed`` if it has no sightings, and ``first`` if it has no baseline.
    """
    is_complete = has_valid_source_id()
    for name in EXPECTED_FIELDS:
        is_complete &= col(name) != ""
    complete_flag = is_complete.eqNullSafe(True).alias("whole")
    counts_df = materialize(
        sightings.dropna(subset="search_query")
        .select("sighting_id", "search_query", pull_week(), complete_flag)
        .distinct()
        .groupBy("search_query", "week")
        .agg(count("*").alias("sightings"), count_if(~col("whole")).alias("incomplete"))
    )
    weeks = explode(sequence("first", "last", make_interval(weeks=lit(1)))).alias(
        "week"
    )
    calendar_df = (
        counts_df.groupBy("search_query")
        .agg(F.min("week").alias("first"))
        .withColumn("last", counts_df.agg(F.max("week")).scalar())
        .select("search_query", weeks)
    )

    query_window = Window.partitionBy("search_query").orderBy("week")
    rolling_window = query_window.rowsBetween(1 - baseline_weeks, 0)
    aggs = {
        "weeks": count("*"),
        "rows": F.sum("sightings"),
        "faulty": F.sum("incomplete"),
    }
    rolling_totals = struct(
        *[agg.over(rolling_window).alias(name) for name, agg in aggs.items()]
    )
    baseline = last("so_far", True).over(
        query_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_baseline_df = (
        calendar_df.join(
            counts_df.withColumn("so_far", rolling_totals),
            ["search_query", "week"],
            "left",
        )
        .fillna(0, ["sightings", "incomplete"])
        .withColumn("usual", baseline)
    )

    (
        row_count,
        incomplete_count,
        baseline_week_count,
        baseline_row_count,
        baseline_incomplete_count,
    ) = (
        col(name).cast("decimal(15, 0)")
        for name in (
            "sightings",
            "incomplete",
            "usual.weeks",
            "usual.rows",
            "usual.faulty",
        )
    )
    share_delta_numerator = (
        incomplete_count * baseline_row_count - baseline_incomplete_count * row_count
    )
    status = (
        when(row_count == 0, "missed")
        .when(isnull("usual"), "first")
        .when(
            _compare_ratio(
                row_count * baseline_week_count, baseline_row_count, low_ratio
            )
            < 0,
            "low",
        )
        .when(
            _compare_ratio(
                row_count * baseline_week_count, baseline_row_count, high_ratio
            )
            > 0,
            "high",
        )
        .when(
            _compare_ratio(
                share_delta_numerator, row_count * baseline_row_count, degraded_margin
            )
            > 0,
            "degraded",
        )
        .otherwise("ok")
    )
    return with_baseline_df.select(
        *counts_df.columns,
        (col("usual.rows") / col("usual.weeks")).alias("usual_sightings"),
        (col("usual.faulty") / col("usual.rows")).alias("usual_incomplete_share"),
        status.alias("status"),
    )


def _compare_ratio(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Return a value with the sign of ``numerator / denominator - threshold``, without rounding."""
    return numerator * threshold.denominator - denominator * threshold.numerator
