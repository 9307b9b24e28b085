"""Advert lifecycle metrics computed from the full sightings feed.

Every report first reduces the feed to one row per advert using partial aggregation, so adverts
with many sightings do not cause skew after the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    product,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from jobgauge.functions.fields import has_valid_source_id, iso_date, pull_week
from jobgauge.operators.dashboard import last_pull
from jobgauge.operators.skill_sets import sum_cooccurrence_weights

# An advert with no sightings for more than this many days is considered closed.
LISTING_GAP_DAYS = 14


def time_on_market(sightings: DataFrame) -> DataFrame:
    """Return each advert's posted, first-seen and last-seen dates and if it is in the last pull."""
    adverts = _aggregate_by_advert(
        sightings,
        min_by("posted_date", "sighting_id").alias("posted"),
        collect_set("pulled_date").alias("pulls"),
    )
    return adverts.select(
        "source_id",
        iso_date(substring("posted", 1, 10)).alias("posted_day"),
        array_min("pulls").alias("first_seen"),
        array_max("pulls").alias("last_seen"),
        size("pulls").cast("long").alias("pulls_seen"),
    ).withColumns(
        {
            "days_to_find": datediff("first_seen", "posted_day"),
            "days_on_market": datediff("last_seen", "posted_day"),
            "still_listed": col("last_seen") == last_pull(sightings).scalar(),
        }
    )


def listing_survival(
    sightings: DataFrame, gap_days: int = LISTING_GAP_DAYS
) -> DataFrame:
    """Compute Kaplan-Meier curves of listing duration per role, censoring recently seen adverts."""
    adverts = _aggregate_by_advert(
        sightings,
        min_by("search_query", "sighting_id").alias("search_query"),
        F.min("pulled_date").alias("first_seen"),
        F.max("pulled_date").alias("last_seen"),
    )
    durations = (
        adverts.filter(isnotnull("search_query"))
        .withColumn(
            "is_closed", datediff(last_pull(sightings).scalar(), "last_seen") > gap_days
        )
        .groupBy("search_query", datediff("last_seen", "first_seen").alias("days"))
        .agg(count("*").alias("adverts"), count_if("is_closed").alias("closed"))
    )
    role_window = Window.partitionBy("search_query")
    conditional_survival = 1 - col("closed") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("adverts").over(role_window.orderBy(desc("days")))
        )
        .withColumn("censored", col("adverts") - col("closed"))
        .withColumn(
            "survival", product(conditional_survival).over(role_window.orderBy("days"))
        )
        .select("search_query", "days", "at_risk", "closed", "censored", "survival")
    )


def weekly_market_churn(sightings: DataFrame) -> DataFrame:
    """Count new, continuing, returning and dropped adverts per week.

    Each advert is reduced to the transitions between its active weeks, and all metrics are derived
    from the transition counts.
    """
    active_weeks = _aggregate_by_advert(
        sightings, sort_array(collect_set(pull_week())).alias("weeks")
    )
    transitions = (
        active_weeks.select("weeks", posexplode("weeks").alias("place", "week"))
        .groupBy("week", get("weeks", col("place") - 1).alias("came_from"))
        .agg(count("*").alias("adverts"))
    )
    weekly_counts = transitions.groupBy("week").agg(
        F.sum("adverts").alias("active"),
        F.sum(when(isnull("came_from"), col("adverts")).otherwise(0)).alias(
            "first_time"
        ),
        F.max("came_from").alias("nearest"),
        max_by("adverts", "came_from").alias("from_nearest"),
    )
    week_window = Window.orderBy("week")
    is_from_previous_week = col("nearest") == lag("week").over(week_window)
    continuing = when(is_from_previous_week, col("from_nearest")).otherwise(0)
    return weekly_counts.select(
        "week",
        "active",
        "first_time",
        continuing.alias("continuing"),
        (col("active") - col("first_time") - continuing).alias("returned"),
        (lag("active", 1, 0).over(week_window) - continuing).alias("dropped"),
    )


def query_overlap(sightings: DataFrame) -> DataFrame:
    """Compute shared adverts, Jaccard similarity and first-seen attribution per query pair."""
    adverts = _aggregate_by_advert(
        sightings.filter(isnotnull("search_query")),
        sort_array(collect_set("search_query")).alias("roles"),
        min_by("search_query", "sighting_id").alias("credited"),
    )
    role_set_counts = adverts.groupBy("roles", "credited").agg(
        count("*").alias("adverts")
    )

    def count_credited_to(side: str) -> Column:
        return when(col("credited") == col(side), col("adverts")).otherwise(0)

    pair_counts = sum_cooccurrence_weights(
        role_set_counts,
        "roles",
        shared=col("adverts"),
        to_a=count_credited_to("a"),
        to_b=count_credited_to("b"),
    )

    def build_ordered_pair(left: str, right: str) -> Column:
        return struct(
            col(left).alias("role_a"),
            col(right).alias("role_b"),
            col(f"to_{left}").alias("credited_to_a"),
        )

    def get_role_total(role_column: str) -> Column:
        return F.max("shared").over(Window.partitionBy(role_column))

    symmetric_pairs = array_distinct(
        array(build_ordered_pair("a", "b"), build_ordered_pair("b", "a"))
    )
    union_size = get_role_total("role_a") + get_role_total("role_b") - col("shared")
    return pair_counts.select("shared", inline(symmetric_pairs)).select(
        "role_a",
        "role_b",
        "shared",
        (col("shared") / union_size).alias("jaccard"),
        "credited_to_a",
    )


def sessionize_listing_days(days: Column, gap_days: int = LISTING_GAP_DAYS) -> Column:
    """Split an advert's sorted, distinct pull ``days`` into sessions at gaps over ``gap_days``."""

    def is_boundary(index: Column) -> Column:
        gap = datediff(get(days, index), get(days, index - 1))
        return gap.isNull() | (gap > gap_days)

    def build_session(start: Column, stop: Column) -> Column:
        return struct(
            get(days, start).alias("first_seen"),
            get(days, stop - 1).alias("last_seen"),
            (stop - start).cast("long").alias("pulls_seen"),
        )

    boundaries = F.filter(sequence(lit(0), size(days)), is_boundary)
    return zip_with(
        array_remove(boundaries, size(days)), array_remove(boundaries, 0), build_session
    )


def _aggregate_by_advert(sightings: DataFrame, *aggregates: Column) -> DataFrame:
    return sightings.filter(has_valid_source_id()).groupBy("source_id").agg(*aggregates)
