"""Geographic distribution of postings and skill demand by region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, row_number, when

from jobgauge.functions.fields import region_of
from jobgauge.functions.text import tidy
from jobgauge.operators.dashboard import posting_counts
from jobgauge.operators.demand import order_by_postings_desc
from jobgauge.operators.roles import sum_postings_by_role_option
from jobgauge.operators.skill_sets import aggregate_by_skill, get_tagged_postings


def geographic_concentration(postings: DataFrame) -> DataFrame:
    """Compute each place's rank and share per role option, and the option's Herfindahl index.

    Raw locations are aggregated before normalisation, and the windows process one row per place.
    """
    location_counts = posting_counts(postings, "location")
    place_counts = sum_postings_by_role_option(
        location_counts, tidy(col("location")).alias("place")
    )
    role_window = Window.partitionBy("role")
    rank_window = role_window.orderBy(isnull("place"), *order_by_postings_desc("place"))
    located_count = when(isnotnull("place"), col("postings"))
    total = F.sum(located_count).over(role_window)
    return place_counts.select(
        "role",
        "place",
        row_number().over(rank_window).alias("rank"),
        "postings",
        (located_count / total).alias("share"),
        (F.sum(located_count).over(rank_window) / total).alias("cumulative_share"),
        (F.sum(located_count**2).over(role_window) / total**2).alias("concentration"),
    ).filter(isnotnull("place"))


def regional_skill_specialties(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute each skill's location quotient per region. Above 1 means above-average demand."""
    with_region = postings.withColumn("region", region_of(col("location"))).dropna(
        subset="region"
    )
    counts = aggregate_by_skill(
        get_tagged_postings(skills, with_region, "region"), ["region"]
    )
    market_total = (
        counts.select("region", "all_postings")
        .distinct()
        .agg(F.sum("all_postings"))
        .scalar()
    )
    market_share = F.sum("postings").over(Window.partitionBy("skill")) / market_total
    return counts.select(
        "region",
        "skill",
        "postings",
        col("all_postings").alias("region_postings"),
        (col("postings") / col("all_postings") / market_share).alias("quotient"),
    )
