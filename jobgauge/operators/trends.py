"""Skill demand and hiring trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    regr_slope,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from jobgauge.functions.fields import pull_month, pull_week
from jobgauge.operators.dashboard import last_pull
from jobgauge.operators.demand import order_by_postings_desc
from jobgauge.operators.ordering import top_n_per_group
from jobgauge.operators.skew import get_shuffle_partitions
from jobgauge.operators.skill_sets import (
    explode_skills_with_total,
    densify_skill_counts,
    aggregate_by_skill,
    get_tagged_postings,
)
from jobgauge.session import materialize

# Shards are hash-partitioned, so they must be much smaller than a partition to balance the load.
_SHARDS_PER_TASK = 32


def weekly_skill_shares(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each skill's count and ``share`` of tagged postings, for every week that has any."""
    tagged = get_tagged_postings(
        skills, postings.filter(isnotnull("pulled_date")), pull_week()
    )
    counts = aggregate_by_skill(tagged, ["week"]).withColumnRenamed(
        "all_postings", "tagged_postings"
    )
    return densify_skill_counts(counts, "week", "tagged_postings").select(
        "week",
        "skill",
        "postings",
        "tagged_postings",
        (col("postings") / col("tagged_postings")).alias("share"),
    )


def weekly_skill_demand(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the weekly shares and their change since the previous week that had a pull."""
    skill_window = Window.partitionBy("skill").orderBy("week")
    change_cols = {
        f"{name}_change": col(name) - lag(name).over(skill_window)
        for name in ("postings", "share")
    }
    return weekly_skill_shares(skills, postings).withColumns(change_cols)


def forecast_skill_demand(
    skills: DataFrame, postings: DataFrame, weeks: int = 4
) -> DataFrame:
    """Forecast each skill's weekly share for the next ``weeks`` weeks by linear regression."""
    week_index = unix_date("week") / 7
    regressions = (
        weekly_skill_shares(skills, postings)
        .groupBy("skill")
        .agg(
            regr_slope("share", week_index).alias("weekly_slope"),
            avg("share").alias("mean_share"),
            avg(week_index).alias("mean_time"),
            F.max("week").alias("last_week"),
        )
        .filter(isnotnull("weekly_slope"))
    )
    predicted_share = col("mean_share") + col("weekly_slope") * (
        week_index - col("mean_time")
    )
    return (
        regressions.withColumn("ahead", explode(sequence(lit(1), lit(weeks))))
        .withColumn("week", date_add("last_week", col("ahead") * 7))
        .withColumn(
            "forecast_share", least(greatest(predicted_share, lit(0.0)), lit(1.0))
        )
        .select("skill", "week", "weekly_slope", "forecast_share")
    )


def rising_skills(
    skills: DataFrame, postings: DataFrame, period_days: int = 84
) -> DataFrame:
    """Rank skills by the change in their share between the last two periods."""
    with_age = postings.withColumn(
        "age", datediff(last_pull(postings).scalar(), "pulled_date")
    )
    tagged = get_tagged_postings(
        skills, with_age.filter(col("age") < 2 * period_days), "age"
    )
    is_recent = col("age") < period_days
    counts = aggregate_by_skill(
        tagged, [], recent=count_if(is_recent), earlier=count_if(~is_recent)
    )

    # Cross-multiply as decimals so that floating-point error cannot break ties.
    recent, earlier, all_recent, all_earlier = (
        col(name).cast("decimal(18,0)")
        for name in ("recent", "earlier", "all_recent", "all_earlier")
    )
    rank_window = Window.orderBy(
        desc(recent * all_earlier - earlier * all_recent), "skill"
    )
    return (
        counts.filter((all_recent > 0) & (all_earlier > 0))
        .select(
            "skill",
            row_number().over(rank_window).alias("rank"),
            col("recent").alias("recent_postings"),
            col("earlier").alias("earlier_postings"),
            (col("recent") / col("all_recent")).alias("recent_share"),
            (col("earlier") / col("all_earlier")).alias("earlier_share"),
        )
        .withColumn("share_change", col("recent_share") - col("earlier_share"))
    )


def company_hiring_momentum(postings: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's top employers with their posting count and rank in the previous month.

    The previous rank is computed by counting the companies ranked at or above the employer, which
    avoids sorting a whole month. Only the top ``limit`` companies per calendar month are broadcast.
    """
    valid_postings = postings.dropna(subset=["company", "pulled_date"])
    counts = materialize(
        valid_postings.groupBy(pull_month(), "company").agg(
            count("*").alias("postings")
        )
    )
    top_companies = top_n_per_group(
        counts, ["month"], order_by_postings_desc("company"), limit
    )
    previous_counts = counts.withColumn("month", add_months("month", 1))

    join_keys = ["month", "company"]
    sort_key = struct((-col("postings")).alias("behind"), "company")
    top_company_history = previous_counts.join(
        broadcast(top_companies), join_keys, "left_semi"
    ).select(
        *join_keys,
        col("postings").alias("previous_postings"),
        sort_key.alias("standing"),
    )
    previous_ranks = (
        previous_counts.select("month", sort_key.alias("rival"))
        .join(broadcast(top_company_history), "month")
        .filter(col("rival") <= col("standing"))
        .groupBy(*join_keys, "previous_postings")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return (
        top_companies.join(previous_ranks, join_keys, "left")
        .fillna({"previous_postings": 0})
        .select(
            "month", "rank", "company", "postings", "previous_postings", "previous_rank"
        )
    )


def market_cube(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Return exact posting and employer counts by month, role and skill; null marks a subtotal.

    Postings are partitioned by company before being exploded by skill and subtotal. A company is
    counted at its first posting in each cell, so tasks shuffle partial counts instead of company
    names. Only the few skewed companies that are sharded across tasks need a distinct count.
    """
    valid_postings = postings.dropna(subset=["pulled_date", "search_query"])
    tagged = get_tagged_postings(
        skills, valid_postings, pull_month(), "search_query", "company"
    )
    company_window = Window.partitionBy(
        "company", "shard", "skill", "search_query"
    ).orderBy("month")
    exploded = (
        _partition_by_company(tagged, valid_postings)
        .withColumn("skill", explode_skills_with_total())
        .withColumn("search_query", _explode_with_subtotal("search_query"))
        .withColumn("previous_month", lag("month").over(company_window))
        .withColumn("month", _explode_with_subtotal("month"))
    )
    is_first = isnull("previous_month") | (col("previous_month") < col("month"))
    unsharded_count = count(when(isnull("shard") & is_first, col("company")))
    sharded_count = count_distinct(when(isnotnull("shard"), col("company")))
    return exploded.groupBy("month", "search_query", "skill").agg(
        count("*").alias("postings"),
        (unsharded_count + sharded_count).alias("companies"),
    )


def _explode_with_subtotal(dimension: str) -> Column:
    """Explode into two rows: one with the dimension's value and one with null for its subtotal."""
    return explode(array(dimension, lit(None)))


def _partition_by_company(df: DataFrame, postings: DataFrame) -> DataFrame:
    """Repartition ``df`` by ``company`` and ``shard``, a salt that is null unless it is skewed.

    A company is skewed if its share of ``postings`` exceeds a quarter of a partition, so the
    broadcast list of skewed keys has fewer than four rows per partition. The partition count is
    explicit because AQE would coalesce by size, without accounting for the later explodes.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    company_hash = F.hash("company").alias("company_hash")
    partitions_filled = (
        num_partitions * col("count") / postings.agg(count("*")).scalar()
    )
    company_sizes = (
        postings.groupBy(company_hash)
        .count()
        .withColumn("tasks_filled", partitions_filled)
    )
    num_shards = ceil(col("tasks_filled") * _SHARDS_PER_TASK)
    return (
        df.select("*", company_hash)
        .join(
            broadcast(company_sizes.filter(col("tasks_filled") > 0.25)),
            "company_hash",
            "left",
        )
        .select(*df.columns, pmod(xxhash64("id"), num_shards).alias("shard"))
        .repartition(num_partitions, "company", "shard")
    )
