"""Skill demand report. Its ``postings`` column counts tag rows, including duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
)

from jobgauge.operators.ingest import dedupe_first_seen
from jobgauge.operators.ordering import top_n_per_group
from jobgauge.operators.responses import extract_adverts
from jobgauge.operators.roles import filter_role
from jobgauge.operators.skew import salted_join
from jobgauge.vocabulary import Vocabulary

SECTIONS = ["overall", "role", "category"]


def order_by_postings_desc(*tiebreakers: str) -> list[Column]:
    """Return the sort order for rankings: count descending, then deterministic tiebreakers."""
    return [desc("postings"), *map(asc_nulls_last, tiebreakers)]


def skills_with_postings(
    skills: DataFrame, postings: DataFrame, role: str | None = None
) -> DataFrame:
    """Join tag rows to a role's postings, adding each posting's role and pull date."""
    role_postings = filter_role(postings, role).select(
        col("id").alias("posting_id"), "search_query", "pulled_date"
    )
    tags = skills.select("posting_id", "skill", "category").filter(
        isnotnull("posting_id")
    )
    return salted_join(tags, role_postings, ["posting_id"])


def skill_counts_by_role(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Count tag rows per role and skill. Null keys form their own groups.

    Tags are pre-aggregated, so the join sees at most one row per posting and skill.
    """
    counts = skills.groupBy(col("posting_id").alias("id"), "skill").count()
    joined = counts.join(postings.select("id", "search_query"), "id")
    return joined.groupBy("search_query", "skill").agg(F.sum("count").alias("postings"))


def skill_counts_by_category(skills: DataFrame) -> DataFrame:
    """Count tag rows per category and skill, regardless of the posting they reference."""
    return skills.groupBy("category", "skill").agg(count("*").alias("postings"))


def top_skills(skills: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top skills by tag row count, each with its first category in sort order."""
    totals = (
        skill_counts_by_category(skills)
        .groupBy("skill")
        .agg(F.min("category").alias("category"), F.sum("postings").alias("postings"))
    )
    ranked = top_n_per_group(totals, [], order_by_postings_desc("skill"), limit)
    return ranked.select("rank", "skill", "category", "postings")


def top_skills_per_role(
    skills: DataFrame, postings: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top skills by tag row count for each role."""
    return _top_skills_by(skill_counts_by_role(skills, postings), "search_query", limit)


def top_skills_per_category(skills: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top skills by tag row count for each category."""
    return _top_skills_by(skill_counts_by_category(skills), "category", limit)


def build_skill_report(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Union the overall, role and category rankings, sorted by section, group and rank."""
    rankings = [
        top_skills(skills).withColumn("group_name", lit(None)),
        top_skills_per_role(skills, postings).withColumns(
            {"group_name": col("search_query"), "category": lit(None)}
        ),
        top_skills_per_category(skills).withColumn("group_name", col("category")),
    ]
    overall, by_role, by_category = (
        ranking.select(
            lit(section).alias("section"),
            "group_name",
            "rank",
            "skill",
            "category",
            "postings",
        )
        for section, ranking in zip(SECTIONS, rankings)
    )
    section_order = array_position(lit(SECTIONS), col("section"))
    return (
        overall.union(by_role)
        .union(by_category)
        .orderBy(section_order, "group_name", "rank")
    )


def role_skills_from_responses(
    responses: DataFrame, vocabulary: Vocabulary, limit: int = 5
) -> DataFrame:
    """Each role's most requested skills, from the snippets of first sightings alone."""
    adverts = extract_adverts(responses)
    deduped = dedupe_first_seen(
        adverts.select("arrival", "source_id", "search_query", "description")
    )
    counts = (
        deduped.select(
            "search_query", vocabulary.find_in(col("description")).alias("skills")
        )
        .withColumn("skill", explode("skills"))
        .groupBy("search_query", "skill")
        .agg(count("*").alias("postings"))
    )
    return _top_skills_by(counts, "search_query", limit)


def _top_skills_by(counts: DataFrame, group_key: str, limit: int) -> DataFrame:
    valid_counts = counts.filter(isnotnull(group_key))
    ranked = top_n_per_group(
        valid_counts, [group_key], order_by_postings_desc("skill"), limit
    )
    return ranked.select(group_key, "rank", "skill", "postings")
