"""Tag posting texts with skills from the vocabulary."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from jobgauge.functions.fields import page_text_or_snippet
from jobgauge.operators.pages import pending_enrichment
from jobgauge.operators.skew import prefilter_by_keys
from jobgauge.vocabulary import Vocabulary


def best_description(postings: DataFrame) -> DataFrame:
    """Return the ``text`` and ``text_source`` (page or snippet) of each posting that has text."""
    source = when(isnull("full_description"), "snippet").otherwise("page")
    texts = postings.select(
        "id", page_text_or_snippet().alias("text"), source.alias("text_source")
    )
    return texts.filter(isnotnull("text"))


def get_tagged_ids(skills: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of each posting with a tag row, regardless of the row's values."""
    return (
        skills.select(col("posting_id").alias("id")).filter(isnotnull("id")).distinct()
    )


def get_untagged_ids(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the ``id`` of each posting that has no tag rows."""
    return postings.select("id").join(get_tagged_ids(skills), "id", "left_anti")


def pending_extraction(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the texts of untagged postings. A posting is not retagged after its first match.

    Untagged postings are identified by id alone, and the other texts are filtered out at the scan.
    """
    candidates = prefilter_by_keys(
        best_description(postings), get_untagged_ids(postings, skills), ["id"]
    )
    return candidates.join(get_tagged_ids(skills), "id", "left_anti")


def pending_work(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the next run's work: URLs in the ``enrich`` queue and texts in the ``tag`` queue."""
    to_fetch = pending_enrichment(postings).select(lit("enrich"), "id", "redirect_url")
    to_tag = pending_extraction(postings, skills).select(lit("tag"), "id", "text")
    return to_fetch.union(to_tag).toDF("queue", "id", "payload")


def match_skills(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with the array of ``skills`` that it mentions, in vocabulary order."""
    return texts.withColumn("skills", vocabulary.find_in(col("text"))).drop("text")


def extract_skill_rows(
    matches: DataFrame, vocabulary: Vocabulary, run_date: date | Column
) -> DataFrame:
    """Explode the matched ``skills`` into one tag row per posting ``id`` and skill."""
    pairs = matches.select(
        col("id").alias("posting_id"), explode("skills").alias("skill"), "*"
    )
    return pairs.select(
        "posting_id",
        "skill",
        vocabulary.category_of(col("skill")).alias("category"),
        lit(run_date).alias("extracted_date"),
    )


def extraction_summary(matches: DataFrame) -> DataFrame:
    """Count processed postings, tag rows and tagged postings for ``page``, ``snippet``, ``all``."""

    def build_metrics(source: str) -> Column:
        matches_source = lit(True) if source == "all" else col("text_source") == source
        skill_count = when(matches_source, size("skills"))
        return struct(
            lit(source).alias("text_source"),
            count_if(matches_source).alias("processed"),
            coalesce(F.sum(skill_count), lit(0)).alias("skill_rows"),
            count_if(skill_count > 0).alias("postings_tagged"),
        )

    metrics = array(
        build_metrics("page"), build_metrics("snippet"), build_metrics("all")
    )
    return matches.agg(metrics.alias("lines")).select(inline("lines"))


def diff_tags(
    old_tags: DataFrame, new_tags: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the (posting, skill) pairs that were ``added``, ``removed`` or ``recategorised``.

    ``new_tags`` must be unique per pair. Old rows without a skill or a stored posting are ignored.
    """
    join_keys = ["posting_id", "skill"]
    # Wrap the category in a struct so that a null compares as a distinct value.
    category_struct = struct("category")
    old_categories = (
        old_tags.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.min(category_struct).alias("lowest"),
            F.max(category_struct).alias("highest"),
        )
    )
    change_type = (
        when(isnull("lowest"), "added")
        .when(isnull("category"), "removed")
        .when(
            (col("lowest") != category_struct) | (col("highest") != category_struct),
            "recategorised",
        )
    )
    return (
        old_categories.join(new_tags, join_keys, "full")
        .select(*join_keys, change_type.alias("change"), "category")
        .filter(isnotnull("change"))
        .join(postings.select(col("id").alias("posting_id")), "posting_id", "left_semi")
    )
