"""Data quality, referential integrity and coverage checks for stored tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from jobgauge import schemas
from jobgauge.functions.fields import page_text_or_snippet
from jobgauge.operators.ordering import add_running_total
from jobgauge.operators.skew import salted_join
from jobgauge.operators.tagging import get_tagged_ids
from jobgauge.session import materialize
from jobgauge.vocabulary import Vocabulary


def find_orphan_skills(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Return tag rows that reference a missing posting. Null posting ids are ignored."""
    with_posting_id = skills.filter(isnotnull("posting_id"))
    return salted_join(
        with_posting_id, _select_posting_ids(postings), ["posting_id"], "left_anti"
    )


def validate_batches(
    batches: DataFrame, postings: DataFrame, initial_row_count: int
) -> DataFrame:
    """Accept or reject each incoming batch of tags. A single orphan row rejects the whole batch.

    ``table_rows`` is the running row count of the skills table, starting from
    ``initial_row_count``, as accepted batches are appended in id order.
    """
    rows = batches.select("batch_id", lit(False).alias("orphan"))
    orphans = find_orphan_skills(batches.select("batch_id", "posting_id"), postings)
    batch_results = (
        rows.union(orphans.select("batch_id", lit(True)))
        .groupBy("batch_id")
        .agg(
            count_if(~col("orphan")).alias("batch_rows"),
            count_if("orphan").alias("orphan_rows"),
        )
        .withColumn("accepted", col("orphan_rows") == 0)
        .withColumn(
            "appended_rows", when(col("accepted"), col("batch_rows")).otherwise(0)
        )
    )
    with_totals = add_running_total(
        batch_results, [], ["batch_id"], "appended_rows", "table_rows"
    )
    return with_totals.withColumn(
        "table_rows", col("table_rows") + initial_row_count
    ).drop("group_total")


def store_integrity_audit(
    skills: DataFrame, postings: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the (posting id, skill) pairs that fail an integrity check, with a flag per check."""
    expected_category = vocabulary.category_of(col("skill"))
    has_nulls = greatest(*[isnull(name) for name in schemas.SKILLS.names])
    has_wrong_category = coalesce(col("category") != expected_category, lit(False))
    pairs = skills.groupBy("posting_id", "skill").agg(
        count("*").alias("skill_rows"),
        bool_or(has_nulls).alias("has_gap"),
        bool_or(has_wrong_category).alias("misfiled"),
    )
    has_posting = isnotnull("posting_id")
    has_skill = isnotnull("skill")
    violations = {
        "orphan": has_posting & isnull("stored"),
        "incomplete": col("has_gap"),
        "repeated": has_posting & has_skill & (col("skill_rows") > 1),
        "unknown_skill": has_skill & expected_category.isNull(),
        "wrong_category": col("misfiled"),
    }
    return (
        pairs.join(
            _select_posting_ids(postings).withColumn("stored", lit(True)),
            "posting_id",
            "left",
        )
        .withColumns(violations)
        .filter(greatest(*violations))
        .select("posting_id", "skill", "skill_rows", *violations)
    )


def coverage_funnel(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Count postings per pull and role at each pipeline stage: URL, page text, any text, tags."""
    stages = {
        "with_url": isnotnull("redirect_url"),
        "enriched": isnotnull("full_description"),
        "with_text": page_text_or_snippet().isNotNull(),
    }
    flags = postings.withColumns(stages).select(
        "id", "pulled_date", "search_query", *stages
    )
    return (
        flags.join(get_tagged_ids(skills).withColumn("tagged", lit(True)), "id", "left")
        .groupBy("pulled_date", "search_query")
        .agg(
            count("*").alias("postings"),
            *[count_if(stage).alias(stage) for stage in [*stages, "tagged"]],
        )
        .withColumn("tagged_share", col("tagged") / col("postings"))
    )


def _select_posting_ids(postings: DataFrame) -> DataFrame:
    return postings.select(col("id").alias("posting_id"))


def classify_tags_for_repair(
    skills: DataFrame, postings: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Label every tag row with its repair ``outcome``.

    Rows to delete are ``incomplete``, ``orphan`` or ``repeated`` (a duplicate of the earliest row
    for the same posting and skill). The rest are ``kept``, or ``recategorised`` to match the
    vocabulary.
    """
    keys = ["posting_id", "skill"]
    tags = materialize(skills.withColumn("serial", monotonically_increasing_id()))
    sort_key = struct(
        isnull("extracted_date"), "extracted_date", isnull("category"), "category"
    )
    earliest_tags = (
        tags.groupBy(*keys)
        .agg(min_by("serial", struct(sort_key, "serial")).alias("earliest"))
        .join(postings.select(col("id").alias("posting_id")), "posting_id", "left_semi")
    )
    expected_category = coalesce(vocabulary.category_of(col("skill")), "category")
    outcome = (
        when(isnull("posting_id") | isnull("skill"), "incomplete")
        .when(isnull("earliest"), "orphan")
        .when(col("serial") != col("earliest"), "repeated")
        .when(~expected_category.eqNullSafe(col("category")), "recategorised")
        .otherwise("kept")
    )
    category = when(col("outcome") == "recategorised", expected_category).otherwise(
        col("category")
    )
    classified = salted_join(tags, earliest_tags, keys, "left").withColumn(
        "outcome", outcome
    )
    return classified.withColumn("category", category).select(
        *skills.columns, "outcome"
    )
