"""Per-posting skill sets, used by the reports that count distinct postings.

Aggregating the tag rows into one short array per posting deduplicates them before the shuffle and
leaves the rows partitioned for the join to the postings. Plain counts are then distinct counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)


def collect_skill_sets(skills: DataFrame) -> DataFrame:
    """Collect the sorted, distinct, non-null ``skills`` for each posting ``id`` in the tag rows."""
    valid_tags_df = skills.filter(isnotnull("posting_id"))
    return valid_tags_df.groupBy(col("posting_id").alias("id")).agg(
        sort_array(collect_set("skill")).alias("skills")
    )


def get_tagged_postings(
    skills: DataFrame, postings: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``id``, the given columns and ``skills`` for stored postings with at least one skill."""
    skill_sets_df = collect_skill_sets(skills.filter(isnotnull("skill")))
    return postings.select("id", *columns).join(skill_sets_df, "id")


def count_skill_sets(tagged_df: DataFrame, *keys: str) -> DataFrame:
    """Count the ``postings`` for each distinct combination of ``keys`` and ``skills``."""
    return tagged_df.groupBy(*keys, "skills").agg(count("*").alias("postings"))


def aggregate_by_skill(
    tagged_df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate measures per group and ``skill``, adding group-level values as ``all_<measure>``.

    The ``postings`` count is always included. Each posting is also aggregated under a null skill,
    which produces the group-level values in the same pass.
    """
    measures = {"postings": count("*"), **measures}
    group_window = Window.partitionBy(*keys)
    group_totals = {
        f"all_{name}": F.max(when(isnull("skill"), col(name))).over(group_window)
        for name in measures
    }
    return (
        tagged_df.withColumn("skill", explode_skills_with_total())
        .groupBy(*keys, "skill")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumns(group_totals)
        .filter(isnotnull("skill"))
    )


def explode_skills_with_total() -> Column:
    """Explode ``skills``, adding one null-skill row per posting for computing totals."""
    return explode(array_append("skills", lit(None).cast("string")))


def build_skill_count_maps(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per group with a ``counts`` map keyed by skill.

    ``columns`` holds the sorted skills across all groups. Intended for a small number of groups,
    such as the roles or weeks of a report.
    """
    all_skills = flatten(collect_set(map_keys("counts")).over(Window.partitionBy()))
    entries = sort_array(collect_list(struct("skill", "postings")))
    count_maps_df = counts_df.groupBy(*keys).agg(
        map_from_entries(entries).alias("counts")
    )
    return count_maps_df.withColumn("columns", sort_array(array_distinct(all_skills)))


def get_skill_count(skill: Column) -> Column:
    """Look up a skill in the ``counts`` map from :func:`build_skill_count_maps`, defaulting to 0."""
    return coalesce(try_element_at("counts", skill), lit(0))


def densify_skill_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return a row for every combination of group and skill, filling missing ``postings`` with 0."""
    exploded_df = build_skill_count_maps(counts_df, *keys).withColumn(
        "skill", explode("columns")
    )
    return exploded_df.select(
        *keys, "skill", get_skill_count(col("skill")).alias("postings")
    )


def sum_cooccurrence_weights(
    sets_df: DataFrame, items_col: str, **weights: Column
) -> DataFrame:
    """For each item pair ``a <= b``, sum the ``weights`` of the sets that contain both items.

    The sets are sorted arrays drawn from a small domain such as the vocabulary, so their length
    does not grow with the data. Each task pre-aggregates a small co-occurrence matrix before the
    shuffle.
    """
    exploded_df = sets_df.select("*", posexplode(items_col).alias("place", "a"))
    pairs_df = exploded_df.withColumn(
        "b", explode(F.slice(items_col, col("place") + 1, size(items_col)))
    )
    weight_sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    return pairs_df.groupBy("a", "b").agg(*weight_sums)
