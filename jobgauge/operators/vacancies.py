"""One clean row per entry-level vacancy, from postings that repeat and misspell it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from jobgauge.functions.fields import salary_midpoint
from jobgauge.operators.cleaning import clean_titles_locations, flag_excluded
from jobgauge.operators.linking import group_company_names, repost_groups
from jobgauge.operators.skew import salted_join
from jobgauge.operators.skill_sets import collect_skill_sets
from jobgauge.session import run_in_parallel, materialize


def build_vacancies(
    skills: DataFrame, postings: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Each group of reposts as one vacancy, without the postings that a keyword excludes.

    An excluded posting still links its reposts. The member with the smallest id gives role, title,
    place and employer; the last with known pay gives the pay; skills come from all members.

    Titles, places and skills are shuffled by id. They move again only for the postings that have
    reposts, or whose company is not spelt the canonical way.
    """
    groups, employers = run_in_parallel(
        postings.sparkSession,
        lambda: repost_groups(postings),
        lambda: group_company_names(postings),
    )
    names = materialize(employers.select("company", col("canonical").alias("employer")))
    wanted = flag_excluded(postings, keywords).filter(~col("excluded"))
    carried = "search_query", "company", "pulled_date", salary_midpoint().alias("pay")
    described = clean_titles_locations(wanted, *carried).drop("clean_location")
    by_id = _build_vacancy_candidates(
        described, groups, _find_noncanonical_company_ids(postings, names)
    )
    members = materialize(by_id.join(collect_skill_sets(skills), "id", "left"))

    alone = members.filter(~col("reposted")).drop("reposted")
    merged = _merge_reposts(members.filter("reposted"))
    respelt = alone.filter("respelt").drop("respelt")
    unnamed = materialize(merged.unionByName(respelt).select("*", "first.company"))
    named = salted_join(unnamed, names, ["company"], "left")
    as_posted = alone.filter(~col("respelt")).withColumn(
        "employer", col("first.company")
    )
    return _select_output_columns(named).union(_select_output_columns(as_posted))


def _find_noncanonical_company_ids(postings: DataFrame, names: DataFrame) -> DataFrame:
    """The ids of the postings whose company has another canonical name, or none."""
    canonical = names.filter(col("company") == col("employer"))
    companies = postings.select("id", "company").dropna()
    return materialize(
        salted_join(companies, canonical, ["company"], "left_anti").select("id")
    )


def _build_vacancy_candidates(
    described: DataFrame, groups: DataFrame, respelt: DataFrame
) -> DataFrame:
    """Each id as a vacancy of its own, marked if it is ``reposted`` or its company ``respelt``.

    Both marks come through one join. Its rows lie together by id, so grouping needs no shuffle.
    """
    marks = groups.select("id", "group_id", "group_size").unionByName(
        respelt.withColumn("respelt", lit(True)), allowMissingColumns=True
    )
    facts = struct("search_query", "clean_title", "company", "town", "region")
    return (
        described.join(marks, "id")
        .groupBy("id")
        .agg(
            F.max("group_id").alias("group_id"),
            (F.max("group_size") > 1).alias("reposted"),
            (count("respelt") > 0).alias("respelt"),
            count("group_id").alias("postings"),
            min_by(facts, "id").alias("first"),
            F.min("pulled_date").alias("first_pulled"),
            F.max("pulled_date").alias("last_pulled"),
            _latest_non_null_pay(),
        )
    )


def _merge_reposts(members: DataFrame) -> DataFrame:
    """One row for each group, under the smallest ``id`` of its members."""
    merged = members.groupBy("group_id").agg(
        F.min("id").alias("id"),
        F.sum("postings").alias("postings"),
        min_by("first", "id").alias("first"),
        F.min("first_pulled").alias("first_pulled"),
        F.max("last_pulled").alias("last_pulled"),
        _latest_non_null_pay(),
    )
    asked_for = (
        members.select("group_id", explode("skills").alias("skill"))
        .groupBy("group_id")
        .agg(sort_array(collect_set("skill")).alias("skills"))
    )
    return merged.join(asked_for, "group_id", "left")


def _latest_non_null_pay() -> Column:
    return max_by("pay", when(isnotnull("pay"), col("id"))).alias("pay")


def _select_output_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        col("id").alias("vacancy_id"),
        "postings",
        "first.search_query",
        "first.clean_title",
        "employer",
        "first.town",
        "first.region",
        "first_pulled",
        "last_pulled",
        "pay",
        concat_ws("|", "skills").alias("skills"),
    )
