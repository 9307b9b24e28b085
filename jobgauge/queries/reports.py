"""Queries for the skills report and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from jobgauge.operators import dashboard, demand, roles
from jobgauge.operators.dashboard import BY_CATEGORY, BY_SKILL_AND_CATEGORY, BY_SKILL
from jobgauge.plans.reports import run_dashboard, run_skill_report
from jobgauge.queries.inputs import (
    ROLE,
    read_postings,
    read_skills,
    read_skills_and_postings,
    create_scratch_store,
)
from jobgauge.queries.sql_parts import ROLE_OPTIONS_CTE, WHITESPACE_PATTERN, TAGS_CTE
from jobgauge.session import materialize, new_scratch_location


def _compute_tag_reach(
    spark: SparkSession, data_dir: str, grain: tuple[str, ...] = BY_SKILL
) -> DataFrame:
    return dashboard.count_postings_by_tag(
        *read_skills_and_postings(spark, data_dir), grain
    )


def _rank_sql(tiebreak_cols: str, per: str = "NULL") -> str:
    order_by = f"postings DESC, {tiebreak_cols} NULLS LAST"
    return f"CAST(row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) AS INT) AS rank"


def _role_label_sql(role: str) -> str:
    base_role = f"regexp_replace(regexp_replace({role}, 'entry level', '', 'gi'), 'junior', '', 'gi')"
    trimmed = f"regexp_replace({base_role}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return rf"""coalesce(array_to_string([
        upper(piece[1]) || lower(piece[2:])
        FOR piece IN regexp_extract_all({trimmed}, '(?s)[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|.')
    ], ''), '')"""


def filter_role(spark: SparkSession, data_dir: str, role: str = ROLE) -> DataFrame:
    """Filter postings to one role; ``All roles`` keeps every posting."""
    return roles.filter_role(read_postings(spark, data_dir), role)


FILTER_ROLE_SQL = f"SELECT * FROM job_postings WHERE search_query = '{ROLE}'"


def skills_with_postings(
    spark: SparkSession, data_dir: str, role: str = ROLE
) -> DataFrame:
    """Join one role's skill tags to their postings, adding the role and pull date."""
    return demand.skills_with_postings(*read_skills_and_postings(spark, data_dir), role)


SKILLS_WITH_POSTINGS_SQL = f"""
SELECT posting_id, skill, job_skills.category, search_query, pulled_date
FROM job_skills JOIN job_postings ON posting_id = id WHERE search_query = '{ROLE}'
"""


def skill_counts_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag rows per role and skill, sorted by role and then by descending count."""
    counts = demand.skill_counts_by_role(*read_skills_and_postings(spark, data_dir))
    return counts.orderBy("search_query", *demand.order_by_postings_desc("skill"))


SKILL_COUNTS_BY_ROLE_SQL = """
SELECT search_query, skill, count(*) AS postings
FROM job_skills JOIN job_postings ON posting_id = id GROUP BY ALL
"""


def skill_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag rows per category and skill, sorted by category and then by descending count."""
    counts = demand.skill_counts_by_category(read_skills(spark, data_dir))
    return counts.orderBy("category", *demand.order_by_postings_desc("skill"))


SKILL_COUNTS_BY_CATEGORY_SQL = """
SELECT category, skill, count(*) AS postings FROM job_skills GROUP BY ALL
"""


def top_skills(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top skills by tag row count."""
    return demand.top_skills(read_skills(spark, data_dir), limit)


TOP_SKILLS_SQL = f"""
SELECT {_rank_sql("skill")}, *
FROM (SELECT skill, min(category) AS category, count(*) AS postings FROM job_skills GROUP BY skill)
QUALIFY rank <= 20
"""


def top_skills_per_role(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top skills for each role by tag row count."""
    return demand.top_skills_per_role(*read_skills_and_postings(spark, data_dir), limit)


TOP_SKILLS_PER_ROLE_SQL = f"""
SELECT search_query, {_rank_sql("skill", per="search_query")}, skill, postings
FROM ({SKILL_COUNTS_BY_ROLE_SQL}) WHERE search_query IS NOT NULL QUALIFY rank <= 5
"""


def top_skills_per_category(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top skills for each category by tag row count."""
    return demand.top_skills_per_category(read_skills(spark, data_dir), limit)


TOP_SKILLS_PER_CATEGORY_SQL = f"""
SELECT category, {_rank_sql("skill", per="category")}, skill, postings
FROM ({SKILL_COUNTS_BY_CATEGORY_SQL}) WHERE category IS NOT NULL QUALIFY rank <= 3
"""


def skill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skills report: top 20 overall, top 5 per role and top 3 per category."""
    return run_skill_report(
        spark, create_scratch_store(spark, data_dir, with_skills=True)
    )


SKILL_REPORT_SQL = f"""
SELECT 'overall' AS section, NULL AS group_name, * FROM ({TOP_SKILLS_SQL})
UNION ALL SELECT 'role', search_query, rank, skill, NULL, postings FROM ({TOP_SKILLS_PER_ROLE_SQL})
UNION ALL SELECT 'category', category, rank, skill, category, postings
FROM ({TOP_SKILLS_PER_CATEGORY_SQL})
"""


def role_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's role filter options in order, each with a label and a heading."""
    return roles.role_options(read_postings(spark, data_dir))


ROLE_OPTIONS_SQL = f"""
WITH {ROLE_OPTIONS_CTE}
SELECT role, CAST(row_number() OVER (ORDER BY role <> 'All roles', role) - 1 AS INT) AS position,
    if(role = 'All roles', role, {_role_label_sql("role")}) AS label, upper(role) AS heading
FROM role_choices
"""


def skill_demand(
    spark: SparkSession, data_dir: str, limit: int = 20, role: str | None = None
) -> DataFrame:
    """Return the bar chart data: the top skills per role option by distinct posting count."""
    return dashboard.skill_demand(
        _compute_tag_reach(spark, data_dir, BY_SKILL_AND_CATEGORY), limit, role
    )


SKILL_DEMAND_SQL = f"""
WITH {ROLE_OPTIONS_CTE}
SELECT role, {_rank_sql("skill, category", per="role")}, skill, category, postings
FROM (
    SELECT role, skill, job_skills.category, count(DISTINCT id) AS postings
    FROM job_skills JOIN by_option ON posting_id = id GROUP BY ALL)
WHERE skill IS NOT NULL AND category IS NOT NULL QUALIFY rank <= 20
"""


def category_reach(
    spark: SparkSession, data_dir: str, role: str | None = None
) -> DataFrame:
    """Count distinct postings per role option and skill category."""
    return dashboard.count_postings_by_category(
        _compute_tag_reach(spark, data_dir, BY_CATEGORY), role
    )


CATEGORY_REACH_SQL = f"""
WITH {ROLE_OPTIONS_CTE}
SELECT role, job_skills.category, count(DISTINCT id) AS postings
FROM job_skills JOIN by_option ON posting_id = id
WHERE job_skills.category IS NOT NULL GROUP BY ALL
"""


def category_share(
    spark: SparkSession, data_dir: str, role: str | None = None
) -> DataFrame:
    """Return each category's posting count and share of the summed counts, per role option."""
    return dashboard.category_share(
        _compute_tag_reach(spark, data_dir, BY_CATEGORY), role
    )


CATEGORY_SHARE_SQL = f"""
SELECT *, postings / sum(postings) OVER (PARTITION BY role) AS share FROM ({CATEGORY_REACH_SQL})
"""


def top_skill_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 skills by distinct posting count, used as the heat map columns."""
    return dashboard.top_skill_names(_compute_tag_reach(spark, data_dir))


TOP_SKILL_NAMES_SQL = f"""
WITH {TAGS_CTE}
SELECT {_rank_sql("skill")}, * FROM (SELECT skill, count(*) AS postings FROM tags GROUP BY skill)
QUALIFY rank <= 25
"""


def restrict_to_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored tags to the top 25 skills."""
    return dashboard.restrict_to_top_skills(
        read_skills(spark, data_dir), _compute_tag_reach(spark, data_dir)
    )


RESTRICT_TO_TOP_SKILLS_SQL = f"""
SELECT * FROM job_skills SEMI JOIN ({TOP_SKILL_NAMES_SQL}) USING (skill)
"""


def role_skill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map in long format: one row per role and skill, including zero counts."""
    return dashboard.role_skill_matrix(materialize(_compute_tag_reach(spark, data_dir)))


ROLE_SKILL_MATRIX_SQL = f"""
WITH {TAGS_CTE}, cells AS (
    SELECT search_query AS role, skill FROM tags SEMI JOIN ({TOP_SKILL_NAMES_SQL}) USING (skill)
    WHERE search_query IS NOT NULL
), grid AS (
    SELECT role, unnest((SELECT list(DISTINCT skill) FROM cells)) AS skill
    FROM (SELECT DISTINCT role FROM cells))
SELECT role, {_role_label_sql("role")} AS role_label, skill, postings
FROM (
    SELECT role, skill, count(cells.skill) AS postings
    FROM grid LEFT JOIN cells USING (role, skill) GROUP BY ALL)
"""


def role_skill_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map pivoted to one row per role and one column per skill."""
    return dashboard.role_skill_matrix_wide(
        materialize(_compute_tag_reach(spark, data_dir))
    )


def top_companies(
    spark: SparkSession, data_dir: str, limit: int = 10, role: str | None = None
) -> DataFrame:
    """Return the top companies for each role option by posting count."""
    return dashboard.top_companies(read_postings(spark, data_dir), limit, role)


TOP_COMPANIES_SQL = f"""
WITH {ROLE_OPTIONS_CTE}
SELECT role, {_rank_sql("company", per="role")}, company, postings
FROM (SELECT role, company, count(*) AS postings FROM by_option GROUP BY ALL)
WHERE company IS NOT NULL QUALIFY rank <= 10
"""


def posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative posting counts per role and pull date."""
    return dashboard.cumulative_postings(read_postings(spark, data_dir))


POSTING_TREND_SQL = """
SELECT pulled_date, search_query, count(*) AS new_postings,
    CAST(sum(count(*)) OVER (PARTITION BY search_query ORDER BY pulled_date) AS BIGINT) AS postings
FROM job_postings WHERE pulled_date IS NOT NULL AND search_query IS NOT NULL
GROUP BY pulled_date, search_query
"""


def new_postings_per_pull(
    spark: SparkSession, data_dir: str, role: str | None = None
) -> DataFrame:
    """Count new postings per pull date and role."""
    return dashboard.new_postings_per_pull(read_postings(spark, data_dir), role)


NEW_POSTINGS_PER_PULL_SQL = f"SELECT * EXCLUDE (postings) FROM ({POSTING_TREND_SQL})"


def trend_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each role option has the two or more pull dates needed to plot a trend."""
    return dashboard.check_trend_readiness(read_postings(spark, data_dir))


TREND_READY_SQL = f"""
WITH {ROLE_OPTIONS_CTE}
SELECT role, count(DISTINCT pulled_date) FILTER (search_query IS NOT NULL) > 1 AS trend_ready
FROM role_choices LEFT JOIN by_option USING (role) GROUP BY role
"""


def count_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored postings."""
    return dashboard.count_postings(read_postings(spark, data_dir))


COUNT_POSTINGS_SQL = "SELECT count(*) AS postings FROM job_postings"


def last_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the latest pull that added a posting."""
    return dashboard.last_pull(read_postings(spark, data_dir))


LAST_PULL_SQL = "SELECT max(pulled_date) AS last_pull FROM job_postings"


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard header metrics: posting count, role count and latest pull date."""
    return dashboard.corpus_totals(read_postings(spark, data_dir))


CORPUS_TOTALS_SQL = """
SELECT count(*) AS total_postings, count(DISTINCT search_query) AS role_types,
    max(pulled_date) AS last_pull
FROM job_postings
"""


def top_skill(spark: SparkSession, data_dir: str, role: str | None = None) -> DataFrame:
    """Return each role option's skill count and top skill by posting count (a dash if none)."""
    return dashboard.top_skill(
        read_postings(spark, data_dir), _compute_tag_reach(spark, data_dir), role
    )


TOP_SKILL_SQL = f"""
WITH {ROLE_OPTIONS_CTE}
SELECT role, count(skill) AS skills,
    coalesce(first(skill ORDER BY postings DESC, skill), '—') AS top_skill
FROM role_choices LEFT JOIN (
    SELECT role, skill, count(DISTINCT id) AS postings
    FROM job_skills JOIN by_option ON posting_id = id WHERE skill IS NOT NULL GROUP BY ALL
) USING (role)
GROUP BY role
"""


def kpis(spark: SparkSession, data_dir: str, role: str | None = None) -> DataFrame:
    """Return the posting, company and skill counts and the top skill for each role option."""
    return dashboard.compute_kpis(
        read_postings(spark, data_dir), _compute_tag_reach(spark, data_dir), role
    )


KPIS_SQL = f"""
WITH {ROLE_OPTIONS_CTE}
SELECT role, count(id) AS postings, count(DISTINCT company) AS companies,
    coalesce(max(skills), 0) AS skills, coalesce(max(top_skill), '—') AS top_skill
FROM role_choices LEFT JOIN by_option USING (role) LEFT JOIN ({TOP_SKILL_SQL}) USING (role)
GROUP BY role
"""


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's posting count and latest pull date, with formatted display labels."""
    role_stats = (
        read_postings(spark, data_dir)
        .groupBy("search_query")
        .agg(count("*").alias("postings"), F.max("pulled_date").alias("last_pull"))
    )
    return dashboard.add_display_labels(role_stats)


DISPLAY_LABELS_SQL = """
SELECT search_query, count(*) AS postings, max(pulled_date) AS last_pull,
    format('{:,}', postings) AS postings_label, strftime(last_pull, '%b %d, %Y') AS last_pull_label
FROM job_postings GROUP BY search_query
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard tables and return the KPI cards table."""
    store_path = create_scratch_store(spark, data_dir, with_skills=True)
    return run_dashboard(
        spark, store_path, new_scratch_location(spark, "dashboard")
    ).read("cards")


DASHBOARD_REFRESH_SQL = f"""
WITH header AS ({CORPUS_TOTALS_SQL})
SELECT *, format('{{:,}}', postings) AS postings_label,
    (SELECT total_postings FROM header) AS total_postings,
    (SELECT role_types FROM header) AS role_types,
    (SELECT last_pull FROM header) AS last_pull,
    (SELECT strftime(header.last_pull, '%b %d, %Y') FROM header) AS last_pull_label
FROM ({KPIS_SQL}) JOIN ({TREND_READY_SQL}) USING (role)
"""
