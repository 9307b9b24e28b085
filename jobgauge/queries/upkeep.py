"""Operational queries: fetch planning, tag repair, publishing and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.plans.reports import (
    run_fetch_planning,
    run_pull_monitor,
    run_role_dashboard,
    run_vacancy_publication,
)
from jobgauge.plans.tagging import run_tag_repair
from jobgauge.queries import market, reports
from jobgauge.queries.inputs import read_vocabulary, create_scratch_store
from jobgauge.queries.sql_parts import FETCHES_CTE, PAY, WEEK
from jobgauge.session import new_scratch_location
from jobgauge.sources.feeds import table_path

PAGE_ROLE = "entry level data engineer"


def role_dashboard(
    spark: SparkSession, data_dir: str, role: str = PAGE_ROLE
) -> DataFrame:
    """Return one row per metric on the dashboard page for a role."""
    return run_role_dashboard(
        spark, create_scratch_store(spark, data_dir, with_skills=True), role
    )


ROLE_DASHBOARD_SQL = f"""
WITH card AS (
    SELECT coalesce(max(postings), 0) AS postings, coalesce(max(companies), 0) AS companies,
        coalesce(max(skills), 0) AS skills, coalesce(max(top_skill), '—') AS top_skill
    FROM ({reports.KPIS_SQL}) WHERE role = '{PAGE_ROLE}'
), trend AS (SELECT * FROM ({reports.POSTING_TREND_SQL}) WHERE search_query = '{PAGE_ROLE}')
SELECT 'skills' AS panel, skill AS name, category AS detail, rank, postings AS value,
    CAST(NULL AS DOUBLE) AS share
FROM ({reports.SKILL_DEMAND_SQL}) WHERE role = '{PAGE_ROLE}'
UNION ALL SELECT 'categories', category, NULL, NULL, postings, share
    FROM ({reports.CATEGORY_SHARE_SQL}) WHERE role = '{PAGE_ROLE}'
UNION ALL SELECT 'companies', company, NULL, rank, postings, NULL
    FROM ({reports.TOP_COMPANIES_SQL}) WHERE role = '{PAGE_ROLE}'
UNION ALL SELECT 'trend', search_query, CAST(pulled_date AS VARCHAR), NULL, postings, NULL
    FROM trend WHERE (SELECT count(*) FROM trend) > 1
UNION ALL SELECT 'matrix', role, skill, NULL, postings, NULL FROM ({reports.ROLE_SKILL_MATRIX_SQL})
UNION ALL SELECT 'kpi', unnest(['postings', 'companies', 'skills', 'top_skill']),
    unnest([NULL, NULL, NULL, top_skill]), NULL, unnest([postings, companies, skills]), NULL
    FROM card
UNION ALL SELECT 'header', unnest(['total_postings', 'role_types', 'last_pull_label']),
    unnest([NULL, NULL, strftime(max(pulled_date), '%b %d, %Y')]), NULL,
    unnest([count(*), count(DISTINCT search_query)]), NULL
    FROM job_postings
"""


def publish_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry-level vacancy with its employer, pay and skills, merging reposts."""
    keywords_path = table_path(data_dir, "excluded_keywords")
    output = new_scratch_location(spark, "clean")
    location = create_scratch_store(spark, data_dir, with_skills=True)
    return run_vacancy_publication(spark, keywords_path, location, output).read(
        "vacancies"
    )


PUBLISH_VACANCIES_SQL = f"""
WITH members AS (
    SELECT id, group_id, pulled_date, {PAY} AS pay
    FROM job_postings JOIN ({market.REPOST_GROUPS_SQL}) USING (id)
    WHERE id IN (SELECT id FROM ({market.EXCLUDE_BY_KEYWORD_SQL}) WHERE NOT excluded)
), merged AS (
    SELECT group_id, min(id) AS id, count(*) AS members, min(pulled_date) AS first_pulled,
        max(pulled_date) AS last_pulled, arg_max(pay, id) FILTER (pay IS NOT NULL) AS pay
    FROM members GROUP BY group_id
), asked_for AS (
    SELECT group_id, string_agg(DISTINCT skill, '|' ORDER BY skill) AS skills
    FROM members JOIN job_skills ON posting_id = id GROUP BY group_id)
SELECT id AS vacancy_id, members AS postings, search_query, clean_title, canonical AS employer,
    town, region, first_pulled, last_pulled, pay, coalesce(skills, '') AS skills
FROM merged JOIN job_postings USING (id) JOIN ({market.CLEAN_TITLES_LOCATIONS_SQL}) USING (id)
LEFT JOIN ({market.COMPANY_NAME_GROUPS_SQL}) USING (company) LEFT JOIN asked_for USING (group_id)
"""


def repair_stored_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored tags and return every original row with its repair outcome."""
    location = create_scratch_store(spark, data_dir, with_skills=True)
    return run_tag_repair(spark, location, read_vocabulary(spark, data_dir))


REPAIR_STORED_TAGS_SQL = """
WITH judged AS (
    SELECT posting_id, skill, tag.category, extracted_date, listed.category AS current, CASE
        WHEN posting_id IS NULL OR skill IS NULL THEN 'incomplete'
        WHEN posting_id NOT IN (SELECT id FROM job_postings) THEN 'orphan'
        WHEN 1 < row_number() OVER (
            PARTITION BY posting_id, skill
            ORDER BY extracted_date NULLS LAST, tag.category NULLS LAST) THEN 'repeated'
        WHEN listed.category IS NOT NULL AND tag.category IS DISTINCT FROM listed.category
            THEN 'recategorised'
        ELSE 'kept' END AS outcome
    FROM job_skills AS tag LEFT JOIN skill_vocabulary AS listed USING (skill))
SELECT posting_id, skill, if(outcome = 'recategorised', current, category) AS category,
    extracted_date, outcome
FROM judged
"""


def plan_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a fetch for each pending posting page, rate-limited per host."""
    snapshots_path = table_path(data_dir, "page_snapshots")
    output = new_scratch_location(spark, "fetches")
    tables = run_fetch_planning(
        spark, snapshots_path, create_scratch_store(spark, data_dir), output
    )
    return tables.read("schedule").union(tables.read("unscheduled"))


PLAN_PAGE_FETCHES_SQL = f"""
WITH {FETCHES_CTE}, wanted AS (
    SELECT redirect_url AS url, count(*) AS postings,
        lower(regexp_extract_all(redirect_url, '://([^/:?#]*)', 1)[1]) AS host
    FROM job_postings WHERE redirect_url IS NOT NULL AND full_description IS NULL GROUP BY ALL
), tried AS (
    SELECT url, count(DISTINCT fetch_id) AS attempts, CAST(max(fetched_at) AS DATE) AS last_tried
    FROM page_snapshots GROUP BY url
), queued AS (
    SELECT url, host, postings, coalesce(attempts, 0) AS attempts, last_tried,
        if(host <> '', row_number() OVER (
            PARTITION BY host ORDER BY last_tried NULLS FIRST, postings DESC, url), NULL) AS slot
    FROM wanted LEFT JOIN tried USING (url)
    WHERE url NOT IN (SELECT url FROM fetches WHERE outcome = 'usable'))
SELECT *, CAST(1.5 * (slot - 1) AS DOUBLE) AS earliest_second FROM queued
"""


def monitor_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly pulls per search, flagging missed pulls, volume anomalies and incomplete data."""
    sightings_path = table_path(data_dir, "sightings")
    output = new_scratch_location(spark, "monitor")
    return run_pull_monitor(spark, sightings_path, output).read("pulls")


MONITOR_PULLS_SQL = f"""
WITH counts AS (
    SELECT search_query, {WEEK} AS week, count(*) AS n, count(*) FILTER ((
        source_id NOT IN ('', 'None') AND '' NOT IN (title, company, description, redirect_url)
    ) IS NOT TRUE) AS bad
    FROM (SELECT DISTINCT * FROM sightings WHERE search_query IS NOT NULL) GROUP BY ALL
), calendar AS (
    SELECT search_query, CAST(unnest(generate_series(
        min(week), (SELECT max(week) FROM counts), INTERVAL 7 DAY)) AS DATE) AS week
    FROM counts GROUP BY search_query
), usual AS (
    SELECT search_query, week, count(*) AS weeks, sum(n) AS all_n, sum(bad) AS all_bad
    FROM (
        SELECT search_query, calendar.week, n, bad FROM calendar JOIN counts USING (search_query)
        WHERE counts.week < calendar.week
        QUALIFY 4 >= row_number() OVER (
            PARTITION BY search_query, calendar.week ORDER BY counts.week DESC))
    GROUP BY ALL)
SELECT search_query, week, coalesce(n, 0) AS sightings, coalesce(bad, 0) AS incomplete,
    all_n / weeks AS usual_sightings, all_bad / all_n AS usual_incomplete_share, CASE
        WHEN n IS NULL THEN 'missed' WHEN weeks IS NULL THEN 'first'
        WHEN 2 * n * weeks < all_n THEN 'low' WHEN n * weeks > 2 * all_n THEN 'high'
        WHEN 5 * (bad * all_n - all_bad * n) > n * all_n THEN 'degraded' ELSE 'ok' END AS status
FROM calendar LEFT JOIN counts USING (search_query, week) LEFT JOIN usual USING (search_query, week)
"""
