"""Queries on the sightings feed: listing duration, churn, change history and approximate stats."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.operators import history, lifecycle, sketches
from jobgauge.plans.reports import run_change_history
from jobgauge.queries.inputs import read_sightings, read_snapshots
from jobgauge.queries.sql_parts import IS_HTTP_SUCCESS, WEEK, iso_date_sql
from jobgauge.session import new_scratch_location
from jobgauge.sources.feeds import table_path

_SPANS_CTE = """spans AS (
    SELECT source_id, min(pulled_date) AS first_seen, max(pulled_date) AS last_seen,
        count(DISTINCT pulled_date) AS pulls_seen,
        arg_min_null(left(posted_date, 10), sighting_id) AS posted,
        arg_min_null(search_query, sighting_id) AS role,
        (SELECT max(pulled_date) FROM sightings) - max(pulled_date) AS unseen_days
    FROM sightings WHERE source_id <> 'None' GROUP BY source_id)"""


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advert's days from posting to first and last sighting, and its listed status."""
    return lifecycle.time_on_market(read_sightings(spark, data_dir))


TIME_ON_MARKET_SQL = f"""
WITH {_SPANS_CTE}
SELECT source_id, {iso_date_sql("posted")} AS posted_day, first_seen, last_seen, pulls_seen,
    CAST(first_seen - posted_day AS INT) AS days_to_find,
    CAST(last_seen - posted_day AS INT) AS days_on_market, unseen_days = 0 AS still_listed
FROM spans
"""


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per role, treating open adverts as right-censored."""
    return lifecycle.listing_survival(read_sightings(spark, data_dir))


LISTING_SURVIVAL_SQL = f"""
WITH {_SPANS_CTE}, steps AS (
    SELECT role AS search_query, days,
        CAST(sum(count(*)) OVER (PARTITION BY role ORDER BY days DESC) AS BIGINT) AS at_risk,
        count(*) FILTER (unseen_days > 14) AS closed,
        count(*) FILTER (unseen_days <= 14) AS censored
    FROM (SELECT *, CAST(last_seen - first_seen AS INT) AS days FROM spans)
    WHERE role IS NOT NULL GROUP BY role, days)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY search_query ORDER BY days) AS survival
FROM steps
"""


def weekly_market_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and dropped adverts per week."""
    return lifecycle.weekly_market_churn(read_sightings(spark, data_dir))


WEEKLY_MARKET_CHURN_SQL = f"""
WITH seen AS (
    SELECT *, dense_rank() OVER (ORDER BY week) AS turn
    FROM (SELECT DISTINCT source_id, {WEEK} AS week FROM sightings WHERE source_id <> 'None')
), steps AS (
    SELECT week, turn - lag(turn) OVER advert AS since, lead(turn) OVER advert - turn AS until
    FROM seen WINDOW advert AS (PARTITION BY source_id ORDER BY week))
SELECT week, count(*) AS active, count(*) FILTER (since IS NULL) AS first_time,
    count(*) FILTER (since = 1) AS continuing, count(*) FILTER (since > 1) AS returned,
    lag(count(*) FILTER (until IS DISTINCT FROM 1), 1, 0) OVER (ORDER BY week) AS dropped
FROM steps GROUP BY week
"""


def query_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared advert counts, Jaccard similarity and attribution per search query pair."""
    return lifecycle.query_overlap(read_sightings(spark, data_dir))


QUERY_OVERLAP_SQL = """
WITH seen AS (
    SELECT source_id, search_query AS role, count(*) OVER (PARTITION BY search_query) AS total,
        min(sighting_id) = min(min(sighting_id)) OVER (PARTITION BY source_id) AS credited
    FROM sightings WHERE source_id <> 'None' AND search_query IS NOT NULL
    GROUP BY source_id, search_query)
SELECT a.role AS role_a, b.role AS role_b, count(*) AS shared,
    shared / (a.total + b.total - shared) AS jaccard, count(*) FILTER (a.credited) AS credited_to_a
FROM seen AS a JOIN seen AS b USING (source_id) GROUP BY a.role, b.role, a.total, b.total
"""


def advert_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the history of advert edits as an SCD Type 2 table."""
    sightings_path = table_path(data_dir, "sightings")
    return run_change_history(
        spark, sightings_path, new_scratch_location(spark, "history")
    ).read("history")


ADVERT_CHANGE_HISTORY_SQL = """
WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER in_time AS starts
    FROM (
        SELECT DISTINCT *, struct_pack(title, salary_min, salary_max, description) AS content
        FROM sightings WHERE source_id <> 'None')
    WINDOW in_time AS (PARTITION BY source_id ORDER BY pulled_date, sighting_id)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER in_order AS INT) AS version FROM marked
    WINDOW in_order AS (PARTITION BY source_id ORDER BY pulled_date, sighting_id))
SELECT source_id, version, title, salary_min, salary_max, description,
    min(pulled_date) AS valid_from,
    lead(min(pulled_date)) OVER (PARTITION BY source_id ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY source_id, version, title, salary_min, salary_max, description
"""


def page_as_of_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sighting to the latest successful fetch, with the fetch's age in days."""
    sightings = read_sightings(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    return history.page_as_of_sighting(sightings, snapshots)


PAGE_AS_OF_SIGHTING_SQL = f"""
SELECT sighting_id, last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id,
    CAST(min(pulled_date - CAST(fetched_at AS DATE)) AS INT) AS age_days
FROM sightings LEFT JOIN (SELECT * FROM page_snapshots WHERE {IS_HTTP_SUCCESS})
    ON url = redirect_url AND CAST(fetched_at AS DATE) <= pulled_date
GROUP BY sighting_id
"""


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct advert and employer counts per week and role using sketches."""
    return sketches.approx_market_reach(read_sightings(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate advertised salary quantiles per week and role."""
    return sketches.approx_salary_quantiles(read_sightings(spark, data_dir))


def approx_heavy_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter companies in the feed, such as agencies, without counting every company."""
    return sketches.approx_heavy_companies(read_sightings(spark, data_dir))
