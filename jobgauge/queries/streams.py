"""Queries that read the feeds as streams and return the resulting output tables."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.queries.inputs import read_vocabulary, create_scratch_store
from jobgauge.queries.refresh import RUN_STATES_CTE
from jobgauge.queries.sql_parts import (
    FETCHES_CTE,
    INGESTED_CTE,
    IS_HTTP_SUCCESS,
    WEEK,
    patterns_cte,
    match_skills_sql,
)
from jobgauge.session import new_scratch_location
from jobgauge.sources.feeds import table_path
from jobgauge.sources.store import open_store
from jobgauge.streaming import adverts, store_feeds, weekly_counts


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search responses into the store and return the stored postings."""
    store_path = create_scratch_store(spark, data_dir)
    store_feeds.ingest_stream(
        spark, table_path(data_dir, "search_responses"), store_path
    )
    return open_store(spark, store_path).postings()


STREAM_INGEST_SQL = f"WITH {INGESTED_CTE} SELECT * FROM ingested"


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, enrich and tag each streamed pull, and return the appended tags."""
    store_path = create_scratch_store(spark, data_dir, with_skills=True)
    store_feeds.refresh_stream(
        spark,
        table_path(data_dir, "search_responses"),
        table_path(data_dir, "page_snapshots"),
        store_path,
        read_vocabulary(spark, data_dir),
    )
    return open_store(spark, store_path).run_tags()


STREAM_REFRESH_SQL = f"""
WITH {RUN_STATES_CTE}
SELECT source_id, skill, category, run AS extracted_date, text_source FROM appended
"""


def stream_page_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page fetches and return the first usable page text for each unenriched posting."""
    store_path = create_scratch_store(spark, data_dir)
    store_feeds.page_stream(spark, table_path(data_dir, "page_snapshots"), store_path)
    return open_store(spark, store_path).streamed_pages()


STREAM_PAGE_ENRICHMENT_SQL = f"""
WITH {FETCHES_CTE}
SELECT id, arg_min(fetch_id, fetch_order) AS fetch_id,
    arg_min(text, fetch_order) AS full_description
FROM job_postings JOIN usable ON url = redirect_url
WHERE job_postings.full_description IS NULL GROUP BY id
"""


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly skill demand incrementally by tagging the snippets of streamed sightings."""
    sightings_path = table_path(data_dir, "sightings")
    output_path = new_scratch_location(spark, "demand")
    vocabulary = read_vocabulary(spark, data_dir)
    return weekly_counts.skill_demand_stream(
        spark, sightings_path, output_path, vocabulary
    )


STREAM_SKILL_DEMAND_SQL = f"""
WITH {patterns_cte()}
SELECT {WEEK} AS week, skill, found.category, count(DISTINCT source_id) AS adverts
FROM sightings
JOIN {match_skills_sql("SELECT DISTINCT description, description FROM sightings")} AS found
    ON key = description
WHERE source_id <> 'None' GROUP BY ALL
"""


def stream_active_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed sightings, adverts and employers per role over sliding four-week windows."""
    sightings_path = table_path(data_dir, "sightings")
    return weekly_counts.active_adverts_stream(
        spark, sightings_path, new_scratch_location(spark, "active")
    )


STREAM_ACTIVE_ADVERTS_SQL = f"""
SELECT period_start, search_query, count(DISTINCT sighting_id) AS sightings,
    count(DISTINCT nullif(source_id, 'None')) AS adverts, count(DISTINCT company) AS companies
FROM (SELECT *, {WEEK} - unnest([0, 7, 14, 21]) AS period_start FROM sightings)
WHERE search_query IS NOT NULL GROUP BY ALL
"""


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each advert's sightings into listing periods; any later period is a relisting."""
    sightings_path = table_path(data_dir, "sightings")
    return adverts.listing_spells_stream(
        spark, sightings_path, new_scratch_location(spark, "spells")
    )


STREAM_LISTING_SPELLS_SQL = """
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY source_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT source_id, pulled_date AS day FROM sightings WHERE source_id <> 'None')
), spells AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY source_id ORDER BY day) AS spell
    FROM gaps)
SELECT source_id, min(day) AS first_seen, max(day) AS last_seen, count(*) AS pulls_seen
FROM spells GROUP BY source_id, spell
"""


def stream_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's days from first sighting to first successful fetch (null if pending)."""
    sightings_path = table_path(data_dir, "sightings")
    snapshots_path = table_path(data_dir, "page_snapshots")
    output_path = new_scratch_location(spark, "backlog")
    return adverts.fetch_backlog_stream(
        spark, sightings_path, snapshots_path, output_path
    )


STREAM_FETCH_BACKLOG_SQL = f"""
WITH seen AS (
    SELECT redirect_url, min(pulled_date) AS first_seen
    FROM sightings WHERE redirect_url <> '' GROUP BY redirect_url)
SELECT redirect_url AS url, first_seen, count(DISTINCT fetch_id) AS fetches,
    min(CAST(fetched_at AS DATE)) FILTER {IS_HTTP_SUCCESS} AS first_success,
    CAST(first_success - first_seen AS INT) AS wait_days
FROM seen LEFT JOIN page_snapshots AS pages
    ON pages.url = redirect_url AND CAST(fetched_at AS DATE) >= first_seen
GROUP BY redirect_url, first_seen
"""


def stream_new_advert_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert the first time each search query returns an advert that is not in the store."""
    sightings_path = table_path(data_dir, "sightings")
    output_path = new_scratch_location(spark, "alerts")
    store_path = create_scratch_store(spark, data_dir)
    return adverts.new_advert_alerts_stream(
        spark, sightings_path, store_path, output_path
    )


STREAM_NEW_ADVERT_ALERTS_SQL = """
SELECT source_id, search_query, sighting_id, title, company, pulled_date
FROM sightings ANTI JOIN job_postings USING (source_id)
WHERE source_id <> 'None' AND search_query IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id, search_query ORDER BY sighting_id) = 1
"""
