"""Queries for fetched pages and the enrichment of postings with page text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobgauge.operators import pages, postings
from jobgauge.plans.enrichment import (
    summarize_attempts,
    run_description_updates,
    run_enrichment,
)
from jobgauge.queries.inputs import read_postings, read_snapshots, create_scratch_store
from jobgauge.queries.sql_parts import FETCHES_CTE
from jobgauge.session import materialize
from jobgauge.sources.feeds import read_table, table_path
from jobgauge.sources.store import PAGE_TEXTS, open_store


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip scripts, styles and HTML tags from each fetch and return the text and its length."""
    return pages.html_to_text(read_snapshots(spark, data_dir))


HTML_TO_TEXT_SQL = f"""
WITH {FETCHES_CTE} SELECT fetch_id, text, CAST(length(text) AS INT) AS chars FROM stripped
"""


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable page text for each URL."""
    return pages.usable_pages(read_snapshots(spark, data_dir))


USABLE_PAGES_SQL = f"WITH {FETCHES_CTE} SELECT * FROM latest_pages"


def host_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches per host by outcome: no response, HTTP error, text too short or usable."""
    return pages.host_fetch_outcomes(read_snapshots(spark, data_dir))


HOST_FETCH_OUTCOMES_SQL = f"""
WITH {FETCHES_CTE}
SELECT lower(regexp_extract_all(url, '://([^/:?#]*)', 1)[1]) AS host,
    count(*) AS fetches, count(DISTINCT url) AS urls,
    count(*) FILTER (outcome = 'no_reply') AS no_reply,
    count(*) FILTER (outcome = 'http_error') AS http_errors,
    count(*) FILTER (outcome = 'too_short') AS too_short,
    count(*) FILTER (outcome = 'usable') AS usable,
    count(*) FILTER (outcome = 'usable') / count(*) AS usable_share
FROM fetches GROUP BY 1
"""


def pending_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that have a URL but no page text, as input for the page fetcher."""
    return pages.pending_enrichment(read_postings(spark, data_dir))


PENDING_ENRICHMENT_SQL = """
SELECT id, redirect_url FROM job_postings
WHERE redirect_url IS NOT NULL AND full_description IS NULL
"""


def enrichment_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending posting would be enriched and, if not, the reason."""
    pending = pending_enrichment(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    attempts = pages.enrichment_attempts(pending, snapshots)
    outcomes = materialize(attempts.select("id", "outcome", "fetches", "chars"))
    summarize_attempts(outcomes)
    return outcomes


ENRICHMENT_ATTEMPTS_SQL = f"""
WITH {FETCHES_CTE}, tried AS (
    SELECT url, count(*) AS tries, arg_max(outcome, fetch_order) AS latest
    FROM fetches GROUP BY url)
SELECT id,
    CASE WHEN text IS NOT NULL THEN 'enriched' ELSE coalesce(latest, 'not_fetched') END AS outcome,
    coalesce(tries, 0) AS fetches, CAST(length(text) AS INT) AS chars
FROM ({PENDING_ENRICHMENT_SQL})
LEFT JOIN tried ON tried.url = redirect_url
LEFT JOIN latest_pages ON latest_pages.url = redirect_url
"""


def enrich_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that an enrichment run would attempt, enrich and skip."""
    pending = pending_enrichment(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    return pages.enrich_summary(pages.enrichment_attempts(pending, snapshots))


ENRICH_SUMMARY_SQL = f"""
SELECT count(*) AS attempted, count(chars) AS enriched, count(*) - count(chars) AS skipped
FROM ({ENRICHMENT_ATTEMPTS_SQL})
"""


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment and return the stored page texts, flagging those added by this run."""
    location = create_scratch_store(spark, data_dir)
    run_enrichment(spark, table_path(data_dir, "page_snapshots"), location)
    store = open_store(spark, location)
    enriched_ids = store.read(PAGE_TEXTS).select("id", lit(True).alias("enriched_now"))
    stored_postings = store.postings("id", "redirect_url", "full_description")
    return stored_postings.join(enriched_ids, "id", "left").fillna(
        {"enriched_now": False}
    )


ENRICH_POSTINGS_SQL = f"""
WITH {FETCHES_CTE}
SELECT id, redirect_url, coalesce(full_description, text) AS full_description,
    job_postings.full_description IS NULL AND text IS NOT NULL AS enriched_now
FROM job_postings LEFT JOIN latest_pages ON url = redirect_url
"""


def set_full_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with description updates applied, without writing to a store."""
    updates = read_table(spark, data_dir, "description_updates")
    return postings.set_full_descriptions(read_postings(spark, data_dir), updates)


_UPDATED_CTE = """updated AS (
    SELECT job_postings.* REPLACE (if(updates > 0, newer, full_description) AS full_description),
        coalesce(updates, 0) AS updates
    FROM job_postings LEFT JOIN (
        SELECT posting_id, arg_max_null(full_description, update_id) AS newer,
            count(DISTINCT update_id) AS updates
        FROM description_updates GROUP BY posting_id
    ) ON posting_id = id)"""

SET_FULL_DESCRIPTIONS_SQL = (
    f"WITH {_UPDATED_CTE} SELECT * EXCLUDE (updates) FROM updated"
)


def apply_description_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each posting's latest description update and return the stored page texts."""
    location = create_scratch_store(spark, data_dir)
    run_description_updates(
        spark, table_path(data_dir, "description_updates"), location
    )
    update_counts = postings.count_updates(
        read_table(spark, data_dir, "description_updates")
    )
    stored_postings = open_store(spark, location).postings("id", "full_description")
    return stored_postings.join(update_counts, "id", "left").fillna({"updates": 0})


APPLY_DESCRIPTION_UPDATES_SQL = f"""
WITH {_UPDATED_CTE} SELECT id, full_description, updates FROM updated
"""
