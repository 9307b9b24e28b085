"""Queries for ingesting search responses and sightings into postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from jobgauge import schemas
from jobgauge.operators import ingest, postings, responses
from jobgauge.plans.ingest import (
    run_ingest,
    run_upsert,
    run_url_backfill,
    run_validation,
)
from jobgauge.plans.maintenance import run_migration
from jobgauge.queries.inputs import (
    read_postings,
    read_responses,
    read_sightings,
    create_scratch_store,
)
from jobgauge.queries.sql_parts import (
    ADVERTS_CTE,
    INGESTED_CTE,
    IS_HTTP_SUCCESS,
    iso_date_sql,
)
from jobgauge.session import new_scratch_location
from jobgauge.sources.feeds import read_table, table_path
from jobgauge.sources.store import open_store


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy postings to the current schema."""
    return postings.evolve_schema(read_table(spark, data_dir, "legacy_postings"))


EVOLVE_SCHEMA_SQL = f"""
SELECT id, source_id, title, company, location, description,
    CAST(NULL AS VARCHAR) AS full_description, CAST(NULL AS VARCHAR) AS redirect_url,
    salary_min, salary_max, category, posted_date,
    {iso_date_sql("pulled_date")} AS pulled_date, search_query
FROM legacy_postings
"""


def coerce_pull_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct legacy pull date string with its parsed date and posting count."""
    legacy_postings = read_table(spark, data_dir, "legacy_postings")
    counts = legacy_postings.groupBy("pulled_date").agg(count("*").alias("postings"))
    return postings.coerce_pull_date(
        counts.select(col("pulled_date").alias("saved_as"), "*")
    )


COERCE_PULL_DATE_SQL = f"""
SELECT saved_as, {iso_date_sql("saved_as")} AS pulled_date, postings
FROM (SELECT pulled_date AS saved_as, count(*) AS postings FROM legacy_postings GROUP BY 1)
"""


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a store built from legacy and current-schema files and return its postings."""
    location = new_scratch_location(spark, "store")
    paths = [
        table_path(data_dir, "legacy_postings"),
        table_path(data_dir, "job_postings"),
    ]
    run_migration(spark, location, postings=paths)
    return open_store(spark, location).postings()


MIGRATE_STORE_SQL = f"{EVOLVE_SCHEMA_SQL} UNION ALL SELECT * FROM job_postings"


def union_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful HTTP responses from all searches, including duplicates."""
    return responses.union_pulls(read_responses(spark, data_dir))


UNION_PULLS_SQL = f"SELECT * FROM search_responses WHERE {IS_HTTP_SUCCESS}"


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted responses into one row per advert, with source metadata."""
    return responses.flatten_responses(read_responses(spark, data_dir))


FLATTEN_RESPONSES_SQL = f"WITH {ADVERTS_CTE} SELECT * EXCLUDE (arrival) FROM adverts"


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all responses, quarantine the failures and return each response's outcome."""
    responses_path = table_path(data_dir, "search_responses")
    return run_validation(spark, responses_path, new_scratch_location(spark, "store"))


VALIDATE_RESPONSES_SQL = f"""
WITH {ADVERTS_CTE}
SELECT response_id, verdicts.pulled_date, verdicts.search_query, outcome,
    CAST(count(result) AS INT) AS adverts,
    CAST(count(result) - count(result ->> '$.id') AS INT) AS missing_ids
FROM verdicts LEFT JOIN results USING (response_id)
GROUP BY ALL
"""


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, failures, adverts and new postings by pull and search, with pull totals."""
    inspected = responses.inspect_responses(read_responses(spark, data_dir))
    return ingest.ingest_summary(inspected, read_postings(spark, data_dir))


INGEST_SUMMARY_SQL = f"""
WITH {ADVERTS_CTE}, events AS (
    SELECT pulled_date, search_query, outcome AS kind FROM verdicts
    UNION ALL SELECT pulled_date, search_query, 'advert' FROM adverts
    UNION ALL SELECT pulled_date, search_query, 'new' FROM new_adverts)
SELECT pulled_date, search_query,
    count(*) FILTER (kind NOT IN ('advert', 'new')) AS responses,
    count(*) FILTER (kind IN ('no_reply', 'http_error', 'malformed')) AS failed,
    count(*) FILTER (kind = 'advert') AS fetched,
    count(*) FILTER (kind = 'new') AS new_postings
FROM events GROUP BY GROUPING SETS ((pulled_date, search_query), (pulled_date))
"""


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses, keeping each advert's first sighting, and return stored postings."""
    location = create_scratch_store(spark, data_dir)
    run_ingest(spark, table_path(data_dir, "search_responses"), location)
    return open_store(spark, location).postings()


INGEST_POSTINGS_SQL = f"WITH {INGESTED_CTE} SELECT * FROM ingested"

_FIRST_SIGHTINGS_CTE = """first_urls AS (
    SELECT source_id, arg_min(redirect_url, sighting_id) AS url, min(sighting_id) AS url_sighting
    FROM sightings WHERE redirect_url IS NOT NULL GROUP BY source_id
), first_sightings AS (
    SELECT earliest.* REPLACE (coalesce(redirect_url, url) AS redirect_url)
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM sightings)
        QUALIFY source_id IS NULL OR sighting_id = min(sighting_id) OVER (PARTITION BY source_id)
    ) AS earliest LEFT JOIN first_urls USING (source_id)
), unseen AS (
    SELECT * FROM first_sightings ANTI JOIN job_postings USING (source_id))"""


def _adverts_to_sightings(adverts: DataFrame) -> DataFrame:
    return adverts.select(col("arrival").alias("sighting_id"), *schemas.ADVERT.names)


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate adverts, keeping each one's first sighting and first non-null URL."""
    adverts = ingest.sightings_to_adverts(read_sightings(spark, data_dir))
    return _adverts_to_sightings(ingest.dedupe_first_seen(adverts))


DEDUPE_FIRST_SEEN_SQL = f"WITH {_FIRST_SIGHTINGS_CTE} SELECT * FROM first_sightings"


def new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sightings that an ingest run would insert as new postings."""
    adverts = ingest.sightings_to_adverts(read_sightings(spark, data_dir))
    return _adverts_to_sightings(
        ingest.new_postings(adverts, read_postings(spark, data_dir))
    )


NEW_POSTINGS_SQL = f"WITH {_FIRST_SIGHTINGS_CTE} SELECT * FROM unseen"


def assign_posting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to new adverts in arrival order, after the maximum stored id."""
    stored_postings = read_postings(spark, data_dir)
    columns = ["source_id", "pulled_date", "search_query"]
    adverts = ingest.sightings_to_adverts(read_sightings(spark, data_dir)).select(
        "arrival", *columns
    )
    with_ids = ingest.assign_ids(
        ingest.new_postings(adverts, stored_postings), stored_postings
    )
    return with_ids.select(col("arrival").alias("sighting_id"), "id", *columns)


ASSIGN_POSTING_IDS_SQL = f"""
WITH {_FIRST_SIGHTINGS_CTE}
SELECT sighting_id,
    (SELECT coalesce(max(id), 0) FROM job_postings)
        + row_number() OVER (ORDER BY sighting_id) AS id,
    source_id, pulled_date, search_query
FROM unseen
"""


def upsert_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sightings and return the stored postings with the action taken for each."""
    location = create_scratch_store(spark, data_dir)
    changes = run_upsert(spark, table_path(data_dir, "sightings"), location).changes
    is_new = col("is_new")
    action = when(is_new, "inserted").when(~is_new, "backfilled").otherwise("kept")
    stored_postings = open_store(spark, location).postings("id", *schemas.ADVERT.names)
    return stored_postings.join(
        changes.select("id", "arrival", "is_new"), "id", "left"
    ).select(
        when(is_new, col("arrival")).alias("sighting_id"),
        *schemas.ADVERT.names,
        action.alias("action"),
    )


UPSERT_SIGHTINGS_SQL = f"""
WITH {_FIRST_SIGHTINGS_CTE}
SELECT *, 'inserted' AS action FROM unseen
UNION ALL
SELECT NULL, source_id, title, company, location, description, coalesce(redirect_url, url),
    salary_min, salary_max, category, posted_date, pulled_date, search_query,
    CASE WHEN redirect_url IS NULL AND url IS NOT NULL THEN 'backfilled' ELSE 'kept' END
FROM job_postings LEFT JOIN first_urls USING (source_id)
"""


def backfill_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL backfilled from later sightings, if any, for each posting missing one."""
    location = create_scratch_store(spark, data_dir)
    return run_url_backfill(spark, table_path(data_dir, "sightings"), location)


BACKFILL_URLS_SQL = f"""
WITH {_FIRST_SIGHTINGS_CTE}
SELECT id, source_id, url AS redirect_url, url_sighting AS sighting_id
FROM job_postings LEFT JOIN first_urls USING (source_id) WHERE job_postings.redirect_url IS NULL
"""
