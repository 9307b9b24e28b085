"""Queries that run ingest, enrichment and tagging end to end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, count, lit, sort_array

from jobgauge.operators import demand
from jobgauge.plans.refresh import run_catch_up, run_weekly_refresh
from jobgauge.queries.inputs import (
    RUN_DATE,
    read_responses,
    read_vocabulary,
    create_scratch_store,
)
from jobgauge.queries.sql_parts import (
    ADVERTS_CTE,
    FETCHES_CTE,
    INGESTED_CTE,
    IS_UNTAGGED,
    patterns_cte,
    match_skills_sql,
)
from jobgauge.sources.feeds import table_path
from jobgauge.sources.store import open_store


def role_skills_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested skills per role, computed directly from raw responses."""
    responses = read_responses(spark, data_dir)
    return demand.role_skills_from_responses(
        responses, read_vocabulary(spark, data_dir)
    )


ROLE_SKILLS_FROM_RESPONSES_SQL = f"""
WITH {ADVERTS_CTE}, {patterns_cte()}
SELECT search_query,
    CAST(row_number() OVER (PARTITION BY search_query ORDER BY count(*) DESC, skill) AS INT)
        AS rank,
    skill, count(*) AS postings
FROM first_adverts
JOIN {match_skills_sql("SELECT source_id, description FROM first_adverts")} ON key = source_id
GROUP BY search_query, skill QUALIFY rank <= 5
"""


def weekly_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run ingest, enrichment and tagging once and return each posting's resulting state."""
    location = create_scratch_store(spark, data_dir, with_skills=True)
    existing_ids = (
        open_store(spark, location).postings("id").withColumn("is_new", lit(False))
    )
    run_weekly_refresh(
        spark,
        table_path(data_dir, "search_responses"),
        table_path(data_dir, "page_snapshots"),
        location,
        run_date,
        read_vocabulary(spark, data_dir),
    )
    store = open_store(spark, location)
    tags_by_posting = (
        store.skills()
        .groupBy(col("posting_id").alias("id"))
        .agg(
            count("*").alias("skill_rows"),
            array_join(sort_array(collect_set("skill")), "|").alias("skills"),
        )
    )
    columns = ["source_id", "pulled_date", "search_query", "redirect_url"]
    return (
        store.postings("id", *columns, "full_chars")
        .join(existing_ids, "id", "left")
        .join(tags_by_posting, "id", "left")
        .fillna({"is_new": True, "skill_rows": 0, "skills": ""})
        .select(*columns, "is_new", "full_chars", "skill_rows", "skills")
    )


WEEKLY_REFRESH_SQL = f"""
WITH {INGESTED_CTE}, {FETCHES_CTE}, {patterns_cte()}, enriched AS (
    SELECT ingested.*, coalesce(full_description, text) AS page,
        id NOT IN (SELECT id FROM job_postings) AS is_new
    FROM ingested LEFT JOIN latest_pages ON url = redirect_url
), pending AS (
    SELECT id, coalesce(page, description) FROM enriched WHERE is_new OR {IS_UNTAGGED}
), all_tags AS (
    SELECT posting_id, skill FROM job_skills WHERE posting_id IN (SELECT id FROM job_postings)
    UNION ALL SELECT key, skill FROM {match_skills_sql("FROM pending")})
SELECT source_id, pulled_date, search_query, redirect_url, is_new,
    CAST(length(page) AS INT) AS full_chars, count(posting_id) AS skill_rows,
    coalesce(string_agg(DISTINCT skill, '|' ORDER BY skill), '') AS skills
FROM enriched LEFT JOIN all_tags ON posting_id = id
GROUP BY id, source_id, pulled_date, search_query, redirect_url, is_new, page
"""


def replay_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each landed pull and return the counts its run would have reported on that date."""
    return run_catch_up(
        spark,
        table_path(data_dir, "search_responses"),
        table_path(data_dir, "page_snapshots"),
        create_scratch_store(spark, data_dir, with_skills=True),
        read_vocabulary(spark, data_dir),
    )


# Reconstructs the point-in-time state of every posting as of each run date.
RUN_STATES_CTE = f"""{INGESTED_CTE}, {FETCHES_CTE}, {patterns_cte()}, runs AS (
    SELECT DISTINCT pulled_date AS run FROM search_responses
), present AS (
    SELECT run, id, now.source_id, now.description, now.full_description,
        before.id IS NULL OR {IS_UNTAGGED} AS untagged,
        coalesce(before.redirect_url, CASE WHEN url_date <= run THEN url END) AS page_url
    FROM ingested AS now
    LEFT JOIN job_postings AS before USING (id)
    LEFT JOIN first_urls ON first_urls.source_id = now.source_id
    JOIN runs ON before.id IS NOT NULL OR now.pulled_date <= run
), visible AS (
    SELECT run, url AS page_url, arg_max(text, fetch_order) AS offered
    FROM usable JOIN runs ON CAST(fetched_at AS DATE) <= run GROUP BY ALL
), states AS (
    SELECT run, id, source_id, description, untagged, offered,
        page_url IS NOT NULL AND full_description IS NULL
            AND run <= coalesce(min(run) FILTER (offered IS NOT NULL) OVER so_far, run) AS attempt,
        coalesce(full_description, first_value(offered IGNORE NULLS) OVER so_far) AS page
    FROM present LEFT JOIN visible USING (run, page_url)
    WINDOW so_far AS (PARTITION BY id ORDER BY run)
), readable AS (
    SELECT *, coalesce(page, description) AS best FROM states WHERE untagged AND best IS NOT NULL
), appended AS (
    SELECT id, source_id, skill, category, run, if(page IS NULL, 'snippet', 'page') AS text_source
    FROM readable JOIN {match_skills_sql("SELECT DISTINCT best, best FROM readable")} ON key = best
    QUALIFY run = min(run) OVER (PARTITION BY id))"""

REPLAY_WEEKLY_RUNS_SQL = f"""
WITH {RUN_STATES_CTE}, events AS (
    SELECT pulled_date AS run, 'fetched' AS kind FROM adverts
    UNION ALL SELECT pulled_date, 'new' FROM new_adverts
    UNION ALL SELECT run, if(offered IS NULL, 'skipped', 'enriched') FROM states WHERE attempt
    UNION ALL SELECT readable.run, 'processed' FROM readable
        ANTI JOIN appended ON appended.id = readable.id AND appended.run < readable.run
    UNION ALL SELECT run, 'row' FROM appended
    UNION ALL SELECT run, 'tagged' FROM appended GROUP BY run, id)
SELECT run AS pulled_date,
    count(*) FILTER (kind = 'fetched') AS fetched,
    count(*) FILTER (kind = 'new') AS new_postings,
    count(*) FILTER (kind IN ('enriched', 'skipped')) AS attempted,
    count(*) FILTER (kind = 'enriched') AS enriched,
    count(*) FILTER (kind = 'skipped') AS skipped,
    count(*) FILTER (kind = 'processed') AS processed,
    count(*) FILTER (kind = 'row') AS skill_rows,
    count(*) FILTER (kind = 'tagged') AS postings_tagged
FROM runs LEFT JOIN events USING (run) GROUP BY run
"""
