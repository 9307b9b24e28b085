"""Queries on skill tags: matching, appending, auditing and applying vocabulary edits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from jobgauge.operators import integrity, tagging, vocabulary_audit
from jobgauge.plans.tagging import run_retagging, run_skill_batches, run_tagging
from jobgauge.queries.inputs import (
    RUN_DATE,
    read_postings,
    read_skills,
    read_skills_and_postings,
    read_vocabulary,
    create_scratch_store,
)
from jobgauge.queries.sql_parts import (
    BEST_TEXT,
    IS_UNTAGGED,
    patterns_cte,
    normalize_for_matching_sql,
    match_skills_sql,
)
from jobgauge.sources.feeds import table_path
from jobgauge.sources.store import open_store

_ALL_TEXTS = f"SELECT id, {BEST_TEXT} FROM job_postings"


def best_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's full page text, falling back to its snippet."""
    return tagging.best_description(read_postings(spark, data_dir))


BEST_DESCRIPTION_SQL = f"""
SELECT id, {BEST_TEXT} AS text, if(full_description IS NULL, 'snippet', 'page') AS text_source
FROM job_postings WHERE text IS NOT NULL
"""


def pending_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each untagged posting."""
    return tagging.pending_extraction(
        read_postings(spark, data_dir), read_skills(spark, data_dir)
    )


PENDING_EXTRACTION_SQL = f"{BEST_DESCRIPTION_SQL} AND {IS_UNTAGGED}"


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run's work queues: URLs to fetch and texts to tag."""
    return tagging.pending_work(
        read_postings(spark, data_dir), read_skills(spark, data_dir)
    )


PENDING_WORK_SQL = f"""
SELECT 'enrich' AS queue, id, redirect_url AS payload
FROM job_postings WHERE redirect_url IS NOT NULL AND full_description IS NULL
UNION ALL SELECT 'tag', id, text FROM ({PENDING_EXTRACTION_SQL})
"""


def match_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the current vocabulary against each posting, including those already tagged."""
    texts = best_description(spark, data_dir)
    return tagging.match_skills(texts, read_vocabulary(spark, data_dir)).select(
        "id",
        array_join("skills", "|").alias("skills"),
        size("skills").alias("skill_count"),
    )


MATCH_SKILLS_SQL = f"""
WITH {patterns_cte()}
SELECT id, coalesce(string_agg(skill, '|' ORDER BY ord, skill), '') AS skills,
    CAST(count(skill) AS INT) AS skill_count
FROM ({BEST_DESCRIPTION_SQL}) LEFT JOIN {match_skills_sql(_ALL_TEXTS)} ON key = id
GROUP BY id
"""


def extract_skill_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the tag rows that a tagging run would append, without writing them."""
    vocabulary = read_vocabulary(spark, data_dir)
    matches = tagging.match_skills(pending_extraction(spark, data_dir), vocabulary)
    return tagging.extract_skill_rows(matches, vocabulary, run_date)


EXTRACT_SKILL_ROWS_SQL = f"""
WITH {patterns_cte()}
SELECT key AS posting_id, skill, category, DATE '{RUN_DATE}' AS extracted_date
FROM {match_skills_sql(f"{_ALL_TEXTS} WHERE {IS_UNTAGGED}")}
"""


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a tagging dry run with counts per text source (page or snippet) and overall."""
    pending = pending_extraction(spark, data_dir)
    matches = tagging.match_skills(pending, read_vocabulary(spark, data_dir))
    return tagging.extraction_summary(matches)


EXTRACTION_SUMMARY_SQL = f"""
SELECT line AS text_source, count(DISTINCT id) AS processed, count(skill) AS skill_rows,
    count(DISTINCT posting_id) AS postings_tagged
FROM (VALUES ('page'), ('snippet'), ('all')) AS lines(line)
LEFT JOIN ({PENDING_EXTRACTION_SQL}) ON line IN (text_source, 'all')
LEFT JOIN ({EXTRACT_SKILL_ROWS_SQL}) ON posting_id = id
GROUP BY line
"""


def tag_postings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Tag the untagged postings and return all stored tags."""
    store_path = create_scratch_store(spark, data_dir, with_skills=True)
    run_tagging(spark, store_path, run_date, read_vocabulary(spark, data_dir))
    return open_store(spark, store_path).skills()


TAG_POSTINGS_SQL = f"{EXTRACT_SKILL_ROWS_SQL} UNION ALL SELECT * FROM job_skills"


def append_skill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append tag batches and return each outcome; any orphan row rejects its entire batch."""
    store_path = create_scratch_store(spark, data_dir, with_skills=True)
    return run_skill_batches(spark, table_path(data_dir, "skill_batches"), store_path)


APPEND_SKILL_BATCHES_SQL = """
WITH verdicts AS (
    SELECT batch_id, count(*) AS batch_rows, count(posting_id) - count(id) AS orphan_rows,
        orphan_rows = 0 AS accepted, if(accepted, batch_rows, 0) AS appended_rows
    FROM skill_batches LEFT JOIN job_postings ON posting_id = id GROUP BY batch_id)
SELECT *, (SELECT count(*) FROM job_skills)
    + CAST(sum(appended_rows) OVER (ORDER BY batch_id) AS BIGINT) AS table_rows
FROM verdicts
"""


def retag_after_vocabulary_edit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply the vocabulary edits, retag all postings and return the tag changes."""
    store_path = create_scratch_store(spark, data_dir, with_skills=True)
    edits_path = table_path(data_dir, "vocabulary_edits")
    return run_retagging(
        spark, edits_path, store_path, run_date, read_vocabulary(spark, data_dir)
    )


RETAG_AFTER_VOCABULARY_EDIT_SQL = f"""
WITH edited AS (
    SELECT * FROM skill_vocabulary ANTI JOIN vocabulary_edits USING (skill)
    UNION ALL BY NAME SELECT * FROM vocabulary_edits
), {patterns_cte("edited")}, new_tags AS (
    SELECT key AS posting_id, skill, category FROM {match_skills_sql(_ALL_TEXTS)}
), old_tags AS (
    SELECT posting_id, skill, category AS old_category, true AS was_stored
    FROM job_skills WHERE skill IS NOT NULL AND posting_id IN (SELECT id FROM job_postings))
SELECT DISTINCT posting_id, skill, CASE
    WHEN was_stored IS NULL THEN 'added'
    WHEN category IS NULL THEN 'removed'
    ELSE 'recategorised' END AS change, category
FROM new_tags FULL JOIN old_tags USING (posting_id, skill)
WHERE category IS NULL OR category IS DISTINCT FROM old_category
"""


def orphan_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tag rows that reference a missing posting."""
    return integrity.find_orphan_skills(*read_skills_and_postings(spark, data_dir))


ORPHAN_SKILLS_SQL = """
SELECT * FROM job_skills ANTI JOIN job_postings ON posting_id = id WHERE posting_id IS NOT NULL
"""


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that are orphaned, incomplete, duplicated or inconsistent with the vocabulary."""
    skills, postings = read_skills_and_postings(spark, data_dir)
    return integrity.store_integrity_audit(
        skills, postings, read_vocabulary(spark, data_dir)
    )


STORE_INTEGRITY_AUDIT_SQL = """
SELECT posting_id, skill, count(*) AS skill_rows,
    posting_id IS NOT NULL AND count(id) = 0 AS orphan,
    bool_or(posting_id IS NULL OR skill IS NULL OR tag.category IS NULL OR extracted_date IS NULL)
        AS incomplete,
    posting_id IS NOT NULL AND skill IS NOT NULL AND count(*) > 1 AS repeated,
    skill IS NOT NULL AND count(ord) = 0 AS unknown_skill,
    count(*) FILTER (tag.category <> listed.category) > 0 AS wrong_category
FROM job_skills AS tag
LEFT JOIN skill_vocabulary AS listed USING (skill)
LEFT JOIN job_postings ON posting_id = id
GROUP BY posting_id, skill
HAVING orphan OR incomplete OR repeated OR unknown_skill OR wrong_category
"""


def coverage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness per pull and role, since reports only include tagged postings."""
    return integrity.coverage_funnel(
        read_postings(spark, data_dir), read_skills(spark, data_dir)
    )


COVERAGE_FUNNEL_SQL = f"""
SELECT pulled_date, search_query, count(*) AS postings, count(redirect_url) AS with_url,
    count(full_description) AS enriched, count({BEST_TEXT}) AS with_text,
    count(posting_id) AS tagged, count(posting_id) / count(*) AS tagged_share
FROM job_postings LEFT JOIN (SELECT DISTINCT posting_id FROM job_skills) ON posting_id = id
GROUP BY pulled_date, search_query
"""


def enrichment_skill_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare page and snippet matches per skill, and count page matches the stored tags miss."""
    skills, postings = read_skills_and_postings(spark, data_dir)
    vocabulary = read_vocabulary(spark, data_dir)
    return vocabulary_audit.enrichment_skill_gain(skills, postings, vocabulary)


ENRICHMENT_SKILL_GAIN_SQL = f"""
WITH {patterns_cte()}, enriched AS (
    SELECT * FROM job_postings WHERE description IS NOT NULL AND full_description IS NOT NULL
), mentions AS (
    SELECT skill, snippet.ord IS NOT NULL AS in_snippet, page.ord IS NOT NULL AS in_page,
        (SELECT bool_and(tag.skill IS DISTINCT FROM page.skill) FROM job_skills AS tag
            WHERE posting_id = page.key) AS untagged
    FROM {match_skills_sql("SELECT id, description FROM enriched")} AS snippet
    FULL JOIN {match_skills_sql("SELECT id, full_description FROM enriched")} AS page
    USING (key, skill))
SELECT skill, count(*) FILTER (NOT in_page) AS snippet_only,
    count(*) FILTER (NOT in_snippet) AS page_only,
    count(*) FILTER (in_snippet AND in_page) AS in_both,
    count(*) FILTER (untagged) AS missed_by_tags
FROM skill_vocabulary LEFT JOIN mentions USING (skill) GROUP BY skill
"""


def alias_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per alias to help prune unused, redundant or overly broad aliases."""
    postings = read_postings(spark, data_dir)
    return vocabulary_audit.alias_hit_audit(postings, read_vocabulary(spark, data_dir))


ALIAS_HIT_AUDIT_SQL = rf"""
WITH {patterns_cte()}, hits AS (
    SELECT skill, alias, count(*) OVER (PARTITION BY id, skill) AS aliases_hit,
        len(regexp_extract_all(text, '\b(?:' || pattern || ')\b')) AS times
    FROM (SELECT id, {normalize_for_matching_sql(BEST_TEXT)} AS text FROM job_postings)
    JOIN patterns ON regexp_matches(text, '\b(?:' || pattern || ')\b'))
SELECT skill, alias, count(times) AS postings, CAST(coalesce(sum(times), 0) AS BIGINT) AS mentions,
    count(*) FILTER (aliases_hit = 1) AS sole_postings
FROM patterns LEFT JOIN hits USING (skill, alias) GROUP BY skill, alias
"""


def candidate_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank out-of-vocabulary terms by how often they occur near known skills."""
    postings = read_postings(spark, data_dir)
    return vocabulary_audit.candidate_skill_terms(
        postings, read_vocabulary(spark, data_dir)
    )


CANDIDATE_SKILL_TERMS_SQL = rf"""
WITH {patterns_cte()}, words AS (
    SELECT id, unnest(found) AS term, generate_subscripts(found, 1) AS place
    FROM (
        SELECT id, regexp_extract_all(lower({BEST_TEXT}), '[\pL\pN_]+') AS found
        FROM job_postings)
), skill_words AS (
    SELECT term FROM (SELECT DISTINCT term FROM words)
    SEMI JOIN patterns ON regexp_full_match(term, '(?i)' || alias)
), marked AS (
    SELECT *, bool_or(term IN (FROM skill_words)) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS near
    FROM words
), scored AS (
    SELECT term, count(DISTINCT id) AS postings, count(DISTINCT id) FILTER (near) AS near_postings,
        near_postings / postings AS score
    FROM marked ANTI JOIN skill_words USING (term)
    WHERE length(term) >= 3 GROUP BY term HAVING near_postings >= 5)
SELECT term, CAST(row_number() OVER (ORDER BY score DESC, near_postings DESC, term) AS INT) AS rank,
    postings, near_postings, score
FROM scored QUALIFY rank <= 100
"""


def tag_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of 20 postings per skill for manual tag review."""
    return vocabulary_audit.tag_review_sample(
        *read_skills_and_postings(spark, data_dir), seed=seed
    )
