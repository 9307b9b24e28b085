"""DuckDB SQL fragments shared by the query modules."""

WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
IS_HTTP_SUCCESS = "(status NOT BETWEEN 400 AND 599)"
WEEK = "CAST(date_trunc('week', pulled_date) AS DATE)"
MONTH = "CAST(date_trunc('month', pulled_date) AS DATE)"
BEST_TEXT = "coalesce(full_description, description)"
PAY = """CASE WHEN salary_min BETWEEN 10000 AND 500000 AND salary_max BETWEEN 10000 AND 500000
    THEN (salary_min + salary_max) / 2 END"""
IS_UNTAGGED = (
    "id NOT IN (SELECT posting_id FROM job_skills WHERE posting_id IS NOT NULL)"
)


def normalize_text_sql(expr: str) -> str:
    return f"nullif(trim(regexp_replace(lower({expr}), '{WHITESPACE_PATTERN}+', ' ', 'g')), '')"


def iso_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def normalize_for_matching_sql(expr: str) -> str:
    """Return SQL that normalizes text or an alias for DuckDB's ASCII-only ``\\s`` and ``\\W``.

    The value is lowercased, whitespace is replaced with plain spaces, and non-ASCII letters and
    numbers are wrapped in underscores so they are not treated as word boundaries.
    """
    normalized = f"regexp_replace(lower({expr}), '{WHITESPACE_PATTERN}', ' ', 'g')"
    return rf"regexp_replace({normalized}, '([^\PL\x00-\x7f]|[^\PN\x00-\x7f])', '_\1_', 'g')"


def match_skills_sql(texts_query: str) -> str:
    """Return a subquery of ``key, skill, category, ord`` matches for a ``key, text`` query."""
    return rf"""(
    SELECT DISTINCT key, skill, category, ord
    FROM (SELECT key, {normalize_for_matching_sql("text")} AS text FROM ({texts_query}) AS texts(key, text))
    JOIN patterns ON regexp_matches(text, '(?:^|\W)(?:' || pattern || ')(?:$|\W)'))"""


def patterns_cte(vocabulary_table: str = "skill_vocabulary") -> str:
    """Return the ``patterns`` CTE that :func:`match_skills_sql` joins against."""
    return f"""patterns AS (
    SELECT DISTINCT skill, category, ord, alias, {normalize_for_matching_sql("alias")} AS pattern
    FROM (SELECT *, unnest(aliases) AS alias FROM {vocabulary_table}))"""


def _json_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(result, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(result ->> '$.{field}' AS DOUBLE) END"""


ADVERTS_CTE = f"""bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS reply
    FROM search_responses
), verdicts AS (
    SELECT *, CASE
        WHEN status IS NULL THEN 'no_reply'
        WHEN NOT {IS_HTTP_SUCCESS} THEN 'http_error'
        WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT json_exists(reply, '$.results') THEN 'empty'
        WHEN json_type(reply, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
        WHEN json_array_length(reply, '$.results') = 0 THEN 'empty'
        WHEN list_distinct(json_type(reply, '$.results[*]')) = ['OBJECT'] THEN 'ok'
        ELSE 'malformed' END AS outcome
    FROM bodies
), results AS (
    SELECT response_id, query_ord, pulled_date, search_query, unnest(items) AS result,
        CAST(generate_subscripts(items, 1) - 1 AS INT) AS result_pos
    FROM (SELECT *, json_extract(reply, '$.results[*]') AS items FROM verdicts WHERE outcome = 'ok')
), adverts AS (
    SELECT response_id, result_pos, query_ord,
        coalesce(result ->> '$.id', 'None') AS source_id,
        result ->> '$.title' AS title,
        result ->> '$.company.display_name' AS company,
        result ->> '$.location.display_name' AS location,
        result ->> '$.description' AS description,
        result ->> '$.redirect_url' AS redirect_url,
        {_json_number_sql("salary_min")} AS salary_min,
        {_json_number_sql("salary_max")} AS salary_max,
        result ->> '$.category.label' AS category,
        result ->> '$.created' AS posted_date,
        pulled_date, search_query,
        row_number() OVER (ORDER BY pulled_date, query_ord, response_id, result_pos) AS arrival
    FROM results
), first_adverts AS (
    SELECT * FROM adverts QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY arrival) = 1
), new_adverts AS (
    SELECT * FROM first_adverts WHERE source_id NOT IN (SELECT source_id FROM job_postings))"""

INGESTED_CTE = f"""{ADVERTS_CTE}, first_urls AS (
    SELECT source_id, arg_min(redirect_url, arrival) AS url, min(pulled_date) AS url_date
    FROM adverts WHERE redirect_url IS NOT NULL GROUP BY source_id
), ingested AS (
    SELECT id, source_id, title, company, location, description, full_description,
        coalesce(redirect_url, url) AS redirect_url,
        salary_min, salary_max, category, posted_date, pulled_date, search_query
    FROM (
        SELECT * FROM job_postings
        UNION ALL BY NAME
        SELECT *, row_number() OVER (ORDER BY arrival)
            + (SELECT coalesce(max(id), 0) FROM job_postings) AS id
        FROM new_adverts
    ) LEFT JOIN first_urls USING (source_id))"""

FETCHES_CTE = f"""stripped AS (
    SELECT DISTINCT fetch_id, url, fetched_at, status, trim(regexp_replace(regexp_replace(
        regexp_replace(html, '(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>', '', 'g'),
        '<[^>]+>', ' ', 'g'), '{WHITESPACE_PATTERN}+', ' ', 'g')) AS text
    FROM page_snapshots
), fetches AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, fetch_id) AS fetch_order, CASE
        WHEN status IS NULL THEN 'no_reply'
        WHEN NOT {IS_HTTP_SUCCESS} THEN 'http_error'
        WHEN length(text) >= 200 THEN 'usable'
        ELSE 'too_short' END AS outcome
    FROM stripped
), usable AS (
    SELECT * FROM fetches WHERE outcome = 'usable'
), latest_pages AS (
    SELECT url, arg_max(fetch_id, fetch_order) AS fetch_id, arg_max(text, fetch_order) AS text,
        count(*) AS usable_fetches
    FROM usable GROUP BY url)"""

TAGS_CTE = f"""tags AS (
    SELECT DISTINCT id, skill, search_query, company, location, pulled_date, {PAY} AS pay
    FROM job_skills JOIN job_postings ON posting_id = id WHERE skill IS NOT NULL)"""

ROLE_OPTIONS_CTE = """by_option AS (
    SELECT 'All roles' AS role, * FROM job_postings
    UNION ALL
    SELECT search_query, * FROM job_postings WHERE search_query <> 'All roles'
), role_choices AS (
    SELECT 'All roles' AS role UNION SELECT role FROM by_option)"""
