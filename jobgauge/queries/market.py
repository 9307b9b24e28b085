"""Job market queries over stored postings: trends, locations, salaries, titles and companies."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.operators import cleaning, geography, linking, pay, trends
from jobgauge.plans.reports import run_keyword_filter
from jobgauge.queries.inputs import (
    read_postings,
    read_skills_and_postings,
    create_scratch_store,
)
from jobgauge.queries.sql_parts import (
    MONTH,
    ROLE_OPTIONS_CTE,
    PAY,
    TAGS_CTE,
    WEEK,
    normalize_text_sql,
)
from jobgauge.session import new_scratch_location
from jobgauge.sources.feeds import table_path

_REGION = normalize_text_sql("string_split(location, ',')[-1]")


def weekly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's weekly share of tagged postings and its week-over-week change."""
    return trends.weekly_skill_demand(*read_skills_and_postings(spark, data_dir))


WEEKLY_SKILL_DEMAND_SQL = f"""
WITH {TAGS_CTE}, dated AS (
    SELECT {WEEK} AS week, id, skill FROM tags WHERE pulled_date IS NOT NULL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT skill) FROM dated)) AS skill
    FROM (SELECT week, count(DISTINCT id) AS tagged_postings FROM dated GROUP BY week)
), shares AS (
    SELECT week, skill, count(id) AS postings, tagged_postings, postings / tagged_postings AS share
    FROM grid LEFT JOIN dated USING (week, skill) GROUP BY week, skill, tagged_postings)
SELECT *, postings - lag(postings) OVER in_time AS postings_change,
    share - lag(share) OVER in_time AS share_change
FROM shares WINDOW in_time AS (PARTITION BY skill ORDER BY week)
"""


def forecast_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each skill's weekly share for the next four weeks using linear regression."""
    return trends.forecast_skill_demand(*read_skills_and_postings(spark, data_dir))


FORECAST_SKILL_DEMAND_SQL = f"""
WITH points AS (
    SELECT *, (week - max(week) OVER ()) / 7 AS x FROM ({WEEKLY_SKILL_DEMAND_SQL})
), lines AS (
    SELECT skill, max(week) AS last_week, regr_slope(share, x) AS weekly_slope,
        regr_intercept(share, x) AS level, unnest([1, 2, 3, 4]) AS ahead
    FROM points GROUP BY skill HAVING count(*) > 1)
SELECT skill, last_week + 7 * ahead AS week, weekly_slope,
    least(1, greatest(0, level + ahead * weekly_slope)) AS forecast_share
FROM lines
"""


def rising_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by change in share between the last twelve weeks and the previous twelve."""
    return trends.rising_skills(*read_skills_and_postings(spark, data_dir))


RISING_SKILLS_SQL = f"""
WITH {TAGS_CTE}, aged AS (
    SELECT id, skill, ((SELECT max(pulled_date) FROM job_postings) - pulled_date) // 84 AS period
    FROM tags
), counts AS (
    SELECT skill, count(*) FILTER (period = 0) AS recent, count(*) FILTER (period = 1) AS earlier,
        (SELECT count(DISTINCT id) FROM aged WHERE period = 0) AS all_recent,
        (SELECT count(DISTINCT id) FROM aged WHERE period = 1) AS all_earlier
    FROM aged WHERE period < 2 GROUP BY skill)
SELECT skill,
    CAST(row_number() OVER (ORDER BY earlier * all_recent - recent * all_earlier, skill) AS INT)
        AS rank,
    recent AS recent_postings, earlier AS earlier_postings, recent / all_recent AS recent_share,
    earlier / all_earlier AS earlier_share, recent_share - earlier_share AS share_change
FROM counts WHERE all_recent > 0 AND all_earlier > 0
"""


def company_hiring_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten companies by posting count, with their previous month's rank."""
    return trends.company_hiring_momentum(read_postings(spark, data_dir))


COMPANY_HIRING_MOMENTUM_SQL = f"""
WITH ranked AS (
    SELECT month,
        CAST(row_number() OVER (PARTITION BY month ORDER BY postings DESC, company) AS INT) AS rank,
        company, postings
    FROM (SELECT {MONTH} AS month, company, count(*) AS postings FROM job_postings GROUP BY ALL)
    WHERE month IS NOT NULL AND company IS NOT NULL)
SELECT now.*, coalesce(before.postings, 0) AS previous_postings, before.rank AS previous_rank
FROM ranked AS now LEFT JOIN ranked AS before
    ON before.company = now.company AND before.month + INTERVAL 1 MONTH = now.month
WHERE now.rank <= 10
"""


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of posting and company counts by month, role and skill for drill-down."""
    return trends.market_cube(*read_skills_and_postings(spark, data_dir))


MARKET_CUBE_SQL = f"""
WITH {TAGS_CTE}
SELECT month, search_query, skill, count(DISTINCT id) AS postings,
    count(DISTINCT company) AS companies
FROM (SELECT {MONTH} AS month, * FROM tags WHERE month IS NOT NULL AND search_query IS NOT NULL)
GROUP BY CUBE (month, search_query, skill) HAVING postings > 0
"""


def geographic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations within each role option and compute the Herfindahl-Hirschman index."""
    return geography.geographic_concentration(read_postings(spark, data_dir))


GEOGRAPHIC_CONCENTRATION_SQL = f"""
WITH {ROLE_OPTIONS_CTE}, places AS (
    SELECT role, place, count(*) AS postings,
        postings / sum(postings) OVER (PARTITION BY role) AS share
    FROM (SELECT role, {normalize_text_sql("location")} AS place FROM by_option)
    WHERE place IS NOT NULL GROUP BY role, place)
SELECT role, place, CAST(row_number() OVER ranking AS INT) AS rank, postings, share,
    sum(share) OVER ranking AS cumulative_share,
    sum(share * share) OVER (PARTITION BY role) AS concentration
FROM places WINDOW ranking AS (PARTITION BY role ORDER BY postings DESC, place)
"""


def regional_skill_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's location quotient: its regional share divided by its overall share."""
    return geography.regional_skill_specialties(
        *read_skills_and_postings(spark, data_dir)
    )


REGIONAL_SKILL_SPECIALTIES_SQL = f"""
WITH {TAGS_CTE}, located AS (SELECT id, skill, {_REGION} AS region FROM tags WHERE region NOT NULL)
SELECT DISTINCT region, skill, count(*) OVER (PARTITION BY region, skill) AS postings,
    count(DISTINCT id) OVER (PARTITION BY region) AS region_postings,
    postings / region_postings
        / (count(*) OVER (PARTITION BY skill) / count(DISTINCT id) OVER ()) AS quotient
FROM located
"""


def salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of plausible salaries for each role option."""
    return pay.salary_by_role(read_postings(spark, data_dir))


SALARY_BY_ROLE_SQL = f"""
WITH {ROLE_OPTIONS_CTE}
SELECT role, count(id) AS postings, count(pay) AS with_pay, avg(pay) AS mean_pay,
    quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS median_pay,
    quantile_cont(pay, 0.75) AS p75
FROM role_choices LEFT JOIN (SELECT role, id, {PAY} AS pay FROM by_option) USING (role)
GROUP BY role
"""


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of mean salary with a skill to mean salary without it, per role."""
    return pay.skill_salary_premium(*read_skills_and_postings(spark, data_dir))


SKILL_SALARY_PREMIUM_SQL = f"""
WITH {TAGS_CTE}, paid AS (
    SELECT id, search_query, pay, list(skill) AS skills
    FROM tags WHERE pay IS NOT NULL GROUP BY ALL)
SELECT search_query, skill, count(*) FILTER (skill IN skills) AS with_skill,
    count(*) FILTER (skill NOT IN skills) AS without_skill,
    avg(pay) FILTER (skill IN skills) AS mean_with,
    avg(pay) FILTER (skill NOT IN skills) AS mean_without, mean_with / mean_without AS pay_ratio
FROM (SELECT DISTINCT search_query, skill FROM tags) JOIN paid USING (search_query)
GROUP BY search_query, skill HAVING with_skill >= 5 AND without_skill >= 5
"""


def clean_titles_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from titles and normalize case and whitespace in titles and locations."""
    return cleaning.clean_titles_locations(read_postings(spark, data_dir))


_TOWN = normalize_text_sql("array_to_string(string_split(location, ',')[:-2], ',')")
_CLEAN_TITLE = normalize_text_sql("regexp_replace(title, '<[^>]+>', ' ', 'g')")

CLEAN_TITLES_LOCATIONS_SQL = f"""
SELECT id, {_CLEAN_TITLE} AS clean_title, {normalize_text_sql("location")} AS clean_location,
    {_TOWN} AS town, {_REGION} AS region
FROM job_postings
"""


def exclude_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish kept and excluded postings separately and return each posting's filter result."""
    keywords_path = table_path(data_dir, "excluded_keywords")
    output_path = new_scratch_location(spark, "filtered")
    published = run_keyword_filter(
        spark, keywords_path, create_scratch_store(spark, data_dir), output_path
    )
    all_postings = published.read("kept").union(published.read("excluded"))
    return all_postings.select("id", "title", "excluded", "keywords")


EXCLUDE_BY_KEYWORD_SQL = r"""
SELECT id, title, count(word) > 0 AS excluded,
    coalesce(string_agg(word, '|' ORDER BY word), '') AS keywords
FROM job_postings
LEFT JOIN (SELECT DISTINCT lower(keyword) AS word FROM excluded_keywords WHERE keyword <> '')
    ON CASE WHEN contains(lower(title), word) THEN regexp_matches(
        lower(title), '(?:^|[^\pL\pN_])' || regexp_escape(word) || '(?:$|[^\pL\pN_])') END
GROUP BY id, title
"""


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to a group of reposts of the same vacancy."""
    return linking.repost_groups(read_postings(spark, data_dir))


REPOST_GROUPS_SQL = """
WITH RECURSIVE keyed AS (
    SELECT id, [redirect_url, location] AS key FROM job_postings
    WHERE redirect_url <> '' AND location <> ''
    UNION ALL SELECT id, [company, title, description] FROM job_postings
    WHERE company <> '' AND title <> '' AND description <> ''
), links AS (
    SELECT one.id AS member, other.id AS next FROM keyed AS one JOIN keyed AS other USING (key)
), reached(id, member) AS (
    SELECT id, id FROM job_postings UNION SELECT id, next FROM reached JOIN links USING (member))
SELECT reached.id, min(member) AS group_id, count(*) AS group_size, min(pulled_date) AS first_pulled
FROM reached JOIN job_postings ON job_postings.id = member GROUP BY reached.id
"""


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map company name variants (case, legal suffix, typos) to a canonical name."""
    return linking.group_company_names(read_postings(spark, data_dir))


_PLAIN_NAME = normalize_text_sql("regexp_replace(company, '[.,]', '', 'g')")

COMPANY_NAME_GROUPS_SQL = f"""
WITH RECURSIVE names AS (
    SELECT company, count(*) AS postings,
        regexp_replace({_PLAIN_NAME}, ' (inc|llc|ltd|corp)$', '') AS stem
    FROM job_postings GROUP BY company HAVING stem IS NOT NULL
), cuts AS (
    SELECT company, stem, unnest(range(length(stem) + 1)) AS cut FROM names WHERE length(stem) >= 10
), keyed AS (
    SELECT company, [stem] AS key FROM names
    UNION ALL SELECT company, [left(stem, cut), substr(stem, cut + 1)] FROM cuts
    UNION ALL SELECT company, [left(stem, cut), substr(stem, cut + 2)] FROM cuts
), links AS (
    SELECT DISTINCT one.company AS member, other.company AS next
    FROM keyed AS one JOIN keyed AS other USING (key)
), reached(company, own, member) AS (
    SELECT company, postings, company FROM names
    UNION SELECT company, own, next FROM reached JOIN links USING (member))
SELECT reached.company, first(member ORDER BY names.postings DESC, member) AS canonical,
    own AS postings, CAST(sum(names.postings) AS BIGINT) AS group_postings
FROM reached JOIN names ON names.company = member GROUP BY reached.company, own
"""
