"""Queries for skill co-occurrence, associations and posting similarity."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.operators import associations, similarity
from jobgauge.queries.inputs import read_skills_and_postings
from jobgauge.queries.sql_parts import TAGS_CTE


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring skill pairs and compute lift to distinguish association from chance."""
    return associations.skill_cooccurrence(*read_skills_and_postings(spark, data_dir))


SKILL_COOCCURRENCE_SQL = f"""
WITH {TAGS_CTE}, sized AS (SELECT id, skill, count(*) OVER (PARTITION BY skill) AS total FROM tags)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings,
    postings / a.total AS share_of_a, postings / b.total AS share_of_b,
    postings * (SELECT count(DISTINCT id) FROM tags) / (a.total * b.total) AS lift
FROM sized AS a JOIN sized AS b ON a.id = b.id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.total, b.total
"""


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four skills to show which are worth learning together."""
    return associations.skill_bundles(*read_skills_and_postings(spark, data_dir))


SKILL_BUNDLES_SQL = f"""
WITH RECURSIVE {TAGS_CTE}, bundles(id, members) AS (
    SELECT id, [skill] FROM tags
    UNION ALL SELECT id, list_append(members, skill) FROM bundles JOIN tags USING (id)
    WHERE skill > members[-1] AND len(members) < 4)
SELECT array_to_string(members, '|') AS skills, CAST(len(members) AS INT) AS size,
    count(*) AS postings, count(*) / (SELECT count(DISTINCT id) FROM tags) AS support
FROM bundles WHERE len(members) > 1 GROUP BY members
HAVING count(*) >= 5 AND 200 * count(*) >= (SELECT count(DISTINCT id) FROM tags)
"""


def company_skill_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employer's tool stack: its five most requested skills."""
    return associations.company_skill_profiles(
        *read_skills_and_postings(spark, data_dir)
    )


COMPANY_SKILL_PROFILES_SQL = f"""
WITH {TAGS_CTE}
SELECT company,
    CAST(row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, skill) AS INT) AS rank,
    skill, count(*) AS postings, count(*) / tagged AS share
FROM tags JOIN (SELECT company, count(DISTINCT id) AS tagged FROM tags GROUP BY 1) USING (company)
GROUP BY company, skill, tagged QUALIFY rank <= 5
"""


def skill_learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten skills per role, ordered to fully cover posting requirements fastest."""
    return associations.skill_learning_path(*read_skills_and_postings(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by PageRank, weighting companies equally regardless of posting volume."""
    return associations.skill_centrality(*read_skills_and_postings(spark, data_dir))


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each posting's five nearest neighbours by skill set, for job recommendations."""
    return similarity.similar_postings(*read_skills_and_postings(spark, data_dir))
