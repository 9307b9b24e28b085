"""The skill vocabulary used to tag text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import try_element_at

from jobgauge import schemas
from jobgauge.functions.literals import typed_literal, create_literal_df
from jobgauge.functions.matching import matching_labels
from jobgauge.session import MAX_SKILLS, collect_bounded


class Skill(NamedTuple):
    """A skill's canonical name, its category and the regular expressions that match it."""

    name: str
    category: str
    aliases: list[str]


class Vocabulary:
    """An ordered list of skills. A duplicate name replaces the earlier entry in place."""

    def __init__(self, skills: Iterable[Skill]):
        self._skills = {skill.name: skill for skill in skills}

    def __iter__(self) -> Iterator[Skill]:
        return iter(self._skills.values())

    @property
    def names(self) -> list[str]:
        return list(self._skills)

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load rows of ``skill, ord, category, aliases``, ordered by ``ord`` and then by name."""
        rows = collect_bounded(df, MAX_SKILLS, "skills")
        return cls(
            map(_skill_from_row, sorted(rows, key=lambda row: (row.ord, row.skill)))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with the schema that :meth:`from_table` expects."""
        rows = [(name, position, *rest) for position, (name, *rest) in enumerate(self)]
        return create_literal_df(spark, rows, schemas.VOCABULARY)

    def edited(self, edits: DataFrame) -> Self:
        """Return a new vocabulary with ``edits`` upserted. Skills without aliases are removed."""
        rows = collect_bounded(edits, MAX_SKILLS, "vocabulary edits")
        merged = type(self)([*self, *sorted(map(_skill_from_row, rows))])
        return type(self)(skill for skill in merged if skill.aliases)

    def find_in(self, text: Column) -> Column:
        """Return the distinct names of the skills mentioned in ``text``, in vocabulary order."""
        return matching_labels(text, {skill.name: skill.aliases for skill in self})

    def category_of(self, name: Column) -> Column:
        """Look up the category for a skill name, or null if it is not in the vocabulary."""
        categories = {skill.name: skill.category for skill in self}
        return try_element_at(typed_literal(categories, "map<string,string>"), name)


def _skill_from_row(row) -> Skill:
    aliases = dict.fromkeys(alias for alias in row.aliases if alias is not None)
    return Skill(row.skill, row.category, list(aliases))


# Standard skills for entry-level data jobs, grouped by category.
DEFAULT_VOCABULARY = Vocabulary(
    [
        Skill("Python", "Language", ["python"]),
        Skill("R", "Language", ["r"]),
        Skill("SQL", "Language", ["sql"]),
        Skill("Java", "Language", ["java"]),
        Skill("Scala", "Language", ["scala"]),
        Skill("Julia", "Language", ["julia"]),
        Skill("MATLAB", "Language", ["matlab"]),
        Skill("Bash", "Language", ["bash"]),
        Skill("PostgreSQL", "Database", ["postgresql", "postgres"]),
        Skill("MySQL", "Database", ["mysql"]),
        Skill("SQLite", "Database", ["sqlite"]),
        Skill("SQL Server", "Database", [r"sql\s*server"]),
        Skill("Oracle", "Database", ["oracle"]),
        Skill("MongoDB", "Database", ["mongodb"]),
        Skill("Snowflake", "Database", ["snowflake"]),
        Skill("Redshift", "Database", ["redshift"]),
        Skill("BigQuery", "Database", ["bigquery"]),
        Skill("Cassandra", "Database", ["cassandra"]),
        Skill("AWS", "Cloud", ["aws", r"amazon\s+web\s+services"]),
        Skill("Azure", "Cloud", ["azure"]),
        Skill("GCP", "Cloud", ["gcp", r"google\s+cloud"]),
        Skill("Spark", "Data Engineering", ["spark", "pyspark"]),
        Skill("Kafka", "Data Engineering", ["kafka"]),
        Skill("Airflow", "Data Engineering", ["airflow"]),
        Skill("dbt", "Data Engineering", ["dbt"]),
        Skill("Hadoop", "Data Engineering", ["hadoop"]),
        Skill("ETL", "Data Engineering", ["etl"]),
        Skill("Databricks", "Data Engineering", ["databricks"]),
        Skill("Machine Learning", "ML/AI", [r"machine\s+learning"]),
        Skill("Deep Learning", "ML/AI", [r"deep\s+learning"]),
        Skill("NLP", "ML/AI", ["nlp", r"natural\s+language\s+processing"]),
        Skill("scikit-learn", "ML/AI", [r"scikit[\-\s]?learn", "sklearn"]),
        Skill("TensorFlow", "ML/AI", ["tensorflow"]),
        Skill("PyTorch", "ML/AI", ["pytorch"]),
        Skill("XGBoost", "ML/AI", ["xgboost"]),
        Skill("LLM", "ML/AI", ["llm", r"large\s+language\s+model"]),
        Skill("pandas", "Analysis", ["pandas"]),
        Skill("NumPy", "Analysis", ["numpy"]),
        Skill("Excel", "Analysis", ["excel"]),
        Skill("Tableau", "Analysis", ["tableau"]),
        Skill("Power BI", "Analysis", [r"power\s*bi"]),
        Skill("Looker", "Analysis", ["looker"]),
        Skill("matplotlib", "Analysis", ["matplotlib"]),
        Skill("Seaborn", "Analysis", ["seaborn"]),
        Skill("Plotly", "Analysis", ["plotly"]),
        Skill("Statistics", "Statistics", ["statistics", "statistical"]),
        Skill("A/B Testing", "Statistics", [r"a/?b\s+test(ing)?"]),
        Skill("Regression", "Statistics", ["regression"]),
        Skill("Hypothesis Testing", "Statistics", [r"hypothesis\s+test(ing)?"]),
        Skill("Git", "Dev Tools", ["git"]),
        Skill("Docker", "Dev Tools", ["docker"]),
        Skill("Kubernetes", "Dev Tools", ["kubernetes", "k8s"]),
        Skill("CI/CD", "Dev Tools", ["ci/?cd"]),
        Skill("REST API", "Dev Tools", [r"rest\s*api", "restful"]),
        Skill("Agile", "Dev Tools", ["agile", "scrum"]),
        Skill("Linux", "Dev Tools", ["linux", "unix"]),
        Skill("Communication", "Soft Skills", ["communication"]),
        Skill("Stakeholder Management", "Soft Skills", ["stakeholder"]),
        Skill(
            "Data Storytelling", "Soft Skills", [r"data\s+storytelling", "storytelling"]
        ),
    ]
)
