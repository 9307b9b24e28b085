"""Helpers that read query input tables from a data directory and create scratch stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobgauge.plans.maintenance import register_existing_files
from jobgauge.session import new_scratch_location
from jobgauge.sources.feeds import read_table, table_path
from jobgauge.vocabulary import Vocabulary

# Defaults for queries that take a run date or a role.
RUN_DATE = date(2024, 12, 30)
ROLE = "entry level data analyst"


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_postings")


def read_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_skills")


def read_skills_and_postings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``(skills, postings)``, matching the argument order of the report operators."""
    return read_skills(spark, data_dir), read_postings(spark, data_dir)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_responses")


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sightings")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_snapshots")


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, data_dir, "skill_vocabulary"))


def create_scratch_store(
    spark: SparkSession, data_dir: str, with_skills: bool = False
) -> str:
    """Create a store seeded with the input postings and optionally tags; return its location."""
    location = new_scratch_location(spark, "store")
    skill_paths = [table_path(data_dir, "job_skills")] if with_skills else []
    register_existing_files(
        spark, location, [table_path(data_dir, "job_postings")], skill_paths
    )
    return location
