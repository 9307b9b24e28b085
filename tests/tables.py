"""Helpers for building small input tables. Columns omitted from a row default to null."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from jobgauge import schemas

MONDAY = date(2024, 1, 1)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(schemas.SCHEMAS_BY_TABLE[table_name])
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.SCHEMAS_BY_TABLE[table_name]
    )


def append_feed_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append a Parquet file to the named table's feed directory and return the directory path."""
    feed_dir = data_dir / f"{table_name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        feed_dir / f"{len(list(feed_dir.iterdir())):03d}.parquet",
    )
    return str(feed_dir)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for table_name in schemas.SCHEMAS_BY_TABLE:
        append_feed_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_skill_sets(data_dir: str | Path) -> dict[int, frozenset[str]]:
    """Return the distinct skills for each stored posting, omitting postings with no skills."""
    skills_by_posting = {
        row["id"]: set() for row in read_rows(data_dir, "job_postings")
    }
    for row in read_rows(data_dir, "job_skills"):
        if row["posting_id"] in skills_by_posting and row["skill"] is not None:
            skills_by_posting[row["posting_id"]].add(row["skill"])
    return {
        posting_id: frozenset(skills)
        for posting_id, skills in skills_by_posting.items()
        if skills
    }


def build_tag_and_posting_dfs(
    spark: SparkSession, skill_sets: dict
) -> tuple[DataFrame, DataFrame]:
    """Build the skill tag and posting DataFrames from a mapping of posting ID to skills."""
    tags = [
        {"posting_id": posting_id, "skill": skill}
        for posting_id, skills in skill_sets.items()
        for skill in skills
    ]
    postings = [
        {"id": posting_id, "search_query": "analyst"} for posting_id in skill_sets
    ]
    return make_df(spark, "job_skills", tags), make_df(spark, "job_postings", postings)


def make_response(response_id: int, adverts: list[dict], **overrides) -> dict:
    """Build a successful search response row containing the given adverts."""
    return {
        "response_id": response_id,
        "pulled_date": MONDAY,
        "query_ord": 0,
        "search_query": "entry level data analyst",
        "status": 200,
        "body": json.dumps({"results": adverts}),
        **overrides,
    }


def make_long_page(text: str) -> str:
    """Return an HTML page containing ``text``, padded to meet the minimum usable length."""
    return f"<p>{text} {'x' * 200}</p>"
