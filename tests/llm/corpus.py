"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobgauge.llm.tables import SCHEMAS, get_column_names

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu".split()

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "at block code copy distance features group kept label lot node prediction probability raw "
    "rawPrediction row saved score shard size taken version _copies _document _salt"
).split()

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "a\x00b   \U0001f600 É",
    "x" * 200_000,
]


def make_corpus_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given corpus table's schema. Missing columns are null."""
    values = [
        tuple(row.get(column) for column in get_column_names(table_name))
        for row in rows
    ]
    return spark.createDataFrame(values, SCHEMAS[table_name]).coalesce(3)


def documents(spark: SparkSession, texts: list[str | None], **columns) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]
    return make_corpus_df(spark, "documents", rows)


def make_labels_df(spark: SparkSession, labels: list[int | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(labels)), "doc_id long, label int"
    ).coalesce(1)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'clash' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    )


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        make_corpus_df(spark, name, tables.get(name, [])).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def generate_random_words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(generate_random_words(chance, count))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
