"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.sources.feeds import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}


def get_column_names(table_name: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table_name].split(",")]


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table's standard columns, keeping the types stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, table_name)).select(
        *get_column_names(table_name)
    )
