"""Batch and streaming readers for landed files, using explicit schemas."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from jobgauge import schemas


@dataclass(frozen=True)
class Feed:
    """Landing path and read options for a file source.

    Attributes:
        path: A directory, a single file or a glob.
        format: ``parquet``, ``orc`` or ``json`` (one record per line).
        files_per_batch: Maximum number of files per micro-batch; unlimited by default.
    """

    path: str
    format: str = "parquet"
    files_per_batch: int | None = None


FeedLike = Feed | str


def read_feed(spark: SparkSession, feed: FeedLike, schema: StructType) -> DataFrame:
    """Read all landed files into a DataFrame. A plain path is treated as a Parquet feed."""
    feed = _as_feed(feed)
    return _load(spark.read, feed.path, feed.format, schema)


def stream_feed(spark: SparkSession, feed: FeedLike, schema: StructType) -> DataFrame:
    """Read the landed files as a stream, oldest file first."""
    feed = _as_feed(feed)
    # By default Spark skips files a week older than the newest, which would drop late arrivals.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if feed.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", feed.files_per_batch)
    return _load(reader, _as_glob(feed.path), feed.format, schema)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from a data directory."""
    return read_feed(spark, table_path(data_dir, name), schemas.SCHEMAS_BY_TABLE[name])


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_format: str,
    schema: StructType,
) -> DataFrame:
    """Load files without silently dropping corrupt JSON records.

    For search responses, a corrupt record becomes a row with the raw line in ``body`` and nulls
    elsewhere, which the load job quarantines. In any other feed it fails the job.
    """
    if file_format != "json" or schema != schemas.RESPONSES:
        return reader.load(path, file_format, schema, mode="FAILFAST")
    read_schema = StructType([*schema, StructField("damaged", schemas.TEXT)])
    raw_df = reader.load(
        path, file_format, read_schema, columnNameOfCorruptRecord="damaged"
    )
    null_if_corrupt = {
        name: when(isnull("damaged"), col(name)) for name in schema.names
    }
    return raw_df.withColumns(
        null_if_corrupt | {"body": coalesce("damaged", "body")}
    ).drop("damaged")


def _as_feed(feed: FeedLike) -> Feed:
    return feed if isinstance(feed, Feed) else Feed(feed)


def _as_glob(path: str) -> str:
    """Convert a single-file path to an equivalent glob, since file streams reject file paths."""
    return re.sub(r"\.(parquet|orc|jsonl?)\Z", r".{\1}", path)
