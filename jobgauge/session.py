"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Searches, skills and keywords are manually maintained lists that do not grow with the data.
# Jobs that assume such a list is small validate its size against these limits.
MAX_SEARCHES = 50_000
MAX_SKILLS = 50_000
MAX_KEYWORDS = 50_000

# Enough for 100 years of daily pulls.
MAX_PULL_DAYS = 36_500

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's defaults. Omit ``master`` under ``spark-submit``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("jobgauge").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="jobgauge-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, such as a skill list, to the driver.

    Raises ``ValueError`` above ``limit`` rows instead of truncating or collecting everything.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def collect_distinct_dates(
    df: DataFrame, date_col: Column | str = "pulled_date"
) -> set[date]:
    """Collect the distinct non-null dates in ``date_col``. Dates have low cardinality, so this is safe."""
    rows = collect_bounded(
        df.select(date_col).dropna().distinct(), MAX_PULL_DAYS, "pull dates"
    )
    return {day for (day,) in rows}
