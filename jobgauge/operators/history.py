"""Advert change history and point-in-time lookups of page snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    datediff,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    struct,
    to_date,
    when,
    xxhash64,
)

from jobgauge.functions.fields import has_valid_source_id, request_failure_reason
from jobgauge.operators.ordering import RANGE_PARTITION_COLUMN, range_partition
from jobgauge.operators.skew import find_hot_keys, is_hot_key, salt_hot_keys
from jobgauge.session import materialize

VERSIONED_COLUMNS = ("title", "salary_min", "salary_max", "description")

_TIME_ORDER_COLUMNS = ("pulled_date", "sighting_id")
_VERSION_COLUMNS = (
    "source_id",
    "version",
    "content",
    "valid_from",
    "valid_to",
    "sightings",
)


def advert_change_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per advert and ``version``.

    A version is a run of consecutive sightings with the same content. Most adverts are sorted
    within a single task. Hot keys are range-partitioned by time to avoid skew, and only the runs
    at partition boundaries are merged.
    """
    valid_sightings = sightings.filter(has_valid_source_id()).select(
        "source_id", *_TIME_ORDER_COLUMNS, struct(*VERSIONED_COLUMNS).alias("content")
    )
    hot_keys = find_hot_keys(valid_sightings, ["source_id"])
    is_hot = is_hot_key(hot_keys, ["source_id"])
    versions = _group_consecutive_runs(
        valid_sightings.filter(~is_hot), ["source_id"]
    ).select(*_VERSION_COLUMNS)
    if hot_keys:
        hot_sightings = valid_sightings.filter(is_hot).dropDuplicates(["sighting_id"])
        partitioned = range_partition(
            hot_sightings, ["source_id", *_TIME_ORDER_COLUMNS]
        )
        versions = versions.union(
            _merge_sliced_runs(
                materialize(
                    _group_consecutive_runs(
                        partitioned, ["source_id", RANGE_PARTITION_COLUMN]
                    )
                )
            )
        )
    return versions.withColumn("version", col("version").cast("int")).select(
        "source_id", "version", "content.*", "valid_from", "valid_to", "sightings"
    )


def page_as_of_sighting(sightings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each sighting's URL as of its pull date, with its age.

    Fetches are deduplicated per URL and day, unioned with the sightings and forward-filled over a
    window. This avoids join fan-out: a sighting never matches more than one fetch.
    """
    daily_fetches = (
        snapshots.filter(request_failure_reason().isNull())
        .groupBy("url", to_date("fetched_at").alias("day"))
        .agg(F.max(struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    )
    lookups = sightings.select(
        "sighting_id", col("redirect_url").alias("url"), col("pulled_date").alias("day")
    )
    lookups, daily_fetches, salted_keys = salt_hot_keys(lookups, daily_fetches, ["url"])

    # URLs share a common prefix. A leading hash lets the sort distinguish them by their first bytes.
    url_window = Window.partitionBy(xxhash64(*salted_keys), *salted_keys)
    ordered_window = url_window.orderBy("day", asc_nulls_last("fetch_id"))
    as_of_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_fetch_date = F.max(when(isnotnull("fetch_id"), col("day"))).over(as_of_window)
    return (
        lookups.unionByName(daily_fetches, allowMissingColumns=True)
        .select(
            "sighting_id",
            last("fetch_id", ignorenulls=True).over(as_of_window).alias("fetch_id"),
            datediff("day", last_fetch_date).alias("age_days"),
        )
        .filter(isnotnull("sighting_id"))
        .distinct()
    )


def _group_consecutive_runs(sightings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive rows with equal content into runs, with a 1-based ``version`` per key."""
    time_window = Window.partitionBy(*keys).orderBy(*_TIME_ORDER_COLUMNS)
    version_window = Window.partitionBy(*keys).orderBy("version")

    def differs_from_previous(name: str) -> Column:
        return ~col(name).eqNullSafe(lag(name).over(time_window))

    return (
        sightings.withColumn("starts", differs_from_previous("content"))
        .withColumn("is_no_copy", differs_from_previous("sighting_id"))
        .withColumn("content", when(col("starts"), col("content")))
        .withColumn("version", count_if("starts").over(time_window))
        .groupBy(*keys, "version")
        .agg(
            first("content", ignorenulls=True).alias("content"),
            F.min("pulled_date").alias("valid_from"),
            count_if("is_no_copy").alias("sightings"),
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )


def _merge_sliced_runs(runs: DataFrame) -> DataFrame:
    """Merge an advert's runs across range partitions into consecutively numbered versions."""
    runs = runs.withColumnRenamed("version", "run")
    run = col("run")
    is_boundary = (run == 1) | isnull("valid_to")

    run_window = Window.partitionBy("source_id").orderBy(RANGE_PARTITION_COLUMN, run)
    is_continuation = col("content").eqNullSafe(lag("content").over(run_window))
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumn(
            "step", when(run > 1, run - 1).when(is_continuation, 0).otherwise(1)
        )
        .withColumn("version", F.sum("step").over(run_window))
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(run_window))
        )
    )
    merged_runs = boundary_runs.groupBy("source_id", "version").agg(
        first("content").alias("content"),
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", RANGE_PARTITION_COLUMN).alias("valid_to"),
        F.sum("sightings").alias("sightings"),
    )
    start_versions = boundary_runs.filter(run == 1).select(
        "source_id", RANGE_PARTITION_COLUMN, col("version").alias("opening")
    )
    interior_runs = (
        runs.filter(~is_boundary)
        .join(start_versions, ["source_id", RANGE_PARTITION_COLUMN])
        .withColumn("version", col("opening") + run - 1)
    )
    return merged_runs.union(interior_runs.select(*_VERSION_COLUMNS))
