"""Streaming jobs that track individual adverts and their pages as sightings land.

Each call incrementally processes newly landed files and returns the result table. There are no
watermarks: late data is included, duplicate rows have no effect, and the result does not depend
on micro-batch boundaries. Each batch writes only the keys that it changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    datediff,
    inline,
    isnotnull,
    min_by,
    shiftright,
    size,
    sort_array,
    to_date,
    when,
)

from jobgauge import schemas
from jobgauge.functions.fields import has_valid_source_id, request_failure_reason
from jobgauge.operators.lifecycle import sessionize_listing_days
from jobgauge.operators.skew import salted_join, prefilter_by_keys
from jobgauge.schemas import DATE, INT, LONG, TEXT, struct
from jobgauge.session import materialize
from jobgauge.sources.feeds import FeedLike, stream_feed
from jobgauge.sources.store import open_store
from jobgauge.sources.table_set import Table, TableSet
from jobgauge.streaming.runner import (
    get_checkpoint_path,
    commit_batch,
    process_available_batches,
)

_ID_BLOCK_BITS = 16

_BACKLOG_SCHEMA = struct(
    url=TEXT, first_seen=DATE, fetches=LONG, first_success=DATE, wait_days=INT
)
_ALERTS_SCHEMA = struct(
    source_id=TEXT,
    search_query=TEXT,
    sighting_id=LONG,
    title=TEXT,
    company=TEXT,
    pulled_date=DATE,
)


def listing_spells_stream(
    spark: SparkSession, sightings: FeedLike, output: str
) -> DataFrame:
    """Maintain ``listing_spells``: each advert's continuous listing periods (spells).

    The streaming state is the set of pull dates per advert. All of an advert's spells are stored
    in one row, so a late-arriving date that merges two spells leaves no stale row behind.
    """
    spells_df = (
        stream_feed(spark, sightings, schemas.SIGHTINGS)
        .filter(has_valid_source_id())
        .groupBy("source_id")
        .agg(sort_array(collect_set("pulled_date")).alias("days"))
        .select("source_id", sessionize_listing_days(col("days")).alias("spells"))
    )
    TableSet(spark, output).create(
        {"listing_spells": Table(spells_df.schema, ["source_id"])}
    )
    process_available_batches(
        spells_df,
        get_checkpoint_path(output, "listing_spells"),
        lambda batch_df: commit_batch(
            TableSet(batch_df.sparkSession, output), listing_spells=batch_df
        ),
    )
    return (
        TableSet(spark, output)
        .read("listing_spells")
        .select("source_id", inline("spells"))
    )


def fetch_backlog_stream(
    spark: SparkSession, sightings: FeedLike, snapshots: FeedLike, output: str
) -> DataFrame:
    """Maintain ``fetch_backlog``: each sighted URL's fetch count and first success since first seen.

    Instead of a stream-stream join, the streams are unioned and aggregated per URL, with one
    aggregate for its sightings and one for each day's fetches. Each batch recomputes the URLs
    whose aggregates changed, so either side may arrive first.
    """
    sightings_df = stream_feed(spark, sightings, schemas.SIGHTINGS).select(
        col("redirect_url").alias("url"), "pulled_date"
    )
    fetches_df = stream_feed(spark, snapshots, schemas.SNAPSHOTS).select(
        "url",
        to_date("fetched_at").alias("day"),
        "fetch_id",
        request_failure_reason().isNull().alias("succeeded"),
    )
    # Bucket distinct fetch ids into blocks to bound the state row size for a hot URL.
    url_stats_df = (
        sightings_df.unionByName(fetches_df, allowMissingColumns=True)
        .filter(col("url") != "")
        .groupBy("url", "day", shiftright("fetch_id", _ID_BLOCK_BITS).alias("block"))
        .agg(
            F.min("pulled_date").alias("first_seen"),
            size(collect_set("fetch_id")).alias("fetches"),
            bool_or("succeeded").alias("succeeded"),
        )
    )

    def upsert_backlog(batch_df: DataFrame) -> None:
        tables = TableSet(batch_df.sparkSession, output)
        changed_df = tables.stage("tallies", batch_df)
        current_df = changed_df
        if tables.has_data("tallies"):
            urls_df = changed_df.select("url").distinct()
            candidates_df = prefilter_by_keys(
                tables.read("tallies"), changed_df, ["url"]
            )
            existing_df = salted_join(candidates_df, urls_df, ["url"], "left_semi")
            join_condition = [
                existing_df[name].eqNullSafe(changed_df[name])
                for name in tables.key("tallies")
            ]
            current_df = changed_df.unionByName(
                existing_df.join(changed_df, join_condition, "left_anti")
            )
        commit_batch(tables, fetch_backlog=_compute_backlog(current_df))

    TableSet(spark, output).create(
        {
            "tallies": Table(url_stats_df.schema, ["url", "day", "block"]),
            "fetch_backlog": Table(_BACKLOG_SCHEMA, ["url"]),
        }
    )
    process_available_batches(
        url_stats_df, get_checkpoint_path(output, "fetch_backlog"), upsert_backlog
    )
    return TableSet(spark, output).read("fetch_backlog")


def new_advert_alerts_stream(
    spark: SparkSession, sightings: FeedLike, location: str, output: str
) -> DataFrame:
    """Append each sighted advert that is not in the store to ``alerts``, once per search query."""
    alert_key = ["source_id", "search_query"]
    details = F.struct(
        *[name for name in _ALERTS_SCHEMA.names if name not in alert_key]
    )

    def append_alerts(batch_df: DataFrame) -> None:
        tables = TableSet(batch_df.sparkSession, output)
        stored_df = open_store(batch_df.sparkSession, location).postings("source_id")
        first_sighting = min_by(details, "sighting_id").alias("first")
        alerts_df = deduped_df = materialize(
            batch_df.groupBy(*alert_key).agg(first_sighting)
        )
        for existing_df, join_keys in (
            (tables.read("alerts"), alert_key),
            (stored_df, ["source_id"]),
        ):
            alerts_df = alerts_df.join(
                prefilter_by_keys(existing_df, deduped_df, ["source_id"]),
                join_keys,
                "left_anti",
            )
        tables.commit(append={"alerts": alerts_df.select(*alert_key, "first.*")})

    TableSet(spark, output).create({"alerts": Table(_ALERTS_SCHEMA)})
    sightings_df = stream_feed(spark, sightings, schemas.SIGHTINGS).select(
        *_ALERTS_SCHEMA.names
    )
    valid_df = sightings_df.filter(has_valid_source_id() & isnotnull("search_query"))
    process_available_batches(
        valid_df, get_checkpoint_path(output, "alerts"), append_alerts
    )
    return TableSet(spark, output).read("alerts")


def _compute_backlog(url_stats_df: DataFrame) -> DataFrame:
    """Aggregate each URL's fetches since its first sighting.

    Rows are pre-aggregated so that each window partition has only one row per day.
    """
    day = col("day")
    first_seen = F.min("first_seen").over(Window.partitionBy("url"))
    return (
        url_stats_df.groupBy("url", "day")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("fetches").alias("fetches"),
            bool_or("succeeded").alias("succeeded"),
        )
        .withColumn("first_seen", first_seen)
        .filter(coalesce(day, "first_seen") >= col("first_seen"))
        .groupBy("url", "first_seen")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.min(when(col("succeeded"), day)).alias("first_success"),
        )
        .withColumn("wait_days", datediff("first_success", "first_seen"))
    )
