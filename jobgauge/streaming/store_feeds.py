"""Streaming jobs that incrementally update the store.

State lives in the store rather than in Spark's streaming state. A watermark would let an old advert
be ingested again, and streaming deduplication would drop the duplicates that supply a missing URL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by

from jobgauge import schemas
from jobgauge.operators.pages import (
    fetch_sort_key,
    prefilter_snapshots,
    filter_usable_fetches,
)
from jobgauge.operators.postings import POSTING_KEY
from jobgauge.operators.skew import salted_join
from jobgauge.plans.ingest import ingest_responses
from jobgauge.plans.maintenance import prepare_store
from jobgauge.plans.refresh import backfill_runs
from jobgauge.session import materialize
from jobgauge.sources import store as tables
from jobgauge.sources.feeds import FeedLike, read_feed, stream_feed
from jobgauge.sources.store import Store, open_store, add_page_length
from jobgauge.streaming.runner import get_checkpoint_path, process_available_batches
from jobgauge.vocabulary import Vocabulary


def ingest_stream(spark: SparkSession, responses: FeedLike, location: str) -> None:
    """Merge the responses that have arrived since the last call into the stored postings."""
    prepare_store(spark, location)
    process_available_batches(
        stream_feed(spark, responses, schemas.RESPONSES),
        get_checkpoint_path(location, "ingest"),
        lambda batch: ingest_responses(open_store(batch.sparkSession, location), batch),
    )


def refresh_stream(
    spark: SparkSession,
    responses: FeedLike,
    snapshots: FeedLike,
    location: str,
    vocabulary: Vocabulary | None = None,
) -> None:
    """Run ingestion, enrichment and tagging for each new pull.

    A pull may span any number of micro-batches, so they are staged in the store's inbox table and
    the runs start once all available files have been read. Responses that arrive after their pull
    has been processed are stored and picked up by the next run.
    """

    def append_to_inbox(batch: DataFrame) -> None:
        open_store(batch.sparkSession, location).commit(append={tables.INBOX: batch})

    prepare_store(spark, location)
    response_stream = stream_feed(spark, responses, schemas.RESPONSES)
    process_available_batches(
        response_stream, get_checkpoint_path(location, "refresh"), append_to_inbox
    )
    store = open_store(spark, location)
    if store.has_data(tables.INBOX):
        snapshots_df = read_feed(spark, snapshots, schemas.SNAPSHOTS)
        backfill_runs(store, store.read(tables.INBOX), snapshots_df, vocabulary)
        store.commit(clear=[tables.INBOX])


def page_stream(spark: SparkSession, snapshots: FeedLike, location: str) -> None:
    """Incrementally enrich pending postings with the text of their page's earliest usable fetch."""
    prepare_store(spark, location)
    process_available_batches(
        stream_feed(spark, snapshots, schemas.SNAPSHOTS),
        get_checkpoint_path(location, "pages"),
        lambda batch: upsert_earliest_pages(
            open_store(batch.sparkSession, location), batch
        ),
    )


def upsert_earliest_pages(store: Store, snapshots: DataFrame) -> None:
    """Upsert the earliest usable text for each URL and record its source fetch.

    Text written here is superseded if an earlier fetch arrives late, so the result does not
    depend on batch order.
    """
    page_sources = store.read(tables.PAGE_SOURCES)
    enriched_postings = page_sources.select(
        *POSTING_KEY, "redirect_url", fetch_sort_key().alias("current")
    )
    candidate_postings = materialize(
        enriched_postings.unionByName(store.pending_pages(), allowMissingColumns=True)
    )
    earliest_fetches = (
        filter_usable_fetches(prefilter_snapshots(snapshots, candidate_postings))
        .groupBy(col("url").alias("redirect_url"))
        .agg(
            F.min(fetch_sort_key()).alias("offered"),
            min_by("text", fetch_sort_key()).alias("full_description"),
        )
    )
    updates = materialize(
        salted_join(candidate_postings, earliest_fetches, ["redirect_url"])
        .filter(isnull("current") | (col("offered") < col("current")))
        .select(*POSTING_KEY, "redirect_url", "full_description", "offered.*")
    )
    store.commit(
        append={
            tables.PAGE_TEXTS: add_page_length(updates),
            tables.PAGE_SOURCES: updates,
        }
    )
