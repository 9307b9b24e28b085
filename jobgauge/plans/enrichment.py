"""Jobs that write page texts to the stored postings."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobgauge import schemas
from jobgauge.operators.pages import enrich_summary, enrichment_attempts
from jobgauge.operators.postings import POSTING_KEY, join_on_posting, get_latest_updates
from jobgauge.plans.maintenance import prepare_store
from jobgauge.session import materialize
from jobgauge.sources import store as tables
from jobgauge.sources.feeds import FeedLike, read_feed
from jobgauge.sources.store import Store, open_store, add_page_length

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichmentReport:
    attempted: int
    enriched: int
    skipped: int


def summarize_attempts(attempts: DataFrame) -> EnrichmentReport:
    """Aggregate and log the outcomes of enrichment attempts."""
    report = EnrichmentReport(*enrich_summary(attempts).first())
    log.info("%s", report)
    return report


def enrich_postings(store: Store, snapshots: DataFrame) -> EnrichmentReport:
    """Enrich pending postings with page text. Skipped postings are recorded and stay pending."""
    attempts = materialize(
        enrichment_attempts(store.pending_pages(), snapshots).drop("fetches")
    )
    is_enriched = col("outcome") == "enriched"
    texts = attempts.filter(is_enriched).withColumnRenamed("text", "full_description")
    existing_skips = store.read(tables.SKIPPED_PAGES)
    join_keys = [*POSTING_KEY, "outcome"]
    new_skips = join_on_posting(
        attempts.filter(~is_enriched), existing_skips, "left_anti", join_keys
    )
    store.commit(
        append={
            tables.PAGE_TEXTS: add_page_length(texts),
            tables.SKIPPED_PAGES: new_skips,
        }
    )
    return summarize_attempts(attempts)


def list_skipped_postings(spark: SparkSession, location: str) -> DataFrame:
    """List the skipped postings that are still pending, with the latest skip reason."""
    store = open_store(spark, location)
    return join_on_posting(
        store.read(tables.SKIPPED_PAGES), store.pending_pages(), "left_semi"
    )


def run_enrichment(
    spark: SparkSession, snapshots: FeedLike, location: str
) -> EnrichmentReport:
    """Enrich the stored postings with page text from a feed of page snapshots."""
    snapshots_df = read_feed(spark, snapshots, schemas.SNAPSHOTS)
    return enrich_postings(prepare_store(spark, location), snapshots_df)


def run_description_updates(
    spark: SparkSession, updates: FeedLike, location: str
) -> int:
    """Overwrite page texts by posting id and return the number of postings matched by the feed."""
    store = prepare_store(spark, location)
    latest_updates = add_page_length(
        get_latest_updates(read_feed(spark, updates, schemas.DESCRIPTION_UPDATES))
    )
    matched = latest_updates.join(store.postings(*POSTING_KEY).distinct(), "id")
    staged = store.stage(tables.PAGE_TEXTS, matched)
    # These texts no longer come from a fetch, so the page stream must not overwrite them.
    replacements = {}
    if store.has_data(tables.PAGE_SOURCES):
        page_sources = store.read(tables.PAGE_SOURCES)
        replacements[tables.PAGE_SOURCES] = page_sources.join(staged, "id", "left_anti")
    updated_count = store.commit(replace=replacements)[tables.PAGE_TEXTS]
    log.info("set the page text of %d postings", updated_count)
    return updated_count
