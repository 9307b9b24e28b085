"""The weekly refresh job and the backfill of missed weekly runs."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from jobgauge import schemas
from jobgauge.operators.catch_up import (
    build_enrichment_timeline,
    compute_run_counters,
    build_tagging_timeline,
)
from jobgauge.operators.skew import prefilter_by_keys
from jobgauge.operators.tagging import extract_skill_rows
from jobgauge.plans.enrichment import EnrichmentReport, run_enrichment
from jobgauge.plans.ingest import (
    IngestReport,
    build_change_rows,
    ingest_responses,
    plan_load,
    build_quarantine_rows,
    run_ingest,
)
from jobgauge.plans.maintenance import prepare_store
from jobgauge.plans.tagging import TEXT_COLUMNS, TaggingReport, run_tagging
from jobgauge.session import collect_distinct_dates, materialize
from jobgauge.sources import store as tables
from jobgauge.sources.feeds import FeedLike, read_feed
from jobgauge.sources.store import Store, add_page_length
from jobgauge.vocabulary import Vocabulary

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    ingest: IngestReport
    enrichment: EnrichmentReport
    tagging: TaggingReport


def run_weekly_refresh(
    spark: SparkSession,
    responses: FeedLike,
    snapshots: FeedLike,
    location: str,
    run_date: date,
    vocabulary: Vocabulary | None = None,
) -> RefreshReport:
    """Ingest, enrich and tag all landed data in a single run.

    Each stage commits independently and processes only pending work, so the job is safe to rerun
    after an interruption.
    """
    return RefreshReport(
        ingest=run_ingest(spark, responses, location),
        enrichment=run_enrichment(spark, snapshots, location),
        tagging=run_tagging(spark, location, run_date, vocabulary),
    )


def apply_weekly_runs(
    store: Store,
    responses: DataFrame,
    snapshots: DataFrame,
    run_dates: set[date],
    vocabulary: Vocabulary | None = None,
) -> None:
    """Atomically update the store as if the weekly job had run on each of ``run_dates``.

    Each run uses that date's responses and the pages fetched by then. Its tags carry that date.
    """
    if not run_dates:
        return
    sorted_dates = sorted(run_dates)
    vocabulary = vocabulary or store.vocabulary()
    # Corrupt records have no date. Keep them so that they are quarantined.
    responses = responses.filter(
        col("pulled_date").isin(sorted_dates) | isnull("pulled_date")
    )

    inspected, changes = plan_load(store, responses)
    enrichment = materialize(
        build_enrichment_timeline(
            store.postings_without_page(), changes, snapshots, sorted_dates
        )
    )
    texts = store.untagged_postings("source_id", *TEXT_COLUMNS)
    tagging = materialize(
        build_tagging_timeline(texts, changes, enrichment, vocabulary, sorted_dates[0])
    )
    enriched = enrichment.filter(isnotnull("text")).withColumnRenamed(
        "text", "full_description"
    )
    row_counts = store.commit(
        append={
            **build_change_rows(changes),
            **build_quarantine_rows(store, inspected),
            tables.PAGE_TEXTS: add_page_length(enriched),
            tables.SKILLS: extract_skill_rows(tagging, vocabulary, col("tagged_on")),
            tables.TAG_SOURCES: tagging.filter(isnotnull("tagged_on")),
            tables.LOADED_RESPONSES: inspected.dropna(subset="response_id"),
            tables.RUNS: compute_run_counters(inspected, changes, enrichment, tagging),
        }
    )
    log.info(
        "applied the runs from %s to %s: %s",
        sorted_dates[0],
        sorted_dates[-1],
        row_counts,
    )


def backfill_runs(
    store: Store,
    responses: DataFrame,
    snapshots: DataFrame,
    vocabulary: Vocabulary | None = None,
) -> None:
    """Apply the weekly run for each pull date in ``responses`` that has not been processed yet.

    Late-arriving responses are ingested without repeating their pull's run; the next run enriches
    and tags their postings. Responses that were already loaded are not parsed again.
    """
    pull_dates = collect_distinct_dates(responses)
    pending_dates = pull_dates - collect_distinct_dates(store.read(tables.RUNS))
    if not pending_dates or pending_dates != pull_dates:
        past_responses = responses.filter(
            ~col("pulled_date").isin(pending_dates).eqNullSafe(True)
        )
        loaded_ids = store.read(tables.LOADED_RESPONSES)
        late_ids = materialize(
            past_responses.select("response_id").subtract(loaded_ids)
        )
        if not late_ids.isEmpty():
            ingest_responses(
                store, prefilter_by_keys(past_responses, late_ids, ["response_id"])
            )
            store.commit(append={tables.LOADED_RESPONSES: late_ids.dropna()})
    apply_weekly_runs(store, responses, snapshots, pending_dates, vocabulary)


def run_catch_up(
    spark: SparkSession,
    responses: FeedLike,
    snapshots: FeedLike,
    location: str,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Backfill missed runs, ingest late-arriving responses and return the counters of all runs."""
    store = prepare_store(spark, location)
    responses_df = read_feed(spark, responses, schemas.RESPONSES)
    backfill_runs(
        store, responses_df, read_feed(spark, snapshots, schemas.SNAPSHOTS), vocabulary
    )
    return store.read(tables.RUNS).orderBy("pulled_date")
