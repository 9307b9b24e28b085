"""Jobs that load search responses and flat sightings into the store."""

import logging
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from jobgauge import schemas
from jobgauge.operators.ingest import (
    backfill_urls,
    compute_upsert_changes,
    sightings_to_adverts,
    compute_load_metrics,
)
from jobgauge.operators.responses import (
    get_failed_responses,
    inspect_responses,
    parse_responses,
    extract_adverts,
    summarize_responses,
)
from jobgauge.plans.maintenance import prepare_store
from jobgauge.session import MAX_SEARCHES, collect_bounded, run_in_parallel, materialize
from jobgauge.sources import store as tables
from jobgauge.sources.feeds import FeedLike, read_feed
from jobgauge.sources.store import Store, url_fills

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Counts of distinct responses, failed responses, fetched adverts and inserted postings."""

    responses: int = 0
    failed: int = 0
    fetched: int = 0
    new_postings: int = 0


@dataclass(frozen=True)
class IngestReport:
    total: LoadCounts
    per_search: dict[str, LoadCounts]
    backfilled: int


@dataclass(frozen=True)
class UpsertReport:
    inserted: int
    backfilled: int
    changes: DataFrame = field(repr=False, compare=False)


def plan_changes(store: Store, adverts: DataFrame) -> DataFrame:
    """Compute the inserts and URL backfills needed to upsert ``adverts`` into the store."""
    existing_postings = store.postings("id", "source_id", "redirect_url")
    return compute_upsert_changes(adverts, existing_postings, store.last_used_id())


def plan_load(store: Store, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the inspected responses and the upsert changes for their adverts, parsing once."""
    parsed, _ = run_in_parallel(
        store.spark, lambda: materialize(parse_responses(responses)), store.last_used_id
    )
    return inspect_responses(parsed), plan_changes(store, extract_adverts(parsed))


def build_change_rows(changes: DataFrame) -> dict[str, DataFrame]:
    """Convert planned changes into rows to append, keyed by table name."""
    is_new = col("is_new")
    inserts = changes.filter(is_new).withColumn(
        "full_description", lit(None).cast("string")
    )
    return {
        tables.POSTINGS: inserts,
        tables.URL_BACKFILLS: url_fills(changes.filter(~is_new)),
    }


def build_quarantine_rows(store: Store, inspected: DataFrame) -> dict[str, DataFrame]:
    """Return the failed responses that are not yet quarantined, as rows to append."""
    quarantined = store.read(tables.QUARANTINE)
    failed = get_failed_responses(inspected).select(*quarantined.columns)
    if store.has_data(tables.QUARANTINE):
        failed = failed.subtract(quarantined)
    return {tables.QUARANTINE: failed}


def append_postings(store: Store, sightings: DataFrame) -> UpsertReport:
    """Insert new adverts and backfill missing URLs. The write is atomic and idempotent.

    A sighting without a source id cannot be matched to a posting, so its sighting id is recorded
    for deduplication.
    """
    if store.has_data(tables.ANONYMOUS_SIGHTINGS):
        recorded = store.read(tables.ANONYMOUS_SIGHTINGS)
        anonymous = sightings.filter(isnull("source_id")).dropDuplicates(
            ["sighting_id"]
        )
        new_anonymous = anonymous.join(recorded, "sighting_id", "left_anti")
        sightings = sightings.filter(isnotnull("source_id")).unionByName(new_anonymous)

    changes = plan_changes(store, sightings_to_adverts(sightings))
    to_record = changes.filter(isnull("source_id")).withColumnRenamed(
        "arrival", "sighting_id"
    )
    row_counts = store.commit(
        append={**build_change_rows(changes), tables.ANONYMOUS_SIGHTINGS: to_record}
    )
    report = UpsertReport(
        row_counts[tables.POSTINGS], row_counts[tables.URL_BACKFILLS], changes
    )
    log.info("%s", report)
    return report


def ingest_responses(store: Store, responses: DataFrame) -> IngestReport:
    """Atomically store the adverts from accepted responses and quarantine the failed responses."""
    inspected, changes = plan_load(store, responses)
    metrics = compute_load_metrics(inspected, changes.filter("is_new"))
    metric_rows, row_counts = run_in_parallel(
        store.spark,
        lambda: collect_bounded(metrics, MAX_SEARCHES, "searches"),
        lambda: store.commit(
            append=build_change_rows(changes) | build_quarantine_rows(store, inspected)
        ),
    )
    per_search = {search: LoadCounts(*values) for search, *values in metric_rows}
    total = LoadCounts(*map(sum, zip(*map(astuple, per_search.values()))))
    for search, counts in per_search.items():
        log.info("%s: %s", search or "damaged records", counts)
    log.info(
        "all searches: %s, %d URLs backfilled", total, row_counts[tables.URL_BACKFILLS]
    )
    return IngestReport(total, per_search, backfilled=row_counts[tables.URL_BACKFILLS])


def run_ingest(spark: SparkSession, responses: FeedLike, location: str) -> IngestReport:
    """Load all landed search responses into the store, quarantining the failed ones."""
    responses_df = read_feed(spark, responses, schemas.RESPONSES)
    return ingest_responses(prepare_store(spark, location), responses_df)


def run_validation(
    spark: SparkSession, responses: FeedLike, location: str
) -> DataFrame:
    """Quarantine failed responses without loading adverts; return each response's status."""
    store = prepare_store(spark, location)
    inspected = materialize(
        inspect_responses(read_feed(spark, responses, schemas.RESPONSES))
    )
    row_counts = store.commit(append=build_quarantine_rows(store, inspected))
    log.info("quarantined %d responses", row_counts[tables.QUARANTINE])
    return summarize_responses(inspected)


def run_upsert(spark: SparkSession, sightings: FeedLike, location: str) -> UpsertReport:
    """Upsert flat sightings: insert new adverts and backfill missing URLs on existing ones."""
    sightings_df = read_feed(spark, sightings, schemas.SIGHTINGS)
    return append_postings(prepare_store(spark, location), sightings_df)


def run_url_backfill(
    spark: SparkSession, sightings: FeedLike, location: str
) -> DataFrame:
    """Backfill URLs from sightings without inserting; return a row per posting that lacked one."""
    store = prepare_store(spark, location)
    adverts = sightings_to_adverts(read_feed(spark, sightings, schemas.SIGHTINGS))
    backfills = materialize(
        backfill_urls(store.postings("id", "source_id", "redirect_url"), adverts)
    )
    row_counts = store.commit(append={tables.URL_BACKFILLS: url_fills(backfills)})
    log.info("filled %d URLs", row_counts[tables.URL_BACKFILLS])
    return backfills.withColumnRenamed("arrival", "sighting_id")
