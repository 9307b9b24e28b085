"""First-sighting logic: which adverts are new, which ids they get and which URLs they repair.

The functions take adverts with an ``arrival`` column of any sortable type. Rows with the same
arrival are copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from jobgauge.functions.fields import MISSING_ID
from jobgauge.operators.ordering import add_global_row_number
from jobgauge.operators.responses import is_failed_response, add_arrival_key

_DEDUP_KEY = "_identity"
_PULL_AND_SEARCH_KEYS = ["pulled_date", "search_query"]


def sightings_to_adverts(sightings: DataFrame) -> DataFrame:
    """Flat sightings as adverts; their ids give the order of arrival."""
    return sightings.withColumnRenamed("sighting_id", "arrival")


def dedupe_first_seen(adverts: DataFrame) -> DataFrame:
    """The earliest arrival of each source id. Adverts with a null source id all stay.

    The URL is the exception: it is the earliest that is not null, and ``url_arrival`` says when
    it came.
    """
    return _first_seen_with_key(adverts).drop(_DEDUP_KEY)


def new_postings(adverts: DataFrame, postings: DataFrame) -> DataFrame:
    """The first sightings of the adverts that are not stored yet."""
    stored = postings.select(_source_id_key().alias(_DEDUP_KEY))
    return (
        _first_seen_with_key(adverts)
        .join(stored, _DEDUP_KEY, "left_anti")
        .drop(_DEDUP_KEY)
    )


def assign_ids(new: DataFrame, postings: DataFrame) -> DataFrame:
    """Give new adverts consecutive ids in order of arrival, after the highest stored id."""
    highest = postings.agg(coalesce(F.max("id"), lit(0))).scalar()
    return add_global_row_number(new, ["arrival"], "id").withColumn(
        "id", col("id") + highest
    )


def compute_upsert_changes(
    adverts: DataFrame, postings: DataFrame, last_id: int
) -> DataFrame:
    """What a load changes: the first sighting and the ``id`` of every posting that it touches.

    Where ``is_new`` holds, the posting is to be inserted and its id follows ``last_id``. The other
    rows are stored postings that gain a URL. The result is materialised.
    """
    stored = postings.select(
        _source_id_key().alias(_DEDUP_KEY),
        col("id").alias("stored_id"),
        isnull("redirect_url").alias("lacks_url"),
    )
    changes = (
        _first_seen_with_key(adverts)
        .join(stored, _DEDUP_KEY, "left")
        .withColumn("is_new", isnull("stored_id"))
        .filter(col("is_new") | (col("lacks_url") & isnotnull("redirect_url")))
        .drop(_DEDUP_KEY, "lacks_url")
    )
    numbered = add_global_row_number(changes, [desc("is_new"), "arrival"], "place")
    posting_id = coalesce("stored_id", col("place") + last_id)
    return numbered.withColumn("id", posting_id).drop("stored_id", "place")


def backfill_urls(postings: DataFrame, adverts: DataFrame) -> DataFrame:
    """For each posting without a URL, the earliest URL sighted and its ``arrival``, or nulls."""
    sighted = adverts.select("source_id", "arrival", "redirect_url").dropna()
    earliest = sighted.groupBy("source_id").agg(
        min_by("redirect_url", "arrival").alias("redirect_url"),
        F.min("arrival").alias("arrival"),
    )
    lacking = postings.filter(isnull("redirect_url")).select("id", "source_id")
    return lacking.join(earliest, "source_id", "left").select(
        "id", "source_id", "redirect_url", "arrival"
    )


def ingest_summary(inspected: DataFrame, postings: DataFrame) -> DataFrame:
    """What loading the inspected responses would bring, per pull and search and per pull."""
    # Exploding an expression infers no filter, so both readers share one parse and one shuffle.
    ids = transform("ids", lambda advert_id: coalesce(advert_id, lit(MISSING_ID)))
    results = inspected.select("*", posexplode(ids).alias("result_pos", "source_id"))
    adverts = add_arrival_key(results).select(
        "arrival", "source_id", *_PULL_AND_SEARCH_KEYS
    )
    events = _build_load_events(inspected, new_postings(adverts, postings))
    with_totals = events.groupingSets(
        [_PULL_AND_SEARCH_KEYS, ["pulled_date"]], *_PULL_AND_SEARCH_KEYS
    )
    return with_totals.agg(*_load_metric_aggregates())


def compute_load_metrics(inspected: DataFrame, new: DataFrame) -> DataFrame:
    """Responses, failures, adverts and new postings per search, over all pulls."""
    return (
        _build_load_events(inspected, new)
        .groupBy("search_query")
        .agg(*_load_metric_aggregates())
    )


def _build_load_events(inspected: DataFrame, new: DataFrame) -> DataFrame:
    received = inspected.select(
        *_PULL_AND_SEARCH_KEYS,
        lit(1).alias("responses"),
        is_failed_response().cast("int").alias("failed"),
        size("ids").alias("fetched"),
    )
    inserted = new.select(*_PULL_AND_SEARCH_KEYS, lit(1).alias("new_postings"))
    return received.unionByName(inserted, allowMissingColumns=True)


def _load_metric_aggregates() -> list[Column]:
    counters = ("responses", "failed", "fetched", "new_postings")
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in counters]


def _source_id_key() -> Column:
    return concat(lit("="), "source_id")


def _first_seen_with_key(adverts: DataFrame) -> DataFrame:
    """First sightings with the key that they were shuffled on, so a join can reuse the shuffle.

    An advert without a source id is its own group, which also spreads such adverts over all tasks.
    """
    identity = coalesce(
        _source_id_key(), concat(lit("#"), col("arrival").cast("string"))
    )
    kept = struct(*[name for name in adverts.columns if name != "redirect_url"])
    aggregates = [min_by(kept, "arrival").alias("first")]
    if "redirect_url" in adverts.columns:
        with_url = when(isnotnull("redirect_url"), col("arrival"))
        aggregates += [
            min_by("redirect_url", with_url).alias("redirect_url"),
            F.min(with_url).alias("url_arrival"),
        ]
    grouped = adverts.groupBy(identity.alias(_DEDUP_KEY)).agg(*aggregates)
    return grouped.select("first.*", "*").drop("first")
