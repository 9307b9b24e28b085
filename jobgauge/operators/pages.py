"""Extract page text from the fetch log and join it to postings pending enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from jobgauge.functions.fields import host_of, request_failure_reason
from jobgauge.functions.text import html_text
from jobgauge.operators.ordering import add_running_total
from jobgauge.operators.skew import salted_join, prefilter_by_keys
from jobgauge.session import materialize

# Shorter texts are block pages, consent walls or pages that need client-side rendering.
MIN_PAGE_CHARS = 200


def html_to_text(snapshots: DataFrame) -> DataFrame:
    """Extract the readable ``text`` and its length for each distinct fetch, regardless of status."""
    texts_df = snapshots.select("fetch_id", html_text(col("html")).alias("text"))
    return texts_df.dropDuplicates(["fetch_id"]).withColumn("chars", length("text"))


def classify_fetches(
    snapshots: DataFrame, min_chars: int = MIN_PAGE_CHARS
) -> DataFrame:
    """Return each snapshot's ``outcome``, with ``text`` and ``chars`` set if it is ``usable``.

    The other outcomes are ``no_reply``, ``http_error`` and ``too_short``. No shuffle is needed,
    and text extraction is skipped for error pages.
    """
    successful_html = when(request_failure_reason().isNull(), col("html"))
    texts_df = snapshots.withColumn("text", html_text(successful_html)).withColumn(
        "chars", length("text")
    )
    is_long_enough = col("chars") >= min_chars
    content_outcome = when(is_long_enough, "usable").otherwise("too_short")
    return texts_df.select(
        "fetch_id",
        "url",
        "fetched_at",
        coalesce(request_failure_reason(), content_outcome).alias("outcome"),
        when(is_long_enough, col("text")).alias("text"),
        when(is_long_enough, col("chars")).alias("chars"),
    )


def filter_usable_fetches(
    snapshots: DataFrame, min_chars: int = MIN_PAGE_CHARS
) -> DataFrame:
    """Return the snapshots with usable text."""
    return classify_fetches(snapshots, min_chars).filter(_is_usable()).drop("outcome")


def fetch_sort_key() -> Column:
    """Return a key that sorts fetches chronologically, with ``fetch_id`` as the tiebreaker."""
    return struct("fetched_at", "fetch_id")


def usable_pages(snapshots: DataFrame, min_chars: int = MIN_PAGE_CHARS) -> DataFrame:
    """Return the latest usable text for each URL, even if later fetches failed.

    Text is extracted once. Each task then shuffles one text per URL, and fetches are counted in
    a separate aggregation.
    """
    grouped_by_url = materialize(filter_usable_fetches(snapshots, min_chars)).groupBy(
        "url"
    )
    latest_df = grouped_by_url.agg(
        max_by(struct("fetch_id", "text"), fetch_sort_key()).alias("latest")
    )
    counts_df = grouped_by_url.agg(count_distinct("fetch_id").alias("usable_fetches"))
    return latest_df.join(counts_df, "url").select("url", "latest.*", "usable_fetches")


def pending_enrichment(postings: DataFrame) -> DataFrame:
    """Return the ``id`` and ``redirect_url`` of postings with a URL but no page text.

    Only null counts as missing; an empty string does not.
    """
    is_pending = isnotnull("redirect_url") & isnull("full_description")
    return postings.filter(is_pending).select("id", "redirect_url")


def prefilter_snapshots(snapshots: DataFrame, pending: DataFrame) -> DataFrame:
    """Drop nearly all pages that no pending posting links to, to avoid extracting their text."""
    return prefilter_by_keys(
        snapshots, pending.select(col("redirect_url").alias("url")), ["url"]
    )


def enrichment_attempts(pending: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the ``outcome``, ``fetches``, ``chars`` and ``text`` for each pending posting's URL.

    The latest usable fetch takes priority and yields ``enriched``. Otherwise the outcome is the
    failure reason of the latest fetch, or ``not_fetched`` if there are no fetches.
    """
    # Materialise once, because finding the pending postings may scan the store's widest column.
    pending = materialize(pending)
    priority = struct(_is_usable(), "fetched_at", "fetch_id")
    candidates_df = prefilter_snapshots(snapshots, pending)
    url = col("url").alias("redirect_url")
    best_fetch_aggs = [
        max_by(name, priority).alias(name) for name in ("outcome", "text", "chars")
    ]
    counts_df = candidates_df.groupBy(url).agg(
        count_distinct("fetch_id").alias("fetches")
    )
    pages_df = classify_fetches(candidates_df).groupBy(url).agg(*best_fetch_aggs)
    return (
        salted_join(
            pending,
            pages_df.join(counts_df, "redirect_url", "left"),
            ["redirect_url"],
            "left",
        )
        .fillna({"outcome": "not_fetched", "fetches": 0})
        .replace("usable", "enriched", "outcome")
        .select(*pending.columns, "outcome", "fetches", "chars", "text")
    )


def build_fetch_schedule(
    pending: DataFrame, snapshots: DataFrame, delay_seconds: float
) -> DataFrame:
    """Assign each pending URL without a usable page a ``slot`` in its host's fetch queue.

    URLs never attempted come first, then the least recently attempted, with ties going to those
    with the most pending postings. Slots are ``delay_seconds`` apart. A URL without a host gets
    a null slot.
    """
    pending_urls_df = materialize(
        pending.groupBy("redirect_url").agg(count("*").alias("postings"))
    ).withColumn("url", col("redirect_url"))
    candidates_df = prefilter_snapshots(snapshots, pending_urls_df)
    attempts_df = candidates_df.groupBy("url").agg(
        count_distinct("fetch_id").alias("attempts"),
        to_date(F.max("fetched_at")).alias("last_tried"),
    )
    queue_df = materialize(
        pending_urls_df.join(
            filter_usable_fetches(candidates_df).select("url").distinct(),
            "url",
            "left_anti",
        )
        .join(attempts_df, "url", "left")
        .fillna({"attempts": 0})
        .select(
            "url",
            host_of(col("url")).alias("host"),
            "postings",
            "attempts",
            "last_tried",
        )
    )
    has_host = coalesce("host", lit("")) != ""
    order_by = [asc_nulls_first("last_tried"), desc("postings"), "url"]
    with_host_df = queue_df.filter(has_host).withColumn("one", lit(1))
    slots_df = add_running_total(
        with_host_df, ["host"], order_by, "one", "slot"
    ).select(*queue_df.columns, "slot")
    schedule_df = slots_df.unionByName(
        queue_df.filter(~has_host), allowMissingColumns=True
    )
    return schedule_df.withColumn(
        "earliest_second", (col("slot") - 1) * float(delay_seconds)
    )


def enrich_summary(attempts: DataFrame) -> DataFrame:
    """Return one row with the counts of attempted, enriched and skipped postings."""
    is_enriched = col("outcome") == "enriched"
    return attempts.agg(
        count("*").alias("attempted"),
        count_if(is_enriched).alias("enriched"),
        count_if(~is_enriched).alias("skipped"),
    )


def host_fetch_outcomes(snapshots: DataFrame) -> DataFrame:
    """Count fetch outcomes per host, to show which sites block requests or serve empty pages."""
    outcome_cols = {
        "no_reply": "no_reply",
        "http_error": "http_errors",
        "too_short": "too_short",
        "usable": "usable",
    }
    fetches_df = (
        classify_fetches(snapshots).select("fetch_id", "url", "outcome").distinct()
    )
    url_counts_df = fetches_df.groupBy("url").agg(
        count("*").alias("fetches"),
        *[
            count_if(col("outcome") == outcome).alias(name)
            for outcome, name in outcome_cols.items()
        ],
    )
    host_counts_df = url_counts_df.groupBy(host_of(col("url")).alias("host")).agg(
        F.sum("fetches").alias("fetches"),
        count("*").alias("urls"),
        *[F.sum(name).alias(name) for name in outcome_cols.values()],
    )
    return host_counts_df.withColumn("usable_share", col("usable") / col("fetches"))


def _is_usable() -> Column:
    return col("outcome") == "usable"
