"""Backfill several weekly runs in a single pass over the data.

Running ingest, enrichment and tagging for each missed week would scan the store and the fetch log
once per week. However, a posting's final state depends on only a few dates: when it is ingested,
when it gets a URL and when that URL first has a usable page. This module computes those dates for
all postings at once, then derives the texts, tags and per-run counters from them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    size,
    struct,
    to_date,
    when,
)

from jobgauge.functions.literals import typed_literal
from jobgauge.operators.pages import (
    fetch_sort_key,
    prefilter_snapshots,
    filter_usable_fetches,
)
from jobgauge.operators.postings import POSTING_KEY, join_on_posting
from jobgauge.operators.skew import salted_join
from jobgauge.session import materialize
from jobgauge.vocabulary import Vocabulary


def build_enrichment_timeline(
    unenriched: DataFrame,
    changes: DataFrame,
    snapshots: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Return ``waits_from``, ``enriched_on`` and ``text`` for each posting queued for enrichment.

    ``unenriched`` holds the stored postings that have no page before the sorted ``run_dates``, and
    ``changes`` holds what those runs ingest. Each run uses the latest usable snapshot as of its date.
    """
    incoming = changes.select(
        *POSTING_KEY,
        "is_new",
        col("redirect_url").alias("sighted_url"),
        "url_arrival.pulled_date",
    )
    pending_from = when(isnull("redirect_url"), col("pulled_date")).otherwise(
        run_dates[0]
    )
    pending = materialize(
        join_on_posting(unenriched, incoming.filter("not is_new").distinct(), "left")
        .unionByName(incoming.filter("is_new"), allowMissingColumns=True)
        .select(*POSTING_KEY, coalesce("redirect_url", "sighted_url"), pending_from)
        .toDF(*POSTING_KEY, "redirect_url", "waits_from")
        .dropna()
    )
    page_versions = _page_versions(prefilter_snapshots(snapshots, pending), run_dates)

    # Even a hot URL has at most one page version and one ``waits_from`` date per run.
    as_of_date = col("waits_from")
    matched_pages = (
        pending.select("redirect_url", "waits_from")
        .distinct()
        .join(page_versions, "redirect_url")
        .filter(col("is_first") | (col("visible_from") <= as_of_date))
        .filter(isnull("superseded_on") | (as_of_date < col("superseded_on")))
        .withColumn("enriched_on", greatest("waits_from", "visible_from"))
        .select("redirect_url", "waits_from", "enriched_on", "text")
    )
    return salted_join(pending, matched_pages, ["redirect_url", "waits_from"], "left")


def build_tagging_timeline(
    untagged: DataFrame,
    changes: DataFrame,
    enrichment: DataFrame,
    vocabulary: Vocabulary,
    first_run: date,
) -> DataFrame:
    """Return ``readable_from``, ``tagged_on``, ``text_source`` and ``skills`` per untagged posting.

    The snippet is searched if any run sees the posting before it has a page. The page is searched
    only if that finds no skills, because tags are never updated after the first match.
    """
    stored = untagged.select(
        "id",
        "source_id",
        "description",
        "full_description",
        lit(first_run).alias("present_from"),
    )
    new_postings = changes.filter("is_new").select(
        "id", "source_id", "description", lit(None), "pulled_date"
    )
    enriched = enrichment.filter(isnotnull("text")).select(
        *POSTING_KEY, "enriched_on", "text"
    )

    present_from = col("present_from")
    page_from = col("page_from")
    stored_page_from = when(isnotnull("full_description"), present_from)
    snippet_first = isnotnull("description") & ~page_from.eqNullSafe(present_from)
    has_snippet_match = size("in_snippet") > 0
    fallback_text = when(~has_snippet_match, coalesce("full_description", "text"))
    matched = (
        join_on_posting(stored.union(new_postings), enriched, "left")
        .withColumn("page_from", coalesce(stored_page_from, "enriched_on"))
        .withColumn(
            "in_snippet", vocabulary.find_in(when(snippet_first, col("description")))
        )
        .withColumn("in_page", vocabulary.find_in(fallback_text))
    )
    return matched.select(
        "id",
        "source_id",
        when(snippet_first, present_from).otherwise(page_from).alias("readable_from"),
        when(has_snippet_match, present_from)
        .when(size("in_page") > 0, page_from)
        .alias("tagged_on"),
        when(has_snippet_match, "snippet").otherwise("page").alias("text_source"),
        concat("in_snippet", "in_page").alias("skills"),
    )


def compute_run_counters(
    inspected: DataFrame, changes: DataFrame, enrichment: DataFrame, tagging: DataFrame
) -> DataFrame:
    """Return per-run counters. A pending posting is retried and counted in each run until it succeeds."""
    one = lit(1)
    events = (
        _to_counter_events(inspected, fetched=("pulled_date", size("ids")))
        .union(
            _to_counter_events(
                changes.filter("is_new"), new_postings=("pulled_date", one)
            )
        )
        .union(
            _to_counter_events(
                enrichment, waiting=("waits_from", one), enriched=("enriched_on", one)
            )
        )
        .union(
            _to_counter_events(
                tagging,
                readable=("readable_from", one),
                postings_tagged=("tagged_on", one),
                skill_rows=("tagged_on", size("skills")),
            )
        )
    )
    counter_names = "fetched new_postings waiting enriched readable postings_tagged skill_rows".split()
    per_run = events.groupBy("pulled_date").agg(
        *[
            F.sum(when(col("kind") == name, col("amount")).otherwise(0)).alias(name)
            for name in counter_names
        ]
    )

    def queue_length(enqueued_col: str, completed_col: str) -> Column:
        backlog = F.sum(col(enqueued_col) - col(completed_col)).over(
            Window.orderBy("pulled_date")
        )
        return backlog + col(completed_col)

    attempted = queue_length("waiting", "enriched")
    return per_run.select(
        "pulled_date",
        "fetched",
        "new_postings",
        attempted.alias("attempted"),
        "enriched",
        (attempted - col("enriched")).alias("skipped"),
        queue_length("readable", "postings_tagged").alias("processed"),
        "skill_rows",
        "postings_tagged",
    )


def _page_versions(snapshots: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return each URL's latest usable text newly visible to each run, with its validity interval."""
    fetch_date = to_date("fetched_at")
    next_run = array_min(
        F.filter(
            typed_literal(list(run_dates), "array<date>"), lambda run: run >= fetch_date
        )
    )
    url_window = Window.partitionBy("redirect_url").orderBy("visible_from")
    return (
        filter_usable_fetches(snapshots.filter(fetch_date <= run_dates[-1]))
        .select("*", col("url").alias("redirect_url"), next_run.alias("visible_from"))
        .groupBy("redirect_url", "visible_from")
        .agg(max_by("text", fetch_sort_key()).alias("text"))
        .withColumn("is_first", row_number().over(url_window) == 1)
        .withColumn("superseded_on", lead("visible_from").over(url_window))
    )


def _to_counter_events(df: DataFrame, **counters: tuple[str, Column]) -> DataFrame:
    """Unpivot to ``pulled_date, kind, amount`` rows, given a date column and amount per counter."""
    events = [
        struct(
            col(date_col).alias("pulled_date"),
            lit(name).alias("kind"),
            amount.alias("amount"),
        )
        for name, (date_col, amount) in counters.items()
    ]
    return df.select(inline(array(*events))).filter(isnotnull("pulled_date"))
