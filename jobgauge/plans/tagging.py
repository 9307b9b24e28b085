"""Jobs that write skill tags to the store."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobgauge import schemas
from jobgauge.operators.integrity import (
    classify_tags_for_repair,
    find_orphan_skills,
    validate_batches,
)
from jobgauge.operators.skew import salted_join
from jobgauge.operators.tagging import (
    best_description,
    extract_skill_rows,
    extraction_summary,
    match_skills,
    diff_tags,
)
from jobgauge.plans.maintenance import prepare_store
from jobgauge.session import run_in_parallel, materialize
from jobgauge.sources import store as tables
from jobgauge.sources.feeds import FeedLike, read_feed
from jobgauge.sources.store import Store
from jobgauge.vocabulary import Vocabulary

log = logging.getLogger(__name__)

TEXT_COLUMNS = ("id", "description", "full_description")


@dataclass(frozen=True)
class TaggingReport:
    processed: int
    skill_rows: int
    postings_tagged: int


def tag_postings(
    store: Store, run_date: date, vocabulary: Vocabulary | None = None
) -> TaggingReport:
    """Tag the postings that have no tags yet. Postings with no skill match remain pending."""
    vocabulary = vocabulary or store.vocabulary()
    pending = best_description(store.untagged_postings(*TEXT_COLUMNS))
    matches = materialize(match_skills(pending, vocabulary))
    skill_rows = extract_skill_rows(matches, vocabulary, run_date)
    totals = (
        extraction_summary(matches)
        .filter(col("text_source") == "all")
        .drop("text_source")
    )
    commit = partial(store.commit, append={tables.SKILLS: skill_rows})
    counts, _ = run_in_parallel(store.spark, totals.first, commit)
    report = TaggingReport(*counts)
    log.info("%s", report)
    return report


def append_skills(store: Store, skill_rows: DataFrame) -> int:
    """Append tag rows unchanged and return the number of rows written.

    Raises:
        ValueError: If a row references a posting that is not in the store. No rows are appended.
    """
    orphan = find_orphan_skills(
        skill_rows.select("posting_id"), store.postings("id")
    ).first()
    if orphan:
        raise ValueError(f"posting {orphan.posting_id} is not stored")
    return store.commit(append={tables.SKILLS: skill_rows})[tables.SKILLS]


def run_tagging(
    spark: SparkSession,
    location: str,
    run_date: date,
    vocabulary: Vocabulary | None = None,
) -> TaggingReport:
    """Tag untagged postings, defaulting to the store's saved vocabulary or the standard one."""
    return tag_postings(prepare_store(spark, location), run_date, vocabulary)


def run_skill_batches(
    spark: SparkSession, batches: FeedLike, location: str
) -> DataFrame:
    """Append batches that reference only stored postings and return each batch's validation result.

    Batches accepted by an earlier run are skipped, so reapplying the feed is idempotent.
    """
    store = prepare_store(spark, location)
    incoming = read_feed(spark, batches, schemas.SKILL_BATCHES)
    if store.has_data(tables.ACCEPTED_BATCHES):
        applied_batches = store.read(tables.ACCEPTED_BATCHES)
        incoming = salted_join(incoming, applied_batches, ["batch_id"], "left_anti")

    validation_results = validate_batches(
        incoming, store.postings("id"), store.skills().count()
    )
    accepted_ids = validation_results.filter("accepted").select("batch_id")
    skill_rows = salted_join(incoming, accepted_ids, ["batch_id"], "left_semi")
    counts = store.commit(
        append={tables.SKILLS: skill_rows, tables.ACCEPTED_BATCHES: accepted_ids}
    )
    log.info("appended %s", counts)
    return validation_results


def run_retagging(
    spark: SparkSession,
    edits: FeedLike,
    location: str,
    run_date: date,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Apply vocabulary edits, retag every posting and return the diff between old and new tags.

    The vocabulary and tags are replaced in the same commit. Later runs use the updated vocabulary.
    """
    store = prepare_store(spark, location)
    edits_df = read_feed(spark, edits, schemas.VOCABULARY_EDITS)
    new_vocabulary = (vocabulary or store.vocabulary()).edited(edits_df)
    old_tags = store.skills()
    matches = match_skills(
        best_description(store.postings(*TEXT_COLUMNS)), new_vocabulary
    )
    counts = store.commit(
        replace={
            tables.VOCABULARY: new_vocabulary.to_table(spark),
            tables.SKILLS: extract_skill_rows(matches, new_vocabulary, run_date),
        },
        clear=[tables.TAG_SOURCES],
        # A previously tagged posting may now have no tags, in which case later runs must retry it.
        move={tables.COMPACTED_POSTINGS: tables.POSTINGS},
    )
    log.info("retagged: %s", counts)
    return diff_tags(old_tags, store.skills(), store.postings("id"))


def run_tag_repair(
    spark: SparkSession, location: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Deduplicate tags by posting and skill, update categories and return each row's outcome.

    Removed rows are appended to ``removed_tags`` in the same commit.
    """
    store = prepare_store(spark, location)
    vocabulary = vocabulary or store.vocabulary()
    classified = materialize(
        classify_tags_for_repair(store.skills(), store.postings("id"), vocabulary)
    )
    counts = dict(classified.groupBy("outcome").count().collect())
    if counts.keys() - {"kept"}:
        is_retained = col("outcome").isin("kept", "recategorised")
        store.commit(
            replace={tables.SKILLS: classified.filter(is_retained)},
            append={tables.REMOVED_TAGS: classified.filter(~is_retained)},
        )
    log.info("tag rows by outcome: %s", counts)
    return classified
