"""Store initialisation, schema migration and compaction."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from jobgauge.operators.postings import evolve_schema, find_missing_columns
from jobgauge.operators.tagging import get_tagged_ids
from jobgauge.session import materialize
from jobgauge.sources import store as tables
from jobgauge.sources.store import Store, create_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationReport:
    columns_added: list[str]
    postings: int


def register_existing_files(
    spark: SparkSession,
    location: str,
    postings: Sequence[str] = (),
    skills: Sequence[str] = (),
) -> Store:
    """Create the store if needed and register existing Parquet postings and tags in place.

    The files are neither copied nor modified, and must not be moved until the store is compacted.
    Paths that are already registered are ignored. Ids are preserved. Postings that share an id
    keep their own URLs and fetched pages, but tags and text updates are keyed by id alone.
    """
    store = create_tables(spark, location)
    for path in postings:
        store.adopt_postings(path)
    for path in skills:
        store.link(tables.SKILLS, path)
    return store


def migrate(store: Store) -> list[str]:
    """Migrate postings from legacy schemas to the current schema and return the added columns."""
    legacy_dfs = store.outdated_postings()
    if legacy_dfs:
        store.commit(
            append={
                tables.POSTINGS: reduce(DataFrame.union, map(evolve_schema, legacy_dfs))
            },
            clear=[tables.LEGACY_SCHEMA_POSTINGS],
        )
    return sorted(
        {column for postings in legacy_dfs for column in find_missing_columns(postings)}
    )


def prepare_store(spark: SparkSession, location: str) -> Store:
    """Return the store, created or migrated as needed. Every job that writes calls this first."""
    store = create_tables(spark, location)
    migrate(store)
    return store


def run_migration(
    spark: SparkSession,
    location: str,
    postings: Sequence[str] = (),
    skills: Sequence[str] = (),
) -> MigrationReport:
    """Create the store, register the given files and migrate all postings to the current schema."""
    store = register_existing_files(spark, location, postings, skills)
    report = MigrationReport(
        columns_added=migrate(store), postings=store.postings("id").count()
    )
    log.info("%s", report)
    return report


def run_compaction(spark: SparkSession, location: str) -> dict[str, int]:
    """Compact the store for faster reads and return the number of rows written to each table.

    After compaction, reads need no joins or externally registered files. Tagged postings are stored
    separately and postings without a page are clustered, so weekly runs can skip unneeded texts.
    """
    store = prepare_store(spark, location)
    flags = get_tagged_ids(store.skills()).withColumn("tagged", lit(True))
    flagged = store.postings().join(flags, "id", "left")
    postings = materialize(
        flagged.sortWithinPartitions(isnull("full_description"), "id")
    )
    replacements = {
        tables.POSTINGS: postings.filter(isnull("tagged")),
        tables.COMPACTED_POSTINGS: postings.filter("tagged"),
        tables.SKILLS: store.skills(),
    }
    row_counts = store.commit(
        replace=replacements, clear=[tables.URL_BACKFILLS, tables.PAGE_TEXTS]
    )
    log.info("compacted %s", row_counts)
    return row_counts
