"""Parquet store for all postings and their skill tags.

Postings are append-only. The only two later updates, a backfilled URL and the page text, are
written to narrow side tables and merged on read. A weekly run therefore writes only new data and
never rewrites existing files.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, length
from pyspark.sql.types import StructType

from jobgauge import schemas
from jobgauge.operators.postings import (
    POSTING_KEY,
    evolve_schema,
    join_on_posting,
    overwrite_column,
)
from jobgauge.operators.skew import salted_join, make_semi_join_filter
from jobgauge.operators.tagging import get_untagged_ids
from jobgauge.schemas import DATE, INT, LONG, TEXT, TIMESTAMP_NTZ, struct
from jobgauge.session import materialize
from jobgauge.sources.table_set import Table, TableSet
from jobgauge.vocabulary import DEFAULT_VOCABULARY, Vocabulary

POSTINGS = "postings"
COMPACTED_POSTINGS = "settled_postings"
LEGACY_SCHEMA_POSTINGS = "outdated_postings"
URL_BACKFILLS = "url_fills"
PAGE_TEXTS = "page_texts"
SKILLS = "skills"
VOCABULARY = "vocabulary"
QUARANTINE = "quarantine"
REMOVED_TAGS = "removed_tags"
SKIPPED_PAGES = "skipped_pages"
PAGE_SOURCES = "page_sources"
TAG_SOURCES = "tag_sources"
INBOX = "inbox"
LOADED_RESPONSES = "loaded_responses"
ACCEPTED_BATCHES = "accepted_batches"
ANONYMOUS_SIGHTINGS = "anonymous_sightings"
RUNS = "runs"

_KEY_FIELDS = {"id": LONG, "source_id": TEXT}

TABLES = {
    POSTINGS: Table(schemas.POSTINGS),
    # Postings that had tags at the last compaction. Tagging runs do not read them.
    COMPACTED_POSTINGS: Table(schemas.POSTINGS),
    # Registered external files with a legacy schema, pending migration.
    LEGACY_SCHEMA_POSTINGS: Table(schemas.LEGACY_POSTINGS),
    URL_BACKFILLS: Table(struct(**_KEY_FIELDS, redirect_url=TEXT)),
    PAGE_TEXTS: Table(
        struct(**_KEY_FIELDS, full_description=TEXT, full_chars=INT), POSTING_KEY
    ),
    SKILLS: Table(schemas.SKILLS),
    # Failed responses, stored in full for inspection.
    QUARANTINE: Table(
        struct(
            response_id=LONG,
            pulled_date=DATE,
            search_query=TEXT,
            status=INT,
            reason=TEXT,
            body=TEXT,
        )
    ),
    # Tag rows removed by repairs, with the reason for removal.
    REMOVED_TAGS: Table(StructType([*schemas.SKILLS, *struct(outcome=TEXT)])),
    # The latest reason that enrichment skipped each posting.
    SKIPPED_PAGES: Table(
        struct(**_KEY_FIELDS, redirect_url=TEXT, outcome=TEXT), POSTING_KEY
    ),
    # The source fetch of each streamed text, so that a late-arriving earlier fetch can replace it.
    PAGE_SOURCES: Table(
        struct(
            **_KEY_FIELDS, redirect_url=TEXT, fetched_at=TIMESTAMP_NTZ, fetch_id=LONG
        ),
        POSTING_KEY,
    ),
    # Whether a dated run tagged a posting from its page or from its snippet.
    TAG_SOURCES: Table(struct(**_KEY_FIELDS, text_source=TEXT), POSTING_KEY),
    # Responses ingested by the refresh stream, buffered until their pulls have been processed.
    INBOX: Table(schemas.RESPONSES),
    # The last four tables track what has already been applied, to keep reruns idempotent.
    LOADED_RESPONSES: Table(struct(response_id=LONG)),
    ACCEPTED_BATCHES: Table(struct(batch_id=LONG)),
    ANONYMOUS_SIGHTINGS: Table(struct(sighting_id=LONG)),
    RUNS: Table(
        struct(
            pulled_date=DATE,
            fetched=LONG,
            new_postings=LONG,
            attempted=LONG,
            enriched=LONG,
            skipped=LONG,
            processed=LONG,
            skill_rows=LONG,
            postings_tagged=LONG,
        )
    ),
}

_SIDE_TABLES = {
    "redirect_url": URL_BACKFILLS,
    "full_description": PAGE_TEXTS,
    "full_chars": PAGE_TEXTS,
}

_ID_COLUMNS = {
    POSTINGS: "id",
    COMPACTED_POSTINGS: "id",
    LEGACY_SCHEMA_POSTINGS: "id",
    SKILLS: "posting_id",
}

# Sequential ids never reach this bound, so outlier ids beyond it cannot collide and are ignored.
_ID_UPPER_BOUND = 2**62


class Store(TableSet):
    """The postings store at a location, returned by :func:`create_tables` and :func:`open_store`."""

    def adopt_postings(self, path: str) -> None:
        """Register existing Parquet postings with the current or a legacy schema, without copying."""
        file_schema = self.spark.read.parquet(path).schema
        is_current_schema = (
            file_schema.simpleString() == schemas.POSTINGS.simpleString()
        )
        self.link(POSTINGS if is_current_schema else LEGACY_SCHEMA_POSTINGS, path)

    def outdated_postings(self) -> list[DataFrame]:
        """Read the registered files pending migration, each with its original schema."""
        return [
            self.spark.read.parquet(path) for path in self.parts(LEGACY_SCHEMA_POSTINGS)
        ]

    def postings(self, *columns: str) -> DataFrame:
        """Return the current postings. Pass ``columns`` to skip unnecessary side-table joins.

        The extra column ``full_chars`` gives the page text's length without shuffling the text.
        """
        return self._brought_up_to_date(
            self._as_written(), columns or schemas.POSTINGS.names
        )

    def untagged_postings(self, *columns: str) -> DataFrame:
        """Return postings without tags, matching on ids only so other postings' text is not shuffled."""
        base_df = self._as_written(settled=False)
        filter_untagged = make_semi_join_filter(
            materialize(get_untagged_ids(base_df, self.skills()))
        )
        return self._brought_up_to_date(
            filter_untagged(base_df), columns, filter_untagged
        )

    def postings_without_page(self) -> DataFrame:
        """Return the key and ``redirect_url`` of postings with no page text, deduplicated by key.

        No page text is shuffled: the null filter is pushed down to the scan, and the side table
        is checked through its length column.
        """
        base_df = self._as_written()
        columns = [*POSTING_KEY, "redirect_url"]
        missing_text_df = base_df.filter(isnull("full_description")).select(*columns)
        if self.has_data(PAGE_TEXTS):
            updates_df = self.read(PAGE_TEXTS).select(*POSTING_KEY, "full_chars")
            null_updates_df = updates_df.filter(isnull("full_chars"))
            cleared_df = join_on_posting(
                base_df.select(*columns), null_updates_df, "left_semi"
            )
            missing_text_df = join_on_posting(
                missing_text_df, updates_df, "left_anti"
            ).union(cleared_df)
        current_df = self._brought_up_to_date(missing_text_df, columns)
        return current_df.groupBy(*POSTING_KEY).agg(
            F.min("redirect_url").alias("redirect_url")
        )

    def pending_pages(self) -> DataFrame:
        """Return the postings that have no page text yet and have a URL to fetch it from."""
        return self.postings_without_page().filter(isnotnull("redirect_url"))

    def skills(self) -> DataFrame:
        return self.read(SKILLS)

    def run_tags(self) -> DataFrame:
        """Return the tags appended by dated runs, with their ``source_id`` and ``text_source``."""
        tags_df = self.skills().withColumnRenamed("posting_id", "id")
        return salted_join(tags_df, self.read(TAG_SOURCES), ["id"]).select(
            "source_id", "skill", "category", "extracted_date", "text_source"
        )

    def streamed_pages(self) -> DataFrame:
        """Return the page texts written by the page stream, each with its ``fetch_id``."""
        texts_df = self.postings(*POSTING_KEY, "full_description")
        streamed_df = join_on_posting(self.read(PAGE_SOURCES), texts_df)
        return streamed_df.select("id", "fetch_id", "full_description")

    def last_used_id(self) -> int:
        """Return the id high-water mark, after which new posting ids are assigned.

        Ids referenced only by orphan tags count as used, or a new posting would inherit those tags.
        The result is cached in ``notes`` with the parts it covers, so only new parts are scanned.
        """
        max_id, scanned_parts = self.notes.get("last_id", (0, []))
        parts_by_table = {table: self.parts(table) for table in _ID_COLUMNS}
        new_id_dfs = [
            self._scan(TABLES[table].schema, new_parts).select(col(column).alias("id"))
            for table, column in _ID_COLUMNS.items()
            if (
                new_parts := [
                    part for part in parts_by_table[table] if part not in scanned_parts
                ]
            )
        ]
        if new_id_dfs:
            ids_df = reduce(DataFrame.union, new_id_dfs).filter(
                col("id") < _ID_UPPER_BOUND
            )
            max_id = max(max_id, ids_df.agg(F.max("id")).first()[0] or 0)
        self.notes["last_id"] = max_id, [
            part for parts in parts_by_table.values() for part in parts
        ]
        return max_id

    def vocabulary(self) -> Vocabulary:
        """Return the vocabulary saved by the last edit, falling back to the default."""
        if VOCABULARY in self.names:
            return Vocabulary.from_table(self.read(VOCABULARY))
        return DEFAULT_VOCABULARY

    def _as_written(self, settled: bool = True) -> DataFrame:
        dfs = [self.read(POSTINGS), *map(evolve_schema, self.outdated_postings())]
        if settled and self.has_data(COMPACTED_POSTINGS):
            dfs.append(self.read(COMPACTED_POSTINGS))
        return reduce(DataFrame.unionByName, dfs)

    def _brought_up_to_date(
        self,
        postings_df: DataFrame,
        columns: Sequence[str],
        filter_updates: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if "full_chars" in columns:
            postings_df = add_page_length(postings_df)
        for column, table in _SIDE_TABLES.items():
            if column in columns and self.has_data(table):
                postings_df = overwrite_column(
                    postings_df, filter_updates(self.read(table)), column
                )
        return postings_df.select(*columns)


def add_page_length(df: DataFrame) -> DataFrame:
    """Add ``full_chars``, the length of ``full_description``, as required by the page texts table."""
    return df.withColumn("full_chars", length("full_description"))


def url_fills(df: DataFrame) -> DataFrame:
    """Return the distinct posting keys and non-null URLs to backfill."""
    return (
        df.filter(isnotnull("redirect_url"))
        .select(*POSTING_KEY, "redirect_url")
        .distinct()
    )


def create_tables(spark: SparkSession, location: str) -> Store:
    """Open the store for writing and create any missing tables. This is idempotent."""
    store = Store(spark, location)
    store.create(TABLES)
    return store


def open_store(spark: SparkSession, location: str) -> Store:
    """Open an existing store. Raise if there is none, so a mistyped path is not read as empty data."""
    store = Store(spark, location)
    if POSTINGS not in store.names:
        raise FileNotFoundError(f"no store at {location}")
    return store


def load_report_frames(store: Store) -> tuple[DataFrame, DataFrame]:
    """Load postings and tags with only the columns that reports need, skipping description text."""
    postings_df = store.postings(
        "id",
        "title",
        "company",
        "location",
        "search_query",
        "pulled_date",
        "posted_date",
    )
    return postings_df, store.skills().select("posting_id", "skill", "category")
