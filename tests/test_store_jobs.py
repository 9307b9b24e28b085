"""Tests for the store contents after individual jobs, including interrupted runs and reruns."""

from datetime import date, datetime

import pytest

from jobgauge.plans.enrichment import run_description_updates, run_enrichment
from jobgauge.plans.ingest import (
    LoadCounts,
    run_ingest,
    run_upsert,
    run_url_backfill,
    run_validation,
)
from jobgauge.plans.maintenance import (
    MigrationReport,
    register_existing_files,
    run_compaction,
    run_migration,
)
from jobgauge.plans.refresh import run_catch_up
from jobgauge.plans.reports import run_keyword_filter
from jobgauge.plans.tagging import (
    TaggingReport,
    append_skills,
    run_retagging,
    run_skill_batches,
    run_tag_repair,
    run_tagging,
)
from jobgauge.sources.store import (
    LEGACY_SCHEMA_POSTINGS,
    QUARANTINE,
    REMOVED_TAGS,
    open_store,
)
from jobgauge.streaming.store_feeds import page_stream
from jobgauge.vocabulary import Skill, Vocabulary
from tests.comparison import collect_sorted_rows
from tests.tables import (
    MONDAY,
    make_df,
    append_feed_file,
    make_long_page,
    make_response,
)

POSTINGS = [
    {
        "id": 5,
        "source_id": "a",
        "title": "Lead",
        "description": "SQL",
        "full_description": "Rust",
    },
    {
        "id": 9,
        "source_id": "b",
        "title": "Leadership",
        "description": "SQL",
        "redirect_url": "",
    },
]
EXISTING_TAG = {
    "posting_id": 5,
    "skill": "SQL",
    "category": "Language",
    "extracted_date": MONDAY,
}


@pytest.fixture
def stored(spark, tmp_path, location):
    """Seed the store and return a function that reads the given columns of its current postings."""
    postings_path = append_feed_file(tmp_path, "job_postings", POSTINGS)
    register_existing_files(
        spark,
        location,
        [postings_path],
        [append_feed_file(tmp_path, "job_skills", [EXISTING_TAG])],
    )
    return lambda *columns: collect_sorted_rows(
        open_store(spark, location).postings(*columns)
    )


def read_stored_tags(spark, location):
    return collect_sorted_rows(
        open_store(spark, location).skills().select("posting_id", "skill")
    )


def test_migration_adds_columns_once_and_preserves_all_rows(
    spark, stored, tmp_path, location
):
    legacy_rows = [
        {"id": 5, "source_id": "x", "pulled_date": day}
        for day in ("2023-11-30", "2023-11-31")
    ]
    legacy_paths = [append_feed_file(tmp_path, "legacy_postings", legacy_rows)]
    register_existing_files(spark, location, legacy_paths)
    rows_before = stored()

    added_columns = ["full_description", "redirect_url"]
    assert run_migration(spark, location, legacy_paths) == MigrationReport(
        added_columns, 4
    )
    store = open_store(spark, location)
    assert stored() == rows_before and store.parts(LEGACY_SCHEMA_POSTINGS) == []
    assert stored("source_id", "pulled_date")[2:] == [
        ("x", None),
        ("x", date(2023, 11, 30)),
    ]

    assert run_migration(spark, location, legacy_paths) == MigrationReport([], 4)
    assert open_store(spark, location).version == store.version


@pytest.mark.parametrize("enrich", [run_enrichment, page_stream, None])
def test_postings_with_duplicate_ids_keep_their_own_url_and_description(
    spark, tmp_path, location, enrich
):
    legacy_path = str(tmp_path / "legacy")
    legacy_rows = [{"id": 1, "source_id": source_id} for source_id in ("old", "mute")]
    make_df(spark, "legacy_postings", legacy_rows).write.parquet(legacy_path)
    current_path = append_feed_file(
        tmp_path, "job_postings", [{"id": 1, "source_id": "new"}]
    )
    run_migration(spark, location, [legacy_path, current_path])

    adverts = [
        {"id": source_id, "redirect_url": f"to-{source_id}"}
        for source_id in ("old", "new")
    ]
    responses = append_feed_file(
        tmp_path, "search_responses", [make_response(1, adverts)]
    )
    success_fields = {"fetched_at": datetime(2023, 12, 31), "status": 200}
    fetches = [
        {
            "fetch_id": fetch_id,
            "url": f"to-{source_id}",
            "html": make_long_page(source_id),
            **success_fields,
        }
        for fetch_id, source_id in enumerate(["old", "new"])
    ]
    snapshots = append_feed_file(tmp_path, "page_snapshots", fetches)
    if enrich:
        run_ingest(spark, responses, location)
        enrich(spark, snapshots, location)
    else:
        run_catch_up(spark, responses, snapshots, location)

    def read_postings():
        postings = open_store(spark, location).postings()
        return collect_sorted_rows(
            postings.selectExpr(
                "source_id", "redirect_url", "left(full_description, 3)"
            )
        )

    expected = [
        ("mute", None, None),
        ("new", "to-new", "new"),
        ("old", "to-old", "old"),
    ]
    assert read_postings() == expected
    run_compaction(spark, location)
    assert read_postings() == expected


def test_partitioned_files_can_be_registered(spark, tmp_path, location):
    postings_path = str(tmp_path / "postings")
    tags_path = str(tmp_path / "tags")
    dated_rows = [row | {"pulled_date": MONDAY} for row in POSTINGS]
    make_df(spark, "job_postings", dated_rows).write.partitionBy("pulled_date").parquet(
        postings_path
    )
    make_df(spark, "job_skills", [EXISTING_TAG]).write.partitionBy("skill").parquet(
        tags_path
    )
    register_existing_files(spark, location, [postings_path], [tags_path])
    run_tagging(spark, location, MONDAY)
    assert read_stored_tags(spark, location) == [(5, "SQL"), (9, "SQL")]


def test_upsert_preserves_ids_and_descriptions_and_assigns_new_ids(
    spark, stored, tmp_path, location
):
    sightings = [
        ("c", None),
        ("b", "ignored"),
        ("a", "first"),
        ("a", "second"),
        ("c", "late"),
    ]
    rows = [
        {
            "sighting_id": sighting_id,
            "source_id": source_id,
            "redirect_url": url,
            "pulled_date": MONDAY,
        }
        for sighting_id, (source_id, url) in enumerate(sightings)
    ]
    feed = append_feed_file(tmp_path, "sightings", rows)
    expected = [(10, "c", "late", None), (5, "a", "first", "Rust"), (9, "b", "", None)]
    for expected_counts in [(1, 1), (0, 0)]:
        report = run_upsert(spark, feed, location)
        assert (report.inserted, report.backfilled) == expected_counts
        assert stored("id", "source_id", "redirect_url", "full_description") == expected


def test_last_used_id_does_not_rescan_data_files(spark, stored, tmp_path, location):
    feed = append_feed_file(
        tmp_path, "sightings", [{"sighting_id": 1, "source_id": "c"}]
    )
    run_upsert(spark, feed, location)
    for table in ("job_postings", "job_skills"):
        (tmp_path / f"{table}.parquet" / "000.parquet").write_text(
            "corrupted for the test"
        )
    assert open_store(spark, location).last_used_id() == 10


def test_sighting_without_source_id_is_inserted_once(spark, stored, tmp_path, location):
    for sighting_ids, expected_inserts in [([1, 2, 2], 2), ([2, 3], 1)]:
        rows = [
            {"sighting_id": sighting_id, "pulled_date": MONDAY}
            for sighting_id in sighting_ids
        ]
        assert (
            run_upsert(
                spark, append_feed_file(tmp_path, "sightings", rows), location
            ).inserted
            == expected_inserts
        )
    assert len(stored("id")) == 5


def test_backfill_writes_urls_and_inserts_nothing(spark, stored, tmp_path, location):
    rows = [
        {
            "sighting_id": sighting_id,
            "source_id": source_id,
            "redirect_url": "u",
            "pulled_date": MONDAY,
        }
        for sighting_id, source_id in enumerate("abc")
    ]
    run_url_backfill(spark, append_feed_file(tmp_path, "sightings", rows), location)
    assert stored("id", "title", "redirect_url") == [
        (5, "Lead", "u"),
        (9, "Leadership", ""),
    ]


def test_description_updates_can_set_null_and_are_idempotent(
    spark, stored, tmp_path, location
):
    rows = [
        {"update_id": 1, "posting_id": 5, "full_description": "earlier"},
        {"update_id": 2, "posting_id": 5, "full_description": None},
        {"update_id": 3, "posting_id": 9, "full_description": "new"},
        {"update_id": 4, "posting_id": 10, "full_description": "for nobody"},
    ]
    feed = append_feed_file(tmp_path, "description_updates", rows)
    for _ in range(2):
        assert run_description_updates(spark, feed, location) == 2
    new_sighting = {"sighting_id": 1, "source_id": "c", "pulled_date": MONDAY}
    run_upsert(spark, append_feed_file(tmp_path, "sightings", [new_sighting]), location)
    assert stored("id", "full_description") == [(10, None), (5, None), (9, "new")]
    pending_df = open_store(spark, location).postings_without_page()
    assert collect_sorted_rows(pending_df.drop("source_id")) == [(10, None), (5, None)]


def test_only_accepted_skill_batches_are_stored_exactly_once(
    spark, stored, tmp_path, location
):
    id_pairs = [(1, 5), (1, 5), (1, None), (2, 9), (2, 404)]
    rows = [
        {"batch_id": batch_id, "posting_id": posting_id, "skill": "R"}
        for batch_id, posting_id in id_pairs
    ]
    feed = append_feed_file(tmp_path, "skill_batches", rows)
    for expected_batch_ids in ([1, 2], [2]):
        validation_df = run_skill_batches(spark, feed, location)
        assert (
            sorted(row.batch_id for row in validation_df.collect())
            == expected_batch_ids
        )
        assert read_stored_tags(spark, location) == [
            (5, "R"),
            (5, "R"),
            (5, "SQL"),
            (None, "R"),
        ]


def test_append_skills_rejects_unknown_posting_id(spark, stored, location):
    store = open_store(spark, location)
    with pytest.raises(ValueError, match="404"):
        append_skills(
            store, make_df(spark, "job_skills", [EXISTING_TAG, {"posting_id": 404}])
        )
    assert append_skills(store, make_df(spark, "job_skills", [])) == 0
    assert append_skills(store, make_df(spark, "job_skills", [EXISTING_TAG])) == 1
    assert read_stored_tags(spark, location) == [(5, "SQL"), (5, "SQL")]


def test_retagging_replaces_vocabulary_and_tags_atomically(
    spark, stored, tmp_path, location, stopping_at_commit
):
    edits = [
        {"skill": "Rust", "category": "Language", "aliases": ["rust"]},
        {"skill": "SQL", "category": "Language", "aliases": []},
    ]
    feed = append_feed_file(tmp_path, "vocabulary_edits", edits)
    with stopping_at_commit():
        run_retagging(spark, feed, location, MONDAY)
    assert "SQL" in open_store(spark, location).vocabulary().names
    assert read_stored_tags(spark, location) == [(5, "SQL")]

    changes = run_retagging(spark, feed, location, MONDAY)
    assert collect_sorted_rows(changes) == [
        (5, "Rust", "added", "Language"),
        (5, "SQL", "removed", None),
    ]
    assert run_tagging(spark, location, MONDAY) == TaggingReport(1, 0, 0)
    assert read_stored_tags(spark, location) == [(5, "Rust")]


def test_posting_is_pending_when_its_tags_are_removed_after_compaction(
    spark, stored, tmp_path, location
):
    run_compaction(spark, location)
    run_retagging(
        spark, append_feed_file(tmp_path, "vocabulary_edits", []), location, MONDAY
    )
    assert read_stored_tags(spark, location) == [(9, "SQL")]
    run_tagging(
        spark, location, MONDAY, Vocabulary([Skill("Rust", "Language", ["rust"])])
    )
    assert read_stored_tags(spark, location) == [(5, "Rust"), (9, "SQL")]
    assert stored("id") == [(5,), (9,)]


def test_tag_repair_removes_each_row_once_across_restarts(
    spark, stored, location, stopping_at_commit
):
    append_skills(
        open_store(spark, location), make_df(spark, "job_skills", [EXISTING_TAG, {}])
    )
    for published in (False, True):
        with stopping_at_commit(published=published):
            run_tag_repair(spark, location)
    assert collect_sorted_rows(run_tag_repair(spark, location)) == [
        (*EXISTING_TAG.values(), "kept")
    ]
    removed_df = open_store(spark, location).read(REMOVED_TAGS)
    assert collect_sorted_rows(removed_df.select("outcome")) == [
        ("incomplete",),
        ("repeated",),
    ]


def test_failed_response_is_quarantined_once(spark, tmp_path, location):
    # The truncated body is synthetic.
    rows = [
        make_response(1, [{}]),
        make_response(2, [], body="{"),
        make_response(3, [], status=None, body=None),
    ]
    for _ in range(2):
        run_validation(
            spark, append_feed_file(tmp_path, "search_responses", rows), location
        )
    quarantined_df = (
        open_store(spark, location)
        .read(QUARANTINE)
        .select("response_id", "reason", "body")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "malformed", "{"),
        (3, "no_reply", None),
    ]


def test_ingest_stores_all_adverts_from_accepted_response(spark, tmp_path, location):
    # Both bodies are synthetic: one has a duplicate JSON key, the other is deliberately malformed.
    duplicate_key_body = (
        '{"results":[{"id":1,"company":{"display_name":"A","x":1,"x":2}},{"id":2}]}'
    )
    malformed_body = '{"results":[{"id":3}]}],"x":[1'
    rows = [
        make_response(1, [], body=duplicate_key_body),
        make_response(2, [], body=malformed_body),
    ]
    report = run_ingest(
        spark.newSession(),
        append_feed_file(tmp_path, "search_responses", rows),
        location,
    )
    assert report.total == LoadCounts(responses=2, failed=1, fetched=2, new_postings=2)
    store = open_store(spark, location)
    assert collect_sorted_rows(store.postings("source_id", "company")) == [
        ("1", "A"),
        ("2", None),
    ]
    assert collect_sorted_rows(store.read(QUARANTINE).select("body")) == [
        (malformed_body,)
    ]


def test_keyword_filter_writes_kept_and_excluded_postings_to_separate_tables(
    spark, stored, tmp_path, location
):
    keywords = append_feed_file(tmp_path, "excluded_keywords", [{"keyword": "lead"}])
    output_tables = run_keyword_filter(
        spark, keywords, location, str(tmp_path / "filtered")
    )
    assert collect_sorted_rows(
        output_tables.read("kept").select("id", "description")
    ) == [(9, "SQL")]
    assert collect_sorted_rows(
        output_tables.read("excluded").select("id", "keywords")
    ) == [(5, "lead")]
