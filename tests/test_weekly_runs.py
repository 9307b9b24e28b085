"""Test two weekly runs against hand-computed results, and backfill against sequential runs."""

import random
from dataclasses import astuple
from datetime import datetime, timedelta

import pytest

from jobgauge.operators import dashboard
from jobgauge.operators.skew import BROADCAST_ROWS_CONF
from jobgauge.plans.enrichment import list_skipped_postings
from jobgauge.plans.ingest import LoadCounts
from jobgauge.plans.maintenance import register_existing_files, run_compaction
from jobgauge.plans.refresh import run_catch_up, run_weekly_refresh
from jobgauge.plans.reports import format_skill_report, run_dashboard, run_skill_report
from jobgauge.queries.inputs import read_vocabulary
from jobgauge.sources.feeds import table_path
from jobgauge.sources.store import QUARANTINE, create_tables, open_store
from tests.comparison import collect_sorted_rows
from tests.tables import (
    MONDAY,
    append_feed_file,
    make_long_page,
    read_rows,
    make_response,
)

NEXT_MONDAY = MONDAY + timedelta(7)
ANALYST_QUERY = {"query_ord": 0, "search_query": "entry level data analyst"}
ENGINEER_QUERY = {"query_ord": 2, "search_query": "entry level data engineer"}
INTERN_QUERY = {"query_ord": 4, "search_query": "data analyst intern"}


def make_advert(advert_id, company, description, url=None):
    company_field = {"display_name": company}
    return {
        "id": advert_id,
        "company": company_field,
        "description": description,
        "redirect_url": url,
    }


def make_snapshot(fetch_id, day, url, html, status=200):
    noon = datetime(day.year, day.month, day.day, 12)
    return {
        "fetch_id": fetch_id,
        "fetched_at": noon,
        "url": url,
        "html": html,
        "status": status,
    }


WEEKLY_INPUTS = {
    MONDAY: (
        [
            make_response(
                9,
                [
                    make_advert(101, "Acme", "SQL, Excel and Tableau"),
                    make_advert(102, "Acme", "Python and SQL", "u102"),
                    make_advert(103, None, "Friendly team", "u103"),
                ],
                **ANALYST_QUERY,
            ),
            make_response(
                1,
                [
                    make_advert(102, "Other", "Java", "u102b"),
                    make_advert(104, "Birch", "SQL Server and PySpark", "u104"),
                    make_advert(None, "Birch", None),
                ],
                **ENGINEER_QUERY,
            ),
            make_response(
                2, [make_advert(999, "Never", "Scala")], status=429, **INTERN_QUERY
            ),
        ],
        [
            make_snapshot(1, MONDAY, "u101", make_long_page("Kafka")),
            make_snapshot(2, MONDAY, "u102", make_long_page("Python, AWS")),
            make_snapshot(3, MONDAY, "u103", make_long_page("Julia"), status=403),
            make_snapshot(4, MONDAY, "u104", "Java"),
        ],
    ),
    NEXT_MONDAY: (
        [
            make_response(
                3,
                [
                    make_advert(101, "Acme", "Scala", "u101"),
                    make_advert(105, "Cedar", "Excel and R&D"),
                ],
                pulled_date=NEXT_MONDAY,
                **ANALYST_QUERY,
            ),
            make_response(
                4,
                [
                    make_advert(None, "Cedar", "Python"),
                    make_advert(106, "Acme", "Python"),
                ],
                pulled_date=NEXT_MONDAY,
                **INTERN_QUERY,
            ),
        ],
        [make_snapshot(5, NEXT_MONDAY, "u103", make_long_page("Docker"))],
    ),
}


def run_week(spark, base_dir, run_date, responses, snapshots, vocabulary=None):
    feeds = append_feed_file(base_dir, "search_responses", responses), append_feed_file(
        base_dir, "page_snapshots", snapshots
    )
    return run_weekly_refresh(
        spark, *feeds, str(base_dir / "store"), run_date, vocabulary
    )


def get_report_counters(report):
    total = report.ingest.total
    return (
        total.fetched,
        total.new_postings,
        *astuple(report.enrichment),
        *astuple(report.tagging),
    )


def read_store_contents(spark, location):
    store = open_store(spark, str(location))
    return (
        collect_sorted_rows(store.postings()),
        collect_sorted_rows(store.skills()),
        collect_sorted_rows(store.read(QUARANTINE)),
    )


@pytest.fixture(scope="module")
def two_weeks(spark, tmp_path_factory):
    """Run both weeks; return the base directory, both reports and the store contents after week 1."""
    base_dir = tmp_path_factory.mktemp("weeks")
    first_report = run_week(spark, base_dir, MONDAY, *WEEKLY_INPUTS[MONDAY])
    first_week_contents = read_store_contents(spark, base_dir / "store")
    return (
        base_dir,
        [
            first_report,
            run_week(spark, base_dir, NEXT_MONDAY, *WEEKLY_INPUTS[NEXT_MONDAY]),
        ],
        first_week_contents,
    )


@pytest.fixture
def store_location(two_weeks):
    return str(two_weeks[0] / "store")


def test_each_stage_reports_its_counts(two_weeks):
    first_report, second_report = two_weeks[1]
    assert get_report_counters(first_report) == (6, 5, 3, 1, 2, 4, 8, 3)
    assert get_report_counters(second_report) == (10, 2, 3, 2, 1, 3, 4, 3)
    assert first_report.ingest.per_search == {
        ANALYST_QUERY["search_query"]: LoadCounts(
            responses=1, fetched=3, new_postings=3
        ),
        ENGINEER_QUERY["search_query"]: LoadCounts(
            responses=1, fetched=3, new_postings=2
        ),
        INTERN_QUERY["search_query"]: LoadCounts(responses=1, failed=1),
    }
    assert (first_report.ingest.backfilled, second_report.ingest.backfilled) == (0, 1)


def test_deduplication_keeps_first_sighting_and_existing_tags(spark, store_location):
    store = open_store(spark, store_location)
    assert collect_sorted_rows(
        store.postings("id", "source_id", "company", "redirect_url")
    ) == [
        (1, "101", "Acme", "u101"),
        (2, "102", "Acme", "u102"),
        (3, "103", None, "u103"),
        (4, "104", "Birch", "u104"),
        (5, "None", "Birch", None),
        (6, "105", "Cedar", None),
        (7, "106", "Acme", None),
    ]
    expected = {
        1: ["Excel", "SQL", "Tableau"],
        2: ["AWS", "Python"],
        3: ["Docker"],
        4: ["SQL", "SQL Server", "Spark"],
        6: ["Excel", "R"],
        7: ["Python"],
    }
    tags = sorted(store.skills().select("posting_id", "skill").collect())
    assert tags == [
        (posting_id, skill)
        for posting_id, skills in expected.items()
        for skill in skills
    ]


def test_records_skipped_postings_and_quarantines_failed_responses(
    spark, store_location
):
    skipped_df = list_skipped_postings(spark, store_location)
    assert collect_sorted_rows(skipped_df) == [(4, "104", "u104", "too_short")]
    (quarantined,) = open_store(spark, store_location).read(QUARANTINE).collect()
    assert (quarantined.reason, quarantined.body) == (
        "http_error",
        WEEKLY_INPUTS[MONDAY][0][2]["body"],
    )


def test_run_without_new_data_leaves_store_files_unchanged(spark, two_weeks):
    base_dir = two_weeks[0]
    files_before = sorted((base_dir / "store").rglob("*"))
    run_week(spark, base_dir, NEXT_MONDAY + timedelta(7), *WEEKLY_INPUTS[MONDAY])
    assert sorted((base_dir / "store").rglob("*")) == files_before


@pytest.mark.parametrize("stage", [1, 2, 3], ids=["ingest", "enrichment", "tagging"])
def test_restart_after_failure_matches_uninterrupted_run(
    spark, two_weeks, tmp_path, stopping_at_commit, stage
):
    create_tables(spark, str(tmp_path / "store"))
    with stopping_at_commit(stage):
        run_week(spark, tmp_path, MONDAY, *WEEKLY_INPUTS[MONDAY])
    run_week(spark, tmp_path, MONDAY, [], [])
    assert read_store_contents(spark, tmp_path / "store") == two_weeks[2]


def test_compaction_preserves_store_contents(spark, store_location):
    contents_before = read_store_contents(spark, store_location)
    rows_written = run_compaction(spark, store_location)
    assert rows_written == {"postings": 1, "settled_postings": 6, "skills": 12}
    assert read_store_contents(spark, store_location) == contents_before
    store = open_store(spark, store_location)
    assert len(store.parts("postings")) == 1
    assert collect_sorted_rows(store.untagged_postings("source_id")) == [("None",)]


def test_dashboard_overwrites_previous_output(
    spark, store_location, location, tmp_path
):
    output_path = str(tmp_path / "dashboard")
    dashboard_tables = run_dashboard(spark, store_location, output_path, top_skills=2)
    cards = {row.role: row for row in dashboard_tables.read("cards").collect()}
    assert cards["All roles"][1:7] == (7, 3, 9, "Excel", True, "7")
    assert cards["All roles"][7:] == (7, 3, NEXT_MONDAY, "Jan 08, 2024")
    assert cards[ANALYST_QUERY["search_query"]][1:5] == (4, 2, 7, "Excel")

    def read_overall_rows(name):
        return collect_sorted_rows(
            dashboard_tables.read(name).filter("role = 'All roles'").drop("role")
        )

    assert read_overall_rows("top_companies") == [
        (1, "Acme", 3),
        (2, "Birch", 2),
        (3, "Cedar", 1),
    ]
    assert read_overall_rows("skill_demand") == [
        (1, "Excel", "Analysis", 2),
        (2, "Python", "Language", 2),
    ]
    assert ("Language", 5, 5 / 11) in read_overall_rows("category_share")
    expected_counts = {"role_options": 4, "role_skill_matrix": 27, "posting_trend": 4}
    assert {
        name: dashboard_tables.read(name).count() for name in expected_counts
    } == expected_counts

    create_tables(spark, location)
    empty_dashboard = run_dashboard(spark, location, output_path)
    assert [row.top_skill for row in empty_dashboard.read("cards").collect()] == ["—"]
    assert empty_dashboard.read("top_companies").isEmpty()


def test_unpivoted_wide_matrix_matches_long_format(spark, store_location):
    store = open_store(spark, store_location)
    tag_counts_df = dashboard.count_postings_by_tag(store.skills(), store.postings())
    wide_df = dashboard.role_skill_matrix_wide(tag_counts_df)
    assert wide_df.columns[2:] == sorted(wide_df.columns[2:])
    unpivoted_df = wide_df.unpivot(["role", "role_label"], None, "skill", "postings")
    assert collect_sorted_rows(unpivoted_df) == collect_sorted_rows(
        dashboard.role_skill_matrix(tag_counts_df)
    )


def test_skill_report_orders_sections_and_rankings(spark, store_location):
    lines = list(format_skill_report(run_skill_report(spark, store_location)))
    assert lines[:2] == ["# Most requested skills", "1. Excel (Analysis): 2"]
    start = lines.index("## ENTRY LEVEL DATA ANALYST")
    expected = [
        "1. Excel: 2",
        "2. AWS: 1",
        "3. Docker: 1",
        "4. Python: 1",
        "5. R: 1",
        "",
    ]
    assert lines[start + 1 : start + 7] == expected
    assert (
        start
        < lines.index("# Most requested skills by category")
        < lines.index("## Language")
    )


def test_backfill_matches_sequential_weekly_runs(
    spark, awkward_data, tmp_path, stopping_at_commit
):
    vocabulary = read_vocabulary(spark, awkward_data)
    responses = read_rows(awkward_data, "search_responses")
    snapshots = read_rows(awkward_data, "page_snapshots")
    run_dates = sorted({row["pulled_date"] for row in responses})
    weekly_path = tmp_path / "weekly"
    backfill_path = tmp_path / "at_once"
    for location in (weekly_path, backfill_path):
        files = [
            [table_path(awkward_data, name)] for name in ("job_postings", "job_skills")
        ]
        register_existing_files(spark, str(location), *files)

    expected = []
    for run_date in run_dates:
        run_responses = [row for row in responses if row["pulled_date"] == run_date]
        run_snapshots = [
            row for row in snapshots if row["fetched_at"].date() <= run_date
        ]
        run_dir = tmp_path / str(run_date)
        feeds = append_feed_file(
            run_dir, "search_responses", run_responses
        ), append_feed_file(run_dir, "page_snapshots", run_snapshots)
        report = run_weekly_refresh(
            spark, *feeds, str(weekly_path), run_date, vocabulary
        )
        expected.append((run_date, *get_report_counters(report)))

    def run_backfill(pull_dates):
        batch = [row for row in responses if row["pulled_date"] in pull_dates]
        responses_path = append_feed_file(tmp_path, "search_responses", batch)
        snapshots_path = table_path(awkward_data, "page_snapshots")
        return run_catch_up(
            spark, responses_path, snapshots_path, str(backfill_path), vocabulary
        ).collect()

    assert run_backfill(run_dates[:2]) == expected[:2]
    run_compaction(spark, str(backfill_path))
    with stopping_at_commit(published=True):
        run_backfill(run_dates[2:])
    assert run_backfill(run_dates[:1]) == expected
    assert read_store_contents(spark, backfill_path) == read_store_contents(
        spark, weekly_path
    )


@pytest.mark.parametrize("broadcast_rows", ["1000000", "60"])
def test_incremental_run_shuffles_only_pending_texts(
    spark, tmp_path, location, configure, shuffled_bytes, broadcast_rows
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_ROWS_CONF: broadcast_rows,
        }
    )
    rng, text_bytes = random.Random(0), 20_000

    def measure_shuffle_bytes(run_date, advert_ids, text_size):
        texts = {
            advert_id: f"SQL {rng.randbytes(text_size // 2).hex()}"
            for advert_id in advert_ids
        }
        adverts = [
            make_advert(advert_id, None, text, f"u{advert_id}")
            for advert_id, text in texts.items()
        ]
        snapshots = [
            make_snapshot(advert_id, run_date, f"u{advert_id}", make_long_page(text))
            for advert_id, text in texts.items()
        ]
        responses_path = append_feed_file(
            tmp_path / str(run_date),
            "search_responses",
            [make_response(advert_ids[0], adverts)],
        )
        bytes_before = shuffled_bytes()
        report = run_weekly_refresh(
            spark,
            responses_path,
            append_feed_file(tmp_path, "page_snapshots", snapshots),
            location,
            run_date,
        )
        assert (
            report.tagging.postings_tagged
            == report.enrichment.enriched
            == len(advert_ids)
        )
        return shuffled_bytes() - bytes_before

    assert measure_shuffle_bytes(MONDAY, range(200), text_bytes) > 200 * text_bytes
    assert measure_shuffle_bytes(NEXT_MONDAY, range(200, 270), 0) < 20 * text_bytes


def test_backfill_ingests_late_responses_without_repeating_completed_run(
    spark, tmp_path, location
):
    snapshots_path = append_feed_file(tmp_path, "page_snapshots", [])
    responses_path = append_feed_file(
        tmp_path, "search_responses", [make_response(1, [make_advert(1, None, "SQL")])]
    )
    (first_run,) = run_catch_up(
        spark, responses_path, snapshots_path, location
    ).collect()
    late_responses = [
        make_response(2, [make_advert(2, None, "Excel")]),
        make_response(3, [], status=503),
    ]
    on_time_response = make_response(
        4, [make_advert(4, None, "Python")], pulled_date=NEXT_MONDAY
    )
    append_feed_file(tmp_path, "search_responses", [*late_responses, on_time_response])
    assert (
        run_catch_up(spark, responses_path, snapshots_path, location).first()
        == first_run
    )

    store = open_store(spark, location)
    tag_rows = collect_sorted_rows(
        store.run_tags().select("source_id", "extracted_date")
    )
    assert tag_rows == [("1", MONDAY), ("2", NEXT_MONDAY), ("4", NEXT_MONDAY)]
    assert collect_sorted_rows(store.read(QUARANTINE).select("response_id")) == [(3,)]
    run_catch_up(spark, responses_path, snapshots_path, location)
    assert open_store(spark, location).version == store.version
