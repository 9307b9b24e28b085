"""Test query edge cases against hand-computed results: ties, nulls, missed weeks and inclusive bounds."""

import tempfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from jobgauge.queries import get_catalog
from tests.comparison import assert_same_rows
from tests.tables import MONDAY, write_data_folder

VOCABULARY = [
    {"skill": "SQL", "ord": 0, "category": "Language", "aliases": ["sql"]},
    {"skill": "R", "ord": 1, "category": "Language", "aliases": ["r"]},
    {"skill": "Go", "ord": 2, "category": "Language", "aliases": [r"go\s+lang"]},
]


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_posting(skills="", **columns) -> dict:
    """Build a posting; each character or list item in ``skills`` becomes one tag row."""
    return {"skills": skills, **columns}


def make_salary_range(salary_min, salary_max=None) -> dict:
    return {"salary_min": salary_min, "salary_max": salary_max or salary_min}


def make_sightings(*rows) -> list[dict]:
    """Build sightings from ``(source_id, day_offset[, columns])`` tuples in arrival order.

    The first sighting is appended again to simulate a duplicate delivery.
    """
    sightings = [
        {
            "sighting_id": sighting_id,
            "source_id": source_id,
            "pulled_date": day(offset),
            **dict(*extra_columns),
        }
        for sighting_id, (source_id, offset, *extra_columns) in enumerate(rows)
    ]
    return [*sightings, sightings[0]]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, postings=(), **tables):
        posting_rows = [
            {"id": posting_id, "source_id": str(posting_id), **row}
            for posting_id, row in enumerate(postings)
        ]
        tags = [
            {"posting_id": row["id"], "skill": skill}
            for row in posting_rows
            for skill in row["skills"]
        ]
        orphan_tag = {"posting_id": -1, "skill": "A"}
        input_tables = {
            "job_postings": posting_rows,
            "job_skills": [*tags, orphan_tag],
            **tables,
        }
        data_dir = write_data_folder(
            Path(tempfile.mkdtemp(dir=tmp_path)),
            skill_vocabulary=VOCABULARY,
            **input_tables,
        )
        assert_same_rows(
            get_catalog()[query_name].run(spark, data_dir).collect(), expected
        )

    return assert_query_result


def test_weekly_demand_compares_across_missed_week(check):
    postings = [
        make_posting("AAB", pulled_date=day(0)),
        make_posting("A", pulled_date=day(6)),
        make_posting([None], pulled_date=day(7)),
        make_posting("B", pulled_date=day(14)),
        make_posting("C"),
    ]
    expected = [
        (day(0), "A", 2, 2, 1.0, None, None),
        (day(0), "B", 1, 2, 0.5, None, None),
        (day(14), "A", 0, 1, 0.0, -2, -1.0),
        (day(14), "B", 1, 1, 1.0, 0, 0.5),
    ]
    check("weekly_skill_demand", expected, postings)


def test_forecast_uses_calendar_weeks_and_clamps_share_between_0_and_1(check):
    early_postings = [make_posting("A", pulled_date=day(0))]
    later_postings = [make_posting(skill, pulled_date=day(16)) for skill in "AB"]
    share_by_week = dict(zip(map(day, (21, 28, 35, 42)), (0.25, 0.0, 0.0, 0.0)))
    expected = [("A", week, -0.25, share) for week, share in share_by_week.items()]
    expected += [("B", week, 0.25, 1 - share) for week, share in share_by_week.items()]
    check("forecast_skill_demand", expected, early_postings + later_postings)
    check("forecast_skill_demand", [], later_postings)


def test_rising_skills_use_two_periods_of_exactly_84_days(check):
    skills_and_offsets = [("", 0), ("BA", -83), ("C", -84), ("ABC", -167), ("D", -168)]
    expected = [
        ("A", 1, 1, 1, 1.0, 0.5, 0.5),
        ("B", 2, 1, 1, 1.0, 0.5, 0.5),
        ("C", 3, 0, 2, 0.0, 1.0, -1.0),
    ]
    check(
        "rising_skills",
        expected,
        [
            make_posting(skills, pulled_date=day(offset))
            for skills, offset in skills_and_offsets
        ],
    )


def test_momentum_reports_previous_rank_outside_top_ten_but_not_across_empty_month(
    check,
):
    january, february, april = (date(2024, month, 1) for month in (1, 2, 4))
    companies = ["", *"ABCDEFGHI", "a"]
    postings = [
        make_posting(company=name, pulled_date=day(30)) for name in [*companies, None]
    ]
    postings += [
        make_posting(company="a", pulled_date=pulled_date)
        for pulled_date in (february, february, april, None)
    ]
    expected = [
        (january, rank, name, 1, 0, None) for rank, name in enumerate(companies[:10], 1)
    ]
    expected += [(february, 1, "a", 2, 1, 11), (april, 1, "a", 1, 0, None)]
    check("company_hiring_momentum", expected, postings)


def test_cube_subtotals_count_distinct_postings(check):
    dimensions = {"pulled_date": day(9), "search_query": "x"}
    postings = [
        make_posting("AB", **dimensions),
        make_posting("A", company="", **dimensions),
    ]
    postings += [make_posting("C"), make_posting(**dimensions)]
    expected = [
        (month, role, *cell)
        for month in (MONDAY, None)
        for role in ("x", None)
        for cell in [("A", 2, 1), ("B", 1, 0), (None, 2, 1)]
    ]
    check("market_cube", expected, postings)


def test_locations_are_normalized_before_ranking(check):
    postings = [make_posting(location=" New\xa0 York", search_query="x")]
    postings += [
        make_posting(location=location)
        for location in ("new york", "Bath", "Ayr", " ", None)
    ]
    expected = [
        ("All roles", "new york", 1, 2, 0.5, 0.5, 0.375),
        ("All roles", "ayr", 2, 1, 0.25, 0.75, 0.375),
        ("All roles", "bath", 3, 1, 0.25, 1.0, 0.375),
        ("x", "new york", 1, 1, 1.0, 1.0, 1.0),
    ]
    check("geographic_concentration", expected, postings)


def test_region_is_parsed_after_last_comma(check):
    skills_and_locations = [
        ("AB", "Ayr, West,  NORTH"),
        ("B", "north"),
        ("B", "Rye, South"),
        ("A", "Rye, "),
    ]
    postings = [
        make_posting(skills, location=location)
        for skills, location in [*skills_and_locations, ("", "South")]
    ]
    expected = [
        ("north", "A", 1, 2, 1.5),
        ("north", "B", 2, 2, 1.0),
        ("south", "B", 1, 1, 1.0),
    ]
    check("regional_skill_specialties", expected, postings)


def test_salary_bounds_are_inclusive_and_quartiles_interpolate(check):
    valid_salaries = [
        make_salary_range(10_000),
        make_salary_range(10_000),
        make_salary_range(40_000, 20_000),
        make_salary_range(500_000),
    ]
    invalid_salaries = [
        make_salary_range(9_999, 50_000),
        make_salary_range(50_000, 500_001),
        {"salary_max": 50_000},
    ]
    postings = [make_posting(**salary) for salary in valid_salaries] + [
        make_posting(search_query="x", **salary) for salary in invalid_salaries
    ]
    expected = [
        ("All roles", 7, 4, 137_500.0, 10_000.0, 20_000.0, 147_500.0),
        ("x", 3, 0, None, None, None, None),
    ]
    check("salary_by_role", expected, postings)


def test_salary_premium_requires_five_postings_with_and_without_skill(check):
    higher_paid = [
        make_posting(skills, search_query="x", **make_salary_range(60_000))
        for skills in ["AAC", *["ABC"] * 4]
    ]
    lower_paid = [
        make_posting(skills, search_query="x", **make_salary_range(40_000))
        for skills in ["", *"CCCCC"]
    ]
    check(
        "skill_salary_premium",
        [("x", "A", 5, 5, 60_000.0, 40_000.0, 1.5)],
        higher_paid + lower_paid,
    )


def test_repost_matching_is_transitive_and_ignores_empty_keys(check):
    text_fields = {"company": "c", "title": "t"}
    url_fields = {"redirect_url": "u", "location": "l"}
    postings = [
        make_posting(**url_fields),
        make_posting(**url_fields, **text_fields, description="d", pulled_date=day(7)),
        make_posting(**text_fields, description="d", pulled_date=day(0)),
        *[make_posting(**text_fields, description="", redirect_url="u")] * 2,
    ]
    expected = [(posting_id, 0, 3, day(0)) for posting_id in range(3)] + [
        (3, 3, 1, None),
        (4, 4, 1, None),
    ]
    check("repost_groups", expected, postings)


def test_time_on_market_uses_posted_date_of_first_ingested_sighting(check):
    sightings = make_sightings(
        ("a", 7, {"posted_date": "2024-01-02T23:30:00-08:00"}),
        ("a", 0, {"posted_date": "2023-01-01"}),
        ("b", 14, {"posted_date": "2024-02-30"}),
        ("None", 14),
    )
    expected = [("a", day(1), day(0), day(7), 2, -1, 6, False)]
    expected += [("b", None, day(14), day(14), 1, None, None, True)]
    check("time_on_market", expected, sightings=sightings)


def test_advert_unseen_for_exactly_14_days_is_not_closed(check):
    rows = [("a", 5), ("b", 6), ("c", 0), ("c", 5), ("d", 0), ("d", 7)]
    role = {"search_query": "x"}
    sightings = make_sightings(
        *[(*row, role) for row in rows], ("e", 0), ("e", 1, role), (None, 20)
    )
    expected = [
        ("x", 0, 4, 1, 1, 0.75),
        ("x", 5, 2, 1, 0, 0.375),
        ("x", 7, 1, 0, 1, 0.375),
    ]
    check("listing_survival", expected, sightings=sightings)


def test_missed_pull_does_not_count_as_churn(check):
    sightings = make_sightings(
        ("a", 0), ("None", 7), ("a", 14), ("c", 14), ("b", 21), ("b", 6)
    )
    expected = [
        (day(0), 2, 2, 0, 0, 0),
        (day(14), 2, 1, 1, 0, 1),
        (day(21), 1, 0, 0, 1, 2),
    ]
    check("weekly_market_churn", expected, sightings=sightings)


def test_overlap_attributes_advert_to_first_non_null_query(check):
    rows = [
        ("a", None),
        ("a", "y"),
        ("a", "x"),
        ("b", "x"),
        ("None", "x"),
        ("None", "y"),
    ]
    sightings = make_sightings(
        *[(source_id, 0, {"search_query": role}) for source_id, role in rows]
    )
    expected = [("x", "x", 2, 1.0, 1), ("x", "y", 1, 0.5, 0)]
    expected += [("y", "x", 1, 0.5, 1), ("y", "y", 1, 1.0, 1)]
    check("query_overlap", expected, sightings=sightings)


def test_late_arriving_sighting_splits_history_version(check):
    with_title = {"title": "t"}
    sightings = make_sightings(
        ("a", 0, with_title), ("a", 14, with_title), ("a", 21, with_title), ("a", 0)
    )
    expected = [
        ("a", 1, "t", None, None, None, day(0), day(0), 1),
        ("a", 2, None, None, None, None, day(0), day(14), 1),
        ("a", 3, "t", None, None, None, day(14), None, 2),
    ]
    check("advert_change_history", expected, sightings=sightings)


def test_as_of_join_includes_snapshots_through_end_of_sighting_day(check):
    end_of_day = datetime(2024, 1, 1, 23, 59, 59)
    midnight = datetime(2024, 1, 2)
    fetches = [
        (end_of_day, 200),
        (end_of_day, 399),
        (end_of_day, 400),
        (end_of_day, None),
        (midnight, 600),
    ]
    snapshots = [
        {"fetch_id": fetch_id, "url": "u", "fetched_at": fetched_at, "status": status}
        for fetch_id, (fetched_at, status) in enumerate(fetches)
    ]
    rows_with_url = [
        ("a", offset, {"redirect_url": url})
        for offset, url in [(0, "u"), (7, "u"), (-1, "u")]
    ]
    expected = [(0, 1, 0), (1, 4, 6), (2, None, None), (3, None, None)]
    sightings = make_sightings(*rows_with_url, ("a", 7))
    check(
        "page_as_of_sighting", expected, sightings=sightings, page_snapshots=snapshots
    )


def test_cooccurrence_orders_pairs_by_code_point(check):
    postings = [make_posting(skills) for skills in ("aBB", "a", "C", "C", [None])]
    check("skill_cooccurrence", [("B", "a", 1, 1.0, 0.5, 2.0)], postings)


def test_frequent_skill_set_thresholds_are_inclusive(check):
    postings = (
        [make_posting("ABCD")] * 4 + [make_posting("ABC")] + [make_posting("E")] * 995
    )
    expected = [(pair, 2, 5, 0.005) for pair in ("A|B", "A|C", "B|C")] + [
        ("A|B|C", 3, 5, 0.005)
    ]
    check("skill_bundles", expected, postings)
    check("skill_bundles", [], [*postings, make_posting("E")])


def test_company_profile_is_limited_to_five_skills_despite_ties(check):
    postings = [make_posting(skills, company="") for skills in ("aEDCBz", "zz", "")] + [
        make_posting("A")
    ]
    expected = [("", rank, skill, 1, 0.5) for rank, skill in enumerate("BCDE", 2)]
    check("company_skill_profiles", [("", 1, "z", 2, 1.0), *expected], postings)


def test_usable_page_requires_at_least_200_characters(check):
    fetches = [
        ("http://A.example:80/x", 200, f"<b>{'é' * 200}</b>"),
        ("http://a.example?x", 200, f"{'é' * 199}<script>more</script>"),
        ("http://a.example?x", 599, "x" * 300),
        ("http://a.example", None, "x" * 300),
        ("a.example/x", 200, None),
    ]
    snapshots = [
        {"fetch_id": fetch_id, "url": url, "status": status, "html": html}
        for fetch_id, (url, status, html) in enumerate(fetches)
    ]
    expected = [("a.example", 4, 3, 1, 1, 1, 1, 0.25), (None, 1, 1, 0, 0, 1, 0, 0.0)]
    check("host_fetch_outcomes", expected, page_snapshots=snapshots * 2)


def test_integrity_audit_flags_each_violation_independently(check):
    valid_tag = {
        "posting_id": 0,
        "skill": "SQL",
        "category": "Language",
        "extracted_date": MONDAY,
    }
    overrides = [
        {},
        {"posting_id": 9},
        {"skill": "sql"},
        {"skill": "Go", "category": "Game"},
    ]
    overrides += [
        {"skill": "R"},
        {"skill": "R", "category": None},
        *[{"posting_id": None}] * 2,
    ]
    expected = [
        (9, "SQL", 1, True, False, False, False, False),
        (None, "SQL", 2, False, True, False, False, False),
        (0, "R", 2, False, True, True, False, False),
        (0, "sql", 1, False, False, False, True, False),
        (0, "Go", 1, False, False, False, False, True),
    ]
    tags = [valid_tag | override for override in overrides]
    check("store_integrity_audit", expected, [make_posting()], job_skills=tags)


def test_coverage_funnel_counts_empty_strings_and_null_skill_tags(check):
    postings = [
        make_posting([None], redirect_url="", full_description=""),
        make_posting("AA", description=""),
        make_posting(),
        make_posting(),
        make_posting(pulled_date=MONDAY, search_query="x"),
    ]
    expected = [(None, None, 4, 1, 1, 2, 2, 0.5), (MONDAY, "x", 1, 0, 0, 0, 0, 0.0)]
    check("coverage_funnel", expected, postings)


def test_missed_page_skills_are_counted_only_for_tagged_postings(check):
    postings = [
        make_posting(["SQL"], description="sql", full_description="SQL and R&D"),
        make_posting(description="", full_description="R"),
        make_posting([None], description="R", full_description="mysql, résumé"),
        make_posting(description="sql"),
    ]
    expected = [("SQL", 0, 0, 1, 0), ("R", 1, 2, 0, 1), ("Go", 0, 0, 0, 0)]
    check("enrichment_skill_gain", expected, postings)


def test_candidate_term_must_be_within_two_words_of_skill_in_five_postings(check):
    postings = [make_posting(description="far Duck on SQL or lang far")] * 5
    postings += [make_posting(description="rarer sql")] * 4
    postings += [make_posting(description="duck sql", full_description="duck")] * 5
    check(
        "candidate_skill_terms",
        [("lang", 1, 5, 5, 1.0), ("duck", 2, 10, 5, 0.5)],
        postings,
    )


def test_role_without_postings_still_returns_kpis_header_and_matrix(check):
    metrics = [("kpi", name, None, 0) for name in ("postings", "companies", "skills")]
    metrics += [("kpi", "top_skill", "—", None)]
    metrics += [("header", "last_pull_label", "Jan 01, 2024", None)]
    metrics += [("header", name, None, 1) for name in ("total_postings", "role_types")]
    metrics += [("matrix", "x", "A", 1)]
    expected = [(*labels, None, value, None) for *labels, value in metrics]
    check(
        "role_dashboard",
        expected,
        [make_posting("A", search_query="x", pulled_date=MONDAY)],
    )


def test_excluded_posting_links_reposts_but_contributes_no_values(check):
    text_fields = {"company": "c", "description": "d"}
    url_fields = {"redirect_url": "u", "location": "A, B"}
    postings = [
        make_posting(
            "X", **url_fields, **text_fields, title="Senior clerk", pulled_date=day(0)
        ),
        make_posting(
            "B",
            **url_fields,
            **text_fields,
            title="<b>Clerk</b>",
            **make_salary_range(20_000),
        ),
        make_posting(
            "A",
            **text_fields,
            title="<b>Clerk</b>",
            pulled_date=day(7),
            **make_salary_range(30_000),
        ),
        make_posting(**url_fields, **make_salary_range(12)),
    ]
    expected = [(1, 3, None, "clerk", "c", "a", "b", day(7), day(7), 30_000.0, "A|B")]
    check(
        "publish_vacancies",
        expected,
        postings,
        excluded_keywords=[{"keyword": "senior"}],
    )


def test_fetch_plan_prioritizes_unattempted_urls(check):
    urls = ["http://h/tried"] * 3 + ["http://H/z"] * 2 + ["http://H/a", "h/no-scheme"]
    failed_fetch = {
        "fetch_id": 1,
        "url": urls[0],
        "fetched_at": datetime(2024, 1, 1, 23),
        "status": 403,
    }
    expected = [
        ("http://H/z", "h", 2, 0, None, 1, 0.0),
        ("http://H/a", "h", 1, 0, None, 2, 1.5),
        ("http://h/tried", "h", 3, 1, MONDAY, 3, 3.0),
        ("h/no-scheme", None, 1, 0, None, None, None),
    ]
    postings = [make_posting(redirect_url=url) for url in urls]
    check("plan_page_fetches", expected, postings, page_snapshots=[failed_fetch] * 2)


def test_pull_at_exactly_half_or_twice_baseline_is_not_flagged(check):
    size_by_offset = {0: 4, 14: 2, 21: 6, 28: 1, 35: 7}
    rows = [
        ("a", offset, {"search_query": "x"})
        for offset, size in size_by_offset.items()
        for _ in range(size)
    ]
    weeks = [
        (0, 4, None, "first"),
        (7, 0, 4.0, "missed"),
        (14, 2, 4.0, "ok"),
        (21, 6, 3.0, "ok"),
    ]
    weeks += [(28, 1, 4.0, "low"), (35, 7, 3.25, "high")]
    expected = [
        ("x", day(offset), n, n, baseline, baseline and 1.0, status)
        for offset, n, baseline, status in weeks
    ]
    check("monitor_pulls", expected, sightings=make_sightings(*rows))
