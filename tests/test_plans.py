"""Check physical plan properties that affect performance at scale."""

import re
from functools import partial

import pytest

from jobgauge.operators.roles import ALL_ROLES
from jobgauge.plans.enrichment import run_enrichment
from jobgauge.plans.ingest import run_upsert
from jobgauge.plans.maintenance import run_compaction
from jobgauge.plans.reports import run_skill_report
from jobgauge.queries import get_catalog
from jobgauge.queries.inputs import ROLE, create_scratch_store
from jobgauge.sources.feeds import table_path
from jobgauge.sources.store import open_store
from tests.comparison import assert_same_rows
from tests.plans import get_physical_plan


@pytest.fixture
def plan_of(spark, awkward_data, configure, executed_plans):
    """Return a function that concatenates a query's intermediate and final physical plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(query):
        executed_plans.clear()
        df = (
            get_catalog()[query].run(spark, awkward_data)
            if isinstance(query, str)
            else query
        )
        return "\n".join([*executed_plans, get_physical_plan(df)])

    return explain


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    "name",
    [
        "match_skills",
        "extract_skill_rows",
        "usable_pages",
        "role_skills_from_responses",
    ],
)
def test_arrow_udf_is_evaluated_once(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "flatten_responses",
        "role_skills_from_responses",
        "ingest_postings",
        "replay_weekly_runs",
    ],
)
def test_response_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["match_skills", "clean_titles_locations", "evolve_schema"]
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_role_filter_is_pushed_down(plan_of):
    assert "EqualTo(search_query,entry level data analyst)" in plan_of(
        "skills_with_postings"
    )


@pytest.mark.parametrize(
    "name", ["skill_demand", "category_share", "top_companies", "top_skill", "kpis"]
)
def test_single_role_query_matches_full_result_and_pushes_down_filter(
    spark, awkward_data, plan_of, name
):
    query = partial(get_catalog()[name].run, spark, awkward_data)
    all_rows = query().collect()
    for role in (ALL_ROLES, ROLE):
        expected = [row for row in all_rows if row.role == role]
        assert expected
        assert_same_rows(query(role=role).collect(), expected)
    scans = re.findall(r"FileScan .*job_postings.*", plan_of(query(role=ROLE)))
    assert scans and all(f"EqualTo(search_query,{ROLE})" in scan for scan in scans)


def test_first_sightings_are_joined_without_extra_shuffle(plan_of):
    assert plan_of("new_postings").count("Exchange") == 2


def test_role_skill_matrix_joins_tags_to_postings_once(plan_of):
    assert plan_of("role_skill_matrix").count("SortMergeJoin") == 1


def test_page_text_is_shuffled_once(plan_of):
    plan = plan_of("usable_pages")
    assert re.findall(r"key=\[(.*)#\d+\], functions=\[partial_max_by", plan) == ["url"]
    assert "merge_max_by" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of("top_companies"))


def test_ids_are_assigned_without_window(plan_of):
    assert "Window" not in plan_of("assign_posting_ids")


def test_as_of_page_lookup_avoids_join_and_prunes_html(plan_of):
    plan = plan_of("page_as_of_sighting")
    assert "Join" not in plan and "html" not in get_scanned_columns(plan)


def test_report_prunes_text_columns_and_skips_side_tables(spark, awkward_data, plan_of):
    location = create_scratch_store(spark, awkward_data, with_skills=True)
    assert run_upsert(spark, table_path(awkward_data, "sightings"), location).backfilled
    plan = plan_of(run_skill_report(spark, location))
    assert get_scanned_columns(plan) == {
        "id",
        "search_query",
        "posting_id",
        "skill",
        "category",
    }
    assert "url_fills" not in plan


def test_compacted_store_avoids_scanning_unneeded_text(spark, awkward_data, plan_of):
    location = create_scratch_store(spark, awkward_data, with_skills=True)
    run_compaction(spark, location)
    assert run_enrichment(
        spark, table_path(awkward_data, "page_snapshots"), location
    ).enriched
    store = open_store(spark, location)
    assert "settled_postings" not in plan_of(
        store.untagged_postings("id", "full_description")
    )

    scans = re.findall(
        r"FileScan .*full_description:string.*", plan_of(store.pending_pages())
    )
    assert scans and all("IsNull(full_description)" in scan for scan in scans)
