"""Tests for shuffle volume and edge-case handling in the most shuffle-heavy jobs.

All postings, employers and sightings in this module are synthetic.
"""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from jobgauge.operators import trends
from jobgauge.operators.linking import repost_groups
from jobgauge.operators.skew import HOT_KEY_ROWS_CONF
from jobgauge.operators.vacancies import build_vacancies
from jobgauge.queries.streams import STREAM_ACTIVE_ADVERTS_SQL
from jobgauge.sources.table_set import TableSet
from jobgauge.streaming.weekly_counts import active_adverts_stream
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import MONDAY, make_df, append_feed_file, write_data_folder

FEBRUARY = date(2024, 2, 1)


def make_tags_df(spark, *pairs):
    return make_df(
        spark,
        "job_skills",
        [{"posting_id": posting_id, "skill": skill} for posting_id, skill in pairs],
    )


def make_incompressible_text(seed: int, length: int) -> str:
    """Return seeded random hex text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()


def test_market_cube_does_not_shuffle_company_once_per_cell(spark, shuffled_bytes):
    postings = spark.range(20_000, numPartitions=2).select(
        "id",
        md5(col("id").cast("string")).alias("company"),
        lit(MONDAY).alias("pulled_date"),
        lit("analyst").alias("search_query"),
    )
    skills = postings.selectExpr(
        "id AS posting_id", "explode(array('A', 'B', 'C', 'D')) AS skill"
    )
    bytes_before = shuffled_bytes()
    cells = trends.market_cube(skills, postings).collect()
    assert [(cell.postings, cell.companies) for cell in cells] == [
        (20_000, 20_000)
    ] * 20
    assert shuffled_bytes() - bytes_before < 20_000 * 200


@pytest.mark.parametrize("company", ["agency", None])
def test_market_cube_spreads_skewed_company_across_partitions(spark, company):
    company_col = when(col("id") % 2 == 0, lit(company)).otherwise(
        col("id").cast("string")
    )
    postings = spark.range(8_000).withColumn("company", company_col)
    partitioned_df = trends._partition_by_company(postings, postings)
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 8_000 / 5


@pytest.mark.parametrize("tasks", ["1", "2", "40"])
def test_market_cube_is_independent_of_company_partitioning(spark, configure, tasks):
    configure({"spark.sql.shuffle.partitions": tasks})
    columns = "id", "company", "pulled_date", "search_query"
    included = [(1, "a", MONDAY, "x"), (1, "a", MONDAY, "x"), (1, "b", FEBRUARY, "y")]
    included += [(2, "a", FEBRUARY, "x"), (3, "b", MONDAY, "x"), (4, None, MONDAY, "x")]
    included += [(5, "", MONDAY, "y"), (6, "a", FEBRUARY, "y"), (7, None, MONDAY, "z")]
    excluded = [(None, "c", MONDAY, "x"), (2, "d", None, "x"), (3, "e", MONDAY, None)]
    excluded += [(8, "f", MONDAY, "x")]
    postings = make_df(
        spark, "job_postings", [dict(zip(columns, row)) for row in included + excluded]
    )
    tags = [
        *[(posting_id, "A") for posting_id in (1, 1, 2, 3, 4, 5, 6, 7, 99, None)],
        (2, "B"),
        (8, None),
    ]

    companies_by_cell = {}
    for posting_id, company, month, role in included:
        for skill in {
            None,
            *(name for tagged_id, name in tags if tagged_id == posting_id),
        }:
            for cell in [(month, role), (month, None), (None, role), (None, None)]:
                companies_by_cell.setdefault((*cell, skill), []).append(company)
    expected = [
        (*cell, len(names), len(set(names) - {None}))
        for cell, names in companies_by_cell.items()
    ]
    assert_same_rows(
        trends.market_cube(make_tags_df(spark, *tags), postings).collect(), expected
    )


def test_build_vacancies_shuffles_title_once_for_posting_without_reposts(
    spark, configure, shuffled_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        {"id": i, "title": make_incompressible_text(i, 2_000), "company": "Acme"}
        for i in range(500)
    ]
    postings = make_df(spark, "job_postings", rows)
    keywords = make_df(spark, "excluded_keywords", [])
    bytes_before = shuffled_bytes()
    assert (
        len(
            build_vacancies(make_tags_df(spark, (1, "A")), postings, keywords).collect()
        )
        == 500
    )
    assert shuffled_bytes() - bytes_before < 1.5 * 500 * 2_000


def test_build_vacancies_handles_null_and_duplicate_ids_and_blank_companies(
    spark, as_at_scale
):
    url_fields = {"redirect_url": "u", "location": "A, B"}
    rows = [
        {"id": None, "company": "Acme", **url_fields},
        *[{"id": 1, "company": "Acme"}] * 2,
        *[{"id": 2, "company": "ACME Inc", "pulled_date": MONDAY}] * 2,
        {"id": 3, "company": "Other", "title": "Clerk"},
        {"id": 3, "company": "acme", "title": "Senior clerk", "pulled_date": MONDAY},
        {"id": 4, "company": " ., "},
        {"id": 5, "company": ""},
        {"id": 6},
        {
            "id": 7,
            "company": "Acme Ltd",
            "salary_min": 20_000,
            "salary_max": 30_000,
            **url_fields,
        },
        *[{"id": 8, "company": "Other", "pulled_date": FEBRUARY, **url_fields}] * 2,
    ]
    skills = make_tags_df(
        spark, (1, "B"), (1, ""), (1, "B"), (2, None), (None, "X"), (7, "C"), (8, "A")
    )
    keywords = make_df(spark, "excluded_keywords", [{"keyword": "senior"}])
    # A posting that passes the keyword filter is counted once per stored row with the same id.
    expected = [
        (1, 4, None, None, "Acme", None, None, None, None, None, "|B"),
        (2, 4, None, None, "Acme", None, None, MONDAY, MONDAY, None, ""),
        (3, 2, None, "clerk", "Other", None, None, None, None, None, ""),
        *[(posting_id, 1, *[None] * 8, "") for posting_id in (4, 5, 6)],
        (7, 5, None, None, "Acme", "a", "b", FEBRUARY, FEBRUARY, 25_000.0, "A|C"),
    ]
    vacancies = build_vacancies(skills, make_df(spark, "job_postings", rows), keywords)
    assert_same_rows(vacancies.collect(), expected)


def test_repost_digests_are_shuffled_once(spark, configure, executed_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        {"id": posting_id, "redirect_url": "u", "location": "Remote"}
        for posting_id in range(3)
    ]
    repost_groups(make_df(spark, "job_postings", rows))
    assert "".join(executed_plans).count("Exchange hashpartitioning(digest") == 1


@pytest.mark.parametrize("hot_key_rows", ["1", "12", "25000"])
def test_repost_groups_are_independent_of_hot_key_threshold(
    spark, configure, hot_key_rows
):
    configure({HOT_KEY_ROWS_CONF: hot_key_rows})
    url_fields = {"redirect_url": "careers", "location": "Remote"}
    text_fields = {"company": "c", "title": "t", "description": "d"}
    rows = [{"id": posting_id, **url_fields} for posting_id in (None, *range(10, 40))]
    rows += [
        {"id": 40, **url_fields, **text_fields},
        {"id": 5, "pulled_date": MONDAY, **text_fields},
    ]
    rows += [{"id": 1, "redirect_url": "own", "location": "Remote"}] * 2
    rows += [
        {"id": posting_id, "redirect_url": "", "location": "Remote"}
        for posting_id in (2, 3)
    ]
    expected = [(posting_id, 5, 32, MONDAY) for posting_id in (5, *range(10, 41))]
    expected += [(posting_id, posting_id, 1, None) for posting_id in (None, 1, 1, 2, 3)]
    assert_same_rows(
        repost_groups(make_df(spark, "job_postings", rows)).collect(), expected
    )


def test_micro_batch_shuffles_new_and_existing_values_once(
    spark, tmp_path, shuffled_bytes
):
    common_fields = {"pulled_date": MONDAY, "search_query": "x"}
    for total in (500, 1_000):
        rows = [
            {"company": make_incompressible_text(i, 2_000), **common_fields}
            for i in range(total - 500, total)
        ]
        feed = append_feed_file(tmp_path, "sightings", rows)
        bytes_before = shuffled_bytes()
        periods = active_adverts_stream(spark, feed, str(tmp_path / "output")).collect()
        assert [period.companies for period in periods] == [total] * 4
        assert shuffled_bytes() - bytes_before < 1.5 * total * 2_000


@pytest.mark.parametrize("hot_key_rows", ["5", "25000"])
def test_active_adverts_handles_null_duplicate_and_late_rows(
    spark, configure, tmp_path, hot_key_rows
):
    configure({HOT_KEY_ROWS_CONF: hot_key_rows})
    data_dir = write_data_folder(tmp_path / "data")
    output = str(tmp_path / "output")
    expected_sql = (
        f"SELECT * FROM ({STREAM_ACTIVE_ADVERTS_SQL}) WHERE period_start IS NOT NULL"
    )
    values_by_column = {
        "sighting_id": [None, *range(40)],
        "source_id": [None, "None", "", *map(str, range(20))],
        "company": [None, "", *["agency"] * 8, *map(str, range(20))],
        "pulled_date": [None, *(MONDAY + timedelta(days) for days in range(0, 100, 5))],
        "search_query": [None, "", "x", "x"],
    }
    choose = random.Random(0).choice
    for batch_size in (100, 0, 100, 100):
        rows = [
            {column: choose(values) for column, values in values_by_column.items()}
            for _ in range(batch_size)
        ]
        feed = append_feed_file(tmp_path / "data", "sightings", rows + rows[:10])
        assert_matches_sql(
            active_adverts_stream(spark, feed, output), expected_sql, data_dir
        )

    facts_df = TableSet(spark, output).read("active_adverts_facts")
    assert facts_df.columns == ["week", "search_query", "kind", "value"]
    assert facts_df.count() == facts_df.distinct().count()
