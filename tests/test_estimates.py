"""Check sketch estimates and stratified sampling against exact results."""

from collections import Counter

import pytest

from jobgauge.operators.sketches import approx_heavy_companies
from jobgauge.operators.vocabulary_audit import tag_review_sample
from jobgauge.queries import sightings
from jobgauge.queries.inputs import read_skills_and_postings
from jobgauge.queries.sql_parts import PAY, WEEK
from tests.comparison import connect_duckdb, collect_sorted_rows
from tests.tables import read_rows, read_skill_sets, build_tag_and_posting_dfs


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_data):
    if request.param == "awkward":
        return awkward_data
    return str(request.getfixturevalue("sample_data") / "sf0.1")


def run_exact_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_market_reach(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        f"""SELECT {WEEK} AS week, search_query, count(DISTINCT nullif(source_id, 'None')),
            count(DISTINCT company)
        FROM sightings WHERE search_query IS NOT NULL GROUP BY CUBE (week, search_query)""",
    )
    rows = sightings.approx_market_reach(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    assert {row[:2]: row[2:] for row in rows} == {
        row[:2]: pytest.approx(row[2:], rel=0.03) for row in exact_counts
    }


def test_salary_quantiles(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        f"""SELECT week, search_query, list(pay ORDER BY pay)
        FROM (
            SELECT DISTINCT sighting_id, {WEEK} AS week, search_query, {PAY} AS pay FROM sightings)
        WHERE pay IS NOT NULL AND search_query IS NOT NULL GROUP BY ALL""",
    )
    rows = {
        row[:2]: row
        for row in sightings.approx_salary_quantiles(spark, data_dir).collect()
    }
    assert len(rows) == len(groups)
    for week, role, values in groups:
        row, size = rows[week, role], len(values)
        assert row.sightings == size and row.p10 <= row.p50 <= row.p90
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert min(abs(rank - quantile * size) for rank in ranks) <= 0.01 * size + 1


def test_heavy_companies(spark, data_dir):
    sql = "SELECT company, count(*) FROM sightings WHERE company IS NOT NULL GROUP BY company"
    exact_counts = dict(run_exact_query(data_dir, sql))
    total = sum(exact_counts.values())
    rows = sightings.approx_heavy_companies(spark, data_dir).collect()
    heavy_hitters = {
        company for company, count in exact_counts.items() if count >= 0.004 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.company for row in rows}
    for company, estimate, share in rows:
        assert exact_counts[company] >= 0.002 * total and share == estimate / total
        assert abs(estimate - exact_counts[company]) <= 0.001 * total


def test_heavy_companies_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 240 = 1 THEN 'barely' ELSE string(id) END"
    sightings_df = spark.range(480_000, numPartitions=4).selectExpr(
        f"{company_expr} AS company"
    )
    estimates = {
        row.company: row.sightings
        for row in approx_heavy_companies(sightings_df).collect()
    }
    assert estimates == pytest.approx({"": 160_000, "barely": 2_000}, abs=480)


def test_review_sample_has_exact_stratum_sizes_and_ignores_row_order(spark, data_dir):
    skills_df, postings_df = read_skills_and_postings(spark, data_dir)
    sample = collect_sorted_rows(tag_review_sample(skills_df, postings_df))
    assert (
        collect_sorted_rows(
            tag_review_sample(skills_df.union(skills_df).repartition(5), postings_df)
        )
        == sample
    )
    assert (
        collect_sorted_rows(tag_review_sample(skills_df, postings_df, seed=1)) != sample
    )

    skill_sets = read_skill_sets(data_dir)
    postings_by_id = {row["id"]: row for row in read_rows(data_dir, "job_postings")}
    populations = Counter(skill for skills in skill_sets.values() for skill in skills)
    expected_sizes = {skill: min(20, size) for skill, size in populations.items()}
    assert Counter(row[0] for row in sample) == expected_sizes and len(
        set(sample)
    ) == len(sample)
    for skill, posting_id, population, text in sample:
        full_text = postings_by_id[posting_id]["full_description"]
        snippet = postings_by_id[posting_id]["description"]
        assert skill in skill_sets[posting_id] and population == populations[skill]
        assert text == (snippet if full_text is None else full_text)


def test_review_sample_is_approximately_uniform(spark):
    names = [f"skill {i}" for i in range(400)]
    sample_df = tag_review_sample(
        *build_tag_and_posting_dfs(spark, dict.fromkeys(range(40), names))
    )
    sample_counts = Counter(row.posting_id for row in sample_df.collect())
    # Each of the 40 postings is sampled 200 times on average, with a standard deviation of 10.
    assert len(sample_counts) == 40 and all(
        160 < count < 240 for count in sample_counts.values()
    )
