"""Test each named query against its reference SQL on sample, edge-case and empty datasets.

The edge-case ("awkward") dataset runs with Spark settings that force the large-scale code paths.
"""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from jobgauge.queries import get_catalog
from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_SCALE_CONF
from tests.plans import SLOW_OPERATORS, get_physical_plan, recorded_plans

QUERIES = get_catalog()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name, query in QUERIES.items() if not query.sql]


@pytest.fixture(scope="module")
def hidden_plans(spark):
    """Record the plans of the queries' intermediate checkpoints and writes."""
    with recorded_plans(spark) as plans:
        yield plans


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_data, empty_data, hidden_plans):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)
    datasets = {
        "awkward": (large_scale_session, awkward_data),
        "empty": (spark, empty_data),
    }
    if "TEST_DATA_DIR" in os.environ:
        datasets["sample"] = spark, str(
            request.getfixturevalue("sample_data") / "sf0.001"
        )

    def run_comparison(market, name):
        session, data_dir = datasets[market]
        result = QUERIES[name].run(session, data_dir)
        assert_matches_sql(result, QUERIES[name].sql, data_dir)
        return result

    cases = [
        item.callspec.params
        for item in request.session.items
        if _is_sql_comparison_test(item)
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["market"], case["name"]): pool.submit(run_comparison, **case)
        for case in cases
        if case["market"] in datasets
    }
    pool.shutdown(cancel_futures=True)


def _is_sql_comparison_test(item: pytest.Item) -> bool:
    return item.originalname == test_a_query_matches_its_sql.__name__


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("market", ["sample", "awkward", "empty"])
def test_a_query_matches_its_sql(comparisons, market, name):
    if (market, name) not in comparisons:
        pytest.skip("set TEST_DATA_DIR to run the cases on sample data")
    plan = get_physical_plan(comparisons[market, name].result())
    assert not any(operator in plan for operator in SLOW_OPERATORS)


def test_checkpoint_and_write_plans_have_no_slow_operators(comparisons, hidden_plans):
    assert [
        plan
        for plan in hidden_plans
        if any(operator in plan for operator in SLOW_OPERATORS)
    ] == []


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert QUERIES[name].run(spark, empty_data).collect() == []
