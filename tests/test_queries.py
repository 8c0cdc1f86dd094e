"""Check that every query runs on sample, edge-case and empty extracts and matches its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from crewgauge.queries import all_queries
from tests.builders import NO_BROADCAST_CONF, settings
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name in QUERIES if SQL_BY_QUERY[name]]

# Spark settings that vary between clusters and must not affect query results.
ALTERNATE_SPARK_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def run_queries_concurrently(request, spark, folder):
    """Run the selected queries in parallel and return futures by name, as one small query leaves most cores idle."""
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_folder):
    return run_queries_concurrently(request, spark, sample_folder)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_folder):
    with settings(spark, NO_BROADCAST_CONF | ALTERNATE_SPARK_CONF):
        return run_queries_concurrently(request, spark, awkward_folder)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_folder):
    return run_queries_concurrently(request, spark, empty_folder)


def test_only_ml_and_approximate_queries_lack_reference_sql():
    assert QUERIES.keys() - QUERIES_WITH_SQL == {
        "attrition_boosted_model",
        "attrition_model_explanations",
        "attrition_model_serving",
        "attrition_weights_fit",
        "distinct_employees",
        "expected_pay_model",
        "next_role_model",
        "pay_band_percentiles",
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_extracts(sample_results, sample_folder, name):
    assert_same_table(
        sample_results[name].result(), run_sql(SQL_BY_QUERY[name], sample_folder)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_extracts_without_broadcasts(
    awkward_results, awkward_folder, name
):
    assert_same_table(
        awkward_results[name].result(), run_sql(SQL_BY_QUERY[name], awkward_folder)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_extracts(empty_results, empty_folder, name):
    result = empty_results[name].result()
    if SQL_BY_QUERY[name]:
        assert_same_table(result, run_sql(SQL_BY_QUERY[name], empty_folder))
    else:
        assert result.drop_null().num_rows == 0
