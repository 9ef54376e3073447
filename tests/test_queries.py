"""Tests for every built-in query against its DuckDB reference SQL, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ebbtide.queries.catalog import get_all_queries
from ebbtide.queries.marts_sql import COLUMN_MEASURES
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.odd_tables import generate_edge_case_tables, write_tables

QUERIES = get_all_queries()
DATA_DICTIONARY_QUERY = "data_dictionary_refresh"
APPROX_AND_MODEL_QUERIES = {
    "approx_active_accounts",
    "approx_tenure_percentiles",
    "churn_risk_scores",
    "winback_propensity",
    "internal_account_classifier",
    "churned_account_clusters",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def outcomes(request, spark, strained, data_dir, tmp_path_factory):
    """Yield the input folder and, for each selected query, a future holding its result and executed plan.

    Query planning dominates the runtime on small tables, so the queries run concurrently.
    """
    session = strained if request.param == "odd" else spark
    if request.param == "sample":
        folder = str(data_dir / "sf0.001")
    else:
        folder = write_tables(
            generate_edge_case_tables(seed=1) if request.param == "odd" else {},
            tmp_path_factory.mktemp("tables"),
        )

    def run_query(name):
        result = QUERIES[name](session, folder)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    selected_queries = [
        case["name"] for case in cases if case["outcomes"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        yield folder, {name: pool.submit(run_query, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    folder, futures = outcomes
    result, plan = futures[name].result()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python")
        if operator in plan
    ]
    if name == DATA_DICTIONARY_QUERY:
        assert all(result["data_type"].to_pylist() + result["description"].to_pylist())
        assert_same_rows(
            result.drop_columns(["data_type", "description"]),
            run_sql(COLUMN_MEASURES, folder),
        )
    elif name not in APPROX_AND_MODEL_QUERIES:
        assert_same_rows(result, run_sql(get_reference_sql(QUERIES[name]), folder))


def test_only_approximate_model_and_data_dictionary_queries_lack_reference_sql():
    assert {name for name in QUERIES if get_reference_sql(QUERIES[name]) is None} == {
        *APPROX_AND_MODEL_QUERIES,
        DATA_DICTIONARY_QUERY,
    }
