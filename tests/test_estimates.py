"""Tests that approximate aggregations stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from ebbtide.operators.estimates import TENURE_PERCENTILES
from ebbtide.queries.lifecycle import approx_tenure_percentiles
from ebbtide.queries.lifecycle_sql import SORTED_TENURES
from ebbtide.queries.segments import approx_active_accounts
from ebbtide.queries.segments_sql import EXACT_ACTIVE_ACCOUNTS
from tests.compare import run_sql
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.rows import collect_rows


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, tmp_path):
    return (
        str(data_dir / "sf0.1")
        if request.param == "sample"
        else write_tables(generate_edge_case_tables(seed=4), tmp_path)
    )


def test_approx_account_counts_are_within_five_percent(spark, folder):
    counts = run_sql(EXACT_ACTIVE_ACCOUNTS, folder).to_pylist()
    exact = {(row["period"], row["plan_id"]): row["accounts"] for row in counts}
    estimated = {
        (period, plan_id): accounts
        for period, plan_id, accounts in collect_rows(
            approx_active_accounts(spark, folder)
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_percentile_rank_error_is_within_one_percent(spark, folder):
    segments = run_sql(SORTED_TENURES, folder).to_pylist()
    exact = {
        (row["plan_name"], row["billing_cycle"]): row["tenures"] for row in segments
    }
    estimates = collect_rows(approx_tenure_percentiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*key, percentile) for key in sorted(exact) for percentile in TENURE_PERCENTILES
    ]
    for plan_name, billing_cycle, percentile, churn_count, tenure_seconds in estimates:
        tenures = exact[plan_name, billing_cycle]
        assert churn_count == len(tenures)
        assert (
            bisect_left(tenures, tenure_seconds) <= churn_count * (percentile + 1) / 100
        )
        assert (
            bisect_right(tenures, tenure_seconds)
            >= churn_count * (percentile - 1) / 100
        )
