"""Test lifecycle reports and import audits on small datasets with hand-computed results.

The rows exercise interval boundaries: a subscription's start is exclusive and its end is inclusive.
"""

from datetime import date

import pytest

from ebbtide import Months
from ebbtide.operators import audits
from ebbtide.operators.monthly import company_churn, map_accounts_to_companies
from ebbtide.operators.projections import forecast_churn_rate, project_plan_mix
from ebbtide.operators.retention import compute_cohort_retention, compute_survival_curve
from ebbtide.operators.timeline import build_coverage_spells, compute_masked_churn
from ebbtide.queries.identity import customer_group_rechurn
from ebbtide.sources.files import write_billing
from tests.rows import at, make_billing, collect_rows

AS_OF = at("2024-06-15")
TRAILING_YEAR = Months.trailing(AS_OF)
MARCH, APRIL, MAY, JUNE, JULY, AUGUST = (date(2024, month, 1) for month in range(3, 9))
PLANS = [
    (1, "Small", "monthly", "10.00"),
    (2, "Large", "monthly", "25.00"),
    (3, "Bespoke", "annual"),
]
ACCOUNT_HIERARCHY = [(1, "Parent"), (2, "Daughter", None, None, 1), (3, "Alone")]


@pytest.fixture
def billing(spark):
    """Return a factory that builds billing tables from subscription rows, assigning sequential IDs from 1."""
    return lambda *rows, accounts=None: make_billing(
        spark, [(n, *row) for n, row in enumerate(rows, 1)], accounts, PLANS
    )


def test_churn_is_masked_only_by_active_subscription_that_spans_it(billing):
    churned_in_may = [
        (account_id, 1, "cancelled", "2024-01-01", "2024-05-01")
        for account_id in (1, 2, 2, 3, 4)
    ]
    other_subscriptions = [
        (1, 1, "active", "2024-04-30"),
        (3, 1, "paused", "2024-01-01"),
        (4, 1, "active", "2024-05-01T00:00:01"),
    ]
    assert collect_rows(
        compute_masked_churn(
            billing(*churned_in_may, *other_subscriptions), TRAILING_YEAR
        )
    ) == [(MAY, 4, 3, 1, 1)]


def test_coverage_spells_merge_adjacent_intervals_and_split_on_microsecond_gap(billing):
    billing_data = billing(
        (1, 1, "cancelled", "2024-01-01", "2024-02-01"),
        (1, 2, "cancelled", "2024-02-01", "2024-03-01"),
        (1, 1, "paused", "2024-02-15"),
        (1, 1, "active", "2024-03-01T00:00:00.000001"),
    )
    assert collect_rows(build_coverage_spells(billing_data, AS_OF)) == [
        (1, 1, at("2024-01-01"), at("2024-03-01"), 2, False, None),
        (1, 2, at("2024-03-01T00:00:00.000001"), AS_OF, 1, True, 1),
    ]


def test_cohort_retention_counts_month_start_cancellations_and_reactivations(billing):
    billing_data = billing(
        (1, 1, "cancelled", "2024-03-01", "2024-04-01"),
        (2, 1, "cancelled", "2024-03-31", "2024-03-31T23:59:59"),
        (2, 1, "active", "2024-05-01"),
        (3, 1, "active", "2024-03-10"),
    )
    assert collect_rows(compute_cohort_retention(billing_data, AS_OF)) == [
        (MARCH, 1, 3, 2, 66.67),
        (MARCH, 2, 3, 1, 33.33),
        (MARCH, 3, 3, 2, 66.67),
    ]


def test_survival_curve_censors_plan_changes_and_ongoing_subscriptions(billing):
    billing_data = billing(
        (1, 1, "cancelled", "2024-01-01", "2024-01-30T23:59:59"),
        (2, 1, "cancelled", "2024-01-01", "2024-01-10"),
        (2, 2, "active", "2024-01-10"),
        (3, 1, "cancelled", "2024-01-01", "2024-01-31"),
        (4, 1, "cancelled", "2024-01-01", "2024-12-01"),
    )
    assert collect_rows(compute_survival_curve(billing_data, AS_OF)) == [
        ("Small", "monthly", 0, 4, 1, 0.75),
        ("Small", "monthly", 1, 2, 1, 0.375),
    ]


def test_plan_mix_projection_applies_previous_month_transition_rates(billing):
    """Of four Small accounts, two stayed, one upgraded and one churned. Large has no observed transitions."""
    billing_data = billing(
        *[(account_id, 1, "active", "2024-04-10") for account_id in (1, 2)],
        *[
            (account_id, 1, "cancelled", "2024-04-10", "2024-05-20")
            for account_id in (3, 4)
        ],
        (3, 2, "active", "2024-05-20"),
        (5, 1, "active", "2024-06-01"),
    )
    projection_df = project_plan_mix(billing_data, Months.trailing(AS_OF, 2), ahead=2)
    assert collect_rows(projection_df) == [
        (JULY, 1, 1.0),
        (JULY, 2, 1.5),
        (AUGUST, 1, 0.5),
        (AUGUST, 2, 1.75),
    ]


def test_forecast_extrapolates_linear_trend_of_complete_months_and_clamps_at_zero(
    billing,
):
    """Monthly churn is 0 of 5, 1 of 5 and 1 of 4 on the Small plan, and 1 of 2 followed by none on Large."""
    plan_end_dates = [
        (1, "2024-04-01"),
        (1, "2024-05-31"),
        (1, "2024-06-02"),
        (1, None),
        (1, None),
        (2, "2024-03-05"),
        (2, None),
    ]
    billing_data = billing(
        *(
            (account_id, plan_id, "cancelled", "2024-01-01", ended_at)
            for account_id, (plan_id, ended_at) in enumerate(plan_end_dates)
        )
    )
    forecast = collect_rows(
        forecast_churn_rate(billing_data, Months.trailing(AS_OF, 4), ahead=2),
        "plan_name",
        "month",
        "forecast_rate_pct",
    )
    assert [
        (plan_name, month, round(rate, 9)) for plan_name, month, rate in forecast
    ] == [
        ("Large", JUNE, 0),
        ("Large", JULY, 0),
        ("Small", JUNE, 40),
        ("Small", JULY, 52.5),
    ]


def test_company_is_counted_once_and_move_between_its_accounts_is_churn(billing):
    billing_data = billing(
        (1, 1, "cancelled", "2024-01-01", "2024-06-01"),
        (2, 1, "active", "2024-06-01"),
        (2, 1, "active", "2024-01-01"),
        (3, 1, "active", "2024-05-01"),
        accounts=ACCOUNT_HIERARCHY,
    )
    report_df = company_churn(
        billing_data, Months.trailing(AS_OF, 2), map_accounts_to_companies(billing_data)
    )
    assert collect_rows(report_df) == [(MAY, 1, 0, 0.0), (JUNE, 2, 1, 50.0)]


def test_first_account_churn_is_rechurn_if_parent_churned_earlier(
    spark, billing, warehouse
):
    ended_at_by_account = {1: "2025-06-30T23:59:59", 2: "2025-07-01", 3: "2026-06-30"}
    write_billing(
        billing(
            *(
                (account_id, 1, "cancelled", "2024-01-01", ended_at)
                for account_id, ended_at in ended_at_by_account.items()
            ),
            accounts=ACCOUNT_HIERARCHY,
        ),
        warehouse,
    )
    assert collect_rows(customer_group_rechurn(spark, warehouse.folder)) == [
        ("first_churn", 1, 1, 1, 1),
        ("re_churn", 1, 1, 1, 1),
    ]


def test_import_audits_report_each_data_quality_issue(spark):
    valid_row = (1, 1, 1, "active", "2024-01-01")
    subscriptions = [
        valid_row,
        valid_row,
        (2, 9, 2, "Active", "2024-01-01"),
        (2, 8, 1, "", "2024-01-01"),
        (None, None, 1),
        (None, 1, 1),
    ]
    raw_billing = make_billing(
        spark,
        subscriptions,
        [(1, "A", None, "growth "), (None, "B")],
        [(1, "Small", "weekly")],
    )
    assert collect_rows(audits.find_duplicate_keys(raw_billing)) == [
        ("raw_subscriptions", 1, 2, 1),
        ("raw_subscriptions", 2, 2, 2),
    ]
    assert collect_rows(
        audits.find_incomplete_rows(raw_billing), "missing_columns"
    ) == [
        ("subscription_id,account_id,status,started_at",),
        ("subscription_id,status,started_at",),
    ]
    assert collect_rows(
        audits.find_unexpected_values(raw_billing),
        "column_name",
        "bad_value",
        "row_count",
    ) == [
        ("billing_cycle", "weekly", 1),
        ("status", "", 1),
        ("status", "Active", 1),
        ("tier", "growth ", 1),
    ]
    assert collect_rows(
        audits.find_orphaned_ids(
            raw_billing, make_billing(spark, [], [(9, "Known")], PLANS[:1])
        )
    ) == [
        ("account_id", 8, 1, False),
        ("account_id", 9, 1, True),
        ("plan_id", 2, 1, False),
    ]
