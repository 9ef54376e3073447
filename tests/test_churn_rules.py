"""Tests for the churn business rules, using a small dataset with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from ebbtide import Days, Months
from ebbtide.operators import monthly, overlaps, rechurn, retention, segments, staging
from tests.rows import at, make_billing, in_order, collect_rows, collect_column

AS_OF = at("2024-06-15T12:00")
YEAR = Months.trailing(AS_OF)
HALF_YEAR = Months.trailing(AS_OF, 6)
MICROS_PER_DAY = 86_400_000_000

ACCOUNTS = [
    *((account_id, f"Company {account_id}") for account_id in range(1, 14)),
    (14, "Test Rig"),
    (15, "Contest Labs"),
    (16, "Sandbox Ltd"),
    (17, "Sales DEMO"),
]
SUBSCRIPTIONS = [
    (1, 1, 6, "active", "2023-01-10", None),
    (2, 2, 1, "cancelled", "2023-02-01", "2024-03-10"),  # regular churn
    (3, 3, 1, "cancelled", "2023-03-01", "2024-02-15"),  # plan change
    (4, 3, 3, "active", "2024-02-15", None),
    (
        5,
        4,
        3,
        "cancelled",
        "2023-04-01",
        "2024-04-05",
    ),  # two subscriptions cancelled in one month
    (6, 4, 3, "cancelled", "2023-05-01", "2024-04-20"),
    (
        7,
        5,
        1,
        "cancelled",
        "2022-01-01",
        "2022-06-01",
    ),  # first churn predates the reporting window
    (8, 5, 1, "cancelled", "2023-09-10", "2024-05-01"),  # ends on a month boundary
    (9, 6, 2, "cancelled", "2023-06-01", "2023-10-10"),
    (10, 6, 2, "cancelled", "2024-01-01", "2024-03-20"),  # starts on a month boundary
    (11, 7, 5, "paused", "2023-01-01", None),
    (12, 8, 1, "cancelled", "2023-01-01", None),  # null end timestamp
    (13, 9, 1, "cancelled", "2024-02-10", "2024-02-10"),  # zero duration
    (14, 10, 1, "cancelled", "2023-01-01", "2024-04-10T10:00"),
    (
        15,
        10,
        3,
        "active",
        "2024-04-10T10:30",
        None,
    ),  # successor starts after a 30-minute gap
    (
        16,
        11,
        5,
        "cancelled",
        "2024-05-05",
        "2024-05-25",
    ),  # never active at a month start
    (17, 12, 1, "active", "2024-03-05", None),  # identical start timestamps
    (18, 12, 3, "active", "2024-03-05", None),
    (19, 13, 3, "cancelled", "2023-01-01", "2024-06-25"),  # ends after AS_OF
    (20, 14, 1, "cancelled", "2023-01-01", "2024-03-03"),  # internal accounts
    (21, 15, 1, "cancelled", "2023-01-01", "2024-03-04"),
]


@pytest.fixture(scope="module")
def billing(spark):
    return make_billing(spark, SUBSCRIPTIONS, ACCOUNTS)


def flagged(billing):
    return collect_column(
        staging.build_clean_subscriptions(billing).filter("is_plan_change_end"),
        "subscription_id",
    )


def test_account_exclusion_uses_case_insensitive_substring_match(billing):
    assert collect_column(staging.get_excluded_accounts(billing), "account_id") == [
        14,
        15,
        17,
    ]
    assert collect_column(
        staging.build_clean_subscriptions(billing), "subscription_id"
    ) == list(range(1, 20))


def test_exact_successor_or_zero_duration_is_flagged_as_plan_change(billing):
    assert flagged(billing) == [3, 13]


@pytest.mark.parametrize(
    ("minutes", "expected"), [(29, [3, 13]), (30, [3, 13, 14]), (60, [3, 13, 14])]
)
def test_late_successor_within_tolerance_is_flagged_as_plan_change(
    billing, minutes, expected
):
    assert flagged(billing.with_rules(tolerance=timedelta(minutes=minutes))) == expected


def test_successor_need_not_be_next_row_unique_or_active(spark):
    rows = [
        (1, 1, 1, "cancelled", "2024-01-01", "2024-03-01"),
        (2, 1, 1, "active", "2024-02-01"),
        (3, 1, 1, "paused", "2024-03-01"),
        (4, 1, 2, "paused", "2024-03-01"),
        (5, 2, 1, "cancelled", "2024-01-01", "2024-03-01"),
    ]
    assert flagged(make_billing(spark, rows)) == [1]


def test_monthly_churn_with_rolling_average(billing):
    assert in_order(
        monthly.with_rolling_average(monthly.monthly_churn(billing, YEAR))
    ) == [
        (date(2023, 7, 1), 8, 0, 0.0, 0.0),
        (date(2023, 8, 1), 8, 0, 0.0, 0.0),
        (date(2023, 9, 1), 8, 0, 0.0, 0.0),
        (date(2023, 10, 1), 9, 1, 11.11, 3.7),
        (date(2023, 11, 1), 8, 0, 0.0, 3.7),
        (date(2023, 12, 1), 8, 0, 0.0, 3.7),
        (date(2024, 1, 1), 8, 0, 0.0, 0.0),
        (date(2024, 2, 1), 9, 0, 0.0, 0.0),
        (date(2024, 3, 1), 9, 2, 22.22, 7.41),
        (date(2024, 4, 1), 8, 2, 25.0, 15.74),
        (date(2024, 5, 1), 7, 2, 28.57, 25.26),
        (date(2024, 6, 1), 6, 1, 16.67, 23.41),
    ]


@pytest.mark.parametrize("length", [1, 62, 63, 200])
def test_monthly_metrics_are_independent_of_window_length(billing, length):
    report = in_order(
        monthly.monthly_churn(billing, Months.trailing(AS_OF, length)),
        "active_start",
        "churned",
    )
    assert len(report) == length
    assert report[-3:] == [(8, 2), (7, 2), (6, 1)][-length:]
    assert set(report[:-30]) <= {(0, 0)}


def test_plan_reports_match_across_long_and_short_windows(billing):
    for build_report in (segments.revenue_churn_by_plan, segments.growth_bridge):
        long_window_rows = collect_rows(
            build_report(billing, Months.trailing(AS_OF, 65))
        )
        assert [
            row for row in long_window_rows if row[0] >= HALF_YEAR.first_day
        ] == collect_rows(build_report(billing, HALF_YEAR))


def test_daily_active_accounts_match_monthly_at_month_start(billing):
    days = Days.between(YEAR.first_day, AS_OF.date())
    active_by_day = dict(
        collect_rows(
            retention.compute_daily_activity(billing, days), "day", "active_accounts"
        )
    )
    assert [active_by_day[start.date()] for start in YEAR.starts()] == [
        8,
        8,
        8,
        9,
        8,
        8,
        8,
        9,
        9,
        8,
        7,
        6,
    ]


def test_paused_accounts_count_only_with_include_paused(spark):
    paused_billing = make_billing(spark, [(1, 1, 1, "paused", "2020-01-01")])
    metric_cols = "active_start", "churned", "churn_rate_pct"
    assert (
        in_order(monthly.monthly_churn(paused_billing, YEAR), *metric_cols)
        == [(0, 0, None)] * 12
    )
    assert (
        in_order(
            monthly.monthly_churn(paused_billing.with_rules(include_paused=True), YEAR),
            *metric_cols,
        )
        == [(1, 0, 0.0)] * 12
    )


def test_report_is_empty_when_only_internal_accounts_subscribe(spark):
    assert monthly.monthly_churn(
        make_billing(spark, SUBSCRIPTIONS[-2:], ACCOUNTS), YEAR
    ).isEmpty()


def test_revenue_churn_counts_every_subscription_and_drops_empty_segments(billing):
    report = collect_rows(segments.revenue_churn_by_plan(billing, HALF_YEAR))
    assert len(report) == 20
    assert [row for row in report if row[5]] == [
        (date(2024, 3, 1), "Starter", "annual", 1, 39, 1, 39, 100.0, 100.0),
        (date(2024, 3, 1), "Starter", "monthly", 4, 196, 1, 49, 25.0, 25.0),
        (date(2024, 4, 1), "Growth", "monthly", 4, 596, 1, 298, 25.0, 50.0),
        (date(2024, 4, 1), "Starter", "monthly", 3, 147, 1, 49, 33.33, 33.33),
        (date(2024, 5, 1), "Starter", "monthly", 2, 98, 1, 49, 50.0, 50.0),
        (date(2024, 6, 1), "Growth", "monthly", 4, 596, 1, 149, 25.0, 25.0),
    ]


def test_churn_is_attributed_to_cancelled_plan_even_with_null_price(spark):
    rows = [
        (1, 1, 1, "cancelled", "2024-01-01", "2024-06-05"),
        (2, 1, 2, "cancelled", "2024-06-05", "2024-06-10"),
        (3, 2, 2, "active", "2024-01-01"),
    ]
    billing = make_billing(
        spark,
        rows,
        plans=[(1, "Listed", "monthly", "10"), (2, "Negotiated", "annual", None)],
    )
    report_df = segments.revenue_churn_by_plan(billing, Months.trailing(AS_OF, 1))
    assert collect_rows(
        report_df,
        "plan_name",
        "active_start",
        "churned",
        "churned_mrr",
        "mrr_churn_rate_pct",
    ) == [
        ("Listed", 1, 0, 0, 0.0),
        ("Negotiated", 1, 1, 0, None),
    ]


def test_churn_events_are_ranked_over_full_history_before_date_filter(billing):
    assert in_order(rechurn.summarize_first_vs_rechurn(billing, YEAR)) == [
        ("first_churn", 6, at("2023-10-10"), at("2024-06-25")),
        ("re_churn", 3, at("2024-03-20"), at("2024-05-01")),
    ]
    assert collect_rows(rechurn.compute_churn_type_share(billing, YEAR)) == [
        ("first_churn", 6, 66.7),
        ("re_churn", 3, 33.3),
    ]


@pytest.mark.parametrize(
    ("ends", "earliest_repeat"),
    [
        (["2024-02-01", "2024-03-01", "2024-04-01"], "2024-03-01"),
        (["2024-02-01", "2024-02-01", "2024-04-01"], "2024-02-01"),
    ],
)
def test_earliest_rechurn_is_second_cancellation_of_account(
    spark, ends, earliest_repeat
):
    billing = make_billing(
        spark,
        [
            (subscription_id, 1, 1, "cancelled", "2023-01-01", end)
            for subscription_id, end in enumerate(ends)
        ],
    )
    _, rechurn_row = in_order(rechurn.summarize_first_vs_rechurn(billing, YEAR))
    assert rechurn_row == ("re_churn", 1, at(earliest_repeat), at("2024-04-01"))


def test_overlaps_exclude_adjacent_intervals_and_cap_open_intervals_at_as_of(billing):
    overlaps_df = overlaps.find_subscription_overlaps(billing, AS_OF)
    pairs = collect_rows(
        overlaps_df, "subscription_id_1", "subscription_id_2", "overlap_micros"
    )
    assert pairs == [(5, 6, 340 * MICROS_PER_DAY), (17, 18, 102.5 * MICROS_PER_DAY)]
