"""Tests for mart publishing, data tests, report datasets and stored history."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ebbtide import Months, Warehouse, read_billing
from ebbtide.operators.data_tests import DECLARED_TESTS, run_data_tests
from ebbtide.operators.monthly import monthly_churn
from ebbtide.plans import history, marts
from tests.compare import assert_same_rows
from tests.costs import measured
from tests.rows import at, make_billing, make_df, collect_rows, collect_column
from tests.stops import stopped_while_writing

AS_OF = at("2024-06-15")
ACTIVE_SUBSCRIPTIONS = [(key, key, 1, "active", "2023-01-10") for key in range(12)]
CHURN_SPIKE_SUBSCRIPTIONS = [
    (key, key, 1, "cancelled", "2023-01-10", "2024-05-10") for key in range(20, 26)
]


def test_publishes_only_marts_that_pass_data_tests(spark, warehouse):
    def publish(subscriptions):
        summary_df = marts.build_test_publish(
            make_billing(spark, subscriptions), warehouse, AS_OF
        )
        results = collect_rows(
            summary_df, "mart", "failed_tests", "failed_upstream_tests", "published"
        )
        return {mart: rest for mart, *rest in results}

    def get_total_churned(target):
        return sum(collect_column(target.table(marts.MONTHLY_MART).read(), "churned"))

    assert publish(ACTIVE_SUBSCRIPTIONS) == dict.fromkeys(
        marts.MART_BUILDERS, [0, 0, True]
    )
    assert publish(ACTIVE_SUBSCRIPTIONS + CHURN_SPIKE_SUBSCRIPTIONS) == dict.fromkeys(
        marts.MART_BUILDERS, [0, 0, True]
    ) | {marts.MONTHLY_MART: [1, 0, False]}
    assert (
        get_total_churned(warehouse),
        get_total_churned(warehouse.section(marts.CANDIDATES_FOLDER)),
    ) == (0, 6)
    assert publish(ACTIVE_SUBSCRIPTIONS + ACTIVE_SUBSCRIPTIONS[:1]) == dict.fromkeys(
        marts.MART_BUILDERS, [0, 2, False]
    )
    assert collect_column(
        warehouse.table("mart_first_vs_rechurn").read(), "total_accounts"
    ) == [6]


def test_every_declared_data_test_can_fail(spark):
    rows = [
        *[(1, 7, 1, "cancelled", "2024-01-01", "2024-05-02")] * 2,
        (2, 1, 1, "lapsed"),
        (),
    ]
    billing = make_billing(
        spark,
        rows,
        [(1, "Test"), (1, "Test"), ()],
        [(1, "A", "weekly"), (1, "A", "weekly"), ()],
    )
    monthly_schema = (
        "cohort_month date, active_start long, churned long, churn_rate_pct double"
    )
    relations = {
        "stg_accounts": billing.accounts,
        "stg_plans": billing.plans,
        "stg_subscriptions": billing.subscriptions.withColumn(
            "is_plan_change_end", F.col("subscription_id") > 1
        ),
        "mart_monthly_churn": make_df(
            spark, monthly_schema, [*[(date(2024, 5, 1), 11, 2, 18.18)] * 2, ()]
        ),
        "mart_churn_by_plan": make_df(
            spark, "logo_churn_rate_pct double, mrr_churn_rate_pct double", [()]
        ),
        "mart_first_vs_rechurn": make_df(
            spark, "churn_type string", [("other",), ("other",), ()]
        ),
    }
    results = collect_rows(
        run_data_tests(billing, relations), "passed", "relation", "column_name", "test"
    )
    assert len(results) == len(DECLARED_TESTS) == 35
    # accepted_values cannot fail on a boolean column because both possible values are accepted.
    assert [row for row in results if row[0]] == [
        (True, "stg_subscriptions", "is_plan_change_end", "accepted_values")
    ]


def test_full_refresh_registers_views_and_is_idempotent(spark, warehouse):
    billing = make_billing(spark, ACTIVE_SUBSCRIPTIONS + CHURN_SPIKE_SUBSCRIPTIONS)
    first_run, second_run = (
        collect_rows(marts.full_refresh(billing, warehouse, AS_OF)) for _ in range(2)
    )
    assert first_run == second_run
    assert warehouse.table("mart_subscription_overlaps").read().count() == 0
    assert (
        spark.sql(
            "SELECT count(*) FROM v_subscriptions_clean JOIN stg_accounts USING (account_id)"
        ).first()[0]
        == 18
    )


def test_new_session_reads_latest_committed_mart_version(spark, warehouse):
    def get_total_churned():
        return marts.run_sql(
            new_session,
            "SELECT sum(churned) FROM mart_monthly_churn",
            None,
            Warehouse(new_session, warehouse.folder),
        ).first()[0]

    new_session = spark.newSession()
    with pytest.raises(AnalysisException, match="mart_monthly_churn"):
        get_total_churned()
    marts.refresh_marts(
        make_billing(spark, ACTIVE_SUBSCRIPTIONS + CHURN_SPIKE_SUBSCRIPTIONS),
        warehouse,
        AS_OF,
        [marts.MONTHLY_MART],
    )
    with stopped_while_writing(marts.MONTHLY_MART):
        marts.refresh_marts(
            make_billing(spark, ACTIVE_SUBSCRIPTIONS),
            warehouse,
            AS_OF,
            [marts.MONTHLY_MART],
        )
    assert get_total_churned() == 6
    marts.refresh_marts(
        make_billing(spark, ACTIVE_SUBSCRIPTIONS),
        warehouse,
        AS_OF,
        [marts.MONTHLY_MART],
    )
    assert get_total_churned() == 0


def test_churn_from_history_matches_monthly_churn_and_prunes_earlier_partitions(
    strained, data_dir, tmp_path
):
    billing = read_billing(strained, str(data_dir / "sf0.001"))
    months = Months.trailing(at("2026-06-15"))
    history_df = history.store_subscription_history(
        billing, Warehouse(strained, str(tmp_path))
    )
    with measured(strained) as metrics:
        report = history.churn_from_history(history_df, months).toArrow()
    assert_same_rows(report, monthly_churn(billing, months))
    assert (
        max(metrics.matching("FileScan"))
        == history_df.count()
        - history_df.filter(F.col("ended_at") < months.start).count()
    )


def test_snapshot_overwrites_only_the_same_as_of(spark, warehouse):
    earlier_as_of = at("2024-05-31")
    for as_of in (AS_OF, earlier_as_of):
        history.store_snapshot(
            make_billing(spark, ACTIVE_SUBSCRIPTIONS), warehouse, as_of
        )
    history.store_snapshot(
        make_billing(spark, ACTIVE_SUBSCRIPTIONS + CHURN_SPIKE_SUBSCRIPTIONS),
        warehouse,
        AS_OF,
    )
    assert (
        sum(
            collect_column(
                history.get_snapshot_table(warehouse, AS_OF).read(), "churned"
            )
        )
        == 6
    )
    assert (
        sum(
            collect_column(
                history.get_snapshot_table(warehouse, earlier_as_of).read(), "churned"
            )
        )
        == 0
    )


def test_rebuild_months_leaves_other_months_unchanged(spark, warehouse):
    history.backfill_monthly_churn(
        make_billing(spark, ACTIVE_SUBSCRIPTIONS), warehouse, AS_OF
    )
    rebuilt_df = history.rebuild_months(
        make_billing(spark, ACTIVE_SUBSCRIPTIONS + CHURN_SPIKE_SUBSCRIPTIONS),
        warehouse,
        Months(date(2024, 3, 1), 2),
    )
    assert [
        active for _, active in collect_rows(rebuilt_df, "cohort_month", "active_start")
    ] == [0, *[12] * 13, 18, 18, 12, 12]


@pytest.mark.parametrize(
    ("start", "months"),
    [("0001-01-01", 2023 * 12 + 6), ("2024-06-30", 1), ("2024-07-01", 0)],
)
def test_backfill_covers_earliest_start_through_current_month(
    spark, warehouse, start, months
):
    billing = make_billing(spark, [(1, 1, 1, "active", start)])
    assert history.backfill_monthly_churn(billing, warehouse, AS_OF).count() == months
