"""Tests that loads, appends and merges lose no rows and are idempotent."""

import pytest

from ebbtide import read_billing
from ebbtide.operators.admission import COPIES_PER_BATCH, validate_rows
from ebbtide.operators.frames import labelled
from ebbtide.plans.end_to_end import VALIDATION_REPORT, run_pipeline
from ebbtide.plans.marts import MONTHLY_MART
from ebbtide.sources.files import read_table
from ebbtide.sources.schemas import CONSTRAINTS, SCHEMAS
from tests.rows import at, make_billing, make_df, collect_rows
from tests.stops import stopped_while_writing

JANUARY_DATE = "2024-01-10"


@pytest.fixture
def raw(spark):
    accounts = [
        (1, "Sound", JANUARY_DATE),
        (2, "No signup time"),
        (3, "One", JANUARY_DATE),
        (3, "Other", JANUARY_DATE),
    ]
    subscriptions = [
        *[(1, 1, 1, "cancelled", JANUARY_DATE, "2024-03-05")] * 3,
        (1, 1, 1, "Active", JANUARY_DATE),
        (2, 2, 99, "active", JANUARY_DATE),
        (3, 1, 99, "active", "2024-03-05"),
        (None, 1, 1, "nonsense", JANUARY_DATE),
        *[(4, 1, 1, "active", JANUARY_DATE)] * 2,
        (4, 1, 1, "active", JANUARY_DATE, JANUARY_DATE),
        (5, 9, 1, "active", JANUARY_DATE),
    ]
    return make_billing(spark, subscriptions, accounts)


def test_duplicates_spanning_multiple_batches_are_all_quarantined(spark):
    num_rows = 2 * COPIES_PER_BATCH + 2
    plans_df = labelled(
        spark.range(num_rows).select(),
        plan_id=1,
        plan_name="Starter",
        billing_cycle="annual",
    )
    result = validate_rows(plans_df, CONSTRAINTS["plans"], parents={})
    assert (result.admitted.count(), result.refused.count()) == (1, num_rows - 1)


def test_resumed_run_skips_completed_stages_and_keeps_original_as_of(raw, warehouse):
    with stopped_while_writing("mart_churn_by_plan"):
        run_pipeline(raw, warehouse, at("2024-03-31T23:59:59.999999"))
    assert run_pipeline(raw, warehouse, at("2030-01-01")) == ["marts", "validation"]
    # The successor of subscription 1 was rejected, so the cancellation counts as churn.
    assert collect_rows(warehouse.table(MONTHLY_MART).read())[-1] == (
        at("2024-03-01").date(),
        1,
        1,
        100.0,
        50.0,
    )
    assert warehouse.table(VALIDATION_REPORT).read().count() == 6

    assert run_pipeline(raw, warehouse, at("2030-01-01")) == [
        "load",
        "marts",
        "validation",
    ]
    assert (
        collect_rows(warehouse.table(MONTHLY_MART).read())[-1][0]
        == at("2030-01-01").date()
    )


@pytest.fixture
def table_and_log(spark):
    def make_change(change_id, op, subscription_id, status="active"):
        return (
            change_id,
            op,
            subscription_id,
            1,
            1,
            status,
            JANUARY_DATE,
            None,
            f"2024-02-{change_id:02}",
            "2024-03-01",
        )

    change_log = [
        make_change(6, "insert", 1),
        make_change(1, "update", 1),
        *[make_change(2, "update", 1, "paused")] * 2,
        make_change(4, "delete", 1),
        make_change(5, "delete", 1),
        make_change(7, "delete", 2),
        *[make_change(8, "insert", 2, "past_due")] * 2,
        make_change(9, "update", 3),
    ]
    target_df = make_billing(
        spark, [(1, 1, 1, "active", JANUARY_DATE), (2, 1, 1, "active", JANUARY_DATE)]
    ).subscriptions
    return target_df, make_df(spark, SCHEMAS["subscription_changes"], change_log)
