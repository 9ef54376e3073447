"""Jobs that write historical data: snapshots, monthly and subscription history, row versions and account sketches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing, ChurnRules
from ebbtide.functions.lifecycle import (
    is_cancelled,
    has_active_status,
    in_force_slot_range,
)
from ebbtide.functions.times import ISO_MONTH_FORMAT, utc_month
from ebbtide.operators import activity
from ebbtide.operators.changes import ChangeLog
from ebbtide.operators.estimates import active_account_sketches
from ebbtide.operators.frames import labelled, union_by_name
from ebbtide.operators.monthly import (
    CHURN_MEASURES,
    churn_from_masks,
    monthly_churn,
    get_history_months,
)
from ebbtide.operators.staging import build_clean_subscriptions
from ebbtide.periods import Months, to_utc
from ebbtide.sources.tables import Table, Warehouse

MONTHLY_HISTORY_TABLE = "monthly_churn_history"
SUBSCRIPTION_HISTORY_TABLE = "subscription_history"
OPEN_PERIOD = "open"


def get_snapshot_table(target: Warehouse, as_of: datetime) -> Table:
    """Return the snapshot table for the `as_of` timestamp."""
    return target.section("churn_snapshots").table(f"{to_utc(as_of):%Y%m%dT%H%M%S.%fZ}")


def store_snapshot(billing: Billing, target: Warehouse, as_of: datetime) -> DataFrame:
    """Write a snapshot of trailing 12-month churn, overwriting only a snapshot with the same `as_of`.

    `as_of` selects the reporting months but is not a point-in-time cutoff: current rows and statuses are used.
    """
    report_df = labelled(
        monthly_churn(billing, Months.trailing(as_of)), as_of=to_utc(as_of)
    )
    return get_snapshot_table(target, as_of).replace(report_df)


def backfill_monthly_churn(
    billing: Billing, target: Warehouse, as_of: datetime
) -> DataFrame:
    """Backfill monthly churn from the first customer subscription onward, computing all months in one pass."""
    months = get_history_months(billing, as_of)
    report_df = monthly_churn(billing, months or Months.trailing(as_of)).filter(
        F.lit(months is not None)
    )
    return target.table(MONTHLY_HISTORY_TABLE).replace(report_df)


def rebuild_months(billing: Billing, target: Warehouse, months: Months) -> DataFrame:
    """Recompute `months` in the history table, leave other months unchanged, and return the full table."""
    history_table = target.table(MONTHLY_HISTORY_TABLE)
    rebuilt_df = monthly_churn(billing, months)
    is_rebuilt = (F.col("cohort_month") >= months.start.date()) & (
        F.col("cohort_month") < months.end.date()
    )
    return history_table.replace(
        history_table.read(rebuilt_df.schema)
        .filter(~is_rebuilt)
        .unionByName(rebuilt_df)
    )


def store_subscription_history(billing: Billing, target: Warehouse) -> DataFrame:
    """Overwrite the history with the cleaned subscriptions, partitioned by `period` (UTC end month as YYYY-MM, or 'open')."""
    period = F.coalesce(
        F.date_format(utc_month("ended_at"), ISO_MONTH_FORMAT), F.lit(OPEN_PERIOD)
    )
    # Rebalancing co-locates each partition's rows and splits skewed partitions, such as 'open', across tasks.
    rebalanced_df = (
        build_clean_subscriptions(billing)
        .withColumn("period", period)
        .hint("rebalance", "period")
    )
    return target.table(SUBSCRIPTION_HISTORY_TABLE, divided_by=["period"]).replace(
        rebalanced_df
    )


def churn_from_history(
    history_df: DataFrame, months: Months, rules: ChurnRules = ChurnRules()
) -> DataFrame:
    """Compute monthly churn from the subscription history, pruning partitions before the first of `months`."""
    period = F.col("period")
    pruned_df = history_df.filter(
        (period == OPEN_PERIOD) | (period >= months.first_day.isoformat()[:7])
    )
    active_df = activity.with_slot_masks(
        pruned_df, months, *in_force_slot_range(months), active=has_active_status(rules)
    )
    cancelled_df = activity.build_cancellation_masks(
        pruned_df.filter(is_cancelled() & months.contain("ended_at")), months
    )
    return churn_from_masks(
        activity.merge(
            union_by_name([active_df, cancelled_df]),
            months,
            "account_id",
            CHURN_MEASURES,
        ),
        months,
    )


def summarize_history_partitions(history_df: DataFrame) -> DataFrame:
    """Return the row, account and plan change counts and the earliest start for each history partition."""
    return history_df.groupBy("period").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("account_id").alias("total_accounts"),
        F.count_if("is_plan_change_end").alias("flagged_rows"),
        F.min("started_at").alias("first_started_at"),
    )


def store_version_history(
    log: ChangeLog, snapshot_df: DataFrame, changes_df: DataFrame, target: Warehouse
) -> DataFrame:
    """Write every version of each row (SCD Type 2), given a snapshot and all changes since it was taken."""
    return target.table(f"{log.table}_versions").replace(
        log.versions(snapshot_df, changes_df)
    )


def store_account_sketches(
    billing: Billing, target: Warehouse, months: Months
) -> DataFrame:
    """Write a sketch of the active accounts per month and plan, which can be merged over any range of months."""
    return target.table("active_account_sketches").replace(
        active_account_sketches(billing, months)
    )
