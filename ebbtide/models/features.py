"""Point-in-time customer features, computed only from data before a cutoff to avoid leakage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import is_active_at, is_cancelled
from ebbtide.functions.times import DAY, to_micros, micros_between
from ebbtide.operators.staging import (
    get_cancellation_endings,
    of_customers,
    with_plan_details,
)
from ebbtide.periods import to_utc


def snapshot_before(billing: Billing, as_of: datetime) -> Billing:
    """Return the billing data without the starts, ends and cancellations at or after `as_of`.

    A cancellation with a null `ended_at` cannot be dated, so it is masked as well. A row that ends before
    `as_of` but is recorded as starting later keeps its `ended_at`, and only its `started_at` is set to null.
    """
    has_ended = (F.col("ended_at") < to_utc(as_of)).eqNullSafe(True)
    has_started = F.col("started_at") < to_utc(as_of)
    subscriptions = billing.subscriptions.filter(has_started | has_ended).withColumns(
        {
            "started_at": F.when(has_started, F.col("started_at")),
            "ended_at": F.when(has_ended, F.col("ended_at")),
            "status": F.when(is_cancelled() & ~has_ended, "active").otherwise(
                F.col("status")
            ),
        }
    )
    return billing.with_tables(subscriptions=subscriptions)


def build_account_profiles(billing: Billing, as_of: datetime) -> DataFrame:
    """Aggregate subscription history before `as_of` into one row per customer that had subscribed by then.

    `is_lost` is true if all its subscriptions had ended. `days_since_churn` is null if it had never churned.
    """
    snapshot = snapshot_before(billing, as_of)
    is_active = is_active_at(as_of, billing.rules)
    is_monthly = F.col("billing_cycle").eqNullSafe("monthly")
    by_start = F.struct(
        "started_at",
        "subscription_id",
        "plan_id",
        "price_usd",
        is_monthly.alias("is_monthly"),
    )
    subscription_stats = (
        with_plan_details(snapshot.subscriptions, snapshot, "left")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("subscription_rows"),
            F.count_if(is_active).alias("active_seats"),
            F.count_if(is_active & is_monthly).alias("monthly_seats"),
            F.bool_and(F.col("ended_at").isNotNull()).alias("is_lost"),
            F.min("started_at").alias("first_started_at"),
            F.max(by_start).alias("latest"),
        )
    )
    is_churn = ~F.col("is_plan_change_end")
    cancellation_stats = (
        get_cancellation_endings(snapshot)
        .groupBy("account_id")
        .agg(
            F.sum(F.when(is_churn, F.col("cancelled_rows"))).alias("churn_rows"),
            F.sum(F.when(~is_churn, F.col("cancelled_rows"))).alias("plan_changes"),
            F.min(F.when(is_churn, F.col("ended_at"))).alias("first_churned_at"),
            F.max(F.when(is_churn, F.col("ended_at"))).alias("last_churned_at"),
        )
    )
    as_of_col = F.lit(to_utc(as_of))
    return (
        of_customers(subscription_stats, billing)
        .join(cancellation_stats, "account_id", "left")
        .fillna(0, ["churn_rows", "plan_changes"])
        .select(
            "account_id",
            "subscription_rows",
            "active_seats",
            "monthly_seats",
            "is_lost",
            "churn_rows",
            "plan_changes",
            F.col("latest.plan_id").cast("string").alias("latest_plan"),
            F.col("latest.price_usd").cast("double").alias("latest_price"),
            F.col("latest.is_monthly").alias("latest_is_monthly"),
            (F.col("latest.started_at") > F.col("first_churned_at"))
            .eqNullSafe(True)
            .alias("came_back"),
            _days_between("first_started_at", as_of_col).alias(
                "days_since_first_start"
            ),
            _days_between("latest.started_at", as_of_col).alias(
                "days_since_latest_start"
            ),
            _days_between("last_churned_at", as_of_col).alias("days_since_churn"),
        )
    )


def _days_between(start: str, end: Column) -> Column:
    return micros_between(start, end) / to_micros(DAY)
