"""Retention metrics: daily activity, cohort retention and subscription survival curves."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import has_active_status, is_active_in_any_period
from ebbtide.functions.rates import percent
from ebbtide.functions.times import utc_month, whole_periods_between
from ebbtide.operators import activity
from ebbtide.operators.frames import create_single_row_df, union_by_name
from ebbtide.operators.monthly import get_history_months
from ebbtide.operators.segments import PLAN_SEGMENT_COLUMNS
from ebbtide.operators.staging import of_customers, true_churns, with_plan_details
from ebbtide.periods import Days, Months, to_utc

AGE_PERIOD = timedelta(days=30)


def compute_daily_activity(billing: Billing, days: Days) -> DataFrame:
    """Count the accounts and subscriptions active at the start of each day, and the accounts that churn that day."""
    active_subscriptions = billing.subscriptions.filter(
        is_active_in_any_period(days, billing.rules)
    )
    subscription_masks = activity.build_subscription_masks(
        billing.with_tables(subscriptions=of_customers(active_subscriptions, billing)),
        days,
    )
    masks = union_by_name(
        [
            activity.build_customer_masks(billing, days).select(
                "block", F.col("active").alias("active_accounts"), "churned"
            ),
            subscription_masks.select(
                "block", F.col("active").alias("active_subscriptions")
            ),
            # Add an empty mask so that every day appears in the output even if there is no activity.
            create_single_row_df(subscription_masks.sparkSession, block=0),
        ]
    )
    counts = activity.count_by_period(
        masks, days, ["active_accounts", "active_subscriptions", "churned"]
    )
    return counts.withColumnRenamed("period", "day").orderBy("day")


def compute_cohort_retention(billing: Billing, as_of: datetime) -> DataFrame:
    """For each monthly cohort of first-time subscribers, count those active at each later month start up to `as_of`.

    Reactivated accounts are counted again, so retention can increase.
    """
    months = get_history_months(billing, as_of) or Months.trailing(as_of, 1)
    account_window = Window.partitionBy("account_id")
    masks = (
        activity.build_subscription_masks(billing, months)
        .transform(
            activity.merge,
            months,
            "account_id",
            ["active"],
            F.min("started_at").alias("started_at"),
        )
        .transform(of_customers, billing)
        .withColumn("start_month", utc_month(F.min("started_at").over(account_window)))
        # Set exactly one bit per account (in any position), so summing over all periods gives the cohort size.
        .withColumn(
            "joined",
            (F.col("block") == F.min("block").over(account_window)).cast("long"),
        )
    )
    return (
        activity.count_by_period(
            masks, months, ["active", "joined"], by=["start_month"]
        )
        .withColumn(
            "cohort_accounts", F.sum("joined").over(Window.partitionBy("start_month"))
        )
        .filter(F.col("period") > F.col("start_month"))
        .select(
            "start_month",
            F.months_between("period", "start_month").cast("int").alias("months_since"),
            "cohort_accounts",
            F.col("active").alias("active_accounts"),
            percent("active", "cohort_accounts").cast("double").alias("retention_pct"),
        )
    )


def compute_survival_curve(billing: Billing, as_of: datetime) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability by subscription age for each plan segment.

    Plan changes and subscriptions still active at `as_of` are right-censored rather than counted as churn.
    The window functions run on pre-aggregated data, with one row per segment and age.
    """
    cutoff = F.lit(to_utc(as_of))
    observed_until = F.least("ended_at", cutoff)

    def count_by_age(df: DataFrame, output_col: str) -> DataFrame:
        age = whole_periods_between("started_at", observed_until, AGE_PERIOD).alias(
            "age_periods"
        )
        return (
            df.filter(F.col("started_at") < observed_until)
            .groupBy("plan_id", age)
            .agg(F.count("*").alias(output_col))
        )

    observed = count_by_age(
        of_customers(
            billing.subscriptions.filter(has_active_status(billing.rules)), billing
        ),
        "leaving",
    )
    churned = count_by_age(
        true_churns(billing).filter(F.col("ended_at") <= cutoff), "events"
    )
    segment_window = Window.partitionBy(*PLAN_SEGMENT_COLUMNS)
    conditional_survival = 1 - F.col("events") / F.col("at_risk")
    return (
        with_plan_details(union_by_name([observed, churned]), billing)
        .groupBy(*PLAN_SEGMENT_COLUMNS, "age_periods")
        .agg(F.sum("leaving").alias("leaving"), F.sum("events").alias("events"))
        .withColumn(
            "at_risk",
            F.sum("leaving").over(segment_window.orderBy(F.desc("age_periods"))),
        )
        .filter(F.col("events") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(segment_window.orderBy("age_periods")),
        )
        .select(*PLAN_SEGMENT_COLUMNS, "age_periods", "at_risk", "events", "survival")
    )
