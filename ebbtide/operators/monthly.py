"""Monthly account churn: accounts churned in a month divided by accounts active at its start.

An account counts once regardless of its seat count. It can churn in a month without being active at
the start, or while keeping other seats, so a rate may exceed 100%. Reports include every month, unless
there are no customer subscriptions at all.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.billing import SIGNUP_TIERS, Billing
from ebbtide.functions.names import ascii_lower
from ebbtide.functions.rates import mean_of_unrounded_rates, percent
from ebbtide.functions.times import utc_date
from ebbtide.operators import activity
from ebbtide.operators.staging import customers, get_first_start_times, of_customers
from ebbtide.periods import Months, to_utc

ROLLING_MONTHS = 3
CHURN_MEASURES = ("active", "churned")


def monthly_churn(billing: Billing, months: Months) -> DataFrame:
    """Return `cohort_month`, `active_start`, `churned` and `churn_rate_pct` for each of `months`, in order."""
    return churn_from_masks(activity.build_customer_masks(billing, months), months)


def churn_from_masks(masks: DataFrame, months: Months, *group_cols: str) -> DataFrame:
    """Compute monthly churn grouped by `group_cols`, counting each row of `masks` as one entity."""
    counts = activity.count_by_period(masks, months, CHURN_MEASURES, group_cols)
    report = counts.select(
        _cohort_month(), *group_cols, F.col("active").alias("active_start"), "churned"
    )
    return with_churn_rate(report).orderBy("cohort_month", *group_cols)


def with_churn_rate(counts: DataFrame) -> DataFrame:
    """Add `churn_rate_pct`, computed from `churned` and `active_start`; null when no accounts are active."""
    return counts.withColumn(
        "churn_rate_pct", percent("churned", "active_start").cast("double")
    )


def rolling_window(*partition_cols: str) -> WindowSpec:
    """Return a trailing window of `ROLLING_MONTHS` months. Reports have one row per month, so partitions are small."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("cohort_month")
        .rowsBetween(1 - ROLLING_MONTHS, Window.currentRow)
    )


def with_rolling_average(monthly_df: DataFrame) -> DataFrame:
    """Add `churn_rate_3mo_avg`, the moving average of the unrounded rates, ignoring months with a null rate."""
    rolling_avg = mean_of_unrounded_rates("churned", "active_start", rolling_window())
    return monthly_df.withColumn("churn_rate_3mo_avg", rolling_avg.cast("double"))


def get_history_months(billing: Billing, as_of: datetime) -> Months | None:
    """Return the months from the first customer subscription through `as_of`, or None if none starts by that month."""
    first_day = (
        of_customers(get_first_start_times(billing), billing)
        .agg(utc_date(F.min("first_started_at")))
        .first()[0]
    )
    current_month = Months.trailing(as_of, 1)
    if first_day is None or first_day >= current_month.end.date():
        return None
    return Months.between(first_day, to_utc(as_of))


def churn_with_paused_accounts(billing: Billing, months: Months) -> DataFrame:
    """Compute monthly churn over active and paused accounts. `paused_only` counts those that are only paused."""
    masks = activity.build_customer_masks(
        billing.with_rules(include_paused=False), months
    )
    report = activity.count_by_period(
        masks, months, ["in_force", *CHURN_MEASURES]
    ).select(
        _cohort_month(),
        F.col("in_force").alias("active_start"),
        (F.col("in_force") - F.col("active")).alias("paused_only"),
        "churned",
    )
    return with_churn_rate(report).orderBy("cohort_month")


def naive_vs_true_churn(billing: Billing, months: Months) -> DataFrame:
    """Compare monthly rates with and without plan changes counted as churn, with the gap in percentage points."""
    counts = activity.count_by_period(
        activity.build_customer_masks(billing, months),
        months,
        ["cancelled", *CHURN_MEASURES],
    )
    naive_rate = percent("cancelled", "active")
    true_rate = percent("churned", "active")
    return counts.select(
        _cohort_month(),
        F.col("active").alias("active_start"),
        F.col("cancelled").alias("naive_churned"),
        F.col("churned").alias("true_churned"),
        naive_rate.cast("double").alias("naive_rate_pct"),
        true_rate.cast("double").alias("true_rate_pct"),
        (naive_rate - true_rate).cast("double").alias("gap_points"),
    ).orderBy("cohort_month")


def map_accounts_to_companies(billing: Billing) -> DataFrame:
    """Map each customer to a `company_id`: its parent's id, even if that account does not exist, or else its own."""
    return customers(billing).select(
        "account_id", F.coalesce("parent_account_id", "account_id").alias("company_id")
    )


def company_churn(billing: Billing, months: Months, companies: DataFrame) -> DataFrame:
    """Compute monthly churn at company level, counting a company's accounts once.

    `companies` maps every `account_id` to include to its `company_id`. Plan changes are still detected
    per account.
    """
    masks = activity.build_account_masks(billing, months).join(companies, "account_id")
    return churn_from_masks(
        activity.merge(masks, months, "company_id", CHURN_MEASURES), months
    )


def churn_by_signup_tier(billing: Billing, months: Months) -> DataFrame:
    """Compute monthly churn by signup tier, omitting months in which a tier has no active or churned accounts."""
    normalized_tier = ascii_lower(F.trim("tier"))
    signup_tier = (
        F.when(normalized_tier.isin(*SIGNUP_TIERS), normalized_tier)
        .otherwise("unknown")
        .alias("signup_tier")
    )
    tiers = customers(billing).select("account_id", signup_tier)
    report = churn_from_masks(
        activity.build_account_masks(billing, months).join(tiers, "account_id"),
        months,
        "signup_tier",
    )
    return report.filter((F.col("active_start") > 0) | (F.col("churned") > 0))


def _cohort_month() -> Column:
    return F.col("period").alias("cohort_month")
