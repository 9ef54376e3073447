"""First-time churn and re-churn metrics, which drive different win-back campaigns.

Churns are ordered over the full history before a report filters to its months. Only an account's
first cancelled subscription is a first churn, even if a second one has the same end timestamp.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import churn_type, is_cancelled
from ebbtide.functions.rates import percent
from ebbtide.functions.rows import explode_booleans
from ebbtide.functions.times import DAY, whole_periods_between
from ebbtide.operators.skew import SLICE, Slices, skew_aware_join, running_sum
from ebbtide.operators.staging import (
    churn_instants,
    customers,
    of_customers,
    true_churns,
)
from ebbtide.periods import Months, to_utc


def build_churn_sequence(billing: Billing) -> DataFrame:
    """Number each account's churns, ordered by end time and then by subscription id."""
    cancellations = billing.subscriptions.filter(
        is_cancelled() & F.col("ended_at").isNotNull()
    )
    slices = Slices.fit(
        cancellations,
        ["account_id"],
        F.unix_micros("ended_at"),
        F.col("subscription_id"),
    )
    churns = true_churns(billing).select("subscription_id", "account_id", "ended_at")
    numbered = slices.accumulate(churns, churn_seq=running_sum(F.lit(1))).drop(SLICE)
    return numbered.withColumn("churn_type", churn_type(F.col("churn_seq") == 1))


def summarize_first_vs_rechurn(billing: Billing, months: Months) -> DataFrame:
    """Return the account count and date range for first churns and for re-churns in `months`.

    An account can be counted in both rows. The full churn sequence is not needed: an account's first
    churn and its two earliest in `months` are enough, and both are reduced before the shuffle.
    """
    churn_times = churn_instants(billing).filter(F.col("ended_at") < months.end)
    recent_ended_at = F.when(F.col("ended_at") >= months.start, F.col("ended_at"))
    account_stats = churn_times.groupBy("account_id").agg(
        F.min("ended_at").alias("first_ever"),
        F.min(recent_ended_at).alias("first_recent"),
        F.max(recent_ended_at).alias("last_recent"),
        F.sum(F.when(recent_ended_at.isNotNull(), F.col("churn_rows"))).alias(
            "recent_rows"
        ),
    )
    account_stats = of_customers(
        account_stats.filter(F.col("recent_rows") > 0), billing
    ).join(
        _get_second_churn_times(churn_times.filter(months.contain("ended_at"))),
        "account_id",
        "left",
    )
    first_is_recent = F.col("first_ever") == F.col("first_recent")
    is_first = F.col("is_first")
    earliest_churn = F.when(
        ~is_first & first_is_recent, F.col("second_recent")
    ).otherwise(F.col("first_recent"))
    return (
        account_stats.withColumn("is_first", explode_booleans())
        .filter(
            F.when(is_first, first_is_recent).otherwise(
                F.col("recent_rows") > first_is_recent.cast("int")
            )
        )
        .groupBy(churn_type(is_first).alias("churn_type"))
        .agg(
            F.count("*").alias("total_accounts"),
            F.min(earliest_churn).alias("earliest_churn_date"),
            F.max(
                F.when(is_first, F.col("first_ever")).otherwise(F.col("last_recent"))
            ).alias("latest_churn_date"),
        )
        .orderBy("churn_type")
    )


def _get_second_churn_times(churn_times: DataFrame) -> DataFrame:
    """Return each account's second churn time in `churn_times`. Each task shuffles at most two rows per account."""
    row_number = F.row_number().over(
        Window.partitionBy("account_id").orderBy("ended_at")
    )
    is_second = (F.col("place") == 2) | (F.col("churn_rows") > 1)
    return (
        churn_times.withColumn("place", row_number)
        .filter(F.col("place") <= 2)
        .groupBy("account_id")
        .agg(F.min(F.when(is_second, F.col("ended_at"))).alias("second_recent"))
    )


def compute_churn_type_share(billing: Billing, months: Months) -> DataFrame:
    """Return each churn type's account count as a percentage of the total across both types."""
    grand_total = F.sum("total_accounts").over(Window.partitionBy())
    return summarize_first_vs_rechurn(billing, months).select(
        "churn_type",
        "total_accounts",
        percent("total_accounts", grand_total, places=1)
        .cast("double")
        .alias("pct_of_total_churns"),
    )


def summarize_rechurn_by_customer(
    billing: Billing, months: Months, customer_mapping: DataFrame
) -> DataFrame:
    """Summarize first churn and re-churn by customer, given a mapping from `account_id` to `customer_id`.

    `first_for_account` counts the churns that an account-level report would classify as first churns.
    In the re-churn row, these are the re-churns that such a report misses.
    """
    sort_key = F.struct("ended_at", "subscription_id")
    account_stats = (
        true_churns(billing)
        .filter(F.col("ended_at") < months.end)
        .groupBy("account_id")
        .agg(
            F.min(sort_key).alias("own_first"),
            F.count_if(months.contain("ended_at")).alias("recent_rows"),
        )
        .join(customer_mapping.select("account_id", "customer_id"), "account_id")
    )
    first_churns = account_stats.groupBy("customer_id").agg(
        F.min("own_first").alias("customer_first")
    )
    account_first_count = (F.col("own_first.ended_at") >= months.start).cast("long")
    customer_first_count = account_first_count * (
        F.col("own_first") == F.col("customer_first")
    ).cast("long")
    is_first = F.col("is_first")
    return (
        skew_aware_join(
            account_stats.filter(F.col("recent_rows") > 0),
            first_churns,
            ["customer_id"],
            "inner",
        )
        .withColumn("is_first", explode_booleans())
        .withColumn(
            "rows",
            F.when(is_first, customer_first_count).otherwise(
                F.col("recent_rows") - customer_first_count
            ),
        )
        .filter(F.col("rows") > 0)
        .groupBy(churn_type(is_first).alias("churn_type"))
        .agg(
            F.sum("rows").alias("churn_rows"),
            F.count("*").alias("total_accounts"),
            F.count_distinct("customer_id").alias("total_customers"),
            F.sum(
                F.when(is_first, customer_first_count).otherwise(
                    account_first_count - customer_first_count
                )
            ).alias("first_for_account"),
        )
    )


def find_lost_accounts(billing: Billing, as_of: datetime) -> DataFrame:
    """Return the ids of accounts whose subscriptions all ended before `as_of`, regardless of status."""
    has_ended = (F.col("ended_at") < to_utc(as_of)).eqNullSafe(True)
    accounts = billing.subscriptions.groupBy("account_id").agg(
        F.bool_and(has_ended).alias("is_lost")
    )
    return accounts.filter("is_lost").select("account_id")


def build_winback_segments(
    billing: Billing, as_of: datetime, months: Months
) -> DataFrame:
    """Return customers lost by `as_of` who last churned on or after `months.start`, with their churn counts."""
    last_churn = F.col("last_churn")
    return (
        true_churns(billing)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("churn_count"),
            F.max(F.struct("ended_at", "subscription_id", "plan_id")).alias(
                "last_churn"
            ),
        )
        .filter(last_churn.ended_at >= months.start)
        .join(find_lost_accounts(billing, as_of), "account_id")
        .join(customers(billing), "account_id")
        .select(
            "account_id",
            "company_name",
            churn_type(F.col("churn_count") == 1).alias("churn_type"),
            "churn_count",
            last_churn.ended_at.alias("last_churned_at"),
            last_churn.plan_id.alias("last_plan_id"),
            whole_periods_between(last_churn.ended_at, F.lit(to_utc(as_of)), DAY).alias(
                "days_since_churn"
            ),
        )
    )
