"""Staging layer for all metrics: identifies customer accounts and separates churn from plan changes.

Billing records a plan change as a cancellation plus a new subscription that starts at the same
timestamp. Counting raw cancellations would report every upgrade as churn.

Whether an account is a customer does not depend on its subscriptions, so most operators apply
`of_customers` late, after filtering or aggregation has reduced the row count.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing, StagedBilling
from ebbtide.functions.lifecycle import (
    is_active_at,
    is_cancelled,
    is_internal,
    is_active_in_any_period,
    in_force_slot_range,
)
from ebbtide.functions.rows import explode_booleans
from ebbtide.functions.times import floor_div, to_micros, utc_month
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import skew_aware_join
from ebbtide.periods import Months, Periods
from ebbtide.session import materialize, run_concurrently
from ebbtide.sources.schemas import PLANS_SCHEMA

PLAN_DETAIL_COLUMNS = ("plan_name", "billing_cycle", "price_usd")
ENDING_KEY_COLUMNS = ("account_id", "ended_at")


def customers(billing: Billing) -> DataFrame:
    """Return the non-internal accounts included in reports, with all columns."""
    return billing.accounts.filter(~is_internal(billing.rules))


def get_excluded_accounts(billing: Billing) -> DataFrame:
    """Return the internal accounts excluded from reports, with all columns."""
    return billing.accounts.filter(is_internal(billing.rules))


def customer_ids(billing: Billing) -> DataFrame:
    """Return the `account_id` of every customer."""
    return (
        billing.staged.customer_ids
        if billing.staged
        else customers(billing).select("account_id")
    )


def of_customers(rows: DataFrame, billing: Billing) -> DataFrame:
    """Keep the rows whose `account_id` matches an existing customer."""
    return rows.join(customer_ids(billing), "account_id", "left_semi").select(
        rows.columns
    )


def materialize_staging(billing: Billing) -> Billing:
    """Materialize the customer ids and `endings` (the largest shuffle) for reuse across a job's outputs."""
    if billing.staged:
        return billing
    staging_dfs = customer_ids(billing), get_endings(billing)
    return replace(
        billing,
        staged=StagedBilling(
            *run_concurrently(billing.accounts.sparkSession, materialize, staging_dfs)
        ),
    )


def filter_to_known_plans(billing: Billing) -> Billing:
    """Drop subscriptions whose `plan_id` is not in the plans table."""
    valid_subscriptions = billing.subscriptions.join(
        billing.plans.select("plan_id"), "plan_id", "left_semi"
    )
    return billing.with_tables(subscriptions=valid_subscriptions)


def with_plan_details(
    rows: DataFrame, billing: Billing, how: str = "inner"
) -> DataFrame:
    """Add each row's plan name, billing cycle and monthly price."""
    return rows.join(billing.plans, "plan_id", how).select(
        *rows.columns, *PLAN_DETAIL_COLUMNS
    )


def with_subscription_counts(accounts: DataFrame, billing: Billing) -> DataFrame:
    """Add per-account subscription counts: total, cancelled, and cancelled with a null `ended_at`."""
    counts = billing.subscriptions.groupBy("account_id").agg(
        F.count("*").alias("subscription_rows"),
        F.count_if(is_cancelled()).alias("cancelled_rows"),
        F.count_if(is_cancelled() & F.col("ended_at").isNull()).alias(
            "missing_end_rows"
        ),
    )
    return accounts.join(counts, "account_id", "left").fillna(0, counts.columns[1:])


def get_first_start_times(billing: Billing) -> DataFrame:
    """Return the earliest subscription start per account, regardless of status and including internal accounts."""
    return billing.subscriptions.groupBy("account_id").agg(
        F.min("started_at").alias("first_started_at")
    )


def stage_accounts(billing: Billing) -> DataFrame:
    """Return each customer's id, company name and signup time."""
    return customers(billing).select("account_id", "company_name", "created_at")


def stage_plans(billing: Billing) -> DataFrame:
    """Return the plans table with only the columns in `PLANS_SCHEMA`."""
    return billing.plans.select(PLANS_SCHEMA.names)


def endings(subscriptions: DataFrame, tolerance: timedelta = timedelta(0)) -> DataFrame:
    """Aggregate ended subscriptions to one row per account and end timestamp, including internal accounts.

    `ended_rows` counts the subscriptions and `cancelled_rows` the cancelled ones. `is_plan_change_end` is true if
    any of the account's subscriptions starts at that timestamp or up to `tolerance` later, regardless of status
    or plan, even one that is itself ending.

    With zero tolerance, one scan emits both start and end events into a single aggregation, so neither a large
    account nor many subscriptions ending together cause task skew.
    """
    is_end = F.col("is_end")
    count_exprs = F.count_if(is_end).alias("ended_rows"), F.count_if(
        is_end & is_cancelled()
    ).alias("cancelled_rows")
    if tolerance:
        end_events = subscriptions.filter(F.col("ended_at").isNotNull()).withColumn(
            "is_end", F.lit(True)
        )
        return _flag_starts_within(
            end_events.groupBy(*ENDING_KEY_COLUMNS).agg(*count_exprs),
            subscriptions,
            tolerance,
        )
    return (
        subscriptions.withColumn("is_end", explode_booleans())
        .withColumn(
            "ended_at", F.when(is_end, F.col("ended_at")).otherwise(F.col("started_at"))
        )
        .filter(F.col("ended_at").isNotNull())
        .groupBy(*ENDING_KEY_COLUMNS)
        .agg(*count_exprs, F.bool_or(~is_end).alias("is_plan_change_end"))
        .filter(F.col("ended_rows") > 0)
    )


def get_endings(billing: Billing, within: Periods | None = None) -> DataFrame:
    """Return `endings` using `billing.rules`. The optional `within` filter is pushed down to the file scan if possible."""
    subscriptions = billing.subscriptions
    tolerance = billing.rules.tolerance
    if within and not tolerance:
        subscriptions = subscriptions.filter(
            within.contain("started_at") | within.contain("ended_at")
        )
    endings_df = (
        billing.staged.endings if billing.staged else endings(subscriptions, tolerance)
    )
    return endings_df.filter(within.contain("ended_at")) if within else endings_df


def _flag_starts_within(
    endings_df: DataFrame, subscriptions: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Flag endings that are followed within `tolerance` by a subscription start on the same account.

    With timestamps bucketed by `tolerance`, only two starts need checking: the latest in the ending's
    bucket and the earliest in the next. This avoids a one-to-many join between endings and starts.
    """
    bucket_width = to_micros(tolerance)
    start_micros = F.unix_micros("started_at")
    end_micros = F.unix_micros("ended_at")
    in_next_bucket = F.col("offset") == 1
    candidate_starts = (
        subscriptions.withColumn("offset", F.explode(F.lit([0, 1])))
        .groupBy(
            "account_id",
            (floor_div(start_micros, bucket_width) - F.col("offset")).alias("bucket"),
        )
        .agg(
            F.max(F.when(~in_next_bucket, start_micros)).alias("last_start"),
            F.min(F.when(in_next_bucket, start_micros)).alias("next_start"),
        )
    )
    is_plan_change = (F.col("last_start") >= end_micros) | (
        F.col("next_start") <= end_micros + bucket_width
    )
    joined_df = skew_aware_join(
        endings_df.withColumn("bucket", floor_div(end_micros, bucket_width)),
        candidate_starts,
        ["account_id", "bucket"],
    )
    return joined_df.select(
        *endings_df.columns, is_plan_change.eqNullSafe(True).alias("is_plan_change_end")
    )


def get_cancellation_endings(
    billing: Billing, within: Periods | None = None
) -> DataFrame:
    """Return the `endings` that include at least one cancellation."""
    return (
        get_endings(billing, within)
        .filter(F.col("cancelled_rows") > 0)
        .drop("ended_rows")
    )


def churn_instants(billing: Billing, within: Periods | None = None) -> DataFrame:
    """Return churned subscription counts (`churn_rows`) per account and timestamp, including internal accounts."""
    churn_endings = get_cancellation_endings(billing, within).filter(
        ~F.col("is_plan_change_end")
    )
    return churn_endings.select(
        *ENDING_KEY_COLUMNS, F.col("cancelled_rows").alias("churn_rows")
    )


def flag_plan_changes(billing: Billing) -> DataFrame:
    """Add a non-null `is_plan_change_end` flag to every subscription. Rows with a null `ended_at` skip the join."""
    subscriptions = billing.subscriptions
    is_open = F.col("ended_at").isNull()
    plan_changes = (
        get_endings(billing)
        .filter("is_plan_change_end")
        .select(*ENDING_KEY_COLUMNS, "is_plan_change_end")
    )
    flagged = union_by_name(
        [
            subscriptions.filter(is_open),
            skew_aware_join(
                subscriptions.filter(~is_open), plan_changes, ENDING_KEY_COLUMNS
            ),
        ]
    )
    return flagged.fillna(False, ["is_plan_change_end"])


def build_clean_subscriptions(billing: Billing) -> DataFrame:
    """Return customer subscriptions with plan changes flagged."""
    return of_customers(flag_plan_changes(billing), billing)


def true_churns(billing: Billing, within: Periods | None = None) -> DataFrame:
    """Return cancelled customer subscriptions with an end time (optionally `within` periods), excluding plan changes."""
    cancelled = billing.subscriptions.filter(
        is_cancelled() & (within.contain("ended_at") if within else F.lit(True))
    )
    churn_keys = of_customers(
        churn_instants(billing, within).select(*ENDING_KEY_COLUMNS), billing
    )
    return skew_aware_join(
        cancelled, churn_keys, ENDING_KEY_COLUMNS, "left_semi"
    ).select(cancelled.columns)


def build_staging_views(billing: Billing) -> dict[str, DataFrame]:
    """Return the three staging DataFrames, keyed by SQL view name."""
    return {
        "stg_accounts": stage_accounts(billing),
        "stg_plans": stage_plans(billing),
        "stg_subscriptions": build_clean_subscriptions(billing),
    }


def get_active_subscriptions(billing: Billing, as_of: datetime) -> DataFrame:
    """Return the customer subscriptions that are active at `as_of`."""
    return of_customers(
        billing.subscriptions.filter(is_active_at(as_of, billing.rules)), billing
    )


def get_active_subscription_months(billing: Billing, months: Months) -> DataFrame:
    """Return one row per customer subscription for each month start at which it is active."""
    active_subscriptions = of_customers(
        billing.subscriptions.filter(is_active_in_any_period(months, billing.rules)),
        billing,
    )
    return active_subscriptions.withColumn(
        "slot", F.explode(F.sequence(*in_force_slot_range(months)))
    ).select(
        months.day(F.col("slot")).alias("month"),
        "subscription_id",
        "account_id",
        "plan_id",
    )


def get_churn_events(billing: Billing, months: Months) -> DataFrame:
    """Return one row per subscription churned in `months`, with its churn month and plan details (null if unknown)."""
    churns = with_plan_details(true_churns(billing, months), billing, "left")
    return churns.select(
        "subscription_id",
        "account_id",
        utc_month("ended_at").alias("month"),
        "started_at",
        "ended_at",
        *PLAN_DETAIL_COLUMNS
    )
