"""Churn and monthly recurring revenue (MRR) by plan.

At each month start, an account is attributed to the plan of its most recently started active
subscription. Churn is attributed to the plan of the cancelled subscription, and every cancelled
subscription adds its price to churned MRR. Prices are monthly, including for annual plans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import is_active_in_any_period
from ebbtide.functions.rates import MONEY_TYPE, percent
from ebbtide.operators import activity
from ebbtide.operators.monthly import with_churn_rate
from ebbtide.operators.skew import Slices, preceding_bit_or, skew_aware_join
from ebbtide.operators.staging import (
    PLAN_DETAIL_COLUMNS,
    get_churn_events,
    customers,
    get_first_start_times,
    of_customers,
    filter_to_known_plans,
    with_plan_details,
)
from ebbtide.periods import Months

PLAN_SEGMENT_COLUMNS = ("plan_name", "billing_cycle")
TIER_SEGMENT_COLUMNS = ("plan_name",)
MONTHS_PER_YEAR = 12


def build_attribution_masks(billing: Billing, months: Months) -> DataFrame:
    """Return active customer subscriptions, each with a bitmask of the months its account is attributed to it.

    An account's subscriptions are ordered by start time and then by id, both descending. The `counted`
    mask holds the month starts at which a subscription is active and no preceding subscription is.
    """
    active_subscriptions = billing.subscriptions.filter(
        is_active_in_any_period(months, billing.rules)
    )
    masks = activity.build_subscription_masks(
        billing.with_tables(subscriptions=active_subscriptions), months
    )
    slices = Slices.fit(
        masks,
        ["account_id", "block"],
        -F.unix_micros("started_at"),
        F.bitwise_not("subscription_id"),
    )
    cumulative_masks = slices.accumulate(
        of_customers(masks, billing), taken=preceding_bit_or(F.col("active"))
    )
    return cumulative_masks.withColumn(
        "counted", activity.subtract_mask("active", "taken")
    )


def collect_monthly_values(
    attribution_masks: DataFrame, months: Months, value: Column
) -> DataFrame:
    """Collect each account's monthly `value` from `build_attribution_masks` into the array `held` (null if inactive)."""
    monthly_values = [
        F.max(F.when(activity.has_slot("counted", slot), value))
        for slot in range(months.size)
    ]
    return attribution_masks.groupBy("account_id").agg(
        F.array(*monthly_values).alias("held")
    )


def month_to_month(accounts: DataFrame) -> DataFrame:
    """Explode `held` into one row per account and `slot`, with that month's value (`before`) and the next (`after`)."""
    by_month = accounts.select("*", F.posexplode("held").alias("slot", "before"))
    return by_month.withColumn("after", F.get("held", F.col("slot") + 1))


def get_plan_at_month_start(billing: Billing, months: Months) -> DataFrame:
    """Return the single subscription and plan that each customer is attributed to at each month start."""
    attribution_masks = with_plan_details(
        build_attribution_masks(filter_to_known_plans(billing), months), billing
    )
    return (
        activity.explode_slots(attribution_masks, months)
        .filter(F.getbit("counted", "bit") == 1)
        .select(
            months.day(F.col("slot")).alias("month"),
            "account_id",
            "subscription_id",
            *PLAN_DETAIL_COLUMNS,
        )
    )


def aggregate_active_by_segment(
    billing: Billing, months: Months, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute `active_start` and `mrr_at_start` for each month and segment with active accounts."""
    mask_counts = (
        build_attribution_masks(filter_to_known_plans(billing), months)
        .groupBy("plan_id", "block", "counted")
        .count()
    )
    mrr = F.sum(F.col("count") * F.col("price_usd")).cast(MONEY_TYPE)
    return (
        activity.explode_slots(with_plan_details(mask_counts, billing), months)
        .filter(F.getbit("counted", "bit") == 1)
        .groupBy(months.day(F.col("slot")).alias("month"), *segment_cols)
        .agg(F.sum("count").alias("active_start"), mrr.alias("mrr_at_start"))
    )


def aggregate_churned_by_segment(
    billing: Billing, months: Months, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute the `churned` account count and `churned_mrr` for each month and segment with churn."""
    return (
        get_churn_events(billing, months)
        .groupBy("month", *segment_cols)
        .agg(
            F.count_distinct("account_id").alias("churned"),
            F.sum("price_usd").alias("churned_mrr"),
        )
    )


def compute_segment_metrics(
    billing: Billing, months: Months, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute starting and churned accounts and MRR. Churn in segments with no active accounts is excluded."""
    join_keys = ["month", *segment_cols]
    return (
        aggregate_active_by_segment(billing, months, segment_cols)
        .join(
            aggregate_churned_by_segment(billing, months, segment_cols),
            join_keys,
            "left",
        )
        .withColumns(
            {
                "churned": F.coalesce("churned", F.lit(0)),
                "churned_mrr": _money_or_zero(F.col("churned_mrr")),
            }
        )
    )


def compute_churn_by_segment(
    billing: Billing, months: Months, segment_cols: Sequence[str] = PLAN_SEGMENT_COLUMNS
) -> DataFrame:
    """Compute account churn per month and segment, sorted by month and then by segment."""
    counts = compute_segment_metrics(billing, months, segment_cols).select(
        "month", *segment_cols, "active_start", "churned"
    )
    return with_churn_rate(counts).orderBy("month", *segment_cols)


def revenue_churn_by_plan(billing: Billing, months: Months) -> DataFrame:
    """Compute account ("logo") churn and revenue churn per month, plan name and billing cycle."""
    return compute_segment_metrics(billing, months, PLAN_SEGMENT_COLUMNS).withColumns(
        {
            "logo_churn_rate_pct": percent("churned", "active_start").cast("double"),
            "mrr_churn_rate_pct": percent("churned_mrr", "mrr_at_start").cast("double"),
        }
    )


def arr_lost(revenue_churn: DataFrame) -> DataFrame:
    """Filter the output of `revenue_churn_by_plan` to rows with churn and annualize their churned MRR."""
    return revenue_churn.filter(F.col("churned") > 0).select(
        "month",
        *PLAN_SEGMENT_COLUMNS,
        "active_start",
        "churned",
        "logo_churn_rate_pct",
        "churned_mrr",
        (F.col("churned_mrr") * MONTHS_PER_YEAR).cast(MONEY_TYPE).alias("arr_lost"),
    )


def reconcile_plan_totals(billing: Billing, months: Months) -> DataFrame:
    """Reconcile each month's churn by plan with its total churn.

    `dropped_accounts` counts accounts that churned only in segments excluded from the report.
    `extra_counts` is the overcount from accounts that churned in multiple reported segments.
    """
    join_keys = ["month", *PLAN_SEGMENT_COLUMNS]
    churned_segments = (
        get_churn_events(billing, months).select("account_id", *join_keys).distinct()
    )
    segment_count = F.col("shown_segments")
    return (
        skew_aware_join(
            churned_segments,
            aggregate_active_by_segment(billing, months, PLAN_SEGMENT_COLUMNS),
            join_keys,
        )
        .groupBy("month", "account_id")
        .agg(F.count("active_start").alias("shown_segments"))
        .groupBy("month")
        .agg(
            F.count("*").alias("total_churned"),
            F.count_if(segment_count == 0).alias("dropped_accounts"),
            F.sum(F.greatest(segment_count - 1, F.lit(0))).alias("extra_counts"),
            F.sum(segment_count).alias("segment_churned"),
        )
    )


def get_top_churned_accounts(
    billing: Billing, months: Months, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` accounts by churned MRR in each month, breaking ties by lowest account id.

    Spark applies the rank limit within each task before shuffling by month.
    """
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("churned_mrr"), "account_id"
    )
    ranked = (
        get_churn_events(billing, months)
        .groupBy("month", "account_id")
        .agg(
            F.count("*").alias("churn_rows"),
            _money_or_zero(F.sum("price_usd")).alias("churned_mrr"),
        )
        .withColumn("loss_rank", F.row_number().over(rank_window))
        .filter(F.col("loss_rank") <= top_n)
    )
    # Safe to broadcast: at most `top_n` rows per month.
    enriched = customers(billing).join(F.broadcast(ranked), "account_id")
    return enriched.select(
        "month", "loss_rank", "account_id", "company_name", "churn_rows", "churned_mrr"
    )


def growth_bridge(billing: Billing, months: Months) -> DataFrame:
    """Compute account and MRR movements from each month start to the next, for all but the last of `months`."""
    masks_with_prices = with_plan_details(
        build_attribution_masks(billing, months), billing, "left"
    )
    was_active = F.col("before").isNotNull()
    is_active = F.col("after").isNotNull()
    mrr_change = F.zeroifnull("after") - F.zeroifnull("before")
    movement = (
        F.when(~was_active & (months.slot("first_started_at") >= F.col("slot")), "new")
        .when(~was_active, "returned")
        .when(~is_active, "left")
        .when(mrr_change > 0, "upgraded")
        .when(mrr_change < 0, "downgraded")
        .otherwise("unchanged")
    )
    return (
        collect_monthly_values(masks_with_prices, months, F.zeroifnull("price_usd"))
        .join(get_first_start_times(billing), "account_id")
        .transform(month_to_month)
        .filter((F.col("slot") < months.size - 1) & (was_active | is_active))
        .groupBy(months.day(F.col("slot")).alias("month"), movement.alias("movement"))
        .agg(
            F.count("*").alias("total_accounts"),
            F.sum(mrr_change).cast(MONEY_TYPE).alias("mrr_change"),
        )
    )


def _money_or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)
