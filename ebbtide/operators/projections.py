"""Forecasts from recent months: churn rates by linear trend, and plan mix by Markov chain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.segments import (
    PLAN_SEGMENT_COLUMNS,
    build_attribution_masks,
    collect_monthly_values,
    month_to_month,
    compute_segment_metrics,
)
from ebbtide.periods import Months
from ebbtide.session import materialize

MIN_MONTHS_FOR_TREND = 3


def forecast_churn_rate(billing: Billing, months: Months, ahead: int = 3) -> DataFrame:
    """Extrapolate each plan segment's least-squares churn trend by `ahead` months, clamped at zero.

    The last of `months` is incomplete, so it is forecast rather than fitted.
    """
    current_index = months.size - 1
    month_index = F.months_between("month", F.lit(months.first_day))
    churn_rate = F.col("churned") * 100 / F.col("active_start")
    return (
        compute_segment_metrics(
            billing, Months(months.first_day, current_index), PLAN_SEGMENT_COLUMNS
        )
        .groupBy(*PLAN_SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("months_used"),
            F.regr_slope(churn_rate, month_index).alias("slope"),
            F.regr_intercept(churn_rate, month_index).alias("intercept"),
        )
        .filter(F.col("months_used") >= MIN_MONTHS_FOR_TREND)
        .withColumn(
            "slot", F.explode(F.lit(list(range(current_index, current_index + ahead))))
        )
        .select(
            *PLAN_SEGMENT_COLUMNS,
            months.day(F.col("slot")).alias("month"),
            "months_used",
            F.greatest(
                F.col("intercept") + F.col("slope") * F.col("slot"), F.lit(0.0)
            ).alias("forecast_rate_pct"),
        )
    )


def project_plan_mix(billing: Billing, months: Months, ahead: int = 12) -> DataFrame:
    """Project customer counts by plan `ahead` months from the start of the last month, assuming no new signups.

    Each month, customers change plans or churn at the transition rates observed within `months`.
    """
    transitions = materialize(
        month_to_month(
            collect_monthly_values(
                build_attribution_masks(billing, months), months, F.col("plan_id")
            )
        )
        .filter(F.col("before").isNotNull())
        .groupBy(
            (F.col("slot") == months.size - 1).alias("is_current"),
            F.col("before").alias("plan_id"),
            F.col("after").alias("next_plan_id"),
        )
        .count()
    )
    current_mix = transitions.filter("is_current").select(
        "plan_id", F.lit(0).alias("step"), F.col("count").alias("accounts")
    )
    probabilities = materialize(_compute_transition_probabilities(transitions))
    # Each iteration advances every month projected so far by one step, then re-adds the current month as step 0.
    projected_mix = current_mix
    for _ in range(ahead):
        next_mix = (
            projected_mix.join(probabilities, "plan_id")
            .groupBy(
                F.col("next_plan_id").alias("plan_id"),
                (F.col("step") + 1).alias("step"),
            )
            .agg(F.sum(F.col("accounts") * F.col("chance")).alias("accounts"))
        )
        projected_mix = union_by_name([current_mix, next_mix])
    return projected_mix.filter(F.col("step") > 0).select(
        months.day(F.col("step") + months.size - 1).alias("month"),
        "plan_id",
        F.col("accounts").alias("expected_accounts"),
    )


def _compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the monthly `plan_id` to `next_plan_id` probability (`chance`). Plans with no history retain all accounts."""
    observation_count = F.sum(F.when(~F.col("is_current"), F.col("count"))).over(
        Window.partitionBy("plan_id")
    )
    is_unobserved = F.col("cases").isNull()
    return (
        transitions.withColumn("cases", observation_count)
        .select(
            "plan_id",
            F.when(is_unobserved, F.col("plan_id"))
            .otherwise(F.col("next_plan_id"))
            .alias("next_plan_id"),
            F.when(is_unobserved, 1.0)
            .otherwise(F.col("count") / F.col("cases"))
            .alias("chance"),
        )
        .filter(F.col("next_plan_id").isNotNull())
    )
