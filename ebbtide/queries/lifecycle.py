"""Customer lifecycle queries: repeat churn, plan changes, retention and survival."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import (
    chains,
    estimates,
    plan_changes,
    rechurn,
    retention,
    timeline,
)
from ebbtide.periods import Months
from ebbtide.queries.inputs import DEFAULT_AS_OF, Source, open_billing


def first_vs_rechurn(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count accounts that churned in the trailing year, split into first-time and repeat churners."""
    return rechurn.summarize_first_vs_rechurn(
        open_billing(spark, source), Months.trailing(as_of)
    )


def churn_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each account's true cancellations across all history and label them as first or repeat churn."""
    return rechurn.build_churn_sequence(open_billing(spark, source))


def winback_segments(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the win-back list of customers lost within the last year, segmented by first-time or repeat churn."""
    return rechurn.build_winback_segments(
        open_billing(spark, source), as_of, Months.trailing(as_of)
    )


def cancellation_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Break down cancelled rows into plan changes and true churn, as counts and percentages."""
    return plan_changes.cancellation_breakdown(
        plan_changes.cancellation_counts(open_billing(spark, source))
    )


def contamination_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's share of cancellations that are plan changes with the prior twelve-month baseline."""
    return plan_changes.contamination_trend(open_billing(spark, source))


def plan_change_gap_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the gap between a cancellation and the next subscription start by month, to diagnose clock drift."""
    return timeline.profile_plan_change_gaps(open_billing(spark, source))


def plan_change_matrix(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize plan-to-plan transitions in the trailing year and the resulting MRR change."""
    return plan_changes.plan_change_matrix(
        open_billing(spark, source), Months.trailing(as_of)
    )


def plan_change_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each subscription back through its plan changes to the original subscription."""
    return chains.build_plan_change_chains(open_billing(spark, source))


def account_coverage_spells(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each account's continuous coverage periods and the gaps between them."""
    return timeline.build_coverage_spells(open_billing(spark, source), as_of)


def cohort_retention(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of each monthly cohort of first-time subscribers active at every later month start."""
    return retention.compute_cohort_retention(open_billing(spark, source), as_of)


def subscription_survival_curve(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the probability that a subscription survives each age without true churn, by plan segment."""
    return retention.compute_survival_curve(open_billing(spark, source), as_of)


def approx_tenure_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of subscription tenure before a true cancellation, by plan segment."""
    return estimates.estimate_tenure_percentiles(open_billing(spark, source))
