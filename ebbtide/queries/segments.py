"""Churn and revenue metrics by plan and tier, with forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import estimates, kpis, projections, segments
from ebbtide.periods import SEGMENT_MONTHS, Months
from ebbtide.plans.history import store_account_sketches
from ebbtide.queries.inputs import DEFAULT_AS_OF, Source, open_billing, open_target


def churn_by_plan(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = SEGMENT_MONTHS,
) -> DataFrame:
    """Compute account churn by plan name and billing cycle, for the last six months by default."""
    return segments.compute_churn_by_segment(
        open_billing(spark, source), Months.trailing(as_of, months)
    )


def churn_by_tier(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = SEGMENT_MONTHS,
) -> DataFrame:
    """Compute account churn by plan name across billing cycles, for the last six months by default."""
    return segments.compute_churn_by_segment(
        open_billing(spark, source),
        Months.trailing(as_of, months),
        segments.TIER_SEGMENT_COLUMNS,
    )


def average_churn_by_tier(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each tier's average monthly churn rate over the last six months."""
    return kpis.average_churn_by_tier(churn_by_tier(spark, source, as_of))


def tier_churn_matrix(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Pivot six months of churn rates into one column for each of the three main tiers."""
    return kpis.tier_churn_matrix(churn_by_tier(spark, source, as_of))


def arr_lost_by_segment(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute lost annual recurring revenue (ARR) for each plan segment with churn in the last six months."""
    months = Months.trailing(as_of, SEGMENT_MONTHS)
    return segments.arr_lost(
        segments.revenue_churn_by_plan(open_billing(spark, source), months)
    )


def plan_total_reconciliation(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile per-plan churn counts with the monthly total, showing dropped and double-counted accounts."""
    return segments.reconcile_plan_totals(
        open_billing(spark, source), Months.trailing(as_of, SEGMENT_MONTHS)
    )


def top_churned_accounts(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top ten accounts by churned monthly recurring revenue (MRR) for each of the last twelve months."""
    return segments.get_top_churned_accounts(
        open_billing(spark, source), Months.trailing(as_of)
    )


def account_growth_bridge(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Break down the change in accounts and MRR between consecutive month starts by movement type."""
    return segments.growth_bridge(open_billing(spark, source), Months.trailing(as_of))


def churn_rate_forecast(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast three months of churn rates per plan segment from the linear trend of the last five full months."""
    return projections.forecast_churn_rate(
        open_billing(spark, source), Months.trailing(as_of, SEGMENT_MONTHS)
    )


def plan_mix_projection(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Project the plan mix of current customers twelve months ahead, using last year's transition probabilities."""
    return projections.project_plan_mix(
        open_billing(spark, source), Months.trailing(as_of)
    )


def approx_active_accounts(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Estimate distinct active accounts per plan by month, quarter and year from stored cardinality sketches."""
    sketches = store_account_sketches(
        open_billing(spark, source), open_target(spark, target), Months.trailing(as_of)
    )
    return estimates.estimate_distinct_accounts(sketches)
