"""Staging queries: the cleaned base data and the row-level records behind the churn metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import kpis, quality, segments, staging
from ebbtide.periods import SEGMENT_MONTHS, Months
from ebbtide.plans.marts import CLEAN_BASE_VIEW
from ebbtide.queries.inputs import DEFAULT_AS_OF, Source, open_billing


def staged_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer accounts, excluding those with a test or demo name."""
    return staging.stage_accounts(open_billing(spark, source))


def internal_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the accounts excluded by the internal name filter, so staff can review them for false positives."""
    return quality.internal_account_holdings(open_billing(spark, source))


def clean_base_view(spark: SparkSession, source: Source) -> DataFrame:
    """Customer subscriptions with plan changes flagged, also exposed to SQL as v_subscriptions_clean."""
    staging.build_clean_subscriptions(
        open_billing(spark, source)
    ).createOrReplaceTempView(CLEAN_BASE_VIEW)
    return spark.table(CLEAN_BASE_VIEW)


def subscriptions_active_at(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return customer subscriptions active at the start of the `as_of` month, with plan and price."""
    billing = open_billing(spark, source)
    return staging.with_plan_details(
        staging.get_active_subscriptions(billing, Months.trailing(as_of, 1).start),
        billing,
    )


def active_subscription_months(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per active subscription and month start in the last year (the basis of churn denominators)."""
    return staging.get_active_subscription_months(
        open_billing(spark, source), Months.trailing(as_of)
    )


def churn_events(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return true cancellations in the last year, with month, plan and price (the basis of churn numerators)."""
    return staging.get_churn_events(open_billing(spark, source), Months.trailing(as_of))


def plan_at_month_start(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the single plan attributed to each account at each of the last six month starts."""
    return segments.get_plan_at_month_start(
        open_billing(spark, source), Months.trailing(as_of, SEGMENT_MONTHS)
    )


def dataset_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute post-load control totals: row counts per table, true cancellations and plan changes."""
    return kpis.dataset_summary(open_billing(spark, source))
