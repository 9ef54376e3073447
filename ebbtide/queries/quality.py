"""Data quality checks on the billing tables and their downstream datasets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import overlaps, quality, timeline
from ebbtide.operators.assertions import find_mismatched_months
from ebbtide.operators.changes import SUBSCRIPTION_LOG
from ebbtide.operators.monthly import monthly_churn
from ebbtide.operators.staging import build_clean_subscriptions, of_customers
from ebbtide.periods import Months
from ebbtide.plans import marts, reports
from ebbtide.queries.inputs import (
    DEFAULT_AS_OF,
    Source,
    open_billing,
    open_table,
    open_target,
)


def validation_report(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the six post-refresh validation checks.

    These cover plan-change contamination, internal account leakage, subscription overlaps, churn spikes,
    orphan accounts and missing end dates.
    """
    return reports.validate(open_billing(spark, source), as_of)


def quality_scorecard(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the dashboard's five data quality badges from the billing data."""
    return reports.score_quality(open_billing(spark, source), as_of)


def churn_rate_anomalies(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the months with churn and flag rates above 15%, which usually indicate a data error."""
    return quality.churn_rate_anomalies(
        monthly_churn(open_billing(spark, source), Months.trailing(as_of))
    )


def subscription_overlaps(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List overlapping subscription pairs within each account, sorted by account and time, for billing to fix."""
    return overlaps.build_overlap_report(open_billing(spark, source), as_of)


def overlap_counts_by_account(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count overlapping subscription pairs per account, to show which accounts trigger the overlap warning."""
    billing = open_billing(spark, source)
    return of_customers(
        overlaps.count_overlaps_by_account(billing.subscriptions, as_of), billing
    )


def orphan_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Customer accounts that have never had a subscription."""
    return quality.orphan_accounts(open_billing(spark, source))


def cancelled_without_end(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find cancelled subscriptions with a null `ended_at`, which never count as churn and stay in every denominator."""
    return timeline.find_cancelled_without_end(
        open_billing(spark, source), Months.trailing(as_of)
    )


def internal_leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts that were staged as customers and later renamed to a test or demo name."""
    return quality.renamed_into_internal(
        open_billing(spark, source), open_table(spark, source, "account_changes")
    )


def churn_reconciliation(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Return the months where the stored monthly mart differs from churn recomputed after applying the change log."""
    billing = open_billing(spark, source)
    warehouse = open_target(spark, target)
    mart = warehouse.table(marts.MONTHLY_MART)
    if not mart.exists():
        marts.refresh_marts(billing, warehouse, as_of, [marts.MONTHLY_MART])
    merged_df = SUBSCRIPTION_LOG.apply(
        billing.subscriptions, open_table(spark, source, SUBSCRIPTION_LOG.name)
    )
    return find_mismatched_months(
        mart.read(),
        build_clean_subscriptions(billing.with_tables(subscriptions=merged_df)),
    )
