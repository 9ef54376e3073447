"""Monthly churn queries: the published report, its variants, daily metrics, snapshots and backfills."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from ebbtide.billing import STRICT_INTERNAL_NAME_PARTS
from ebbtide.operators import kpis, monthly, retention, timeline
from ebbtide.operators.frames import labelled, union_by_name
from ebbtide.periods import TREND_MONTHS, Days, Months, to_utc
from ebbtide.plans import history
from ebbtide.queries.inputs import DEFAULT_AS_OF, Source, open_billing, open_target

CLOCK_DRIFT = timedelta(hours=1)
QUARTER_CLOSE = datetime(2024, 10, 1, tzinfo=timezone.utc)


def monthly_churn(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = TREND_MONTHS,
) -> DataFrame:
    """Return active accounts, churned accounts and churn rate per month, for the last twelve months by default."""
    return monthly.monthly_churn(
        open_billing(spark, source), Months.trailing(as_of, months)
    )


def monthly_churn_with_tolerance(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly churn, treating a successor subscription that starts up to an hour late as a plan change."""
    return monthly.monthly_churn(
        open_billing(spark, source).with_rules(tolerance=CLOCK_DRIFT),
        Months.trailing(as_of),
    )


def monthly_churn_including_paused(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly churn with paused accounts in the denominator, as Finance may define it."""
    return monthly.churn_with_paused_accounts(
        open_billing(spark, source), Months.trailing(as_of)
    )


def monthly_churn_strict_exclusion(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly churn, excluding accounts that match the extended internal name list or are flagged internal."""
    strict_rules = {
        "internal_name_parts": STRICT_INTERNAL_NAME_PARTS,
        "use_internal_flag": True,
    }
    return monthly.monthly_churn(
        open_billing(spark, source).with_rules(**strict_rules), Months.trailing(as_of)
    )


def parent_account_churn(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly churn, counting accounts with the same parent as one company."""
    billing = open_billing(spark, source)
    return monthly.company_churn(
        billing, Months.trailing(as_of), monthly.map_accounts_to_companies(billing)
    )


def naive_vs_true_churn(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how much each month's churn rate is overstated when plan changes count as cancellations."""
    return monthly.naive_vs_true_churn(
        open_billing(spark, source), Months.trailing(as_of)
    )


def churn_by_signup_tier(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly churn by signup tier, regardless of each account's current plan."""
    return monthly.churn_by_signup_tier(
        open_billing(spark, source), Months.trailing(as_of)
    )


def masked_churn(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Split each month's churned accounts into fully churned and those with another active subscription."""
    return timeline.compute_masked_churn(
        open_billing(spark, source), Months.trailing(as_of)
    )


def churn_display_series(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the labelled monthly series and its rolling average, formatted for both the dashboard and the report."""
    monthly_churn_df = monthly_churn(spark, source, as_of)
    audiences = kpis.DASHBOARD, kpis.REPORT
    return union_by_name(
        labelled(
            kpis.display_series(monthly_churn_df, audience), audience=audience.name
        )
        for audience in audiences
    )


def daily_active_accounts(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count active and churned accounts per day over the last year, to trace a churn spike to a specific day."""
    days = Days.between(Months.trailing(as_of).first_day, to_utc(as_of).date())
    return retention.compute_daily_activity(open_billing(spark, source), days)


def quarter_close_snapshot(
    spark: SparkSession,
    source: Source,
    as_of: datetime = QUARTER_CLOSE,
    target: str | None = None,
) -> DataFrame:
    """Compute twelve months of churn as of a past timestamp and store it as a snapshot keyed by `as_of`."""
    return history.store_snapshot(
        open_billing(spark, source), open_target(spark, target), as_of
    )


def monthly_churn_backfill(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
    months: int | None = None,
) -> DataFrame:
    """Backfill monthly churn over the full history, or rebuild only the last `months` months up to `as_of`."""
    billing = open_billing(spark, source)
    warehouse = open_target(spark, target)
    if months is None:
        return history.backfill_monthly_churn(billing, warehouse, as_of)
    return history.rebuild_months(billing, warehouse, Months.trailing(as_of, months))
