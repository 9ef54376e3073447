"""Queries that train machine learning models on the billing tables and return their predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.models.clusters import cluster_churned_accounts
from ebbtide.models.internal_accounts import classify_accounts
from ebbtide.models.outcomes import CHURN_RISK, HORIZON_MONTHS, WINBACK
from ebbtide.periods import Months
from ebbtide.queries.inputs import DEFAULT_AS_OF, Source, open_billing, open_target


def _get_latest_backtest_cutoff(as_of: datetime) -> date:
    """Return the latest month start whose prediction horizon has fully elapsed at `as_of`."""
    return Months.trailing(as_of, HORIZON_MONTHS + 1).first_day


def churn_risk_scores(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Score each active account's risk of churning within three months, backtested on the last three full months."""
    return CHURN_RISK.backtest(
        open_billing(spark, source),
        open_target(spark, target),
        _get_latest_backtest_cutoff(as_of),
    )


def winback_propensity(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Score each churned account's three-month reactivation probability, backtested on the last three full months."""
    return WINBACK.backtest(
        open_billing(spark, source),
        open_target(spark, target),
        _get_latest_backtest_cutoff(as_of),
    )


def internal_account_classifier(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Predict from its name the probability that each account is internal.

    Signups from the last year are held out of training.
    """
    return classify_accounts(
        open_billing(spark, source),
        open_target(spark, target),
        Months.trailing(as_of).start,
    )


def churned_account_clusters(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster churned accounts by tenure, plan, seats and reactivations, for one win-back campaign per cluster."""
    return cluster_churned_accounts(open_billing(spark, source), as_of)
