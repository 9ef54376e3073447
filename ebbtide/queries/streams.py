"""Streaming jobs run on historical data: each replays a stored table in micro-batches until all rows are processed.

To consume a live directory instead, pass `streaming.runner.read_stream` to the job's `start` method.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.periods import Months
from ebbtide.queries.inputs import (
    DEFAULT_AS_OF,
    Source,
    open_billing,
    open_stream_source,
    open_target,
)
from ebbtide.streaming.changes import ChangeIngest, ChangeWindows, SubscriptionUpsert
from ebbtide.streaming.churn import MonthlyChurn
from ebbtide.streaming.overlaps import OverlapAlerts
from ebbtide.streaming.verdicts import CancellationVerdicts


def stream_change_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Ingest each subscription change exactly once and report arrival delays per day."""
    return ChangeIngest(open_target(spark, target)).replay(
        open_stream_source(spark, source, "subscription_changes")
    )


def stream_subscription_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the latest state of each changed subscription, handling late and duplicate events."""
    return SubscriptionUpsert(open_target(spark, target)).replay(
        open_stream_source(spark, source, "subscription_changes")
    )


def stream_cancellation_windows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count opened, cancelled and paused subscriptions in five-minute tumbling windows for the live dashboard."""
    job = ChangeWindows(open_target(spark, target), open_billing(spark, source))
    return job.replay(open_stream_source(spark, source, "subscription_changes"))


def stream_cancellation_verdicts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Classify each cancellation in the change stream as a plan change or a churn alert."""
    job = CancellationVerdicts(open_target(spark, target), open_billing(spark, source))
    return job.replay(open_stream_source(spark, source, "subscription_changes"))


def stream_monthly_churn(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Update monthly churn incrementally, retracting a churn event when its successor subscription arrives."""
    job = MonthlyChurn(
        open_target(spark, target), open_billing(spark, source), Months.trailing(as_of)
    )
    return job.replay(open_stream_source(spark, source, "subscriptions"))


def stream_overlap_alerts(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Emit an alert as soon as an incoming subscription overlaps another on the same account."""
    job = OverlapAlerts(open_target(spark, target), open_billing(spark, source), as_of)
    return job.replay(open_stream_source(spark, source, "subscriptions"))
