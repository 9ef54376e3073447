"""Change data capture (CDC) queries that apply the change logs to stored tables and results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.changes import ACCOUNT_LOG, SUBSCRIPTION_LOG, ChangeLog
from ebbtide.operators.quality import with_exclusion_flips
from ebbtide.plans import incremental
from ebbtide.plans.history import store_version_history
from ebbtide.plans.loading import merge_changes
from ebbtide.queries.inputs import (
    DEFAULT_AS_OF,
    Source,
    open_billing,
    open_table,
    open_target,
)


def _merge_change_log(
    log: ChangeLog, spark: SparkSession, source: Source, target: str | None
) -> DataFrame:
    warehouse = open_target(spark, target)
    warehouse.create_missing({log.table: open_table(spark, source, log.table)})
    return merge_changes(log, open_table(spark, source, log.name), warehouse)


def _open_change_logs(spark: SparkSession, source: Source) -> incremental.Changes:
    return incremental.Changes(
        *(open_table(spark, source, log.name) for log in incremental.LOGS)
    )


def subscription_change_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of the subscriptions, and return the merged table."""
    return _merge_change_log(SUBSCRIPTION_LOG, spark, source, target)


def account_change_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of the accounts, flagging those whose internal status changed."""
    return with_exclusion_flips(
        _merge_change_log(ACCOUNT_LOG, spark, source, target),
        open_billing(spark, source),
    )


def subscription_version_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write every version of each subscription with its validity interval (SCD Type 2)."""
    log = SUBSCRIPTION_LOG
    snapshot_df = open_table(spark, source, log.table)
    changes_df = open_table(spark, source, log.name)
    return store_version_history(
        log, snapshot_df, changes_df, open_target(spark, target)
    )


def incremental_clean_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the cleaned subscriptions from both change logs, and return the changed rows."""
    snapshot = open_billing(spark, source)
    changes = _open_change_logs(spark, source)
    return incremental.refresh_clean_base(snapshot, changes, open_target(spark, target))


def incremental_mart_refresh(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Incrementally refresh the monthly mart from both change logs, and flag the restated months."""
    snapshot = open_billing(spark, source)
    changes = _open_change_logs(spark, source)
    return incremental.refresh_monthly_mart(
        snapshot, changes, open_target(spark, target), as_of
    )
