"""Streaming jobs for subscription changes: ingestion, windowed counts and latest-state upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import is_cancelled
from ebbtide.functions.times import to_micros, micros_between, utc_date
from ebbtide.operators.changes import SUBSCRIPTION_LOG
from ebbtide.operators.frames import labelled, union_by_name
from ebbtide.operators.staging import get_excluded_accounts
from ebbtide.session import run_concurrently
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.skipping import build_range_filter
from ebbtide.sources.tables import Table, get_quarantine_table_name
from ebbtide.sources.updates import UpsertTable
from ebbtide.streaming.runner import StreamJob, get_batch_label, cached

# Dashboard refresh interval. Used as both the tumbling window size and the threshold for late changes.
REFRESH_PERIOD = timedelta(minutes=5)


def _deduplicate_changes(
    batch_df: DataFrame, sink_tables: Sequence[Table], label: str
) -> DataFrame:
    """Deduplicate a batch and drop the changes that earlier batches already wrote to `sink_tables`."""
    seen_ids_df = union_by_name(
        table.read(batch_df.select("change_id").schema, before=label)
        for table in sink_tables
    )
    return batch_df.distinct().join(
        seen_ids_df.filter(build_range_filter(batch_df, "change_id")),
        "change_id",
        "left_anti",
    )


class ChangeIngest(StreamJob):
    """Ingests each change exactly once, even if late or duplicated. Valid changes are logged, the rest quarantined."""

    LOG = SUBSCRIPTION_LOG.name
    QUARANTINE = get_quarantine_table_name(SUBSCRIPTION_LOG.name)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_id)
        is_valid = SUBSCRIPTION_LOG.is_valid()
        with cached(_deduplicate_changes(batch_df, self._tables(), label)) as new_df:
            outputs = {
                self.LOG: new_df.filter(is_valid),
                self.QUARANTINE: new_df.filter(~is_valid),
            }
            run_concurrently(
                self.target.spark,
                lambda output: self.remember(*output, label, ["change_id"]),
                outputs.items(),
            )

    def result(self) -> DataFrame:
        """Return ingested change counts and arrival delay metrics by change date and outcome."""
        outcome = F.when(SUBSCRIPTION_LOG.is_valid(), F.col("op")).otherwise("invalid")
        delay = micros_between("changed_at", "received_at")
        return (
            union_by_name(table.read(SCHEMAS[self.LOG]) for table in self._tables())
            .groupBy(utc_date("changed_at").alias("day"), outcome.alias("outcome"))
            .agg(
                F.count("*").alias("changes"),
                F.count_if(delay > to_micros(REFRESH_PERIOD)).alias("late_changes"),
                F.max(delay).alias("max_delay_micros"),
            )
        )

    def _tables(self) -> list[Table]:
        return [self.target.table(self.LOG), self.target.table(self.QUARANTINE)]


class SubscriptionUpsert(StreamJob):
    """Upserts each changed subscription's latest state. Keeps tombstones so late changes cannot undo a delete."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._state().upsert(
            SUBSCRIPTION_LOG.latest(batch_df), get_batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        return self._state().read()

    def _state(self) -> UpsertTable:
        return UpsertTable(
            self.target.table("subscription_state"),
            ["subscription_id"],
            "last_change_id",
        )


@dataclass(frozen=True)
class ChangeWindows(StreamJob):
    """Counts opened, cancelled and paused subscriptions in event-time windows of `REFRESH_PERIOD`.

    Accounts marked as internal in `billing` are excluded; accounts not yet in `billing` are counted.
    """

    billing: Billing

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_id)
        dedup_table_name = "counted_changes"
        valid_df = (
            SUBSCRIPTION_LOG.valid(batch_df)
            .filter(F.col("op") != "delete")
            .select("change_id", "account_id", "op", "status", "changed_at")
        )
        excluded_df = (
            get_excluded_accounts(self.billing)
            .select("account_id")
            .filter(build_range_filter(valid_df, "account_id"))
        )
        new_df = _deduplicate_changes(
            valid_df, [self.target.table(dedup_table_name)], label
        ).join(excluded_df, "account_id", "left_anti")
        window = F.window("changed_at", f"{REFRESH_PERIOD.seconds} seconds")
        count_exprs = {
            "changes": F.count("*"),
            "opened": F.count_if(F.col("op") == "insert"),
            "cancelled": F.count_if(is_cancelled()),
            "paused": F.count_if(F.col("status") == "paused"),
        }
        appended_df, _ = self.remember(dedup_table_name, new_df, label, ["change_id"])
        by_window = appended_df.groupBy(window.start.alias("window_start"))
        deltas_df = labelled(
            by_window.agg(*(expr.alias(name) for name, expr in count_exprs.items())),
            batch_id=batch_id,
        )
        windows_table = self._windows()
        if not windows_table.table.has_label(label):
            stored_df = windows_table.read(deltas_df.schema).filter(
                build_range_filter(deltas_df, "window_start")
            )
            combined = deltas_df.unionByName(
                stored_df.join(deltas_df, "window_start", "left_semi")
            ).groupBy("window_start")
            windows_table.upsert(
                labelled(
                    combined.agg(*(F.sum(name).alias(name) for name in count_exprs)),
                    batch_id=batch_id,
                ),
                label,
            )

    def result(self) -> DataFrame:
        return self._windows().read().drop("batch_id")

    def _windows(self) -> UpsertTable:
        return UpsertTable(
            self.target.table("change_windows", ["window_start"]),
            ["window_start"],
            "batch_id",
        )
