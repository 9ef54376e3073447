"""Classify each cancellation in the change stream as a plan change or a churn alert."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import is_cancelled
from ebbtide.functions.times import floor_div, to_micros
from ebbtide.operators.changes import SUBSCRIPTION_LOG
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import Slices, skew_aware_join, preceding_max
from ebbtide.operators.staging import of_customers
from ebbtide.sources.skipping import CoveringRanges, build_range_filter
from ebbtide.sources.updates import UpsertTable
from ebbtide.streaming.runner import StreamJob, get_batch_label

# Billing commits a plan change's cancellation and insert within this interval of each other, in either order.
COMMIT_TOLERANCE = timedelta(hours=1)

_SUCCESSOR_JOIN_KEYS = ["account_id", "instant"]


@dataclass(frozen=True)
class CancellationVerdicts(StreamJob):
    """Maintains one classification per cancellation for the customers in `billing`.

    A cancellation is initially 'churn' and is updated to 'plan_change' when its successor arrives: an insert
    for the same account that starts at the cancellation's end time and was committed within `COMMIT_TOLERANCE`.
    """

    billing: Billing

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_id)
        pruned_billing = self.billing.with_tables(
            accounts=self.billing.accounts.filter(
                build_range_filter(batch_df, "account_id")
            )
        )
        events_df = of_customers(_extract_boundary_events(batch_df), pruned_billing)
        new_df, history_df = self.remember(
            "ends_and_starts", events_df, label, ["committed"]
        )
        commit_ranges = CoveringRanges(new_df, "committed")

        def is_committed_within(margin: timedelta) -> Column:
            return commit_ranges.meets("committed", margin=to_micros(margin))

        # A new start can reclassify cancellations within one tolerance, which depend on starts one tolerance further.
        candidates_df = new_df.unionByName(
            history_df.filter(is_committed_within(2 * COMMIT_TOLERANCE))
        )
        affected_df = skew_aware_join(
            candidates_df,
            new_df.select(_SUCCESSOR_JOIN_KEYS).distinct(),
            _SUCCESSOR_JOIN_KEYS,
            "left_semi",
        )
        cancellations_df = _join_successors(
            affected_df, spread_like=candidates_df
        ).filter(is_committed_within(COMMIT_TOLERANCE))
        classified_df = cancellations_df.select(
            "change_id",
            "subscription_id",
            "account_id",
            F.col("instant").alias("ended_at"),
            F.when(F.col("successor_id").isNull(), "churn")
            .otherwise("plan_change")
            .alias("verdict"),
            "successor_id",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        self._verdicts().upsert(classified_df, label)

    def result(self) -> DataFrame:
        return self._verdicts().read().drop("batch_id")

    def _verdicts(self) -> UpsertTable:
        return UpsertTable(
            self.target.table("cancellation_verdicts"), ["change_id"], "batch_id"
        )


def _extract_boundary_events(changes_df: DataFrame) -> DataFrame:
    """Return an end event per valid cancellation and a start event per valid insert. One change can yield both."""

    def select_events(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.select(
            "account_id",
            F.col(timestamp_col).alias("instant"),
            F.lit(timestamp_col == "ended_at").alias("is_end"),
            F.col("changed_at").alias("committed"),
            "change_id",
            "subscription_id",
        )

    valid_df = SUBSCRIPTION_LOG.valid(changes_df).filter(F.col("op") != "delete")
    ends_df = select_events(
        valid_df.filter(is_cancelled() & F.col("ended_at").isNotNull()), "ended_at"
    )
    return union_by_name(
        [ends_df, select_events(valid_df.filter(F.col("op") == "insert"), "started_at")]
    ).distinct()


def _join_successors(events_df: DataFrame, spread_like: DataFrame) -> DataFrame:
    """Return one row per end event in `events_df`, with the highest subscription id among its successors.

    Commit times are bucketed into blocks of twice the tolerance, so the window around an end event spans the
    tail of one block and the head of the next. A forward and a backward running max over each block then find
    the highest id. This avoids a many-to-many join of ends and starts when many seats change plan together.
    """
    tolerance = to_micros(COMMIT_TOLERANCE)
    is_end = F.col("is_end")
    direction = F.col("direction")

    def explode_directions(df: DataFrame) -> DataFrame:
        boundary = F.unix_micros("committed") + F.when(
            is_end, direction * F.lit(tolerance).cast("long")
        ).otherwise(0)
        exploded_df = df.withColumn("direction", F.explode(F.lit([1, -1])))
        return exploded_df.withColumns(
            {
                "block": floor_div(boundary, 2 * tolerance),
                "position": boundary * direction,
            }
        )

    partition_keys = [*_SUCCESSOR_JOIN_KEYS, "direction", "block"]
    slices = Slices.fit(
        explode_directions(spread_like),
        partition_keys,
        F.col("position"),
        is_end.cast("int"),
        F.col("change_id"),
    )
    running_max_df = slices.accumulate(
        explode_directions(events_df),
        successor_id=preceding_max(F.when(~is_end, F.col("subscription_id"))),
    )
    return (
        running_max_df.filter(is_end)
        .groupBy(events_df.columns)
        .agg(F.max("successor_id").alias("successor_id"))
    )
