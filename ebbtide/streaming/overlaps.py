"""Overlap alerts over a stream of subscription rows. Each subscription must arrive once, in any order."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.operators.frames import labelled, union_by_name
from ebbtide.operators.overlaps import (
    get_coverage_spans,
    compute_time_slices,
    find_overlapping_spans,
    find_overlapping_pairs,
)
from ebbtide.operators.skew import skew_aware_join
from ebbtide.operators.staging import of_customers
from ebbtide.periods import to_utc
from ebbtide.sources.skipping import CoveringRanges, any_of, build_range_filter
from ebbtide.streaming.runner import StreamJob, get_batch_label, cached

OVERLAP_KEYS = ("account_id", "subscription_id_1", "subscription_id_2", "overlap_start")
# Sentinel end timestamp for open-ended stored spans.
OPEN_END_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59, 999_999, timezone.utc)
# A batch's largest accounts get their own time-range filters on history, if they reach the minimum row count.
MAX_HOT_ACCOUNTS = 2
HOT_ACCOUNT_MIN_ROWS = 100


@dataclass(frozen=True)
class OverlapAlerts(StreamJob):
    """Emits one alert per overlap between a customer's subscriptions, in the batch that completes the pair.

    Open-ended spans are stored as open-ended, so the output does not depend on the job's start time. If `as_of`
    is set, the result ends them at that timestamp and excludes overlaps that have not started by then.
    """

    billing: Billing
    as_of: datetime | None = None

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_id)
        is_new = F.col("is_new")
        account_filter = build_range_filter(batch_df, "account_id")
        pruned_billing = self.billing.with_tables(
            accounts=self.billing.accounts.filter(account_filter)
        )
        batch_spans_df = of_customers(
            get_coverage_spans(batch_df, OPEN_END_TIMESTAMP), pruned_billing
        ).drop("plan_id")
        new_df, history_df = self.remember(
            "spans", batch_spans_df, label, ["account_id", "started_at"]
        )
        pruned_history_df = history_df.filter(
            account_filter & _build_overlap_filter(new_df)
        )
        bounds_df = new_df.groupBy("account_id").agg(
            F.min("started_at").alias("since"), F.max("ended_at").alias("until")
        )
        candidates_df = skew_aware_join(
            pruned_history_df, bounds_df, ["account_id"], "inner"
        ).filter("started_at < until AND ended_at > since")
        spans_df = union_by_name(
            [
                labelled(new_df, is_new=True),
                labelled(candidates_df.select(new_df.columns), is_new=False),
            ]
        )
        with cached(
            find_overlapping_spans(
                spans_df, compute_time_slices(new_df.union(pruned_history_df))
            )
        ) as segments_df:
            later_is_new_df = find_overlapping_pairs(segments_df, later=is_new)
            pairs_df = later_is_new_df.union(
                find_overlapping_pairs(segments_df, earlier=is_new, later=~is_new)
            )
            nullable_end = F.nullif("overlap_end", F.lit(OPEN_END_TIMESTAMP)).alias(
                "overlap_end"
            )
            has_open_end = (
                F.greatest("ended_1", "ended_2") == OPEN_END_TIMESTAMP
            ).alias("has_open_end")
            self.remember(
                "overlap_alerts",
                pairs_df.select(*OVERLAP_KEYS, nullable_end, has_open_end),
                label,
            )

    def result(self) -> DataFrame:
        alerts_df = self.target.table("overlap_alerts").read()
        if self.as_of is None:
            return alerts_df.drop("has_open_end")
        overlap_end = F.least(
            "overlap_end", F.when(F.col("has_open_end"), F.lit(to_utc(self.as_of)))
        ).alias("overlap_end")
        return alerts_df.select(*OVERLAP_KEYS, overlap_end).filter(
            "overlap_start < overlap_end"
        )


def _build_overlap_filter(new_df: DataFrame) -> Column:
    """Build a filter that keeps at least every stored span overlapping a span of the same account in `new_df`.

    Hot accounts get separate ranges; otherwise one old row from another account would force a scan of their history.
    """
    hot_counts_df = (
        new_df.groupBy("account_id")
        .count()
        .filter(F.col("count") >= HOT_ACCOUNT_MIN_ROWS)
    )
    hot_filters = [
        F.col("account_id") == row.account_id
        for row in hot_counts_df.orderBy(F.desc("count")).take(MAX_HOT_ACCOUNTS)
    ]
    span_cols = "started_at", "ended_at"
    return any_of(
        [
            account_filter
            & CoveringRanges(new_df.filter(account_filter), *span_cols).meets(
                *span_cols
            )
            for account_filter in (*hot_filters, ~any_of(hot_filters))
        ]
    )
