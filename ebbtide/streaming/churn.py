"""Monthly churn over a stream of subscription rows. Each subscription must arrive once, in any order."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import (
    is_cancelled,
    has_active_status,
    in_force_slot_range,
)
from ebbtide.functions.times import utc_month
from ebbtide.operators import activity
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.monthly import with_churn_rate
from ebbtide.operators.staging import of_customers
from ebbtide.periods import Months
from ebbtide.session import run_concurrently
from ebbtide.sources.skipping import build_range_filter
from ebbtide.streaming.runner import StreamJob, get_batch_label

# State indexes months in this fixed calendar, so it supports any report range. Open-ended rows extend to its end.
ALL_MONTHS = Months(date(1, 1, 1), 12 * 9999)

_ACCOUNT_INSTANT_KEYS = ["account_id", "instant"]
_ACCOUNT_MONTH_KEYS = ["account_id", "cohort_month"]


@dataclass(frozen=True)
class MonthlyChurn(StreamJob):
    """Incrementally maintains the monthly churn report for the customers in `billing`.

    Each batch applies deltas to the stored counts and reads only the state in its account and timestamp ranges.
    A counted churn is retracted when a later batch contains the cancellation's successor.

    `months` defaults to the trailing months as of now. When the range changes, the report is recomputed from state.
    """

    billing: Billing
    months: Months | None = None

    def __post_init__(self) -> None:
        if self.billing.rules.tolerance:
            raise ValueError(
                "The stream matches plan changes to the instant and takes no tolerance"
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_id)
        months = self._months()
        report_table = self.target.table("monthly_churn")
        account_filter = build_range_filter(batch_df, "account_id")
        subscriptions_df = of_customers(
            batch_df,
            self.billing.with_tables(
                accounts=self.billing.accounts.filter(account_filter)
            ),
        )
        steps = self._remember_activity, self._remember_churns
        activity_dfs, churn_dfs = run_concurrently(
            self.target.spark,
            lambda step: step(subscriptions_df, label, account_filter),
            steps,
        )
        if self._is_stored(months):
            counts_df = union_by_name(
                [
                    report_table.read(),
                    _count_newly_active(*activity_dfs, months),
                    _compute_churn_deltas(*churn_dfs),
                ]
            )
        else:
            counts_df = self._recount(months)
        report_table.replace(_build_churn_report(counts_df, months), label)

    def result(self) -> DataFrame:
        months = self._months()
        counts_df = (
            self.target.table("monthly_churn").read()
            if self._is_stored(months)
            else self._recount(months)
        )
        return _build_churn_report(counts_df, months).orderBy("cohort_month")

    def _months(self) -> Months:
        return self.months or Months.trailing(datetime.now(timezone.utc))

    def _is_stored(self, months: Months) -> bool:
        """Return whether the stored report covers exactly `months`."""
        report_table = self.target.table("monthly_churn")
        stored_months = (
            [row.cohort_month for row in report_table.read().collect()]
            if report_table.exists()
            else []
        )
        return sorted(stored_months) == [start.date() for start in months.starts()]

    def _recount(self, months: Months) -> DataFrame:
        """Recompute the count deltas by treating the full state as a single batch."""
        active_df = self.target.table("active_months").read()
        churns_df = _sum_churn_deltas(self.target.table("churn_counts").read())
        return union_by_name(
            [
                _count_newly_active(active_df, active_df.limit(0), months),
                _compute_churn_deltas(churns_df, churns_df.limit(0)),
            ]
        )

    def _remember_activity(
        self, subscriptions_df: DataFrame, label: str, account_filter: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Store and return the batch's runs of months active at month start, along with its accounts' earlier runs."""
        first, last = in_force_slot_range(ALL_MONTHS)
        last_active = F.when(has_active_status(self.billing.rules), last).otherwise(-1)
        runs = subscriptions_df.select(
            "account_id", first.alias("first"), last_active.alias("last")
        )
        new_df, history_df = self.remember(
            "active_months", _compact_runs(runs), label, ["account_id"], _compact_runs
        )
        return new_df, history_df.filter(account_filter)

    def _remember_churns(
        self, subscriptions_df: DataFrame, label: str, account_filter: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Store and return the batch's churn deltas per account and month, along with the earlier deltas.

        The delta is +1 for each timestamp that becomes a churn, and -1 for each churn that gains a successor.
        """
        starts_df = subscriptions_df.select(
            "account_id",
            F.col("started_at").alias("instant"),
            F.lit(True).alias("has_start"),
        )
        instants = _compact_instants(
            starts_df.union(
                subscriptions_df.filter(is_cancelled()).select(
                    "account_id", "ended_at", F.lit(False)
                )
            )
        )
        new_df, history_df = self.remember(
            "instants", instants.dropna(), label, ["instant"], _compact_instants
        )
        pruned_history_df = history_df.filter(
            build_range_filter(new_df, "instant") & account_filter
        )
        # Every timestamp here has a start or a cancellation, so one without a start is a churn.
        was_churn = F.col("had_start").eqNullSafe(False)
        is_churn = ~F.col("has_start") & ~F.col("had_start").eqNullSafe(True)
        joined_df = _join_history_aggregate(
            new_df,
            pruned_history_df,
            _ACCOUNT_INSTANT_KEYS,
            F.bool_or("has_start").alias("had_start"),
        )
        deltas_df = joined_df.withColumns(
            {
                "cohort_month": utc_month("instant"),
                "churns": _transition_delta(was_churn, is_churn),
            }
        )
        new_df, history_df = self.remember(
            "churn_counts",
            _sum_churn_deltas(deltas_df),
            label,
            ["account_id"],
            _sum_churn_deltas,
        )
        return new_df, history_df.filter(account_filter)


def _compact_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("account_id", "first").agg(F.max("last").alias("last"))


def _compact_instants(instants: DataFrame) -> DataFrame:
    return instants.groupBy(_ACCOUNT_INSTANT_KEYS).agg(
        F.bool_or("has_start").alias("has_start")
    )


def _sum_churn_deltas(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(_ACCOUNT_MONTH_KEYS)
        .agg(F.sum("churns").alias("churns"))
        .filter(F.col("churns") != 0)
    )


def _count_newly_active(
    new_df: DataFrame, history_df: DataFrame, months: Months
) -> DataFrame:
    """Count the customers per month that are active in `new_df` but not in `history_df`."""
    offset = Months.between(ALL_MONTHS.first_day, months.first_day).size - 1
    first = F.greatest(F.col("first") - offset, F.lit(0))
    last = F.least(F.col("last") - offset, F.lit(months.size - 1))
    new_masks_df, history_masks_df = (
        activity.with_slot_masks(runs, months, first, last, active=F.lit(True))
        for runs in (new_df, history_df)
    )
    account_masks_df = activity.merge(new_masks_df, months, "account_id", ["active"])
    joined_df = _join_history_aggregate(
        account_masks_df,
        history_masks_df,
        ["account_id", "block"],
        F.bit_or("active").alias("known"),
    )
    newly_active_df = joined_df.withColumn(
        "active_start", activity.subtract_mask("active", "known")
    )
    return activity.count_by_period(
        newly_active_df, months, ["active_start"]
    ).withColumnRenamed("period", "cohort_month")


def _compute_churn_deltas(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return +1 when a customer's churn count for a month becomes positive, and -1 when it drops back to zero."""
    previous_churns = F.zeroifnull("known")
    joined_df = _join_history_aggregate(
        new_df, history_df, _ACCOUNT_MONTH_KEYS, F.sum("churns").alias("known")
    )
    return joined_df.select(
        "cohort_month",
        _transition_delta(
            previous_churns > 0, previous_churns + F.col("churns") > 0
        ).alias("churned"),
    )


def _build_churn_report(counts_df: DataFrame, months: Months) -> DataFrame:
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("active_start", "churned")
    ]
    in_report_range = (F.col("cohort_month") >= months.first_day) & (
        F.col("cohort_month") < months.end.date()
    )
    return with_churn_rate(
        counts_df.filter(in_report_range).groupBy("cohort_month").agg(*totals)
    )


def _join_history_aggregate(
    new_df: DataFrame, history_df: DataFrame, keys: list[str], agg_expr: Column
) -> DataFrame:
    """Left join `new_df`, which is unique on `keys`, to `agg_expr` over `history_df`; null for keys with no history."""
    history_agg_df = (
        history_df.join(new_df.select(keys), keys, "left_semi")
        .groupBy(keys)
        .agg(agg_expr)
    )
    return new_df.join(history_agg_df, keys, "left")


def _transition_delta(before: Column, after: Column) -> Column:
    """Return +1 if a condition changed from false to true, -1 if from true to false, and 0 otherwise."""
    return after.cast("long") - before.cast("long")
