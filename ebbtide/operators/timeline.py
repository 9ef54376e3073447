"""Account timeline analysis: next subscription starts, concurrent subscriptions and coverage gaps.

Each operator uses an ordered scan over an account's subscriptions and the timestamps of interest,
which avoids a quadratic self-join.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import (
    is_cancelled,
    has_active_status,
    in_force_slot_range,
)
from ebbtide.functions.times import to_micros, micros_between, utc_month
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.overlaps import get_coverage_spans
from ebbtide.operators.skew import (
    Slices,
    skew_aware_join,
    preceding_max,
    preceding_min,
    running_sum,
)
from ebbtide.operators.staging import churn_instants, of_customers
from ebbtide.periods import Months
from ebbtide.session import materialize

# Inclusive upper bound of each band for the gap between a cancellation and the next start.
GAP_BANDS = {
    "exact": timedelta(0),
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}

_MAX_MICROS = 2**63 - 1


def with_next_start(
    subscriptions: DataFrame, condition: Column, since: str, inclusive: bool
) -> DataFrame:
    """Return the subscriptions matching `condition`, with a `next_started_at` column added.

    `next_started_at` is the account's earliest start after the timestamp in the `since` column.
    If `inclusive` is true, a start exactly at that timestamp also counts.
    """
    filtered_df = subscriptions.filter(condition)
    starts_df = subscriptions.select(
        "account_id",
        "subscription_id",
        F.col("started_at").alias(since),
        F.lit(True).alias("is_start"),
    )
    events_df = union_by_name(
        [filtered_df.withColumn("is_start", F.lit(False)), starts_df]
    )
    # Events are sorted by descending time, so a start counts if it sorts before the current row.
    tiebreaker = F.col("is_start") != inclusive
    slices = Slices.fit(
        events_df,
        ["account_id"],
        -F.unix_micros(since),
        tiebreaker.cast("int"),
        F.col("subscription_id"),
    )
    windowed_df = slices.accumulate(
        events_df,
        next_started_at=preceding_min(F.when(F.col("is_start"), F.col(since))),
    )
    return windowed_df.filter(~F.col("is_start")).select(
        *filtered_df.columns, "next_started_at"
    )


def profile_plan_change_gaps(billing: Billing) -> DataFrame:
    """Return the monthly distribution of gaps between a cancellation and the account's next start.

    Many gaps of seconds or minutes indicate clock drift, which causes plan changes to be counted as churn.
    """
    is_dated_cancellation = is_cancelled() & F.col("ended_at").isNotNull()
    gap_micros = micros_between("ended_at", "next_started_at")
    band_cases = [
        F.when(gap_micros <= to_micros(max_gap), name)
        for name, max_gap in GAP_BANDS.items()
    ]
    gap_band = F.coalesce(
        *band_cases, F.when(gap_micros.isNull(), "none").otherwise("later")
    )
    return (
        with_next_start(
            billing.subscriptions,
            is_dated_cancellation,
            since="ended_at",
            inclusive=True,
        )
        .groupBy(
            "account_id",
            utc_month("ended_at").alias("month"),
            gap_band.alias("gap_band"),
        )
        .count()
        .transform(of_customers, billing)
        .groupBy("month", "gap_band")
        .agg(
            F.sum("count").alias("cancelled_rows"), F.count("*").alias("total_accounts")
        )
    )


def find_cancelled_without_end(billing: Billing, months: Months) -> DataFrame:
    """Find cancelled subscriptions with a null `ended_at`, which never churn and count as active indefinitely.

    Each row includes the number of `months` in which it counts as active, and the account's next start
    as a likely end timestamp.
    """
    is_cancelled_without_end = is_cancelled() & F.col("ended_at").isNull()
    affected_accounts_df = of_customers(
        billing.subscriptions.filter(is_cancelled_without_end)
        .select("account_id")
        .distinct(),
        billing,
    )
    subscriptions_df = materialize(
        skew_aware_join(
            billing.subscriptions, affected_accounts_df, ["account_id"], "left_semi"
        )
    )
    first_slot, last_slot = in_force_slot_range(months)
    return with_next_start(
        subscriptions_df, is_cancelled_without_end, since="started_at", inclusive=False
    ).select(
        "subscription_id",
        "account_id",
        "plan_id",
        "started_at",
        F.greatest(last_slot - first_slot + 1, F.lit(0)).alias("months_counted_active"),
        "next_started_at",
    )


def compute_masked_churn(billing: Billing, months: Months) -> DataFrame:
    """Split each month's churned accounts into those fully lost and those with only masked churn.

    A churn event is masked if another active subscription starts before it and ends after it.
    """
    subscriptions_df = billing.subscriptions
    end_micros = F.coalesce(F.unix_micros("ended_at"), F.lit(_MAX_MICROS))
    overlaps_months = (F.col("started_at") < months.end) & (
        F.col("ended_at").isNull() | (F.col("ended_at") > months.start)
    )
    coverage_df = subscriptions_df.filter(
        has_active_status(billing.rules) & overlaps_months
    ).select(
        "account_id",
        F.col("started_at").alias("instant"),
        "subscription_id",
        end_micros.alias("until"),
    )

    def union_with_coverage(end_events_df: DataFrame) -> DataFrame:
        return union_by_name(
            [
                end_events_df.filter(months.contain("ended_at")).withColumnRenamed(
                    "ended_at", "instant"
                ),
                coverage_df,
            ]
        )

    event_micros = F.unix_micros("instant")
    is_coverage = F.col("until").isNotNull()
    sort_keys = (
        event_micros,
        is_coverage.cast("int"),
        F.when(is_coverage, F.col("subscription_id")).otherwise(0),
    )
    windowed_df = Slices.fit(
        union_with_coverage(subscriptions_df.filter(is_cancelled())),
        ["account_id"],
        *sort_keys
    ).accumulate(
        union_with_coverage(churn_instants(billing)),
        covered_until=preceding_max(F.col("until")),
    )
    is_masked = (F.col("covered_until") > event_micros).eqNullSafe(True)
    return (
        windowed_df.filter(~is_coverage)
        .groupBy(utc_month("instant").alias("cohort_month"), "account_id")
        .agg(
            F.bool_and(is_masked).alias("all_masked"),
            F.sum(F.when(is_masked, F.col("churn_rows")).otherwise(0)).alias(
                "masked_rows"
            ),
        )
        .transform(of_customers, billing)
        .groupBy("cohort_month")
        .agg(
            F.count("*").alias("churned"),
            F.count_if(~F.col("all_masked")).alias("fully_lost"),
            F.count_if("all_masked").alias("masked_only"),
            F.sum("masked_rows").alias("masked_rows"),
        )
    )


def build_coverage_spells(billing: Billing, as_of: datetime) -> DataFrame:
    """Merge each customer's overlapping and adjacent subscriptions into numbered, continuous spells (gaps and islands)."""
    active_df = billing.subscriptions.filter(
        has_active_status(billing.rules)
    ).withColumn("is_open", F.col("ended_at").isNull())
    spans_df = get_coverage_spans(active_df, as_of)
    slices = Slices.fit(
        spans_df, ["account_id"], F.unix_micros("started_at"), F.col("subscription_id")
    )
    windowed_df = slices.accumulate(
        spans_df, covered_until=preceding_max(F.col("ended_at"))
    )
    gap_micros = micros_between("covered_until", "started_at")
    is_spell_start = gap_micros.isNull() | (gap_micros > 0)
    return (
        slices.accumulate(windowed_df, spell_no=running_sum(is_spell_start.cast("int")))
        .groupBy("account_id", "spell_no")
        .agg(
            F.min("started_at").alias("spell_start"),
            F.max("ended_at").alias("spell_end"),
            F.count("*").alias("subscription_rows"),
            F.bool_or("is_open").alias("is_open"),
            F.max(F.when(is_spell_start, gap_micros)).alias("gap_before_micros"),
        )
        .transform(of_customers, billing)
    )
