"""Detect overlapping subscriptions within an account, which suggest double billing.

Each row covers the half-open interval [started_at, ended_at), with a null end treated as the report time.
All statuses are included, and adjacent intervals do not overlap.

This module avoids a quadratic self-join per account. With rows numbered by start time, those that start
while a given row is open form a contiguous range of row numbers. Listing the pairs is a range join on those
numbers, so its cost scales with the number of actual overlaps, and counting them generates no pairs at all.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import coalesce_end_time
from ebbtide.functions.rows import explode_booleans
from ebbtide.functions.times import floor_div, micros_between
from ebbtide.operators.skew import (
    SLICE,
    Slices,
    with_cumulative_frame,
    preceding_max,
    running_sum,
)
from ebbtide.operators.staging import of_customers

# Bucket size for the range join: larger buckets shuffle fewer rows but discard more candidate pairs.
ROW_NUMBERS_PER_BUCKET = 16

_SPAN_COLUMNS = ("subscription_id", "status", "started_at", "ended_at")


def get_coverage_spans(subscriptions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the subscriptions with a positive duration, after filling null end times with `as_of`."""
    return subscriptions.withColumn("ended_at", coalesce_end_time(as_of)).filter(
        F.col("started_at") < F.col("ended_at")
    )


def _explode_boundaries(spans: DataFrame) -> DataFrame:
    """Explode each span into a start event (`opens` is true) and an end event."""
    return spans.withColumn("opens", explode_booleans())


def _boundary_sort_keys(is_start: Column) -> tuple[Column, Column, Column]:
    """Return sort keys that order events by time, ends before starts, so adjacent spans are never concurrent."""
    event_time = F.when(is_start, F.col("started_at")).otherwise(F.col("ended_at"))
    return F.unix_micros(event_time), is_start.cast("int"), F.col("subscription_id")


def compute_time_slices(spans: DataFrame) -> Slices:
    """Compute time slices that split skewed accounts with too many spans for a single task."""
    return Slices.fit(
        _explode_boundaries(spans), ["account_id"], *_boundary_sort_keys(F.col("opens"))
    )


def find_overlapping_spans(spans: DataFrame, slices: Slices) -> DataFrame:
    """Return the spans that overlap another, replicated to each slice they cover so that slices are independent."""
    covered_slices = F.sequence(
        *(
            slices.number(*_boundary_sort_keys(F.lit(is_start)))
            for is_start in (True, False)
        )
    )
    max_previous_end = F.max("ended_at").over(
        with_cumulative_frame(_start_order_window(), includes_row=False)
    )
    return (
        spans.select("*", F.posexplode(covered_slices).alias("piece", SLICE))
        .repartition("account_id", SLICE)
        .withColumns(
            {
                "starts_within_another": (F.col("piece") == 0)
                & (max_previous_end > F.col("started_at")),
                "outlasts_next_start": F.lead("started_at").over(_start_order_window())
                < F.col("ended_at"),
            }
        )
        .filter(F.col("starts_within_another") | F.col("outlasts_next_start"))
    )


def find_overlapping_pairs(
    sliced_spans: DataFrame, earlier: Column | None = None, later: Column | None = None
) -> DataFrame:
    """Return each overlapping pair in the output of `find_overlapping_spans` once, with the lower id as side 1.

    `earlier` and `later` are optional filters on the span that starts first and the span that starts
    second. When start times tie, the lower id is first.
    """
    earlier, later = (
        F.lit(True) if condition is None else condition
        for condition in (earlier, later)
    )
    is_later_candidate = F.col("starts_within_another") & later
    later_spans = (
        sliced_spans.filter(is_later_candidate)
        .withColumn("number", F.row_number().over(_start_order_window()))
        .select(
            "account_id",
            SLICE,
            _row_number_bucket(F.col("number")).alias("run"),
            "number",
            F.struct(*_SPAN_COLUMNS).alias("second"),
        )
    )
    low, high = F.col("low"), F.col("high")
    earlier_spans = (
        _explode_boundaries(sliced_spans)
        .withColumn(
            "number",
            F.count_if(F.col("opens") & is_later_candidate).over(
                _cumulative_boundary_window()
            ),
        )
        .filter(F.col("outlasts_next_start") & earlier)
        .groupBy("account_id", SLICE, *_SPAN_COLUMNS)
        .agg((F.min("number") + 1).alias("low"), F.max("number").alias("high"))
        .filter(low <= high)
        .withColumn(
            "run",
            F.explode(F.sequence(_row_number_bucket(low), _row_number_bucket(high))),
        )
        .select(
            "account_id",
            SLICE,
            "run",
            "low",
            "high",
            F.struct(*_SPAN_COLUMNS).alias("first"),
        )
    )
    return _format_overlap_pairs(
        earlier_spans.join(later_spans, ["account_id", SLICE, "run"]).filter(
            F.col("number").between(low, high)
        )
    )


def _start_order_window() -> WindowSpec:
    return Window.partitionBy("account_id", SLICE).orderBy(
        "started_at", "subscription_id"
    )


def _cumulative_boundary_window() -> WindowSpec:
    return with_cumulative_frame(
        Window.partitionBy("account_id", SLICE).orderBy(
            *_boundary_sort_keys(F.col("opens"))
        )
    )


def _row_number_bucket(row_number: Column) -> Column:
    return floor_div(row_number, ROW_NUMBERS_PER_BUCKET)


def _format_overlap_pairs(pairs: DataFrame) -> DataFrame:
    first, second = F.col("first"), F.col("second")
    first_has_lower_id = first.subscription_id < second.subscription_id
    spans_by_side = {
        "1": F.when(first_has_lower_id, first).otherwise(second),
        "2": F.when(first_has_lower_id, second).otherwise(first),
    }
    fields = {
        "subscription_id": "subscription_id",
        "status": "status",
        "started": "started_at",
        "ended": "ended_at",
    }
    start = second.started_at
    end = F.least(first.ended_at, second.ended_at)
    return pairs.select(
        "account_id",
        *(
            span[field].alias(f"{prefix}_{side}")
            for prefix, field in fields.items()
            for side, span in spans_by_side.items()
        ),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        micros_between(start, end).alias("overlap_micros"),
    )


def find_subscription_overlaps(billing: Billing, as_of: datetime) -> DataFrame:
    """Return each customer's overlapping subscription pairs, with their statuses, start times and overlap interval."""
    spans = get_coverage_spans(billing.subscriptions, as_of)
    # Filter out internal accounts first, as a load test can produce a huge number of irrelevant overlaps.
    sliced_spans = find_overlapping_spans(
        of_customers(spans, billing), compute_time_slices(spans)
    )
    return find_overlapping_pairs(sliced_spans).drop("ended_1", "ended_2")


def build_overlap_report(billing: Billing, as_of: datetime) -> DataFrame:
    """Return subscription overlaps sorted by account and time. The ids let the sort split an account's tied starts."""
    sort_cols = "account_id", "overlap_start", "subscription_id_1", "subscription_id_2"
    return find_subscription_overlaps(billing, as_of).orderBy(*sort_cols)


def count_overlaps_by_account(subscriptions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the pair count, subscriptions involved and peak concurrency for each account with overlaps.

    Internal accounts are included. A span overlaps every span that is open when it starts, so a sweep line
    with a running count is enough. This stays linear even when all of an account's seats overlap and there
    are too many pairs to list.
    """
    spans = get_coverage_spans(subscriptions, as_of)
    is_start = F.col("opens")
    open_count = F.col("open_rows")
    events = compute_time_slices(spans).accumulate(
        _explode_boundaries(spans),
        open_rows=running_sum(F.when(is_start, 1).otherwise(-1)),
        last_opening=preceding_max(F.when(is_start, F.col("started_at"))),
        last_closing=preceding_max(F.when(~is_start, F.col("ended_at"))),
    )
    follows_start_event = F.col("last_closing").isNull() | (
        F.col("last_closing") <= F.col("last_opening")
    )
    has_no_overlap = (open_count == 0) & follows_start_event
    return (
        events.groupBy("account_id")
        .agg(
            F.sum(F.when(is_start, open_count - 1)).alias("overlap_pairs"),
            F.count_if(~is_start & ~has_no_overlap).alias("subscriptions_involved"),
            F.max(open_count).alias("peak_concurrent"),
        )
        .filter(F.col("overlap_pairs") > 0)
    )
