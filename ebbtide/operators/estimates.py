"""Approximate metrics from bounded-size sketches, for exploratory analysis alongside the exact marts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import is_active_at, is_active_in_any_period
from ebbtide.functions.times import ISO_MONTH_FORMAT, whole_periods_between
from ebbtide.operators.segments import PLAN_SEGMENT_COLUMNS
from ebbtide.operators.staging import of_customers, true_churns, with_plan_details
from ebbtide.periods import Months

# A HyperLogLog sketch with 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BUCKET_BITS = 14

TENURE_PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error of an estimated percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def active_account_sketches(billing: Billing, months: Months) -> DataFrame:
    """Build a HyperLogLog `sketch` of active accounts per `month` and `plan_id`, omitting empty sketches."""
    sketch_aggs = [
        F.hll_sketch_agg(
            F.when(is_active_at(start, billing.rules), F.col("account_id")),
            SKETCH_BUCKET_BITS,
        )
        for start in months.starts()
    ]
    return (
        of_customers(
            billing.subscriptions.filter(
                is_active_in_any_period(months, billing.rules)
            ),
            billing,
        )
        .groupBy("plan_id")
        .agg(F.array(*sketch_aggs).alias("sketches"))
        .select("plan_id", F.posexplode("sketches").alias("slot", "sketch"))
        .filter(F.hll_sketch_estimate("sketch") > 0)
        .select(months.day(F.col("slot")).alias("month"), "plan_id", "sketch")
    )


def estimate_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per plan for each month, each quarter and 'all' by merging the sketches."""
    quarter = F.format_string("%d-Q%d", F.year("month"), F.quarter("month"))
    periods = F.array(F.date_format("month", ISO_MONTH_FORMAT), quarter, F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period", "plan_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_accounts"))
    )


def estimate_tenure_percentiles(
    billing: Billing, percentiles: Sequence[int] = TENURE_PERCENTILES
) -> DataFrame:
    """Estimate tenure percentiles, in seconds, per plan segment for subscriptions that ended in true churn."""
    tenure = whole_periods_between("started_at", "ended_at", timedelta(seconds=1))
    estimates = F.percentile_approx(
        tenure, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return (
        with_plan_details(
            true_churns(billing).filter(F.col("started_at") < F.col("ended_at")),
            billing,
        )
        .groupBy(*PLAN_SEGMENT_COLUMNS)
        .agg(F.count("*").alias("churn_rows"), estimates.alias("tenure_seconds"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            *PLAN_SEGMENT_COLUMNS,
            "churn_rows",
            F.inline(F.arrays_zip("percentile", "tenure_seconds")),
        )
        .select(*PLAN_SEGMENT_COLUMNS, "percentile", "churn_rows", "tenure_seconds")
    )
