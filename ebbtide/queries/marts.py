"""Publishing queries: the marts, their data tests, and the datasets for the dashboard and the analysis report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.staging import materialize_staging
from ebbtide.periods import Months
from ebbtide.plans import history, marts, reports
from ebbtide.plans.dictionary import refresh_dictionary
from ebbtide.plans.end_to_end import run_pipeline
from ebbtide.queries.inputs import (
    DEFAULT_AS_OF,
    Source,
    open_billing,
    open_raw_import,
    open_target,
)

MONTHLY_OVERVIEW = """
WITH revenue AS (
    SELECT month AS cohort_month, CAST(sum(churned_mrr) AS DECIMAL(20, 2)) AS churned_mrr
    FROM mart_churn_by_plan GROUP BY month
), overlaps_begun AS (
    SELECT trunc(date_from_unix_date(CAST(floor(unix_seconds(overlap_start) / 86400) AS INT)), 'month') AS cohort_month,
        count(*) AS pairs
    FROM mart_subscription_overlaps GROUP BY 1
)
SELECT cohort_month, churned, churn_rate_pct, churned_mrr, coalesce(pairs, 0) AS overlap_pairs,
    (SELECT max(pct_of_total_churns) FROM mart_first_vs_rechurn WHERE churn_type = 're_churn') AS rechurn_pct
FROM mart_monthly_churn LEFT JOIN revenue USING (cohort_month) LEFT JOIN overlaps_begun USING (cohort_month)
"""


def _refresh_mart(
    name: str, spark: SparkSession, source: Source, as_of: datetime, target: str | None
) -> DataFrame:
    return marts.refresh_marts(
        open_billing(spark, source), open_target(spark, target), as_of, [name]
    )[name]


def mart_monthly_churn(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish the monthly churn trend with its three-month rolling average."""
    return _refresh_mart("mart_monthly_churn", spark, source, as_of, target)


def mart_churn_by_plan(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish account churn and revenue churn by plan name and billing cycle for the last six months."""
    return _refresh_mart("mart_churn_by_plan", spark, source, as_of, target)


def mart_first_vs_rechurn(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish the shares of first-time and repeat churners over the last twelve months."""
    return _refresh_mart("mart_first_vs_rechurn", spark, source, as_of, target)


def mart_subscription_overlaps(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish all overlapping pairs of subscriptions, for data-quality monitoring."""
    return _refresh_mart("mart_subscription_overlaps", spark, source, as_of, target)


def marts_full_refresh(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the three staging views and the four marts, and return their control totals."""
    return marts.full_refresh(
        open_billing(spark, source), open_target(spark, target), as_of
    )


def validated_marts_refresh(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the views and marts from any source type, then write and return the validation report."""
    billing = materialize_staging(open_billing(spark, source))
    warehouse = open_target(spark, target)
    marts.full_refresh(billing, warehouse, as_of)
    return warehouse.table(reports.VALIDATION_REPORT).replace(
        reports.validate(billing, as_of)
    )


def published_marts_sql(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish the four marts, then build a monthly overview with SQL that references them only by name."""
    warehouse = open_target(spark, target)
    marts.refresh_marts(open_billing(spark, source), warehouse, as_of)
    return marts.run_sql(spark, MONTHLY_OVERVIEW, None, warehouse)


def subscription_history_store(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Write clean subscriptions partitioned by end month, derive trailing-year churn, and summarize all partitions."""
    warehouse = open_target(spark, target)
    stored_history = history.store_subscription_history(
        open_billing(spark, source), warehouse
    )
    warehouse.table("churn_from_history").replace(
        history.churn_from_history(stored_history, Months.trailing(as_of))
    )
    return history.summarize_history_partitions(stored_history)


def data_dictionary_refresh(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Document and profile every column of the sources, staging views and marts, and write their lineage."""
    return refresh_dictionary(
        open_billing(spark, source), open_target(spark, target), as_of
    )


def data_test_suite(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the views and marts, and return the failure count for every declared data test."""
    return marts.build_and_test(
        open_billing(spark, source), open_target(spark, target), as_of
    ).results


def build_test_publish(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Stage the marts, test them, and publish only those that pass (write-audit-publish)."""
    return marts.build_test_publish(
        open_billing(spark, source), open_target(spark, target), as_of
    )


def load_to_marts_run(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Run or resume the pipeline from raw import to stored marts and checks, and return the monthly mart."""
    warehouse = open_target(spark, target)
    run_pipeline(open_raw_import(spark, source), warehouse, as_of)
    return warehouse.table(marts.MONTHLY_MART).read()


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Write all dashboard datasets, and return the headline metrics."""
    return reports.refresh_dashboard(
        open_billing(spark, source), open_target(spark, target), as_of
    )["headline"]


def analysis_report(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Write the datasets for the analysis report, and return its findings."""
    return reports.write_analysis_report(
        open_billing(spark, source), open_target(spark, target), as_of
    )["findings"]
