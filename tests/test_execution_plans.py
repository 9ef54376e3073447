"""Scans and shuffles in the execution plans of the main reports when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from ebbtide import read_billing
from ebbtide.queries import marts, monthly, quality, staging
from ebbtide.session import apply_default_settings
from tests.costs import measured
from tests.rows import make_billing


@pytest.fixture
def final_plan(strained, data_dir):
    strained.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_executed_plan(query):
        result = query(strained, str(data_dir / "sf0.001"))
        result.toArrow()
        return (
            result._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )

    return get_executed_plan


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_monthly_churn_prunes_columns_and_shuffles_each_input_by_account_once(
    final_plan,
):
    plan = final_plan(monthly.monthly_churn)
    assert not re.search("plan_id#|subscription_id#|created_at#", plan)
    # One shuffle for the pre-aggregated subscriptions and one for the accounts.
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(account_id#\d+L, \d+\)", plan))
        == 2
    )


def test_report_date_filter_is_pushed_down_to_every_subscription_scan(final_plan):
    scans = find_file_scans(final_plan(staging.churn_events), "subscriptions")
    assert scans
    assert all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\((started|ended)_at", scan)
        for scan in scans
    )


def test_overlaps_scan_subscriptions_once_for_both_sides_of_the_pairs(final_plan):
    assert (
        len(find_file_scans(final_plan(quality.subscription_overlaps), "subscriptions"))
        == 1
    )


def test_validation_report_scans_subscriptions_three_times_excluding_skew_handling(
    spark, strained, data_dir
):
    """Sampling for skewed accounts adds one scan; splitting them, as the `strained` session does, adds another."""
    for session, skew_scans in [(spark, 1), (strained, 2)]:
        with measured(session) as metrics:
            quality.validation_report(session, str(data_dir / "sf0.001")).collect()
        assert (
            len(metrics.matching("FileScan.*/subscriptions.parquet")) == 3 + skew_scans
        )


@pytest.mark.parametrize(
    "job",
    [
        quality.quality_scorecard,
        marts.dashboard_refresh,
        marts.analysis_report,
        marts.marts_full_refresh,
        marts.build_test_publish,
    ],
)
def test_multi_output_job_aggregates_subscription_ends_once(strained, data_dir, job):
    with measured(strained) as metrics:
        job(strained, str(data_dir / "sf0.001")).collect()
    assert (
        len(
            metrics.matching(
                r"HashAggregate\(keys=\[account_id#\d+L, ended_at#\d+\], functions=\[partial_"
            )
        )
        == 1
    )


def test_data_dictionary_aggregates_each_column_separately(strained, data_dir):
    with measured(strained) as metrics:
        marts.data_dictionary_refresh(strained, str(data_dir / "sf0.001")).collect()
    name_aggregates = metrics.matching(r"HashAggregate\(keys=\[[^\]]*company_name#")
    assert name_aggregates
    assert name_aggregates == metrics.matching(
        r"HashAggregate\(keys=\[company_name#\d+\]"
    )


def test_clean_base_view_splits_skewed_account_across_partitions(spark, tmp_path):
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    billing = make_billing(
        session, [], accounts=[(account_id, "Customer") for account_id in range(3000)]
    )
    subscription_id = F.col("id")
    started_at = F.timestamp_seconds(F.col("id"))
    skewed_df = session.range(60_000, numPartitions=8).select(
        subscription_id,
        F.when(subscription_id % 3 == 0, 0).otherwise(subscription_id % 3000),
        subscription_id % 6,
        F.lit("cancelled"),
        started_at,
        F.timestamp_seconds(subscription_id + 3),
    )
    for name, df in (
        billing.with_tables(
            subscriptions=skewed_df.toDF(*billing.subscriptions.columns)
        )
        .tables()
        .items()
    ):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    clean_df = staging.clean_base_view(session, str(tmp_path))
    result_pdf = (
        clean_df.select("*", F.spark_partition_id().alias("task")).toArrow().to_pandas()
    )
    assert len(result_pdf) == 60_000
    assert (
        result_pdf[result_pdf.account_id == 0].task.value_counts().max() <= 20_000 / 2
    )
