"""Build and test the four data marts, and publish those that pass."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.operators.data_tests import run_data_tests
from ebbtide.operators.frames import labelled, union_by_name
from ebbtide.operators.monthly import monthly_churn, with_rolling_average
from ebbtide.operators.overlaps import find_subscription_overlaps
from ebbtide.operators.rechurn import compute_churn_type_share
from ebbtide.operators.segments import revenue_churn_by_plan
from ebbtide.operators.staging import (
    get_endings,
    of_customers,
    materialize_staging,
    build_staging_views,
)
from ebbtide.periods import SEGMENT_MONTHS, Months
from ebbtide.session import materialize, run_concurrently
from ebbtide.sources.tables import Warehouse


def _build_monthly_churn(billing: Billing, as_of: datetime) -> DataFrame:
    return with_rolling_average(monthly_churn(billing, Months.trailing(as_of)))


def _build_churn_by_plan(billing: Billing, as_of: datetime) -> DataFrame:
    return revenue_churn_by_plan(billing, Months.trailing(as_of, SEGMENT_MONTHS))


def _build_first_vs_rechurn(billing: Billing, as_of: datetime) -> DataFrame:
    return compute_churn_type_share(billing, Months.trailing(as_of))


def _build_subscription_overlaps(billing: Billing, as_of: datetime) -> DataFrame:
    return find_subscription_overlaps(billing, as_of).drop("started_1", "started_2")


MART_BUILDERS = {
    "mart_monthly_churn": _build_monthly_churn,
    "mart_churn_by_plan": _build_churn_by_plan,
    "mart_first_vs_rechurn": _build_first_vs_rechurn,
    "mart_subscription_overlaps": _build_subscription_overlaps,
}

MONTHLY_MART = "mart_monthly_churn"
CLEAN_BASE_VIEW = "v_subscriptions_clean"
TEST_RESULTS_TABLE = "data_test_results"
CANDIDATES_FOLDER = "candidates"


class MartBuildResult(NamedTuple):
    """The stored marts, the stored data test results, and the number of failed tests per relation."""

    marts: dict[str, DataFrame]
    results: DataFrame
    failed_tests: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not self.failed_tests


def register_views(billing: Billing) -> dict[str, DataFrame]:
    """Create or replace temp views for the staging relations and `CLEAN_BASE_VIEW`, and return the staging relations."""
    staging_views = build_staging_views(billing)
    for name, df in {
        **staging_views,
        CLEAN_BASE_VIEW: staging_views["stg_subscriptions"],
    }.items():
        df.createOrReplaceTempView(name)
    return staging_views


def refresh_marts(
    billing: Billing,
    target: Warehouse,
    as_of: datetime,
    mart_names: Iterable[str] = tuple(MART_BUILDERS),
) -> dict[str, DataFrame]:
    """Rebuild and fully overwrite the given marts using the same `as_of`, and return the stored tables."""
    mart_names = list(mart_names)
    billing = materialize_staging(billing) if len(mart_names) > 1 else billing
    mart_dfs = run_concurrently(
        target.spark,
        lambda name: target.table(name).replace(MART_BUILDERS[name](billing, as_of)),
        mart_names,
    )
    return dict(zip(mart_names, mart_dfs))


def run_sql(
    spark: SparkSession,
    statement: str,
    billing: Billing | None,
    target: Warehouse | None,
) -> DataFrame:
    """Run `statement` against the tables and staging views of `billing` and the marts published in `target`.

    Either may be None, and nothing is rebuilt. A mart name resolves to its latest fully published version;
    referencing a mart that is not published in `target` fails like any unknown table.
    """
    if billing:
        register_views(billing)
        for name, df in billing.tables().items():
            df.createOrReplaceTempView(name)
    for name in MART_BUILDERS:
        if target and target.table(name).exists():
            target.table(name).read().createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)
    return spark.sql(statement)


def full_refresh(billing: Billing, target: Warehouse, as_of: datetime) -> DataFrame:
    """Rebuild the staging views and all marts, and return a row count and a control total for each."""
    billing = materialize_staging(billing)
    relations = {**register_views(billing), **refresh_marts(billing, target, as_of)}
    totals_by_relation = {
        name: relations[name].agg(F.count("*"), total_expr)
        for name, total_expr in _control_total_expressions().items()
    }
    return union_by_name(
        totals_df.toDF("row_count", "control_total")
        .fillna(0)
        .transform(
            labelled,
            relation=name,
            materialized="table" if name in MART_BUILDERS else "view",
        )
        for name, totals_df in {
            **totals_by_relation,
            "stg_subscriptions": _compute_clean_base_totals(billing),
        }.items()
    )


def _control_total_expressions() -> Mapping[str, Column]:
    return {
        "stg_accounts": F.count("created_at"),
        "stg_plans": F.count("price_usd"),
        "mart_monthly_churn": F.sum("churned"),
        "mart_churn_by_plan": F.sum("churned"),
        "mart_first_vs_rechurn": F.sum("total_accounts"),
        "mart_subscription_overlaps": F.count_distinct("account_id"),
    }


def _compute_clean_base_totals(billing: Billing) -> DataFrame:
    """Count total and plan-change rows of the cleaned subscriptions, aggregating per account to avoid building the view."""
    row_counts_df = billing.subscriptions.select("account_id", F.lit(1).alias("rows"))
    grouped_by_account = union_by_name(
        [row_counts_df, get_endings(billing).filter("is_plan_change_end")]
    ).groupBy("account_id")
    account_totals_df = grouped_by_account.agg(
        F.sum("rows").alias("rows"), F.sum("ended_rows").alias("flagged")
    )
    return of_customers(account_totals_df, billing).agg(F.sum("rows"), F.sum("flagged"))


def build_and_test(
    billing: Billing, target: Warehouse, as_of: datetime
) -> MartBuildResult:
    """Rebuild the views and marts, run every data test on them, and write the results."""
    billing = materialize_staging(billing)
    views = register_views(billing)
    marts = refresh_marts(billing, target, as_of)
    # Several tests read the cleaned subscriptions, so materialize them to avoid recomputation.
    relations = {
        **views,
        **marts,
        "stg_subscriptions": materialize(views["stg_subscriptions"]),
    }
    results_df = target.table(TEST_RESULTS_TABLE).replace(
        run_data_tests(billing, relations)
    )
    failure_counts_df = results_df.filter(~F.col("passed")).groupBy("relation").count()
    return MartBuildResult(marts, results_df, dict(failure_counts_df.collect()))


def build_test_publish(
    billing: Billing, target: Warehouse, as_of: datetime
) -> DataFrame:
    """Build candidate marts and publish those that pass (write-audit-publish). Returns one status row per mart.

    A failed test on a mart blocks only that mart; a failed test on a source or staging view blocks all marts.
    Readers of a blocked mart still see the previously published version, and the new one stays in `CANDIDATES_FOLDER`.
    """
    build_result = build_and_test(billing, target.section(CANDIDATES_FOLDER), as_of)
    upstream_failures = sum(
        count
        for relation, count in build_result.failed_tests.items()
        if relation not in MART_BUILDERS
    )
    passing_marts = (
        []
        if upstream_failures
        else [name for name in MART_BUILDERS if name not in build_result.failed_tests]
    )
    published_marts = target.replace_all(
        {name: build_result.marts[name] for name in passing_marts}
    )

    def build_status_row(name: str) -> DataFrame:
        published_row_count = (
            published_marts[name].agg(F.count("*")).scalar()
            if name in published_marts
            else F.lit(None)
        )
        return (
            build_result.marts[name]
            .agg(F.count("*").alias("built_rows"))
            .select(
                F.lit(name).alias("mart"),
                "built_rows",
                F.lit(build_result.failed_tests.get(name, 0))
                .cast("long")
                .alias("failed_tests"),
                F.lit(upstream_failures).cast("long").alias("failed_upstream_tests"),
                F.lit(name in published_marts).alias("published"),
                published_row_count.cast("long").alias("published_rows"),
            )
        )

    return union_by_name(map(build_status_row, MART_BUILDERS))
