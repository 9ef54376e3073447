"""Data quality tests for the sources, staging views and marts, evaluated in a single query plan."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import BILLING_CYCLES, STATUSES, Billing
from ebbtide.functions.lifecycle import FIRST_CHURN, RE_CHURN
from ebbtide.functions.rows import row
from ebbtide.operators import assertions
from ebbtide.operators.frames import union_by_name

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DataTest:
    """A data quality test on one column of a relation.

    `offenders` takes that relation, all relations and the billing data, and returns one row per
    failure. If it is omitted, the test counts nulls; null checks on the same relation share one scan.
    """

    relation: str
    column: str
    name: str
    offenders: Callable[[DataFrame, Relations, Billing], DataFrame] | None = None

    def result(self, failure_count: Column) -> Column:
        """Build this test's report row as a struct."""
        return row(
            relation=self.relation,
            column_name=self.column,
            test=self.name,
            failures=failure_count,
        )


def not_null(relation: str, *columns: str) -> list[DataTest]:
    """Build a not-null test for each column. Each null counts as one failure."""
    return [DataTest(relation, column, "not_null") for column in columns]


def primary_key(relation: str, column: str) -> list[DataTest]:
    """Build uniqueness and not-null tests. Each duplicated value and each null counts as one failure."""
    unique_test = DataTest(
        relation,
        column,
        "unique",
        lambda df, *_: assertions.find_duplicate_values(df, column),
    )
    return [unique_test, *not_null(relation, column)]


def accepted_values(relation: str, column: str, values: Sequence[object]) -> DataTest:
    """Build a test that reports one failure per distinct value not in `values`."""
    return DataTest(
        relation,
        column,
        "accepted_values",
        lambda df, *_: assertions.find_unaccepted_values(df, column, values),
    )


def relationship(relation: str, column: str, parent: str) -> DataTest:
    """Build a referential integrity test that reports one failure per non-null `column` value missing from `parent`."""

    def find_orphaned_rows(
        df: DataFrame, relations: Relations, _: Billing
    ) -> DataFrame:
        return df.filter(F.col(column).isNotNull()).join(
            relations[parent].select(column), column, "left_anti"
        )

    return DataTest(relation, column, "relationships", find_orphaned_rows)


DECLARED_TESTS = (
    *primary_key("accounts", "account_id"),
    *not_null("accounts", "company_name"),
    *primary_key("plans", "plan_id"),
    *primary_key("subscriptions", "subscription_id"),
    *not_null("subscriptions", "account_id", "plan_id", "status", "started_at"),
    accepted_values("subscriptions", "status", STATUSES),
    *primary_key("stg_accounts", "account_id"),
    DataTest(
        "stg_accounts",
        "account_id",
        "no_test_accounts",
        lambda df, _, billing: assertions.find_internal_account_rows(df, billing),
    ),
    *primary_key("stg_plans", "plan_id"),
    accepted_values("stg_plans", "billing_cycle", BILLING_CYCLES),
    *primary_key("stg_subscriptions", "subscription_id"),
    *not_null("stg_subscriptions", "account_id", "is_plan_change_end"),
    accepted_values("stg_subscriptions", "status", STATUSES),
    accepted_values("stg_subscriptions", "is_plan_change_end", (True, False)),
    relationship("stg_subscriptions", "account_id", "stg_accounts"),
    *primary_key("mart_monthly_churn", "cohort_month"),
    *not_null("mart_monthly_churn", "churn_rate_pct"),
    DataTest(
        "mart_monthly_churn",
        "churn_rate_pct",
        "rate_reasonable",
        lambda df, *_: assertions.find_implausible_months(df),
    ),
    DataTest(
        "mart_monthly_churn",
        "churned",
        "recount",
        lambda df, relations, _: assertions.find_mismatched_months(
            df, relations["stg_subscriptions"]
        ),
    ),
    *not_null("mart_churn_by_plan", "logo_churn_rate_pct", "mrr_churn_rate_pct"),
    *primary_key("mart_first_vs_rechurn", "churn_type"),
    accepted_values("mart_first_vs_rechurn", "churn_type", (FIRST_CHURN, RE_CHURN)),
)


def run_data_tests(
    billing: Billing, models: Relations, tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataFrame:
    """Run `tests` and return one row per test, with its `failures` count and `passed` flag.

    `models` holds the staging views and marts by name; the source tables come from `billing`.
    """
    relations = {**billing.tables(), **models}
    results, null_counts = [], defaultdict(list)
    for test in tests:
        if test.offenders:
            failures_df = test.offenders(relations[test.relation], relations, billing)
            results.append(
                failures_df.agg(F.array(test.result(F.count("*"))).alias("results"))
            )
        else:
            null_counts[test.relation].append(
                test.result(F.count_if(F.col(test.column).isNull()))
            )
    results += [
        relations[name].agg(F.array(*counts).alias("results"))
        for name, counts in null_counts.items()
    ]
    return (
        union_by_name(results)
        .select(F.inline("results"))
        .withColumn("passed", F.col("failures") == 0)
    )
