"""Data quality checks. Each returns its violations, so an empty result means the check passed.

Only `find_null_rows` treats nulls as violations; the other checks ignore them.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import is_cancelled
from ebbtide.functions.times import utc_month
from ebbtide.operators.staging import get_excluded_accounts

# A monthly churn rate above this threshold usually indicates a data error, if the account count exceeds the minimum.
MAX_PLAUSIBLE_CHURN_PCT = 15
MIN_MEANINGFUL_ACCOUNTS = 10


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each `value` of `column` that occurs more than once, with its `row_count`."""
    return _value_counts(df, column).filter(F.col("row_count") > 1)


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of `columns`, listing the null columns in `missing_columns`."""
    missing_columns = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in columns)
    )
    return df.filter(any_null(columns)).withColumn("missing_columns", missing_columns)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[object]
) -> DataFrame:
    """Return each `value` of `column` that is not in `accepted`, with its `row_count`."""
    return _value_counts(df.filter(~F.col(column).isin(*accepted)), column)


def find_orphaned_values(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return each `value` of `column` that has no match in `parent_df`, with its `row_count`.

    Values are aggregated before the join, so a placeholder id shared by many rows does not cause skew.
    """
    parent_keys = parent_df.select(
        F.col(parent_column or column).alias("value")
    ).distinct()
    return _value_counts(df, column).join(parent_keys, "value", "left_anti")


def find_internal_account_rows(staged_df: DataFrame, billing: Billing) -> DataFrame:
    """Return the rows of `staged_df` whose account is currently classified as internal in `billing`."""
    return staged_df.join(
        get_excluded_accounts(billing).select("account_id"), "account_id", "left_semi"
    )


def find_implausible_months(monthly_df: DataFrame) -> DataFrame:
    """Return the months of a churn report that are flagged by `is_implausible`."""
    return monthly_df.filter(is_implausible())


def find_mismatched_months(monthly_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the months in which a churn report differs from the counts recomputed from `clean_df`.

    Months missing from either side are not compared.
    """
    expected_df = (
        clean_df.filter(
            is_cancelled()
            & ~F.col("is_plan_change_end")
            & F.col("ended_at").isNotNull()
        )
        .groupBy(utc_month("ended_at").alias("cohort_month"))
        .agg(F.count_distinct("account_id").alias("expected_churned"))
    )
    published_df = monthly_df.select(
        "cohort_month", F.col("churned").alias("mart_churned")
    )
    return expected_df.join(published_df, "cohort_month").filter(
        F.col("expected_churned") != F.col("mart_churned")
    )


def is_implausible(
    max_pct: int = MAX_PLAUSIBLE_CHURN_PCT, min_active: int = MIN_MEANINGFUL_ACCOUNTS
) -> Column:
    """Check whether a month's churn rate exceeds `max_pct`, with enough active accounts to rule out noise."""
    return (
        (F.col("churn_rate_pct") > max_pct) & (F.col("active_start") > min_active)
    ).eqNullSafe(True)


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any of `columns` is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns), F.lit(False))


def any_unaccepted(allowed: Mapping[str, Sequence[object]]) -> Column:
    """Check whether any column holds a value outside its `allowed` values."""
    return reduce(
        or_,
        (~F.col(name).isin(*values) for name, values in allowed.items()),
        F.lit(False),
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(F.col(column).isNotNull())
    return non_null_df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("row_count")
    )
