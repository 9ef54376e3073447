"""Data dictionary with a description and profile of every column in the sources, staging views and marts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.rows import explode_rows, row
from ebbtide.operators.frames import labelled, create_single_row_df, union_by_name
from ebbtide.operators.staging import materialize_staging
from ebbtide.plans.marts import refresh_marts, register_views
from ebbtide.session import materialize, run_concurrently
from ebbtide.sources.tables import Warehouse

DICTIONARY_TABLE = "data_dictionary"
LINEAGE_TABLE = "data_lineage"

# Direct upstream dependencies of each view and mart.
UPSTREAM_RELATIONS = {
    "stg_accounts": ("accounts",),
    "stg_plans": ("plans",),
    "stg_subscriptions": ("subscriptions", "stg_accounts"),
    "mart_monthly_churn": ("stg_subscriptions",),
    "mart_churn_by_plan": ("stg_subscriptions", "stg_plans"),
    "mart_first_vs_rechurn": ("stg_subscriptions",),
    "mart_subscription_overlaps": ("stg_subscriptions",),
}

# Keyed by column name only, since a name has the same meaning in every relation.
COLUMN_DESCRIPTIONS = {
    "plan_id": "The plan's id on the price list",
    "plan_name": "The plan's tier",
    "billing_cycle": "Whether the plan is billed monthly or annually",
    "price_usd": "The price per month, also for annual plans; null if negotiated",
    "account_id": "The account's id in billing",
    "company_name": "The name given at signup; 'test' or 'demo' in it marks an internal account",
    "created_at": "When the account signed up",
    "tier": "The tier chosen at signup",
    "parent_account_id": "The account that owns this one, if any",
    "is_internal": "Staff's verdict on whether the account is the company's own; null if not reviewed",
    "subscription_id": "The id of one lifetime of a subscription",
    "status": "The subscription's current state: active, cancelled or paused",
    "started_at": "When the subscription started",
    "ended_at": "When the subscription ended or will end; null while it is open",
    "is_plan_change_end": "Whether a subscription of the same account starts exactly at this one's end",
    "cohort_month": "The first day of the reported month, in UTC",
    "month": "The first day of the reported month, in UTC",
    "active_start": "Accounts that were active at the first instant of the month",
    "churned": "Accounts with a cancellation in the month that was no plan change",
    "churn_rate_pct": "Churned accounts as a percentage of the active ones; null if none was active",
    "churn_rate_3mo_avg": "The mean churn rate of this month and the two before it",
    "mrr_at_start": "Monthly revenue of the active accounts, each under its latest plan",
    "churned_mrr": "Monthly revenue of the subscriptions that churned",
    "logo_churn_rate_pct": "Churned accounts as a percentage of the segment's active ones",
    "mrr_churn_rate_pct": "Churned revenue as a percentage of the revenue at the start",
    "churn_type": "first_churn for an account's first churn ever, re_churn for a later one",
    "total_accounts": "Accounts with a churn of this type in the last twelve months",
    "pct_of_total_churns": "This type's accounts as a percentage of both types' together",
    "subscription_id_1": "The lower id of two overlapping subscriptions",
    "subscription_id_2": "The higher id of two overlapping subscriptions",
    "status_1": "The state of the subscription with the lower id",
    "status_2": "The state of the subscription with the higher id",
    "overlap_start": "The later of the two starts",
    "overlap_end": "The earlier of the two ends, with an open end read as the report instant",
    "overlap_micros": "The length of the overlap in microseconds",
}


def refresh_dictionary(
    billing: Billing, target: Warehouse, as_of: datetime
) -> DataFrame:
    """Rebuild the views and marts, write `DICTIONARY_TABLE` and `LINEAGE_TABLE`, and return the dictionary."""
    billing = materialize_staging(billing)
    views = register_views(billing)
    marts = refresh_marts(billing, target, as_of)
    # Each column is profiled separately, so materialize the cleaned subscriptions to run their joins only once.
    views["stg_subscriptions"] = materialize(views["stg_subscriptions"])
    layers = {"source": billing.tables(), "staging": views, "mart": marts}
    profile_dfs = [
        labelled(_profile_columns(df, layer), relation=name)
        for layer, relations in layers.items()
        for name, df in relations.items()
    ]
    dictionary_df = union_by_name(
        run_concurrently(target.spark, materialize, profile_dfs)
    )
    lineage_edges = [
        row(relation=name, defined_by=parent)
        for name, parents in UPSTREAM_RELATIONS.items()
        for parent in parents
    ]
    lineage_df = create_single_row_df(target.spark).select(explode_rows(*lineage_edges))
    return target.replace_all(
        {DICTIONARY_TABLE: dictionary_df, LINEAGE_TABLE: lineage_df}
    )[DICTIONARY_TABLE]


def _profile_columns(df: DataFrame, layer: str) -> DataFrame:
    """Return one row per column with its data type, description and exact row, null and distinct counts.

    Each column is aggregated separately. Multiple distinct counts in one aggregation would make a task
    hold every value of every column, each expanded to the width of a full row.
    """

    def profile_column(column_name: str, data_type: str) -> DataFrame:
        stats_df = (
            df.groupBy(column_name)
            .count()
            .agg(
                F.zeroifnull(F.sum("count")).alias("row_count"),
                F.zeroifnull(
                    F.sum(F.when(F.isnull(column_name), F.col("count")))
                ).alias("null_count"),
                F.count(column_name).alias("distinct_count"),
            )
        )
        return labelled(
            stats_df,
            column_name=column_name,
            layer=layer,
            data_type=data_type,
            description=COLUMN_DESCRIPTIONS[column_name],
        )

    return union_by_name(
        profile_column(column_name, data_type) for column_name, data_type in df.dtypes
    )
