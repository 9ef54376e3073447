"""Entity resolution: identify the accounts that belong to the same customer.

Churn is counted per account, so a company with divisions is counted several times, and one that signs up
again looks like a new customer. Parent links and company name matching detect both cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.names import name_key
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.graph import connected_components, find_roots, build_parent_links
from ebbtide.operators.skew import Slices, skew_aware_join, preceding_max
from ebbtide.operators.staging import churn_instants, customers
from ebbtide.session import materialize

# Shorter name keys are placeholders such as "n a", which unrelated companies share.
MIN_SHARED_KEY_LENGTH = 5


def _name_match_key() -> Column:
    """Return an account's name key, or null if it is too short to identify a company."""
    return F.regexp_substr(
        name_key("company_name"), F.lit(f"(?s).{{{MIN_SHARED_KEY_LENGTH}}}.*")
    ).alias("name_key")


def _get_parent_links(accounts: DataFrame) -> DataFrame:
    """Return `account_id` and `parent_account_id` for the accounts whose parent exists in `accounts`."""
    parents = accounts.select(F.col("account_id").alias("parent_account_id"))
    return accounts.join(parents, "parent_account_id", "left_semi").select(
        "account_id", "parent_account_id"
    )


def _with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias(size_col))
    return skew_aware_join(df, group_sizes, [group_col], "inner").select(
        *df.columns, size_col
    )


def resolve_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Resolve every account to the root of its ownership hierarchy.

    A dangling parent reference ends the chain. If a chain reaches a cycle, its root is the cycle's lowest id.
    """
    nodes = accounts.select(F.col("account_id").alias("node"))
    roots = find_roots(build_parent_links(_get_parent_links(accounts)))
    return nodes.join(
        _with_group_size(roots, "root", "family_size"), "node", "left"
    ).select(
        F.col("node").alias("account_id"),
        F.coalesce("root", "node").alias("root_account_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("reaches_loop", F.lit(False)).alias("reaches_loop"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def build_identity_groups(billing: Billing) -> DataFrame:
    """Group customer accounts into connected components over parent links and shared name keys.

    `customer_id` is the group's lowest account id. Accounts that share a name key link to the lowest id
    among them rather than pairwise, so a common name adds only one edge per account.
    """
    accounts = customers(billing)
    keyed_accounts = materialize(
        accounts.select("account_id", _name_match_key())
    ).filter(F.col("name_key").isNotNull())
    shared_names = (
        keyed_accounts.groupBy("name_key")
        .agg(
            F.min("account_id").alias("lowest_namesake"),
            F.count("*").alias("namesakes"),
        )
        .filter(F.col("namesakes") > 1)
    )
    name_links = skew_aware_join(
        keyed_accounts, shared_names, ["name_key"], "inner"
    ).select("account_id", "lowest_namesake")
    edges = union_by_name(
        links.toDF("one", "other")
        for links in (name_links, _get_parent_links(accounts))
    )
    non_root_accounts = connected_components(edges).toDF("account_id", "customer_id")
    group_sizes = non_root_accounts.groupBy("customer_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    root_accounts = group_sizes.withColumn("account_id", F.col("customer_id"))
    memberships = union_by_name(
        [
            skew_aware_join(non_root_accounts, group_sizes, ["customer_id"], "inner"),
            root_accounts,
        ]
    )
    return accounts.join(memberships, "account_id", "left").select(
        "account_id",
        F.coalesce("customer_id", "account_id").alias("customer_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_returning_customers(billing: Billing) -> DataFrame:
    """Return accounts created after another account with the same name key churned, with the latest such churn.

    Signup and churn events are scanned in time order per name key. Backdated rows can make the latest
    churn the account's own, so the scan also tracks the latest churn of any other account as a fallback.
    """
    keyed_accounts = materialize(
        customers(billing).select("account_id", "created_at", _name_match_key())
    )
    keyed_accounts = keyed_accounts.filter(F.col("name_key").isNotNull())
    shared_names = keyed_accounts.groupBy("name_key").count().filter(F.col("count") > 1)
    matched_accounts = skew_aware_join(
        keyed_accounts, shared_names, ["name_key"], "left_semi"
    )
    signups = matched_accounts.withColumns(
        {"instant": F.col("created_at"), "is_churn": F.lit(0)}
    ).dropna()
    churns = churn_instants(billing).withColumns(
        {"instant": F.col("ended_at"), "is_churn": F.lit(1)}
    )
    events = union_by_name([signups, churns.join(matched_accounts, "account_id")])
    events = materialize(events.select("name_key", "account_id", "instant", "is_churn"))

    account_id_desc = F.bitwise_not("account_id")
    slices = Slices.fit(
        events,
        ["name_key"],
        F.unix_micros("instant"),
        F.col("is_churn"),
        account_id_desc,
    )
    is_churn = F.col("is_churn") == 1
    latest_churn = F.col("latest")
    is_other_account = latest_churn.account_id != F.col("account_id")
    churn_event = F.struct("instant", account_id_desc.alias("tie_break"), "account_id")
    history_df = slices.accumulate(
        events, latest=preceding_max(F.when(is_churn, churn_event))
    )
    history_df = slices.accumulate(
        history_df,
        displaced=preceding_max(F.when(is_churn & is_other_account, latest_churn)),
    )
    previous_churn = F.when(is_other_account, latest_churn).otherwise(
        F.col("displaced")
    )
    return history_df.filter(~is_churn & previous_churn.isNotNull()).select(
        "account_id",
        "name_key",
        previous_churn.account_id.alias("previous_account_id"),
        previous_churn.instant.alias("previous_churned_at"),
    )
