"""Trace subscriptions back through their plan changes to determine their true tenure.

A row's predecessor started earlier and ends exactly when the row starts; ties go to the highest id.
Most rows continue the previous row in their account, so one ordered window pass collapses them into
runs (gaps and islands). Only the links between runs are traversed, however long a reseller's chains are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.graph import traverse_to_roots
from ebbtide.operators.skew import Slices, with_cumulative_frame, skew_aware_join
from ebbtide.operators.staging import of_customers
from ebbtide.session import materialize

_ORIGIN_COLUMNS = ("subscription_id", "plan_id", "started_at")


def build_plan_change_chains(billing: Billing) -> DataFrame:
    """Return each customer subscription with its chain's first subscription and the number of plan changes since."""
    runs_df = materialize(_collapse_into_runs(billing))
    in_first_run = F.col("head.predecessor").isNull()
    first_runs = runs_df.filter(in_first_run).withColumns(
        {"origin": F.col("head"), "depth": F.lit(0)}
    )
    later_runs = runs_df.filter(~in_first_run).join(
        _resolve_run_origins(runs_df), "run"
    )
    return union_by_name([first_runs, later_runs]).select(
        "subscription_id",
        "account_id",
        *(F.col("origin")[name].alias(f"origin_{name}") for name in _ORIGIN_COLUMNS),
        (F.col("depth") + F.col("place_in_run")).alias("changes_before"),
    )


def _collapse_into_runs(billing: Billing) -> DataFrame:
    """Assign each customer subscription to a `run`, identified by the id of the run's first row (`head`)."""
    subscriptions = billing.subscriptions
    predecessors = (
        subscriptions.filter(F.col("started_at") < F.col("ended_at"))
        .groupBy("account_id", F.col("ended_at").alias("started_at"))
        .agg(F.max("subscription_id").alias("predecessor"))
    )
    slices = Slices.fit(
        subscriptions,
        ["account_id"],
        F.unix_micros("started_at"),
        F.col("subscription_id"),
    )
    window = slices.window()
    continues_run = (
        F.col("predecessor") == F.lag("subscription_id").over(window)
    ).eqNullSafe(True)
    run_head = F.when(
        ~F.col("continues"), F.struct(*_ORIGIN_COLUMNS, "predecessor", "place")
    )
    return (
        of_customers(
            skew_aware_join(subscriptions, predecessors, ["account_id", "started_at"]),
            billing,
        )
        .transform(slices.partition)
        .withColumns({"continues": continues_run, "place": F.row_number().over(window)})
        .withColumn(
            "head",
            F.last(run_head, ignorenulls=True).over(with_cumulative_frame(window)),
        )
        .withColumns(
            {
                "run": F.col("head.subscription_id"),
                "place_in_run": F.col("place") - F.col("head.place"),
            }
        )
        .select("subscription_id", "account_id", "run", "head", "place_in_run")
    )


def _resolve_run_origins(runs_df: DataFrame) -> DataFrame:
    """For each `run` that continues another, return its chain's `origin` and the `depth` of its head in that chain."""
    run_heads = runs_df.filter(F.col("place_in_run") == 0).select(
        F.col("run").alias("node"), "head", "head.predecessor"
    )
    parent_lookup = runs_df.select(
        F.col("subscription_id").alias("predecessor"),
        F.col("run").alias("parent"),
        (F.col("place_in_run") + 1).alias("steps"),
    )
    links = materialize(
        run_heads.join(parent_lookup, "predecessor").select("node", "parent", "steps")
    )
    first_runs = (
        links.select(F.col("parent").alias("node"))
        .distinct()
        .join(links, "node", "left_anti")
    )
    origins = run_heads.select(
        F.col("node").alias("root"), F.col("head").alias("origin")
    )
    resolved_df = traverse_to_roots(union_by_name([links, first_runs])).join(
        origins, "root"
    )
    return resolved_df.select(F.col("node").alias("run"), "origin", "depth")
