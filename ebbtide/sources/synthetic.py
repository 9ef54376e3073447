"""Synthetic billing data at any scale, for running the jobs without a billing database.

Values are derived from hashes of the account ID, so a given seed produces the same rows on any cluster.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.times import DAY, to_micros
from ebbtide.periods import to_utc
from ebbtide.sources.schemas import ACCOUNTS_SCHEMA, PLANS_SCHEMA, SUBSCRIPTIONS_SCHEMA

# The standard plan catalog: ID, tier, billing cycle and monthly price in USD.
PLAN_CATALOG_ROWS = (
    (1, "Starter", "monthly", Decimal("49.00")),
    (2, "Starter", "annual", Decimal("39.00")),
    (3, "Growth", "monthly", Decimal("149.00")),
    (4, "Growth", "annual", Decimal("119.00")),
    (5, "Enterprise", "monthly", Decimal("499.00")),
    (6, "Enterprise", "annual", Decimal("399.00")),
)

# Of every 50 customers, 5 cancel, 3 upgrade and the rest stay on their plan.
COHORT_SIZE, CANCELLING, UPGRADING = 50, 5, 3
UPGRADE_FROM, UPGRADE_TO = 1, 3

# In days: signup window, maximum lifetime of a churned customer, upgrade window, and tenure before an upgrade.
SIGNUP_DAYS = 730
LIFETIME_DAYS = 300
UPGRADE_DAYS = 200
DAYS_BEFORE_UPGRADE = 90

INTERNAL_ACCOUNT_NAMES = ("Billing test rig", "Sales Demo", "LOADTEST tenant")


def build_plan_catalog(spark: SparkSession) -> DataFrame:
    """Return the standard plan catalog as a plans DataFrame."""
    plans = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(PLANS_SCHEMA.names, plan))
        )
        for plan in PLAN_CATALOG_ROWS
    ]
    return spark.range(1).select(F.inline(F.array(*plans))).to(PLANS_SCHEMA)


def generate_billing(
    spark: SparkSession, num_customers: int, as_of: datetime, seed: int = 0
) -> Billing:
    """Generate billing tables for `num_customers` customers plus three cancelled internal accounts."""
    account_id = F.col("account_id")
    ids_df = spark.range(1, num_customers + len(INTERNAL_ACCOUNT_NAMES) + 1).toDF(
        "account_id"
    )

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64(account_id, F.lit(salt), F.lit(seed)), F.lit(upper_bound)
        )

    def build_subscription(
        id_offset: int, plan_id: Column | int, start: Column, end: Column | None = None
    ) -> Column:
        status = "active" if end is None else "cancelled"
        timestamps = [
            F.timestamp_micros(F.lit(micros).cast("long")) for micros in (start, end)
        ]
        values = [
            account_id * 2 + id_offset,
            account_id,
            F.lit(plan_id).cast("long"),
            F.lit(status),
            *timestamps,
        ]
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(SUBSCRIPTIONS_SCHEMA.names, values)
            )
        )

    as_of_micros = F.unix_micros(F.lit(to_utc(as_of)))
    micros_per_day = to_micros(DAY)
    signed_up_at = as_of_micros - random_int("signup", SIGNUP_DAYS * micros_per_day)
    cancelled_at = (
        signed_up_at + 1 + random_int("lifetime", LIFETIME_DAYS * micros_per_day)
    )
    upgraded_at = as_of_micros - random_int("upgrade", UPGRADE_DAYS * micros_per_day)
    plan_id = random_int("plan", len(PLAN_CATALOG_ROWS)) + 1
    is_internal = account_id > num_customers
    cohort_position = account_id % COHORT_SIZE
    upgrade_history = F.array(
        build_subscription(
            0,
            UPGRADE_FROM,
            upgraded_at - DAYS_BEFORE_UPGRADE * micros_per_day,
            upgraded_at,
        ),
        build_subscription(1, UPGRADE_TO, upgraded_at),
    )
    history = (
        F.when(
            is_internal | (cohort_position < CANCELLING),
            F.array(build_subscription(0, plan_id, signed_up_at, cancelled_at)),
        )
        .when(cohort_position < CANCELLING + UPGRADING, upgrade_history)
        .otherwise(F.array(build_subscription(0, plan_id, signed_up_at)))
    )
    internal_name = F.when(
        is_internal,
        F.element_at(
            F.lit(list(INTERNAL_ACCOUNT_NAMES)),
            (account_id - num_customers).cast("int"),
        ),
    )
    accounts_df = ids_df.select(
        account_id,
        F.coalesce(internal_name, F.concat(F.lit("Company "), account_id)).alias(
            "company_name"
        ),
        history[0].started_at.alias("created_at"),
        is_internal.alias("is_internal"),
    )
    return Billing(
        build_plan_catalog(spark),
        accounts_df.to(ACCOUNTS_SCHEMA),
        ids_df.select(F.inline(history)),
    )
