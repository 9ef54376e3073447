"""Data quality audits of a raw import against the billing schema, since files enforce no constraints.

Each rule is evaluated independently, strings are compared exactly, and exact duplicates count as separate rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.billing import SIGNUP_TIERS, Billing
from ebbtide.functions.rows import row
from ebbtide.operators import assertions
from ebbtide.operators.frames import labelled, union_by_name
from ebbtide.sources.schemas import CONSTRAINTS, IMPORT_PREFIX

# Expected column values that the schema does not enforce.
EXPECTED_VALUES = {"accounts": {"tier": SIGNUP_TIERS}}


def find_duplicate_keys(raw: Billing) -> DataFrame:
    """Return duplicate primary keys. `distinct_rows` is 1 for exact duplicates and higher for conflicting rows."""

    def find_table_duplicates(name: str, df: DataFrame) -> DataFrame:
        key = F.col(CONSTRAINTS[name].key)
        return (
            df.filter(key.isNotNull())
            .groupBy(df.columns)
            .count()
            .groupBy(key.alias("key_value"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .filter(F.col("row_count") > 1)
            .transform(labelled, table_name=IMPORT_PREFIX + name)
        )

    return union_by_name(
        find_table_duplicates(name, df) for name, df in raw.tables().items()
    )


def find_incomplete_rows(raw: Billing, table: str = "subscriptions") -> DataFrame:
    """Return the rows of `table` that have nulls in required columns, along with the affected columns."""
    return assertions.find_null_rows(raw.tables()[table], CONSTRAINTS[table].required)


def find_unexpected_values(raw: Billing) -> DataFrame:
    """Return the raw statuses, billing cycles and signup tiers that are not among the accepted values."""
    return union_by_name(
        assertions.find_unaccepted_values(df, column, values)
        .withColumnRenamed("value", "bad_value")
        .transform(labelled, table_name=IMPORT_PREFIX + name, column_name=column)
        for name, df in raw.tables().items()
        for column, values in {
            **CONSTRAINTS[name].allowed,
            **EXPECTED_VALUES.get(name, {}),
        }.items()
    )


def find_orphaned_ids(raw: Billing, billing: Billing) -> DataFrame:
    """Return account and plan ids that subscriptions reference but the import lacks, flagging those in `billing`."""

    def find_column_orphans(column: str, parent: str) -> DataFrame:
        billing_ids = billing.tables()[parent].select(
            F.col(column).alias("value"), F.lit(True).alias("known")
        )
        return (
            assertions.find_orphaned_values(
                raw.subscriptions, column, raw.tables()[parent]
            )
            .join(billing_ids, "value", "left")
            .select(
                F.col("value").alias("missing_id"),
                "row_count",
                F.col("known").isNotNull().alias("in_billing"),
            )
            .transform(labelled, column_name=column)
        )

    return union_by_name(
        find_column_orphans(column, parent)
        for column, parent in CONSTRAINTS["subscriptions"].parents.items()
    )


def count_constraint_violations(raw: Billing) -> DataFrame:
    """Return one row per billing schema constraint, with counts of checked and violating rows."""
    violation_counts = union_by_name(
        labelled(_count_table_violations(raw, name), table_name=IMPORT_PREFIX + name)
        for name in raw.tables()
    )
    return violation_counts.select(
        "table_name",
        "column_name",
        "rule",
        F.max("checked_rows")
        .over(Window.partitionBy("table_name"))
        .alias("checked_rows"),
        "violating_rows",
        F.when(F.col("violating_rows") == 0, "PASS").otherwise("FAIL").alias("result"),
    )


def _count_table_violations(raw: Billing, table: str) -> DataFrame:
    """Count one table's violations. Row-level rules share a single scan, which also computes the row count."""
    df = raw.tables()[table]
    constraints = CONSTRAINTS[table]
    violation_conditions = {
        (column, "not_null"): F.col(column).isNull() for column in constraints.required
    } | {
        (column, "allowed_values"): ~F.col(column).isin(*values)
        for column, values in constraints.allowed.items()
    }
    count_exprs = [
        row(column_name=column, rule=rule, violating_rows=F.count_if(is_violation))
        for (column, rule), is_violation in violation_conditions.items()
    ]
    row_level_counts = df.agg(
        F.count("*").alias("checked_rows"), F.array(*count_exprs).alias("counts")
    )

    key_violations = {
        (constraints.key, "unique"): assertions.find_duplicate_values(
            df, constraints.key
        )
    } | {
        (column, "reference"): assertions.find_orphaned_values(
            df, column, raw.tables()[parent]
        )
        for column, parent in constraints.parents.items()
    }
    key_violation_counts = [
        labelled(
            violations_df.agg(F.zeroifnull(F.sum("row_count")).alias("violating_rows")),
            column_name=column,
            rule=rule,
        )
        for (column, rule), violations_df in key_violations.items()
    ]
    return union_by_name(
        [
            row_level_counts.select("checked_rows", F.inline("counts")),
            *key_violation_counts,
        ]
    )
