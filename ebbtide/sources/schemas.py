"""Fixed schemas for all inputs and integrity constraints for the billing tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ebbtide.billing import BILLING_CYCLES, STATUSES

_ID = LongType()
_TEXT = StringType()
_INSTANT = TimestampType()


class SchemaError(ValueError):
    """An input is missing columns required by its schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_change_log_schema(table_schema: StructType) -> StructType:
    column_types = {column.name: column.dataType for column in table_schema}
    return _build_schema(
        change_id=_ID,
        op=_TEXT,
        **column_types,
        changed_at=_INSTANT,
        received_at=_INSTANT,
    )


PLANS_SCHEMA = _build_schema(
    plan_id=_ID, plan_name=_TEXT, billing_cycle=_TEXT, price_usd=DecimalType(10, 2)
)
ACCOUNTS_SCHEMA = _build_schema(
    account_id=_ID,
    company_name=_TEXT,
    created_at=_INSTANT,
    tier=_TEXT,
    parent_account_id=_ID,
    is_internal=BooleanType(),
)
SUBSCRIPTIONS_SCHEMA = _build_schema(
    subscription_id=_ID,
    account_id=_ID,
    plan_id=_ID,
    status=_TEXT,
    started_at=_INSTANT,
    ended_at=_INSTANT,
)

# Name prefix for the three billing tables in a raw, unvalidated import.
IMPORT_PREFIX = "raw_"

SCHEMAS = {
    "plans": PLANS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "raw_plans": PLANS_SCHEMA,
    "raw_accounts": ACCOUNTS_SCHEMA,
    "raw_subscriptions": SUBSCRIPTIONS_SCHEMA,
    "account_changes": _build_change_log_schema(ACCOUNTS_SCHEMA),
    "subscription_changes": _build_change_log_schema(SUBSCRIPTIONS_SCHEMA),
    "export_lines": _build_schema(line_id=_ID, file_name=_TEXT, line=_TEXT),
}

# Columns that not every billing system provides. Only some report variants use them.
OPTIONAL_COLUMNS = {"accounts": ("tier", "parent_account_id", "is_internal")}


@dataclass(frozen=True)
class Constraints:
    """Table constraints that a database would enforce but file sources do not.

    Attributes:
        key: The primary key column, whose values must be unique.
        required: Non-nullable columns.
        allowed: The accepted values for each column.
        parents: Foreign keys, mapping each column to the parent table it references by the same column name.
    """

    key: str
    required: tuple[str, ...]
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)


CONSTRAINTS = {
    "plans": Constraints(
        key="plan_id",
        required=("plan_id", "plan_name", "billing_cycle"),
        allowed={"billing_cycle": BILLING_CYCLES},
    ),
    "accounts": Constraints(
        key="account_id", required=("account_id", "company_name", "created_at")
    ),
    "subscriptions": Constraints(
        key="subscription_id",
        required=("subscription_id", "account_id", "plan_id", "status", "started_at"),
        allowed={"status": STATUSES},
        parents={"account_id": "accounts", "plan_id": "plans"},
    ),
}


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_name: str,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, filling missing `optional_columns` with null.

    Raises:
        SchemaError: A required column is missing. The message includes the column name and `source_name`.
    """
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in existing_columns
    ]
    if missing_required := [
        name for name in missing_columns if name not in optional_columns
    ]:
        raise SchemaError(
            f"{source_name} lacks the column(s) {', '.join(missing_required)}"
        )
    filled_df = df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
    return filled_df.select(
        [
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        ]
    )
