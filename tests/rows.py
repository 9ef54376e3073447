"""Helpers for building small test tables from tuples and collecting results as tuples."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide import Billing
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.synthetic import PLAN_CATALOG_ROWS


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from `rows`. Timestamps and decimals may be strings; missing trailing values are null."""
    arrow_schema, rows = to_arrow_schema(schema), list(rows)

    def coerce_value(row: Sequence, index: int) -> object:
        value = row[index] if index < len(row) else None
        data_type = arrow_schema[index].type
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return at(value)
        return (
            Decimal(value)
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    return pa.table(
        [
            [coerce_value(row, index) for row in rows]
            for index in range(len(arrow_schema))
        ],
        schema=arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from `rows`, in the format accepted by `make_arrow_table`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_billing(
    spark: SparkSession,
    subscriptions: Sequence[Sequence],
    accounts: Sequence[Sequence] | None = None,
    plans: Sequence[Sequence] = PLAN_CATALOG_ROWS,
) -> Billing:
    """Build billing tables from `subscriptions`. By default, create a customer account for each referenced account ID."""
    if accounts is None:
        accounts = [
            (account_id, f"Company {account_id}", "2020-01-01")
            for account_id in {row[1] for row in subscriptions}
        ]
    tables = {"plans": plans, "accounts": accounts, "subscriptions": subscriptions}
    return Billing(
        **{name: make_df(spark, SCHEMAS[name], rows) for name, rows in tables.items()}
    )


def in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as tuples, preserving row order and optionally selecting `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as tuples sorted with nulls first, optionally selecting `columns`."""
    return sorted(
        in_order(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column of `df` as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]
