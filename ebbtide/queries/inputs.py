"""Shared inputs for the built-in queries: the default as-of timestamp and helpers to open sources and targets."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ebbtide.billing import BILLING_TABLES, Billing
from ebbtide.session import materialize, apply_default_settings, new_work_path
from ebbtide.sources.database import Database
from ebbtide.sources.files import read_table
from ebbtide.sources.schemas import (
    IMPORT_PREFIX,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    conform_to_schema,
)
from ebbtide.sources.tables import Warehouse

# Default as-of timestamp. Queries never read the system clock, which keeps reports
# reproducible; the CLI passes the run time explicitly.
DEFAULT_AS_OF = datetime(2026, 6, 15, 12, tzinfo=timezone.utc)

SOURCE_KINDS = ("parquet", "csv", "json", "catalog", "database")


@dataclass(frozen=True)
class TextFileSource:
    """A directory of tables in `csv` or `json` format."""

    folder: str
    file_format: str


@dataclass(frozen=True)
class CatalogSource:
    """Tables in a Spark catalog namespace, each named `prefix` followed by the standard table name."""

    namespace: str
    prefix: str = ""


# The location of a query's input tables. A plain string is the path to a directory of Parquet tables.
Source = str | TextFileSource | CatalogSource | Database


def create_source(kind: str, location: str | None = None) -> Source:
    """Create a source of one of the `SOURCE_KINDS`. Database credentials and the default URL come from `DB_*`."""
    if kind == "database":
        return Database.from_environment(url=location)
    if kind not in SOURCE_KINDS or not location:
        raise ValueError(
            f"A source needs a location and one of the kinds {', '.join(SOURCE_KINDS)}"
        )
    return {"parquet": location, "catalog": CatalogSource(location)}.get(
        kind, TextFileSource(location, kind)
    )


def open_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    CSV and JSON are fully parsed once, up front, so a malformed record fails the job before it publishes anything.
    """
    apply_default_settings(spark)
    match source:
        case TextFileSource(folder, file_format):
            return materialize(read_table(spark, folder, name, file_format))
        case CatalogSource(namespace, prefix):
            if not spark.catalog.tableExists(table := f"{namespace}.{prefix}{name}"):
                raise FileNotFoundError(f"The catalog holds no table {table}")
            return conform_to_schema(
                spark.table(table), SCHEMAS[name], table, OPTIONAL_COLUMNS.get(name, ())
            )
        case Database():
            return source.read_table(
                spark, name, SCHEMAS[name], key=SCHEMAS[name].names[0]
            )
    return read_table(spark, source, name)


def open_billing(spark: SparkSession, source: Source) -> Billing:
    """Read the billing tables. For a database source, all three come from one consistent snapshot."""
    if isinstance(source, Database):
        return source.read_billing(apply_default_settings(spark))
    return Billing(*(open_table(spark, source, name) for name in BILLING_TABLES))


def open_raw_import(spark: SparkSession, source: Source) -> Billing:
    """Read the unvalidated import tables: raw_plans, raw_accounts and raw_subscriptions."""
    return Billing(
        *(open_table(spark, source, IMPORT_PREFIX + name) for name in BILLING_TABLES)
    )


def open_stream_source(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a stream's input table. Streams detect new rows by file, so the source must be a Parquet directory."""
    if not isinstance(source, str):
        raise FileNotFoundError(
            f"A stream follows the Parquet files of {name}, and this source has none"
        )
    return open_table(spark, source, name)


def open_target(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at `target`, defaulting to a new one in the shared work directory."""
    return Warehouse(
        apply_default_settings(spark), target or new_work_path(spark, "warehouse")
    )
