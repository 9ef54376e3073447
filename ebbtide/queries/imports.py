"""Ingestion queries: audit and load raw imports, export files and copies of the billing tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import audits
from ebbtide.operators.frames import labelled, union_by_name
from ebbtide.plans import loading
from ebbtide.queries.inputs import (
    Source,
    open_billing,
    open_raw_import,
    open_table,
    open_target,
)
from ebbtide.session import materialize, run_concurrently
from ebbtide.sources.files import write_billing
from ebbtide.sources.formats import FORMATS


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in an import, distinguishing exact duplicates from conflicting rows."""
    return audits.find_duplicate_keys(open_raw_import(spark, source))


def missing_value_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find imported subscriptions with nulls in required columns, and list those columns."""
    return audits.find_incomplete_rows(open_raw_import(spark, source))


def accepted_values_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find statuses, billing cycles and signup tiers in an import that are not among the accepted values."""
    return audits.find_unexpected_values(open_raw_import(spark, source))


def dangling_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find account and plan IDs that imported subscriptions reference but that are missing from the import."""
    return audits.find_orphaned_ids(
        open_raw_import(spark, source), open_billing(spark, source)
    )


def constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate an import against every constraint of the billing schema."""
    return audits.count_constraint_violations(open_raw_import(spark, source))


def billing_tables_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the billing tables from an import, quarantine rejected rows, and return row counts by outcome."""
    return loading.load_billing_tables(
        open_raw_import(spark, source), open_target(spark, target)
    )


def billing_tables_append(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append an import to stored copies of the billing tables, and return the subscriptions added."""
    warehouse = open_target(spark, target)
    warehouse.create_missing(open_billing(spark, source).tables())
    return loading.append_billing_tables(
        open_raw_import(spark, source), warehouse
    ).subscriptions


def subscription_export_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse export file lines into typed subscriptions, and quarantine malformed lines."""
    return loading.ingest_export_lines(
        open_table(spark, source, "export_lines"), open_target(spark, target)
    )


def source_files_round_trip(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the billing tables as CSV, JSON and Parquet, then read each copy back and summarize it by account."""
    billing = open_billing(spark, source)
    warehouse = open_target(spark, target)

    def summarize_round_trip(file_format: str) -> DataFrame:
        stored_billing = write_billing(
            billing, warehouse.section(file_format, file_format)
        )
        # Materialize first: the three joins are co-partitioned, so each task of a lazy union would run all three.
        return labelled(
            materialize(loading.account_statement(stored_billing)), format=file_format
        )

    return union_by_name(run_concurrently(spark, summarize_round_trip, FORMATS))
