"""File source that reads input tables from a directory using their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.billing import BILLING_TABLES, Billing
from ebbtide.sources import formats
from ebbtide.sources.folders import exists, parquet_footer_has_columns
from ebbtide.sources.missing_columns import require_columns
from ebbtide.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS
from ebbtide.sources.tables import Warehouse


def find_table_paths(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> list[str]:
    """Resolve the file or directory `<folder>/<name>.<format>`, falling back to the warehouse table `name`."""
    source = Warehouse(spark, folder, file_format)
    direct_path = source.path(f"{name}.{file_format}")
    paths = (
        [direct_path] if exists(spark, direct_path) else source.table(name).folders()
    )
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds no table {name!r} in {file_format} format"
        )
    return paths


def read_table(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the input table `name` from a directory.

    Raises:
        FileNotFoundError: The directory does not contain the table.
        SchemaError: A Parquet file is missing a required column, which would otherwise be read as null.
    """
    paths = find_table_paths(spark, folder, name, file_format)
    schema = SCHEMAS[name]
    df = formats.load(spark, paths, file_format, schema).select(schema.names)
    if file_format == "parquet":
        files = df.inputFiles()
        if len(files) != 1 or not parquet_footer_has_columns(
            spark, files[0], schema.names
        ):
            require_columns(spark, paths, schema, OPTIONAL_COLUMNS.get(name, ()))
    return df


def read_billing(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Billing:
    """Read plans, accounts and subscriptions from a directory."""
    return Billing(
        *(read_table(spark, folder, name, file_format) for name in BILLING_TABLES)
    )


def write_billing(billing: Billing, target: Warehouse) -> Billing:
    """Overwrite the three billing tables in `target` and return them read back from storage."""
    return billing.with_tables(**target.replace_all(billing.tables()))
