"""Detection of missing columns in Parquet files, which Spark would otherwise silently read as null.

Spark fills a missing column with its default value. Using a sentinel default that never occurs in real data lets
a filter find the affected files, while Parquet footer statistics let the scan skip files that have every column.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ebbtide.sources import formats
from ebbtide.sources.schemas import SchemaError
from ebbtide.sources.skipping import any_of

# An extreme value for each type in the input schemas. Booleans have no unused value to serve as a sentinel.
_SENTINELS = {
    LongType(): "-9223372036854775783L",
    StringType(): "'\U0010ffff\U0010fffe missing column'",
    TimestampType(): "TIMESTAMP_LTZ '+290000-01-01 00:00:00Z'",
    DecimalType(10, 2): "-99999999.97BD",
}


def require_columns(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    optional_columns: Collection[str] = (),
) -> None:
    """Validate on the executors that every file at `paths` has the required columns.

    Raises:
        SchemaError: A file is missing a column of `schema` that is not in `optional_columns`.
    """
    required_schema = StructType(
        [column for column in schema if column.name not in optional_columns]
    )
    df = formats.load(spark, paths, "parquet", with_sentinel_defaults(required_schema))
    if (
        violation := df.filter(_has_missing_columns(required_schema))
        .select("_metadata.file_path", _missing_column_names(required_schema))
        .first()
    ):
        raise SchemaError("{} lacks the column(s) {}".format(*violation))
    for boolean_field in (
        column for column in required_schema if isinstance(column.dataType, BooleanType)
    ):
        count_without_default, count_with_default = (
            formats.load(spark, paths, "parquet", StructType([column]))
            .filter(F.col(boolean_field.name).isNotNull())
            .count()
            for column in (boolean_field, _with_default(boolean_field, "true"))
        )
        if count_without_default != count_with_default:
            raise SchemaError(
                f"A file in {', '.join(paths)} lacks the column {boolean_field.name}"
            )


def with_sentinel_defaults(
    schema: StructType, optional_columns: Collection[str] = ()
) -> StructType:
    """Return `schema` with sentinel defaults for missing columns, except those in `optional_columns`."""
    sentinels = [
        None if column.name in optional_columns else _SENTINELS.get(column.dataType)
        for column in schema
    ]
    return StructType(list(map(_with_default, schema, sentinels)))


def fail_on_sentinels(df: DataFrame) -> DataFrame:
    """Fail a streaming micro-batch if a file is missing columns. `df` must be read using `with_sentinel_defaults`."""
    error_message = F.concat(
        F.col("_metadata.file_path"),
        F.lit(" lacks the column(s) "),
        _missing_column_names(df.schema),
    )
    return df.filter(
        F.when(_has_missing_columns(df.schema), F.raise_error(error_message)).otherwise(
            True
        )
    )


def _with_default(column: StructField, value: str | None) -> StructField:
    return StructField(
        column.name,
        column.dataType,
        metadata={"EXISTS_DEFAULT": value} if value else {},
    )


def _sentinel_conditions(schema: StructType) -> dict[str, Column]:
    supported_fields = [column for column in schema if column.dataType in _SENTINELS]
    return {
        column.name: F.col(column.name) == F.expr(_SENTINELS[column.dataType])
        for column in supported_fields
    }


def _has_missing_columns(schema: StructType) -> Column:
    return any_of(list(_sentinel_conditions(schema).values()))


def _missing_column_names(schema: StructType) -> Column:
    return F.concat_ws(
        ", ",
        *(
            F.when(is_sentinel, name)
            for name, is_sentinel in _sentinel_conditions(schema).items()
        ),
    )
