"""Supported file formats, with reader and writer options for lossless round trips."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("csv", "json", "parquet")

_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "csv": {**_CSV, "timestampFormat": _INSTANT_FORMAT},
    "json": {"timeZone": "UTC", "timestampFormat": _INSTANT_FORMAT},
}
# CSV encodes null as an empty field and an empty string as "". Spark reads both as null by
# default, so set `nullValue` to a random token that no file contains.
_READ_OPTIONS = {
    "csv": {
        **_CSV,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"timeZone": "UTC", "mode": "FAILFAST"},
}


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    return file_format


def save(
    rows: DataFrame,
    folder: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
    divided_by: Sequence[str] = (),
) -> None:
    """Write `rows` to a directory that must not exist yet, partitioned by the `divided_by` columns."""
    writer = rows.write.format(_validate_format(file_format)).options(
        **_WRITE_OPTIONS.get(file_format, {}), **(options or {})
    )
    writer.save(folder, partitionBy=list(divided_by) or None)


def load(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read files using `schema`, which is optional only for Parquet.

    A malformed CSV or JSON record fails the job that reads it, regardless of which columns and rows are selected.
    """
    reader = spark.read.format(_validate_format(file_format)).options(
        **_READ_OPTIONS.get(file_format, {})
    )
    if file_format == "parquet":
        return reader.load(list(paths), schema=schema)
    if schema is None:
        raise ValueError(f"Reading {file_format} takes a schema")
    # Spark parses only what a query needs. This generator blocks column pruning and predicate pushdown.
    return reader.load(list(paths), schema=schema).select(
        F.inline(F.array(F.struct("*")))
    )
