"""Spark helpers for the corpus operators: Python execution on executors, materialization and bounded collects."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ebbtide.session import materialize, apply_default_settings, new_work_path
from ebbtide.sources.folders import locate, write_file

# Vectorized code uses tens of bytes of memory per byte of text, so input is processed in chunks of about this size.
CHUNK_BYTES = 1 << 19
ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PACKAGE_ARCHIVE = "ebbtide.zip"

_distribution_lock = threading.Lock()


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session for Python tasks: use small Arrow batches and distribute this package to executors."""
    with _distribution_lock:
        if not any(
            name.endswith(PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            _distribute_package(spark)
    return apply_default_settings(apply_default_settings(spark), ARROW_CONF)


def _distribute_package(spark: SparkSession) -> None:
    path = f"{new_work_path(spark, 'package')}/{PACKAGE_ARCHIVE}"
    write_file(spark, path, _zip_package())
    file_system, hadoop_path = locate(spark, path)
    file_system.deleteOnExit(hadoop_path.getParent())
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())


def _zip_package() -> bytes:
    package_dir = Path(__file__).parents[1]
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its upstream shuffle files.

    A multi-step job then only needs disk space for its largest shuffle rather than for all shuffles combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def collect_with_limit(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all `rows`, raising `ValueError` rather than truncating if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return collected


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `rows` whose lowercased names are not in `names`, which must be lowercase."""
    excluded = set(names)
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in excluded
    ]


def flatten_struct(
    rows: DataFrame, struct_column: str, *extra_columns: str
) -> DataFrame:
    """Select the fields of `struct_column` followed by `extra_columns`, which replace fields of the same name."""
    field_names = [
        name
        for name in rows.schema[struct_column].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(F.col(struct_column)[name].alias(name) for name in field_names),
        *extra_columns,
    )


def with_text_annotations(
    docs: DataFrame,
    schema: str,
    annotate: Callable[..., Mapping[str, Sequence]],
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns in `schema` without a shuffle, replacing existing columns of the same name.

    `annotate` receives a list of complete UTF-8 encoded texts (nulls become empty) and a list of values for each of
    `extra_columns`. It returns the new columns keyed by name. All other columns stay in the JVM.
    """
    configure_session(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def annotate_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_ids = (
            np.cumsum(pc.binary_length(columns[0]).to_numpy() + 128) // CHUNK_BYTES
        )
        boundaries = [*np.unique(chunk_ids, return_index=True)[1], len(chunk_ids)]
        chunks = [pa.array([], arrow_type)]
        for start, end in pairwise(boundaries):
            values = annotate(*(column[start:end].to_pylist() for column in columns))
            arrays = [pa.array(values[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Wrapping the UDF in a generator ensures it runs once, however many downstream filters reference its columns.
    annotations = F.inline(
        F.array(annotate_in_chunks(text_or_empty().cast("binary"), *extra_columns))
    )
    return docs.select(*columns_except(docs, output_schema.names), annotations)
