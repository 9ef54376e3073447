"""File system helpers built on the Hadoop FileSystem API, so they work with any URI scheme Spark supports."""

from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_atomically(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a file or directory staged by this run to its final path, so readers never see a partial write.

    Raises:
        FileExistsError: Another writer has already created `path`.
    """
    file_system, hadoop_path = locate(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        locate(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has made {path}")


def parquet_footer_has_columns(
    spark: SparkSession, uri: str, columns: Iterable[str]
) -> bool:
    """Return whether a Parquet file's footer lists all `columns`, without triggering a Spark job."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(uri)
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    return all(map(footer.getFileMetaData().getSchema().containsField, columns))
