"""File stream sources and exactly-once micro-batch processing for streaming jobs."""

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ebbtide.sources import formats
from ebbtide.sources.folders import read_text, publish_atomically, write_file
from ebbtide.sources.missing_columns import fail_on_sentinels, with_sentinel_defaults
from ebbtide.sources.tables import (
    Warehouse,
    find_latest_sequence_number,
    get_sequence_path,
)

# Manifest in each staged inbox folder, listing all source files staged up to and including that folder.
PROCESSED_FILES_MANIFEST = "_taken_files.json"


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into tables in `target`, which also holds their checkpoints."""

    target: Warehouse

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of the batches processed so far, read from the stored tables."""

    def remember(
        self,
        table_name: str,
        rows: DataFrame,
        label: str,
        sort_cols: Sequence[str] = (),
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch's `rows` to `table_name`. Return the rows as stored and the rows from earlier batches.

        Earlier batches are compacted as they accumulate, and `compact_fn` may reduce their rows during compaction.
        """
        table = self.target.table(table_name, sort_cols)
        if not table.has_label(label):
            table.compact(compact_fn)
        return table.append(rows, label), table.read(rows.schema, before=label)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every `interval`, such as '5 minutes', or by default uses `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.option(
            "checkpointLocation", self.target.path(f"progress/{type(self).__name__}")
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def replay(self, source_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Stream the unprocessed files of the Parquet-backed `source_df` through the job in several batches.

        A file stream is tied to one folder and reads whole files, whereas a table's layout can change from one
        large file to many folders. New rows are therefore first staged in the job's inbox as evenly sized files.
        Files are tracked by path, so the rows of a rewritten table are processed again.
        """
        inbox = self.target.path(f"inbox/{type(self).__name__}")
        staged_df = formats.load(
            self.target.spark,
            [_stage_new_files(source_df, inbox, num_batches)],
            "parquet",
            source_df.schema,
        )
        files_per_batch = max(len(staged_df.inputFiles()) // num_batches, 1)
        return self.catch_up(
            read_stream(
                self.target.spark, f"{inbox}/[0-9]*", source_df.schema, files_per_batch
            )
        )


def _stage_new_files(source_df: DataFrame, inbox: str, min_files: int) -> str:
    """Copy the rows of any files not yet staged into a new folder in `inbox`. Return the latest folder's path."""
    spark = source_df.sparkSession
    file_path = F.col("_metadata.file_path")
    sequence_number = find_latest_sequence_number(spark, inbox)
    processed_files = (
        json.loads(
            read_text(
                spark,
                f"{get_sequence_path(inbox, sequence_number)}/{PROCESSED_FILES_MANIFEST}",
            )
        )
        if sequence_number
        else []
    )
    new_df = source_df.filter(~file_path.isin(processed_files))
    row_counts_by_file = dict(
        new_df.select(file_path.alias("file")).groupBy("file").count().collect()
    )
    if row_counts_by_file or not sequence_number:
        sequence_number = sequence_number + 1
        temp_path = f"{inbox}/draft-{uuid.uuid4().hex}"
        rows_per_file = math.ceil(sum(row_counts_by_file.values()) / min_files)
        formats.save(
            new_df, temp_path, "parquet", {"maxRecordsPerFile": str(rows_per_file)}
        )
        write_file(
            spark,
            f"{temp_path}/{PROCESSED_FILES_MANIFEST}",
            json.dumps([*processed_files, *row_counts_by_file]).encode(),
        )
        publish_atomically(spark, temp_path, get_sequence_path(inbox, sequence_number))
    return get_sequence_path(inbox, sequence_number)


def get_batch_label(batch_id: int) -> str:
    """Return the label that serves as the idempotency key for a batch's table writes."""
    return f"batch-{batch_id}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in `folder` with a fixed schema. A file with missing columns fails the query."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream_df = fail_on_sentinels(
        spark.readStream.schema(with_sentinel_defaults(schema))
        .options(**options)
        .parquet(folder)
    )
    return stream_df.select(
        [F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
