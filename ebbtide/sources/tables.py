"""Versioned tables with atomic commits, on any file system that Spark can write to.

Each write goes to a new directory under the table path and becomes visible only when a small versioned manifest
references it. Files are never overwritten or deleted, so an interrupted job leaves the table unchanged and active
readers keep their snapshot. Reads list only the directories in the latest manifest. A table supports one writer
at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.session import run_concurrently
from ebbtide.sources import formats
from ebbtide.sources.folders import exists, read_text, publish_atomically, write_file

# Number of parts at one compaction level that are merged into a single part at the next level.
PARTS_PER_LEVEL = 8
# A full overwrite has its own level, so that a few small appends never cause it to be rewritten.
_WHOLE = -1
# Small Parquet pages let a filter on the sort key skip nearly all non-matching rows.
SORTED_FILE_OPTIONS = {"parquet.page.row.count.limit": "512"}
# Uncompressed text is several times larger than Parquet. Gzip is not splittable, so cap the records per file.
TEXT_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}


class _Part(NamedTuple):
    """A data directory, with the table version that added it and its compaction level."""

    folder: str
    version: int
    label: str | None
    level: int


class _Manifest(NamedTuple):
    version: int
    generation: int
    parts: tuple[_Part, ...]

    def labelled(self, label: str | None) -> _Part | None:
        return next(
            (part for part in self.parts if label and part.label == label), None
        )


@lru_cache(maxsize=1024)
def _get_sequence_cache(folder: str) -> list[int]:
    """Return this process's mutable cache of the latest sequence number found in `folder`."""
    return [0]


def get_sequence_path(folder: str, sequence_number: int) -> str:
    """Return the path of an entry in a directory whose entries are numbered consecutively from 1."""
    return f"{folder}/{sequence_number:09d}"


def find_latest_sequence_number(spark: SparkSession, folder: str) -> int:
    """Return the latest sequence number, or 0. Exponential search from the cached value avoids a directory listing."""
    cache = _get_sequence_cache(folder)
    latest, step = cache[0], 1
    if latest and not exists(spark, get_sequence_path(folder, latest)):
        latest = 0
    while step:
        if exists(spark, get_sequence_path(folder, latest + step)):
            latest, step = latest + step, 2 * step
        else:
            step //= 2
    cache[0] = latest
    return latest


@dataclass(frozen=True)
class Table:
    """A table consisting of its latest full overwrite plus all subsequent appends.

    A write may carry a label, such as a streaming batch ID, as an idempotency key. Until its part is compacted or
    replaced, another write with the same label is a no-op, so a restarted job can safely replay its steps.

    Attributes:
        sorted_by: Columns to sort each file by, which lets filters skip pages and files.
        divided_by: Partition columns, which enable partition pruning.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    sorted_by: Sequence[str] = field(default=(), kw_only=True)
    divided_by: Sequence[str] = field(default=(), kw_only=True)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which increases with every commit."""
        return find_latest_sequence_number(self.spark, self._manifests)

    def generation(self) -> int:
        """Return the current generation, which changes on overwrite but not on append."""
        return self._manifest().generation

    def has_label(self, label: str) -> bool:
        """Return whether a current part has `label`, in which case a write with that label is a no-op."""
        return self._manifest().labelled(label) is not None

    def folders(self, before: str | None = None) -> list[str]:
        """Return the data directories of the current version, or of the version preceding the write labelled `before`."""
        manifest = self._manifest()
        if cutoff_part := manifest.labelled(before):
            manifest = self._manifest(cutoff_part.version - 1)
        return [f"{self.path}/{part.folder}" for part in manifest.parts]

    def read(
        self, schema: StructType | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table. If it has never been written and `schema` is given, return an empty DataFrame."""
        folders = self.folders(before)
        if folders:
            return formats.load(self.spark, folders, self.file_format, schema)
        if schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(1).select(null_columns).filter(F.lit(False))

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        return self._write(df, label, keep=0, level=_WHOLE)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` to the table and return the appended rows read back from storage."""
        return self._write(df, label, keep=None, level=0)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new directory to write to, and commit it as a full overwrite if the block succeeds."""
        with self._new_part(self._manifest(), keep=0, level=_WHOLE) as folder:
            yield folder

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge the latest `PARTS_PER_LEVEL` parts using `merge_fn`, repeating while they are at the same level.

        This keeps the part count and write amplification logarithmic in the number of appends.
        """
        while True:
            manifest = self._manifest()
            latest_parts = manifest.parts[-PARTS_PER_LEVEL:]
            if (
                len(latest_parts) < PARTS_PER_LEVEL
                or latest_parts[0].level != latest_parts[-1].level
            ):
                return
            merged_df = merge_fn(
                formats.load(
                    self.spark,
                    [f"{self.path}/{part.folder}" for part in latest_parts],
                    self.file_format,
                )
            )
            with self._new_part(
                manifest, keep=-PARTS_PER_LEVEL, level=latest_parts[0].level + 1
            ) as folder:
                self._save(merged_df, folder, across_files=True)

    def _write(
        self, df: DataFrame, label: str | None, keep: int | None, level: int
    ) -> DataFrame:
        manifest = self._manifest()
        if existing_part := manifest.labelled(label):
            folder = f"{self.path}/{existing_part.folder}"
        else:
            with self._new_part(manifest, keep, level, label) as folder:
                self._save(df, folder, across_files=False)
        return formats.load(self.spark, [folder], self.file_format, df.schema)

    def _save(self, df: DataFrame, folder: str, across_files: bool) -> None:
        """Write a part. Sorting within files enables page skipping; a global sort (`across_files`) adds a shuffle."""
        if self.sorted_by:
            df = (
                df.orderBy(*self.sorted_by)
                if across_files
                else df.sortWithinPartitions(*self.sorted_by)
            )
        formats.save(
            df, folder, self.file_format, self._file_options(), self.divided_by
        )

    def _file_options(self) -> Mapping[str, str]:
        if self.file_format != "parquet":
            return TEXT_FILE_OPTIONS
        return SORTED_FILE_OPTIONS if self.sorted_by else {}

    @contextmanager
    def _new_part(
        self,
        manifest: _Manifest,
        keep: int | None,
        level: int,
        label: str | None = None,
    ) -> Iterator[str]:
        """Yield a directory to write to, then commit a manifest that lists it after `manifest.parts[:keep]`."""
        if label and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', unlike {label!r}"
            )
        version = manifest.version + 1
        name = ".".join(filter(None, (f"{version:09d}", label, uuid.uuid4().hex[:12])))
        yield f"{self.path}/{name}"
        parts = (*manifest.parts[:keep], _Part(name, version, label, level))
        generation = version if level == _WHOLE else manifest.generation
        content = {
            "generation": generation,
            "parts": [part._asdict() for part in parts],
        }
        write_file(
            self.spark, f"{self._manifests}/_{name}", json.dumps(content).encode()
        )
        publish_atomically(
            self.spark,
            f"{self._manifests}/_{name}",
            get_sequence_path(self._manifests, version),
        )

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        if not version:
            return _Manifest(0, 0, ())
        content = json.loads(
            read_text(self.spark, get_sequence_path(self._manifests, version))
        )
        return _Manifest(
            version,
            content["generation"],
            tuple(_Part(**part) for part in content["parts"]),
        )

    @property
    def _manifests(self) -> str:
        return f"{self.path}/_manifests"


@dataclass(frozen=True)
class Warehouse:
    """A directory of versioned tables where a job writes its output."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse directory."""
        return f"{self.folder.rstrip('/')}/{name}"

    def table(
        self, name: str, sorted_by: Sequence[str] = (), divided_by: Sequence[str] = ()
    ) -> Table:
        """Return the table `name`, which need not exist yet. Sort and partition columns apply only to writes."""
        return Table(
            self.spark,
            self.path(name),
            self.file_format,
            sorted_by=sorted_by,
            divided_by=divided_by,
        )

    def section(self, name: str, file_format: str | None = None) -> "Warehouse":
        """Return a warehouse rooted at a subdirectory, using the same file format by default."""
        return Warehouse(self.spark, self.path(name), file_format or self.file_format)

    @contextmanager
    def new_edition(self, name: str) -> Iterator["Warehouse"]:
        """Yield an empty staging warehouse that atomically replaces the `edition` of that name on success."""
        with self.table(name).replacing() as folder:
            yield Warehouse(self.spark, folder, self.file_format)

    def edition(self, name: str) -> "Warehouse":
        """Return the latest complete set of tables published under `name`."""
        folders = self.table(name).folders()
        if not folders:
            raise FileNotFoundError(f"Nothing has been published at {self.path(name)}")
        return Warehouse(self.spark, folders[0], self.file_format)

    def create_missing(self, tables: Mapping[str, DataFrame]) -> None:
        """Create each table in `tables` that does not exist yet."""
        self.replace_all(
            {name: df for name, df in tables.items() if not self.table(name).exists()}
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return them read back from storage."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def append_all(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> dict[str, DataFrame]:
        """Append to several tables concurrently and return the appended rows read back from storage."""
        written_dfs = run_concurrently(
            self.spark,
            lambda name: self.table(name).append(tables[name], label),
            tables,
        )
        return dict(zip(tables, written_dfs))


def get_quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from the input `name`."""
    return f"quarantine/{name}"
