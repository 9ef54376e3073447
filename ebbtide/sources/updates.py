"""Keyed merge-on-read tables. An update writes only the changed rows, which are merged at read time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.session import materialize_and_count
from ebbtide.sources import formats
from ebbtide.sources.tables import Table

# Compact a table after this many patches to limit read amplification.
COMPACTION_THRESHOLD = 32


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], revision_col: str
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `revision_col`."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), revision_col).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(df.columns)


def diff_by_key(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changed rows with an `action`: 'added' or 'updated' from `after_df`, 'removed' from `before_df`."""
    values = F.struct(*(name for name in after_df.columns if name not in keys))
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("updated")
    )
    return (
        before_df.select(*keys, values.alias("old"))
        .join(after_df.select(*keys, values.alias("new")), list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .select(action.alias("action"), *keys, F.coalesce(new, old).alias("values"))
        .select("action", *keys, "values.*")
    )


@dataclass(frozen=True)
class UpsertTable:
    """A table that resolves each key to its row with the highest `revision`, regardless of write order."""

    table: Table
    keys: Sequence[str]
    revision: str

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df`, which must have at most one row per key."""
        self.table.compact(self._latest)
        self.table.append(df, label)

    def advance(self, df: DataFrame, scan_filter: Column) -> None:
        """Upsert only the rows newer than their key's stored row. All rows of `df` must satisfy `scan_filter`."""
        # Stored rows older than every incoming row cannot supersede any of them, so their files are skipped.
        min_revision = df.agg(F.min(self.revision)).first()[0]
        stored_df = self.table.read(df.schema).filter(
            scan_filter & (F.col(self.revision) >= F.lit(min_revision))
        )
        revisions_df = stored_df.select(
            F.struct(*self.keys).alias("known_key"),
            F.col(self.revision).alias("known_revision"),
        )
        is_outdated = (F.struct(*self.keys) == F.col("known_key")) & (
            F.col(self.revision) <= F.col("known_revision")
        )
        newer_df, row_count = materialize_and_count(
            df.join(revisions_df, is_outdated, "left_anti")
        )
        if row_count:
            self.upsert(newer_df)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the latest row for each key. Filters on the keys are pushed down to the file scan."""
        return self._latest(self.table.read(schema))

    def read_some(
        self,
        filter_keys: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Return the latest row for each key selected by `filter_keys`, which is applied before the merge."""
        return self._latest(filter_keys(self.table.read(schema)))

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.revision)


@dataclass(frozen=True)
class PatchedTable:
    """A large base table with small incremental patches. Reads join only the patch keys to the base table."""

    table: Table
    keys: Sequence[str]
    compact_after: int = COMPACTION_THRESHOLD

    def replace(self, df: DataFrame) -> None:
        """Overwrite the base table and its patches with `df`."""
        self.table.replace(df)

    def patch(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Atomically replace the current rows in `before_df` with `after_df`. Return the stored `diff_by_key` rows."""
        if len(self.table.folders()) > self.compact_after:
            self.replace(self.read(after_df.schema))
        patch_df = diff_by_key(before_df, after_df, self.keys).withColumn(
            "patch_no", F.lit(len(self.table.folders()))
        )
        return self.table.append(patch_df).drop("patch_no")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the current rows, with all patches applied."""
        return self.read_some(lambda df: df, schema)

    def read_some(
        self,
        filter_keys: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Return the current rows for the keys selected by `filter_keys`, which is applied before the patch join."""
        spark = self.table.spark
        file_format = self.table.file_format
        folders = self.table.folders()
        if len(folders) <= 1:
            return filter_keys(self.table.read(schema))
        base_df = filter_keys(formats.load(spark, folders[:1], file_format, schema))
        patch_schema = (
            StructType([*base_df.schema])
            .add("action", "string")
            .add("patch_no", "integer")
        )
        patches_df = filter_keys(
            formats.load(spark, folders[1:], file_format, patch_schema)
        )
        latest_patches_df = get_latest_per_key(patches_df, self.keys, "patch_no")
        unchanged_df = base_df.join(
            latest_patches_df, list(self.keys), "left_anti"
        ).select(base_df.columns)
        return unchanged_df.unionByName(
            latest_patches_df.filter(F.col("action") != "removed").select(
                base_df.columns
            )
        )
