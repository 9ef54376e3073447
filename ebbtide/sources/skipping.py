"""Data-skipping filters for joining a small batch to a large sorted table.

A join alone would scan the whole table. These filters use a few literal ranges that are pushed down to Parquet
statistics. They may produce false positives, but never false negatives. If the batch's keys are spread across the
table, nothing can be skipped, but `filter_by_batch_keys` still drops most unmatched rows before the shuffle.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ebbtide.functions.times import floor_div, to_micros

MAX_RANGES = 32
MAX_CELLS = 4096
# Initial bucket (cell) widths. Buckets are widened until there are at most `MAX_CELLS`.
IDS_PER_CELL = 64
TIME_PER_CELL = timedelta(hours=12)
# Maximum number of 64-bit masks in the Bloom filter built from a batch's keys.
MAX_MASKS = 1 << 20


class CoveringRanges:
    """Integer or timestamp ranges that together cover the `start` to `end` interval of every row in a batch.

    Ranges are split at the largest gaps, so an old outlier adds one short range instead of all the time since.
    """

    def __init__(self, batch_df: DataFrame, start: str, end: str | None = None):
        self._is_time = isinstance(batch_df.schema[start].dataType, TimestampType)
        low, high = (
            F.unix_micros(name) if self._is_time else F.col(name)
            for name in (start, end or start)
        )
        bucket_width = to_micros(TIME_PER_CELL) if self._is_time else IDS_PER_CELL
        bucket_bounds = None
        while bucket_bounds is None or len(bucket_bounds) > MAX_CELLS:
            by_bucket = batch_df.filter(low.isNotNull()).groupBy(
                floor_div(low, bucket_width).alias("cell")
            )
            bucket_width = 32 * bucket_width
            bucket_bounds = (
                by_bucket.agg(F.min(low), F.max(high)).drop("cell").take(MAX_CELLS + 1)
            )
        self.ranges = _merge_nearby_ranges(sorted(bucket_bounds))

    def meets(self, start: str, end: str | None = None, margin: int = 0) -> Column:
        """Build a predicate testing whether another table's column or interval is within `margin` of any range."""
        return any_of(
            [
                (F.col(start) <= self._constant(high + margin))
                & (F.col(end or start) >= self._constant(low - margin))
                for low, high in self.ranges
            ]
        )

    def _constant(self, value: int) -> Column:
        return F.expr(f"timestamp_micros({value})" if self._is_time else f"{value}L")


def build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a range predicate on another table's `column` that covers all of the batch's values for that column."""
    return CoveringRanges(batch_df, column).meets(column)


def filter_by_batch_keys(
    batch_df: DataFrame, df: DataFrame, join_key: str
) -> DataFrame:
    """Semi-join `df` to `batch_df` on `join_key`, which must have the same type on both sides.

    The batch may be too large to broadcast, so a size-bounded Bloom filter of its keys is broadcast instead.
    It drops most unmatched rows before the exact join.
    """
    slot = F.pmod(F.shiftright(F.xxhash64(join_key), 6), MAX_MASKS)
    bit = F.pmod(F.xxhash64(join_key), 64).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    masks_df = batch_df.groupBy(slot.alias("key_slot")).agg(mask.alias("key_mask"))
    candidates_df = df.join(
        F.broadcast(masks_df),
        (slot == F.col("key_slot")) & (F.getbit("key_mask", bit) == 1),
        "left_semi",
    )
    return candidates_df.join(batch_df, join_key, "left_semi").select(df.columns)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def _merge_nearby_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    running_max = list(accumulate((high for _, high in ranges), max))
    gaps = sorted((ranges[i][0] - running_max[i - 1], i) for i in range(1, len(ranges)))
    split_indices = sorted(
        {0, len(ranges), *(i for width, i in gaps[1 - MAX_RANGES :] if width > 1)}
    )
    return [
        (ranges[start][0], running_max[stop - 1])
        for start, stop in pairwise(split_indices)
    ]
