"""Joins and running aggregates that stay parallel under data skew.

A window partitioned by account sorts all of an account's rows in one task, which Spark cannot split.
`Slices` range-partitions each hot key, evaluates the window per slice, and merges in the aggregates of
the preceding slices. The split points affect only task balance, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.session import get_shuffle_partitions

SLICE = "slice"

# A key is split once it exceeds both this row count and a quarter of the average shuffle partition size.
MIN_SLICE_ROWS_SETTING = "spark.ebbtide.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Split points are chosen from a sample capped at MAX_SAMPLED_ROWS, regardless of input size.
SAMPLED_ROWS_PER_SLICE = 16
MAX_SAMPLED_ROWS = 400_000


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to an aggregate that is unique on `keys`, in a way that lets Spark split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a shuffle.
    Adding a hash of the keys to the join keys forces a shuffle between the aggregate and the join.
    """
    key_hash = F.hash(*keys).alias("key_hash")
    return (
        df.select("*", key_hash)
        .join(agg_df.select("*", key_hash), [*keys, "key_hash"], how)
        .drop("key_hash")
    )


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over a key's rows, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of `value`, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right), True
    )


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null `value` over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest, False)


def preceding_min(value: Column) -> RunningAggregate:
    """Return the minimum non-null `value` over the preceding rows."""
    return RunningAggregate(value, F.min, F.least, False)


def preceding_bit_or(value: Column) -> RunningAggregate:
    """Return the bitwise OR of `value` over the preceding rows."""
    return RunningAggregate(
        value,
        F.bit_or,
        lambda left, right: F.coalesce(left.bitwiseOR(right), left, right),
        False,
    )


@dataclass(frozen=True)
class Slices:
    """A range partitioning of each key's sorted rows into slices of bounded size.

    Attributes:
        keys: The partition key columns.
        order: Non-null integer expressions that sort the rows within a key. Rows that tie on all of
            them cannot be split across slices, so the last one should be a unique id.
        cuts: Sorted split points, each a key hash followed by values of `order`.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    cuts: Sequence[Sequence[int]] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *order: Column,
        min_rows: int | None = None,
    ) -> "Slices":
        """Choose split points from a bounded sample of `df`, which may be a cheaper proxy with a similar distribution.

        `min_rows` overrides the minimum slice size from the session config.
        """
        spark = df.sparkSession
        min_rows = min_rows or int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        min_stride = min(SAMPLED_ROWS_PER_SLICE, min_rows)
        sample = _collect_bounded_sample(
            df, cls(keys, order)._position(), min_stride / min_rows
        )
        stride = max(min_stride, len(sample) // (4 * get_shuffle_partitions(spark)))
        samples_by_key = groupby(sorted(sample), itemgetter(0))
        return cls(
            keys,
            order,
            [
                split_point
                for _, positions in samples_by_key
                for split_point in list(positions)[stride::stride]
            ],
        )

    def number(self, *order: Column) -> Column:
        """Return the slice id for a row, or for the sort values `order` within its key. Ids follow the sort order."""
        if not self.cuts:
            return F.lit(0)
        split_points = F.from_json(F.lit(json.dumps(self.cuts)), "array<array<bigint>>")
        position = self._position(*order)
        strides = F.array(
            *(F.lit(1 << bit) for bit in reversed(range(len(self.cuts).bit_length())))
        )

        def binary_search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(split_points, index + stride - 1) <= position, index + stride
            ).otherwise(index)

        return F.when(
            self._is_cut(), F.aggregate(strides, F.lit(0), binary_search_step)
        ).otherwise(0)

    def partition(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column if it is missing, and repartition by key and slice if any key is split."""
        if SLICE in df.columns:
            return df
        sliced_df = df.withColumn(SLICE, self.number())
        # Repartition explicitly, or the window could reuse a join's key-only partitioning and run a hot key in one task.
        return sliced_df.repartition(*self.keys, SLICE) if self.cuts else sliced_df

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by key and slice. Requires the `SLICE` column."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def accumulate(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each running aggregate, computed across all slices of each key.

        The result keeps the `SLICE` column so that a second pass needs no additional shuffle.
        """
        partial_df = self.partition(df).withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    with_cumulative_frame(self.window(), agg.includes_row)
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.cuts:
            return partial_df
        # Safe to broadcast: one row per slice of a split key, which is bounded by the sample size.
        joined_df = partial_df.join(
            F.broadcast(self._carried(df, aggregates)), [*self.keys, SLICE], "left"
        )
        merged_cols = {
            name: agg.combine(F.col(name), F.col("carried")[name])
            for name, agg in aggregates.items()
        }
        return joined_df.withColumns(merged_cols).select(partial_df.columns)

    def _carried(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a split key, compute the aggregates over all preceding slices."""
        slice_totals = (
            df.filter(self._is_cut())
            .groupBy(
                *self.keys, SLICE if SLICE in df.columns else self.number().alias(SLICE)
            )
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_window = with_cumulative_frame(
            Window.partitionBy(*self.keys).orderBy(SLICE), includes_row=False
        )
        preceding_totals = [
            agg.aggregate(F.col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return slice_totals.select(
            *self.keys, SLICE, F.struct(*preceding_totals).alias("carried")
        )

    def _position(self, *order: Column) -> Column:
        return F.array(
            F.xxhash64(*self.keys),
            *(sort_col.cast("long") for sort_col in order or self.order),
        )

    def _is_cut(self) -> Column:
        return F.xxhash64(*self.keys).isin(
            sorted({split_point[0] for split_point in self.cuts})
        )


def _collect_bounded_sample(
    df: DataFrame, value: Column, target_fraction: float
) -> list:
    """Collect `value` from a sample of `df`, resampling at a lower fraction if it reaches `MAX_SAMPLED_ROWS`."""

    def take_sample(fraction: float) -> list:
        return [
            row[0]
            for row in df.sample(fraction, seed=0).select(value).take(MAX_SAMPLED_ROWS)
        ]

    sample = take_sample(target_fraction)
    return (
        sample
        if len(sample) < MAX_SAMPLED_ROWS
        else take_sample(0.9 * MAX_SAMPLED_ROWS / df.count())
    )


def with_cumulative_frame(window: WindowSpec, includes_row: bool = True) -> WindowSpec:
    """Set the window frame to all preceding rows, plus the current row if `includes_row` is true."""
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if includes_row else -1
    )
