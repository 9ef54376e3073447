"""Helpers for building and combining DataFrames without joins."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several summaries into a single row. Each summary must have at most one row."""
    unioned_df = union_by_name(summaries)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def labelled(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend `labels` to `rows` as literal columns."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literal columns."""
    return labelled(spark.range(1, numPartitions=1).select(), **values)
