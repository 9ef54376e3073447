"""Validation and deduplication of raw imports before they are loaded into a billing table."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.assertions import any_null, any_unaccepted
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import skew_aware_join
from ebbtide.session import materialize, get_shuffle_partitions
from ebbtide.sources.schemas import Constraints

LOADED = "loaded"

# Rejected rows with more copies than this are expanded in batches to avoid task skew.
SKEW_THRESHOLD_COPIES = 100
COPIES_PER_BATCH = 20_000


class ValidationResult(NamedTuple):
    """The valid rows to load, and the rejected rows with their `outcome`. Their union is exactly the input."""

    admitted: DataFrame
    refused: DataFrame


def validate_rows(
    raw_df: DataFrame,
    constraints: Constraints,
    parents: Mapping[str, DataFrame],
    existing_df: DataFrame | None = None,
) -> ValidationResult:
    """Split imported rows into valid and rejected. Each rejected row gets the first outcome that applies.

    - `missing_value`: a required column is null.
    - `bad_value`: a column holds a value that is not allowed.
    - `unknown_account`, `unknown_plan`: a foreign key has no match in its table in `parents`.
    - `existing_key`: the row's key is already in `existing_df`, if given.
    - `key_conflict`: multiple distinct rows that passed the checks above share the key. All are rejected.
    - `repeat`: the row is an exact duplicate of a valid row.

    Identical rows are collapsed into one row with a count and validated once.
    """
    key = constraints.key
    distinct_df = raw_df.groupBy(raw_df.columns).agg(F.count("*").alias("copies"))
    outcome = F.when(any_null(constraints.required), "missing_value")
    outcome = outcome.when(any_unaccepted(constraints.allowed), "bad_value")
    for column, parent in constraints.parents.items():
        distinct_df = _flag_existing_keys(distinct_df, column, parents[parent])
        outcome = outcome.when(
            F.col(f"known_{column}").isNull(), f"unknown_{column.removesuffix('_id')}"
        )
    if existing_df is not None:
        distinct_df = _flag_existing_keys(distinct_df, key, existing_df)
        outcome = outcome.when(F.col(f"known_{key}"), "existing_key")
    checked_df = materialize(
        distinct_df.select(*raw_df.columns, "copies", outcome.alias("outcome"))
    )

    candidates = checked_df.filter(F.col("outcome").isNull())
    conflicting_keys = candidates.groupBy(key).count().filter(F.col("count") > 1)
    valid_df = skew_aware_join(candidates, conflicting_keys, [key], "left_anti")
    conflicts = skew_aware_join(
        candidates, conflicting_keys, [key], "left_semi"
    ).withColumn("outcome", F.lit("key_conflict"))
    duplicates = valid_df.withColumns(
        {"outcome": F.lit("repeat"), "copies": F.col("copies") - 1}
    )
    rejected_df = union_by_name(
        [
            checked_df.filter(F.col("outcome").isNotNull()),
            conflicts,
            duplicates.filter(F.col("copies") > 0),
        ]
    )
    return ValidationResult(
        valid_df.select(raw_df.columns),
        _explode_copies(rejected_df).select(*raw_df.columns, "outcome"),
    )


def _flag_existing_keys(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    return df.join(
        lookup_df.select(column, F.lit(True).alias(f"known_{column}")), column, "left"
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times.

    Heavily duplicated rows are first split into batches and repartitioned. The partition count is explicit
    because Spark would otherwise coalesce the few small batch rows into a single task.
    """
    is_skewed = F.col("copies") > SKEW_THRESHOLD_COPIES
    batches = (
        df.filter(is_skewed)
        .withColumn(
            "dealt",
            F.explode(
                F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_BATCH))
            ),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "dealt")
        .withColumn(
            "copies", F.least(F.col("copies") - F.col("dealt"), F.lit(COPIES_PER_BATCH))
        )
    )
    return union_by_name([df.filter(~is_skewed), batches]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
