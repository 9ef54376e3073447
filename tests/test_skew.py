"""Tests that skew handling spreads hot keys across tasks without changing results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ebbtide.operators import skew
from ebbtide.operators.skew import (
    SLICE,
    Slices,
    skew_aware_join,
    preceding_max,
    preceding_min,
    running_sum,
)
from ebbtide.session import apply_default_settings
from tests.rows import make_df, collect_rows


@pytest.fixture
def lopsided(strained):
    """Return a skewed DataFrame of 60,000 rows, a third of which share the same key and time."""
    is_hot = F.col("id") % 3 == 0
    return strained.range(60_000).select(
        "id",
        F.when(is_hot, -1).otherwise(F.col("id") % 5000).alias("key"),
        F.when(is_hot, 0).otherwise(F.col("id")).alias("time"),
    )


def test_running_aggregates_match_sequential_python_reference(strained):
    rng = random.Random(0)
    values = [rng.choice([None, rng.randrange(-99, 99)]) for _ in range(600)]
    rows = [
        (rng.choice("aaabc"), rng.randrange(-9, 9), row_id, value)
        for row_id, value in enumerate(values)
    ]
    df = make_df(strained, "key string, time long, id long, value long", rows)
    value = F.col("value")
    slices = Slices.fit(df, ["key"], F.col("time"), F.col("id"))
    assert len(slices.cuts) > 5
    first_pass_df = slices.accumulate(
        df,
        total=running_sum(value),
        high=preceding_max(value),
        low=preceding_min(value),
    )
    second_pass_df = slices.accumulate(
        first_pass_df, highest_total=preceding_max(F.col("total"))
    )

    def running_agg(agg_fn, values):
        return list(
            accumulate(
                values,
                lambda acc, x: (
                    x if acc is None else acc if x is None else agg_fn([acc, x])
                ),
            )
        )

    expected = []
    for key in "abc":
        key_rows = sorted(row for row in rows if row[0] == key)
        values = [row[3] for row in key_rows]
        totals = running_agg(sum, values)
        aggregates = zip(
            totals,
            [None, *running_agg(max, values)],
            [None, *running_agg(min, values)],
            [None, *running_agg(max, totals)],
        )
        expected += [(*row, *results) for row, results in zip(key_rows, aggregates)]
    assert collect_rows(second_pass_df.drop(SLICE)) == expected


@pytest.mark.parametrize(
    "sample_bound", [skew.MAX_SAMPLED_ROWS, 1000], ids=["full sample", "thinned sample"]
)
def test_hot_key_is_split_into_balanced_slices_despite_tied_times(
    lopsided, monkeypatch, sample_bound
):
    monkeypatch.setattr(skew, "MAX_SAMPLED_ROWS", sample_bound)
    slices = Slices.fit(lopsided, ["key"], F.col("time"), F.col("id"))
    slice_sizes_df = slices.partition(lopsided).groupBy("key", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 8
    assert slice_sizes_df.filter(F.col("key") >= 0).count() == 5000
    assert len(slices.cuts) <= 32


def test_small_keys_are_not_split(spark):
    assert not Slices.fit(
        spark.range(1000).withColumn("key", F.lit(1)), ["key"], F.col("id")
    ).cuts


def test_aqe_splits_hot_key_in_skew_aware_join_but_not_in_plain_join(spark):
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    skewed_df = session.range(60_000, numPartitions=8).withColumn("key", join_key)
    key_counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        assert joined_df.toArrow().num_rows == 60_000
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(skew_aware_join(skewed_df, key_counts_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(key_counts_df, "key", "left"))
