"""Tests for subscription overlap detection against a brute-force pairwise comparison."""

import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.overlaps import (
    count_overlaps_by_account,
    build_overlap_report,
    find_subscription_overlaps,
)
from tests.rows import at, make_billing, in_order, collect_rows

ORIGIN, AS_OF = at("2024-01-01"), at("2024-01-05")


def random_rows(seed):
    rng = random.Random(seed)
    for subscription_id in rng.sample(range(1000), 300):
        start = ORIGIN + timedelta(hours=rng.randrange(120))
        end = (
            None
            if rng.random() < 0.02
            else start + timedelta(hours=rng.choice([-1, 0, 1, 1, 1, 2, 3, 60]))
        )
        yield subscription_id, rng.choice(
            [1, 1, 2, rng.randrange(3, 40)]
        ), 1, "active", start, end


@pytest.mark.parametrize("seed", [0, 1])
def test_pairs_and_counts_match_brute_force(strained, seed):
    rows = list(random_rows(seed))
    spans = sorted(
        (key, account_id, start, end or AS_OF)
        for key, account_id, _, _, start, end in rows
    )
    pairs = sorted(
        (a[1], max(a[2], b[2]), a[0], b[0], min(a[3], b[3]))
        for a, b in combinations(spans, 2)
        if a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])
    )
    billing = make_billing(strained, rows)
    columns = (
        "account_id",
        "overlap_start",
        "subscription_id_1",
        "subscription_id_2",
        "overlap_end",
    )
    assert in_order(build_overlap_report(billing, AS_OF), *columns) == pairs

    def get_expected_counts(account_id):
        account_pairs = [pair for pair in pairs if pair[0] == account_id]
        account_spans = [span for span in spans if span[1] == account_id]
        peak_concurrency = max(
            sum(other[2] <= span[2] < other[3] for other in account_spans)
            for span in account_spans
        )
        return (
            account_id,
            len(account_pairs),
            len({key for pair in account_pairs for key in pair[2:4]}),
            peak_concurrency,
        )

    assert collect_rows(
        count_overlaps_by_account(billing.subscriptions, AS_OF)
    ) == sorted(map(get_expected_counts, {pair[0] for pair in pairs}))


def test_large_account_avoids_quadratic_self_join(strained):
    billing = make_billing(strained, [(-1, 1, 1, "active", "1969-01-01")])
    consecutive_df = strained.range(200_000).select(
        "id",
        F.lit(1),
        F.lit(1),
        F.lit("cancelled"),
        F.timestamp_seconds("id"),
        F.timestamp_seconds(F.col("id") + 1),
    )
    pairs_df = find_subscription_overlaps(
        billing.with_tables(subscriptions=billing.subscriptions.union(consecutive_df)),
        AS_OF,
    )
    assert collect_rows(pairs_df.groupBy("subscription_id_1").count()) == [
        (-1, 200_000)
    ]


def test_counts_overlaps_without_materializing_pairs(strained):
    num_rows = 200_000
    open_ended_df = strained.range(num_rows).select(
        "id",
        F.lit(1),
        F.lit(1),
        F.lit("active"),
        F.timestamp_seconds("id"),
        F.lit(None),
    )
    counts_df = count_overlaps_by_account(
        make_billing(strained, []).subscriptions.union(open_ended_df), AS_OF
    )
    assert collect_rows(counts_df) == [
        (1, num_rows * (num_rows - 1) // 2, num_rows, num_rows)
    ]
