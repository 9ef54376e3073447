"""Tests for source mixing: hand-computed targets, subset sum against brute force, and exact token budgets."""

from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm.mixing import (
    allocate_capped_shares,
    select_counts_for_budget,
    nearest_subset_sum,
    plan_mix,
    explode_epochs,
    with_word_counts,
)
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_rows

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def get_sampled_by_source(plan_df):
    sampled_tokens = Counter()
    for source, size, copies in collect_rows(plan_df, "source", "size", "copies"):
        sampled_tokens[source] += (size or 0) * copies
    return sampled_tokens


def test_excess_from_capped_sources_is_redistributed_by_weight():
    assert allocate_capped_shares(
        Fraction(100), [5, 2, 1, 1, 0], [10, 30, 90, 90, 50]
    ) == [10, 30, 30, 30, 0]
    assert allocate_capped_shares(Fraction(100), [1, 1], [0, 30]) == [0, 30]
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_shares(Fraction(1), [-1], [1])


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 200),
)
def test_nearest_subset_sum_matches_brute_force(counts_by_length, budget):
    lengths = np.array(list(counts_by_length), int)
    counts = np.array(list(counts_by_length.values()), int)
    selected_counts = nearest_subset_sum(lengths, counts, budget)
    reachable_sums = {
        int(np.dot(choice, lengths))
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert (selected_counts <= counts).all()
    assert selected_counts @ lengths == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 2001)
    counts = np.full(2000, 10**7)
    budget = int(lengths @ counts) // 3
    quotas = select_counts_for_budget(lengths, counts, budget, np.random.default_rng(0))
    assert quotas @ lengths == budget
    assert quotas / counts == pytest.approx(1 / 3, abs=1e-3)


def test_each_source_meets_its_target_regardless_of_partitioning(spark, strained):
    rows = [(n, "hot", 7) for n in range(3000)] + [
        (n, "ab"[n % 2], 1 + n % 97) for n in range(3000, 3400)
    ]
    weights = {"hot": 1, "a": 3, "b": 1}
    plan_df = plan_mix(make_df(spark, SIZED_DOCUMENT_SCHEMA, rows), weights)
    targets = dict(collect_rows(plan_df.select("source", "target").distinct()))
    sampled_tokens = get_sampled_by_source(plan_df)
    assert targets["a"] == pytest.approx(0.6 * sum(size for _, _, size in rows))
    assert (sampled_tokens["a"], sampled_tokens["b"], sampled_tokens["hot"]) == (
        round(targets["a"]),
        round(targets["b"]),
        7 * round(targets["hot"] / 7),
    )
    assert collect_rows(
        plan_mix(
            make_df(strained, SIZED_DOCUMENT_SCHEMA, rows[::-1]).repartition(5), weights
        )
    ) == collect_rows(plan_df)
    assert collect_rows(
        plan_mix(make_df(spark, SIZED_DOCUMENT_SCHEMA, rows), weights, seed=1)
    ) != collect_rows(plan_df)


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    rows = [
        *[(1, None, 10)] * 6,
        *[(None, "a", 10)] * 4,
        (2, "a", None),
        (3, "a", -5),
        (4, "empty", 0),
        (5, "other", 20),
    ]
    plan_df = plan_mix(
        with_conflicting_columns(make_df(spark, SIZED_DOCUMENT_SCHEMA, rows)),
        {None: 1, "a": 3, "empty": 9},
    )
    assert plan_df.count() == len(rows)
    assert get_sampled_by_source(plan_df) == {None: 30, "a": 90, "empty": 0, "other": 0}
    assert_other_columns_preserved(plan_df, ["target", "copies"])
    assert Counter(collect_rows(explode_epochs(plan_df), "source", "epoch")) == {
        (None, 1): 3,
        ("a", 1): 4,
        ("a", 2): 4,
        ("a", 3): 1,
    }


def test_handles_empty_input(spark):
    assert explode_epochs(
        plan_mix(make_df(spark, SIZED_DOCUMENT_SCHEMA, []), {})
    ).isEmpty()


def test_word_counts_split_on_ascii_whitespace_only(spark):
    word_counts_df = with_word_counts(
        documents(spark, [None, "", " a\x0bb\xa0c\n", random_text(200_000, 1)])
    )
    assert collect_rows(word_counts_df, "doc_id", "size") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 200_000),
    ]
