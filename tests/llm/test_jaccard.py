"""Tests for the grouped prefix-filter join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from ebbtide.llm import prefix_join
from ebbtide.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    TEXT_SCHEMA,
    assert_other_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_rows, collect_column


def build_shingle_sets(texts, width):
    word_lists = [
        re.findall(r"[^ \t-\r]+", text.translate(ASCII_LOWERCASE_TABLE))
        for text in texts
    ]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]


def find_similar_pairs_brute_force(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and (
            jaccard := Fraction(len(left & right), len(left | right))
        ) >= Fraction(str(threshold)):
            yield left_id, right_id, float(jaccard)


def deduplicate_brute_force(texts, config):
    shingle_sets, components = build_shingle_sets(texts, config.width), list(
        range(len(texts))
    )
    for left_id, right_id, _ in find_similar_pairs_brute_force(
        shingle_sets, config.threshold
    ):
        lower, higher = sorted([components[left_id], components[right_id]])
        components = [
            lower if component == higher else component for component in components
        ]
    return [
        (
            n,
            len(shingle_sets[n]),
            component,
            components.count(component),
            component == n,
        )
        for n, component in enumerate(components)
    ]


def generate_near_duplicates(rng, count):
    """Generate texts by making small edits to earlier ones, so similarities fall on both sides of the threshold."""
    footer = random_text(8, "footer").split()
    word_lists = [
        random_text(length, length).split() + footer[: length // 3]
        for length in (0, 1, 2, 6, 17, 20, 30, 45, 60)
    ]
    while len(word_lists) < count:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choices(
                ["X", "x", "y", "É"], k=rng.randrange(2)
            )
        word_lists.append(words)
    rng.shuffle(word_lists)
    return [rng.choice(" \n").join(words) for words in word_lists]


@pytest.mark.parametrize(
    "similarity, cheap_pairs",
    [(SimilarityConfig(1, 0.85), 16), (SimilarityConfig(3, 0.7), 0)],
)
def test_near_duplicates_match_brute_force(
    strained, monkeypatch, similarity, cheap_pairs
):
    monkeypatch.setattr(prefix_join, "CHEAP_PAIRS_PER_POSTING", cheap_pairs)
    texts = generate_near_duplicates(Random(similarity.width), 400)
    assert collect_rows(
        find_near_duplicates(documents(strained, texts), similarity)
    ) == deduplicate_brute_force(texts, similarity)


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(Random(7), 300)
    shingle_sets = build_shingle_sets(texts, 2)
    representatives = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(2, 0.75)
    )
    assert collect_rows(membership_df) == list(enumerate(representatives))
    assert collect_rows(pairs_df) == [
        pair
        for pair in find_similar_pairs_brute_force(shingle_sets, 0.75)
        if {*pair[:2]} <= {*representatives}
    ]


def spy_on_pair_counts(monkeypatch, func_name):
    """Patch a `prefix_join` function and return a list that records its input pair count on each call."""
    pair_counts = []
    original = getattr(prefix_join, func_name)
    monkeypatch.setattr(
        prefix_join,
        func_name,
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original(pairs_df, *args),
    )
    return pair_counts


def test_large_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    comparison_counts = spy_on_pair_counts(monkeypatch, "_verify")
    words = random_text(200, "original").split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(1500)
    ]
    assert set(
        collect_column(find_near_duplicates(documents(spark, texts)), "component_id")
    ) == {0}
    assert sum(comparison_counts) < 2 * len(texts)


def test_large_cluster_just_below_threshold_is_pruned_before_pair_expansion(
    spark, monkeypatch
):
    expansion_counts = spy_on_pair_counts(monkeypatch, "_expand")
    words = [f"word{n}" for n in range(200)]
    texts = [" ".join(Random(n).sample(words, 160)) for n in range(500)]
    assert (
        find_near_duplicates(documents(spark, texts), SimilarityConfig(width=1))
        .filter("NOT kept")
        .isEmpty()
    )
    assert expansion_counts == [0]


def make_edge_case_rows():
    long_text = random_text(100_000, "long")
    empty_rows = [(1, None), (2, None), (3, ""), (3, ""), (4, " \n")]
    duplicate_rows = [(None, "a b"), (6, "A  b"), (6, "A  b"), (7, "a b")]
    return [
        *empty_rows,
        *duplicate_rows,
        (7, "other text"),
        (None, "alone"),
        (8, long_text),
        (9, f"{random_text(9000, 'new start')} {long_text}"),
    ]


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    result_df = find_near_duplicates(
        with_conflicting_columns(make_df(spark, TEXT_SCHEMA, make_edge_case_rows()))
    )
    assert collect_rows(
        result_df, "doc_id", "component_id", "component_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 6, 4, False),
        *[(doc_id, doc_id, 1, True) for doc_id in (1, 2, 3, 3, 4)],
        (6, 6, 4, False),
        (6, 6, 4, True),
        (7, 6, 4, False),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, TEXT_SCHEMA, make_edge_case_rows()))
    )
    assert collect_column(deduplicated_df, "doc_id") == [None, 1, 2, 3, 4, 6, 7, 8]
    assert_other_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
