"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from ebbtide.llm import embedding_dedup
from ebbtide.llm.embedding_dedup import find_similar_vectors, compute_num_passes
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_to_cosines(vectors, cosines, rng):
    """Return random vectors with the given cosine similarities to `vectors`, which must be unit length."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def deduplicate_brute_force(matrix):
    adjacency, components = l2_normalize(matrix) @ l2_normalize(
        matrix
    ).T >= 0.95, np.arange(len(matrix))
    while not np.array_equal(
        components,
        next_components := np.where(adjacency, components, len(matrix)).min(axis=1),
    ):
        components = next_components
    return [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(matrix))
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(1500, 32)))
    matrix = np.vstack(
        [
            originals,
            rotate_to_cosines(originals[:300], 0.9501, rng),
            rotate_to_cosines(originals[300:600], 0.9499, rng),
        ]
    )
    actual = collect_rows(
        find_similar_vectors(
            make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())), window=32
        )
    )
    expected_duplicates = {row for row in deduplicate_brute_force(matrix) if row[1]}
    assert {row for row in actual if row[1]} <= expected_duplicates
    assert (
        len(expected_duplicates & set(actual)) >= 0.97 * len(expected_duplicates) > 500
    )


def test_high_recall_when_one_cluster_contains_a_third_of_the_rows(spark):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(3000, 64)))
    cluster = rotate_to_cosines(background[[0] * 1200], math.sqrt(0.85), rng)
    matrix = np.vstack(
        [background[1:], cluster, rotate_to_cosines(cluster[:300], 0.9501, rng)]
    )
    actual = collect_rows(
        find_similar_vectors(
            make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())), window=8
        )
    )
    expected_duplicates = {row for row in deduplicate_brute_force(matrix) if row[1]}
    assert (
        len(expected_duplicates & set(actual)) >= 0.98 * len(expected_duplicates) > 500
    )
    assert {row for row in actual if row[1]} <= expected_duplicates


def test_counts_all_neighbours_in_clusters_larger_than_window(strained, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 64)
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(100, 16)))
    tight_cluster = rotate_to_cosines(centres[[0] * 150], 0.999, rng)
    loose_cluster = rotate_to_cosines(
        centres[[1] * 200], rng.uniform(0.965, 1, (200, 1)), rng
    )
    matrix = rng.permutation(
        np.vstack(
            [
                centres,
                tight_cluster,
                loose_cluster,
                loose_cluster[:20],
                centres[[2] * 50],
            ]
        )
    )
    assert collect_rows(
        find_similar_vectors(
            make_df(strained, VECTOR_SCHEMA, enumerate(matrix.tolist())), window=24
        )
    ) == deduplicate_brute_force(matrix)


def test_invalid_vectors_never_match_and_null_or_duplicate_ids_are_supported(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    result_df = find_similar_vectors(
        with_conflicting_columns(
            make_df(spark, VECTOR_SCHEMA, [*enumerate(invalid_vectors), *valid_rows])
        )
    )
    assert collect_rows(result_df) == [
        (None, 3, 20, False),
        *[(n, 0, n, True) for n in range(len(invalid_vectors))],
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_vectors(make_df(spark, VECTOR_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_similar_vectors(make_df(spark, VECTOR_SCHEMA, []), threshold=0)


def test_num_passes_increases_with_vector_count():
    passes_small, passes_medium, passes_large = (
        compute_num_passes(n_vectors, 0.95, 512, 0.99)
        for n_vectors in (500, 10**5, 10**9)
    )
    assert 1 == passes_small < passes_medium < passes_large
