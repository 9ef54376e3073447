"""Tests for k-nearest-neighbour quality scoring against brute force and on edge-case rows."""

import numpy as np
import pytest

from ebbtide.llm.quality import QualityModel, fit_quality_model
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_other_columns_preserved,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_column

LABEL_SCHEMA = "doc_id long, label int"


def sample_text(number, n_words=40):
    """Return synthetic text: plain prose if `number` is even, uppercase with exclamation marks if it is odd."""
    text = random_text(n_words, number)
    return (
        text.upper().replace(" ", "!! ", n_words - number % 20) if number % 2 else text
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_df(
        spark,
        TEXT_SCHEMA,
        [*enumerate(map(sample_text, range(80))), (0, sample_text(0)), (80, None)],
    )
    return fit_quality_model(
        docs,
        make_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(81)]),
        dimensions=8,
    )


def test_blockwise_scores_match_brute_force_knn(spark, model):
    texts = [
        f"{sample_text(2 * n, 30)} {sample_text(2 * n + 1, 1 + n % 25)}"
        for n in range(100, 250)
    ]
    expected = []
    for vector in model.embed([text.encode() for text in texts]):
        neighbours = sorted(
            (
                (vector @ train_vector, label)
                for train_vector, label in zip(model.vectors, model.labels)
            ),
            reverse=True,
        )[:45]
        expected.append(
            sum(cosine * label for cosine, label in neighbours)
            / sum(cosine for cosine, _ in neighbours)
        )
    assert any(0 < score < 1 for score in expected)
    assert [
        row["quality"]
        for row in collect_sorted_by_id(model.score(documents(spark, texts), 45))
    ] == pytest.approx(expected)


def test_vote_includes_all_ties_for_kth_neighbour():
    model_with_ties = QualityModel(
        np.eye(2),
        np.array([[1.0, 0.0]] * 4 + [[0.0, 1.0]]),
        np.array([1.0, 0.0, 0.0, 0.0, 1.0]),
    )
    assert model_with_ties.vote(np.array([[1.0, 0.0]]), neighbours=1).tolist() == [0.25]


def test_long_text_is_scored_without_truncation(spark, model):
    high_quality_row, low_quality_row = collect_sorted_by_id(
        model.score(
            documents(
                spark,
                [
                    sample_text(2, 200_000),
                    sample_text(2, 3000) + sample_text(1, 200_000),
                ],
            )
        )
    )
    assert high_quality_row["quality"] > 0.9 and low_quality_row["quality"] < 0.1


def test_scores_every_edge_case_row(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, sample_text(100)),
        (3, sample_text(100)),
        (None, sample_text(101)),
    ]
    scored_df = model.score(with_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows)))
    assert [row["quality"] for row in collect_sorted_by_id(scored_df)] == pytest.approx(
        [41 / 81, 41 / 81, 1, 1, 0]
    )
    assert_other_columns_preserved(scored_df, ["quality"])
    assert model.score(documents(spark, [])).isEmpty()


def test_score_defaults_to_one_half_without_training_data(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_column(
        untrained_model.score(documents(spark, ["text", None])), "quality"
    ) == [0.5, 0.5]
