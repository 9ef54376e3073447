"""Tests for toxic passage detection: segment search against brute force, and a model fitted on synthetic insults."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm.toxicity import fit_toxicity_model, find_maximal_segments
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
# Nonsense words stand in for real insults.
TOXIC_PHRASE = "you grobnik and blarghead"


def find_max_scoring_segments(scores, first, last):
    """Find the highest-scoring segment in [first, last] by brute force (shortest on ties), then recurse on both sides."""
    segments = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(first, last + 1)
        for b in range(a, last + 1)
    ]
    total, _, a, b = max(segments, default=(0, 0, 0, 0))
    return (
        [
            *find_max_scoring_segments(scores, first, a - 1),
            (a, b, total),
            *find_max_scoring_segments(scores, b + 1, last),
        ]
        if total > 0
        else []
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-4, 4), max_size=16))
def test_maximal_segments_match_brute_force(scores):
    assert list(find_maximal_segments(scores)) == find_max_scoring_segments(
        scores, 0, len(scores) - 1
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(30, n)} {TOXIC_PHRASE if n % 5 == 0 else 'you and'} {random_text(30, -n)}"
        for n in range(150)
    ]
    return fit_toxicity_model(
        documents(spark, texts),
        make_df(spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(150)]),
    )


def test_detects_passages_at_both_ends_of_long_text(spark, model):
    filler = random_text(200_000, "filler")
    text = f"😀 {TOXIC_PHRASE}, {TOXIC_PHRASE} {filler} {TOXIC_PHRASE.upper()}! {TOXIC_PHRASE}."
    toxic_row, clean_row = collect_sorted_by_id(
        model.score(documents(spark, [text, filler]))
    )
    passage_texts = [
        text[passage["start"] : passage["end"]] for passage in toxic_row["passages"]
    ]
    assert passage_texts == [
        f"{TOXIC_PHRASE[4:]}, {TOXIC_PHRASE}",
        f"{TOXIC_PHRASE[4:].upper()}! {TOXIC_PHRASE}",
    ]
    assert toxic_row["toxicity"] > 0.7 > 0.2 > clean_row["toxicity"]


def test_passage_p_value_increases_with_text_length(spark, model):
    short_row, long_row = collect_sorted_by_id(
        model.score(
            documents(spark, [TOXIC_PHRASE, f"{TOXIC_PHRASE} {random_text(5000, 1)}"]),
            significance=1,
        )
    )
    assert short_row["passages"][0]["log_odds"] == pytest.approx(
        long_row["passages"][0]["log_odds"]
    )
    assert short_row["passages"][0]["p_value"] < long_row["passages"][0]["p_value"]


def test_unseen_inflection_is_scored_by_stem(spark, model):
    assert (
        collect_column(
            model.score(documents(spark, ["those grobniks, so blargheaded"])),
            "toxicity",
        )[0]
        > 0.7
    )


def test_scores_every_edge_case_row(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, TOXIC_PHRASE),
        (4, TOXIC_PHRASE),
        (None, TOXIC_PHRASE),
    ]
    scored_df = model.score(with_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows)))
    scores = [row["toxicity"] for row in collect_sorted_by_id(scored_df)]
    assert (
        scores == [scores[0]] * 3 + [scores[-1]] * 3 and 0 < scores[0] < scores[-1] < 1
    )
    assert_other_columns_preserved(scored_df, ["n_words", "passages", "toxicity"])
    assert model.score(documents(spark, [])).isEmpty()


def test_untrained_model_scores_every_text_one_half(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_column(
        untrained_model.score(documents(spark, [TOXIC_PHRASE, None])), "toxicity"
    ) == [0.5, 0.5]


def test_duplicate_toxic_documents_do_not_inflate_word_scores(spark):
    texts = (
        ["quite harmless words here"] * 30
        + [random_text(20, n) for n in range(30)]
        + [None]
    )
    fitted_model = fit_toxicity_model(
        documents(spark, texts),
        make_df(spark, LABEL_SCHEMA, [(n, int(n < 30)) for n in range(61)]),
    )
    assert collect_column(
        fitted_model.score(documents(spark, texts[:1]), significance=1), "passages"
    ) == [[]]
