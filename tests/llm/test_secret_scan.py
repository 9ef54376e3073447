"""Tests for the secret scanner and its conditional random field (CRF). All credentials are fake."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from ebbtide.llm.crf import OUTSIDE, TAGS, Crf
from ebbtide.llm.secret_scan import TAGGER_SPAN_KIND, fit_secret_scanner
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_other_columns_preserved,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import make_df


def plain_matches(text):
    """Return the expected pattern spans, using simple reference regexes."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


def path_score(crf, features, tags):
    padded_tags = [OUTSIDE, *tags, OUTSIDE]
    return (
        crf.emissions(features)[range(len(tags)), tags].sum()
        + crf.transitions[padded_tags[:-1], padded_tags[1:]].sum()
    )


def make_random_crf(rng):
    return Crf(rng.normal(size=(9, 3)) + [1, 0, 0], rng.normal(size=(3, 3)))


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_highest_scoring_path_per_sequence(seed):
    rng = np.random.default_rng(seed)
    crf = make_random_crf(rng)
    sequences = [rng.integers(9, size=(2, length)) for length in (5, 1, 4)]
    decoded = np.split(
        crf.decode(np.hstack(sequences), np.isin(np.arange(10), [0, 5, 6])), [5, 6]
    )
    for sequence, tags in zip(sequences, decoded):
        best_score = max(
            path_score(crf, sequence, path) for path in product(TAGS, repeat=len(tags))
        )
        assert path_score(crf, sequence, tags) == pytest.approx(best_score)


def test_loss_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    crf = make_random_crf(rng)
    features = rng.integers(9, size=(2, 1, 4))
    tags = np.array([[0, 1, 2, 1]])

    def brute_force_loss(model):
        path_scores = [
            path_score(model, features[:, 0], path) for path in product(TAGS, repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            model, features[:, 0], tags[0]
        )

    loss, weight_grad, transition_grad = crf.gradients(features, tags)
    direction = make_random_crf(rng)
    perturbed_crf = Crf(
        crf.weights + 1e-6 * direction.weights,
        crf.transitions + 1e-6 * direction.transitions,
    )
    directional_derivative = (weight_grad * direction.weights).sum() + (
        transition_grad * direction.transitions
    ).sum()
    assert loss == pytest.approx(brute_force_loss(crf))
    assert (brute_force_loss(perturbed_crf) - loss) / 1e-6 == pytest.approx(
        directional_derivative, rel=1e-3
    )


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_secret_scanner(
        documents(spark, [None, "", *(random_text(80, n) for n in range(600))]),
        examples=800,
    )


def test_scan_preserves_all_regex_matches(spark, scanner):
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "QWERTY78",
        "0123abcdef01",
        "é😀",
    ]
    texts = ["".join(Random(n).choices(fragments, k=60)) for n in range(300)]
    spans_per_doc = [
        [tuple(span.values()) for span in row["spans"]]
        for row in collect_sorted_by_id(scanner.scan(documents(spark, texts)))
    ]
    assert [
        [span for span in spans if span[2] != TAGGER_SPAN_KIND]
        for spans in spans_per_doc
    ] == list(map(plain_matches, texts))
    assert {kind for spans in spans_per_doc for _, _, kind in spans} >= {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "frame_text, secret",
    [
        ("Authorization: Bearer {}", "Zx81KqP0vLm3TtYw92BbNcR7"),
        ("the password is {}", "walrus4821"),
        ("see {}", "ghp_9fK2mQx7LpZ0aRt5VbN3cD8eW1yU6iO4sG2h"),
        ("{}", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"),
    ],
)
def test_tagger_detects_secrets_missed_by_regexes(scanner, frame_text, secret):
    text = f"{random_text(20, 1)} {frame_text.format(secret)} {random_text(20, 2)}"
    assert [
        (text[start:end], kind) for start, end, kind in scanner.find([text.encode()])[0]
    ] == [(secret, TAGGER_SPAN_KIND)]


def test_tagger_does_not_flag_benign_text(scanner):
    benign_text = "Call getUserByIdentifier on 2024-01-02 with utf8. The password is required. Order 4068516892505468."
    assert scanner.find([benign_text.encode(), random_text(5000, 3).encode()]) == [
        [],
        [],
    ]


def test_redacts_edge_case_rows_and_long_texts(spark, scanner):
    filler = random_text(200_000, "filler")
    rows = [
        (1, None),
        (2, ""),
        (3, "é token=abcdef!"),
        (3, "é token=abcdef!"),
        (None, f"{filler} token={'a1' * 20}"),
    ]
    scanned_df = scanner.scan(
        with_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows))
    )
    assert [row["redacted_text"] for row in collect_sorted_by_id(scanned_df)] == [
        None,
        "",
        *["é [SECRET]!"] * 2,
        f"{filler} [SECRET]",
    ]
    assert_other_columns_preserved(scanned_df, ["spans"])


def test_fit_and_scan_handle_empty_input(spark):
    assert (
        fit_secret_scanner(documents(spark, []), examples=20)
        .scan(documents(spark, []))
        .isEmpty()
    )
