"""Sanitising personal data. Every address, number and name here is made up for the test."""

import re
from random import Random

import pytest

from ebbtide.llm import pii
from ebbtide.llm.pii import ENTITY_KINDS, redact_pii
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_other_columns_preserved,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.rows import make_df

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_entities(text):
    """Return the (start, end, kind) entity spans found by the unoptimised reference patterns."""
    matches = [
        (match, kind, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (
            (*match.span(), kind)
            for match, kind, is_valid in matches
            if is_valid(match[0])
        ),
        key=lambda span: span[0],
    )


def test_entity_spans_match_reference_patterns(spark):
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        "1.2",
        "0.0000000000255",
        "256",
        "+1",
        " ",
        "-",
        "(555)",
        CARD_NUMBER,
        "123456",
        "é😀",
        "x",
        "\n",
    ]
    texts = ["".join(Random(n).choices(fragments, k=n % 40)) for n in range(800)]
    actual = [
        [
            (span["start"], span["end"], span["kind"])
            for span in row["spans"]
            if span["kind"] in ENTITY_KINDS
        ]
        for row in collect_sorted_by_id(redact_pii(documents(spark, texts)))
    ]
    assert actual == list(map(plain_entities, texts))
    assert {kind for spans in actual for _, _, kind in spans} == set(ENTITY_KINDS)


# The email address appears in 2 of 32 documents, so it carries 4 bits of information. "Quixley" and "theremin" occur
# only in those two and disclose all 4 bits, "harbour" occurs in four documents and discloses 3, and "the" occurs in all
# and discloses none. The six words of "and so on and so forth" occur only in one document, which contains the address,
# so they also disclose all 4 bits.
CORPUS = [
    "Quixley, the theremin harbour: ann@mail.example and so on and so forth, QUIXLEY",
    "😀 the harbour theremin Quixley ANN@mail.example",
    *["the harbour"] * 2,
    *["the weather"] * 28,
]


@pytest.mark.parametrize("max_disclosure, harbour", [(0.76, "harbour"), (0.74, "")])
def test_terms_above_disclosure_threshold_are_generalised_or_removed(
    strained, max_disclosure, harbour
):
    result = collect_sorted_by_id(
        redact_pii(documents(strained, CORPUS), max_disclosure)
    )
    assert [row["sanitised_text"] for row in result] == [
        f", the the* {harbour}: [EMAIL]{' ' * 6}, ",
        f"😀 the {harbour} the*  [EMAIL]",
        *CORPUS[2:],
    ]
    assert [tuple(span.values()) for span in result[0]["spans"][:2]] == [
        (0, 7, "removed", ""),
        (13, 21, "generalised", "the*"),
    ]


def test_redacts_name_regardless_of_distance_from_email(spark):
    filler = "the weather " * 20
    messages = [
        *[("Quixley", f" {filler}", "ann@mail.example")] * 2,
        ("Zorbin", " ", "bob@mail.example"),
        ("Zorbin", " ", "bob@mail.example"),
        ("Zorbin", f" {filler}", "bob@mail.example"),
        *[("张伟", "", "wei@mail.example")] * 2,
    ]
    result = collect_sorted_by_id(
        redact_pii(documents(spark, [*map("".join, messages), *[filler] * 25]))
    )
    assert [row["sanitised_text"] for row in result] == [
        *(f"{body}[EMAIL]" for _, body, _ in messages),
        *[filler] * 25,
    ]


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = f"{'a' * 300_000} {'7' * 300_000} {'1 ' * 100_000}x{'.y' * 100_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"+{CARD_NUMBER[:-2]} 10.0.0.1"),
        (4, CARD_NUMBER),
        (4, CARD_NUMBER),
        (5, f"{long_text} a@b.c"),
        (None, "1.2.3.4, " * 20_000),
    ]
    redacted_df = redact_pii(
        with_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows))
    )
    # The words in the long text appear in no other document, so they all disclose its email address.
    redacted_long_text = re.sub("[axy]", "", long_text)
    expected = [
        None,
        "",
        f"+{CARD_NUMBER[:-2]} [IP]",
        "[CARD]",
        "[CARD]",
        f"{redacted_long_text} [EMAIL]",
        "[IP], " * 20_000,
    ]
    assert [
        row["sanitised_text"] for row in collect_sorted_by_id(redacted_df)
    ] == expected
    assert_other_columns_preserved(redacted_df, ["spans"])


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    captured_dfs, original_store = [], pii.store
    monkeypatch.setattr(
        pii, "store", lambda df: captured_dfs.append(df) or original_store(df)
    )
    captured_dfs.append(redact_pii(documents(spark, [])))
    assert captured_dfs[-1].isEmpty()
    assert not any(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().optimizedPlan().toString()
        )
        for df in captured_dfs
    )
