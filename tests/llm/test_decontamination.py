"""Tests for the suffix automaton and benchmark decontamination against a brute-force search."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm import decontamination
from ebbtide.llm.automaton import SuffixAutomaton
from ebbtide.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    TEXT_SCHEMA,
    assert_other_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_rows

ITEM_SCHEMA = "item_id long, text string"
# A synthetic 13-word benchmark question.
QUESTION = "Which of these four rivers flows through the most capitals on its way"
SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=10)


def find_occurrences_brute_force(sequences, words, window):
    return {
        (match_start, match_start + width - 1, sequence_id)
        for sequence_id, sequence in enumerate(sequences)
        if (width := min(window, len(sequence)))
        for start in range(len(sequence) - width + 1)
        for match_start in range(len(words))
        if words[match_start : match_start + width] == sequence[start : start + width]
    }


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWERCASE_TABLE)
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(SEQUENCE_STRATEGY, max_size=4),
    st.lists(st.integers(0, 3), max_size=20),
    st.integers(1, 5),
)
def test_automaton_finds_all_occurrences_and_longest_matches(sequences, words, window):
    automaton = SuffixAutomaton(sequences, window)
    occurrences = {
        (first, last, sequence_id)
        for first, last, sequence_ids in automaton.occurrences(words)
        for sequence_id in sequence_ids
    }
    assert occurrences == find_occurrences_brute_force(sequences, words, window)
    substrings = {
        (),
        *(
            tuple(sequence[a:b])
            for sequence in sequences
            for b in range(len(sequence) + 1)
            for a in range(b)
        ),
    }
    expected_lengths = [
        max(b - a for a in range(b + 1) if tuple(words[a:b]) in substrings)
        for b in range(1, len(words) + 1)
    ]
    assert [
        length for _, length in automaton.longest_matches(words)
    ] == expected_lengths


@pytest.mark.parametrize("shard_bytes", [200, 10**6])
def test_hits_and_items_match_brute_force_for_any_shard_count(spark, shard_bytes):
    rng = Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    items = [generate_text(2 + n % 9) for n in range(14)]
    texts = [generate_text(n % 40) for n in range(120)]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        occurrences = find_occurrences_brute_force(list(map(words_of, items)), words, 4)
        hit_positions = {
            position
            for first, last, _ in occurrences
            for position in range(first, last + 1)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted({str(item_id) for *_, item_id in occurrences}),
            )
        )
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, enumerate(items)),
        4,
        shard_bytes=shard_bytes,
    )
    assert collect_rows(result_df, "doc_id", "n_words", "n_hit", "items") == expected


def test_drops_documents_at_coverage_threshold_and_removes_passages_below_it(spark):
    filler = random_text(200_000, "filler")
    partial_question = QUESTION.removesuffix(" way")
    texts = [
        f"{random_text(247, 1)} {QUESTION}",
        f"😀 {QUESTION.upper()}? {random_text(247, 1)}",
        f"{filler} {QUESTION}",
        partial_question,
        None,
        "",
    ]
    clean_df = decontaminate(
        with_conflicting_columns(documents(spark, texts)),
        make_df(spark, ITEM_SCHEMA, [(1, QUESTION)]),
    )
    assert collect_rows(clean_df, "doc_id", "text") == [
        (1, f"😀 ? {random_text(247, 1)}"),
        (2, f"{filler} "),
        (3, partial_question),
        (4, None),
        (5, ""),
    ]
    assert_other_columns_preserved(clean_df)


def test_removes_only_passages_above_length_threshold(spark):
    filler = random_text(200, 1)
    items = [(1, "one two three"), (2, "red green blue white")]
    docs = documents(
        spark, [f"one two three, {filler}: red green blue white", "one two three"]
    )
    assert collect_rows(decontaminate(docs, make_df(spark, ITEM_SCHEMA, items))) == [
        (0, f"one two three, {filler}: ")
    ]


def test_sharded_benchmark_materialises_only_hits_per_distinct_text(spark, monkeypatch):
    stored_dfs = []
    original_store = decontamination.store
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    items = [random_text(20, n) for n in range(3)]
    docs = documents(
        spark,
        [*[" ".join(items)] * 50, *(random_text(30, f"clean {n}") for n in range(50))],
    )
    result_df = find_contamination(
        docs, make_df(spark, ITEM_SCHEMA, enumerate(items)), shard_bytes=1
    )
    assert collect_rows(result_df.filter("contaminated"), "doc_id", "items") == [
        (n, ["0", "1", "2"]) for n in range(50)
    ]
    assert max(df.count() for df in stored_dfs) == len(items)


@pytest.mark.parametrize("shard_bytes", [40, 10**6])
def test_handles_nulls_and_duplicates_in_documents_and_benchmark(spark, shard_bytes):
    items = [
        (10, "alpha"),
        (9, "Alpha!"),
        (9, "Alpha!"),
        (None, "beta gamma"),
        (1, None),
        (2, "?"),
    ]
    docs = make_df(
        spark,
        TEXT_SCHEMA,
        [
            (1, "alpha beta"),
            (1, "alpha beta"),
            (2, "gamma"),
            (3, None),
            (None, "beta gamma"),
        ],
    )
    benchmark_df = with_conflicting_columns(make_df(spark, ITEM_SCHEMA, items))
    result_df = find_contamination(
        with_conflicting_columns(docs), benchmark_df, shard_bytes=shard_bytes
    )
    assert collect_rows(
        result_df, "doc_id", "n_words", "n_hit", "items", "contaminated"
    ) == [
        (None, 2, 2, [], True),
        *[(1, 2, 1, ["10", "9"], True)] * 2,
        (2, 1, 0, [], False),
        (3, 0, 0, [], False),
    ]
    assert_other_columns_preserved(result_df, ["n_words", "items", "passages"])


def test_handles_empty_inputs(spark):
    assert collect_rows(
        decontaminate(documents(spark, ["text"]), make_df(spark, ITEM_SCHEMA, []))
    ) == [(0, "text")]
    assert decontaminate(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
