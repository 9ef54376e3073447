"""Tests for token counts, checked against per-token reference attribution with a tiny synthetic vocabulary."""

import base64
import os
from pathlib import Path
from random import Random

import pytest
import regex
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ebbtide.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from ebbtide.llm.vocabularies import SPLIT_PATTERN, load_tokenizer
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_other_columns_preserved,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_rows

MERGES = [b"ab", b"abc", b" abc", b"\n\n", "é".encode(), "😀".encode()[:2]]


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "tiny.tiktoken"
    tokens = [*(bytes([byte]) for byte in range(256)), *MERGES]
    path.write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return load_tokenizer(path)


def get_token_char_positions(tokenizer, text):
    """Return, for each token, the positions of the characters its bytes belong to."""
    byte_char_positions = iter(
        pos for pos, character in enumerate(text) for _ in character.encode()
    )
    tokens = tokenizer.encoding.decode_tokens_bytes(
        tokenizer.encoding.encode_ordinary(text)
    )
    return [sorted({next(byte_char_positions) for _ in token}) for token in tokens]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rule_applies_to_sections_with_overlaps_and_gaps(
    spark, tokenizer, rule
):
    rng = Random(rule)
    texts = [
        "".join(rng.choices(["abc", " ", "\n", "é", "😀", "ab"], k=n % 20))
        for n in range(120)
    ]
    sections = [
        [("part", *sorted(rng.choices(range(30), k=2))) for _ in range(n % 4)]
        for n in range(120)
    ]
    df = make_df(
        spark,
        f"{TEXT_SCHEMA}, given array<struct<name: string, start: int, end: int>>",
        zip(range(120), texts, sections),
    )
    for row, text, doc_sections in zip(
        collect_sorted_by_id(count_tokens(df, tokenizer, F.col("given"), rule)),
        texts,
        sections,
    ):
        token_positions = get_token_char_positions(tokenizer, text)
        anchors = [
            positions[{"first": 0, "middle": len(positions) // 2, "last": -1}[rule]]
            for positions in token_positions
        ]
        boundaries = [boundary for _, *bounds in doc_sections for boundary in bounds]
        assert row["n_tokens"] == len(token_positions)
        assert [section["n_tokens"] for section in row["sections"]] == [
            sum(start <= anchor < end for anchor in anchors)
            for _, start, end in doc_sections
        ]
        assert row["n_outside"] == sum(
            not any(start <= anchor < end for _, start, end in doc_sections)
            for anchor in anchors
        )
        assert row["n_crossing"] == sum(
            any(positions[0] < boundary <= positions[-1] for boundary in boundaries)
            for positions in token_positions
        )


def test_concatenated_fields_are_tokenized_together(spark, tokenizer):
    text, sections = concat_fields(
        {name: F.col(name) for name in ("title", "note", "body")}, separator=""
    )
    df = make_df(
        spark, "title string, note string, body string", [("xa", None, "bc")]
    ).withColumn("text", text)
    counts_df = count_tokens(df, tokenizer, sections).select(
        "n_tokens", "n_crossing", F.col("sections.n_tokens").alias("each")
    )
    assert collect_rows(counts_df) == [(2, 1, [1, 0, 1])]


def test_counts_tokens_per_line_for_edge_case_rows_and_long_texts(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "abc\n\n\nx"),
        (3, "abc\n\n\nx"),
        (None, " " * 1_500_000 + " abc" * 100_000),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows)), tokenizer
    )
    counts = [
        (row["n_tokens"], [line["n_tokens"] for line in row["sections"]])
        for row in collect_sorted_by_id(counts_df)
    ]
    assert counts == [
        (0, []),
        (0, []),
        *[(4, [1, 1, 1, 1])] * 2,
        (1_600_000, [1_600_000]),
    ]
    assert_other_columns_preserved(counts_df, ["sections"])
    assert count_tokens(documents(spark, []), tokenizer).isEmpty()


def test_null_section_bounds_default_to_text_bounds(spark, tokenizer):
    df = make_df(
        spark,
        "text string, given array<struct<name: string, start: int, end: int>>",
        [("xyz", [None, (None, None, 1), ("rest", 1, None)])],
    )
    assert collect_rows(
        count_tokens(df, tokenizer, F.col("given")), "sections.n_tokens"
    ) == [([1, 2],)]
    with pytest.raises(ValueError, match="rule"):
        count_tokens(df, tokenizer, rule="longest")


@pytest.mark.parametrize("spaces", [1, 2, 127, 128, 129, 130, 131, 257, 258, 600])
def test_whitespace_splitting_matches_published_pattern(spaces):
    published_pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    text = "it's" + " " * spaces + "12?!" + "\n" * spaces + "é" + "\t" * spaces
    assert regex.findall(SPLIT_PATTERN, text) == regex.findall(published_pattern, text)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "é😀 a  b\n\n🫠x <s> <|endoftext|> ",
    "one\ntwo three\n" * 5000,
]


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def count_tokens_by_line(spark, vocabulary_path, texts):
    counts_df = count_tokens(documents(spark, texts), load_tokenizer(vocabulary_path))
    return [
        [line["n_tokens"] for line in row["sections"]]
        for row in collect_sorted_by_id(counts_df)
    ]


def test_json_tokenizer_ignores_truncation_and_padding_and_matches_tiktoken(
    spark, tmp_path
):
    truncating_tokenizer = tokenizers.Tokenizer.from_file(
        get_vocabulary_path("byte_bpe_50k.json")
    )
    truncating_tokenizer.enable_truncation(8)
    truncating_tokenizer.enable_padding(length=8)
    truncating_tokenizer.save(str(tmp_path / "truncating.json"))
    tiktoken_counts = count_tokens_by_line(
        spark, get_vocabulary_path("byte_bpe_50k.tiktoken"), EDGE_CASE_TEXTS
    )
    assert (
        count_tokens_by_line(spark, tmp_path / "truncating.json", EDGE_CASE_TEXTS)
        == tiktoken_counts
    )


def test_sentencepiece_attributes_all_tokens_and_keeps_byte_fallback_tokens_together(
    spark,
):
    vocabulary_path = get_vocabulary_path("piece_bpe_32k.model")
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path
    )
    *counts, byte_fallback_counts = count_tokens_by_line(
        spark, vocabulary_path, [*EDGE_CASE_TEXTS, "a\n🫠"]
    )
    assert list(map(sum, counts)) == [
        len(reference_tokenizer.encode(text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert byte_fallback_counts == [2, 4]


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="must end in"):
        load_tokenizer("words.txt")
