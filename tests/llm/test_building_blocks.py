"""Tests for tokenization, spans, connected components and sampling against plain Python references."""

import re
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbtide.llm.components import connected_components
from ebbtide.llm.runtime import (
    SHUFFLE_CLEANUP_CONF_KEY,
    with_text_annotations,
    collect_with_limit,
    store,
)
from ebbtide.llm.spans import find_matches, replace_spans, prefix_scan
from ebbtide.llm.training import sample_labelled_docs, minimise_lbfgs
from ebbtide.llm.words import NON_SPACE, HashIndex, TokenizedTexts
from tests.llm.corpus import ASCII_LOWERCASE_TABLE, documents
from tests.rows import make_df, collect_rows, collect_column

TEXT_LIST_STRATEGY = st.lists(st.text("aAbÉé\0😀 \n\x0b\xa0", max_size=30), max_size=5)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes, offsets = TokenizedTexts(
        [text.encode() for text in texts], NON_SPACE
    ).shingles(width)
    hash_sets = [set(hashes[start:end].tolist()) for start, end in pairwise(offsets)]
    word_lists = [
        re.findall(r"[^ \t-\r]+", text.translate(ASCII_LOWERCASE_TABLE))
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets))
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_word_spans_use_code_point_offsets(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts], NON_SPACE)
    indices = np.arange(len(tokenized.starts))
    assert tokenized.spans(indices, indices) == [
        [match.span() for match in re.finditer(r"[^ \t-\r]+", text)] for text in texts
    ]


def test_hash_index_finds_only_indexed_keys():
    keys = np.array([0, 5, 6, 2**64 - 1], np.uint64)
    assert HashIndex(keys[[1, 3]]).find(keys).tolist() == [-1, 0, -1, 1]
    assert HashIndex(keys[:0]).find(keys).tolist() == [-1] * 4


def test_prefix_scan_accumulates_across_blocks(spark):
    arrays = [list(range(length)) for length in (0, 1, 255, 256, 257, 600)]
    totals_df = make_df(
        spark, "values array<int>", [(values,) for values in arrays]
    ).select(prefix_scan(F.col("values"), lambda acc, x: acc + x).alias("totals"))
    assert collect_column(totals_df, "totals") == [
        list(accumulate(values, initial=0)) for values in arrays
    ]


def test_matches_are_located_and_replaced_by_code_point(spark):
    matched_df = documents(spark, ["😀 12 é3", "7\ufeffx", "", None]).withColumn(
        "spans", find_matches(F.col("text"), "[0-9]+")
    )
    result_df = matched_df.select(
        "doc_id",
        "spans.start",
        replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit("#")),
    )
    assert collect_rows(result_df) == [
        (0, [2, 6], "😀 # é#"),
        (1, [0], "#\ufeffx"),
        (2, [], ""),
        (3, None, None),
    ]


def test_replace_spans_merges_overlapping_spans(spark):
    df = make_df(
        spark,
        "text string, spans array<struct<start: int, end: int>>",
        [("abcdefgh", [(1, 4), (2, 3), (3, 5), (5, 6)])],
    )
    assert collect_rows(
        df.select(replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit("#")))
    ) == [("a##gh",)]


def test_connected_components_handles_chain_and_star_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 140)), (500, 500)]
    components_df = connected_components(
        make_df(session, "a long, b long", edges).repartition(3)
    )
    assert dict(collect_rows(components_df)) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(100, 140), 999], 100
    )


def test_connected_components_are_complete_with_small_edge_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    edges = [(9, 1), (9, 2), (9, 3), (8, 3), (8, 4), (20, 21)]
    components_df = connected_components(
        make_df(session, "a long, b long", edges), links_at_once=1
    )
    assert dict(collect_rows(components_df)) == dict.fromkeys([1, 2, 3, 4, 8, 9], 1) | {
        20: 20,
        21: 20,
    }


def test_annotation_udf_is_evaluated_once_when_its_output_is_reused(spark):
    annotated_df = with_text_annotations(
        documents(spark, ["ab", None]),
        "size long",
        lambda texts: {"size": list(map(len, texts))},
    )
    filtered_df = annotated_df.filter("size > 0")
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert collect_rows(filtered_df) == [(0, "ab", 2)]


def test_store_preserves_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    assert store(spark.range(3).distinct()).count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY) == original_value


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(collect_with_limit(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_with_limit(spark.range(3), 2, "rows")


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs = documents(spark, [None, *"abcdefgh"])
    labels_df = make_df(
        spark,
        "doc_id long, label int",
        [(0, 0), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)],
    )
    assert collect_rows(sample_labelled_docs(docs, labels_df, 10)) == [
        (0, "", 0),
        (1, "a", 1),
    ]
    assert (
        sample_labelled_docs(
            docs, docs.select("doc_id", F.lit(1).alias("label")), 5
        ).count()
        == 5
    )


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 1000.0])
    optimum = np.array([5.0, -2.0, 0.5])
    solution = minimise_lbfgs(
        lambda x: (1 + curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(3),
        1e-12,
    )
    assert solution == pytest.approx(optimum, abs=1e-3)
