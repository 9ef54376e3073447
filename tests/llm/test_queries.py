"""Tests for the built-in corpus queries on the sample tables against reference SQL, plain Python or held-out labels."""

import hashlib
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbtide.llm import queries
from ebbtide.llm.vocabularies import load_tokenizer
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_embedding_dedup import deduplicate_brute_force
from tests.llm.test_pii import plain_entities
from tests.llm.test_secret_scan import plain_matches
from tests.rows import collect_rows, collect_column


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read_column(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.benchmark_contamination,
        queries.near_duplicate_documents,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), run_sql(get_reference_sql(query), folder))


@pytest.mark.parametrize(
    "query, label, least_recalls",
    [
        (queries.toxicity_scores, "toxic", (0.995, 0.87)),
        (queries.quality_scores, "quality", (0.97, 0.99)),
    ],
)
def test_held_out_recall_exceeds_minimum_for_both_classes(
    spark, data_dir, query, label, least_recalls
):
    """Check per-class recall. About 1 in 16 of the sample's toxic documents is junk text with no toxic words."""
    folder = str(data_dir / "sf0.1")
    true_labels = dict(
        zip(
            read_column(folder, "labels", "doc_id"),
            read_column(folder, "labels", label),
        )
    )
    scored_rows = collect_sorted_by_id(query(spark, folder))
    held_out_predictions = {
        row["doc_id"]: row["predicted"] for row in scored_rows if row["held_out"]
    }
    assert set(held_out_predictions) == {
        doc_id
        for doc_id in read_column(folder, "documents", "doc_id")
        if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert not set(held_out_predictions) & set(
        collect_column(queries.load_training_labels(spark, folder, label), "doc_id")
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    for class_label, min_recall in enumerate(least_recalls):
        assert (
            np.mean(
                [
                    predicted == class_label
                    for doc_id, predicted in held_out_predictions.items()
                    if true_labels.get(doc_id) == class_label
                ]
            )
            > min_recall
        )


@pytest.mark.parametrize(
    "query, plain",
    [
        (queries.secret_spans, plain_matches),
        (queries.personal_data_spans, plain_entities),
    ],
)
def test_span_report_counts_and_digests_match_reference_patterns(
    spark, folder, query, plain
):
    for row, text in zip(
        collect_sorted_by_id(query(spark, folder)),
        read_column(folder, "documents", "text"),
        strict=True,
    ):
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in plain(text)]
        counts = Counter(
            {name[2:]: count for name, count in row.items() if name.startswith("n_")}
        )
        assert counts == Counter(span.split(":")[0] for span in expected_spans)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))


def test_source_mix_minimises_distance_to_weighted_targets_using_whole_documents(
    spark, folder
):
    mix_rows = collect_sorted_by_id(queries.source_mix(spark, folder))
    weights = dict(zip(sorted({row["source"] for row in mix_rows}), cycle([5, 2, 1])))
    tokens_per_weight = sum(
        len(text.split()) for text in read_column(folder, "documents", "text")
    ) / sum(weights.values())
    assert all(row["taken"] <= 3 * row["size"] for row in mix_rows)
    for source, weight in weights.items():
        source_rows, target = [
            row for row in mix_rows if row["source"] == source
        ], round(weight * tokens_per_weight)
        reachable_sums = {target - target % source_rows[0]["source_size"]}
        for row in source_rows:
            reachable_sums |= {total + row["size"] for total in reachable_sums}
        assert abs(sum(row["taken"] for row in source_rows) - target) == min(
            abs(total - target) for total in reachable_sums
        )


def test_line_token_counts_sum_to_document_token_count(spark, folder):
    encoding = load_tokenizer().encoding
    for row, text in zip(
        collect_sorted_by_id(queries.line_token_counts(spark, folder)),
        read_column(folder, "documents", "text"),
        strict=True,
    ):
        assert (
            row["n_tokens"]
            == sum(row["line_tokens"])
            == len(encoding.encode_ordinary(text))
        )


def test_embedding_duplicates_match_brute_force(spark, folder):
    expected = deduplicate_brute_force(
        np.array(read_column(folder, "embeddings", "embedding"))
    )
    assert collect_rows(queries.embedding_duplicates(spark, folder)) == expected
