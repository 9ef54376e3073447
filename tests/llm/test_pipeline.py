"""Tests for the corpus pipeline on a synthetic corpus with a targeted case for each stage, plus edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from ebbtide.llm.runtime import store
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.llm.test_decontamination import QUESTION
from tests.llm.test_toxicity import TOXIC_PHRASE
from tests.rows import make_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(doc_id, text):
    return doc_id, text, "en", "ab"[doc_id % 2], len(text)


CLEAN_DOCS = [make_document(n, f"you and {random_text(60 + n, n)}") for n in range(100)]
TOXIC_DOCS = [
    make_document(n, f"{random_text(40, n)} {TOXIC_PHRASE}") for n in range(100, 125)
]
DUPLICATE_DOCS = [
    make_document(200, CLEAN_DOCS[1][1]),
    make_document(201, CLEAN_DOCS[99][1] + " postscript"),
]
CONTAMINATED_DOCS = [make_document(300, f"{random_text(50, 300)} {QUESTION}")]
QUOTING, UNQUOTED = (
    make_document(301, f"{random_text(400, 301)} {quote}.") for quote in (QUESTION, "")
)
PRIVATE, MASKED = (
    make_document(400, f"{random_text(50, 400)} {address}")
    for address in ("ann@mail.example", "[EMAIL]")
)
EDGE_CASE_DOCS = [
    (None,) * 5,
    (500, None, None, None, None),
    make_document(501, ""),
    (None, random_text(100_000, "long"), None, None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        CLEAN_DOCS[0],
        *CONTAMINATED_DOCS,
        QUOTING,
        PRIVATE,
        *EDGE_CASE_DOCS,
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(
        spark, "doc_id long, toxic int", [(n, int(n >= 100)) for n in range(120)]
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    make_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stage_results(spark, folder):
    """Return the input DataFrame followed by each stage's output. Conflicting columns are added to each stage's input."""
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in STAGES:
        results.append(
            store(stage(spark, with_conflicting_columns(results[-1]), folder))
        )
    return results


@pytest.mark.parametrize(
    "stage, gone, new",
    [
        (0, TOXIC_DOCS, []),
        (1, [*DUPLICATE_DOCS, CLEAN_DOCS[0]], []),
        (2, [*CONTAMINATED_DOCS, QUOTING], [UNQUOTED]),
        (3, [PRIVATE], [MASKED]),
    ],
)
def test_stage_changes_only_targeted_rows(stage_results, stage, gone, new):
    before, after = (
        Counter(collect_rows(docs)) for docs in stage_results[stage : stage + 2]
    )
    assert stage_results[stage + 1].dtypes == stage_results[0].dtypes
    assert (before - after, after - before) == (Counter(gone), Counter(new))


def test_redacts_name_when_email_appears_in_only_one_document(spark, folder):
    # The name and email address are synthetic.
    pii_doc = make_document(400, "you and Quixley ann@mail.example")
    result_df = corpus_pipeline.hide_personal_data(
        spark, make_df(spark, DOCUMENT_SCHEMA, [*CLEAN_DOCS, pii_doc]), folder
    )
    assert collect_rows(result_df) == [
        *CLEAN_DOCS,
        make_document(400, "you and  [EMAIL]"),
    ]


def test_mix_upsamples_small_sources_3x_and_matches_end_to_end_run(
    spark, folder, stage_results
):
    rows_with_text_and_source = [
        row for row in collect_rows(stage_results[-2]) if row[1] and row[3]
    ]
    assert Counter(
        collect_rows(stage_results[-1].filter("source IS NOT NULL"), *DOCUMENT_COLUMNS)
    ) == Counter(rows_with_text_and_source * 3)
    assert collect_rows(corpus_pipeline.run(spark, folder)) == collect_rows(
        stage_results[-1]
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, make_df(spark, DOCUMENT_SCHEMA, []), folder).isEmpty()
