"""Tests that operators which assign row IDs or write files are deterministic under task failures and shuffle loss."""

import threading
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone

import pytest

from ebbtide.llm.jaccard import drop_near_duplicates
from ebbtide.llm.mixing import plan_mix, with_word_counts
from ebbtide.llm.pii import redact_pii
from ebbtide.llm.warc import index_pages, read_warc, write_warc
from tests.llm.corpus import documents, random_text
from tests.rows import collect_rows

FAILURE_INTERVAL_SECONDS = 0.5
# Spark aborts a stage after four attempts, so inject fewer shuffle failures than that.
SHUFFLE_FAILURES = 3
TASK_FAILURES = 10

# Each text appears three times. The email addresses are synthetic.
TEXTS = [
    f"{random_text(150 + n % 100, n % 100)} user{n % 100}@mail.example"
    for n in range(300)
]


@contextmanager
def losing_work(spark):
    """Simulate executor loss by killing running tasks and unregistering existing shuffle outputs."""
    jvm_sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    failure_counts = Counter()

    def inject_failures():
        while failure_counts["tasks"] < TASK_FAILURES and not stop_event.wait(0.01):
            if jvm_sc.killTaskAttempt(
                jvm_sc.taskScheduler().nextTaskId() - 1, False, "lost for the test"
            ):
                failure_counts["tasks"] += 1
                if (
                    failure_counts["tasks"] % 2 == 0
                    and failure_counts["shuffles"] < SHUFFLE_FAILURES
                ):
                    jvm_sc.env().mapOutputTracker().removeOutputsOnExecutor(
                        jvm_sc.env().executorId()
                    )
                    failure_counts["shuffles"] += 1
                stop_event.wait(FAILURE_INTERVAL_SECONDS)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert failure_counts["shuffles"]


@pytest.fixture
def docs(spark):
    return documents(spark, TEXTS).repartition(3, "doc_id")


def test_each_page_is_archived_exactly_once(spark, docs, tmp_path):
    archive_dir = str(tmp_path / "archives")
    pages_df = docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    with losing_work(spark):
        write_warc(pages_df, archive_dir, datetime.now(timezone.utc), file_bytes=20_000)
        actual = collect_rows(
            index_pages(read_warc(spark, archive_dir)), "page_id", "refers_to"
        )
    assert actual == [(n, 200 + n % 100 if n < 200 else None) for n in range(300)]


def test_deduplication_keeps_one_row_per_group(spark, docs):
    with losing_work(spark):
        assert collect_rows(drop_near_duplicates(docs)) == list(enumerate(TEXTS[:100]))


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: redact_pii(docs).select("doc_id", "sanitised_text"),
        lambda docs: plan_mix(
            with_word_counts(docs.selectExpr("*", "doc_id % 2 AS source")),
            {"0": 3, "1": 1},
        ),
    ],
    ids=["personal data", "mixing"],
)
def test_result_matches_failure_free_run(spark, docs, operator):
    with losing_work(spark):
        actual = collect_rows(operator(docs))
    assert actual == collect_rows(operator(docs))
