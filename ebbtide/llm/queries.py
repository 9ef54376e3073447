"""Queries that run each corpus operator with its production settings, given a session and a folder of tables."""

from collections.abc import Iterable
from datetime import datetime
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.decontamination import find_contamination
from ebbtide.llm.embedding_dedup import find_similar_vectors
from ebbtide.llm.jaccard import SimilarityConfig, find_near_duplicates
from ebbtide.llm.mixing import plan_mix, with_word_counts
from ebbtide.llm.pii import ENTITY_KINDS, redact_pii
from ebbtide.llm.quality import fit_quality_model
from ebbtide.llm.secret_scan import PATTERNS, fit_secret_scanner
from ebbtide.llm.token_counts import count_tokens
from ebbtide.llm.toxicity import fit_toxicity_model
from ebbtide.llm.vocabularies import load_tokenizer
from ebbtide.llm.warc import index_pages, read_warc, write_warc
from ebbtide.queries.inputs import DEFAULT_AS_OF
from ebbtide.session import apply_default_settings, new_work_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<folder>/<table>.parquet`."""
    return apply_default_settings(spark).read.parquet(f"{folder}/{table}.parquet")


def load_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Load one column of the `labels` table as `label`, excluding the held-out third of the IDs."""
    return (
        read(spark, folder, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def repeating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, in order, by cycling through `SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and significant passages."""
    docs = _read_texts(spark, folder)
    scored = fit_toxicity_model(
        docs, load_training_labels(spark, folder, "toxic")
    ).score(docs)
    return scored.select(
        *_prediction_columns("toxicity", TOXICITY_THRESHOLD), "passages"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the regex matches, plus all detected spans."""
    docs = _read_texts(spark, folder)
    return fit_secret_scanner(docs).scan(docs).select(*_span_report_columns(PATTERNS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, repeating each source at most three times."""
    doc_sizes = with_word_counts(read(spark, folder, "documents")).select(
        "doc_id", "source", "size"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(doc_sizes, repeating_weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archived_pages(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    captured_at: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write all pages to WARC archives in the new folder `target`, then read them back and list the records."""
    target = target or new_work_path(spark, "archives")
    write_warc(read(spark, folder, "pages"), target, captured_at)
    return index_pages(read_warc(spark, target)).drop("url", "file", "offset")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its component and whether deduplication keeps it."""
    return find_similar_vectors(read(spark, folder, "embeddings"), threshold=0.95)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, and which benchmark items it matches."""
    contamination = find_contamination(
        _read_texts(spark, folder), read(spark, folder, "benchmark")
    )
    n_items = F.size("items").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's k-NN quality score and predicted label."""
    docs = _read_texts(spark, folder)
    scored = fit_quality_model(
        docs, load_training_labels(spark, folder, "quality")
    ).score(docs)
    return scored.select(*_prediction_columns("quality", QUALITY_THRESHOLD))


def line_token_counts(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's total and per-line token counts, and the number of tokens crossing a line boundary."""
    token_counts = count_tokens(_read_texts(spark, folder), load_tokenizer(vocabulary))
    n_lines = F.size("sections").cast("long").alias("n_lines")
    return token_counts.select(
        "doc_id",
        "n_tokens",
        n_lines,
        "n_crossing",
        F.col("sections.n_tokens").alias("line_tokens"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.85 on four-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, folder), SimilarityConfig(width=4, threshold=0.85)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the entities, and all spans with revealing terms."""
    return redact_pii(_read_texts(spark, folder)).select(
        *_span_report_columns(ENTITY_KINDS)
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _prediction_columns(score_column: str, threshold: float) -> list[Column]:
    predicted = (F.col(score_column) >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _is_held_out().alias("held_out"),
        F.col(score_column).alias("score"),
        predicted,
    ]


def _span_report_columns(pattern_kinds: Iterable[str]) -> list[Column]:
    """Build columns for the ID, a count for each of `pattern_kinds`, a digest of those spans and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in pattern_kinds
    ]
    digest = F.sha2(serialize_spans(filter_spans(*pattern_kinds)), 256).alias(
        "base_sha256"
    )
    return [
        F.col("doc_id"),
        *counts,
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    ]
