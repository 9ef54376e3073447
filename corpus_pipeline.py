"""Build a training mix from raw documents by chaining five `ebbtide.llm` stages.

Each stage takes a session, the documents and the directory with the `documents`, `labels` and `benchmark` tables.
It reads only `DOCUMENT_COLUMNS`, all of which are nullable, and drops other columns. Empty input gives empty output.
Texts are never truncated, and duplicate rows are treated identically until the second stage deduplicates them.

Usage: `python corpus_pipeline.py <input directory> <new output directory>`.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.decontamination import decontaminate
from ebbtide.llm.jaccard import SimilarityConfig, drop_near_duplicates
from ebbtide.llm.mixing import plan_mix, explode_epochs, with_word_counts
from ebbtide.llm.pii import redact_pii
from ebbtide.llm.queries import (
    TOXICITY_THRESHOLD,
    read,
    repeating_weights,
    load_training_labels,
)
from ebbtide.llm.runtime import store
from ebbtide.llm.toxicity import fit_toxicity_model
from ebbtide.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    model = fit_toxicity_model(
        read(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir, "toxic")
    )
    return (
        model.score(docs.select(DOCUMENT_COLUMNS))
        .filter(F.col("toxicity") < TOXICITY_THRESHOLD)
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SimilarityConfig(width=5, threshold=0.8)
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those below the contamination threshold."""
    return _update_char_counts(
        decontaminate(_with_original_length(docs), read(spark, sf_dir, "benchmark"))
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that reveal it. Every row stays."""
    return _update_char_counts(
        redact_pii(_with_original_length(docs)).withColumn(
            "text", F.col("sanitised_text")
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its `size` and `epoch`. Texts with no words are dropped."""
    return explode_epochs(
        plan_mix(with_word_counts(docs.select(DOCUMENT_COLUMNS)), repeating_weights)
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _with_original_length(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("length_before"))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` for rows whose text length was changed by a stage."""
    n_chars = F.when(
        F.length("text") != F.col("length_before"), F.length("text")
    ).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
