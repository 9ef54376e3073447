"""Document quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is represented as a bag of hashed terms: its words, its word shapes and its length. The top singular
vectors of the training examples' IDF-weighted term matrix span the latent space (Deerwester et al., 1990). The
training vectors are broadcast, and each document is compared with all of them in batches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.runtime import with_text_annotations
from ebbtide.llm.training import sample_labelled_docs
from ebbtide.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    build_byte_class_table,
    splitmix64,
)

WORD_TERMS = 512
FORM_TERMS = 480
LENGTH_TERMS = 32
NUM_TERMS = WORD_TERMS + FORM_TERMS + LENGTH_TERMS
CHARACTER_CLASSES = build_byte_class_table(
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:'\"()-]",
    rb"[!?]",
    rb"[#$%&*+/<=>@\[\\\]^_`{|}~]",
)
BLOCK_ROWS = 64


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA `projection` and the training examples' unit `vectors` and `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, docs: DataFrame, neighbours: int = 15) -> DataFrame:
        """Add a `quality` column: the mean label of the nearest examples, weighted by cosine similarity.

        Examples tied with the farthest of the `neighbours` are included. The score depends only on the text, which
        is never truncated. Null or empty texts, and texts similar to no example, get the fraction of positive
        examples, or 0.5 if there are no examples. Returns one row per input row and replaces any existing
        `quality` column.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: list[bytes]) -> dict:
            vectors = broadcast_model.value.embed(texts)
            blocks = np.split(vectors, range(BLOCK_ROWS, len(vectors), BLOCK_ROWS))
            return {
                "quality": np.concatenate(
                    [broadcast_model.value.vote(block, neighbours) for block in blocks]
                )
            }

        return with_text_annotations(docs, "quality double", score_batch)

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Project `texts` into the latent space and return their L2-normalized vectors."""
        return _normalize_rows(_build_term_matrix(texts) @ self.projection)

    def vote(self, block: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted k-NN score for each unit vector in `block`."""
        if not len(self.labels):
            return np.full(len(block), 0.5)
        similarities = block @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12, 1e-6
        )
        row_idx, neighbour_idx = np.nonzero(similarities >= min_similarity)
        total_weight = np.bincount(
            row_idx, similarities[row_idx, neighbour_idx], len(block)
        )
        positive_weight = np.bincount(
            row_idx,
            similarities[row_idx, neighbour_idx] * self.labels[neighbour_idx],
            len(block),
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(block), self.labels.mean()),
            where=total_weight > 0,
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000, dimensions: int = 48
) -> QualityModel:
    """Fit the model on at most `max_examples` documents with an ID in `labels`, where `label` 1 means high quality.

    `max_examples` and `dimensions` bound the model size. For duplicate IDs, the text that sorts first is used.
    """

    def extract_terms(texts: list[bytes]) -> dict:
        return {
            "terms": pa.ListArray.from_arrays(
                NUM_TERMS * np.arange(len(texts) + 1), _build_term_matrix(texts).ravel()
            )
        }

    examples = (
        sample_labelled_docs(docs, labels, max_examples)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    sample = (
        with_text_annotations(examples, "terms array<float>", extract_terms)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    term_matrix = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    )
    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        (term_matrix.T @ term_matrix) * np.outer(idf, idf)
    )
    top_eigenvectors = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][
        :, -dimensions:
    ]
    projection = idf[:, None] * top_eigenvectors
    vectors = np.concatenate(
        [block @ projection for block in np.array_split(term_matrix, 16)]
    )
    return QualityModel(
        projection, _normalize_rows(vectors), sample["label"].to_numpy().astype(float)
    )


def _build_term_matrix(texts: list[bytes]) -> np.ndarray:
    """Build one row per text from the square roots of its relative word and word-shape frequencies.

    A word shape encodes the word's character classes, its length bucket and whether it repeats the previous word.
    """
    words = TokenizedTexts(texts, NON_SPACE)
    hashes = words.hashes()
    char_classes = np.bitwise_or.reduceat(
        words.classes(CHARACTER_CLASSES), words.starts
    ).astype(np.int64)
    length_buckets = np.digitize(words.ends - words.starts, [4, 8, 20])
    word_shapes = splitmix64(
        1
        + 8 * char_classes
        + 2 * length_buckets
        + (hashes == words.neighbours(hashes, -1))
    )

    def compute_term_frequencies(terms: np.ndarray, n_buckets: int) -> np.ndarray:
        counts = np.bincount(
            words.owners * n_buckets + (terms % n_buckets).astype(np.int64),
            minlength=len(texts) * n_buckets,
        )
        return counts.reshape(-1, n_buckets) / np.maximum(words.counts, 1)[:, None]

    length_one_hot = (
        np.eye(LENGTH_TERMS)[np.log2(1 + words.counts).astype(int)]
        * (words.counts > 0)[:, None]
    )
    features = [
        compute_term_frequencies(hashes, WORD_TERMS) / 4,
        compute_term_frequencies(word_shapes, FORM_TERMS),
        length_one_hot / 64,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
