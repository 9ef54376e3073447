"""Detect toxic passages and documents by searching for maximal-scoring segments.

Words are scored by their log-odds in toxic versus clean documents under a Dirichlet prior (Monroe, Colaresi and
Quinn, 2008). One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). The best score that clean
text reaches by chance follows a length-dependent extreme value distribution (Karlin and Altschul, 1990),
which gives each passage a p-value. The sum of log p-values is calibrated to a document-level probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.runtime import with_text_annotations, collect_with_limit, store
from ebbtide.llm.training import sample_labelled_docs, minimise_lbfgs
from ebbtide.llm.words import (
    ALPHANUMERIC,
    HashIndex,
    TokenizedTexts,
    unique_per_segment,
)
from ebbtide.operators.frames import union_by_name

# Stem lengths in bytes. Words are also scored by their stems so that unseen inflections of an insult match.
STEM_BYTES = (4, 6)
# Prior pseudo-count of documents per term, split between the classes in the same proportion as the corpus.
PRIOR_STRENGTH = 2.0
# A term gets its own score if it occurs in at least MIN_TOXIC_EXAMPLES toxic examples and its log-odds minus
# two standard errors are at least MIN_LOG_ODDS. All other terms are pooled.
MIN_TOXIC_EXAMPLES = 3
MIN_LOG_ODDS = 1.0
MAX_LEXICON_TERMS = 1_000_000


class Lexicon(NamedTuple):
    """Log-odds of toxic terms. The last entry in `scores` is the pooled score for all other words."""

    index: HashIndex
    scores: np.ndarray


class NullDistribution(NamedTuple):
    """Null model in which clean text has `rate * exp(-decay * (score - floor))` passages per word reaching a score."""

    rate: float
    decay: float
    floor: float

    def surprise(self, passage: Column) -> Column:
        """Return the negative log p-value of the passage."""
        log_expected = F.log(self.rate * F.col("n_words")) - self.decay * (
            passage["log_odds"] - self.floor
        )
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def p_value(self, passage: Column) -> Column:
        """Return the probability that clean text of `n_words` contains a passage scoring at least this high."""
        return F.exp(-self.surprise(passage))

    def evidence(self) -> Column:
        """Return log1p of the sum of negative log p-values over a document's `passages`."""
        return F.log1p(
            F.aggregate(
                "passages",
                F.lit(0.0),
                lambda acc, passage: acc + self.surprise(passage),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, null distribution, and logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def score(self, docs: DataFrame, significance: float = 0.05) -> DataFrame:
        """Add `n_words`, the `toxicity` probability, and the `passages` with a p-value of at most `significance`.

        Each passage has `start` and `end` character offsets, `log_odds` and `p_value`. Scores depend only on the
        text, which is never truncated. Null and empty texts score the same as any text with no passages.
        Returns one row per input row and overwrites existing columns with the same names as the output columns.
        """
        logit = self.intercept + self.slope * self.chance.evidence()
        scored_passages = F.transform(
            "passages",
            lambda passage: passage.withField("p_value", self.chance.p_value(passage)),
        )
        significant_passages = F.filter(
            scored_passages, lambda passage: passage["p_value"] <= significance
        )
        annotated_docs = _with_passages(docs, self.lexicon)
        return annotated_docs.withColumns(
            {"toxicity": 1 / (1 + F.exp(-logit)), "passages": significant_passages}
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit a model on the documents for at most `max_examples` ids from `labels`, where `label` 1 means toxic.

    Examples are deduplicated, and calibration uses leave-one-out scores. Unless both classes have examples,
    no word is considered toxic. With no examples at all, every text scores 0.5.
    """
    examples = store(
        _deduplicate_examples(sample_labelled_docs(docs, labels, max_examples))
    )
    doc_frequencies = store(_compute_document_frequencies(examples))
    lexicon, *leave_one_out_lexicons = _build_lexicons(doc_frequencies)
    scored_by_label = (
        _with_passages(
            examples.filter(F.col("label") == label), leave_one_out_lexicons[label]
        )
        for label in (0, 1)
    )
    calibration_df = store(union_by_name(scored_by_label).drop("text"))
    null_distribution = _fit_null_distribution(
        calibration_df.filter("label = 0"),
        float(min(lexicon.scores[lexicon.scores > 0], default=0)),
    )
    evidence_counts = (
        calibration_df.groupBy(F.round(null_distribution.evidence(), 2), "label")
        .count()
        .collect()
    )
    return ToxicityModel(
        lexicon,
        null_distribution,
        *_fit_logistic(*np.array(sorted(evidence_counts), float).reshape(-1, 3).T),
    )


def find_maximal_segments(scores: Sequence[float]) -> Iterator[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal-scoring segment of `scores`, in linear time."""
    # Each candidate segment stores its first and last index, the prefix sums before and after it, and a pointer
    # to the most recent segment with a lower starting prefix sum.
    segments, prefix_sum = [], 0.0
    for last, score in enumerate(scores):
        first, start_sum = last, prefix_sum
        prefix_sum += score
        if score <= 0:
            continue
        prev_idx = len(segments) - 1
        while prev_idx >= 0:
            prev_first, _, prev_start_sum, prev_end_sum, back_pointer = segments[
                prev_idx
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= prefix_sum:
                    break
                first, start_sum = prev_first, prev_start_sum
                del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((first, last, start_sum, prefix_sum, prev_idx))
    return (
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    )


def _hash_terms(words: TokenizedTexts) -> list[np.ndarray]:
    return [words.hashes(), *map(words.hashes, STEM_BYTES)]


def _with_passages(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    schema = (
        "n_words long, passages array<struct<start: int, end: int, log_odds: double>>"
    )
    return with_text_annotations(
        docs,
        schema,
        lambda texts: _find_passages(
            TokenizedTexts(texts, ALPHANUMERIC), broadcast_lexicon.value
        ),
    )


def _find_passages(words: TokenizedTexts, lexicon: Lexicon) -> dict:
    """Find the maximal segments in each text, collapsing the words between two hits into a single gap penalty."""
    term_hashes = _hash_terms(words)
    scores = np.max(
        [lexicon.scores[lexicon.index.find(hashes)] for hashes in term_hashes], axis=0
    )
    # Skip consecutive repeats of a word, since they add no evidence.
    hits = np.flatnonzero(
        (scores > 0) & (term_hashes[0] != words.neighbours(term_hashes[0], -1))
    )
    segments = []
    for positions in np.split(hits, np.flatnonzero(np.diff(words.owners[hits])) + 1):
        gap_penalties = lexicon.scores[-1] * (
            np.diff(positions, append=positions[-1:] + 1) - 1
        )
        interleaved_scores = (
            np.column_stack([scores[positions], gap_penalties]).ravel().tolist()
        )
        segments += [
            (positions[first // 2], positions[last // 2], total)
            for first, last, total in find_maximal_segments(interleaved_scores)
        ]
    first, last, totals = np.array(segments).reshape(-1, 3).T
    return {
        "n_words": words.counts,
        "passages": words.spans(first.astype(int), last.astype(int), totals),
    }


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by label and their two smallest shingle hashes, which most near-duplicates share."""

    def compute_sketches(texts: list[bytes]) -> dict:
        hashes, offsets = TokenizedTexts(texts, ALPHANUMERIC).shingles(3)
        return {
            "sketch": [
                doc_hashes[:2].tobytes()
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ]
        }

    duplicate_groups = with_text_annotations(
        examples, "sketch binary", compute_sketches
    ).groupBy("sketch", "label")
    return duplicate_groups.agg(F.min("text").alias("text")).drop("sketch")


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` examples that contain each `term`."""

    def extract_distinct_terms(texts: list[bytes]) -> dict:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        term_hashes = np.column_stack(_hash_terms(words))
        hashes, offsets = unique_per_segment(
            term_hashes.ravel(), words.bounds * term_hashes.shape[1]
        )
        return {"terms": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))}

    doc_terms = with_text_annotations(
        examples, "terms array<long>", extract_distinct_terms
    ).select("label", F.explode("terms").alias("term"))
    return doc_terms.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )


def _build_lexicons(doc_frequencies: DataFrame) -> list[Lexicon]:
    """Build the full lexicon and two leave-one-out variants, with each term's clean or toxic count reduced by one."""
    toxic, clean = F.col("toxic"), F.col("clean")
    total_toxic, total_clean = (
        total or 0 for total in doc_frequencies.agg(F.sum(toxic), F.sum(clean)).first()
    )
    toxic_fraction = (total_toxic + 1) / (total_toxic + total_clean + 2)

    def compute_log_odds(toxic_count: Column, clean_count: Column) -> Column:
        has_min_support = toxic_count >= MIN_TOXIC_EXAMPLES
        toxic_count = (
            F.greatest(toxic_count, F.lit(0)) + PRIOR_STRENGTH * toxic_fraction
        )
        clean_count = F.greatest(clean_count, F.lit(0)) + PRIOR_STRENGTH * (
            1 - toxic_fraction
        )
        estimate = F.log(toxic_count / clean_count) - math.log(
            toxic_fraction / (1 - toxic_fraction)
        )
        std_error = F.sqrt(1 / toxic_count + 1 / clean_count)
        return F.when(
            has_min_support & (estimate - 2 * std_error >= MIN_LOG_ODDS), estimate
        ).otherwise(0.0)

    variants = F.array(
        compute_log_odds(toxic, clean),
        compute_log_odds(toxic, clean - 1),
        compute_log_odds(toxic - 1, clean),
    )
    toxic_terms = doc_frequencies.withColumn("scores", variants).filter(
        F.array_max("scores") > 0
    )
    rows = collect_with_limit(
        toxic_terms, MAX_LEXICON_TERMS, "toxic terms; lower max_examples"
    )
    rows.sort(key=lambda row: row.term % 2**64)
    pooled_toxic_rate = 1 - sum(row.toxic for row in rows) / (total_toxic + 1)
    pooled_clean_rate = 1 - sum(row.clean for row in rows) / (total_clean + 1)
    index = HashIndex(np.array([row.term for row in rows], np.int64).view(np.uint64))
    scores = np.array(
        [
            *(row.scores for row in rows),
            [math.log(pooled_toxic_rate / pooled_clean_rate)] * 3,
        ]
    )
    return [Lexicon(index, variant) for variant in scores.T]


def _fit_null_distribution(clean_examples: DataFrame, floor: float) -> NullDistribution:
    """Fit the null distribution to the passages of clean examples, with add-one smoothing in case there are none."""
    excess = F.aggregate(
        "passages",
        F.lit(0.0),
        lambda acc, passage: acc + F.abs(passage["log_odds"] - floor),
    )
    totals = clean_examples.agg(
        F.sum(F.size("passages")), F.sum("n_words"), F.round(F.sum(excess), 6)
    ).first()
    n_passages, n_words, total_excess = (1 + (total or 0) for total in totals)
    return NullDistribution(n_passages / n_words, n_passages / total_excess, floor)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the intercept and slope of a logistic regression with a Gaussian prior centred on (0, 1)."""
    features = np.column_stack([np.ones_like(evidence), evidence])
    prior_mean = np.array([0.0, 1.0])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + ((weights - prior_mean) ** 2).sum() / 2
        )
        return (
            loss,
            features.T @ (counts * (np.exp(-np.logaddexp(0, -logits)) - labels))
            + weights
            - prior_mean,
        )

    return minimise_lbfgs(objective, prior_mean, tolerance=1e-9).tolist()
