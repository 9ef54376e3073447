"""Shared training utilities: bounded sampling of labelled examples and loss minimisation."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.runtime import store, text_or_empty

SAMPLING_HASH_RANGE = 1 << 40


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Deterministically sample about `sample_size` rows by hashing `key`, or return all rows if there are fewer."""
    return df.filter(
        F.pmod(F.xxhash64(key), F.lit(SAMPLING_HASH_RANGE))
        < SAMPLING_HASH_RANGE * sample_size / max(df.count(), 1)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `text` and `label` of the documents for at most `max_examples` ids sampled from `labels`.

    `labels` has a `doc_id` and a `label` of 0 or 1. Other labels and null ids are ignored, and an id with both
    labels counts as 1. The sampled ids are broadcast so that the join does not shuffle the texts.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").try_cast("double").isin(0, 1)
    )
    labels_by_id = (
        sample_by_hash(valid_labels, "doc_id", 2 * max_examples)
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = store(
        labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id")


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Find the minimiser of a strictly convex `objective` with L-BFGS. `objective` returns a loss and its gradient.

    Stops once the next step's predicted decrease is at most `tolerance` times the current loss.
    """
    point, (loss, gradient), history = (
        initial_point,
        objective(initial_point),
        deque(maxlen=8),
    )
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient * step).sum() <= tolerance * loss:
            return point
        while (
            not (trial := objective(point + step))[0]
            <= loss + 1e-4 * (gradient * step).sum()
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the recent steps and their gradient differences."""
    if not history:
        return gradient / max(np.abs(gradient).max(), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step * direction).sum() / (step * grad_diff).sum())
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step * grad_diff).sum() / (grad_diff**2).sum()
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff * direction).sum() / (step * grad_diff).sum()
        ) * step
    return direction
