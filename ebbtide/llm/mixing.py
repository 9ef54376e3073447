"""Mix sources to target weights by sampling whole documents that add up to each source's token budget.

Each source is repeated for as many full epochs as its target allows. To fill the remaining budget, documents are
counted by exact length, a bounded knapsack decides how many of each length to take, and a seeded shuffle selects
the documents. The knapsack input has one row per distinct length, at most sqrt(2n) for a source of n tokens.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.runtime import (
    with_text_annotations,
    collect_with_limit,
    columns_except,
    configure_session,
    store,
    flatten_struct,
)
from ebbtide.llm.words import NON_SPACE, TokenizedTexts
from ebbtide.operators.skew import Slices, running_sum

MAX_SOURCES = 200_000
MIN_SLICE_ROWS = 256
# Tokens reserved for the knapsack. If it cannot meet the budget exactly, it retries with the next larger reserve.
KNAPSACK_BUDGETS = (4096, 16_384, 65_536)

# Weights by source, or a function that returns them for the list of all sources (sorted by code point, null last).
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add or replace `size`: the number of words delimited by ASCII whitespace, or 0 for a null text."""
    return with_text_annotations(
        docs,
        "size long",
        lambda texts: {"size": TokenizedTexts(texts, NON_SPACE).counts},
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `source_size`, its source's `target`, and the number of `copies` of the row in the mix.

    `docs` must have `doc_id`, `source` and `size` (in any token unit). The fraction `share` of all tokens is
    allocated to the sources by weight. Each target is capped at `max_epochs` times the source size, and the excess
    is redistributed to the other sources by weight.

    A null source is treated like any other, and a source without a weight gets no tokens. A row with a null, zero
    or negative size is never selected. A very long row is included whole or skipped, whichever is closer to the
    target. Rows with a null or duplicate id are separate documents, selected in input order if they also have the
    same source and size; otherwise the selection depends only on the seed. The output has one row per input row,
    so empty input returns empty output. Existing columns with the same names as the new ones are replaced.

    Raises:
        ValueError: There are more than `MAX_SOURCES` sources, or a weight is negative.
    """
    configure_session(docs.sparkSession)
    rows_df = store(
        docs.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("row_number"),
            F.col("source").cast("string"),
            F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        )
    )
    budgets_df = _compute_source_budgets(rows_df, weights, share, max_epochs)
    with_budgets_df = rows_df.drop("row").join(
        F.broadcast(budgets_df), F.col("source").eqNullSafe(F.col("name"))
    )
    slices = Slices.fit(
        with_budgets_df,
        ["number", "size"],
        F.col("draw"),
        F.col("row_number"),
        min_rows=MIN_SLICE_ROWS,
    )
    ranked_df = slices.accumulate(with_budgets_df, rank=running_sum(F.lit(1))).join(
        store(_compute_quotas(with_budgets_df, seed)), ["number", "size"]
    )
    copies = F.when(
        F.col("size") > 0,
        F.col("epochs") + (F.col("rank") <= F.col("quota")).cast("long"),
    ).otherwise(0)
    copies_df = ranked_df.select(
        "row_number", "source_size", "target", copies.alias("copies")
    )
    return flatten_struct(
        rows_df.join(copies_df, "row_number"), "row", "source_size", "target", "copies"
    )


def explode_epochs(plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, with a 1-based `epoch` number."""
    epochs = F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
    return plan.filter("copies > 0").select(
        *columns_except(plan, ["source_size", "target", "copies", "epoch"]), epochs
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, limiting each share to its cap and redistributing the excess to the others."""
    if min(weights, default=0) < 0:
        raise ValueError("Weights must not be negative")
    weights = list(map(Fraction, weights))
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the `counts` documents of each length to select so that their lengths sum to `budget`.

    Most of the budget is filled by sampling the same fraction of every length, with stochastic rounding, so the mix
    is not biased toward long or short documents. The knapsack fills the rest as closely as the remaining ones allow.
    """
    rounding_offsets = rng.random(len(lengths))
    order = rng.permutation(len(lengths))
    for reserve in KNAPSACK_BUDGETS:
        quotas = _allocate_proportionally(
            lengths, counts, budget - max(reserve, 2 * lengths.max()), rounding_offsets
        )
        quotas[order] += nearest_subset_sum(
            lengths[order], (counts - quotas)[order], int(budget - quotas @ lengths)
        )
        if quotas @ lengths == budget:
            break
    return quotas


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rounding_offsets: np.ndarray
) -> np.ndarray:
    """Scale `counts` by the largest fraction that fits `budget`, rounding down after adding `rounding_offsets`."""

    def scale_counts(fraction: float) -> np.ndarray:
        return (fraction * counts + rounding_offsets).astype(np.int64)

    low, high = 0.0, 1.0
    while high - low > 1e-15:
        mid = (low + high) / 2
        low, high = (mid, high) if scale_counts(mid) @ lengths <= budget else (low, mid)
    return scale_counts(low)


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Solve the bounded knapsack: return how many of each length, up to its count, sum closest to `budget`.

    Each count is split into items of 1, 2, 4, ... copies. The DP table records the first item that reached each
    sum. It ends at twice the budget, beyond which selecting nothing is closer. Ties go to the lower sum.
    """
    items = [
        (length_idx, min(1 << bit, count + 1 - (1 << bit)))
        for length_idx, count in enumerate(counts.tolist())
        for bit in range(count.bit_length())
    ]
    is_reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(len(is_reachable), np.int32)
    for item_idx, (length_idx, copies) in enumerate(items):
        tokens = copies * lengths[length_idx]
        if 0 < tokens <= 2 * budget and not is_reachable[budget]:
            new_sums = tokens + np.flatnonzero(
                is_reachable[:-tokens] & ~is_reachable[tokens:]
            )
            is_reachable[new_sums], backpointers[new_sums] = True, item_idx
    sums = np.flatnonzero(is_reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros_like(counts)
    while total:
        length_idx, copies = items[backpointers[total]]
        selected_counts[length_idx] += copies
        total -= copies * lengths[length_idx]
    return selected_counts


def _compute_source_budgets(
    rows_df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source, with its target split into full `epochs` and a remaining token `budget`."""
    sizes = dict(
        collect_with_limit(
            rows_df.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
    )
    names = sorted(sizes, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    caps = [max_epochs * sizes[name] for name in names]
    targets = allocate_capped_shares(
        Fraction(share) * sum(sizes.values()), source_weights, caps
    )
    budget_rows = [
        (
            name,
            source_idx,
            sizes[name],
            float(target),
            *divmod(round(target), max(sizes[name], 1)),
        )
        for source_idx, (name, target) in enumerate(zip(names, targets, strict=True))
    ]
    schema = "name string, number int, source_size long, target double, epochs long, budget long"
    return rows_df.sparkSession.createDataFrame(budget_rows, schema)


def _compute_quotas(with_budgets_df: DataFrame, seed: int) -> DataFrame:
    """Return the `quota` of documents that get one extra copy, for each source `number` and document `size`."""

    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        rng = np.random.default_rng([seed % 2**64, histogram["number"][0].as_py()])
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        quotas = select_counts_for_budget(
            lengths, counts, histogram["budget"][0].as_py(), rng
        )
        return histogram.select(["number", "size"]).append_column("quota", [quotas])

    histograms_df = with_budgets_df.groupBy("number", "budget", "size").count()
    return histograms_df.groupBy("number").applyInArrow(
        compute_source_quotas, "number int, size long, quota long"
    )
