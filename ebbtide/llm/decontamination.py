"""Detect and remove benchmark passages by streaming documents through a suffix automaton of the benchmark items.

The automaton is broadcast to avoid shuffling the documents. A benchmark too large for one automaton is sharded,
which does not change the result: each shard scans the documents once and materializes only its matches, which
are joined back to the documents for the final pass.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ebbtide.llm.automaton import SuffixAutomaton
from ebbtide.llm.runtime import (
    with_text_annotations,
    store,
    text_or_empty,
    flatten_struct,
)
from ebbtide.llm.spans import replace_spans
from ebbtide.llm.words import ALPHANUMERIC, HashIndex, TokenizedTexts, splitmix64
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import Slices, running_sum

FINDINGS = """
    n_words long, n_hit long, items array<string>,
    passages array<struct<start: int, end: int, first_word: int, last_word: int>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    shard_bytes: int = 2_000_000,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the matched `passages` and benchmark `items`, and a `contaminated` flag.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A word is a hit if it is
    part of a matching window: `window` consecutive words of an item, or all words of a shorter item. A document
    is contaminated if it has hits and they make up at least `max_coverage` of its words.

    Texts are never truncated; null and empty documents and items have no words. `items` contains distinct ids
    as sorted strings, and an item with a null id still matches but is not listed. Each input row produces one
    output row, even if the benchmark is empty. Existing columns with the same names as the new ones are overwritten.

    Args:
        benchmark: Benchmark items, with `item_id` and `text` columns.
        shard_bytes: Maximum bytes of item text per automaton, exceeded by at most one item. An automaton uses
            about 80 times this much memory on the driver and in each Python worker.
    """
    *earlier_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    annotated_df = _scan_shard(
        (
            _with_matches(docs, earlier_shards, window)
            if earlier_shards
            else _with_empty_matches(docs)
        ),
        last_shard,
        window,
    )
    hit_count = F.col("n_hit")
    return annotated_df.withColumn(
        "contaminated",
        (hit_count > 0) & (F.try_divide(hit_count, "n_words") >= max_coverage),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    max_chance_words: int = 3,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and remove matched passages from the remaining rows.

    Passages of up to `max_chance_words` words count towards coverage but are not removed; otherwise an item such
    as "of course" would be stripped from every text. All columns are preserved, and remaining rows without a longer
    passage, including null and empty texts, are unchanged.
    """
    annotated_df = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window, max_coverage
    )
    long_passages = F.filter(
        "passages",
        lambda passage: passage["last_word"] - passage["first_word"]
        >= max_chance_words,
    )
    cleaned_text = replace_spans(F.col("text"), long_passages, lambda _: F.lit(""))
    return flatten_struct(
        annotated_df.filter(~F.col("contaminated")).withColumn(
            "row", F.col("row").withField("text", cleaned_text)
        ),
        "row",
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more shards, each exceeding `shard_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).filter("text IS NOT NULL")
    items = store(items.distinct())
    slices = Slices.fit(
        items.withColumn("all", F.lit(0)), ["all"], F.xxhash64("item_id", "text")
    )
    item_bytes = F.length("text") + 16
    cumulative_df = slices.accumulate(
        items.withColumn("all", F.lit(0)), filled=running_sum(item_bytes)
    )
    sharded_df = store(
        cumulative_df.select(
            "item_id",
            "text",
            F.floor((F.col("filled") - item_bytes) / shard_bytes).alias("shard"),
        )
    )
    shard_ids = sorted(
        row.shard for row in sharded_df.select("shard").distinct().collect()
    ) or [0]
    return [sharded_df.filter(F.col("shard") == shard_id) for shard_id in shard_ids]


def _with_empty_matches(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            "passages": F.array().cast("array<int>"),
            "items": F.array().cast("array<string>"),
        }
    )


def _with_matches(
    docs: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Add the `passages` and `items` matched by `shards`, or nulls. Stored matches are deduplicated by text hash."""
    digest = F.sha2(text_or_empty(), 256).alias("digest")
    hit_columns = ("passages", "items")
    shard_hit_dfs = (
        _scan_shard(_with_empty_matches(docs.select("text")), shard, window).filter(
            "n_hit > 0"
        )
        for shard in shards
    )
    hits_df = union_by_name(
        store(df.select(digest, *hit_columns).dropDuplicates(["digest"]))
        for df in shard_hit_dfs
    )
    hits_by_digest = store(
        hits_df.groupBy("digest").agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in hit_columns)
        )
    )
    return flatten_struct(
        docs.select(F.struct("*").alias("row"), digest).join(
            hits_by_digest, "digest", "left"
        ),
        "row",
        *hit_columns,
    )


def _scan_shard(docs: DataFrame, shard: DataFrame, window: int) -> DataFrame:
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        _ShardMatcher(shard.collect(), window)
    )
    return with_text_annotations(
        docs,
        FINDINGS,
        lambda *chunk: broadcast_matcher.value.scan(*chunk),
        F.col("passages"),
        F.col("items"),
    )


class _ShardMatcher:
    """The suffix automaton of one benchmark shard, with the vocabulary used to encode texts as word ids."""

    def __init__(self, items: Sequence[Row], window: int):
        words = TokenizedTexts([bytes(item.text) for item in items], ALPHANUMERIC)
        hashes = words.hashes()
        vocabulary, word_ids = np.unique(hashes, return_inverse=True)
        self.item_ids = [item.item_id for item in items]
        self.vocabulary = HashIndex(vocabulary)
        self.pairs = HashIndex(
            np.unique(self._pair_hashes(hashes)[1:][np.diff(words.owners) == 0])
        )
        self.automaton = SuffixAutomaton(
            [sequence.tolist() for sequence in np.split(word_ids, words.bounds[1:-1])],
            window,
        )
        # Length of the shortest window containing each word. The last entry is for out-of-vocabulary words.
        self.shortest_window = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(
            self.shortest_window,
            word_ids,
            np.minimum(words.counts, window)[words.owners],
        )

    def scan(
        self,
        texts: list[bytes],
        earlier_passages: list[list | None],
        earlier_items: list[list | None],
    ) -> dict:
        """Return the `FINDINGS` columns for `texts`, merged with the matches from earlier shards."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        is_hit = np.zeros(len(words.starts), bool)
        items = [set(ids or ()) for ids in earlier_items]
        for offset, passages in zip(words.bounds, earlier_passages):
            for passage in passages or ():
                is_hit[
                    offset + passage["first_word"] : offset + passage["last_word"] + 1
                ] = True
        for offset, word_ids in self._stretches(words):
            for first, last, item_indices in self.automaton.occurrences(word_ids):
                is_hit[offset + first : offset + last + 1] = True
                items[words.owners[offset]].update(
                    self.item_ids[item_index] for item_index in item_indices
                )
        first = np.flatnonzero(is_hit & ~words.neighbours(is_hit, -1))
        last = np.flatnonzero(is_hit & ~words.neighbours(is_hit, 1))
        doc_offsets = words.bounds[words.owners[first]]
        return {
            "n_words": words.counts,
            "n_hit": np.bincount(words.owners[is_hit], minlength=len(texts)),
            "items": [sorted(ids - {None}) for ids in items],
            "passages": words.spans(
                first, last, first - doc_offsets, last - doc_offsets
            ),
        }

    def _stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, list[int]]]:
        """Yield the start offset and word ids of each segment long enough to contain a window.

        A match cannot span a bigram that appears in no benchmark item, so texts are split at those bigrams.
        """
        hashes = words.hashes()
        word_ids = self.vocabulary.find(hashes)
        is_boundary = (self.pairs.find(self._pair_hashes(hashes)) < 0) | (
            np.diff(words.owners, prepend=-1) > 0
        )
        starts = np.flatnonzero(is_boundary)
        lengths = np.diff(starts, append=len(hashes))
        is_candidate = lengths >= np.minimum.reduceat(
            self.shortest_window[word_ids], starts
        )
        for start, length in zip(
            starts[is_candidate].tolist(), lengths[is_candidate].tolist()
        ):
            yield start, word_ids[start : start + length].tolist()

    @staticmethod
    def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
        return splitmix64(np.roll(hashes, 1)) + hashes
