"""Near-duplicate document detection with an exact Jaccard similarity join on word shingles.

Two lossless optimizations run before the `prefix_join`: documents with too many unique shingles to match
anything are filtered out, and identical shingle sets are deduplicated.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.prefix_join import (
    SKETCH_BITS,
    SimilarityConfig,
    cluster_similar_sets,
    similarity_self_join,
)
from ebbtide.llm.runtime import (
    with_text_annotations,
    store,
    text_or_empty,
    flatten_struct,
)
from ebbtide.llm.words import NON_SPACE, TokenizedTexts
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import skew_aware_join

# The prefilter samples this multiple of the fraction of shingles by which similar documents may differ.
PREFILTER_MARGIN = 1.6


class SimilarPairs(NamedTuple):
    """Result of the similarity join. Documents with identical shingle sets are represented by their lowest id.

    Attributes:
        pairs: `doc_id_1`, `doc_id_2` and the `jaccard` similarity of each matching pair of distinct sets.
        membership: Each row's `doc_id` and the `representative_id` that identifies it in `pairs`.
    """

    pairs: DataFrame
    membership: DataFrame


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size` and a `kept` flag for each row.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    width has one shingle; a text that is null or has no words has none and matches nothing. Texts are compared
    by 64-bit hashes of their shingles and are never truncated.

    `component_id` is the lowest id in the connected component, and one row with that id is kept. Each row is
    treated as a separate document, even if its id is null or duplicated; a component with only null ids has a
    null id. Other columns are ignored. Empty input returns empty output.
    """
    return _assign_components(docs, similarity).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated, even if the text is empty.
    """
    kept_keys_df = _assign_components(docs, similarity).filter("kept").select("row_key")
    kept_rows_df = docs.select(_row_key(), "doc_id", F.struct("*").alias("row")).join(
        kept_keys_df, "row_key", "left_semi"
    )
    return flatten_struct(kept_rows_df.dropDuplicates(["row_key", "doc_id"]), "row")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return the pairs of similar documents, using the same matching rules as `find_near_duplicates`.

    Cost scales with the number of pairs: n distinct near-duplicates of one text produce O(n^2) pairs.
    """
    rows_df, sets_df = _build_rows_and_sets(docs, similarity)
    ids_df = sets_df.select("node", "representative_id")
    matches_df = (
        similarity_self_join(sets_df, similarity)
        .join(ids_df.toDF("node", "a"), "node")
        .join(ids_df.toDF("other", "b"), "other")
    )
    pairs_df = matches_df.select(
        F.least("a", "b").alias("doc_id_1"),
        F.greatest("a", "b").alias("doc_id_2"),
        "jaccard",
    )
    candidates_df = rows_df.join(
        sets_df.select("fingerprint", "representative_id"), "fingerprint"
    )
    pruned_df = rows_df.filter(F.isnull("fingerprint")).withColumn(
        "representative_id", F.col("doc_id")
    )
    return SimilarPairs(
        pairs_df,
        union_by_name([candidates_df, pruned_df]).select("doc_id", "representative_id"),
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", text_or_empty()).alias("row_key")


def _build_rows_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize all rows with their prefilter results, and the distinct shingle sets of the candidates."""
    rows_df = store(
        _prefilter_candidates(docs.select("doc_id", "text", _row_key()), similarity)
    )
    by_fingerprint = rows_df.filter(F.isnotnull("fingerprint")).groupBy(
        "fingerprint", "size"
    )
    content_cols = (F.first(name).alias(name) for name in ("shingles", "sketch"))
    return rows_df, store(
        by_fingerprint.agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("representative_id"),
            *content_cols,
        )
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows_df, sets_df = _build_rows_and_sets(docs, similarity)
    clustered_df = sets_df.join(
        cluster_similar_sets(sets_df, similarity), "node", "left"
    )
    set_components_df = clustered_df.select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    members_df = store(
        rows_df.join(set_components_df, "fingerprint").select(
            "doc_id", "row_key", "node", "size", "component"
        )
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key", "node")
    components_df = members_df.groupBy("component").agg(
        F.min(sort_key).alias("eldest"), F.count("*").alias("members")
    )
    return union_by_name(
        [
            skew_aware_join(members_df, components_df, ["component"]),
            rows_df.filter(F.isnull("fingerprint")),
        ]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("eldest.doc_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        (F.coalesce("eldest.node", "node") == F.col("node")).alias("kept"),
        "row_key",
    )


def _with_shingles(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Add the `shingles` whose hashes fall in the lowest `sample_fraction` of the hash space, and their `sketch`."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def compute_shingles(texts: list[bytes]) -> dict:
        hashes, offsets = TokenizedTexts(texts, NON_SPACE).shingles(width)
        sampled_indices = np.flatnonzero(hashes <= max_hash)
        hashes = hashes[sampled_indices].view(np.int64)
        offsets = np.searchsorted(sampled_indices, offsets)
        bit_indices = np.repeat(
            SKETCH_BITS * np.arange(len(texts)), np.diff(offsets)
        ) + (hashes & SKETCH_BITS - 1)
        sketches = np.packbits(
            np.bincount(bit_indices, minlength=SKETCH_BITS * len(texts)) & 1
        ).view(np.int64)
        return {
            "shingles": pa.ListArray.from_arrays(offsets, hashes),
            "sketch": list(sketches.reshape(len(texts), -1)),
        }

    return with_text_annotations(
        docs, "shingles array<long>, sketch array<long>", compute_shingles
    )


def _prefilter_candidates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `node` id and `size`, plus its `fingerprint`, `shingles` and `sketch` if it is a candidate.

    A shingle unique to one row cannot contribute to any overlap. Counting unique shingles in a sample of the hash
    space is enough to prove that most documents cannot reach the minimum overlap. All others remain candidates.
    """
    sampled_df = _with_shingles(
        docs, similarity.width, PREFILTER_MARGIN * (1 - similarity.threshold)
    )
    by_shingle = sampled_df.select(
        "row_key", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles_df = by_shingle.agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("rows")
    ).filter("rows = 1")
    unique_counts_df = store(
        unique_shingles_df.groupBy("row_key").agg(F.count("*").alias("own"))
    )
    size = F.size("shingles").cast("long")
    is_candidate = (size > 0) & (
        size - F.coalesce("own", F.lit(0)) >= similarity.least_overlap(size)
    )
    fingerprint = F.struct(
        F.xxhash64("shingles").alias("low"), F.xxhash64(size, "shingles").alias("high")
    )
    return _with_shingles(
        docs.join(unique_counts_df, "row_key", "left"), similarity.width
    ).select(
        "doc_id",
        "row_key",
        F.monotonically_increasing_id().alias("node"),
        size.alias("size"),
        F.when(is_candidate, fingerprint).alias("fingerprint"),
        *(
            F.when(is_candidate, F.col(name)).alias(name)
            for name in ("shingles", "sketch")
        ),
    )
