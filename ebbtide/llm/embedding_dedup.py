"""Near-duplicate embedding detection with sorted random-hyperplane LSH (after Charikar, 2002).

Each pass sorts all vectors by an LSH key and compares each vector with a sliding window of its neighbors.
Pairs that reach the threshold are unioned across passes. Work is partitioned by rank in the sort order, so
every task gets the same number of vectors regardless of skew.

The number of passes is chosen so that a similar pair is likely to share a bucket (the vectors with the same
key prefix) at least once. If a bucket is larger than the window, all its pairs that are not yet connected are
compared in tiles. Skew therefore increases runtime, up to quadratically in bucket size, but does not lower recall.

A window cannot cover all neighbors of a vector in a large cluster, so links are then counted exactly within each
component. Core vectors, those within half the threshold angle of the centroid, all link to each other by the
triangle inequality and need no comparison. Only non-core vectors are compared with their whole component, in
tiles of bounded size.
"""

import math
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from ebbtide.llm.runtime import configure_session, store
from ebbtide.llm.spans import bind_once
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import Slices, skew_aware_join, running_sum

KEY_BITS = 64
WINDOWS_PER_BLOCK = 8
TILE_ROWS = 1024
RUN = ("length", "pass", "prefix")
# Each pass shuffles every vector, so this limits peak shuffle disk usage.
PASSES_PER_JOB = 3


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 512,
    recall: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors and return `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two rows link if the cosine similarity of their `embedding`s, in double precision, is at least `threshold`;
    there are no false positives. `component_id` is the lowest id in the row's connected component. Enough passes
    are run to find an isolated pair exactly at the threshold with probability `recall`, regardless of how the
    other vectors are distributed.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and vectors of
    different lengths never link. Each row is treated as a separate vector, even if its id is null or duplicated,
    and is kept if its id equals its `component_id`. Other columns are ignored. Empty input returns empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "The threshold must be in (0, 1], the recall in (0, 1), and the window at least 1"
        )
    configure_session(vectors.sparkSession)
    input_df = vectors.select("vec_id", "embedding")
    by_embedding = input_df.filter(_is_valid_vector(F.col("embedding"))).groupBy(
        "embedding"
    )
    counts_df = by_embedding.agg(
        F.min("vec_id").alias("lowest_id"), F.count("*").alias("copies")
    )
    distinct_df = store(counts_df.withColumn("node", F.monotonically_increasing_id()))
    n_vectors = distinct_df.count()
    n_passes = compute_num_passes(n_vectors, threshold, window, recall)
    keys_df = store(_compute_lsh_keys(distinct_df, n_passes, seed))
    ranked_df = store(distinct_df.join(_rank_by_lsh_key(keys_df, window), "node"))
    pass_batches = list(batched(range(n_passes), PASSES_PER_JOB))
    edges_df = union_by_name(
        store(_compare_windows(ranked_df, batch, window, threshold))
        for batch in pass_batches
    )
    components_df = connected_components(edges_df)
    oversized_df = store(
        _find_oversized_buckets(
            keys_df, components_df, _compute_bucket_bits(n_vectors, window), window
        )
    )
    if not oversized_df.isEmpty():
        bucket_edge_dfs = [
            store(
                _compare_within_buckets(
                    distinct_df, oversized_df, batch, window, threshold
                )
            )
            for batch in pass_batches
        ]
        if not union_by_name(bucket_edge_dfs).isEmpty():
            components_df = connected_components(
                union_by_name([components_df.toDF("node", "parent"), *bucket_edge_dfs])
            )
    link_counts_df = _count_neighbors(
        distinct_df.join(components_df, "node"), threshold
    )
    assignments_df = distinct_df.join(link_counts_df, "node", "left").select(
        "embedding",
        F.coalesce("n_links", F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "lowest_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return input_df.join(
        store(assignments_df.filter("n_links > 0")), "embedding", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_num_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed for a pair at the threshold to share a bucket with probability `recall`."""
    if n_vectors <= window + 1:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _compute_bucket_bits(
        n_vectors, window
    )
    return math.ceil(math.log(1 - recall) / math.log(1 - min(collision_prob, recall)))


def _compute_bucket_bits(n_vectors: int, window: int) -> int:
    """Return the key prefix length that splits uniformly distributed vectors into buckets of at most half a window."""
    return math.ceil(math.log2(2 * max(n_vectors / window, 1)))


def _is_valid_vector(vector: Column) -> Column:
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (_max_abs(vector) > 0) & (_max_abs(vector) < math.inf)


def _max_abs(vector: Column) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    """Normalize `vector` to unit length, rescaling first to avoid overflow. A zero vector yields all nulls."""

    def divide(values: Column, divisor: Column) -> Column:
        return bind_once(
            divisor,
            lambda bound_divisor: F.transform(
                values, lambda value: F.try_divide(value, bound_divisor)
            ),
        )

    return bind_once(
        divide(vector, _max_abs(vector)),
        lambda scaled: divide(scaled, F.sqrt(_dot(scaled, scaled))),
    )


def _to_normalized_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_lsh_keys(distinct_df: DataFrame, n_passes: int, seed: int) -> DataFrame:
    """Return the vector's `length`, random-hyperplane LSH `key` and `tie_break` hash for each `node` and `pass`."""

    @F.arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        keys = np.zeros((len(embeddings), n_passes), np.int64)
        lengths = pc.list_value_length(embeddings).to_numpy()
        for length in np.unique(lengths):
            hyperplanes = np.random.default_rng(
                [seed % 2**64, length]
            ).standard_normal((length, n_passes * KEY_BITS))
            sign_bits = (
                _to_normalized_matrix(embeddings.filter(lengths == length))
                @ hyperplanes
                > 0
            )
            keys[lengths == length] = np.packbits(sign_bits, axis=1).view(">i8")
        return pa.ListArray.from_arrays(
            n_passes * np.arange(len(keys) + 1), keys.ravel()
        )

    keyed_df = distinct_df.select(
        "*", F.posexplode(hash_embeddings("embedding")).alias("pass", "key")
    )
    tie_break = F.xxhash64("embedding", "pass").alias("tie_break")
    return keyed_df.select(
        "node", F.size("embedding").alias("length"), "pass", "key", tie_break
    )


def _rank_by_lsh_key(keys_df: DataFrame, window: int) -> DataFrame:
    """Return each `node`'s per-pass `ranks` among vectors of the same length. Only the keys are sorted."""
    slices = Slices.fit(
        keys_df, ["length", "pass"], F.col("key"), F.col("tie_break"), min_rows=window
    )
    ranked_df = slices.accumulate(keys_df, rank=running_sum(F.lit(1)))
    return ranked_df.groupBy("node").agg(
        F.collect_list(F.struct("pass", "rank")).alias("ranks")
    )


def _compare_windows(
    ranked_df: DataFrame, passes: tuple[int, ...], window: int, threshold: float
) -> DataFrame:
    """Return edges that connect all similar vectors at most `window` ranks apart in any of `passes`.

    Each block overlaps the previous one by a window, so no pair is missed at a block boundary.
    """

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        nodes = block["node"].to_numpy()
        matrix = _to_normalized_matrix(block["embedding"])
        edge_tables = []
        for start in range(0, len(nodes), window):
            left, right = np.nonzero(
                matrix[start : start + window] @ matrix[start : start + 2 * window].T
                >= threshold
            )
            in_window = (left < right) & (right <= left + window)
            edge_tables.append(
                build_star_edges(
                    nodes[start + left[in_window]], nodes[start + right[in_window]]
                )
            )
        return pa.concat_tables(edge_tables)

    block_rows = WINDOWS_PER_BLOCK * window
    block_ids = F.sequence(
        F.floor(F.col("rank") / block_rows),
        F.floor((F.col("rank") + window) / block_rows),
    )
    exploded_df = ranked_df.select(
        "node", "embedding", F.size("embedding").alias("length"), F.inline("ranks")
    )
    blocks_df = exploded_df.filter(F.col("pass").isin(*passes)).withColumn(
        "block", F.explode(block_ids)
    )
    return blocks_df.groupBy("length", "pass", "block").applyInArrow(
        compare_block, EDGE_SCHEMA
    )


def _find_oversized_buckets(
    keys_df: DataFrame, components_df: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return each `node` in a bucket that exceeds the window and spans several components, with its salted `part`.

    Each part is to be compared with the bucket's first `n_opposite` parts. The largest component occupies the last
    parts, which are not compared with each other, so a large cluster of near-duplicates avoids quadratic cost.
    """
    prefix = F.shiftright("key", KEY_BITS - prefix_bits).alias("prefix")
    component = F.coalesce("component", "node").alias("component")
    bucketed_df = keys_df.join(components_df, "node", "left").select(
        "node", "length", "pass", prefix, component
    )
    component_counts_df = bucketed_df.groupBy(*RUN, "component").count()
    buckets_df = component_counts_df.groupBy(*RUN).agg(
        F.sum("count").alias("size"),
        F.max(F.struct("count", "component")).alias("main"),
    )
    oversized_df = buckets_df.filter(
        (F.col("size") > window + 1) & (F.col("size") > F.col("main.count"))
    )
    part_rows = WINDOWS_PER_BLOCK * window
    n_main_parts = F.ceil(F.col("main.count") / part_rows)
    n_other_parts = F.ceil((F.col("size") - F.col("main.count")) / part_rows)
    in_main = F.col("component") == F.col("main.component")
    node_hash = F.xxhash64("node")
    part = F.when(in_main, n_other_parts + F.pmod(node_hash, n_main_parts)).otherwise(
        F.pmod(node_hash, n_other_parts)
    )
    n_opposite = F.when(in_main, n_other_parts).otherwise(n_other_parts + n_main_parts)
    members_df = skew_aware_join(bucketed_df, oversized_df, RUN, "inner")
    return members_df.select(
        *RUN, "node", "component", part.alias("part"), n_opposite.alias("n_opposite")
    )


def _compare_within_buckets(
    distinct_df: DataFrame,
    oversized_df: DataFrame,
    passes: tuple[int, ...],
    window: int,
    threshold: float,
) -> DataFrame:
    """Return edges that connect the components of similar vectors sharing an oversized bucket in any of `passes`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        rows, columns = (
            tile.filter(pc.equal(tile["part"], tile[axis]))
            for axis in ("row", "column")
        )
        row_components = rows["component"].to_numpy()
        column_components = columns["component"].to_numpy()
        if not (row_components.size and column_components.size):
            return build_star_edges(row_components[:0], column_components[:0])
        row_matrix = _to_normalized_matrix(rows["embedding"])
        column_matrix = _to_normalized_matrix(columns["embedding"])
        edge_tables = []
        for start in range(0, len(row_components), window):
            is_cross_component = (
                row_components[start : start + window, None] != column_components
            )
            left, right = np.nonzero(
                is_cross_component
                & (row_matrix[start : start + window] @ column_matrix.T >= threshold)
            )
            edge_tables.append(
                build_star_edges(row_components[start + left], column_components[right])
            )
        return pa.concat_tables(edge_tables)

    members_df = oversized_df.filter(F.col("pass").isin(*passes)).join(
        distinct_df.select("node", "embedding"), "node"
    )
    replicated_df = members_df.withColumn(
        "opposite", F.explode(F.sequence(F.lit(0), F.col("n_opposite") - 1))
    )
    tile_cols = F.least("part", "opposite").alias("row"), F.greatest(
        "part", "opposite"
    ).alias("column")
    tiles_df = replicated_df.select(*RUN, *tile_cols, "part", "component", "embedding")
    return tiles_df.groupBy(*RUN, "row", "column").applyInArrow(
        compare_tile, EDGE_SCHEMA
    )


def _count_neighbors(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return each `node`'s `component_id` and its exact `n_links` to the other rows in its component."""
    centroid = vector_to_array(
        Summarizer.sum(array_to_vector(_l2_normalize(F.col("embedding"))))
    )
    centroids_df = members_df.groupBy("component").agg(
        centroid.alias("centre"), F.min("lowest_id").alias("component_id")
    )
    centroid_similarity = _dot(
        _l2_normalize(F.col("embedding")), _l2_normalize(F.col("centre"))
    )
    in_core = F.coalesce(
        centroid_similarity > math.cos(math.acos(threshold) / 2) + 1e-9, F.lit(False)
    )
    members_df = store(
        skew_aware_join(members_df, centroids_df, ["component"])
        .withColumn("in_core", in_core)
        .drop("centre")
    )
    sizes_df = members_df.groupBy("component").agg(
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_rows"),
        F.ceil(F.count_if(~F.col("in_core")) / TILE_ROWS).alias("fringe_parts"),
        F.ceil(F.count("*") / TILE_ROWS).alias("parts"),
    )
    with_sizes_df = skew_aware_join(members_df, sizes_df, ["component"])
    core_counts_df = with_sizes_df.select(
        "node",
        "component_id",
        F.when(F.col("in_core"), F.col("core_rows")).alias("partners"),
    )
    by_node = union_by_name(
        [
            core_counts_df,
            _count_non_core_neighbors(
                with_sizes_df.filter("fringe_parts > 0"), threshold
            ),
        ]
    ).groupBy("node")
    return by_node.agg(
        F.min("component_id").alias("component_id"),
        (F.sum("partners") - 1).alias("n_links"),
    )


def _count_non_core_neighbors(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return partial neighbor counts (`partners`) per `node` over pairs with a non-core vector, self-pairs included."""

    def count_in_tile(tile: pa.Table) -> pa.Table:
        non_core = tile.filter(tile["as_fringe"])
        candidates = tile.filter(pc.invert(tile["as_fringe"]))
        adjacency = (
            non_core["node"].to_numpy()[:, None] == candidates["node"].to_numpy()
        )
        if adjacency.size:
            adjacency |= (
                _to_normalized_matrix(non_core["embedding"])
                @ _to_normalized_matrix(candidates["embedding"]).T
                >= threshold
            )
        core_counts = (
            non_core["copies"].to_numpy() @ adjacency * candidates["in_core"].to_numpy()
        )
        nodes = pa.concat_tables([non_core, candidates])["node"]
        return pa.table(
            {
                "node": nodes,
                "partners": np.concatenate(
                    [adjacency @ candidates["copies"].to_numpy(), core_counts]
                ),
            }
        )

    def hash_to_part(n_parts_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), n_parts_col)

    def explode_parts(n_parts_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n_parts_col) - 1))

    def assign_tiles(
        df: DataFrame, is_non_core_side: bool, row: Column, column: Column
    ) -> DataFrame:
        tile_cols = (
            F.lit(is_non_core_side).alias("as_fringe"),
            row.alias("row"),
            column.alias("column"),
        )
        return df.select(
            "component", "node", "embedding", "copies", "in_core", *tile_cols
        )

    non_core_df = assign_tiles(
        members_df.filter(~F.col("in_core")),
        True,
        hash_to_part("fringe_parts"),
        explode_parts("parts"),
    )
    tiles_df = non_core_df.union(
        assign_tiles(
            members_df, False, explode_parts("fringe_parts"), hash_to_part("parts")
        )
    )
    return tiles_df.groupBy("component", "row", "column").applyInArrow(
        count_in_tile, "node long, partners long"
    )
