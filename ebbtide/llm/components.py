"""Connected components of the near-duplicate graph.

Near-duplicate edges form dense clusters, which a union-find within each task contracts to star graphs in one
pass. The shuffle rounds then only need to merge stars across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.runtime import configure_session, store
from ebbtide.session import get_shuffle_partitions

EDGE_SCHEMA = "node long, parent long"
# Shuffle partitions are sized for text, and edges are far smaller. Merging more edges per task takes fewer rounds.
PARTITIONS_PER_TASK = 16


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Contract the edges (left, right) to stars, linking each non-root node to the lowest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[roots]
    return pa.table({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def connected_components(pairs: DataFrame, links_at_once: int = 1_000_000) -> DataFrame:
    """Return one row per `node` connected to another, with the lowest node in its component as `component`.

    `pairs` is an edge list with two long columns. Each round unions the parents of every node and then applies
    pointer jumping, which halves long chains. Edges are contracted map-side, so a node with millions of edges
    shuffles only a few per task. Each task buffers about `links_at_once` edges regardless of its input size;
    this affects the number of rounds but never the result.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_star_batches(batches, links_at_once):
            yield from _contract_to_stars(chunk).to_batches()

    num_tasks = max(
        get_shuffle_partitions(configure_session(pairs.sparkSession))
        // PARTITIONS_PER_TASK,
        4,
    )
    edges = pairs.toDF("node", "parent")
    while True:
        edges_by_node = (
            edges.mapInArrow(contract_partition, EDGE_SCHEMA)
            .repartition("node")
            .coalesce(num_tasks)
        )
        forest = store(
            edges_by_node.sortWithinPartitions("node").mapInArrow(
                contract_partition, EDGE_SCHEMA
            )
        )
        nodes = store(_find_min_parents(forest).coalesce(num_tasks))
        if nodes.filter(~F.col("settled")).isEmpty():
            return nodes.drop("settled")
        grandparents = nodes.select(F.col("node").alias("parent"), "component")
        edges = forest.join(grandparents, "parent").select(
            "node", F.col("component").alias("parent")
        )


def _contract_to_stars(edges: pa.Table | pa.RecordBatch) -> pa.Table:
    return build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _iter_star_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Contract each batch to stars and yield the results in tables of about `chunk_size` edges.

    Each table starts with the last edge of the previous one, so the parents of a node that spans the boundary
    are still merged.
    """
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(_contract_to_stars(batch))
        num_edges += len(buffer[-1])
        if num_edges >= chunk_size:
            yield pa.concat_tables(buffer)
            buffer = [_contract_to_stars(batch[-1:])]
            num_edges = 0
    if num_edges:
        yield pa.concat_tables(buffer)


def _find_min_parents(forest: DataFrame) -> DataFrame:
    """Return each node's lowest parent, or itself if it has none. Roots and single-parent leaves are `settled`."""
    parent_row = F.struct(
        F.col("parent").alias("node"), F.lit(None).cast("long").alias("parent")
    )
    endpoints = forest.select(F.inline(F.array(F.struct("node", "parent"), parent_row)))
    is_leaf = (F.count("parent") == F.count("*")) & (F.min("parent") == F.max("parent"))
    return endpoints.groupBy("node").agg(
        F.coalesce(F.min("parent"), F.col("node")).alias("component"),
        ((F.count("parent") == 0) | is_leaf).alias("settled"),
    )
