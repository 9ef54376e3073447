"""Graph traversal to arbitrary depth by pointer jumping, in O(log depth) iterations.

Each iteration is materialized to shared storage, which truncates the lineage and limits the cost of
a lost executor to the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.frames import union_by_name
from ebbtide.session import materialize, materialize_and_count

# Number of pointer jumps per iteration; each appends one ancestor's path to a node's own.
JUMPS_PER_PASS = 3


def build_parent_links(pairs: DataFrame) -> DataFrame:
    """Convert (child, parent) pairs to the input of `traverse_to_roots`, keeping each child's lowest parent."""
    children = pairs.toDF("node", "parent")
    nodes = union_by_name([children, children.select(F.col("parent").alias("node"))])
    return nodes.groupBy("node").agg(
        F.min("parent").alias("parent"), F.lit(1).alias("steps")
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Like `traverse_to_roots`, but with correct depths when there are cycles. A cycle's root is its lowest node."""
    roots = traverse_to_roots(links)
    if roots.filter("reaches_loop").isEmpty():
        return roots
    # A path may wrap around a cycle and inflate its depth, so break each cycle at its root and recompute.
    acyclic_links = links.join(roots.filter("reaches_loop"), "node").withColumn(
        "parent", F.when(F.col("node") != F.col("root"), F.col("parent"))
    )
    recomputed_roots = traverse_to_roots(acyclic_links)
    return union_by_name(
        [
            roots.filter(~F.col("reaches_loop")),
            recomputed_roots.withColumn("reaches_loop", F.lit(True)),
        ]
    )


def traverse_to_roots(links: DataFrame) -> DataFrame:
    """Follow `parent` links and return each `node`'s `root`, `depth` and `reaches_loop` flag.

    `parent` must be an existing node, or null for a root, and each link adds its `steps` to the depth.
    Each iteration extends a node's path with that of the ancestor it has reached. Depths are valid
    only for nodes that do not reach a cycle.
    """
    is_root = F.col("parent").isNull()
    active_paths = links.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.when(is_root, 0).otherwise(F.col("steps")).cast("long").alias("depth"),
        F.col("parent").alias("lowest_passed"),
        is_root.alias("done"),
        F.lit(False).alias("reaches_loop"),
    )
    resolved_dfs = []
    while True:
        state, unresolved_count = materialize_and_count(active_paths, ~F.col("done"))
        all_paths = union_by_name([*resolved_dfs, state])
        if not unresolved_count:
            return all_paths.select("node", "root", "depth", "reaches_loop")
        resolved_dfs.append(state.filter("done"))
        ancestors = all_paths.select(
            F.col("node").alias("reached"), F.struct(*state.columns[1:]).alias("ahead")
        )
        active_paths = state.filter(~F.col("done"))
        for _ in range(JUMPS_PER_PASS):
            active_paths = _pointer_jump(active_paths, ancestors)


def _pointer_jump(paths: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Extend each node's path with the path of the ancestor at its end.

    If both paths have the same lowest node, that node was visited twice, so it is the lowest node of a cycle.
    """
    ancestor = F.col("ahead")
    min_visited = F.col("lowest_passed")
    is_done = F.col("done")
    closes_cycle = min_visited.eqNullSafe(ancestor.lowest_passed) & ~ancestor.done
    updated_cols = {
        "root": F.when(closes_cycle, min_visited).otherwise(ancestor.root),
        "depth": F.col("depth") + ancestor.depth,
        "lowest_passed": F.least(min_visited, ancestor.lowest_passed),
        "done": closes_cycle | ancestor.done,
        "reaches_loop": closes_cycle | ancestor.reaches_loop,
    }
    return paths.join(ancestors, F.col("root") == F.col("reached")).select(
        "node",
        *(
            F.when(is_done, F.col(name)).otherwise(value).alias(name)
            for name, value in updated_cols.items()
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with its lowest reachable node, as `component`.

    The lowest node of each component is omitted. Each iteration attaches every node to the tree of its
    lowest neighbour and contracts each tree to one node, at least halving the node count every two iterations.
    """
    components = edges.toDF("node", "component").filter(F.lit(False))
    while True:
        oriented_edges = edges.filter(edges[0] != edges[1]).select(
            F.greatest(*edges.columns), F.least(*edges.columns)
        )
        edges, edge_count = materialize_and_count(
            oriented_edges.toDF("higher", "lower").distinct()
        )
        if not edge_count:
            return materialize(components)
        trees = traverse_to_roots(build_parent_links(edges))
        node_mapping = trees.filter(F.col("depth") > 0).select(
            "node", F.col("root").alias("component")
        )
        components = union_by_name(
            [_relabel_nodes(components, "component", node_mapping), node_mapping]
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "higher", node_mapping), "lower", node_mapping
        )


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with the components they were merged into."""
    joined_df = df.join(node_mapping.toDF(column, "merged_into"), column, "left")
    return joined_df.withColumn(column, F.coalesce("merged_into", column)).select(
        df.columns
    )
