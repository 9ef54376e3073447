"""Tests for root finding, cycle detection and connected components against plain Python implementations."""

import random

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.chains import build_plan_change_chains
from ebbtide.operators.graph import connected_components, find_roots
from tests.rows import make_billing, make_df, collect_rows


def walk_to_root(parents, node):
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    cycle_start = parents[path[-1]]
    root = path[-1] if cycle_start is None else min(path[path.index(cycle_start) :])
    return node, root, path.index(root), cycle_start is not None


def test_find_roots_handles_chains_cycles_and_paths_into_cycles(spark):
    rng = random.Random(0)
    ids, parents = iter(rng.sample(range(-2000, 2000), 1500)), {}
    for tail_len, cycle_len in [
        (1, 0),
        (300, 0),
        (0, 1),
        (0, 2),
        (5, 3),
        (0, 4),
        (0, 16),
        (3, 17),
        (90, 64),
        (200, 2),
    ]:
        nodes = [next(ids) for _ in range(tail_len + cycle_len)]
        parents |= dict(
            zip(nodes, [*nodes[1:], nodes[tail_len] if cycle_len else None])
        )
    for node in ids:
        parents[node] = rng.choice(list(parents))
    roots_df = find_roots(
        make_df(spark, "node long, parent long", parents.items()).withColumn(
            "steps", F.lit(1)
        )
    )
    assert collect_rows(roots_df) == sorted(
        walk_to_root(parents, node) for node in parents
    )


@pytest.mark.parametrize(
    "shape", ["sparse", "shuffled path", "star around the highest"]
)
def test_connected_components_are_labeled_by_minimum_node_id(spark, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(300), 300)
    edges = {
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(200)]
        + [(5, 5)],
        "shuffled path": list(zip(nodes, nodes[1:])),
        "star around the highest": [(299, node) for node in nodes] * 2,
    }[shape]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_rows(
            connected_components(make_df(spark, "one long, other long", edges))
        )
        == expected
    )


def test_long_interleaved_plan_change_chains_are_not_merged(strained):
    interleaved_df = strained.range(600).select(
        "id",
        F.lit(1),
        F.lit(1),
        F.lit("cancelled"),
        F.timestamp_seconds("id"),
        F.timestamp_seconds(F.col("id") + 2),
    )
    billing = make_billing(strained, [], accounts=[(1, "Reseller")])
    chains_df = build_plan_change_chains(
        billing.with_tables(subscriptions=billing.subscriptions.union(interleaved_df))
    )
    actual = collect_rows(
        chains_df, "subscription_id", "origin_subscription_id", "changes_before"
    )
    assert actual == [(key, key % 2, key // 2) for key in range(600)]
