"""Compare graph algorithms with textbook reference implementations."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import make_df, records
from tripwright.operators.graphs import connected_components, page_rank, shortest_paths
from tripwright.schemas import LONG, build_schema


def make_edges_df(spark, edges, *value_columns):
    columns = ["source", "target", *value_columns]
    return make_df(
        spark,
        [dict(zip(columns, edge, strict=True)) for edge in edges],
        build_schema(**dict.fromkeys(columns, LONG)),
    )


def test_connected_components_of_long_chain_star_pair_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(999)]
    star = [(n, 2000) for n in range(2001, 2300)]
    edges = [*chain, *star, (-1, -2), (-2, -1), (5000, 5000)]
    nodes_by_component = defaultdict(list)
    for row in records(connected_components(make_edges_df(spark, edges)), "node"):
        nodes_by_component[row["component"]].append(row["node"])
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(range(1000)),
        list(range(2000, 2300)),
        [5000],
    ]


@pytest.mark.parametrize(("dead_ends", "steps"), [(8, 7), (0, 5)])
def test_page_rank_matches_power_iteration(spark, dead_ends, steps):
    rng, num_nodes = np.random.default_rng(0), 30
    ring = np.roll(np.eye(num_nodes, dtype=int), 9, axis=1)
    weights = ring + rng.integers(1, 4, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.08
    )
    weights[:dead_ends] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(steps):
        scores = 0.2 / num_nodes + 0.8 * scores @ transitions

    edges_df = make_edges_df(
        spark, [(i, j, weights[i, j]) for i, j in np.argwhere(weights)], "weight"
    )
    actual = records(page_rank(edges_df, steps, damping=0.8), "node")
    assert [row["score"] for row in actual] == pytest.approx(scores, rel=1e-12)
    assert [row["weight_in"] for row in actual] == list(weights.sum(axis=0))


def test_shortest_paths_match_dijkstra(spark):
    rng, origins = random.Random(0), [0, 50, 999]
    edges = [(n, n + 1, 1) for n in range(13)] + [(0, 13, 20), (0, 2, 2)]
    edges += [
        (rng.randrange(50, 110), rng.randrange(50, 110), rng.randint(1, 4))
        for _ in range(150)
    ]
    settled = {}
    queue = [(0, 0, origin) for origin in origins]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (cost, hops)
            for _, target, edge_cost in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))

    origins_df = make_df(
        spark, [{"node": origin} for origin in origins], build_schema(node=LONG)
    )
    result_df = shortest_paths(make_edges_df(spark, edges, "cost"), origins_df)
    assert {row.node: (row.cost, row.hops) for row in result_df.collect()} == settled
