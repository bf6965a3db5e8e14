"""Iterative, join-based graph algorithms on an edge table with ``source`` and ``target`` columns.

Each hop is one join and one aggregation that references the previous hop exactly once, so several hops run as a
single query. Every few hops, the result is checkpointed to shared scratch storage, which truncates the lineage and
bounds recomputation after an executor failure. Each checkpoint replaces the previous one.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.keyed import skew_safe_join
from tripwright.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metric,
)

HOPS_PER_QUERY = 5


def _aggregate_messages(
    edges: DataFrame, nodes: DataFrame, agg_expr: str, only_if: str = "true"
) -> DataFrame:
    """Send the values of each ``node`` along its outgoing edges and aggregate them per target with ``agg_expr``."""
    messages = skew_safe_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], "inner", only_if
    )
    return messages.groupBy(F.expr("target AS node")).agg(F.expr(agg_expr))


def connected_components(edges: DataFrame, smallest: bool = False) -> DataFrame:
    """Label each ``node`` in ``edges`` with its connected ``component``.

    The label is an arbitrary node of the component, or its minimum node if ``smallest`` is set.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node is mapped to the node with the lowest
    hash within a few hops, and the resulting self-loops are dropped. Each iteration shrinks the graph by a constant
    factor regardless of topology, so even a long chain converges in a logarithmic number of iterations.
    """
    bidirectional_expr = "stack(2, source, target, target, source) AS (source, target)"
    state, mappings = IterationState(), []
    edges, _ = state.advance(edges.selectExpr(bidirectional_expr))
    for step in count():
        source, target = (
            f"struct(xxhash64({step}, {endpoint}) AS rank, {endpoint} AS node)"
            for endpoint in ("source", "target")
        )
        min_ranks = edges.groupBy(F.expr("target AS node")).agg(
            F.expr(f"min(least({source}, {target})) AS lowest")
        )
        for _ in range(HOPS_PER_QUERY - 1):
            min_ranks = _aggregate_messages(
                edges, min_ranks, f"min(least(lowest, {target})) AS lowest"
            )
        mappings.append(
            materialize(min_ranks.selectExpr("node", "lowest.node AS component"))
        )
        for endpoint in ("source", "target"):
            edges = skew_safe_join(
                edges,
                mappings[-1].toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                "inner",
            )
        contracted = (
            edges.filter("new_source != new_target")
            .select("new_source", "new_target")
            .toDF("source", "target")
        )
        edges, edge_count = state.advance(contracted.distinct())
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        merged = skew_safe_join(
            mapping, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    if not smallest:
        return labels
    min_nodes = labels.groupBy("component").agg(F.expr("min(node) AS least"))
    return materialize(
        skew_safe_join(labels, min_nodes, ["component"], "inner").selectExpr(
            "node", "least AS component"
        )
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank ``score``, ``weight_out`` and ``weight_in`` per ``node`` after a fixed number of iterations.

    A node distributes its score over its outgoing edges in proportion to their ``weight``. A dangling node (one
    with no outgoing edges) distributes it over all nodes.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(leaving) AS weight_out"), F.expr("sum(arriving) AS weight_in")
    )
    nodes, node_count = materialize_with_metric(degrees, "greatest(count(*), 1)")

    # Each score is the sum of incoming contributions plus a base score shared by all nodes. A virtual null node
    # holds the base score: it collects from dangling nodes and contributes along every edge. This avoids a global
    # aggregation in each iteration.
    joined = skew_safe_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    normalized_edges = joined.selectExpr(
        "source", "target", f"{damping}D * weight / weight_out AS share"
    ).union(
        nodes.selectExpr(
            "node", "NULL", f"IF(weight_out = 0, {damping / node_count}D, 0)"
        )
    )
    base_edges = (
        normalized_edges.groupBy("target")
        .agg(F.expr("sum(share) AS share"))
        .selectExpr("NULL", "target", "share")
    )
    transitions = materialize(normalized_edges.filter("share > 0").union(base_edges))

    scores = transitions.filter("source IS NULL AND target IS NULL").selectExpr(
        "source AS node", f"{1 / node_count}D AS amount"
    )
    state = IterationState()
    for step in range(1, iterations + 1):
        scores = _aggregate_messages(
            transitions,
            scores,
            f"sum(share * amount) + IF(target IS NULL, {(1 - damping) / node_count}D, 0) AS amount",
        )
        if step % HOPS_PER_QUERY == 0 and step < iterations:
            scores, _ = state.advance(scores)
    scores, base_score = state.advance(
        scores, "coalesce(sum(IF(node IS NULL, amount, 0)), 0)"
    )
    return nodes.join(scores, "node", "left").selectExpr(
        *nodes.columns, f"coalesce(amount, 0) + {base_score}D AS score"
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable node's minimum ``cost`` from any origin ``node``, and the fewest ``hops`` at that cost.

    Uses Bellman-Ford and requires positive integer costs. Only nodes whose path just improved relax their outgoing
    edges, and every node retains its current path through a zero-cost self-loop.
    """
    self_loops = (
        edges.select("target")
        .union(origins.select("node"))
        .distinct()
        .selectExpr("target", "target", "0L", "0")
    )
    all_edges = materialize(
        edges.selectExpr("source", "target", "cost", "1 AS moved").union(self_loops)
    )
    # Ties resolve to the self-loop, so a path is flagged as moved only on a strict improvement.
    min_path_expr = "min(struct(path.cost + cost AS cost, path.hops + moved AS hops, moved)) AS path"
    paths = origins.selectExpr(
        "node", "struct(0L AS cost, 0 AS hops, 1 AS moved) AS path"
    )
    improved = True
    state = IterationState()
    while improved:
        for _ in range(HOPS_PER_QUERY):
            paths = _aggregate_messages(
                all_edges, paths, min_path_expr, only_if="moved = 0 OR path.moved = 1"
            )
        paths, improved = state.advance(paths, "sum(path.moved)")
    return paths.select("node", "path.cost", "path.hops")
