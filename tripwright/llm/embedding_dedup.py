"""Near-duplicate embedding detection using a random-projection forest.

Candidate pairs are never shuffled. Each pair is counted in the first leaf it shares, and a leaf emits only each
node's local edge count and component. Edges within a dense cluster of near-identical vectors (the ``crowd`` column)
are counted without pairwise comparison. The remaining pairs in a large leaf are compared in tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm import ragged
from tripwright.llm.crowds import find_crowds
from tripwright.llm.projection_forest import Forest, grow_forest
from tripwright.llm.samples import bounded_sample
from tripwright.llm.tasks import map_batches, materialise, materialise_with_metrics
from tripwright.llm.tiles import assign_blocks, explode_tiles
from tripwright.llm.vectors import clean_embeddings, scale_vectors, normalize_vectors
from tripwright.operators.graphs import connected_components
from tripwright.operators.keyed import skew_safe_join


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 256,
    spill: float = 0.3,
    sample_size: int = 20_000,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with a double-precision cosine similarity of at least ``threshold`` and find connected components.

    Returns one row per ``vec_id`` with ``n_links`` (the number of linked vectors), ``component_id`` (the smallest id
    in its component) and ``kept`` (true for that smallest id). There are no false positives. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability. The tree splits
    are fitted on at most ``sample_size`` vectors, but all vectors are indexed.

    Null, empty and zero vectors, and those with null or infinite components, have no links. Shorter vectors are
    zero-padded. Rows with a null id are dropped, duplicate ids count once, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and leaf_size >= 1):
        raise ValueError(
            "the threshold and the recall must lie between 0 and 1, and a leaf holds at least one vector"
        )
    cleaned = materialise(clean_embeddings(vectors))
    nonzero = cleaned.filter(F.exists("embedding", lambda component: component != 0))
    nodes = nonzero.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    nodes, metrics = materialise_with_metrics(
        nodes, rows="count(*)", width="max(size(embedding))"
    )
    if not metrics["rows"]:
        return cleaned.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept"
        )

    sample = (
        bounded_sample(nodes, "node", metrics["rows"], sample_size)
        .toArrow()
        .sort_by("node")
    )
    unit_vectors = normalize_vectors(sample["embedding"], metrics["width"])
    forest = grow_forest(
        unit_vectors, metrics["rows"], threshold, recall, leaf_size, spill, seed
    )
    edges = materialise(_find_edges(nodes, forest, threshold, block_size))
    components = connected_components(
        edges.filter("node != root")
        .select("node", "root")
        .distinct()
        .toDF("source", "target"),
        smallest=True,
    )
    node_stats = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    vector_nodes = skew_safe_join(cleaned, nodes, ["embedding"]).drop("embedding")
    return skew_safe_join(vector_nodes, node_stats, ["node"]).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "vec_id = component_id AS kept",
    )


def _find_edges(
    nodes: DataFrame, forest: Forest, threshold: float, block_size: int
) -> DataFrame:
    """Return each node's edge count and local component ``root`` per dense cluster or tile where it has new edges."""
    schema = f"embedding {dict(nodes.dtypes)['embedding']}, node long, copies long, leaves array<long>"
    routed = materialise(
        map_batches(nodes, partial(_route_to_leaves, forest=forest), schema)
    )
    width = len(forest.directions)
    clusters = find_crowds(routed, threshold, width, block_size)

    def compare_group(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, *(part.as_py() for part in key), width, threshold)

    tiles = _place_in_tiles(routed.join(clusters, "node", "left"), block_size).groupBy(
        "leaf", "low", "high"
    )
    tile_edges = tiles.applyInArrow(compare_group, "node long, links long, root long")
    return tile_edges.union(
        _count_dense_cluster_edges(
            clusters.join(routed.select("node", "copies"), "node")
        )
    )


def _count_dense_cluster_edges(members: DataFrame) -> DataFrame:
    totals = members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return skew_safe_join(members, totals, ["crowd"], "inner").selectExpr(
        "node", "size - copies AS links", "root"
    )


def _place_in_tiles(nodes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each node to its tiles. In an oversized leaf, the largest cluster is not compared with itself."""
    members = nodes.select("*", F.explode("leaves").alias("leaf"))
    cluster_sizes = members.groupBy("leaf", "crowd").agg(F.count("*").alias("size"))
    leaf_sizes = cluster_sizes.groupBy("leaf").agg(
        F.sum("size").alias("size"),
        F.expr("max(struct(IF(crowd IS NULL, 0, size) AS size, crowd)) AS largest"),
    )
    oversized = leaf_sizes.filter(F.col("size") > block_size).selectExpr(
        "leaf",
        "largest.crowd AS main",
        f"ceil((size - largest.size) / {block_size:d}) AS outer_blocks",
        f"ceil(largest.size / {block_size:d}) AS main_blocks",
    )
    joined = skew_safe_join(members, materialise(oversized), ["leaf"]).fillna(
        {"outer_blocks": 1, "main_blocks": 0}
    )
    block, partners = assign_blocks(
        F.expr("crowd = main"),
        F.xxhash64("node"),
        F.col("outer_blocks"),
        F.col("main_blocks"),
    )
    return joined.filter("outer_blocks > 0").select(
        *members.columns, block.alias("block"), explode_tiles(block, partners)
    )


def _route_to_leaves(batch: pa.RecordBatch, forest: Forest) -> Iterator[dict]:
    leaves = forest.leaves(
        normalize_vectors(batch["embedding"], len(forest.directions))
    )
    yield {
        **dict(zip(batch.column_names, batch.columns)),
        "leaves": ragged.to_arrow(*leaves),
    }


def _compare_tile(
    tile: pa.Table, leaf_id: int, low: int, high: int, width: int, threshold: float
) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    matrix, norms = scale_vectors(tile["embedding"], width)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_edge = (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    if tile["crowd"].null_count < len(tile):
        cluster_ids = tile["crowd"].fill_null(0).to_numpy()
        in_cluster = tile["crowd"].is_valid().to_numpy()
        is_edge &= (cluster_ids[left, None] != cluster_ids[right]) | ~(
            in_cluster[left, None] & in_cluster[right]
        )
    src, dst = np.nonzero(np.triu(is_edge, 1) if low == high else is_edge)
    src, dst = left[src], right[dst]
    if len(src):
        is_new = ~_shares_earlier_leaf(tile["leaves"], leaf_id)[src, dst]
        src, dst = src[is_new], dst[is_new]
    degrees = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = _find_component_roots(len(nodes), src, dst)
    linked = degrees > 0
    return pa.table(
        {
            "node": nodes[linked],
            "links": degrees[linked].astype(np.int64),
            "root": nodes[roots[linked]],
        }
    )


def _shares_earlier_leaf(leaves: pa.ChunkedArray, leaf_id: int) -> np.ndarray:
    """Return a mask of the row pairs that share a leaf with a smaller id, using one bitset of rows per leaf."""
    leaf_ids, bounds = ragged.from_arrow(leaves)
    rows = ragged.parent_indices(bounds)[leaf_ids < leaf_id]
    n_rows = len(bounds) - 1
    earlier_leaves, leaf_indices = np.unique(
        leaf_ids[leaf_ids < leaf_id], return_inverse=True
    )
    bitsets = np.zeros((len(earlier_leaves), (n_rows + 7) // 8), np.uint8)
    np.bitwise_or.at(
        bitsets, (leaf_indices, rows // 8), (128 >> rows % 8).astype(np.uint8)
    )
    shared = ragged.reduce_lists(
        np.bitwise_or,
        bitsets[leaf_indices],
        np.searchsorted(rows, np.arange(n_rows + 1)),
    )
    return np.unpackbits(shared, axis=1, count=n_rows).view(bool)


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component, using hooking and pointer jumping."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
