"""Exact top-k search by integer inner product over a distributed M-tree.

The root of the tree is a small directory of pivots with covering radii. Each pivot's vectors are partitioned into
shards of bounded size, each a tree of pages that a single task builds and searches. A query first searches its home
shard, one of the shards of its nearest pivot. The k-th score found there is a lower bound (``floor``) used to prune
the remaining shards and the pages within them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm import ragged
from tripwright.llm.metric_tree import (
    NO_SCORE,
    Page,
    Sphere,
    best_first_search,
    bulk_load,
)
from tripwright.llm.samples import bounded_sample
from tripwright.llm.tasks import (
    map_batches,
    slice_by_size,
    materialise,
    materialise_with_metrics,
)
from tripwright.llm.vectors import clean_embeddings
from tripwright.llm.words import mix64
from tripwright.operators.keyed import skew_safe_join, top_n_per_key

MAX_PIVOTS = 4096

_DISTANCES_PER_BATCH = 1 << 20
_SQUARED_NORM_SQL = (
    "aggregate(vector, 0D, (total, component) -> total + pow(component, 2))"
)
_PAGE_SCHEMA = (
    "shard long, page long, vec_ids array<long>, vectors array<long>, parent_distances array<double>, "
    "radii array<double>, children array<long>"
)


@dataclass(frozen=True)
class PivotDirectory:
    """Root of the M-tree: the ``pivots``, their covering ``radii``, and the range of shard ids for each pivot."""

    sphere: Sphere
    pivots: np.ndarray
    radii: np.ndarray
    shard_bounds: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """A pivot directory and a materialised DataFrame with one row per tree page."""

    directory: PivotDirectory
    pages: DataFrame


def quantise(vectors: DataFrame, scale: float = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantised to an integer ``vector`` as floor(scale * x).

    Drops rows with a missing id or vector, or with a null or infinite component, and deduplicates by id.
    """
    quantised = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return (
        clean_embeddings(vectors)
        .filter("embedding IS NOT NULL")
        .select("vec_id", quantised.alias("vector"))
    )


def build_index(
    vectors: DataFrame, page_size: int = 64, shard_size: int = 16_384
) -> VectorIndex:
    """Build an index over the output of :func:`quantise`, sampling at most ``MAX_PIVOTS`` vectors as pivots.

    Shorter vectors are zero-padded. Raises ``ValueError`` if a norm is so large that scores could overflow 64 bits.
    """
    vectors, metrics = _materialise_and_validate(vectors)
    sphere = Sphere(float(metrics["longest"]))
    dim = max(metrics["width"], 1)
    num_tasks = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        metrics["rows"] // page_size,
    )
    num_pivots = min(max(2 * metrics["rows"] // shard_size, num_tasks, 1), MAX_PIVOTS)
    sample = (
        bounded_sample(vectors, "vec_id", metrics["rows"], num_pivots)
        .toArrow()
        .sort_by("vec_id")
    )
    pivots = ragged.to_matrix(sample["vector"], dim, np.int64)

    def assign_pivots(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slice_by_size(
            np.full(len(batch), len(pivots)), _DISTANCES_PER_BATCH
        ):
            distances = sphere.between(
                ragged.to_matrix(batch["vector"][rows], dim, np.int64), pivots
            )
            nearest = {
                "pivot": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
            }
            yield {
                "vec_id": batch["vec_id"][rows],
                "vector": batch["vector"][rows],
                **nearest,
            }

    def build_pages(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        matrix = ragged.to_matrix(shard["vector"], dim, np.int64)
        pages = bulk_load(
            sphere,
            shard["vec_id"].to_numpy(),
            matrix,
            shard["distance"].to_numpy(),
            page_size,
        )
        fields = {
            name: [values.ravel() for values in column]
            for name, column in zip(Page._fields, zip(*pages))
        }
        return pa.table(
            {
                "shard": [shard["shard"][0].as_py()] * len(pages),
                "page": range(len(pages)),
                **fields,
            }
        )

    assigned = materialise(
        map_batches(
            vectors,
            assign_pivots,
            "vec_id long, vector array<long>, pivot long, distance double",
        )
    )
    radii = np.zeros(len(pivots))
    shard_counts = np.zeros(len(pivots), np.int64)
    for pivot, size, radius in (
        assigned.groupBy("pivot").agg(F.count("*"), F.max("distance")).collect()
    ):
        radii[pivot], shard_counts[pivot] = radius, -(-size // shard_size)
    directory = PivotDirectory(
        sphere, pivots, radii, ragged.bounds_from_lengths(shard_counts)
    )
    offsets = F.lit(directory.shard_bounds)
    pivot = F.col("pivot").cast("int")
    shard = offsets[pivot] + F.pmod(
        F.xxhash64("vec_id"), offsets[pivot + 1] - offsets[pivot]
    )
    return VectorIndex(
        directory,
        materialise(
            assigned.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(build_pages, _PAGE_SCHEMA)
        ),
    )


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_size: int = 4096,
) -> DataFrame:
    """Find the ``k`` indexed vectors with the highest inner product for each query, or all if there are fewer.

    ``queries`` is the output of :func:`quantise`. Returns ``query_id``, a one-based ``rank``, ``vec_id`` and
    ``score``, with ties broken by ascending id. ``skip_own_id`` excludes the vector with the same id as the query.
    Each task holds one shard and about ``block_size`` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    directory = index.directory
    queries, _ = _materialise_and_validate(
        queries.withColumn("vector", F.slice("vector", 1, directory.pivots.shape[1]))
    )

    def search_block(pages: pa.Table, shard_queries: pa.Table) -> pa.Table:
        return _search_shard(pages, shard_queries, directory, k, skip_own_id)

    def route_and_search(queries_with_floor: DataFrame, at_home: bool) -> DataFrame:
        route = partial(_route_queries, directory=directory, at_home=at_home)
        routed = materialise(
            map_batches(
                queries_with_floor,
                route,
                "vec_id long, vector array<long>, floor long, shards array<long>",
            )
        )
        probes = routed.select(
            "vec_id", "vector", "floor", F.explode("shards").alias("shard")
        )
        block_counts = materialise(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / block_size).alias("blocks")
            )
        )
        probes = skew_safe_join(probes, block_counts, ["shard"], "inner").selectExpr(
            "*", "pmod(xxhash64(vec_id), blocks) AS block"
        )
        pages = skew_safe_join(
            index.pages, block_counts.toDF("shard", "wanted"), ["shard"], "inner"
        )
        pages = pages.withColumn("block", F.expr("explode(sequence(0L, wanted - 1))"))
        cogrouped = pages.groupBy("shard", "block").cogroup(
            probes.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_block, "query_id long, vec_id long, score long"
        )

    home_hits = materialise(
        route_and_search(
            queries.withColumn("floor", F.lit(None).cast("long")), at_home=True
        )
    )
    score_floors = (
        home_hits.groupBy("query_id")
        .agg(F.when(F.count("*") == k, F.min("score")))
        .toDF("vec_id", "floor")
    )
    other_hits = route_and_search(
        queries.join(score_floors, "vec_id", "left"), at_home=False
    )
    top_hits = top_n_per_key(
        home_hits.union(other_hits), ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _materialise_and_validate(vectors: DataFrame) -> tuple[DataFrame, dict]:
    with_norms = vectors.selectExpr(
        "vec_id", "vector", f"{_SQUARED_NORM_SQL} AS squared_length"
    )
    materialised, metrics = materialise_with_metrics(
        with_norms,
        rows="count(*)",
        width="max(size(vector))",
        longest="max(squared_length)",
    )
    if metrics["longest"] >= 2.0**62:
        raise ValueError(
            "the vectors are too long for 64-bit scores; quantise them with a smaller scale"
        )
    return materialised.drop("squared_length"), metrics


def _route_queries(
    batch: pa.RecordBatch, directory: PivotDirectory, at_home: bool
) -> Iterator[dict]:
    """Route each query to its home shard if ``at_home``, or else to all other shards its score floor cannot prune."""
    sphere = directory.sphere
    offsets = directory.shard_bounds
    for rows in (
        slice_by_size(np.full(len(batch), offsets[-1]), _DISTANCES_PER_BATCH)
        if offsets[-1]
        else ()
    ):
        ids = batch["vec_id"][rows]
        vectors = batch["vector"][rows]
        score_floors = batch["floor"][rows].fill_null(NO_SCORE)
        queries = ragged.to_matrix(vectors, directory.pivots.shape[1], np.int64)
        distances = sphere.away(queries, sphere.scores(queries, directory.pivots))
        nearest = np.where(np.diff(offsets) > 0, distances, np.inf).argmin(axis=1)
        home_shards = (
            offsets[nearest]
            + mix64(ids.to_numpy().view(np.uint64)).view(np.int64)
            % np.diff(offsets)[nearest]
        )
        probe_mask = np.arange(offsets[-1]) == home_shards[:, None]
        if not at_home:
            within_radius = (
                distances - directory.radii
                <= sphere.reach(queries, score_floors.to_numpy())[:, None]
            )
            probe_mask = within_radius[:, ragged.parent_indices(offsets)] & ~probe_mask
        shards = ragged.to_arrow(
            np.nonzero(probe_mask)[1].copy(),
            ragged.bounds_from_lengths(probe_mask.sum(axis=1)),
        )
        yield {
            "vec_id": ids,
            "vector": vectors,
            "floor": score_floors,
            "shards": shards,
        }


def _search_shard(
    shard_pages: pa.Table,
    shard_queries: pa.Table,
    directory: PivotDirectory,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    sphere = directory.sphere
    dim = directory.pivots.shape[1]
    shard_pages = shard_pages.sort_by("page")
    columns = (
        np.split(values, offsets[1:-1])
        for values, offsets in map(ragged.from_arrow, shard_pages.select(Page._fields))
    )
    pages = [
        Page(ids, vectors.reshape(-1, dim), *rest)
        for ids, vectors, *rest in zip(*columns)
    ]
    pivot = (
        np.searchsorted(
            directory.shard_bounds, shard_pages["shard"][0].as_py(), side="right"
        )
        - 1
    )
    ids = shard_queries["vec_id"].to_numpy()
    queries = ragged.to_matrix(shard_queries["vector"], dim, np.int64)
    root_distances = sphere.away(
        queries, sphere.scores(queries, directory.pivots[[pivot]])
    )[:, 0]
    hits = best_first_search(
        sphere,
        pages,
        queries,
        root_distances,
        shard_queries["floor"].to_numpy(),
        ids if skip_own_id else None,
        k,
    )
    has_score = hits.scores != NO_SCORE
    query_ids = ids[has_score.nonzero()[0]]
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": hits.vec_ids[has_score],
            "score": hits.scores[has_score],
        }
    )
