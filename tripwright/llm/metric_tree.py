"""Bulk loading and best-first search of an M-tree (Ciaccia, Patella and Zezula, 1997) within a single task."""

import heapq
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Sphere:
    """A metric space that reduces maximum inner product search to nearest-neighbour search.

    An extra coordinate maps every indexed vector onto a sphere with the given ``squared_radius``. That coordinate is
    0 for queries, so the squared distance from a query to a vector is a constant minus twice their inner product.
    """

    squared_radius: float

    def scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact inner products of integer vectors, using floating point when no rounding can occur."""
        if _squared_norms(queries).max(initial=0) * self.squared_radius < 2.0**104:
            return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
        return queries @ vectors.T

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise distances between indexed vectors."""
        extra_coords = (
            np.sqrt(np.maximum(self.squared_radius - _squared_norms(side), 0))
            for side in (left, right)
        )
        products = left.astype(float) @ right.astype(float).T + np.outer(*extra_coords)
        return np.sqrt(np.maximum(2 * (self.squared_radius - products), 0))

    def away(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's row of ``scores`` to distances."""
        return np.sqrt(
            np.maximum(
                (_squared_norms(queries) + self.squared_radius)[:, None] - 2.0 * scores,
                0,
            )
        )

    def reach(self, queries: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
        """Return the search radius beyond which scores fall below each query's cutoff, with a rounding tolerance."""
        return self.away(queries, cutoffs[:, None])[:, 0] + 1e-5 * np.sqrt(
            _squared_norms(queries) + self.squared_radius
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    floats = vectors.astype(float)
    return np.einsum("ij,ij->i", floats, floats)


class Page(NamedTuple):
    """The entries of a tree node, each with its distance to the parent routing entry.

    In an internal page, each entry has a child page whose subtree lies within the entry's covering radius. In a leaf
    page, there are no children and the radii are 0.
    """

    vec_ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def bulk_load(
    sphere: Sphere,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    root_dists: np.ndarray,
    page_size: int,
) -> list[Page]:
    """Partition vectors around sampled pivots until each partition fits in a page. Page 0 is the root."""
    rng = np.random.default_rng(0)
    queue = [(np.arange(len(vectors)), root_dists)]
    pages = []
    for members, parent_dists in queue:
        if len(members) <= page_size:
            pages.append(
                Page(
                    vec_ids[members],
                    vectors[members],
                    parent_dists,
                    np.zeros(len(members)),
                    np.arange(0),
                )
            )
            continue
        pivots = rng.choice(
            len(members),
            min(page_size, -(-2 * len(members) // page_size)),
            replace=False,
        )
        dists = sphere.between(vectors[members], vectors[members[pivots]])
        nearest = dists.argmin(axis=1)
        if (nearest == nearest[0]).all():
            # Distance cannot separate identical vectors, so assign them round-robin.
            nearest = np.arange(len(members)) % len(pivots)
        used_pivots = np.unique(nearest)
        partitions = [
            (members[nearest == pivot], dists[nearest == pivot, pivot])
            for pivot in used_pivots
        ]
        entries = members[pivots[used_pivots]]
        radii = np.array([pivot_dists.max() for _, pivot_dists in partitions])
        children = len(queue) + np.arange(len(used_pivots))
        pages.append(
            Page(
                vec_ids[entries],
                vectors[entries],
                parent_dists[pivots[used_pivots]],
                radii,
                children,
            )
        )
        queue.extend(partitions)
    return pages


class SearchResult(NamedTuple):
    """The top ``scores`` and their ``vec_ids`` per query, and the total number of inner products ``computed``."""

    scores: np.ndarray
    vec_ids: np.ndarray
    computed: int


def best_first_search(
    sphere: Sphere,
    pages: list[Page],
    queries: np.ndarray,
    root_dists: np.ndarray,
    cutoffs: np.ndarray,
    excluded_ids: np.ndarray | None,
    k: int,
) -> SearchResult:
    """Return each query's top ``k`` scores at or above its cutoff, padded with ``NO_SCORE``.

    Ties are broken by the smaller id. Pages are visited in order of their distance lower bound, each once for all
    queries whose results may still improve.
    """
    best_scores = np.full((len(queries), k), NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    cutoffs, search_radii, n_computed = (
        cutoffs.copy(),
        sphere.reach(queries, cutoffs),
        0,
    )
    queue = [(0.0, 0, np.arange(len(queries)), root_dists)]
    while queue:
        _, page_index, active, parent_dists = heapq.heappop(queue)
        page = pages[page_index]
        # Apply the triangle inequality to the stored distances to prune entries before scoring their vectors.
        is_candidate = (
            np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
            <= search_radii[active, None]
        )
        active = active[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        scores = sphere.scores(queries[active], page.vectors[entries])
        n_computed += scores.size
        if len(page.children):
            for entry, dists in zip(entries, sphere.away(queries[active], scores).T):
                lower_bounds = dists - page.radii[entry]
                if (near := lower_bounds <= search_radii[active]).any():
                    heapq.heappush(
                        queue,
                        (
                            lower_bounds[near].min(),
                            page.children[entry],
                            active[near],
                            dists[near],
                        ),
                    )
            continue
        is_match = scores >= cutoffs[active, None]
        if excluded_ids is not None:
            is_match &= excluded_ids[active, None] != page.vec_ids[entries]
        has_match = is_match.any(axis=1)
        active = active[has_match]
        scores = np.where(is_match, scores, NO_SCORE)[has_match]
        ids = np.hstack(
            [best_ids[active], np.broadcast_to(page.vec_ids[entries], scores.shape)]
        )
        scores = np.hstack([best_scores[active], scores])
        order = np.lexsort((ids, ~scores))[:, :k]
        best_scores[active], best_ids[active] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(ids, order, 1)
        cutoffs[active] = np.maximum(cutoffs[active], best_scores[active, -1])
        search_radii[active] = sphere.reach(queries[active], cutoffs[active])
    return SearchResult(best_scores, best_ids, n_computed)
