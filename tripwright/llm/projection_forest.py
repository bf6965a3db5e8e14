"""A forest of random-projection trees with overlapping splits (Dasgupta and Freund, 2008; Liu et al., 2004)."""

from dataclasses import dataclass

import numpy as np

from tripwright.llm import ragged
from tripwright.llm.vectors import half_angle_cosine
from tripwright.llm.words import mix64

_LEAF = -1
_NUM_DIRECTIONS = 256
_NUM_PROBES = 1000
# Recall is also checked against brute-force ground truth. These cap the number of pairs and sample vectors used.
_KNOWN_LINKS, _KNOWN_VECTORS = 10_000, 2000
_ROWS_PER_BATCH = 512
# Candidate split points, as quantiles of a node's projections.
_SPLIT_QUANTILES = np.array([0.5, 0.45, 0.55, 0.4, 0.6, 0.3, 0.7])
# A node that would spill more than this fraction to both children is too dense to split and becomes a large leaf.
_MAX_SPILL_FRACTION = 0.3
_MIN_NODE_SAMPLE = 64


@dataclass(frozen=True)
class Forest:
    """Spill trees over unit vectors. A vector goes to one child, or to both if within ``margin`` of the split."""

    directions: np.ndarray
    margin: float
    roots: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's leaf ids (hashes of the root-to-leaf path) as ragged array values and bounds."""
        projections = unit_vectors @ self.directions
        rows, trees = np.divmod(
            np.arange(len(unit_vectors) * len(self.roots)), len(self.roots)
        )
        nodes = self.roots[trees]
        path_hashes = mix64(trees.astype(np.uint64) + 1)
        leaf_rows, leaf_hashes = [], []
        while len(rows):
            is_leaf = nodes == _LEAF
            leaf_rows.append(rows[is_leaf])
            leaf_hashes.append(path_hashes[is_leaf])
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            path_hashes = path_hashes[~is_leaf]
            offsets = projections[rows, self.axes[nodes]] - self.cuts[nodes]
            indices, sides = np.nonzero(
                np.column_stack([offsets <= self.margin, offsets >= -self.margin])
            )
            rows = rows[indices]
            nodes = self.children[nodes[indices], sides]
            path_hashes = mix64(path_hashes[indices] + sides.view(np.uint64))
        rows = np.concatenate(leaf_rows)
        leaf_ids = np.concatenate(leaf_hashes)[np.argsort(rows, kind="stable")]
        return leaf_ids.view(np.int64), ragged.bounds_from_lengths(np.bincount(rows))


def grow_forest(
    sample: np.ndarray,
    row_count: int,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill: float,
    seed: int,
) -> Forest:
    """Fit trees to a ``sample`` drawn from ``row_count`` unit vectors, aiming for ``leaf_size`` of those per leaf.

    The margin is ``spill`` times the typical gap between the projections of two vectors with cosine similarity
    ``threshold``. Trees are added until such a pair shares a leaf with probability ``recall``, estimated on rotated
    sample vectors, and the same recall is reached on ground-truth pairs from the sample.

    The sample is deduplicated before choosing splits, so the trees keep splitting around a dense cluster and few
    other vectors end up in its leaves.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    directions = _normalise_rows(rng.standard_normal((_NUM_DIRECTIONS, width))).T
    margin = spill * np.sqrt(2 * (1 - threshold) / width)
    projections = sample @ directions
    axes, split_points, children = [], [], []

    def build_subtree(members: np.ndarray, estimated_rows: float) -> int:
        if estimated_rows <= leaf_size:
            return _LEAF
        axis = rng.integers(_NUM_DIRECTIONS)
        values = projections[members, axis]
        candidates = np.quantile(values, _SPLIT_QUANTILES)
        spill_fractions = (np.abs(values - candidates[:, None]) <= margin).mean(axis=1)
        best = np.argmin(
            spill_fractions / np.minimum(_SPLIT_QUANTILES, 1 - _SPLIT_QUANTILES)
        )
        if spill_fractions[best] > _MAX_SPILL_FRACTION:
            return _LEAF
        child_masks = (
            values <= candidates[best] + margin,
            values >= candidates[best] - margin,
        )
        if len(members) >= _MIN_NODE_SAMPLE:
            subtrees = [
                build_subtree(members[mask], estimated_rows * mask.mean())
                for mask in child_masks
            ]
        else:
            # With too few samples left, both children share one subtree to keep the model small.
            subtrees = 2 * [
                build_subtree(members, estimated_rows * (1 + spill_fractions[best]) / 2)
            ]
        axes.append(axis)
        split_points.append(candidates[best])
        children.append(subtrees)
        return len(axes) - 1

    def build_forest(roots: list[int]) -> Forest:
        child_ids = np.array(children, np.int64).reshape(-1, 2)
        return Forest(
            directions,
            margin,
            np.array(roots),
            np.array(axes, np.int64),
            np.array(split_points),
            child_ids,
        )

    probes = sample[rng.integers(len(sample), size=_NUM_PROBES)]
    noise = rng.standard_normal(probes.shape)
    orthogonal = _normalise_rows(
        noise - probes * (noise * probes).sum(axis=1, keepdims=True)
    )
    rotated_probes = _normalise_rows(
        threshold * probes + np.sqrt(1 - threshold**2) * orthogonal
    )
    training_rows = _deduplicate_sample(sample, threshold)
    missed_pairs = _sample_similar_pairs(sample, threshold, rng)
    roots = []
    miss_rate = 1.0
    max_missed_pairs = (1 - recall) * len(missed_pairs)
    while miss_rate > 1 - recall or len(missed_pairs) > max_missed_pairs:
        roots.append(build_subtree(training_rows, row_count))
        tree = build_forest(roots[-1:])
        miss_rate *= 1 - _shares_leaf(tree, probes, rotated_probes).mean()
        if len(missed_pairs):
            missed_pairs = missed_pairs[~_shares_leaf(tree, *sample[missed_pairs.T])]
    return build_forest(roots)


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the indices of rows that have no earlier row within half the threshold angle."""
    sample_f32 = sample.astype(np.float32)
    is_first = []
    for start in range(0, len(sample_f32), _ROWS_PER_BATCH):
        end = start + _ROWS_PER_BATCH
        is_close = sample_f32[start:end] @ sample_f32[:end].T >= half_angle_cosine(
            threshold
        )
        is_first.append(
            ~(
                is_close[:, :start].any(axis=1)
                | np.tril(is_close[:, start:], -1).any(axis=1)
            )
        )
    return np.flatnonzero(np.concatenate(is_first))


def _sample_similar_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample pairs of rows whose cosine similarity exceeds the threshold by more than a rounding tolerance."""
    rows = rng.permutation(len(sample))[:_KNOWN_VECTORS]
    pairs = np.argwhere(np.triu(sample[rows] @ sample[rows].T > threshold + 1e-9, 1))
    return rows[pairs[rng.permutation(len(pairs))[:_KNOWN_LINKS]]]


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _shares_leaf(forest: Forest, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each pair of corresponding rows in ``left`` and ``right`` shares a leaf."""
    routed = [
        set(zip(ragged.parent_indices(bounds), leaves))
        for leaves, bounds in map(forest.leaves, (left, right))
    ]
    return np.isin(np.arange(len(left)), [row for row, _ in routed[0] & routed[1]])
