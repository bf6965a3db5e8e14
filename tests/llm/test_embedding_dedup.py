"""Tests for projection forest deduplication against a brute-force pairwise comparison."""

import numpy as np

from tests.llm.corpus import (
    reference_connected_components,
    make_vectors_df,
    with_conflicting_columns,
)
from tripwright.llm import embedding_dedup, ragged
from tripwright.llm.embedding_dedup import find_near_duplicate_vectors
from tripwright.llm.projection_forest import grow_forest


def normalise_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def run_dedup_with_reference(spark, matrix, **options):
    is_similar = (normalise_rows(matrix) @ normalise_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(matrix.tolist()))), **options
    )
    return result_df.toArrow().sort_by("vec_id"), is_similar


def capture_step_results(monkeypatch, step_name):
    results = []
    original_step = getattr(embedding_dedup, step_name)

    def record_result(*args):
        results.append(original_step(*args))
        return results[-1]

    monkeypatch.setattr(embedding_dedup, step_name, record_result)
    return results


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    base = normalise_rows(rng.normal(size=(1500, 32)))
    noise = rng.normal(size=(1500, 32))
    cosines = np.where(np.arange(1500) % 3, 0.901, 0.899)[:, None]
    orthogonal = normalise_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    matrix = np.vstack(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    result, is_similar = run_dedup_with_reference(
        spark, matrix, leaf_size=40, sample_size=400
    )
    link_counts = result["n_links"].to_numpy()
    assert (link_counts <= is_similar.sum(axis=1)).all()
    assert link_counts.sum() >= 0.99 * is_similar.sum()


def test_tiled_link_counts_are_exact_for_dense_cluster_with_duplicates(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.05 * rng.normal(size=(300, 16))
    chain = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(8) * 0.3],
        ((0, 0), (0, 14)),
    )
    matrix = rng.permutation(
        np.vstack([cluster, cluster[:50], chain, chain[:1], rng.normal(size=(500, 16))])
    )
    result, is_similar = run_dedup_with_reference(
        spark, matrix, leaf_size=30, block_size=64
    )
    components = reference_connected_components(
        list(range(len(matrix))), list(zip(*np.nonzero(is_similar)))
    )
    assert result["n_links"].to_pylist() == is_similar.sum(axis=1).tolist()
    assert result["component_id"].to_pylist() == list(components.values())
    assert result["kept"].to_pylist() == [
        node == root for node, root in components.items()
    ]


def test_counts_each_leaf_or_cluster_link_once_for_overlapping_noisy_clusters(
    spark, monkeypatch
):
    forests = capture_step_results(monkeypatch, "grow_forest")
    memberships = capture_step_results(monkeypatch, "find_crowds")
    rng = np.random.default_rng(3)
    centres = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in (0, 0.4, 2)], ((0, 0), (0, 14))
    )
    noise_scales = rng.choice([0.01, 0.05, 0.09], size=(900, 1))
    clusters = np.repeat(centres, 300, axis=0) + noise_scales * rng.normal(
        size=(900, 16)
    )
    matrix = rng.permutation(
        np.vstack([clusters, clusters[::7], rng.normal(size=(300, 16))])
    )
    result, is_similar = run_dedup_with_reference(
        spark, matrix, leaf_size=60, block_size=64
    )

    leaves, offsets = forests[0].leaves(normalise_rows(matrix))
    leaf_ids, leaf_indices = np.unique(leaves, return_inverse=True)
    leaf_membership = np.zeros((len(matrix), len(leaf_ids)))
    leaf_membership[ragged.parent_indices(offsets), leaf_indices] = 1
    cluster_by_vector = {
        tuple(matrix[node]): cluster for node, cluster in memberships[0].collect()
    }
    cluster = np.array(
        [cluster_by_vector.get(tuple(vector), np.nan) for vector in matrix]
    )
    expected_links = is_similar & (
        (leaf_membership @ leaf_membership.T > 0) | (cluster[:, None] == cluster)
    )
    assert expected_links.sum() >= 0.999 * is_similar.sum()
    assert result["n_links"].to_pylist() == expected_links.sum(axis=1).tolist()
    components = reference_connected_components(
        list(range(len(matrix))), list(zip(*np.nonzero(expected_links)))
    )
    assert result["component_id"].to_pylist() == list(components.values())


def test_tiles_skip_comparisons_within_a_dense_cluster(spark, monkeypatch):
    tile_assignments = capture_step_results(monkeypatch, "_place_in_tiles")
    rng = np.random.default_rng(4)
    matrix = np.vstack(
        [
            rng.normal(size=32) + 0.1 * rng.normal(size=(1500, 32)),
            rng.normal(size=(3000, 32)),
        ]
    )
    result, is_similar = run_dedup_with_reference(
        spark, matrix, leaf_size=100, block_size=128
    )
    assert result["n_links"].to_pylist() == is_similar.sum(axis=1).tolist()
    blocks_df = (
        tile_assignments[0]
        .filter("node < 1500")
        .select("leaf", "low", "high", "block")
        .distinct()
    )
    assert blocks_df.count() == blocks_df.drop("block").distinct().count()


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (22, [2.0, 0.1]),
        (22, [2.0, 0.1]),
        (None, [1.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_vectors_df(spark, rows))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(10)] + [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        find_near_duplicate_vectors(make_vectors_df(spark, [])).dtypes
        == result_df.dtypes
    )


def test_forest_fitted_on_small_sample_splits_large_dataset_into_small_leaves():
    vectors = normalise_rows(np.random.default_rng(2).normal(size=(20_000, 48)) + 0.5)
    forest = grow_forest(
        vectors[:200],
        len(vectors),
        threshold=0.9,
        recall=0.9,
        leaf_size=20,
        spill=0.3,
        seed=0,
    )
    leaf_sizes = np.unique(forest.leaves(vectors)[0], return_counts=True)[1]
    assert np.average(leaf_sizes, weights=leaf_sizes) < 100
    assert len(forest.cuts) < 100 * len(forest.roots)
