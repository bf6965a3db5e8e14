"""Compare M-tree top-k search with brute-force scoring of every vector."""

import numpy as np
import pytest

from tests.llm.corpus import make_vectors_df, with_conflicting_columns
from tripwright.llm.metric_tree import NO_SCORE, Sphere, best_first_search, bulk_load
from tripwright.llm.top_k import build_index, quantise, search_index


def brute_force_top_k(matrix, query_ids, k):
    quantised = np.floor(256 * matrix).astype(np.int64)
    ranked = {
        query_id: sorted(zip(-(quantised @ quantised[query_id]), range(len(matrix))))
        for query_id in query_ids
    }
    neighbours = {
        query_id: [entry for entry in entries if entry[1] != query_id][:k]
        for query_id, entries in ranked.items()
    }
    return [
        (query_id, rank, vec_id, -score)
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(neighbours[query_id], 1)
    ]


@pytest.mark.parametrize("scale", [0.004, 1, 100_000])
def test_search_matches_brute_force(spark, scale):
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(12, 6))[rng.integers(12, size=600)] + 0.1 * rng.normal(
        size=(600, 6)
    )
    matrix = scale * rng.permutation(
        np.vstack([clusters * rng.uniform(0.3, 2, (600, 1)), [clusters[0] * 2] * 300])
    )
    vectors_df = quantise(make_vectors_df(spark, list(enumerate(matrix.tolist()))))
    result_df = search_index(
        build_index(vectors_df, page_size=6, shard_size=90),
        vectors_df.filter("vec_id % 7 = 0"),
        5,
        block_size=30,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        matrix, range(0, 900, 7), 5
    )


def test_precomputed_distances_prune_most_inner_products():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-999, 999, (60, 8))[
        rng.integers(60, size=6000)
    ] + rng.integers(-20, 20, (6000, 8))
    sphere = Sphere(float((vectors**2).sum(axis=1).max()))
    pages = bulk_load(
        sphere, np.arange(6000), vectors, sphere.between(vectors, vectors[:1])[:, 0], 32
    )
    assert max(len(page.vec_ids) for page in pages) <= 32
    assert sorted(
        np.concatenate([page.vec_ids for page in pages if not len(page.children)])
    ) == list(range(6000))
    for query in vectors[:20, None]:
        root_distance = sphere.away(query, sphere.scores(query, vectors[:1]))[:, 0]
        result = best_first_search(
            sphere, pages, query, root_distance, np.array([NO_SCORE]), None, 5
        )
        assert result.scores[0].tolist() == sorted(vectors @ query[0], reverse=True)[:5]
        assert result.computed < 1200


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [np.nan, 1.0]),
        (3, [None, 1.0]),
        (4, [-np.inf]),
        (5, []),
        (6, [0.0, 0.0]),
    ]
    rows += [(7, [-1.0]), (7, [-1.0]), (None, [9.0, 9.0])]
    vectors_df = quantise(with_conflicting_columns(make_vectors_df(spark, rows)))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id < 5")
    assert sorted(search_index(index, queries_df, 5).collect()) == [
        (0, 1, 5, 0),
        (0, 2, 6, 0),
        (0, 3, 7, -65_536),
    ]
    assert search_index(index, queries_df, 1, skip_own_id=False).collect() == [
        (0, 1, 0, 65_537)
    ]
    assert search_index(index, queries_df.limit(0), 5).count() == 0
    assert search_index(build_index(vectors_df.limit(0)), queries_df, 5).count() == 0


def test_rejects_vectors_whose_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64-bit"):
        build_index(quantise(make_vectors_df(spark, [(1, [1e9])])))
