"""Compare weighted MinHash with exact all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    random_text,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tripwright.llm.shingle_counts import count_shingles
from tripwright.llm.weighted_minhash import (
    WeightedMinHash,
    drop_near_duplicates,
    find_candidate_members,
    cluster_near_duplicates,
)
from tripwright.llm.weighted_sampling import draw_weighted_samples


def reference_shingle_counts(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(texts, idf_floor):
    shingle_counts = [reference_shingle_counts(text) for text in texts]
    doc_freq = Counter(shingle for shingles in shingle_counts for shingle in shingles)
    idf = {
        shingle: 1 - (1 - idf_floor) * math.log(count, len(texts))
        for shingle, count in doc_freq.items()
    }

    def sum_weights(shingles):
        return sum(idf[shingle] * term_freq for shingle, term_freq in shingles.items())

    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sum_weights(shingle_counts[a] & shingle_counts[b])
        >= 0.8 * sum_weights(shingle_counts[a] | shingle_counts[b])
    ]
    return reference_connected_components(list(range(len(texts))), edges)


def make_near_duplicate_texts():
    rng, texts = random.Random(3), []
    for group_id, size in enumerate([90, 12, 5, 2, 2, 2, 1, 1]):
        members = [random_words(group_id, 120) + ["la"] * 12]
        while len(members) < size:
            variant = list(rng.choice(members))
            for position in rng.sample(
                range(len(variant)), rng.choice([0, 1, 1, 2, 3, 6])
            ):
                variant[position] = f"edit{rng.random()}"
            members.append(variant + ["la"] * rng.choice([0, 0, 9]))
        texts += map(" ".join, members)
    texts += [
        f"{random_text(100, 60)} {random_text(seed, 60)}" for seed in range(200, 215)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "method", [WeightedMinHash(), WeightedMinHash(idf_floor=0.2, block_shingles=1500)]
)
def test_clusters_match_brute_force(spark, method):
    texts = make_near_duplicate_texts()
    expected = brute_force_clusters(texts, method.idf_floor)
    assert 25 < len(set(expected.values())) < 100
    actual = cluster_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), method
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]


def test_templated_documents_match_brute_force_near_threshold(spark):
    texts = [
        f"{random_text(0, 200)} {random_text(size, size)}" for size in range(4, 36)
    ]
    expected = brute_force_clusters(texts, WeightedMinHash().idf_floor)
    assert 5 < len(set(expected.values())) < 25
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert dict(clusters_df.select("doc_id", "class_id").collect()) == expected


def test_prunes_bucket_members_that_cannot_reach_threshold(spark):
    below_threshold = [(doc_id, 1, 100.0, 15.0, [7]) for doc_id in range(10, 2000)]
    at_threshold = [(1, 1, 100.0, 12.5, [7, 8]), (2, 1, 100.0, 12.5, [7, 9])]
    original_and_edits = [
        (3, 1, 100.0, 0.0, [5]),
        (4, 1, 90.0, 10.0, [5]),
        (5, 1, 85.0, 15.0, [5]),
    ]
    schema = "doc_id long, load long, shared_weight double, unique_weight double, buckets array<long>"
    members_df = find_candidate_members(
        spark.createDataFrame(
            below_threshold + at_threshold + original_and_edits, schema
        ),
        0.8,
    )
    assert sorted((row.doc_id, row.bucket) for row in members_df.collect()) == [
        (1, 7),
        (2, 7),
        (3, 5),
        (4, 5),
    ]


def test_counts_shingles_across_all_documents(spark):
    texts = make_near_duplicate_texts()
    doc_freq = Counter(
        shingle for text in texts for shingle in reference_shingle_counts(text)
    )
    counts = count_shingles(
        make_documents_df(spark, list(enumerate(texts))), 5, total=20_000_000
    )
    assert sorted(row.documents for row in counts.shared.collect()) == sorted(
        n for n in doc_freq.values() if n > 1
    )
    expected_unique = Counter(
        doc_id
        for doc_id, text in enumerate(texts)
        for shingle in reference_shingle_counts(text)
        if doc_freq[shingle] == 1
    )
    assert dict(counts.unique.collect()) == expected_unique


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_sample_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    features = np.arange(1200)
    weights_a = rng.exponential(size=1200)
    weights_b = weights_a * rng.lognormal(0, spread, 1200)
    collisions = draw_weighted_samples(
        features, weights_a, 1000, 0
    ) == draw_weighted_samples(features, weights_b, 1000, 0)
    assert collisions.mean() == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.05,
    )


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_text = random_text(1, 150_000)
    short_text = random_text(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "words two"),
        (7, long_text),
    ]
    rows += [
        (8, f"{long_text} more"),
        (9, short_text),
        (9, short_text),
        (10, "one text"),
        (10, "another"),
        (None, short_text),
        (-4, "😀"),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 6, 7, 9, 10, None, -4]
    )


@pytest.mark.parametrize("rows", [[], [(5, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert cluster_near_duplicates(make_documents_df(spark, rows)).collect() == [
        (doc_id, doc_id, True) for doc_id, _ in rows
    ]
