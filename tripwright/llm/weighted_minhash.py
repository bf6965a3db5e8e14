"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF word shingles.

1. Deduplicate documents with identical word sequences, and count all shingles in the corpus.
2. Prune documents whose unique shingles alone keep them below the threshold. This bound causes no false negatives.
3. Draw consistent weighted samples for the remaining documents, and hash each band of samples to an LSH bucket.
4. Prune a document from buckets where the weights rule out a match with any member, again with no false negatives.
5. Verify documents that share a bucket in blocks of bounded size, and cluster the matches by connected components.

Documents that are already connected are not compared, so a very large cluster of near duplicates takes linear time.
Step 4 does the same for a very large group of documents that share a template but have too much unique text to match.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripwright.llm import ragged, words
from tripwright.llm.shingle_counts import count_shingles, shingle_frequencies
from tripwright.llm.tasks import (
    map_batches,
    materialise,
    materialise_with_metrics,
    slice_texts,
    sanitise_text,
)
from tripwright.llm.tiles import assign_blocks, explode_tiles
from tripwright.llm.weighted_sampling import draw_weighted_samples
from tripwright.operators.graphs import connected_components
from tripwright.operators.keyed import first_per_key, skew_safe_join

# Minimum load that a document contributes to a block, which caps the number of short documents per block.
_MIN_DOC_LOAD = 256
_PREFILTER_CELLS = 1 << 21
_ROUNDING_TOLERANCE = 1e-9
_INT64_LIST = pa.list_(pa.int64())
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "load": pa.int64(),
        "shared_weight": pa.float64(),
        "unique_weight": pa.float64(),
        "shingles": _INT64_LIST,
        "weights": pa.list_(pa.float32()),
        "buckets": _INT64_LIST,
    }
)


@dataclass(frozen=True)
class WeightedMinHash:
    """Similarity and LSH parameters for near-duplicate detection.

    A shingle's weight is its term frequency times its inverse document frequency (IDF). The IDF decreases with the log
    of the document frequency, from 1 for a unique shingle to ``idf_floor`` for one that occurs in every document.
    Duplicates lower the IDF of their own shingles, so without a floor the largest clusters would be hardest to detect.

    With the default bands, a pair exactly at the threshold shares a bucket with probability 0.9999.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    idf_floor: float = 0.5
    block_shingles: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.idf_floor <= 1):
            raise ValueError(
                "the threshold and the floor of the weights must be above 0 and at most 1"
            )


def cluster_near_duplicates(
    documents: DataFrame, config: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the smallest id in its cluster, and ``kept``, true for that id.

    Text is lowercased and tokenised on whitespace. A text shorter than the shingle length yields a single shingle of
    all its words. Null, empty and blank texts form one cluster. Rows with a null id are dropped. Rows that share an id
    are treated as one document with the union of their shingles, though each row counts towards the document
    frequencies. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    ).where("doc_id IS NOT NULL")
    fingerprint_batch = partial(_fingerprint_documents, length=config.shingle_words)
    fingerprints = map_batches(
        texts, fingerprint_batch, "doc_id long, wording binary, shingles long"
    )
    fingerprints, metrics = materialise_with_metrics(
        fingerprints, rows="count(*)", shingles="sum(shingles)"
    )
    canonical_ids = materialise(_find_exact_duplicates(fingerprints))
    counts = count_shingles(texts, config.shingle_words, metrics["shingles"])

    # Unique shingles have the highest IDF and never match, so the shared fraction is an upper bound on similarity.
    can_match = F.expr(
        f"1 - coalesce(unique_shingles, 0) / greatest(shingles, 1) >= {config.threshold - _ROUNDING_TOLERANCE}"
    )
    distinct_docs = canonical_ids.where("doc_id = original AND shingles > 0")
    candidates = materialise(
        distinct_docs.join(counts.unique, "doc_id", "left")
        .where(can_match)
        .select("doc_id")
    )
    sketches = materialise(
        _build_sketches(
            texts.join(candidates, "doc_id", "left_semi"),
            counts.shared,
            metrics["rows"],
            config,
        )
    )
    clusters = _cluster_sketches(sketches, config).toDF("original", "class_id")
    return skew_safe_join(canonical_ids, clusters, ["original"]).selectExpr(
        "doc_id",
        "coalesce(class_id, original) AS class_id",
        "doc_id = coalesce(class_id, original) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Keep one full row per cluster from :func:`cluster_near_duplicates`, plus all rows with a null id."""
    kept_ids = materialise(
        cluster_near_duplicates(documents, config).where("kept").select("doc_id")
    )
    rows = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    ).join(kept_ids, "doc_id", "left_semi")
    return (
        first_per_key(rows, ["doc_id"], ["row.text"])
        .select("row.*")
        .union(documents.where("doc_id IS NULL"))
    )


def _fingerprint_documents(batch: pa.RecordBatch, length: int) -> Iterator[dict]:
    for rows in slice_texts(batch["text"]):
        block = words.TextBlock(batch["text"][rows])
        tokens = block.runs(words.SYMBOL)
        token_hashes, token_counts = np.split(
            block.hashes(tokens), tokens.bounds[1:-1]
        ), np.diff(tokens.bounds)
        yield {
            "doc_id": batch["doc_id"][rows],
            "wording": [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in token_hashes
            ],
            "shingles": np.maximum(token_counts - length + 1, token_counts > 0),
        }


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return each ``doc_id``, its number of ``shingles``, and ``original``, the smallest id with identical words."""
    docs = fingerprints.groupBy("doc_id").agg(
        F.expr("sort_array(collect_set(struct(hex(wording), shingles))) AS texts")
    )
    docs = docs.selectExpr(
        "doc_id",
        "unhex(md5(to_json(texts))) AS wording",
        "aggregate(texts.shingles, 0L, (total, part) -> total + part) AS shingles",
    )
    canonical_ids = docs.groupBy("wording").agg(F.min("doc_id").alias("original"))
    return skew_safe_join(docs, canonical_ids, ["wording"], "inner").drop("wording")


def _build_sketches(
    texts: DataFrame,
    shared_shingles: DataFrame,
    corpus_size: int,
    config: WeightedMinHash,
) -> DataFrame:
    """Compute the ``shingles``, their ``weights`` and the LSH ``buckets`` (one per band) for each ``doc_id``.

    The weights tighten the unique-shingle bound on similarity, and documents that fail it are pruned.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slice_texts(batch["text"]):
            shingles, counts, bounds = shingle_frequencies(
                batch["text"][rows], config.shingle_words
            )
            yield {
                "doc_id": batch["doc_id"][rows].take(ragged.parent_indices(bounds)),
                "shingle": shingles,
                "uses": counts,
            }

    def build_sketch(document: pa.Table) -> pa.Table:
        document = document.sort_by(
            [("shingle", "ascending"), ("weight", "descending")]
        )
        starts = ragged.run_bounds(document["shingle"].to_numpy())[:-1]
        shingles, weights, is_shared = (
            document[name].to_numpy()[starts]
            for name in ("shingle", "weight", "shared")
        )
        shared_weight = weights[is_shared].sum(dtype=float)
        unique_weight = weights[~is_shared].sum(dtype=float)
        if shared_weight < (config.threshold - _ROUNDING_TOLERANCE) * (
            shared_weight + unique_weight
        ):
            return _SKETCH_SCHEMA.empty_table()
        samples = draw_weighted_samples(
            shingles, weights, config.bands * config.band_samples, config.seed
        )
        buckets = samples.reshape(config.bands, -1).sum(axis=1).view(np.int64)
        list_columns = {"shingles": shingles, "weights": weights, "buckets": buckets}
        sketch = {
            name: ragged.from_matrix(values[None])
            for name, values in list_columns.items()
        }
        sketch |= {"shared_weight": [shared_weight], "unique_weight": [unique_weight]}
        sketch |= {
            "doc_id": document["doc_id"][:1],
            "load": [max(len(shingles), _MIN_DOC_LOAD)],
        }
        return pa.table(sketch, schema=_SKETCH_SCHEMA)

    freqs = skew_safe_join(
        map_batches(texts, extract_shingles, "doc_id long, shingle long, uses long"),
        shared_shingles,
        ["shingle"],
    )
    scaled_log_doc_freq = F.log(F.coalesce("documents", F.lit(1))) / math.log(
        max(corpus_size, 2)
    )
    weight = F.col("uses") * (1 - (1 - config.idf_floor) * scaled_log_doc_freq)
    weighted_shingles = freqs.select(
        "doc_id",
        "shingle",
        weight.cast("float").alias("weight"),
        F.isnotnull("documents").alias("shared"),
    )
    return weighted_shingles.groupBy("doc_id").applyInArrow(
        build_sketch, from_arrow_schema(_SKETCH_SCHEMA)
    )


def find_candidate_members(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return each ``doc_id`` and its ``load`` once per ``bucket`` where the weight bounds allow a match.

    The intersection of two documents is at most the smaller ``shared_weight``, and the ``unique_weight`` of both adds
    to their union. Each member is therefore checked against its bucket's minimum total weight and minimum
    unique-to-shared weight ratio.
    """
    members = sketches.selectExpr(
        "doc_id", "load", "shared_weight", "unique_weight", "explode(buckets) AS bucket"
    )
    unique_ratio = "try_divide(unique_weight, shared_weight)"
    limit = f"{1 / threshold + 1e3 * _ROUNDING_TOLERANCE}D"
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.expr("min(shared_weight + unique_weight) AS least_total"),
        F.expr(f"min({unique_ratio}) AS least_share"),
    )
    can_match = f"unique_weight + least_total <= {limit} * shared_weight AND 1 + {unique_ratio} + least_share <= {limit}"
    return skew_safe_join(
        members, bucket_stats.where("size > 1"), ["bucket"], "inner", can_match
    ).select("doc_id", "load", "bucket")


def _cluster_sketches(sketches: DataFrame, config: WeightedMinHash) -> DataFrame:
    """Label each sketched ``doc_id`` with the smallest id in its connected component of verified matches."""

    def count_blocks(load: Column) -> Column:
        return F.ceil(load / config.block_shingles)

    salt = F.xxhash64("bucket", "doc_id")
    members = materialise(find_candidate_members(sketches, config.threshold))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("doc_id")).alias("company"),
        count_blocks(F.sum("load")).alias("blocks"),
    )
    # Near duplicates collide in most bands, so deduplicate buckets that have identical members.
    buckets = (
        buckets.where("size > 1")
        .groupBy("company", "size", "blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = skew_safe_join(
        members, buckets.select("bucket", "blocks"), ["bucket"], "inner"
    )
    members, metrics = materialise_with_metrics(members, blocks="max(blocks)")

    # Each band partitions a large cluster differently, so within-block comparisons already connect most of it.
    within_block = members.select(
        "doc_id", "bucket", F.pmod(salt, "blocks").alias("low"), F.lit(0).alias("high")
    )
    labels = sketches.selectExpr("doc_id", "doc_id AS label")
    labels = _merge_labels(
        labels,
        within_block.withColumn("label", F.col("doc_id")),
        sketches,
        config.threshold,
    )
    if metrics["blocks"] <= 1:
        return labels

    # In multi-block buckets, compare documents still outside the largest cluster against every block of the bucket.
    labels = materialise(labels)
    members = members.where("blocks > 1").join(labels, "doc_id")
    cluster_loads = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    block_counts = cluster_loads.groupBy("bucket").agg(
        F.expr("max(struct(load, label)).label AS main"),
        count_blocks(F.sum("load") - F.max("load")).alias("outer_blocks"),
        count_blocks(F.max("load")).alias("main_blocks"),
    )
    members = skew_safe_join(
        members, block_counts.where("outer_blocks > 0"), ["bucket"], "inner"
    )
    block, partner_blocks = assign_blocks(
        F.expr("label = main"), salt, F.col("outer_blocks"), F.col("main_blocks")
    )
    cross_block = members.select(
        "doc_id", "label", "bucket", explode_tiles(block, partner_blocks)
    )
    return _merge_labels(labels, cross_block, sketches, config.threshold)


def _merge_labels(
    labels: DataFrame, assignments: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Verify the documents assigned to each tile, and relabel each connected component with its smallest ``label``."""
    tiles = assignments.join(
        sketches.select("doc_id", "shingles", "weights"), "doc_id"
    ).groupBy("bucket", "low", "high")
    edges = tiles.applyInArrow(
        lambda tile: _find_spanning_edges(tile, threshold), "source long, target long"
    )
    components = connected_components(
        materialise(edges.distinct()), smallest=True
    ).toDF("label", "merged")
    return skew_safe_join(labels, components, ["label"]).selectExpr(
        "doc_id", "coalesce(merged, label) AS label"
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges from each label in a tile to the smallest label connected to it through similar documents."""
    shingles, bounds = ragged.from_arrow(tile["shingles"])
    weights = ragged.from_arrow(tile["weights"])[0].astype(np.float64)
    vocabulary, features = np.unique(shingles, return_inverse=True)
    totals = ragged.reduce_lists(np.add, weights, bounds)
    # Minimum overlap for the Jaccard similarity, overlap / (a + b - overlap), to reach the threshold.
    min_overlap = (totals[:, None] + totals) * (
        threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    )
    is_candidate = _common_weight_bound(features, weights, bounds) >= min_overlap

    old_labels = tile["label"].to_numpy()
    labels = old_labels.copy()
    row_weights = np.zeros(len(vocabulary))
    for row in np.argsort(-is_candidate.sum(axis=1)):
        candidates = np.flatnonzero(is_candidate[row] & (labels != labels[row]))
        is_candidate[:, row] = False
        if len(candidates):
            row_slice, (candidate_idx, candidate_bounds) = slice(
                bounds[row], bounds[row + 1]
            ), ragged.take_lists(bounds, candidates)
            row_weights[features[row_slice]] = weights[row_slice]
            minima = np.minimum(
                row_weights[features[candidate_idx]], weights[candidate_idx]
            )
            overlap = ragged.reduce_lists(np.add, minima, candidate_bounds)
            row_weights[features[row_slice]] = 0
            matched_labels = labels[
                np.append(candidates[overlap >= min_overlap[row, candidates]], row)
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table(
        {
            "source": old_labels[old_labels != labels],
            "target": labels[old_labels != labels],
        }
    )


def _common_weight_bound(
    features: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the weighted overlap of every document pair with one matrix product.

    Feature hashing can only increase a sum of minima, and a minimum is at most the geometric mean.
    """
    num_docs = len(bounds) - 1
    num_bins = min(features.max() + 1, _PREFILTER_CELLS // num_docs)
    bin_weights = np.bincount(
        ragged.parent_indices(bounds) * num_bins + features % num_bins,
        weights,
        num_docs * num_bins,
    )
    sqrt_weights = np.sqrt(bin_weights).reshape(num_docs, num_bins)
    return sqrt_weights @ sqrt_weights.T
