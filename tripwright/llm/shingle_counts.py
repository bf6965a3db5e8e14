"""Compute the exact document frequency of every word shingle in a corpus.

Nearly all shingles occur once, so shuffling one row per shingle would move several times the size of the corpus.
Instead, each block of documents pre-aggregates its counts and emits one row of arrays per hash bucket. Even a hot
shingle found in a third of all documents then costs only one entry per block. Shingles unique to one document are
not stored, only counted per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm import ragged, words
from tripwright.llm.tasks import map_batches, materialise, slice_texts

_BLOCK_BYTES = 8 << 20
_BUCKET_SHINGLES = 1_500_000
_SHARED = -1


@dataclass(frozen=True)
class ShingleCounts:
    """``shared`` has each ``shingle`` found in multiple ``documents``; ``unique`` counts the rest per ``doc_id``."""

    shared: DataFrame
    unique: DataFrame


def shingle_frequencies(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, their counts within that text, and their list offsets."""
    block = words.TextBlock(texts)
    tokens = block.runs(words.SYMBOL)
    shingles, counts, offsets = ragged.count_distinct(
        *words.hash_shingles(block.hashes(tokens), tokens.bounds, length)
    )
    return shingles.view(np.int64), counts, offsets


def count_shingles(texts: DataFrame, length: int, total: int) -> ShingleCounts:
    """Count shingles over non-null ``doc_id`` and ``text``. The ``total`` shingle count sets the number of buckets."""
    buckets = (
        total // _BUCKET_SHINGLES + texts.sparkSession.sparkContext.defaultParallelism
    )
    partial_counts = map_batches(
        texts,
        partial(_count_in_blocks, length=length, buckets=buckets),
        "bucket long, shingles array<long>, documents array<int>, holders array<long>",
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: _aggregate_bucket(bucket, buckets),
        "bucket long, keys array<long>, counts array<long>",
    )
    totals = materialise(totals)
    shared = totals.filter(F.col("bucket") == _SHARED).select(
        F.inline(F.arrays_zip("keys", "counts"))
    )
    unique_by_bucket = totals.filter(F.col("bucket") != _SHARED).groupBy("bucket")
    return ShingleCounts(
        shared.toDF("shingle", "documents"),
        unique_by_bucket.applyInArrow(
            _sum_unique_per_document, "doc_id long, unique_shingles long"
        ),
    )


def _pack_by_bucket(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> dict:
    """Pack ``columns`` into one row of arrays per hash bucket of ``keys``, preserving order for better compression."""
    bucket_ids = (words.mix64(keys.view(np.uint64)) % buckets).view(np.int64)
    order = np.sort(bucket_ids << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    offsets = ragged.run_bounds(bucket_ids[order])
    lists = {
        name: ragged.to_arrow(values[order], offsets)
        for name, values in columns.items()
    }
    return {"bucket": bucket_ids[order[offsets[:-1]]], **lists}


def _count_in_blocks(
    batch: pa.RecordBatch, length: int, buckets: int
) -> Iterator[dict]:
    for rows in slice_texts(batch["text"], _BLOCK_BYTES):
        texts = batch["text"][rows]
        parts = [
            shingle_frequencies(texts[part], length) for part in slice_texts(texts)
        ]
        shingles = np.concatenate([hashes for hashes, _, _ in parts])
        doc_ids = np.repeat(
            batch["doc_id"][rows].to_numpy(),
            np.concatenate([np.diff(offsets) for *_, offsets in parts]),
        )
        order = np.argsort(shingles)
        run_offsets = ragged.run_bounds(shingles[order])
        doc_counts = np.zeros(len(shingles), np.int32)
        doc_counts[order[run_offsets[:-1]]] = np.diff(run_offsets)
        keep_mask = doc_counts > 0
        shingles = shingles[keep_mask]
        doc_counts = doc_counts[keep_mask]
        doc_ids = doc_ids[keep_mask]
        yield _pack_by_bucket(
            shingles, buckets, shingles=shingles, documents=doc_counts, holders=doc_ids
        )


def _aggregate_bucket(parcels: pa.Table, buckets: int) -> pa.Table:
    """Merge one bucket's partial counts into shared-shingle totals and per-document counts of unique shingles."""
    lists = parcels.select(["shingles", "documents", "holders"])
    shingles, doc_counts, doc_ids = (ragged.from_arrow(column)[0] for column in lists)
    order = np.argsort(shingles)
    run_offsets = ragged.run_bounds(shingles[order])
    totals = ragged.reduce_lists(np.add, doc_counts[order], run_offsets, np.int64)
    first_indices = order[run_offsets[:-1]]
    is_shared = totals > 1
    # Cap the array length per row, because Parquet readers load thousands of rows per batch.
    offsets = np.append(np.arange(0, is_shared.sum(), 256), is_shared.sum())
    shared = {
        "bucket": np.full(len(offsets) - 1, _SHARED),
        "keys": ragged.to_arrow(shingles[first_indices[is_shared]], offsets),
        "counts": ragged.to_arrow(totals[is_shared], offsets),
    }
    ids, counts = np.unique(doc_ids[first_indices[~is_shared]], return_counts=True)
    unique_counts = _pack_by_bucket(ids, buckets, ids=ids, counts=counts)
    return pa.concat_tables(
        [pa.table(shared), pa.table(list(unique_counts.values()), names=list(shared))]
    )


def _sum_unique_per_document(parcels: pa.Table) -> pa.Table:
    doc_ids, inverse = np.unique(
        ragged.from_arrow(parcels["keys"])[0], return_inverse=True
    )
    counts = np.bincount(inverse, ragged.from_arrow(parcels["counts"])[0])
    return pa.table({"doc_id": doc_ids, "unique_shingles": counts.astype(np.int64)})
