"""Helpers for cleaning, scaling and normalising embeddings."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm import ragged


def clean_embeddings(vectors: DataFrame) -> DataFrame:
    """Deduplicate to one row per non-null ``vec_id``, with a null ``embedding`` unless every component is finite.

    If an id has several finite embeddings, the lexicographically smallest is kept.
    """
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    grouped_by_id = vectors.filter("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped_by_id.agg(
        F.min(F.when(is_finite, F.col("embedding"))).alias("embedding")
    )


def scale_vectors(embeddings: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors scaled by powers of two, and their L2 norms after scaling.

    The scaling is exact and prevents overflow when the components are squared.
    """
    matrix = ragged.to_matrix(embeddings, dim)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def normalize_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Return a matrix with one L2-normalised row per embedding. All embeddings must be non-zero."""
    matrix, norms = scale_vectors(embeddings, dim)
    return matrix / norms[:, None]


def half_angle_cosine(cosine: float) -> float:
    """Return cos(theta / 2) given cos(theta)."""
    return math.sqrt((1 + cosine) / 2)
