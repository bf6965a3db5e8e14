"""Improved consistent weighted sampling (ICWS; Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

from functools import cache

import numpy as np

from tripwright.llm.words import mix64

# Three bit fields of a feature's hash each index a row of precomputed variates, which is cheaper than regenerating them.
_ROW_BITS = 14
_FEATURE_BATCH_SIZE = 512


@cache
def _generate_variates(
    samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the ICWS lookup tables: r ~ Gamma(2, 1), ln c with c ~ Gamma(2, 1), and beta ~ Uniform(0, 1)."""
    rng = np.random.default_rng(seed)
    shape = (1 << _ROW_BITS, samples)
    r, c = (rng.standard_gamma(2, shape, np.float32) for _ in range(2))
    return r, np.log(c), rng.random(shape, np.float32)


def draw_weighted_samples(
    features: np.ndarray, weights: np.ndarray, samples: int, seed: int
) -> np.ndarray:
    """Return a hash of each sampled (feature, level) pair.

    Requires a non-empty set of 64-bit ``features`` with positive ``weights``.
    """
    features, log_weights = mix64(features.view(np.uint64)), np.log(weights).astype(
        np.float32
    )
    columns = np.arange(samples)
    min_log_a = np.full(samples, np.inf, np.float32)
    signature = np.zeros(samples, np.uint64)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        r, log_c, beta = (
            table.take(
                (features[batch] >> table_idx * _ROW_BITS).view(np.int64)
                & (1 << _ROW_BITS) - 1,
                axis=0,
            )
            for table_idx, table in enumerate(_generate_variates(samples, seed))
        )
        levels = np.floor(log_weights[batch, None] / r + beta)
        log_a = log_c - r * (levels - beta + 1)
        min_idx = log_a.argmin(axis=0)
        is_lower = log_a[min_idx, columns] < min_log_a
        min_log_a[is_lower] = log_a[min_idx, columns][is_lower]
        signature[is_lower] = (
            features[batch][min_idx]
            + levels[min_idx, columns].astype(np.int64).view(np.uint64)
        )[is_lower]
    return mix64(mix64(signature) + columns.view(np.uint64))
