"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Every feature has a linear weight and a latent factor vector, and each pair of features interacts through the dot
product of their vectors. The sum of all interactions takes linear time: (square of the sum - sum of the squares) / 2.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm import ragged, words
from tripwright.llm.samples import bounded_sample, sample_labelled_documents
from tripwright.llm.tasks import materialise_with_metrics, apply_text_udf

NUM_STATISTICS = 14

_FEATURES_SCHEMA = (
    "struct<hashed:array<int>,values:array<float>,statistics:array<double>>"
)
_MAX_DEVIATIONS = 4
_BATCH_ROWS = 64
# The sparse hashed features use a lower learning rate than the dense statistics, which every document has.
_STATISTIC_RATE = 0.3
_HASHED_RATE = 0.05
_FACTOR_RATE_SHARE = 0.1
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class Features:
    """A batch of sparse features (``hashed``, ``values``, ``bounds``) with one row of statistics per document."""

    hashed: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    statistics: np.ndarray

    def of_rows(self, rows: np.ndarray) -> "Features":
        """Return the features of the documents at the given row indices."""
        indices, bounds = ragged.take_lists(self.bounds, rows)
        return Features(
            self.hashed[indices], self.values[indices], bounds, self.statistics[rows]
        )


@dataclass
class QualityModel:
    """A fitted factorisation machine. Each ``hashed`` and ``dense`` row holds a feature's weight, then its factors."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    hashed: np.ndarray
    dense: np.ndarray

    def standardise(self, statistics: np.ndarray) -> np.ndarray:
        """Convert statistics to clipped z-scores relative to the training set."""
        return np.clip(
            (statistics - self.centre) / self.spread, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )

    def evaluate(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's probability of label 1 and the weighted sum of its factor vectors."""
        hashed = self.hashed[features.hashed] * features.values[:, None]
        dense = self.standardise(features.statistics)[:, :, None] * self.dense
        sums = ragged.reduce_lists(np.add, hashed, features.bounds) + dense.sum(axis=1)
        squares = ragged.reduce_lists(
            np.add, np.einsum("ij,ij->i", hashed[:, 1:], hashed[:, 1:]), features.bounds
        )
        interactions = (
            (sums[:, 1:] ** 2).sum(axis=1)
            - squares
            - (dense[:, :, 1:] ** 2).sum(axis=(1, 2))
        ) / 2
        return (1 + np.tanh((self.bias + sums[:, 0] + interactions) / 2)) / 2, sums[
            :, 1:
        ]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 20_000,
    max_features: int = 8_000_000,
    buckets: int = 1 << 17,
    rank: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label``), where 1 is high quality. ``metadata`` lists categorical columns.

    Features are computed on the executors. Training runs on a sample of at most ``max_rows`` labelled documents, or
    fewer if their total feature count would exceed about ``max_features``. Null labels are ignored, and conflicting
    labels resolve to 1. Without labels, every score is 0.5.
    """

    def featurise(texts: pa.Array, tags: pa.Array) -> pa.Array:
        batch = extract_features(texts, tags, buckets)
        arrays = [
            ragged.to_arrow(values, batch.bounds)
            for values in (batch.hashed, batch.values)
        ]
        arrays.append(ragged.from_matrix(batch.statistics))
        return pa.StructArray.from_arrays(arrays, ["hashed", "values", "statistics"])

    labelled = sample_labelled_documents(
        documents.select("doc_id", "text", _hash_metadata(metadata).alias("tags")),
        labels,
        max_rows,
    )
    features_col = apply_text_udf(
        documents.sparkSession, featurise, _FEATURES_SCHEMA, F.col("tags")
    )
    examples = labelled.select(
        "doc_id", "label", features_col.alias("features")
    ).select("doc_id", "label", "features.*")
    examples, metrics = materialise_with_metrics(
        examples.dropDuplicates(["doc_id"]),
        rows="count(*)",
        features="sum(size(hashed))",
    )
    row_limit = max(metrics["rows"] * max_features // max(metrics["features"], 1), 1)
    sample = bounded_sample(examples, "doc_id", metrics["rows"], row_limit).toArrow()

    shapes = (
        NUM_STATISTICS,
        NUM_STATISTICS,
        1,
        (buckets, 1 + rank),
        (NUM_STATISTICS, 1 + rank),
    )
    model = QualityModel(
        tuple(metadata), *(np.zeros(shape, np.float32) for shape in shapes)
    )
    model.spread += 1
    if sample.num_rows:
        hashed, bounds = ragged.from_arrow(sample["hashed"])
        statistics = ragged.to_matrix(sample["statistics"], NUM_STATISTICS)
        features = Features(
            hashed, ragged.from_arrow(sample["values"])[0], bounds, statistics
        )
        _train_adagrad(
            model,
            features,
            sample["label"].to_numpy(),
            np.argsort(sample["doc_id"].to_numpy()),
            steps,
            seed,
        )
    return model


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` between 0 and 1 for each full text, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Returns one row per input row, overwriting any existing columns with these names. Null text is scored as an empty
    string, and null metadata is treated as its own category.
    """
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            model_bc.value.evaluate(
                extract_features(texts, tags, len(model_bc.value.hashed))
            )[0]
        )

    scored = documents.withColumn(
        "score",
        apply_text_udf(spark, score_batch, "double", _hash_metadata(model.metadata)),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    return F.array(*(F.xxhash64(F.lit(name), name) for name in metadata)).cast(
        "array<long>"
    )


def extract_features(texts: pa.Array, tags: pa.Array, buckets: int) -> Features:
    """Hash the distinct words (L2-normalised per document) and metadata ``tags``, and compute text statistics."""
    block = words.TextBlock(texts)
    tokens = block.runs(words.SYMBOL)
    lines = block.runs(words.SPACE)
    hashes, n_docs = block.hashes(tokens), len(texts)
    distinct_hashes, counts, bounds = ragged.count_distinct(hashes, tokens.bounds)
    bigrams, bigram_bounds = words.hash_shingles(hashes, tokens.bounds, 2)
    n_words = np.diff(tokens.bounds)
    n_distinct = np.diff(bounds)
    n_lines = np.diff(lines.bounds)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_fraction(values: np.ndarray, value_bounds: np.ndarray) -> np.ndarray:
        total = np.diff(value_bounds)
        return safe_divide(
            total - np.diff(ragged.count_distinct(values, value_bounds)[2]), total
        )

    n_chars = ragged.reduce_lists(np.add, tokens.ends - tokens.starts, tokens.bounds)
    doc_indices = ragged.parent_indices(tokens.bounds)
    adjacent_repeat_docs = doc_indices[1:][
        (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    kinds_by_doc = np.split(block.kinds, block.bounds[1:-1])
    kind_counts = np.array(
        [
            np.bincount(doc_kinds, minlength=words.LETTER + 1)
            for doc_kinds in kinds_by_doc
        ]
    )
    n_punctuated_lines = ragged.reduce_lists(
        np.add, block.kinds[lines.ends - 1] == words.PUNCTUATION, lines.bounds, int
    )
    statistics = [
        np.log1p(n_words),
        np.log1p(safe_divide(n_words, n_lines)),
        np.log1p(safe_divide(n_chars, n_words)),
        safe_divide(n_words - n_distinct, n_words),
        safe_divide(
            np.maximum(ragged.reduce_lists(np.maximum, counts, bounds) - 1, 0), n_words
        ),
        safe_divide(np.bincount(adjacent_repeat_docs, minlength=n_docs), n_words),
        duplicate_fraction(bigrams, bigram_bounds),
        duplicate_fraction(block.hashes(lines), lines.bounds),
        safe_divide(
            np.bincount(
                doc_indices[block.kinds[tokens.ends - 1] == words.SYMBOL],
                minlength=n_docs,
            ),
            n_words,
        ),
        safe_divide(n_punctuated_lines, n_lines),
        *(
            safe_divide(kind_counts[:, kind], n_chars)
            for kind in (words.SYMBOL, words.PUNCTUATION, words.DIGIT, words.UPPER)
        ),
    ]

    tag_hashes, tag_bounds = ragged.from_arrow(tags)
    tag_positions = bounds[1:][ragged.parent_indices(tag_bounds)]
    hashed = (
        np.insert(distinct_hashes, tag_positions, tag_hashes.view(np.uint64)) % buckets
    )
    values = np.insert(
        np.repeat(np.maximum(n_distinct, 1) ** -0.5, n_distinct), tag_positions, 1
    )
    return Features(
        np.int32(hashed),
        np.float32(values),
        bounds + tag_bounds,
        np.column_stack(statistics),
    )


def _train_adagrad(
    model: QualityModel,
    features: Features,
    labels: np.ndarray,
    order: np.ndarray,
    steps: int,
    seed: int,
) -> None:
    """Minimise logistic loss with AdaGrad, sampling from ``order`` so results do not depend on input row order."""
    rng = np.random.default_rng(seed)
    model.centre[:] = features.statistics[order].mean(axis=0)
    model.spread[:] = features.statistics[order].std(axis=0) + 0.02
    for param in (model.hashed, model.dense):
        param[:, 1:] = rng.normal(0, 0.01, param[:, 1:].shape)
    lr_scale = np.array([1] + [_FACTOR_RATE_SHARE] * (model.dense.shape[1] - 1))
    params = (model.bias, model.hashed, model.dense)
    bias_acc, hashed_acc, dense_acc = (np.full_like(param, 1e-4) for param in params)

    def update(
        param: np.ndarray,
        acc: np.ndarray,
        rows: np.ndarray | slice,
        grad: np.ndarray,
        lr: object,
    ) -> None:
        grad = grad + _L2_PENALTY * param[rows]
        acc[rows] += grad**2
        param[rows] -= lr * grad / np.sqrt(acc[rows])

    def compute_grad(
        inputs: np.ndarray, param: np.ndarray, errors: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        factor_grad = (
            inputs.T @ (errors[:, None] * sums)
            - param[:, 1:] * (errors @ inputs**2)[:, None]
        )
        return np.column_stack([errors @ inputs, factor_grad])

    for _ in range(steps):
        rows = order[rng.integers(len(order), size=_BATCH_ROWS)]
        batch = features.of_rows(rows)
        scores, sums = model.evaluate(batch)
        errors, sums = ((scores - labels[rows]) / _BATCH_ROWS).astype(
            np.float32
        ), sums.astype(np.float32)
        active, columns = np.unique(batch.hashed, return_inverse=True)
        inputs = np.zeros((_BATCH_ROWS, len(active)), np.float32)
        inputs[ragged.parent_indices(batch.bounds), columns] = batch.values
        dense_grad = compute_grad(
            model.standardise(batch.statistics), model.dense, errors, sums
        )
        update(
            model.hashed,
            hashed_acc,
            active,
            compute_grad(inputs, model.hashed[active], errors, sums),
            _HASHED_RATE * lr_scale,
        )
        update(
            model.dense, dense_acc, slice(None), dense_grad, _STATISTIC_RATE * lr_scale
        )
        update(model.bias, bias_acc, slice(None), errors.sum(), _STATISTIC_RATE)
