"""Deterministic, size-limited sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.tasks import materialise_with_metrics


def bounded_sample(df: DataFrame, key: str, row_count: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``row_count`` rows in ``df`` by hashing their unique ``key``."""
    if row_count <= max_rows:
        return df
    rank = F.pmod(F.xxhash64(key), F.lit(row_count))
    # Filter first so that each task does not send its own ``max_rows`` rows to the global limit.
    return df.filter(rank < 1.1 * max_rows + 30).orderBy(rank, key).limit(max_rows)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the documents for at most ``max_rows`` labelled ids, with a ``label`` of 0 or 1.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels are ignored, and conflicting labels resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", F.col("label").cast("boolean").cast("int")
    ).dropna()
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents, "doc_id", "left_semi")
    )
    matched_labels, metrics = materialise_with_metrics(matched_labels, rows="count(*)")
    sampled_labels = bounded_sample(matched_labels, "doc_id", metrics["rows"], max_rows)
    return documents.drop("label").join(F.broadcast(sampled_labels), "doc_id")
