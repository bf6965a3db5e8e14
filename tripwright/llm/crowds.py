"""Detection of dense clusters: vectors so close to a centroid that every pair meets the similarity threshold.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the threshold angle of
each other. Each cluster is therefore a clique whose edge count follows from its size, which avoids pairwise
comparisons within large groups of near-duplicates.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm import ragged
from tripwright.llm.tasks import map_batches, materialise, materialise_with_metrics
from tripwright.llm.vectors import half_angle_cosine, normalize_vectors
from tripwright.operators.keyed import skew_safe_join, top_n_per_key

_CENTROID_SAMPLE_SIZE = 64
_ROUNDING_TOLERANCE = 1e-9


def find_crowds(
    nodes_df: DataFrame, threshold: float, dim: int, min_leaf_size: int
) -> DataFrame:
    """Return the cluster id (``crowd``) of each ``node`` that belongs to a dense cluster.

    ``nodes_df`` holds every node's ``embedding`` and ``leaves``. Each leaf with more than ``min_leaf_size`` nodes uses
    its lowest-hash node as an anchor, so leaves covering the same group usually share an anchor. The centroid is the
    mean of a sample of nodes similar to the anchor, and each node is assigned to the lowest-hash cluster whose
    centroid is close enough. The clusters found affect only how many pairs remain to be compared.
    """
    members_df = nodes_df.select("node", F.explode("leaves").alias("leaf"))
    leaves_df = members_df.groupBy("leaf").agg(
        F.count("*").alias("size"), F.expr("min_by(node, xxhash64(node)) AS crowd")
    )
    anchors_df, metrics = materialise_with_metrics(
        leaves_df.filter(F.col("size") > min_leaf_size), rows="count(*)"
    )
    candidates_df = skew_safe_join(members_df, anchors_df, ["leaf"], "inner").select(
        "node", "crowd"
    )
    if not metrics["rows"]:
        return candidates_df.limit(0)

    def compute_centroid(sample: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(sample.sort_by("position")["embedding"], dim)
        vector_sum = unit_vectors[
            unit_vectors @ unit_vectors[0] >= threshold - _ROUNDING_TOLERANCE
        ].sum(axis=0, keepdims=True)
        return pa.table(
            {"crowd": sample["crowd"][:1], "centre": ragged.from_matrix(vector_sum)}
        )

    def filter_candidates(batch: pa.RecordBatch) -> Iterator[dict]:
        cosines = (
            normalize_vectors(batch["embedding"], dim)
            * normalize_vectors(batch["centre"], dim)
        ).sum(axis=1)
        is_member = cosines >= half_angle_cosine(threshold) + _ROUNDING_TOLERANCE
        yield {name: batch[name].filter(is_member) for name in ("node", "crowd")}

    candidates_df = materialise(candidates_df.distinct())
    embeddings_df = nodes_df.select("node", "embedding")
    sample_df = top_n_per_key(
        candidates_df, ["crowd"], ["xxhash64(node)"], _CENTROID_SAMPLE_SIZE
    ).join(embeddings_df, "node")
    centroids_df = materialise(
        sample_df.groupBy("crowd").applyInArrow(
            compute_centroid, "crowd long, centre array<double>"
        )
    )
    joined_df = skew_safe_join(
        candidates_df.join(embeddings_df, "node"), centroids_df, ["crowd"], "inner"
    )
    matches_df = map_batches(joined_df, filter_candidates, "node long, crowd long")
    return materialise(
        matches_df.groupBy("node").agg(
            F.expr("min_by(crowd, xxhash64(crowd)) AS crowd")
        )
    )
