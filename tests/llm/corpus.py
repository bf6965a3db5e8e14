"""Small synthetic corpora for the tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = (
    "label score predicted passages spans block bit masks row size copies quality weight target ids tags found "
    "digest original host path rule verdict prefix node leaf vector rank bucket shingles kept class_id _slice"
).split()


def random_words(seed: int, count: int, vocabulary_size: int = 3000) -> list[str]:
    """Sample random words from a fixed vocabulary."""
    word_ids = random.Random(seed).choices(range(vocabulary_size), k=count)
    return [
        "w" + "".join(string.ascii_lowercase[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def random_text(seed: int, count: int) -> str:
    """Generate a line of random words."""
    return " ".join(random_words(seed, count))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(rows, "doc_id long, text string")


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, label)`` rows."""
    return spark.createDataFrame(rows, "doc_id long, label int")


def make_vectors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding)`` rows."""
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's own columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*_CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def reference_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in node_ids}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
