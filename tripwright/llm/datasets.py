"""Loaders for the corpus tables in a dataset directory: ``documents``, ``labels``, ``embeddings`` and ``pages``."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.bpe import Vocabulary
from tripwright.sources.datasets import get_table_path
from tripwright.sources.files import HadoopFileSystem

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if it is too small to give every core an input split."""
    path = get_table_path(data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    df = load(spark, data_dir, "documents")
    return (
        df.repartition(parallelism)
        if HadoopFileSystem(spark, path).size(path) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def load_vocabulary(
    tokenizer_dir: str | None = None, filename: str = "byte_bpe_50k.tiktoken"
) -> Vocabulary:
    """Load a vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Vocabulary.from_file(os.path.join(tokenizer_dir, filename))


@dataclass(frozen=True)
class LabelSplit:
    """A train/holdout split for a label ``column``: document ids are hashed into ``folds`` and one fold is held out."""

    column: str
    folds: int
    held_out_fold: int

    @property
    def held_out(self) -> Column:
        """Whether a row's ``doc_id`` is in the held-out fold."""
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.folds == self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the ``doc_id`` and ``label`` of rows in the training folds."""
        return (
            load(spark, data_dir, "labels")
            .filter(~self.held_out)
            .select("doc_id", F.col(self.column).alias("label"))
        )


QUALITY_LABELS = LabelSplit("quality", folds=5, held_out_fold=0)
TOXICITY_LABELS = LabelSplit("toxic", folds=4, held_out_fold=2)
