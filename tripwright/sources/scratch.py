"""Materialization and caching of reused intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripwright.session import temporary_settings
from tripwright.sources.files import HadoopFileSystem

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="tripwright-")).as_uri()
    HadoopFileSystem(spark, temp_dir).remove_at_exit(temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the Spark application ends."""
    scratch_dir = f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs = HadoopFileSystem(spark, scratch_dir)
    fs.make_folder(scratch_dir)
    fs.remove_at_exit(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write ``rows`` to shared scratch space as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, and the result survives executor loss. Unlike ``checkpoint()``, it also allows column
    pruning and gives the planner accurate size statistics. With ``free_shuffles``, upstream shuffle files are deleted
    immediately instead of at a later garbage collection, which matters when large steps run back to back.
    """
    return _materialize_to_path(
        create_scratch_dir(rows.sparkSession, "rows"), rows, free_shuffles
    )


def _materialize_to_path(
    path: str, rows: DataFrame, free_shuffles: bool = False
) -> DataFrame:
    spark = rows.sparkSession
    with temporary_settings(
        spark, _SHUFFLE_CLEANUP_CONF if free_shuffles else {}, alone=False
    ):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the aggregate ``metric_expr``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"{metric_expr} AS measure"))
    )
    return materialized_df, observation.get["measure"]


class IterationState:
    """Materialized state of an iterative computation. Keeps at most two iterations in scratch space at a time."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(
        self, state_df: DataFrame, metric_expr: str = "count(*)"
    ) -> tuple[DataFrame, Any]:
        """Like :func:`materialize_with_metric`, but then delete the previous state, making it unreadable."""
        spark = state_df.sparkSession
        observation = Observation()
        state_dir = create_scratch_dir(spark, "state")
        materialized_df = _materialize_to_path(
            state_dir,
            state_df.observe(observation, F.expr(f"{metric_expr} AS measure")),
        )
        if self._folder:
            HadoopFileSystem(spark, self._folder).remove(self._folder)
        self._folder = state_dir
        return materialized_df, observation.get.get("measure")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Let AQE coalesce the cached plan, or a small result keeps every shuffle partition and writes a file for each.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
