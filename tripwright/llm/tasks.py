"""Helpers for running Python on executors in size-limited batches and materialising intermediate results."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import ragged
from tripwright.sources.scratch import materialize
from tripwright.sources.workers import distribute_package

# Sized so that the working arrays for one block of text fit in the CPU cache.
BLOCK_BYTES = 256 << 10

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is installed only on the driver.

    Also caps the Arrow batch size to limit Python worker memory, unless the session already configures it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    distribute_package(spark)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and clean up the upstream shuffle files."""
    return materialize(rows, free_shuffles=True)


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialise` and collect aggregate ``metrics`` in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    materialised = materialise(
        rows.observe(
            observation, *(F.expr(expr).alias(name) for name, expr in metrics.items())
        )
    )
    return materialised, {name: observation.get.get(name) or 0 for name in metrics}


def sanitise_text(column: str = "text") -> Column:
    """Apply the text cleanup shared by all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices. A slice may exceed ``limit``, but by less than the size of its last row."""
    offsets = ragged.run_bounds((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def slice_texts(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group ``texts`` into slices of about ``limit`` bytes without splitting any individual text."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of ``text`` and the corresponding rows of ``extra_columns``."""
    prepare_workers(spark)

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in slice_texts(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not duplicate the call in a downstream filter.
    return F.arrow_udf(apply_in_blocks, return_type).asNondeterministic()(
        sanitise_text(), *extra_columns
    )


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``rows``. It must yield dicts that map column names to arrays."""
    prepare_workers(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.record_batch, func(batch))
        # Python workers are reused and would otherwise hold on to their buffers while idle.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)
