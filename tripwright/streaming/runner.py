"""Helpers for reading directories as file streams and starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripwright import schemas
from tripwright.session import temporary_settings
from tripwright.sources.files import HadoopFileSystem

# Pass instead of a trigger interval to process all available data and then stop (availableNow).
UNTIL_DRAINED = "until-drained"

# Events can arrive weeks late, so state never expires. Use RocksDB to keep it off the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns several shell commands for every file it renames.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# By default Spark skips files more than a week older than the newest, such as copies with preserved timestamps.
_READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = schemas.FEED,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream files recursively from ``input_dir``, oldest first, using an explicit schema."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**_READ_ALL_FILES_OPTIONS)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(input_dir)


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream text files recursively from ``input_dir``, returning each ``raw_line`` with its ``source_file``."""
    lines = spark.readStream.options(**_READ_ALL_FILES_OPTIONS, lineSep="\n").text(
        input_dir
    )
    return lines.selectExpr("_metadata.file_path AS source_file", "value AS raw_line")


def start_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, str], object],
    progress_folder: str,
    trigger: str,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handle(batch_df, batch_tag)`` per micro-batch, checkpointing to ``progress_folder``.

    On restart, Spark resumes from the checkpoint and replays any unfinished micro-batch with the same rows and tag.
    ``trigger`` is an interval such as ``"5 seconds"``, or :data:`UNTIL_DRAINED`. ``state_partitions`` defaults to
    the session's shuffle partition count and is fixed when the query first runs.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handle(batch_df, f"{query_id}-{batch_id}")

    trigger_kwargs = (
        {"availableNow": True}
        if trigger == UNTIL_DRAINED
        else {"processingTime": trigger}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_kwargs)
    )
    defaults = _STATE_DEFAULTS | (
        _LOCAL_DISK_DEFAULTS
        if HadoopFileSystem(spark, progress_folder).is_local
        else {}
    )
    overrides = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with temporary_settings(spark, defaults, overrides):
        return writer.option("checkpointLocation", progress_folder).start()
