"""Dataset loaders. A dataset is a directory that stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tripwright import schemas
from tripwright.sources.files import HadoopFileSystem

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 << 20

DATASET_SCHEMAS = {
    "event_feed": schemas.FEED,
    "event_lines": schemas.LINE,
    "staged_events": schemas.EVENT,
    "archived_events": schemas.EVENT,
    "trip_tracker": schemas.TRACKER,
    "trips": schemas.TRIP,
    "incoming_trips": schemas.INCOMING_TRIP,
    "search_requests": schemas.SEARCH_REQUEST,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def load_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Load a table for expensive per-row work, repartitioning it if it is too small for the scan to use all cores."""
    path = get_table_path(data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    df = load(spark, data_dir, table_name)
    return (
        df.repartition(parallelism)
        if HadoopFileSystem(spark, path).size(path) < parallelism * _ROW_GROUP_BYTES
        else df
    )
