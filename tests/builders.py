"""Test data builders with sensible defaults, so tests specify only the relevant fields. All values are synthetic."""

import random
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripwright import schemas

MONDAY = datetime(2024, 1, 1)


def trip_id(number: int) -> str:
    """Return a canonical UUID that contains letters and sorts by ``number``."""
    return str(uuid.UUID(int=(0xABCDEF << 104) + number))


def at_minute(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after ``MONDAY``."""
    return MONDAY + timedelta(minutes=minutes)


def incompressible_text(seed: int, length: int = 2000) -> str:
    """Generate long, incompressible text that measurably increases the size of any shuffle that includes it."""
    return random.Random(seed).randbytes(length // 2).hex()


def make_event(
    event_id: int,
    trip: int | str,
    checkpoint: str | None = "pickup",
    **overrides: object,
) -> dict:
    """Build a stored event whose timestamp, coordinates and address are derived from its id."""
    return {
        "event_id": event_id,
        "trip_id": trip if isinstance(trip, str) else trip_id(trip),
        "rider_id": "rider-1",
        "driver_id": "driver-1",
        "timestamp": at_minute(event_id),
        "location_lat": event_id / 100,
        "location_lon": -event_id / 100,
        "address": f"{event_id} Test Street",
        "status": "completed",
        "checkpoint": checkpoint,
        **overrides,
    }


def make_feed_event(
    feed_id: int,
    batch_id: int,
    trip: int | str | None,
    checkpoint: str | None = "pickup",
    **overrides: object,
) -> dict:
    """Build a feed event with valid defaults, which ``overrides`` can replace."""
    return {
        "feed_id": feed_id,
        "batch_id": batch_id,
        "trip_id": trip_id(trip) if isinstance(trip, int) else trip,
        "rider_id": "rider-1",
        "driver_id": "driver-1",
        "timestamp": at_minute(feed_id).isoformat(),
        "location": {"lat": 1.5, "lon": 2.5, "address": "1 Test Street"},
        "status": "completed",
        "checkpoint": checkpoint,
        **overrides,
    }


def trip(number: int, **overrides: object) -> dict:
    """Build a stored trip row; unspecified columns are null."""
    return {"trip_id": trip_id(number), "start_time": at_minute(number), **overrides}


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table using the types of a Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.EVENT
) -> DataFrame:
    """Create a DataFrame from the rows."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_parquet_file(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Atomically write rows to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(to_arrow_table(rows, schema), temp_path)
    return str(temp_path.rename(path))


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect a DataFrame as plain dicts, sorted by ``sort_columns``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def column(df: DataFrame, name: str) -> list:
    """Collect one column as a sorted list."""
    return sorted(df.select(name).toArrow()[0].to_pylist())


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
