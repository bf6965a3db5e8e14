"""Read ride tables over JDBC to migrate a service off PostgreSQL.

The PostgreSQL JDBC driver must be on Spark's classpath. Pass credentials in the URL or in ``properties``.
"""

import uuid
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

MAX_CONNECTIONS = 16


def build_partition_predicates(column: str, bounds: list[str]) -> list[str]:
    """Build range predicates from the ascending SQL literals in ``bounds``, so that every row matches exactly one."""
    if not bounds:
        return ["TRUE"]
    inner_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [f"{column} < {bounds[0]}", *inner_predicates, f"{column} >= {bounds[-1]}"]


def get_uuid_partition_bounds(num_partitions: int) -> list[str]:
    """Return SQL literals that partition random UUIDs evenly."""
    return [
        f"'{uuid.UUID(int=(i << 128) // num_partitions)}'"
        for i in range(1, num_partitions)
    ]


def get_numeric_partition_bounds(
    lower: int, upper: int, num_partitions: int
) -> list[str]:
    """Return SQL literals that evenly partition the inclusive range from ``lower`` to ``upper``."""
    return [
        str(lower + (upper - lower + 1) * i // num_partitions)
        for i in range(1, num_partitions)
    ]


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast JDBC columns to ``schema``. JSONB columns are read as strings and parsed into arrays of structs."""
    columns = (
        (
            F.from_json(field.name, field.dataType, {"mode": "FAILFAST"})
            if isinstance(field.dataType, ArrayType)
            else F.col(field.name).cast(field.dataType)
        )
        for field in schema
    )
    return df.select(*columns).toDF(*schema.names)


def read_postgres_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    num_connections: int = MAX_CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an event, tracker or trips table in parallel, partitioned by primary key range.

    Each partition is read in its own transaction, so the database should not be written to during the read.
    """
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **(properties or {})}
    if "event_id" in schema.names:
        bounds_query = f"(SELECT coalesce(min(event_id), 0) AS low, coalesce(max(event_id), 0) AS high FROM {table}) AS ids"
        min_id, max_id = spark.read.jdbc(url, bounds_query, properties=options).first()
        predicates = build_partition_predicates(
            "event_id", get_numeric_partition_bounds(min_id, max_id, num_connections)
        )
    else:
        predicates = build_partition_predicates(
            "trip_id", get_uuid_partition_bounds(num_connections)
        )
    return cast_to_schema(
        spark.read.jdbc(url, table, predicates=predicates, properties=options), schema
    )
