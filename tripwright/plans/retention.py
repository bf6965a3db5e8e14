"""Delete trips that are past their retention date."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.ids import canonical_trip_id
from tripwright.functions.times import time_literal
from tripwright.operators.keyed import skew_safe_join
from tripwright.plans.steps import log_report, run_concurrently
from tripwright.sources.files import HadoopFileSystem
from tripwright.sources.scratch import materialize_with_metric
from tripwright.sources.table import PART_COLUMN, Table
from tripwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PurgeReport:
    """Counts of rows deleted per table, bytes freed and bytes in replaced files that have not been deleted."""

    archived_rows: int = 0
    tracker_rows: int = 0
    trip_rows: int = 0
    bytes_freed: int = 0
    bytes_unused: int = 0


def get_trip_retention_status(
    warehouse: Warehouse, keep_from: str | datetime
) -> DataFrame:
    """Return each trip's row count per table, its ``last_activity`` outside staging and an ``expired`` flag.

    A trip is expired if it has no staged events and no activity at or after ``keep_from``. Events whose trip id is
    not a UUID are grouped by the raw id string.
    """
    sources = {
        "staged_rows": (
            warehouse.staging,
            _event_trip_key(),
            "CAST(NULL AS TIMESTAMP_NTZ)",
        ),
        "archived_rows": (warehouse.archive, _event_trip_key(), "timestamp"),
        "tracker_rows": (warehouse.tracker, F.col("trip_id"), "flushed_at"),
        "trip_rows": (
            warehouse.trips,
            F.col("trip_id"),
            "greatest(start_time, end_time)",
        ),
    }
    activity_dfs = (
        table.read().select(key, F.lit(name), F.expr(time))
        for name, (table, key, time) in sources.items()
    )
    counts = (F.expr(f"count_if(kind = '{name}') AS {name}") for name in sources)
    by_trip = (
        reduce(DataFrame.union, activity_dfs)
        .toDF("trip_id", "kind", "time")
        .groupBy("trip_id")
    )
    is_recent = F.coalesce(
        F.col("last_activity") >= time_literal(keep_from), F.lit(False)
    )
    trip_stats = by_trip.agg(F.expr("max(time) AS last_activity"), *counts)
    return trip_stats.withColumn("expired", F.expr("staged_rows = 0") & ~is_recent)


def purge_expired_trips(warehouse: Warehouse, keep_from: str | datetime) -> PurgeReport:
    """Delete all rows of expired trips from the archive, the tracker and the trips table.

    A partially deleted trip is still expired, so the next run completes an interrupted purge. Replaced files are
    deleted if this run wrote them and their grace period has elapsed. Those from earlier runs are only counted, and
    can be listed with ``Table.unused_folders``. External files are never modified or deleted.
    """
    expired = get_trip_retention_status(warehouse, keep_from).filter("expired")
    sums_sql = ", ".join(
        f"coalesce(sum({name}), 0)"
        for name in ("archived_rows", "tracker_rows", "trip_rows")
    )
    expired, row_counts = materialize_with_metric(expired, f"struct({sums_sql})")
    expired_keys = expired.selectExpr("trip_id AS trip_key", "expired")
    tables = warehouse.main_tables.values()
    freed_before = sum(table.bytes_freed for table in tables)
    run_concurrently(
        warehouse.spark,
        partial(
            _delete_expired_rows, warehouse.archive, _event_trip_key(), expired_keys
        ),
        partial(
            _delete_expired_rows, warehouse.tracker, F.col("trip_id"), expired_keys
        ),
        partial(_delete_expired_rows, warehouse.trips, F.col("trip_id"), expired_keys),
    )
    for table in tables:
        table.free_replaced()
    fs = HadoopFileSystem(warehouse.spark, warehouse.root)
    bytes_unused = sum(
        fs.size(path) for table in tables for path in table.unused_folders()
    )
    return log_report(
        PurgeReport(
            *row_counts,
            sum(table.bytes_freed for table in tables) - freed_before,
            bytes_unused,
        )
    )


def _event_trip_key() -> Column:
    return F.coalesce(canonical_trip_id(), "trip_id")


def _delete_expired_rows(table: Table, trip: Column, keys: DataFrame) -> None:
    snapshot = table.snapshot()
    df = table.read(
        *table.spec.bookkeeping.names, PART_COLUMN, snapshot=snapshot
    ).withColumn("trip_key", trip)
    table.draft_removal(
        snapshot, skew_safe_join(df, keys, ["trip_key"]), "expired"
    ).publish()
