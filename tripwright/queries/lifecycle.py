"""Queries for tracking and flushing trips and maintaining the staging and archive tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.analytics.health import events_per_date, trip_storage_status
from tripwright.functions.ids import canonical_trip_id
from tripwright.operators import lifecycle as rules
from tripwright.operators.keyed import skew_safe_join
from tripwright.plans import lifecycle as jobs
from tripwright.plans import maintenance, repair, retention, service
from tripwright.queries.shared import (
    VALIDATED_FEED_CTE,
    FLAT_COLUMNS,
    FLUSH_TIME,
    create_empty_warehouse,
    load_staged_events,
    create_seeded_warehouse,
    uuid_sql,
)
from tripwright.sources.datasets import load
from tripwright.sources.scratch import materialize
from tripwright.sources.warehouse import Warehouse

ARCHIVE_APPENDS = 3
SILENT_SINCE = "2024-01-22"
KEEP_FROM = "2023-12-25"

_PENDING = "pending AS (SELECT trip_id FROM trip_tracker WHERE is_complete AND flushed_at IS NULL)"


def detect_complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with exactly two staged events."""
    return rules.detect_complete_trips(load_staged_events(spark, data_dir))


DETECT_COMPLETE_TRIPS_SQL = f"""
SELECT trip_id FROM (SELECT {uuid_sql()} AS trip_id FROM staged_events)
WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) = 2
"""


def track_completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly completed trips into the tracker and return it, with inserted rows flagged by ``is_new``."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "staged_events", "trip_tracker"
    )
    existing_df = warehouse.tracker.read().selectExpr("trip_id", "false AS is_new")
    jobs.track_completed_trips(warehouse)
    return (
        warehouse.tracker.read()
        .join(existing_df, "trip_id", "left")
        .fillna({"is_new": True})
    )


TRACK_COMPLETED_TRIPS_SQL = f"""
SELECT *, false AS is_new FROM trip_tracker
UNION ALL
SELECT trip_id, true, NULL, true FROM ({DETECT_COMPLETE_TRIPS_SQL}) ANTI JOIN trip_tracker USING (trip_id)
"""


def select_flushable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged events that the next flush would archive."""
    return rules.select_flushable_events(
        load_staged_events(spark, data_dir), load(spark, data_dir, "trip_tracker")
    )


SELECT_FLUSHABLE_EVENTS_SQL = f"""
WITH {_PENDING}
SELECT * FROM (SELECT * REPLACE ({uuid_sql()} AS trip_id) FROM staged_events) SEMI JOIN pending USING (trip_id)
"""


def evict_flushed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that would remain in staging after the next flush."""
    return rules.evict_flushed_events(
        load_staged_events(spark, data_dir), load(spark, data_dir, "trip_tracker")
    )


EVICT_FLUSHED_EVENTS_SQL = f"SELECT * FROM staged_events ANTI JOIN ({SELECT_FLUSHABLE_EVENTS_SQL}) USING (event_id)"


def mark_flushed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracker with ``flushed_at`` set for the trips pending a flush."""
    return rules.mark_flushed(load(spark, data_dir, "trip_tracker"), FLUSH_TIME)


MARK_FLUSHED_SQL = f"""
SELECT trip_id, is_complete, coalesce(flushed_at, CASE WHEN is_complete THEN TIMESTAMP '{FLUSH_TIME}' END) AS flushed_at
FROM trip_tracker
"""


def flush_completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush completed trips and return every staged and archived event with its trip's ``flushed_at``."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "staged_events", "archived_events", "trip_tracker"
    )
    jobs.flush_completed_trips(warehouse, FLUSH_TIME)
    flush_times_df = warehouse.tracker.read().selectExpr(
        "trip_id AS trip_key", "flushed_at"
    )
    events_df = warehouse.placed_events().withColumn("trip_key", canonical_trip_id())
    return skew_safe_join(events_df, flush_times_df, ["trip_key"]).drop("trip_key")


FLUSH_COMPLETED_TRIPS_SQL = f"""
WITH placed AS (
    SELECT 'staging' AS place, * FROM ({EVICT_FLUSHED_EVENTS_SQL})
    UNION ALL
    SELECT 'archive', * FROM archived_events
    UNION ALL
    SELECT 'archive', * FROM ({SELECT_FLUSHABLE_EVENTS_SQL}) ANTI JOIN archived_events USING (event_id)
)
SELECT placed.*, stamps.flushed_at
FROM placed LEFT JOIN ({MARK_FLUSHED_SQL}) stamps ON stamps.trip_id = {uuid_sql("placed.trip_id")}
"""


def run_service_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feed ingestion, tracking and flush on the seeded tables and return each trip's storage status."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "staged_events", "archived_events", "trip_tracker"
    )
    service.run_service_cycle(
        warehouse, load(spark, data_dir, "event_feed"), FLUSH_TIME
    )
    return trip_storage_status(
        warehouse.staging.read(), warehouse.archive.read(), warehouse.tracker.read()
    )


RUN_SERVICE_CYCLE_SQL = f"""
WITH {VALIDATED_FEED_CTE}, staging AS (
    SELECT trip_id, count(*) AS events, count(*) FILTER (NOT archived) AS unarchived
    FROM (
        SELECT {uuid_sql()} AS trip_id, event_id IN (SELECT event_id FROM archived_events) AS archived
        FROM staged_events
        UNION ALL
        SELECT trip_id, false FROM valid
    ) WHERE trip_id IS NOT NULL GROUP BY trip_id
), archive AS (
    SELECT trip_id, count(*) AS events FROM (SELECT {uuid_sql()} AS trip_id FROM archived_events)
    WHERE trip_id IS NOT NULL GROUP BY trip_id
), tracker AS (
    SELECT *, is_complete AND flushed_at IS NULL AS pending FROM trip_tracker
    UNION ALL
    SELECT trip_id, true, NULL, true FROM staging ANTI JOIN trip_tracker USING (trip_id) WHERE events = 2
)
SELECT trip_id,
    CASE WHEN pending THEN 0 ELSE coalesce(staging.events, 0) END AS staged_count,
    coalesce(archive.events, 0) + coalesce(CASE WHEN pending THEN unarchived END, 0) AS archived_count,
    is_complete,
    CASE WHEN pending THEN TIMESTAMP '{FLUSH_TIME}' ELSE flushed_at END AS flushed_at
FROM staging FULL JOIN archive USING (trip_id) FULL JOIN tracker USING (trip_id)
"""


def archive_silent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive staged trips inactive since 22 January 2024 and report which table holds each event."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "staged_events", "archived_events"
    )
    jobs.archive_inactive_trips(warehouse, SILENT_SINCE)
    return warehouse.placed_events().select("place", "event_id", "trip_id", "timestamp")


ARCHIVE_SILENT_TRIPS_SQL = f"""
WITH staging AS (
    SELECT *, canonical IS NOT NULL AND max(timestamp) OVER (PARTITION BY canonical) < '{SILENT_SINCE}' AS silent
    FROM (SELECT *, {uuid_sql()} AS canonical FROM staged_events)
)
SELECT 'staging' AS place, event_id, trip_id, timestamp FROM staging WHERE NOT silent
UNION ALL
SELECT 'archive', event_id, trip_id, timestamp FROM archived_events
UNION ALL
SELECT 'archive', event_id, canonical, timestamp FROM staging ANTI JOIN archived_events USING (event_id) WHERE silent
"""


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging and return the remaining events with their trip's completeness before and after."""
    return maintenance.deduplicate_staging(
        create_seeded_warehouse(spark, data_dir, "staged_events")
    )


DEDUPLICATE_EVENTS_SQL = f"""
SELECT min(event_id) AS event_id, trip_id, timestamp, checkpoint, count(*) AS copies,
    sum(count(*)) OVER (PARTITION BY trip_id) = 2 AS complete_before,
    count(*) OVER (PARTITION BY trip_id) = 2 AS complete_after
FROM staged_events GROUP BY {FLAT_COLUMNS}
"""


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive in several appends, compact it, and return event statistics and file counts per date."""
    warehouse = create_empty_warehouse(spark)
    archived_df = load(spark, data_dir, "archived_events")
    # Bucket by hash so each row is appended exactly once, regardless of how the input is partitioned on each read.
    bucket = F.expr(
        f"width_bucket(hash(event_id), {-(2**31)}, {2**31}, {ARCHIVE_APPENDS})"
    )
    for bucket_id in range(1, ARCHIVE_APPENDS + 1):
        warehouse.archive.append(archived_df.filter(bucket == bucket_id))
    before_df = (
        warehouse.archive.data_files()
        .groupBy("event_date")
        .agg(F.expr("count(*) AS files_before"))
    )
    maintenance.compact_archive(warehouse)
    after_df = (
        warehouse.archive.data_files()
        .groupBy("event_date")
        .agg(F.expr("count(*) AS files_after"))
    )
    return (
        events_per_date(warehouse.archive.read())
        .join(before_df, "event_date")
        .join(after_df, "event_date")
    )


ARCHIVE_PER_DATE_SQL = """
SELECT timestamp::DATE AS event_date, count(*) AS events, count(DISTINCT trip_id) AS trips,
    min(event_id) AS min_event_id, max(event_id) AS max_event_id,
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM archived_events GROUP BY event_date
"""


def _get_trip_storage_status(warehouse: Warehouse) -> DataFrame:
    tracker_df = warehouse.tracker.read()
    status_df = trip_storage_status(
        warehouse.staging.read(), warehouse.archive.read(), tracker_df
    )
    return status_df.join(
        tracker_df.selectExpr("trip_id", "true AS is_tracked"), "trip_id", "left"
    )


def repair_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staging, archive and tracker tables and return each trip's changes and final storage status."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "staged_events", "archived_events", "trip_tracker"
    )
    before_df = materialize(
        _get_trip_storage_status(warehouse).selectExpr("trip_id", "struct(*) AS before")
    )
    repair.repair_trip_tables(warehouse, FLUSH_TIME)
    comparison_df = before_df.join(
        _get_trip_storage_status(warehouse), "trip_id", "left"
    )
    return comparison_df.fillna(0, ["staged_count", "archived_count"]).selectExpr(
        "trip_id",
        """CASE WHEN before.is_tracked AND is_tracked IS NULL THEN 'removed'
                WHEN is_tracked AND before.is_tracked IS NULL THEN 'added'
                WHEN flushed_at <=> before.flushed_at THEN 'none' ELSE 'stamped' END AS tracker_action""",
        "archived_count - before.archived_count AS moved_events",
        "staged_count",
        "archived_count",
        "is_complete",
        "flushed_at",
    )


REPAIR_TRIP_TABLES_SQL = f"""
WITH staging AS (
    SELECT {uuid_sql()} AS trip_id, count(*) AS staged,
        count(*) FILTER (event_id NOT IN (SELECT event_id FROM archived_events)) AS unarchived
    FROM staged_events GROUP BY 1
), archive AS (
    SELECT {uuid_sql()} AS trip_id, count(*) AS archived FROM archived_events GROUP BY 1
), moved AS (
    SELECT trip_id, tracked, is_complete, flushed_at, flushed_at IS NOT NULL OR archived IS NOT NULL AS moves,
        if(moves, coalesce(unarchived, 0), 0) AS moved_events, if(moves, 0, coalesce(staged, 0)) AS staged_count,
        coalesce(archived, 0) + moved_events AS archived_count, archived_count > 0 AND flushed_at IS NULL AS stamps
    FROM staging FULL JOIN archive USING (trip_id)
        FULL JOIN (SELECT *, true AS tracked FROM trip_tracker) USING (trip_id)
    WHERE trip_id IS NOT NULL
)
SELECT trip_id,
    CASE WHEN stamps THEN if(tracked, 'stamped', 'added')
         WHEN tracked AND staged_count + archived_count = 0 THEN 'removed' ELSE 'none' END AS tracker_action,
    moved_events, staged_count, archived_count,
    CASE WHEN stamps THEN true WHEN tracker_action = 'none' THEN is_complete END AS is_complete,
    CASE WHEN stamps THEN TIMESTAMP '{FLUSH_TIME}' WHEN tracker_action = 'none' THEN flushed_at END AS flushed_at
FROM moved
"""


def purge_expired_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge trips using a retention cutoff of 25 December 2023 and return each trip's expiry status and row counts."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "staged_events", "archived_events", "trip_tracker", "trips"
    )
    count_cols = ["archived_rows", "tracker_rows", "trip_rows"]
    status_cols = ["trip_id", "last_activity", "expired"]
    total_sql = f"({' + '.join(count_cols)})"
    before_df = materialize(
        retention.get_trip_retention_status(warehouse, KEEP_FROM).selectExpr(
            *status_cols, f"{total_sql} AS had"
        )
    )
    retention.purge_expired_trips(warehouse, KEEP_FROM)
    after_df = retention.get_trip_retention_status(warehouse, KEEP_FROM).select(
        "trip_id", *count_cols
    )
    comparison_df = before_df.join(after_df, "trip_id", "left").fillna(0, count_cols)
    return comparison_df.selectExpr(
        *status_cols, f"had - {total_sql} AS removed_rows", *count_cols
    )


PURGE_EXPIRED_TRIPS_SQL = f"""
WITH traces AS (
    SELECT coalesce({uuid_sql()}, trip_id) AS trip_id, 'staging' AS kind, NULL::TIMESTAMP AS time FROM staged_events
    UNION ALL SELECT coalesce({uuid_sql()}, trip_id), 'archive', timestamp FROM archived_events
    UNION ALL SELECT trip_id, 'tracker', flushed_at FROM trip_tracker
    UNION ALL SELECT trip_id, 'trips', greatest(start_time, end_time) FROM trips
), verdicts AS (
    SELECT trip_id, max(time) AS last_activity,
        NOT bool_or(kind = 'staging') AND coalesce(max(time) < '{KEEP_FROM}', true) AS expired
    FROM traces GROUP BY trip_id
)
SELECT trip_id, last_activity, expired, count(*) FILTER (expired) AS removed_rows,
    count(*) FILTER (kind = 'archive' AND NOT expired) AS archived_rows,
    count(*) FILTER (kind = 'tracker' AND NOT expired) AS tracker_rows,
    count(*) FILTER (kind = 'trips' AND NOT expired) AS trip_rows
FROM traces JOIN verdicts USING (trip_id) GROUP BY trip_id, last_activity, expired
"""
