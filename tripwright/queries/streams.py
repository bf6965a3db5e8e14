"""Streaming queries. Each replays its input table in several chunks, restarting the stream after each chunk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripwright import schemas
from tripwright.analytics.health import trip_storage_status
from tripwright.operators.events import exclude_archived_events
from tripwright.operators.keyed import skew_safe_join
from tripwright.queries.ingestion import VETTED_LINES
from tripwright.queries.shared import (
    VALIDATED_FEED_CTE,
    FLAT_COLUMNS,
    VALID_ID_HISTORY_CTE,
    TRIP_STATUS,
    create_empty_warehouse,
    seconds_between_sql,
    load_staged_events,
    create_seeded_warehouse,
    is_valid_point_sql,
)
from tripwright.sources.datasets import load, load_repartitioned
from tripwright.sources.scratch import create_scratch_dir
from tripwright.sources.warehouse import Warehouse
from tripwright.streaming import ingest, monitors
from tripwright.streaming.loops import TimedLoops
from tripwright.streaming.monitors import Monitor
from tripwright.streaming.replay import LineReplay, Replay
from tripwright.streaming.runner import UNTIL_DRAINED

LINE_DELIVERIES = 4


def _feed(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(load(spark, data_dir, "event_feed"), arrival="batch_id")


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    monitor: Monitor,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replay the feed through a monitor and return its output. Monitors of flat events use the staged events."""
    warehouse = warehouse or Warehouse(spark, create_scratch_dir(spark, "tables"))
    if monitor.source == schemas.FEED:
        replay = _feed(spark, data_dir)
    else:
        replay = Replay(
            load_staged_events(spark, data_dir).select(*monitor.source.names),
            arrival="event_id",
        )
    replay.through(
        partial(monitor.start, warehouse, state_partitions=replay.state_partitions)
    )
    return monitor.read(warehouse)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the staging table and return its contents."""
    warehouse = create_empty_warehouse(spark)
    _feed(spark, data_dir).through(partial(ingest.stream_ingest, warehouse))
    position_columns = schemas.FEED_POSITION.names
    return warehouse.staging.read(*position_columns).select(
        *position_columns, *schemas.EVENT.names
    )


STREAM_INGEST_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT feed_id, batch_id, row_number() OVER (ORDER BY batch_id, feed_id) AS event_id, {FLAT_COLUMNS} FROM valid
"""


def stream_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run completion tracking on the feed and return the tracker, with the batch that completed each trip."""
    warehouse = create_empty_warehouse(spark)
    replay = _feed(spark, data_dir)
    replay.through(
        partial(
            ingest.stream_completion,
            warehouse,
            state_partitions=replay.state_partitions,
        )
    )
    return warehouse.tracker.read("completed_batch_id").drop("flushed_at")


STREAM_COMPLETION_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT trip_id, true AS is_complete, batch_id AS completed_batch_id
FROM valid GROUP BY trip_id, batch_id QUALIFY sum(count(*)) OVER (PARTITION BY trip_id ORDER BY batch_id) = 2
"""


def stream_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the full pipeline and return the destination table of each valid event."""
    warehouse = create_empty_warehouse(spark)
    _feed(spark, data_dir).through(partial(ingest.stream_flush, warehouse))
    return skew_safe_join(
        warehouse.placed_events("feed_id"), warehouse.tracker.read(), ["trip_id"]
    ).selectExpr(
        "feed_id",
        "trip_id",
        "timestamp",
        "checkpoint",
        "place",
        "flushed_at IS NOT NULL AS trip_flushed",
    )


STREAM_FLUSH_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT feed_id, trip_id, timestamp, checkpoint,
    CASE WHEN batch_id <= completed_batch_id THEN 'archive' ELSE 'staging' END AS place,
    completed_batch_id IS NOT NULL AS trip_flushed
FROM valid LEFT JOIN ({STREAM_COMPLETION_SQL}) USING (trip_id)
"""


def stream_plain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines without feed positions through the full pipeline and return each line's destination table."""
    warehouse = create_empty_warehouse(spark)
    replay = LineReplay(
        load_repartitioned(spark, data_dir, "event_lines"), LINE_DELIVERIES
    )
    for _ in replay.deliver():
        ingest.start_pipeline_stream(
            warehouse, replay.inbox, UNTIL_DRAINED
        ).awaitTermination()
    rejected_df = warehouse.quarantined_lines.read().selectExpr(
        "'quarantine' AS place", "raw_line AS rejected_line"
    )
    return (
        warehouse.placed_events()
        .drop("event_id")
        .unionByName(rejected_df, allowMissingColumns=True)
    )


STREAM_PLAIN_EVENTS_SQL = f"""
WITH {VETTED_LINES}, delivered AS (
    SELECT *, {LINE_DELIVERIES} * (line_id - low) // (high - low + 1) AS delivery
    FROM vetted, (SELECT min(line_id)::HUGEINT AS low, max(line_id) AS high FROM event_lines) WHERE accepted
), completions AS (
    SELECT trip_id, delivery AS completed_in FROM delivered GROUP BY trip_id, delivery
    QUALIFY sum(count(*)) OVER (PARTITION BY trip_id ORDER BY delivery) = 2
)
SELECT if(delivery <= completed_in, 'archive', 'staging') AS place, {FLAT_COLUMNS}
FROM delivered LEFT JOIN completions USING (trip_id)
UNION ALL BY NAME
SELECT 'quarantine' AS place, raw_line AS rejected_line FROM vetted WHERE NOT accepted
"""


def run_timed_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed while the three loops run on the existing tables, and return each trip's storage status.

    Each event is counted once, so per-trip totals are deterministic. Whether a trip with more than two events is
    flushed depends on timing.
    """
    warehouse = create_seeded_warehouse(
        spark, data_dir, "staged_events", "archived_events", "trip_tracker"
    )
    replay = _feed(spark, data_dir)
    with TimedLoops(warehouse, replay.stream) as loops:
        for _ in replay.deliver():
            loops.catch_up()
    archived_df = warehouse.archive.read()
    # Tracker row versions differ only in flushed_at, which is set once, so grouping by trip gives the current row.
    status_df = trip_storage_status(
        exclude_archived_events(warehouse.staging.read(), archived_df),
        archived_df,
        warehouse.tracker.versions(),
    )
    return status_df.selectExpr(
        "* EXCEPT (flushed_at)", "flushed_at IS NOT NULL AS flushed"
    )


EVENTS_PER_TRIP_AFTER_FEED_SQL = f"""
WITH {VALIDATED_FEED_CTE}, {VALID_ID_HISTORY_CTE}
SELECT trip_id, count(*) AS events
FROM (SELECT trip_id FROM identified UNION ALL SELECT trip_id FROM valid) GROUP BY trip_id
"""


def stream_trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged events and return the resulting summary of each trip."""
    return _run_monitor(spark, data_dir, monitors.TRIP_SUMMARIES)


STREAM_TRIP_SUMMARIES_SQL = f"""
SELECT trip_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS event_count,
    {TRIP_STATUS} AS status,
    first(address ORDER BY timestamp, event_id) FILTER (checkpoint = 'pickup') AS pickup_address,
    first(address ORDER BY timestamp, event_id) FILTER (checkpoint = 'dropoff') AS dropoff_address
FROM staged_events GROUP BY trip_id
"""


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid events in the streamed feed."""
    return _run_monitor(spark, data_dir, monitors.DISTINCT_EVENTS)


STREAM_DEDUPLICATE_EVENTS_SQL = (
    f"WITH {VALIDATED_FEED_CTE} SELECT DISTINCT {FLAT_COLUMNS} FROM valid"
)


def stream_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup and dropoff counts and the cancellation rate over one-hour windows sliding every 15 minutes."""
    return _run_monitor(spark, data_dir, monitors.CANCELLATION_RATE)


STREAM_CANCELLATION_RATE_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(minutes_back) AS window_start, count(*) AS events,
    count(*) FILTER (checkpoint = 'pickup') AS pickups, count(*) FILTER (checkpoint = 'dropoff') AS dropoffs,
    count(*) FILTER (checkpoint = 'cancelled') AS cancellations,
    cancellations / nullif(dropoffs + cancellations, 0) AS cancel_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM staged_events) GROUP BY window_start
"""


def stream_match_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed pickup to the dropoffs for the same trip and rider within the next two hours."""
    return _run_monitor(spark, data_dir, monitors.MATCHED_RIDES)


STREAM_MATCH_DROPOFFS_SQL = f"""
SELECT p.event_id AS pickup_event_id, d.event_id AS dropoff_event_id, trip_id, p.timestamp AS pickup_time,
    {seconds_between_sql("p.timestamp", "d.timestamp")} AS duration_seconds
FROM staged_events p JOIN staged_events d USING (trip_id, rider_id)
WHERE p.checkpoint = 'pickup' AND d.checkpoint = 'dropoff' AND duration_seconds BETWEEN 0 AND 7200
"""


def stream_overdue_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed trips that were neither dropped off nor cancelled within two hours of pickup."""
    return _run_monitor(spark, data_dir, monitors.OVERDUE_TRIPS)


STREAM_OVERDUE_TRIPS_SQL = """
SELECT trip_id, min(timestamp) FILTER (checkpoint = 'pickup') AS pickup_time, pickup_time + INTERVAL 2 HOUR AS due_at,
    min(timestamp) FILTER (checkpoint IN ('dropoff', 'cancelled')) AS closed_at
FROM staged_events GROUP BY trip_id
HAVING due_at < (SELECT max(timestamp) FROM staged_events) AND coalesce(closed_at > due_at, true)
"""


def stream_driver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's last known position and whether they are on a trip."""
    return _run_monitor(spark, data_dir, monitors.DRIVER_POSITIONS)


STREAM_DRIVER_POSITIONS_SQL = f"""
SELECT driver_id, event_id, trip_id, timestamp, location_lat, location_lon,
    coalesce(checkpoint = 'pickup', false) AS on_trip
FROM staged_events WHERE {is_valid_point_sql()}
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY timestamp DESC, event_id DESC) = 1
"""


def stream_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's events into shifts, splitting on inactivity gaps longer than one hour."""
    return _run_monitor(spark, data_dir, monitors.DRIVER_SHIFTS)


STREAM_DRIVER_SHIFTS_SQL = """
WITH gaps AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY driver_id ORDER BY timestamp) + INTERVAL 1 HOUR AS rested
    FROM staged_events
), shifts AS (SELECT *, count(*) FILTER (rested) OVER (PARTITION BY driver_id ORDER BY timestamp) AS shift FROM gaps)
SELECT driver_id, min(timestamp) AS shift_start, max(timestamp) AS shift_end, count(*) AS events,
    count(*) FILTER (checkpoint = 'pickup') AS pickups
FROM shifts GROUP BY driver_id, shift
"""


def stream_events_after_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed events that arrived after their trip was flushed."""
    return _run_monitor(
        spark,
        data_dir,
        monitors.EVENTS_AFTER_FLUSH,
        create_seeded_warehouse(spark, data_dir, "trip_tracker"),
    )


STREAM_EVENTS_AFTER_FLUSH_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT feed_id, trip_id, timestamp, checkpoint, flushed_at, timestamp < flushed_at AS happened_before_flush
FROM valid JOIN trip_tracker USING (trip_id) WHERE flushed_at IS NOT NULL
"""
