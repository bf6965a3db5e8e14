"""Reports on ingestion health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.analytics import health
from tripwright.queries.shared import (
    VALIDATED_FEED_CTE,
    VALID_ID_HISTORY_CTE,
    TRIP_STATUS,
    history,
    seconds_between_sql,
    load_staged_events,
    uuid_sql,
)
from tripwright.sources.datasets import load


def batch_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all-or-nothing ingestion accepts each feed batch, and the valid data lost when it is rejected."""
    return health.batch_ingest_report(load(spark, data_dir, "event_feed"))


BATCH_INGEST_REPORT_SQL = f"""
WITH {VALIDATED_FEED_CTE}, vetted AS (SELECT *, bool_and(is_valid) OVER (PARTITION BY batch_id) AS accepted FROM checked)
SELECT batch_id, count(*) AS events, count(*) FILTER (NOT is_valid) AS invalid_events, accepted,
    min(feed_id) FILTER (NOT is_valid) AS first_invalid_feed_id,
    count(*) FILTER (is_valid AND NOT accepted) AS lost_valid_events,
    count(DISTINCT trip_id) FILTER (is_valid AND NOT accepted AND partly_stored) AS trips_cut
FROM (SELECT *, bool_or(accepted) OVER (PARTITION BY trip_id) AS partly_stored FROM vetted)
GROUP BY batch_id, accepted
"""


def staging_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips still in staging by reason and last event date."""
    return health.staging_backlog(
        load_staged_events(spark, data_dir), load(spark, data_dir, "trip_tracker")
    )


STAGING_BACKLOG_SQL = f"""
WITH waiting AS (
    SELECT canonical, count(*) AS size, max(timestamp)::DATE AS last_event_date
    FROM (SELECT *, {uuid_sql()} AS canonical FROM staged_events) GROUP BY canonical, coalesce(canonical, trip_id)
)
SELECT CASE WHEN canonical IS NULL THEN 'malformed_id'
            WHEN flushed_at IS NOT NULL THEN 'already_stamped'
            WHEN is_complete THEN 'awaiting_flush'
            WHEN trip_id IS NOT NULL THEN 'marked_incomplete'
            WHEN size = 1 THEN 'awaiting_second_event'
            WHEN size = 2 THEN 'awaiting_tracker'
            ELSE 'too_many_events' END AS reason,
    last_event_date, count(*) AS trips, sum(size)::BIGINT AS events
FROM waiting LEFT JOIN trip_tracker ON canonical = trip_id GROUP BY ALL
"""


def reconcile_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by their presence in the staging, archive, tracker and trips tables."""
    tables = (
        load(spark, data_dir, name)
        for name in ("staged_events", "archived_events", "trip_tracker", "trips")
    )
    return health.reconcile_trip_tables(*tables)


RECONCILE_TRIP_TABLES_SQL = f"""
WITH staging AS (
    SELECT {uuid_sql()} AS id, count(*) AS staged,
        count(*) FILTER (event_id IN (SELECT event_id FROM archived_events)) AS doubled
    FROM staged_events GROUP BY id
), archive AS (SELECT {uuid_sql()} AS id, count(*) AS archived FROM archived_events GROUP BY id), tracker AS (
    SELECT trip_id AS id,
        CASE WHEN flushed_at IS NOT NULL THEN 'stamped' WHEN is_complete THEN 'pending' ELSE 'incomplete' END AS state
    FROM trip_tracker
)
SELECT staged IS NOT NULL AS in_staging, archived IS NOT NULL AS in_archive, start_time IS NOT NULL AS in_trips,
    coalesce(state, 'absent') AS tracker_state, count(*) AS trips, coalesce(sum(staged), 0)::BIGINT AS staged_rows,
    coalesce(sum(archived), 0)::BIGINT AS archived_rows, coalesce(sum(doubled), 0)::BIGINT AS rows_in_both,
    min(id) AS example_trip_id
FROM staging FULL JOIN archive USING (id) FULL JOIN tracker USING (id)
    FULL JOIN (SELECT trip_id AS id, start_time FROM trips) USING (id)
WHERE id IS NOT NULL GROUP BY ALL
"""


def trip_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged trips by first checkpoint, last checkpoint, event count bucket and status."""
    return health.trip_outcome_matrix(load_staged_events(spark, data_dir))


TRIP_OUTCOME_MATRIX_SQL = f"""
WITH outcomes AS (
    SELECT first(coalesce(checkpoint, 'none') ORDER BY timestamp, event_id) AS first_checkpoint,
        last(coalesce(checkpoint, 'none') ORDER BY timestamp, event_id) AS last_checkpoint,
        ['one', 'two', 'more'][least(count(*), 3)] AS size, {TRIP_STATUS} AS status
    FROM staged_events GROUP BY trip_id
)
SELECT *, trips / sum(trips) OVER () AS share FROM (SELECT *, count(*) AS trips FROM outcomes GROUP BY ALL)
"""


def trip_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip ids with multiple raw formats, riders or drivers in the full event history."""
    return health.trip_id_conflicts(history(spark, data_dir))


TRIP_ID_CONFLICTS_SQL = f"""
WITH {VALID_ID_HISTORY_CTE}
SELECT trip_id, count(DISTINCT spelling) AS spellings, count(DISTINCT rider_id) AS riders,
    count(DISTINCT driver_id) AS drivers, count(*) AS events, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM identified GROUP BY trip_id HAVING spellings > 1 OR riders > 1 OR drivers > 1
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order staged events by event date."""
    return health.late_event_report(load_staged_events(spark, data_dir))


LATE_EVENT_REPORT_SQL = f"""
SELECT timestamp::DATE AS event_date, count(*) AS events, count(*) FILTER (late > 5) AS over_5_seconds,
    count(*) FILTER (late > 30) AS over_30_seconds, count(*) FILTER (late > 3600) AS over_1_hour,
    max(late) AS max_late_seconds
FROM (SELECT *, {seconds_between_sql("timestamp", "max(timestamp) OVER (ORDER BY event_id)")} AS late FROM staged_events)
GROUP BY event_date
"""
