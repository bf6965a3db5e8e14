"""Reports on trips, drivers and riders."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.analytics import drivers, networks, riders, trips
from tripwright.queries.shared import (
    HISTORY_CTE,
    POINT_SQL,
    history,
    distance_km_sql,
    seconds_between_sql,
    load_staged_events,
    is_valid_point_sql,
)
from tripwright.sources.datasets import load

_DURATION = seconds_between_sql("start_time", "end_time")

_RIDES = f"""firsts AS (
    SELECT *, {POINT_SQL} AS point FROM staged_events
    QUALIFY row_number() OVER (PARTITION BY trip_id, checkpoint ORDER BY timestamp, event_id) = 1
), rides AS (
    SELECT trip_id, p.driver_id, p.event_id, p.timestamp AS pickup_time, d.timestamp AS dropoff_time,
        p.point AS origin, d.point AS destination
    FROM firsts p JOIN firsts d USING (trip_id)
    WHERE p.checkpoint = 'pickup' AND d.checkpoint = 'dropoff' AND p.timestamp < d.timestamp
)"""


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route distance, duration and speed of each stored trip."""
    return trips.trip_distances(load(spark, data_dir, "trips"))


TRIP_DISTANCES_SQL = f"""
SELECT trip_id, {distance_km_sql("route[1]", "route[2]")} AS route_km, {_DURATION} AS duration_seconds,
    CASE WHEN duration_seconds > 0 THEN route_km * 3600 / duration_seconds END AS speed_kmh,
    distance_km AS placeholder_km
FROM trips
"""


def trip_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and mean duration by day, status and distance band, including all subtotals."""
    return trips.trip_summary_cube(load(spark, data_dir, "trips"))


TRIP_SUMMARY_CUBE_SQL = f"""
WITH labelled AS (
    SELECT strftime(start_time, '%Y-%m-%d') AS day,
        CASE WHEN status IN ('started', 'completed', 'cancelled') THEN status ELSE 'unknown' END AS state,
        CASE WHEN distance_km < 10 THEN 'short' WHEN distance_km < 25 THEN 'medium'
             WHEN distance_km IS NOT NULL THEN 'long' ELSE 'unknown' END AS band,
        CASE WHEN end_time >= start_time THEN {_DURATION} END AS duration
    FROM trips
)
SELECT coalesce(day, 'all') AS start_date, coalesce(state, 'all') AS status, coalesce(band, 'all') AS distance_band,
    count(*) AS trips, count(duration) AS timed_trips, avg(duration) AS mean_duration_seconds
FROM labelled GROUP BY CUBE (day, state, band) HAVING count(*) > 0
"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 durations of completed trips by start hour."""
    return trips.duration_percentiles(load(spark, data_dir, "trips"))


DURATION_PERCENTILES_SQL = f"""
SELECT start_hour, n AS trips, durations[ceil(50 * n / 100)::BIGINT] AS p50_seconds,
    durations[ceil(90 * n / 100)::BIGINT] AS p90_seconds, durations[ceil(99 * n / 100)::BIGINT] AS p99_seconds
FROM (
    SELECT hour(start_time)::INT AS start_hour, count(*) AS n, list_sort(list({_DURATION})) AS durations
    FROM trips WHERE status = 'completed' AND end_time > start_time GROUP BY start_hour
)
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per hour, which is the fleet size required for that hour."""
    return trips.peak_concurrent_trips(load(spark, data_dir, "trips"))


PEAK_CONCURRENT_TRIPS_SQL = """
WITH timed AS (SELECT trip_id, start_time, end_time FROM trips WHERE end_time > start_time), loads AS (
    SELECT a.start_time, count(*) AS active
    FROM timed a JOIN timed b ON b.start_time <= a.start_time AND a.start_time < b.end_time
    GROUP BY a.trip_id, a.start_time
)
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS trips_started, max(active) AS peak_active,
    first(start_time ORDER BY active DESC, start_time) AS peak_at
FROM loads GROUP BY hour_start
"""


def driver_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's trips, riders and cancellations per day over the full event history."""
    return drivers.driver_daily_activity(history(spark, data_dir))


DRIVER_DAILY_ACTIVITY_SQL = f"""
WITH {HISTORY_CTE}, daily AS (
    SELECT driver_id, timestamp::DATE AS event_date, count(DISTINCT trip_id) AS trips,
        count(DISTINCT rider_id) AS riders,
        count(DISTINCT trip_id) FILTER (checkpoint = 'cancelled') AS cancelled_trips,
        min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM history GROUP BY ALL
)
SELECT *, (
    SELECT sum(trips)::BIGINT FROM daily earlier
    WHERE earlier.driver_id = daily.driver_id AND daily.event_date - earlier.event_date BETWEEN 0 AND 6
) AS trips_7_days
FROM daily
"""


def top_drivers_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by completed rides for each week."""
    return drivers.top_drivers_per_week(load_staged_events(spark, data_dir))


TOP_DRIVERS_PER_WEEK_SQL = f"""
WITH {_RIDES}, weekly AS (
    SELECT date_trunc('week', pickup_time)::DATE AS week_start, driver_id, count(*) AS rides FROM rides GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY rides DESC, driver_id)::INT AS position,
    driver_id, rides, rides / sum(rides) OVER (PARTITION BY week_start) AS share
FROM weekly QUALIFY position <= 10
"""


def driver_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's idle time and distance without a passenger before each ride."""
    return drivers.driver_idle_gaps(load_staged_events(spark, data_dir))


DRIVER_IDLE_GAPS_SQL = f"""
WITH {_RIDES}, chained AS (
    SELECT *, lag(trip_id) OVER turn AS previous_trip_id, lag(dropoff_time) OVER turn AS free_since,
        lag(destination) OVER turn AS free_at
    FROM rides WINDOW turn AS (PARTITION BY driver_id ORDER BY pickup_time, event_id)
)
SELECT trip_id, driver_id, previous_trip_id, {seconds_between_sql("free_since", "pickup_time")} AS idle_seconds,
    {distance_km_sql("free_at", "origin")} AS empty_km
FROM chained
"""


def driver_overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that overlap in time with other rides by the same driver."""
    return drivers.driver_overlapping_rides(load_staged_events(spark, data_dir))


DRIVER_OVERLAPPING_RIDES_SQL = f"""
WITH {_RIDES}
SELECT a.trip_id, driver_id, a.pickup_time, a.dropoff_time, count(*) AS overlapping_rides
FROM rides a JOIN rides b USING (driver_id)
WHERE a.trip_id != b.trip_id AND a.pickup_time < b.dropoff_time AND b.pickup_time < a.dropoff_time GROUP BY ALL
"""


def impossible_driver_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged events that imply an impossible travel speed since the same driver's previous event."""
    return drivers.impossible_driver_moves(load_staged_events(spark, data_dir))


IMPOSSIBLE_DRIVER_MOVES_SQL = f"""
WITH moves AS (
    SELECT *, {POINT_SQL} AS here, lag({POINT_SQL}) OVER turn AS there, lag(event_id) OVER turn AS previous_event_id,
        lag(timestamp) OVER turn AS left_at
    FROM staged_events WHERE {is_valid_point_sql()} WINDOW turn AS (PARTITION BY driver_id ORDER BY timestamp, event_id)
)
SELECT event_id, driver_id, previous_event_id, {distance_km_sql("there", "here")} AS distance_km,
    {seconds_between_sql("left_at", "timestamp")} AS elapsed_seconds
FROM moves WHERE distance_km > 1 AND (elapsed_seconds = 0 OR distance_km / (elapsed_seconds / 3600) > 200)
"""


def rider_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly rider retention, with cohorts defined by the week of the first pickup."""
    return riders.rider_retention_cohorts(history(spark, data_dir))


RIDER_RETENTION_COHORTS_SQL = f"""
WITH {HISTORY_CTE}, active AS (
    SELECT DISTINCT rider_id, date_trunc('week', timestamp)::DATE AS monday FROM history WHERE checkpoint = 'pickup'
), cohorts AS (
    SELECT rider_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active GROUP BY rider_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, count(*) AS riders, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (rider_id) GROUP BY cohort_week, weeks_since, cohort_size
"""


def rider_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon the rider of each cancelled trip was picked up on another trip."""
    return riders.rider_rebooking(load_staged_events(spark, data_dir))


RIDER_REBOOKING_SQL = f"""
WITH cancellations AS (
    SELECT * FROM staged_events WHERE checkpoint = 'cancelled'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY timestamp, event_id) = 1
), pickups AS (SELECT * FROM staged_events WHERE checkpoint = 'pickup')
SELECT c.trip_id, c.rider_id, c.timestamp AS cancelled_at, p.trip_id AS next_trip_id,
    {seconds_between_sql("c.timestamp", "p.timestamp")} AS wait_seconds, p.driver_id = c.driver_id AS same_driver
FROM cancellations c LEFT JOIN pickups p ON p.rider_id = c.rider_id AND p.trip_id != c.trip_id
    AND p.timestamp > c.timestamp AND p.timestamp <= c.timestamp + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY c.trip_id ORDER BY p.timestamp, p.event_id) = 1
"""


def rider_driver_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of riders and drivers linked by repeated trips."""
    return networks.rider_driver_groups(history(spark, data_dir))


RIDER_DRIVER_GROUPS_SQL = f"""
WITH RECURSIVE {HISTORY_CTE}, links AS (
    SELECT 'r' || rider_id AS rider, 'd' || driver_id AS driver FROM history
    GROUP BY ALL HAVING count(DISTINCT trip_id) >= 3
), steps AS (SELECT rider AS a, driver AS b FROM links UNION ALL SELECT driver, rider FROM links), reach AS (
    SELECT driver AS origin, driver AS person FROM links
    UNION
    SELECT origin, b FROM reach JOIN steps ON person = a WHERE origin < b
), people AS (
    SELECT CASE person[1] WHEN 'r' THEN 'rider' ELSE 'driver' END AS role, person[2:] AS person_id,
        min(origin)[2:] AS group_id
    FROM reach GROUP BY person
)
SELECT *, count(*) FILTER (role = 'rider') OVER (PARTITION BY group_id) AS group_riders,
    count(*) FILTER (role = 'driver') OVER (PARTITION BY group_id) AS group_drivers
FROM people
"""
