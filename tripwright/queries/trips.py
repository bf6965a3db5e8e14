"""Queries that build, merge and repair trip rows."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.functions import trips as expressions
from tripwright.operators import keyed, rollup, validation
from tripwright.operators.events import filter_valid_trip_ids
from tripwright.plans import trips as jobs
from tripwright.queries.shared import (
    VALID_ID_HISTORY_CTE,
    LOCATION_SQL,
    POINT_SQL,
    TRIP_STATUS,
    history,
    load_staged_events,
    create_seeded_warehouse,
    uuid_sql,
)
from tripwright.sources.datasets import load
from tripwright.sources.table import NOT_IMPORTED_FILTER


def _load_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_trip_ids(history(spark, data_dir))


def _per_trip_sql(columns: str) -> str:
    return f"WITH {VALID_ID_HISTORY_CTE} SELECT trip_id, {columns} FROM identified GROUP BY trip_id"


def _first_point_sql(checkpoint: str) -> str:
    return f"first({POINT_SQL} ORDER BY timestamp, event_id) FILTER (checkpoint = '{checkpoint}')"


def _slot_sql(checkpoint: str) -> str:
    return f"CASE WHEN checkpoint = '{checkpoint}' THEN {LOCATION_SQL} END"


_TIMES = "min(timestamp) AS start_time, max(timestamp) AS end_time"
_ROUTE = f"[{_first_point_sql('pickup')}, {_first_point_sql('dropoff')}] AS route"
_DISTANCE = "2 + 48 * (('0x' || md5('42:' || trip_id)[:8])::BIGINT / 4294967296::DOUBLE) AS distance_km"


def trip_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest event time of each trip."""
    return rollup.trip_time_bounds(_load_trip_events(spark, data_dir))


TRIP_TIME_BOUNDS_SQL = _per_trip_sql(_TIMES)


def trip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip as cancelled or completed."""
    return rollup.trip_status(_load_trip_events(spark, data_dir))


TRIP_STATUS_SQL = _per_trip_sql(f"{TRIP_STATUS} AS status")


def lookup_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each trip's first pickup and first dropoff."""
    return rollup.lookup_checkpoint(
        _load_trip_events(spark, data_dir), "pickup", "dropoff"
    )


LOOKUP_CHECKPOINT_SQL = _per_trip_sql(
    f"{_first_point_sql('pickup')} AS pickup, {_first_point_sql('dropoff')} AS dropoff"
)


def trip_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's route as a ``[pickup, dropoff]`` array."""
    endpoints_df = lookup_checkpoint(spark, data_dir)
    return endpoints_df.select(
        "trip_id",
        expressions.trip_route(endpoints_df.pickup, endpoints_df.dropoff).alias(
            "route"
        ),
    )


TRIP_ROUTE_SQL = _per_trip_sql(_ROUTE)


def placeholder_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder distance of each trip."""
    trip_ids_df = _load_trip_events(spark, data_dir).select("trip_id").distinct()
    return trip_ids_df.withColumn("distance_km", expressions.placeholder_distance())


PLACEHOLDER_DISTANCE_SQL = _per_trip_sql(_DISTANCE)


def location_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged event's position as the location and point structs used in trip rows."""
    return load_staged_events(spark, data_dir).select(
        "event_id",
        expressions.location_struct().alias("location"),
        expressions.location_struct(with_address=False).alias("point"),
    )


LOCATION_OBJECT_SQL = f"SELECT event_id, {LOCATION_SQL} AS location, {POINT_SQL} AS point FROM staged_events"


def collect_checkpoint_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's null-padded pickup and dropoff arrays, with one row per array position."""
    return rollup.collect_checkpoint_locations(_load_trip_events(spark, data_dir))


COLLECT_CHECKPOINT_LOCATIONS_SQL = f"""
WITH {VALID_ID_HISTORY_CTE}
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY timestamp, event_id) AS slot,
    {_slot_sql("pickup")} AS pickup, {_slot_sql("dropoff")} AS dropoff
FROM identified
"""


def build_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full row for each trip in the event history, without writing to the trips table."""
    return rollup.build_trips(_load_trip_events(spark, data_dir)).drop("event_count")


BUILD_TRIPS_SQL = _per_trip_sql(f"""{_TIMES},
    list({_slot_sql("pickup")} ORDER BY timestamp, event_id) AS pickup,
    list({_slot_sql("dropoff")} ORDER BY timestamp, event_id) AS dropoff,
    {_DISTANCE}, {TRIP_STATUS} AS status, {_ROUTE}""")


def rollup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up missing trips from their events and return the trips table; ``is_new`` flags the inserted rows."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "staged_events", "archived_events", "trips"
    )
    jobs.rollup_trips(warehouse)
    return warehouse.trips.read(f"{NOT_IMPORTED_FILTER} AS is_new")


ROLLUP_TRIPS_SQL = f"""
SELECT *, false AS is_new FROM trips
UNION ALL
SELECT *, true FROM ({BUILD_TRIPS_SQL}) ANTI JOIN trips USING (trip_id)
"""


def rollup_finished_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full row for each trip that has exactly two events in the whole history."""
    return rollup.build_finished_trips(_load_trip_events(spark, data_dir))


ROLLUP_FINISHED_TRIPS_SQL = f"{BUILD_TRIPS_SQL} HAVING count(*) = 2"


def refresh_stale_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trips table with the event history and return the action taken for each trip."""
    return jobs.refresh_stale_trips(
        create_seeded_warehouse(
            spark, data_dir, "staged_events", "archived_events", "trips"
        )
    )


REFRESH_STALE_TRIPS_SQL = f"""
WITH fresh AS ({_per_trip_sql(f"{_TIMES}, {TRIP_STATUS} AS status, count(*) AS slots")}),
    stored AS (SELECT trip_id, start_time, end_time, status, coalesce(len(pickup), 0) AS slots FROM trips)
SELECT trip_id, action, start_time, end_time, status, slots FROM (
    SELECT *, 'no_events' AS action FROM stored ANTI JOIN fresh USING (trip_id)
    UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (trip_id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored)
    UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM stored) SEMI JOIN stored USING (trip_id)
)
"""


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incoming trip rows and count the occurrences of each."""
    return rollup.deduplicate_trips(load(spark, data_dir, "incoming_trips"))


DISTINCT_TRIPS_SQL = (
    "SELECT * EXCLUDE (write_id), count(*) AS copies FROM incoming_trips GROUP BY ALL"
)


def check_trip_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the incoming rows against the trips table's constraints and return one row per violation."""
    return validation.find_trip_violations(
        load(spark, data_dir, "incoming_trips"), load(spark, data_dir, "trips")
    )


CHECK_TRIP_CONSTRAINTS_SQL = f"""
WITH writes AS (
    SELECT *, min(write_id) OVER (PARTITION BY canonical) AS first_write_id
    FROM (SELECT DISTINCT write_id, trip_id, start_time, status, {uuid_sql()} AS canonical FROM incoming_trips)
)
SELECT write_id, 'missing_trip_id' AS problem, trip_id FROM writes WHERE trip_id IS NULL
UNION ALL SELECT write_id, 'malformed_trip_id', trip_id FROM writes WHERE trip_id IS NOT NULL AND canonical IS NULL
UNION ALL SELECT write_id, 'missing_start_time', trip_id FROM writes WHERE start_time IS NULL
UNION ALL SELECT write_id, 'status_not_allowed', trip_id FROM writes
    WHERE status NOT IN ('started', 'completed', 'cancelled')
UNION ALL SELECT write_id, 'repeated_key', trip_id FROM writes WHERE canonical IS NOT NULL AND write_id > first_write_id
UNION ALL SELECT write_id, 'already_stored', trip_id FROM writes WHERE canonical IN (SELECT trip_id FROM trips)
"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows that an insert-only merge would append to the trips table."""
    incoming_df = load(spark, data_dir, "incoming_trips")
    valid_df = validation.validate_trips(incoming_df).filter(validation.IS_VALID)
    new_trips_df = keyed.insert_if_absent(
        load(spark, data_dir, "trips"), valid_df, "trip_id", ["write_id"]
    )
    return new_trips_df.select(*incoming_df.columns)


INSERT_IF_ABSENT_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({uuid_sql()} AS trip_id) FROM incoming_trips) ANTI JOIN trips USING (trip_id)
WHERE trip_id IS NOT NULL AND start_time IS NOT NULL AND coalesce(status IN ('started', 'completed', 'cancelled'), true)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY write_id) = 1
"""


def insert_trips_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming rows into the trips table and return it, with the ``write_id`` of each inserted row."""
    warehouse = create_seeded_warehouse(spark, data_dir, "trips")
    jobs.insert_trips_if_absent(warehouse, load(spark, data_dir, "incoming_trips"))
    return warehouse.trips.read("write_id")


INSERT_TRIPS_IF_ABSENT_SQL = (
    f"SELECT * FROM trips UNION ALL BY NAME ({INSERT_IF_ABSENT_SQL})"
)


def unpack_trip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored pickup and dropoff arrays into one row per non-null location."""
    return rollup.unpack_trip_locations(load(spark, data_dir, "trips"))


UNPACK_TRIP_LOCATIONS_SQL = """
WITH lists AS (
    SELECT trip_id, 'pickup' AS checkpoint, pickup AS places FROM trips
    UNION ALL
    SELECT trip_id, 'dropoff', dropoff FROM trips
), slots AS (
    SELECT trip_id, checkpoint, generate_subscripts(places, 1)::INT AS slot, unnest(places) AS place FROM lists
)
SELECT trip_id, checkpoint, slot, place.lat, place.lon, place.address,
    slot = min(slot) OVER (PARTITION BY trip_id, checkpoint) AS is_first
FROM slots WHERE place IS NOT NULL
"""
