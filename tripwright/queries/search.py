"""Queries for searching and exporting trips."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import bulk_search, search
from tripwright.operators.search import TripSearch
from tripwright.plans import service, setup
from tripwright.queries.shared import (
    VALIDATED_FEED_CTE,
    POINT_SQL,
    TRIP_STATUS,
    create_empty_warehouse,
    create_seeded_warehouse,
    parse_time_sql,
)
from tripwright.sources import export, warehouse
from tripwright.sources.datasets import load
from tripwright.sources.scratch import create_scratch_dir

TWENTY_KM_IN_JANUARY = TripSearch("2024-01-05", "2024-01-25", distance_eq=20)
TEN_DAY_EXTRACT = TripSearch(
    "2024-01-05T00:00:00+02:00", "2024-01-15", distance_eq=0, number_of_trips=0
)
MIDDLE_OF_FEED_WEEK = TripSearch("2024-01-30", "2024-02-03", number_of_trips=0)

_ROUNDED_KM = """CASE WHEN abs(distance_km - trunc(distance_km)) = 0.5 THEN 2 * round(distance_km / 2)
    ELSE round(distance_km) END"""


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips table and read it back, including its date partition column."""
    scratch_warehouse = create_empty_warehouse(spark)
    setup.load_tables(scratch_warehouse, data_dir, ["trips"])
    return warehouse.read_trips(spark, scratch_warehouse.root)


READ_TRIPS_SQL = "SELECT *, start_time::DATE AS start_date FROM trips"


def filter_started_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that start on or after 5 January 2024."""
    return search.filter_started_from(
        load(spark, data_dir, "trips"), TWENTY_KM_IN_JANUARY.start_time
    )


FILTER_STARTED_FROM_SQL = (
    "SELECT * FROM trips WHERE start_time >= TIMESTAMP '2024-01-05'"
)


def filter_ended_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that end at or before 00:00 on 25 January 2024."""
    return search.filter_ended_by(
        load(spark, data_dir, "trips"), TWENTY_KM_IN_JANUARY.end_time
    )


FILTER_ENDED_BY_SQL = "SELECT * FROM trips WHERE end_time <= TIMESTAMP '2024-01-25'"


def filter_rounded_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose distance, rounded to the nearest kilometre, is 20 km."""
    return search.filter_rounded_distance(
        load(spark, data_dir, "trips"), TWENTY_KM_IN_JANUARY.distance_eq
    )


FILTER_ROUNDED_DISTANCE_SQL = (
    "SELECT * FROM trips WHERE distance_km BETWEEN 19.5 AND 20.5"
)


def limit_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest trips, which is the default search result."""
    return search.limit_trips(load(spark, data_dir, "trips"))


LIMIT_TRIPS_SQL = "SELECT * FROM trips ORDER BY start_time, trip_id LIMIT 10"


def search_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten trips between 5 and 25 January 2024 whose distance rounds to 20 km."""
    return TWENTY_KM_IN_JANUARY.apply(
        warehouse.read_trips(
            spark, create_seeded_warehouse(spark, data_dir, "trips").root
        )
    )


SEARCH_TRIPS_SQL = f"""
SELECT * FROM trips
WHERE start_time >= TIMESTAMP '2024-01-05' AND end_time <= TIMESTAMP '2024-01-25' AND {_ROUNDED_KM} = 20
ORDER BY start_time, trip_id LIMIT 10
"""


def extract_trips_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips that start and end between 5 and 15 January 2024."""
    return TEN_DAY_EXTRACT.apply(load(spark, data_dir, "trips"))


EXTRACT_TRIPS_BY_TIME_SQL = """
SELECT * FROM trips WHERE start_time >= TIMESTAMP '2024-01-05' AND end_time <= TIMESTAMP '2024-01-15'
"""


def export_trips_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips as JSON Lines and read the files back."""
    export_path = f"{create_scratch_dir(spark, 'export')}/trips"
    export.export_trips_json(load(spark, data_dir, "trips"), export_path)
    return export.read_export(spark, export_path)


EXPORT_TRIPS_JSON_SQL = """
SELECT * REPLACE (
    strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') AS start_time, strftime(end_time, '%Y-%m-%dT%H:%M:%S.%f') AS end_time
), 8 AS field_count
FROM trips
"""


def feed_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw feed and return the trips between 30 January and 3 February 2024."""
    root = create_scratch_dir(spark, "tables")
    feed_df = load(spark, data_dir, "event_feed")
    matches_df = service.run_end_to_end(
        spark, root, feed_df, MIDDLE_OF_FEED_WEEK, f"{root}/export"
    )
    return matches_df.join(
        warehouse.Warehouse(spark, root).tracker.read(), "trip_id", "left"
    ).selectExpr(
        "trip_id",
        "start_time",
        "end_time",
        "status",
        "event_count",
        "flushed_at IS NOT NULL AS archived",
        "route[0].lat AS pickup_lat",
        "route[0].lon AS pickup_lon",
        "route[1].lat AS dropoff_lat",
        "route[1].lon AS dropoff_lon",
    )


FEED_TO_SEARCH_SQL = f"""
WITH {VALIDATED_FEED_CTE}, rolled_up AS (
    SELECT trip_id, min(timestamp) AS start_time, max(timestamp) AS end_time, {TRIP_STATUS} AS status,
        count(*) AS event_count, count(*) = 2 AS archived,
        first({POINT_SQL} ORDER BY timestamp, batch_id, feed_id) FILTER (checkpoint = 'pickup') AS pickup,
        first({POINT_SQL} ORDER BY timestamp, batch_id, feed_id) FILTER (checkpoint = 'dropoff') AS dropoff
    FROM valid GROUP BY trip_id
)
SELECT * EXCLUDE (pickup, dropoff),
    pickup.lat AS pickup_lat, pickup.lon AS pickup_lon, dropoff.lat AS dropoff_lat, dropoff.lon AS dropoff_lon
FROM rolled_up WHERE start_time >= TIMESTAMP '2024-01-30' AND end_time <= TIMESTAMP '2024-02-03'
"""

_MATCHES = f"""requests AS (
    SELECT request_id, nullif(distance_eq, 0) AS km, coalesce(number_of_trips, 10) AS wanted,
        {parse_time_sql("start_time")} AS since, {parse_time_sql("end_time")} AS until,
        (coalesce(start_time, '') = '' OR since IS NOT NULL)
            AND (coalesce(end_time, '') = '' OR until IS NOT NULL) AS readable
    FROM search_requests
), matches AS (
    SELECT request_id, wanted, trip_id, start_time, end_time, distance_km
    FROM requests JOIN trips
        ON (since IS NULL OR start_time >= since) AND (until IS NULL OR end_time <= until)
        AND (km IS NULL OR {_ROUNDED_KM} = km)
    WHERE readable
)"""


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of every logged search request."""
    return bulk_search.answer_search_requests(
        load(spark, data_dir, "search_requests"), load(spark, data_dir, "trips")
    )


ANSWER_SEARCH_REQUESTS_SQL = f"""
WITH {_MATCHES}, found AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY start_time, trip_id) AS position,
        'found' AS outcome, trip_id, start_time, end_time, distance_km
    FROM matches QUALIFY wanted = 0 OR position <= wanted
)
SELECT * FROM found
UNION ALL BY NAME
SELECT request_id, 0 AS position, CASE WHEN readable AND wanted >= 0 THEN 'empty' ELSE 'error' END AS outcome
FROM requests ANTI JOIN found USING (request_id)
"""


def approx_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many trips match each logged search request before its limit is applied."""
    return bulk_search.estimate_search_counts(
        load(spark, data_dir, "search_requests"), load(spark, data_dir, "trips")
    )


EXACT_SEARCH_COUNTS_SQL = f"""
WITH {_MATCHES}
SELECT request_id, readable,
    CASE WHEN readable THEN (SELECT count(*) FROM matches m WHERE m.request_id = requests.request_id) END AS matches,
    (SELECT count(*) FROM trips WHERE km IS NULL OR {_ROUNDED_KM} = km) AS same_distance
FROM requests
"""
