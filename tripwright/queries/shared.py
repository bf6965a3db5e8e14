"""Data loaders and DuckDB SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators.events import build_event_history
from tripwright.plans.setup import register_external_tables
from tripwright.sources.datasets import load
from tripwright.sources.scratch import create_scratch_dir
from tripwright.sources.warehouse import Warehouse, create_tables

FLUSH_TIME = "2024-02-05"


def load_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's staged events."""
    return load(spark, data_dir, "staged_events")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the dataset's staged and archived events, deduplicated by event ID."""
    return build_event_history(
        load_staged_events(spark, data_dir), load(spark, data_dir, "archived_events")
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with empty tables in a scratch directory."""
    return create_tables(spark, create_scratch_dir(spark, "tables"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in a scratch directory and seed the named tables from the dataset."""
    return register_external_tables(
        Warehouse(spark, create_scratch_dir(spark, "tables")), data_dir, table_names
    )


def uuid_sql(expr: str = "trip_id") -> str:
    """Build SQL that normalizes a UUID to canonical format; invalid values become null."""
    pattern = "([0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}|[{{]{pattern}[}}]')
        THEN TRY_CAST(regexp_replace({expr}, '[^0-9a-fA-F]', '', 'g') AS UUID)::VARCHAR END"""


def parse_time_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp, discarding any UTC offset; invalid values become null."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
        THEN TRY_CAST(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END"""


def seconds_between_sql(start: str, end: str) -> str:
    """Build SQL for the elapsed seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def is_valid_point_sql(lat: str = "location_lat", lon: str = "location_lon") -> str:
    """Build a SQL predicate that checks whether latitude and longitude are within their valid ranges."""
    return f"(abs({lat}) <= 90 AND abs({lon}) <= 180)"


def distance_km_sql(a: str, b: str) -> str:
    """Build SQL for the haversine distance in km between two ``{lat, lon}`` points, or null if either is invalid."""
    return f"""CASE WHEN {is_valid_point_sql(f"{a}.lat", f"{a}.lon")} AND {is_valid_point_sql(f"{b}.lat", f"{b}.lon")}
        THEN 12742 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
            + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))) END"""


FLAT_COLUMNS = "trip_id, rider_id, driver_id, timestamp, location_lat, location_lon, address, status, checkpoint"
POINT_SQL = "{'lat': location_lat, 'lon': location_lon}"
LOCATION_SQL = "{'lat': location_lat, 'lon': location_lon, 'address': address}"
TRIP_STATUS = (
    "CASE WHEN max(status) = 'cancelled' THEN 'cancelled' ELSE 'completed' END"
)

HISTORY_CTE = """history AS (
    SELECT * FROM archived_events
    UNION ALL
    SELECT * FROM staged_events WHERE event_id NOT IN (SELECT event_id FROM archived_events)
)"""

VALID_ID_HISTORY_CTE = f"""{HISTORY_CTE}, identified AS (
    SELECT * FROM (SELECT * REPLACE ({uuid_sql()} AS trip_id), trip_id AS spelling FROM history)
    WHERE trip_id IS NOT NULL
)"""

VALIDATED_FEED_CTE = f"""checked AS (
    SELECT *,
        trip_id IS NOT NULL AND rider_id IS NOT NULL AND driver_id IS NOT NULL AND timestamp IS NOT NULL
        AND location_lat IS NOT NULL AND location_lon IS NOT NULL AND address IS NOT NULL
        AND coalesce(status IN ('in_progress', 'completed', 'cancelled'), true)
        AND coalesce(checkpoint IN ('pickup', 'dropoff', 'cancelled'), true) AS is_valid
    FROM (
        SELECT feed_id, batch_id, {uuid_sql()} AS trip_id, rider_id, driver_id, {parse_time_sql("timestamp")} AS timestamp,
            location.lat AS location_lat, location.lon AS location_lon, location.address AS address, status, checkpoint
        FROM event_feed
    )
), valid AS (SELECT * EXCLUDE (is_valid) FROM checked WHERE is_valid)"""
