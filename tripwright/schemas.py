"""Schemas and column constraints for the ride tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


POINT = build_schema(lat=DOUBLE, lon=DOUBLE)
LOCATION = build_schema(POINT, address=TEXT)

SENT_EVENT = build_schema(
    trip_id=TEXT,
    rider_id=TEXT,
    driver_id=TEXT,
    timestamp=TEXT,
    location=LOCATION,
    status=TEXT,
    checkpoint=TEXT,
)
FEED_POSITION = build_schema(feed_id=LONG, batch_id=LONG)
FEED = build_schema(FEED_POSITION, SENT_EVENT)
LINE = build_schema(line_id=LONG, raw_line=TEXT)

FLAT_EVENT = build_schema(
    trip_id=TEXT,
    rider_id=TEXT,
    driver_id=TEXT,
    timestamp=TIME,
    location_lat=DOUBLE,
    location_lon=DOUBLE,
    address=TEXT,
    status=TEXT,
    checkpoint=TEXT,
)
EVENT = build_schema(build_schema(event_id=LONG), FLAT_EVENT)

TRACKER = build_schema(trip_id=TEXT, is_complete=FLAG, flushed_at=TIME)

TRIP = build_schema(
    trip_id=TEXT,
    start_time=TIME,
    end_time=TIME,
    pickup=ArrayType(LOCATION),
    dropoff=ArrayType(LOCATION),
    distance_km=DOUBLE,
    status=TEXT,
    route=ArrayType(POINT),
)
INCOMING_TRIP = build_schema(build_schema(write_id=LONG), TRIP)
TRIP_SLOT = build_schema(trip_id=TEXT, slot=LONG, pickup=LOCATION, dropoff=LOCATION)

SEARCH_REQUEST = build_schema(
    request_id=LONG,
    start_time=TEXT,
    end_time=TEXT,
    distance_eq=DOUBLE,
    number_of_trips=IntegerType(),
)

ERRORS = ArrayType(build_schema(field=TEXT, problem=TEXT, bad_value=TEXT))

# Columns that must not be null.
REQUIRED_EVENT_COLUMNS = (
    "trip_id",
    "rider_id",
    "driver_id",
    "timestamp",
    "location_lat",
    "location_lon",
    "address",
)
REQUIRED_TRIP_COLUMNS = ("trip_id", "start_time")

# Allowed values for each categorical column. Null is also allowed.
EVENT_DOMAINS = {
    "status": ("in_progress", "completed", "cancelled"),
    "checkpoint": ("pickup", "dropoff", "cancelled"),
}
TRIP_DOMAINS = {"status": ("started", "completed", "cancelled")}

# A trip is complete when it has this many events: a pickup and a terminal event.
EVENTS_PER_TRIP = 2
