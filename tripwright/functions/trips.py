"""Expressions that derive trip attributes from flattened events.

The aggregates use fixed-size state, so Spark partially aggregates before the shuffle however skewed the trip ids are.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The range of the placeholder distance in km, and the seed used to generate it deterministically.
MIN_DISTANCE_KM, MAX_DISTANCE_KM = 2, 50
DISTANCE_SEED = 42

# An event's coordinates as a struct field for :func:`first_event`.
POINT_FIELD = "struct(location_lat AS lat, location_lon AS lon) AS point"


def location_struct(with_address: bool = True) -> Column:
    """Return an event's location as a ``{lat, lon, address}`` or ``{lat, lon}`` struct."""
    return F.expr(
        f"struct(location_lat AS lat, location_lon AS lon{', address' if with_address else ''})"
    )


def first_event(checkpoint: str, *fields: str) -> Column:
    """Aggregate to the ``timestamp``, ``event_id`` and ``fields`` of the earliest event at a checkpoint, or null."""
    fields_sql = ", ".join(("timestamp", "event_id", *fields))
    return F.expr(
        f"min(struct({fields_sql})) FILTER (WHERE checkpoint = '{checkpoint}')"
    )


def first_point(checkpoint: str) -> Column:
    """Aggregate to the ``{lat, lon}`` of the earliest event at a checkpoint, or null."""
    return first_event(checkpoint, POINT_FIELD)["point"]


def time_bounds() -> list[Column]:
    """Aggregate to ``start_time`` and ``end_time``, the earliest and latest event times across all checkpoints."""
    return [
        F.expr("min(timestamp) AS start_time"),
        F.expr("max(timestamp) AS end_time"),
    ]


def overall_status() -> Column:
    """Aggregate to ``cancelled`` if that is the maximum status reported, otherwise ``completed``.

    The other allowed statuses sort after ``cancelled``, so a single event with either of them takes precedence.
    """
    return F.expr(
        "IF(max(status = 'cancelled') AND NOT max(status > 'cancelled'), 'cancelled', 'completed')"
    )


def trip_route(pickup: Column, dropoff: Column) -> Column:
    """Build a ``[pickup, dropoff]`` array, with null for a missing endpoint."""
    return F.array(pickup, dropoff)


def placeholder_distance(trip_id: str = "trip_id", seed: int = DISTANCE_SEED) -> Column:
    """Generate a placeholder distance, uniformly distributed over [2, 50) km and unrelated to the route.

    The value is derived from a hash of the trip id, so it is deterministic across task retries and reruns.
    """
    fraction = f"CAST(conv(substr(md5(concat('{seed:d}:', {trip_id})), 1, 8), 16, 10) AS BIGINT) / {2**32}D"
    return F.expr(
        f"{MIN_DISTANCE_KM} + {MAX_DISTANCE_KM - MIN_DISTANCE_KM} * ({fraction})"
    )
