"""Trip-level aggregations. Events are grouped by ``trip_id`` as given and ordered by timestamp, then event id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions.trips import (
    DISTANCE_SEED,
    first_point,
    location_struct,
    overall_status,
    placeholder_distance,
    time_bounds,
    trip_route,
)
from tripwright.operators.keyed import top_n_per_key
from tripwright.operators.ordered import OrderedGroups
from tripwright.sources.scratch import materialize_with_metric

EVENT_ORDER = ("timestamp", "event_id")
LISTED_CHECKPOINTS = ("pickup", "dropoff")


def trip_time_bounds(events: DataFrame) -> DataFrame:
    """Return the earliest and latest event time of each trip."""
    return events.groupBy("trip_id").agg(*time_bounds())


def trip_status(events: DataFrame) -> DataFrame:
    """Return the overall status of each trip: ``cancelled`` or ``completed``."""
    return events.groupBy("trip_id").agg(overall_status().alias("status"))


def lookup_checkpoint(events: DataFrame, *checkpoints: str) -> DataFrame:
    """Return each trip's first location at each checkpoint, one column per checkpoint; null if never reached."""
    return events.groupBy("trip_id").agg(
        *(first_point(checkpoint).alias(checkpoint) for checkpoint in checkpoints)
    )


def _slot_columns() -> list[Column]:
    location = location_struct()
    return [
        F.when(F.expr(f"checkpoint = '{name}'"), location).alias(name)
        for name in LISTED_CHECKPOINTS
    ]


def collect_checkpoint_locations(events: DataFrame) -> DataFrame:
    """Return each trip's pickup and dropoff arrays as one row per ``slot``, which scales to trips of any size.

    Each event occupies one slot, with its location in the matching checkpoint column and null in the other.
    """
    slots, row_count = materialize_with_metric(
        events.select("trip_id", *EVENT_ORDER, *_slot_columns()), "count(*)"
    )
    numbered = OrderedGroups.of(slots, ["trip_id"], EVENT_ORDER, row_count).numbered(
        "slot"
    )
    return numbered.rows.select(*schemas.TRIP_SLOT.names)


def build_trips(events: DataFrame, seed: int = DISTANCE_SEED) -> DataFrame:
    """Build one row per trip, complete or not, with the trips table columns and ``event_count``.

    A single aggregation collects one flat struct per event, from which both location arrays are derived.
    Each row must fit in one task's memory, so a heavily reused trip id can fail the job. Use
    :func:`collect_checkpoint_locations` to get such arrays as one row per slot.
    """
    checkpoint_code = f"tinyint(array_position(array{LISTED_CHECKPOINTS}, checkpoint))"
    slot_expr = f"""struct({", ".join(EVENT_ORDER)}, {checkpoint_code} AS list, location_lat AS lat, location_lon AS lon,
                      IF({checkpoint_code} > 0, address, NULL) AS address)"""
    trips = events.groupBy("trip_id").agg(
        *time_bounds(),
        F.expr(f"sort_array(collect_list({slot_expr})) AS slots"),
        placeholder_distance(seed=seed).alias("distance_km"),
        overall_status().alias("status"),
        trip_route(first_point("pickup"), first_point("dropoff")).alias("route"),
        F.expr("count(*) AS event_count"),
    )
    location_expr = (
        "named_struct('lat', slot.lat, 'lon', slot.lon, 'address', slot.address)"
    )
    location_arrays = {
        name: F.expr(
            f"transform(slots, slot -> IF(slot.list = {code}, {location_expr}, NULL))"
        )
        for code, name in enumerate(LISTED_CHECKPOINTS, start=1)
    }
    return trips.withColumns(location_arrays).select(*schemas.TRIP.names, "event_count")


def build_finished_trips(events: DataFrame, seed: int = DISTANCE_SEED) -> DataFrame:
    """Build rows for complete trips only, so that no trip is rolled up before its last event arrives."""
    # One extra event is enough to rule a trip out, so the rest of its events need not be shuffled.
    first_events = top_n_per_key(
        events, ["trip_id"], EVENT_ORDER, schemas.EVENTS_PER_TRIP + 1
    )
    return (
        build_trips(first_events, seed)
        .filter(f"event_count = {schemas.EVENTS_PER_TRIP}")
        .drop("event_count")
    )


def compare_with_stored(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each trip's stored row as missing, stale, up to date or without events.

    The corresponding ``action`` is ``inserted``, ``updated``, ``unchanged`` or ``no_events``. Times, status and the
    ``slots`` count come from the events, falling back to the stored row if no events remain.
    """
    summary = F.struct(
        *time_bounds(), overall_status().alias("status"), F.expr("count(*) AS slots")
    )
    current_summaries = events.groupBy("trip_id").agg(summary.alias("current"))
    stored_summaries = stored.selectExpr(
        "trip_id",
        "struct(start_time, end_time, status, coalesce(array_size(pickup), 0L) AS slots) AS stored",
    )
    compared = current_summaries.join(stored_summaries, "trip_id", "full").selectExpr(
        "trip_id",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN current IS NULL THEN 'no_events'
                WHEN current <=> stored THEN 'unchanged'
                ELSE 'updated' END AS action""",
        "coalesce(current, stored) AS summary",
    )
    return compared.select("trip_id", "action", "summary.*")


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate identical trip rows and add their occurrence count as ``copies``."""
    return trips.groupBy(*schemas.TRIP.names).agg(F.expr("count(*) AS copies"))


def unpack_trip_locations(trips: DataFrame) -> DataFrame:
    """Explode the pickup and dropoff arrays into one row per non-null slot. ``is_first`` flags the first per array."""
    unpivoted = trips.selectExpr(
        "trip_id",
        "stack(2, 'pickup', pickup, 'dropoff', dropoff) AS (checkpoint, places)",
    )
    with_first_slot = unpivoted.selectExpr(
        "*",
        "array_position(transform(places, place -> place IS NOT NULL), true) AS first_slot",
    )
    slots = with_first_slot.selectExpr(
        "trip_id", "checkpoint", "first_slot", "posexplode(places) AS (offset, place)"
    )
    return slots.filter("place IS NOT NULL").selectExpr(
        "trip_id",
        "checkpoint",
        "offset + 1 AS slot",
        "place.*",
        "offset + 1 = first_slot AS is_first",
    )
