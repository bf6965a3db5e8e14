"""Reports on driver activity during and between rides.

A shared account can heavily skew the events, so no report here processes a whole ``driver_id`` in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.geo import (
    EVENT_POINT,
    Point,
    great_circle_km,
    has_valid_coordinates,
)
from tripwright.functions.times import seconds_between, week_start
from tripwright.functions.trips import POINT_FIELD, first_event
from tripwright.operators.keyed import top_n_per_key
from tripwright.operators.ordered import OrderedGroups
from tripwright.sources.scratch import materialize_with_metric

TOP_DRIVERS = 10
# A move is impossible if it exceeds both the position noise tolerance and a car's maximum speed.
POSITION_NOISE_KM, TOP_SPEED_KMH = 1, 200


def extract_rides(events: DataFrame) -> DataFrame:
    """Return trips whose first pickup precedes their first dropoff, with that pickup's ``driver_id``."""
    endpoints_df = (
        events.filter("checkpoint IN ('pickup', 'dropoff')")
        .groupBy("trip_id")
        .agg(
            first_event("pickup", "driver_id", POINT_FIELD).alias("pickup"),
            first_event("dropoff", POINT_FIELD).alias("dropoff"),
        )
    )
    return endpoints_df.filter("pickup.timestamp < dropoff.timestamp").selectExpr(
        "trip_id",
        "pickup.driver_id",
        "pickup.event_id AS pickup_event_id",
        "pickup.timestamp AS pickup_time",
        "dropoff.timestamp AS dropoff_time",
        "pickup.point AS pickup_point",
        "dropoff.point AS dropoff_point",
    )


def driver_daily_activity(events: DataFrame) -> DataFrame:
    """Count distinct trips, riders and cancelled trips per driver and date, with a rolling seven-day trip total."""
    # Deduplicate trips and riders in a single shuffle, whose key spreads a shared account across all tasks.
    unpivoted_df = events.selectExpr(
        "*", "stack(2, true, trip_id, false, rider_id) AS (is_trip, id)"
    )
    distinct_df = unpivoted_df.groupBy(
        "driver_id", F.expr("CAST(timestamp AS DATE) AS event_date"), "is_trip", "id"
    ).agg(
        F.expr("max(checkpoint = 'cancelled') AS cancelled"),
        F.expr("min(timestamp) AS first_seen"),
        F.expr("max(timestamp) AS last_seen"),
    )
    daily_df = distinct_df.groupBy("driver_id", "event_date").agg(
        F.expr("count_if(is_trip) AS trips"),
        F.expr("count_if(NOT is_trip) AS riders"),
        F.expr("count_if(is_trip AND cancelled) AS cancelled_trips"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )
    window_spec = "PARTITION BY driver_id ORDER BY unix_date(event_date) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    return daily_df.selectExpr("*", f"sum(trips) OVER ({window_spec}) AS trips_7_days")


def top_drivers_per_week(events: DataFrame, n: int = TOP_DRIVERS) -> DataFrame:
    """Return the top ``n`` drivers by ride count for each week, with their share of that week's rides."""
    counts = extract_rides(events).groupBy(
        week_start("pickup_time").alias("week_start"), "driver_id"
    )
    counts = counts.agg(F.expr("count(*) AS rides"))
    totals_df = counts.groupBy("week_start").agg(F.expr("sum(rides) AS all_rides"))
    top_drivers_df = top_n_per_key(
        counts, ["week_start"], ["rides DESC", "driver_id"], n
    ).join(totals_df, "week_start")
    return top_drivers_df.selectExpr(
        "week_start", "position", "driver_id", "rides", "rides / all_rides AS share"
    )


def driver_idle_gaps(events: DataFrame) -> DataFrame:
    """Compute the idle time and deadhead distance between each ride and the driver's previous ride."""
    rides_df, ride_count = materialize_with_metric(extract_rides(events), "count(*)")
    ordered = OrderedGroups.of(
        rides_df, ["driver_id"], ["pickup_time", "pickup_event_id"], ride_count
    )
    return ordered.previous(
        before="struct(trip_id, dropoff_time, dropoff_point)"
    ).rows.select(
        "trip_id",
        "driver_id",
        F.expr("before.trip_id AS previous_trip_id"),
        seconds_between("before.dropoff_time", "pickup_time").alias("idle_seconds"),
        great_circle_km(
            Point.inside("before.dropoff_point"), Point.inside("pickup_point")
        ).alias("empty_km"),
    )


def driver_overlapping_rides(events: DataFrame) -> DataFrame:
    """Return rides that overlap other rides by the same driver, with the number of overlaps.

    Uses a sweep line to avoid a self-join. A ride overlaps every ride that started before it ended, except itself
    and those that had already ended when it started. Both numbers are running counts over the driver's timeline.
    """
    rides_df, ride_count = materialize_with_metric(
        extract_rides(events).select(
            "trip_id", "driver_id", "pickup_event_id", "pickup_time", "dropoff_time"
        ),
        "count(*)",
    )
    timeline_df = rides_df.selectExpr(
        "*", "stack(2, pickup_time, 1, dropoff_time, 0) AS (moment, is_start)"
    )
    # Ends sort before starts at the same timestamp, so back-to-back rides do not overlap.
    ordered = OrderedGroups.of(
        timeline_df,
        ["driver_id"],
        ["moment", "is_start", "pickup_event_id"],
        2 * ride_count,
    )
    return (
        ordered.running_sum(started="is_start", ended="1 - is_start")
        .rows.groupBy("trip_id", "driver_id", "pickup_time", "dropoff_time")
        .agg(F.expr("sum(IF(is_start = 1, -ended, started)) - 1 AS overlapping_rides"))
        .filter("overlapping_rides > 0")
    )


def impossible_driver_moves(events: DataFrame) -> DataFrame:
    """Return events too far from the driver's previous event to be reachable in the elapsed time."""
    valid_df = events.filter(has_valid_coordinates(EVENT_POINT)).selectExpr(
        "event_id", "driver_id", "timestamp", POINT_FIELD
    )
    ordered = OrderedGroups.of(valid_df, ["driver_id"], ["timestamp", "event_id"])
    moves_df = ordered.previous(
        before="struct(event_id, timestamp, point)"
    ).rows.select(
        "event_id",
        "driver_id",
        F.expr("before.event_id AS previous_event_id"),
        great_circle_km(Point.inside("before.point"), Point.inside("point")).alias(
            "distance_km"
        ),
        seconds_between("before.timestamp", "timestamp").alias("elapsed_seconds"),
    )
    return moves_df.filter(
        f"distance_km > greatest({POSITION_NOISE_KM}, {TOP_SPEED_KMH} * elapsed_seconds / 3600)"
    )
