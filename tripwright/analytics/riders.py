"""Rider analytics: weekly cohort retention and rebooking after a cancellation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.times import epoch_micros, seconds_between, week_start
from tripwright.functions.trips import first_event
from tripwright.operators.ordered import OrderedGroups
from tripwright.sources.scratch import materialize

REBOOKING_MINUTES = 30


def rider_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly rider retention, with cohorts defined by the week of each rider's first pickup."""
    rider_weeks = (
        events.filter("checkpoint = 'pickup'")
        .select("rider_id", week_start("timestamp").alias("week"))
        .distinct()
    )
    # In both windows, each partition has at most one row per week.
    with_cohort_week = rider_weeks.selectExpr(
        "week", "min(week) OVER (PARTITION BY rider_id) AS cohort_week"
    )
    cohort_groups = with_cohort_week.groupBy(
        "cohort_week",
        F.expr("CAST(datediff(week, cohort_week) DIV 7 AS INT) AS weeks_since"),
    )
    cohort_counts = cohort_groups.agg(F.expr("count(*) AS riders")).selectExpr(
        "*",
        "first(riders) OVER (PARTITION BY cohort_week ORDER BY weeks_since) AS cohort_size",
    )
    return cohort_counts.selectExpr("*", "riders / cohort_size AS retention")


def rider_rebooking(
    events: DataFrame, within_minutes: int = REBOOKING_MINUTES
) -> DataFrame:
    """Match each cancelled trip to the rider's next pickup on a different trip within ``within_minutes``, if any.

    This is an as-of join that avoids generating candidate pairs. Each rider's timeline is scanned in reverse to
    backfill the next pickup and the first pickup after it with a different trip id. The latter is used when the
    next pickup belongs to the cancelled trip.
    """
    cancellations_by_trip = events.filter("checkpoint = 'cancelled'").groupBy("trip_id")
    cancellations = cancellations_by_trip.agg(
        first_event("cancelled", "rider_id", "driver_id").alias("first")
    )
    cancellations = materialize(cancellations.select("trip_id", "first.*"))
    pickups = events.filter("checkpoint = 'pickup'").selectExpr(
        "rider_id",
        "timestamp",
        "event_id",
        "struct(trip_id, driver_id, timestamp) AS pickup",
    )
    # Cancellations sort first on timestamp ties, because a rebooking must be strictly after the cancellation.
    timeline = cancellations.unionByName(pickups, allowMissingColumns=True).withColumns(
        {
            "time_left": -epoch_micros("timestamp"),
            "is_pickup": F.expr("pickup IS NOT NULL"),
            "ids_left": F.bitwise_not("event_id"),
        }
    )
    backfilled_timeline = (
        OrderedGroups.of(timeline, ["rider_id"], ["time_left", "is_pickup", "ids_left"])
        .previous(next_pickup="pickup")
        .previous(
            next_change="IF(next_pickup.trip_id != pickup.trip_id, next_pickup, NULL)"
        )
    )
    with_next_trip = backfilled_timeline.rows.filter("NOT is_pickup").selectExpr(
        "*", "IF(next_pickup.trip_id != trip_id, next_pickup, next_change) AS other"
    )
    rebooking_sql = f"IF(other.timestamp <= timestamp + INTERVAL {within_minutes:d} MINUTES, other, NULL) AS rebooking"
    return with_next_trip.selectExpr("*", rebooking_sql).select(
        "trip_id",
        "rider_id",
        F.expr("timestamp AS cancelled_at"),
        F.expr("rebooking.trip_id AS next_trip_id"),
        seconds_between("timestamp", "rebooking.timestamp").alias("wait_seconds"),
        F.expr("rebooking.driver_id = driver_id AS same_driver"),
    )
