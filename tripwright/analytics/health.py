"""Ingestion health reports: rejected batches, staging backlog, table inconsistencies and late events."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.ids import canonical_trip_id
from tripwright.functions.times import seconds_between
from tripwright.functions.trips import overall_status
from tripwright.operators.events import validate_feed, filter_valid_trip_ids
from tripwright.operators.keyed import skew_safe_join
from tripwright.operators.lifecycle import tracker_state
from tripwright.operators.ordered import OrderedGroups
from tripwright.operators.validation import IS_INVALID, IS_VALID
from tripwright.schemas import EVENTS_PER_TRIP
from tripwright.sources.scratch import materialize, materialize_with_metric

# The thresholds correspond to the tracking interval, the flush interval and one hour.
LATENESS_THRESHOLDS = {"over_5_seconds": 5, "over_30_seconds": 30, "over_1_hour": 3600}


def batch_ingest_report(feed: DataFrame) -> DataFrame:
    """Report whether all-or-nothing ingestion accepts each batch, and the data lost if it is rejected.

    ``lost_valid_events`` counts the valid events dropped with a rejected batch. ``trips_cut`` counts the trips of
    those events that end up partially stored because another batch was accepted.
    """
    validated = validate_feed(feed).selectExpr(
        "batch_id",
        f"IF({IS_VALID}, trip_id, NULL) AS trip_id",
        f"IF({IS_INVALID}, feed_id, NULL) AS invalid_id",
    )
    batch_trip_stats = materialize(
        validated.groupBy("batch_id", "trip_id").agg(
            F.expr("count(*) AS events"),
            F.expr("count(invalid_id) AS invalid"),
            F.expr("min(invalid_id) AS invalid_id"),
        )
    )
    batch_stats = batch_trip_stats.groupBy("batch_id").agg(
        F.expr("sum(events) AS events"),
        F.expr("sum(invalid) AS invalid_events"),
        F.expr("sum(invalid) = 0 AS accepted"),
        F.expr("min(invalid_id) AS first_invalid_feed_id"),
        F.expr("IF(sum(invalid) = 0, 0, sum(events - invalid)) AS lost_valid_events"),
    )
    rejected_batches = batch_trip_stats.filter("trip_id IS NULL").select("batch_id")
    batch_trips = batch_trip_stats.filter("trip_id IS NOT NULL").select(
        "batch_id", "trip_id"
    )
    stored_trips = (
        skew_safe_join(batch_trips, rejected_batches, ["batch_id"], "left_anti")
        .select("trip_id")
        .distinct()
    )
    partial_trips = skew_safe_join(
        skew_safe_join(batch_trips, rejected_batches, ["batch_id"], "left_semi"),
        stored_trips,
        ["trip_id"],
        "left_semi",
    )
    partial_trip_counts = partial_trips.groupBy("batch_id").agg(
        F.expr("count(*) AS trips_cut")
    )
    return batch_stats.join(partial_trip_counts, "batch_id", "left").fillna(
        {"trips_cut": 0}
    )


def staging_backlog(staged: DataFrame, tracker: DataFrame) -> DataFrame:
    """Count staged trips and events by the ``reason`` they remain in staging and the trip's last event date.

    A flush clears ``awaiting_flush`` and ``awaiting_tracker``, and ``awaiting_second_event`` may still resolve.
    The other reasons are permanent.
    """
    normalised_events = staged.withColumn("canonical", canonical_trip_id()).selectExpr(
        "coalesce(canonical, trip_id) AS trip_id",
        "canonical IS NULL AS malformed",
        "timestamp",
    )
    trip_stats = normalised_events.groupBy("trip_id").agg(
        F.expr("max(malformed) AS malformed"),
        F.expr("count(*) AS events"),
        F.expr("CAST(max(timestamp) AS DATE) AS last_event_date"),
    )
    reason_sql = f"""CASE WHEN malformed THEN 'malformed_id'
                      WHEN state = 'stamped' THEN 'already_stamped'
                      WHEN state = 'pending' THEN 'awaiting_flush'
                      WHEN state = 'incomplete' THEN 'marked_incomplete'
                      WHEN events < {EVENTS_PER_TRIP} THEN 'awaiting_second_event'
                      WHEN events = {EVENTS_PER_TRIP} THEN 'awaiting_tracker'
                      ELSE 'too_many_events' END AS reason"""
    return (
        trip_stats.join(
            tracker.select("trip_id", tracker_state().alias("state")), "trip_id", "left"
        )
        .groupBy(F.expr(reason_sql), "last_event_date")
        .agg(F.expr("count(*) AS trips"), F.expr("sum(events) AS events"))
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def trip_storage_status(
    staged: DataFrame, archived: DataFrame, tracker: DataFrame
) -> DataFrame:
    """Return each trip's staged and archived event counts, with its tracker values if present."""
    trip_records = _union_by_name(
        filter_valid_trip_ids(staged).selectExpr("trip_id", "true AS staged"),
        filter_valid_trip_ids(archived).selectExpr("trip_id", "true AS archived"),
        tracker,
    )
    return trip_records.groupBy("trip_id").agg(
        F.expr("count(staged) AS staged_count"),
        F.expr("count(archived) AS archived_count"),
        F.expr("max(is_complete) AS is_complete"),
        F.expr("max(flushed_at) AS flushed_at"),
    )


def reconcile_trip_tables(
    staged: DataFrame, archived: DataFrame, tracker: DataFrame, trips: DataFrame
) -> DataFrame:
    """Count trips by the tables they appear in, to detect orphaned records, interrupted flushes and missed rollups."""
    staged_with_duplicate_flag = staged.join(
        archived.selectExpr("event_id", "true AS doubled"), "event_id", "left"
    )
    trip_records = _union_by_name(
        filter_valid_trip_ids(staged_with_duplicate_flag).selectExpr(
            "trip_id", "true AS staged", "doubled"
        ),
        filter_valid_trip_ids(archived).selectExpr("trip_id", "true AS archived"),
        tracker.select(
            "trip_id", "is_complete", "flushed_at", F.lit(True).alias("tracked")
        ),
        trips.selectExpr("trip_id", "true AS rolled_up"),
    )
    trip_stats = trip_records.groupBy("trip_id").agg(
        *(
            F.expr(f"count({name}) AS {name}")
            for name in ("staged", "archived", "doubled", "tracked", "rolled_up")
        ),
        *(F.expr(f"max({name}) AS {name}") for name in ("is_complete", "flushed_at")),
    )
    return trip_stats.groupBy(
        F.expr("staged > 0 AS in_staging"),
        F.expr("archived > 0 AS in_archive"),
        F.expr("rolled_up > 0 AS in_trips"),
        F.when(F.expr("tracked > 0"), tracker_state())
        .otherwise("absent")
        .alias("tracker_state"),
    ).agg(
        F.expr("count(*) AS trips"),
        F.expr("sum(staged) AS staged_rows"),
        F.expr("sum(archived) AS archived_rows"),
        F.expr("sum(doubled) AS rows_in_both"),
        F.expr("min(trip_id) AS example_trip_id"),
    )


def trip_outcome_matrix(events: DataFrame) -> DataFrame:
    """Count trips by first checkpoint, last checkpoint, event count category and derived status."""
    event_struct_sql = (
        "struct(timestamp, event_id, coalesce(checkpoint, 'none') AS checkpoint)"
    )
    trips = events.groupBy("trip_id").agg(
        F.expr(f"min({event_struct_sql}).checkpoint AS first_checkpoint"),
        F.expr(f"max({event_struct_sql}).checkpoint AS last_checkpoint"),
        F.expr(
            "CASE count(*) WHEN 1 THEN 'one' WHEN 2 THEN 'two' ELSE 'more' END AS size"
        ),
        overall_status().alias("status"),
    )
    outcomes = trips.groupBy(
        "first_checkpoint", "last_checkpoint", "size", "status"
    ).agg(F.expr("count(*) AS trips"))
    outcomes, total_trips = materialize_with_metric(outcomes, "coalesce(sum(trips), 0)")
    return outcomes.selectExpr("*", f"trips / {total_trips} AS share")


def trip_id_conflicts(events: DataFrame) -> DataFrame:
    """Return trips whose id appears in multiple raw formats, or with multiple riders or drivers."""
    normalised_events = filter_valid_trip_ids(
        events.withColumn("spelling", F.col("trip_id"))
    )
    variants = materialize(
        normalised_events.groupBy("trip_id", "spelling", "rider_id", "driver_id").agg(
            F.expr("count(*) AS events"),
            F.expr("min(timestamp) AS first_seen"),
            F.expr("max(timestamp) AS last_seen"),
        )
    )
    # Three distinct aggregates multiply the row count, so filter to the few conflicting trips first.
    conflicting_trips = (
        variants.groupBy("trip_id")
        .agg(F.expr("count(*) AS variants"))
        .filter("variants > 1")
    )
    return (
        skew_safe_join(variants, conflicting_trips, ["trip_id"], "left_semi")
        .groupBy("trip_id")
        .agg(
            F.expr("count(DISTINCT spelling) AS spellings"),
            F.expr("count(DISTINCT rider_id) AS riders"),
            F.expr("count(DISTINCT driver_id) AS drivers"),
            F.expr("sum(events) AS events"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Report lateness per event date, measured against the running maximum event time in arrival order."""
    events_by_arrival = OrderedGroups.of(
        events.select("event_id", "timestamp"), [], ["event_id"]
    )
    with_lateness = events_by_arrival.running_max(clock="timestamp").rows.withColumn(
        "late", seconds_between("timestamp", "clock")
    )
    return with_lateness.groupBy(F.expr("CAST(timestamp AS DATE) AS event_date")).agg(
        F.expr("count(*) AS events"),
        *(
            F.expr(f"count_if(late > {seconds}) AS {name}")
            for name, seconds in LATENESS_THRESHOLDS.items()
        ),
        F.expr("max(late) AS max_late_seconds"),
    )


def events_per_date(events: DataFrame) -> DataFrame:
    """Return counts, id ranges and time ranges per event date, as a fingerprint of a table's contents."""
    return events.groupBy(F.expr("CAST(timestamp AS DATE) AS event_date")).agg(
        F.expr("count(*) AS events"),
        F.expr("count(DISTINCT trip_id) AS trips"),
        F.expr("min(event_id) AS min_event_id"),
        F.expr("max(event_id) AS max_event_id"),
        F.expr("min(timestamp) AS first_time"),
        F.expr("max(timestamp) AS last_time"),
    )
