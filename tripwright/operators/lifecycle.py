"""Trip completion tracking and selection of staged events for archiving."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.ids import canonical_trip_id
from tripwright.functions.times import time_literal
from tripwright.operators.events import filter_valid_trip_ids
from tripwright.operators.keyed import (
    skew_safe_join,
    split_by_possible_match,
    top_n_per_key,
)
from tripwright.schemas import EVENTS_PER_TRIP

IS_PENDING = "is_complete AND flushed_at IS NULL"


def count_events(events: DataFrame, *keys: str) -> DataFrame:
    """Count ``events`` by trip and any additional grouping ``keys``."""
    return events.groupBy("trip_id", *keys).agg(F.expr("count(*) AS events"))


def detect_complete_trips(
    events: DataFrame, expected_count: int = EVENTS_PER_TRIP
) -> DataFrame:
    """Return the ids of trips with exactly ``expected_count`` events, regardless of event content."""
    return (
        count_events(filter_valid_trip_ids(events))
        .filter(f"events = {expected_count:d}")
        .select("trip_id")
    )


def find_completion_batches(counts: DataFrame) -> DataFrame:
    """Return trips that had exactly two events at the end of a batch, with that batch as ``completed_batch_id``.

    ``counts`` holds a positive ``events`` count per ``trip_id`` and ``batch_id``, where a null batch represents
    all prior history. Every batch adds at least one event, so only a trip's first two batches are needed.
    """
    first_batches = top_n_per_key(
        counts, ["trip_id"], ["batch_id NULLS FIRST"], EVENTS_PER_TRIP
    )
    running_total = (
        "sum(events) OVER (PARTITION BY trip_id ORDER BY batch_id NULLS FIRST)"
    )
    totals = first_batches.selectExpr("*", f"{running_total} AS so_far")
    return totals.filter(f"so_far = {EVENTS_PER_TRIP}").selectExpr(
        "trip_id", "batch_id AS completed_batch_id"
    )


def build_new_tracker_rows(
    complete_trips: DataFrame,
    tracker: DataFrame,
    flushed_at: str | datetime | None = None,
) -> DataFrame:
    """Build tracker rows for the ``complete_trips`` that are not tracked yet.

    ``flushed_at`` defaults to null so that the next flush picks them up. Setting it marks them as already flushed,
    which records completion but leaves their events in staging permanently.
    """
    flush_time = (
        F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
        if flushed_at is None
        else time_literal(flushed_at)
    )
    untracked = complete_trips.join(tracker.select("trip_id"), "trip_id", "left_anti")
    return untracked.withColumns({"is_complete": F.lit(True), "flushed_at": flush_time})


def get_pending_trips(tracker: DataFrame) -> DataFrame:
    """Return the tracker rows that are complete but not yet flushed."""
    return tracker.filter(IS_PENDING)


def find_inactive_trips(staging: DataFrame, since: str | datetime) -> DataFrame:
    """Return the ids of trips whose latest staged event is earlier than ``since``."""
    trips = (
        filter_valid_trip_ids(staging)
        .groupBy("trip_id")
        .agg(F.expr("max(timestamp) AS last_seen"))
    )
    return trips.filter(F.col("last_seen") < time_literal(since)).select("trip_id")


def mark_events_to_archive(
    staging: DataFrame, trips: DataFrame, up_to_completion: bool = False
) -> DataFrame:
    """Add ``leaves_as``: the canonical trip id if the event's trip is in ``trips``, otherwise null.

    With ``up_to_completion``, events whose ``batch_id`` is after the trip's ``completed_batch_id`` are not marked.
    """
    cutoff_cols = ["completed_batch_id"] if up_to_completion else []
    within_cutoff = (
        "(batch_id > completed_batch_id) IS NOT TRUE" if up_to_completion else "true"
    )
    keys = trips.selectExpr("trip_id AS trip_key", "true AS leaves", *cutoff_cols)
    candidates, resolved = split_by_possible_match(
        staging.withColumn("trip_key", canonical_trip_id()), keys, "trip_key"
    )
    if not up_to_completion:
        # Find the few Bloom filter false positives using only the ids. All other candidates are guaranteed to match.
        false_positives = (
            candidates.select("trip_key").distinct().join(keys, "trip_key", "left_anti")
        )
        candidates, definite_matches = split_by_possible_match(
            candidates, false_positives, "trip_key"
        )
        resolved = resolved.unionByName(
            definite_matches.selectExpr("*", "true AS leaves"), allowMissingColumns=True
        )
    marked = skew_safe_join(
        candidates, keys, ["trip_key"], only_if=within_cutoff
    ).unionByName(resolved, allowMissingColumns=True)
    return marked.selectExpr(
        *staging.columns, "IF(leaves, trip_key, NULL) AS leaves_as"
    )


def split_events(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`mark_events_to_archive` into events to archive and events to retain.

    Events to archive get their canonical trip id. Retained events are unchanged.
    """
    to_archive = marked.filter("leaves_as IS NOT NULL").withColumn(
        "trip_id", F.expr("leaves_as")
    )
    return to_archive.drop("leaves_as"), marked.filter("leaves_as IS NULL").drop(
        "leaves_as"
    )


def select_flushable_events(staging: DataFrame, tracker: DataFrame) -> DataFrame:
    """Return the staged events of pending trips, with canonical trip ids for archiving."""
    to_archive, _ = split_events(
        mark_events_to_archive(staging, get_pending_trips(tracker))
    )
    return to_archive


def evict_flushed_events(
    staging: DataFrame, tracker: DataFrame, require_complete: bool = True
) -> DataFrame:
    """Return the staged events that remain after a flush.

    If ``require_complete`` is false, events of incomplete, unflushed trips are also evicted, even though no flush
    archives them.
    """
    trips_to_evict = (
        get_pending_trips(tracker)
        if require_complete
        else tracker.filter("flushed_at IS NULL")
    )
    _, retained = split_events(mark_events_to_archive(staging, trips_to_evict))
    return retained


def mark_flushed(tracker: DataFrame, now: str | datetime) -> DataFrame:
    """Set ``flushed_at`` to ``now`` on every pending tracker row."""
    return tracker.withColumn(
        "flushed_at",
        F.when(F.expr(IS_PENDING), time_literal(now)).otherwise(F.col("flushed_at")),
    )


def tracker_state() -> Column:
    """Return an expression for a tracker row's state: ``stamped`` (flushed), ``pending`` or ``incomplete``."""
    return F.expr(
        "CASE WHEN flushed_at IS NOT NULL THEN 'stamped' WHEN is_complete THEN 'pending' ELSE 'incomplete' END"
    )
