"""Track completed trips and flush their events from staging to the archive."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tripwright.operators import lifecycle
from tripwright.operators.events import with_canonical_ids
from tripwright.operators.keyed import split_by_possible_match, sparse_anti_join
from tripwright.plans.steps import IdRange, log_report, run_concurrently
from tripwright.schemas import EVENTS_PER_TRIP, FEED_POSITION
from tripwright.sources.scratch import cached
from tripwright.sources.table import PART_COLUMN, Snapshot
from tripwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TrackReport:
    """Counts of trips added to the tracker and staged events skipped because their trip id is not a UUID."""

    trips_tracked: int = 0
    malformed_events: int = 0


@dataclass(frozen=True)
class FlushReport:
    """Counts of tracker rows marked as flushed and events added to the archive."""

    trips_flushed: int = 0
    events_archived: int = 0


def add_to_tracker(
    warehouse: Warehouse,
    complete_trips: DataFrame,
    flushed_at: str | datetime | None = None,
) -> int:
    """Insert the ``complete_trips`` that are not yet tracked and return the number of rows inserted."""
    # Prefilter the tracker so the anti join does not shuffle every id ever tracked.
    tracked, _ = split_by_possible_match(
        warehouse.tracker.versions(), complete_trips, "trip_id"
    )
    return warehouse.tracker.append(
        lifecycle.build_new_tracker_rows(complete_trips, tracked, flushed_at),
        merge=True,
    )


def track_completed_trips(
    warehouse: Warehouse,
    after_each_batch: bool = False,
    flushed_at: str | datetime | None = None,
    after_event: int | None = None,
) -> TrackReport:
    """Add trips with exactly two staged events to the tracker. Existing tracker rows are never updated.

    With ``after_each_batch``, a trip also qualifies if it had exactly two events at the end of any earlier batch, so
    the result does not depend on how often tracking runs. ``flushed_at`` marks the new rows as already flushed, which
    excludes their events from every flush. ``after_event`` is the high-water mark of event ids processed by an earlier
    run: only trips with a later event are recounted.
    """
    staged = with_canonical_ids(warehouse.staging.read("batch_id"))
    if after_event is not None:
        changed_ids = staged.filter(f"event_id > {after_event:d}L").select("trip_id")
        # Add a null key so that events with malformed ids pass the filter and are reported.
        staged, _ = split_by_possible_match(
            staged, changed_ids.union(warehouse.spark.sql("SELECT NULL")), "trip_id"
        )
    with cached(
        lifecycle.count_events(staged, *(["batch_id"] if after_each_batch else []))
    ) as counts:
        malformed_count = (
            counts.filter("trip_id IS NULL")
            .selectExpr("coalesce(sum(events), 0)")
            .first()[0]
        )
        trip_counts = counts.filter("trip_id IS NOT NULL")
        if after_each_batch:
            complete_trips = lifecycle.find_completion_batches(trip_counts)
        else:
            complete_trips = trip_counts.filter(f"events = {EVENTS_PER_TRIP}").select(
                "trip_id"
            )
        return log_report(
            TrackReport(
                add_to_tracker(warehouse, complete_trips, flushed_at), malformed_count
            )
        )


def get_trips_to_flush(
    warehouse: Warehouse, among: Snapshot | None = None
) -> DataFrame:
    """Return complete, unflushed tracker rows, optionally limited to the recent writes in the ``among`` snapshot.

    ``flushed_at`` never changes once set, so row versions do not need to be ordered: the scan finds the few unflushed
    versions, and only their keys are checked against the flushed ones.
    """
    snapshot = among or warehouse.tracker.snapshot()
    unflushed = lifecycle.get_pending_trips(
        warehouse.tracker.versions("completed_batch_id", snapshot=snapshot)
    )
    if not snapshot.upserts:
        return unflushed
    upserts = warehouse.tracker.versions(
        snapshot=replace(snapshot, folders=[], adopted=None)
    )
    flushed = upserts.filter("flushed_at IS NOT NULL").join(
        unflushed, "trip_id", "left_semi"
    )
    return unflushed.join(flushed, "trip_id", "left_anti")


def flush_completed_trips(
    warehouse: Warehouse,
    now: str | datetime | None = None,
    up_to_completion: bool = False,
    among: Snapshot | None = None,
) -> FlushReport:
    """Move events of complete, unflushed trips to the archive and set ``flushed_at`` to ``now`` (default: UTC now).

    All three writes derive from a single read of the tracker. They run concurrently and are published in an order
    that is safe to interrupt: archive, staging, tracker. A trip stays pending until the last step and already
    archived ids are skipped, so the next flush completes an interrupted one. With ``up_to_completion``, events sent
    after the batch that completed their trip stay in staging, as they would if a flush followed every batch. A flush
    leaves no pending trips, so the next one can pass ``among`` to scan only the tracker writes made since.
    """
    with cached(get_trips_to_flush(warehouse, among)) as pending:
        flushed = lifecycle.mark_flushed(pending, now or datetime.now(UTC))
        if not pending.count():
            return log_report(FlushReport())
        events_archived, tracker_write = run_concurrently(
            warehouse.spark,
            lambda: move_to_archive(warehouse, pending, up_to_completion),
            lambda: warehouse.tracker.draft_upsert(flushed),
        )
    return log_report(FlushReport(tracker_write.publish(), events_archived))


def archive_inactive_trips(warehouse: Warehouse, since: str | datetime) -> FlushReport:
    """Archive trips with no events since the given time, whether or not they are complete. The tracker is unchanged.

    Otherwise, trips with one event or too many, and events that arrive after their trip is flushed, stay in staging
    indefinitely and are scanned by every flush. The rollup still reads them from the archive.
    """
    inactive_trips = lifecycle.find_inactive_trips(warehouse.staging.read(), since)
    return log_report(
        FlushReport(events_archived=move_to_archive(warehouse, inactive_trips))
    )


def move_to_archive(
    warehouse: Warehouse, trips: DataFrame, up_to_completion: bool = False
) -> int:
    """Archive the staged events of ``trips``, delete them from staging and return the number newly archived."""
    staging = warehouse.staging
    archive = warehouse.archive
    snapshot = warehouse.staging.snapshot()
    staged = staging.read(*FEED_POSITION.names, PART_COLUMN, snapshot=snapshot)
    with cached(
        lifecycle.mark_events_to_archive(staged, trips, up_to_completion)
    ) as marked:
        to_archive, _ = lifecycle.split_events(marked)
        archived_ids = IdRange.of(to_archive, "event_id").ids_in(archive.read())
        archive_write, staging_write = run_concurrently(
            warehouse.spark,
            lambda: archive.draft_append(
                sparse_anti_join(to_archive, archived_ids, "event_id")
            ),
            lambda: staging.draft_removal(snapshot, marked, "leaves_as IS NOT NULL"),
        )
    events_archived = archive_write.publish()
    staging_write.publish()
    staging.merge_small_writes()
    archive.merge_small_writes()
    return events_archived
