"""Repair inconsistencies between staging, the archive and the tracker."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.times import time_literal
from tripwright.operators.events import filter_valid_trip_ids
from tripwright.plans.lifecycle import move_to_archive
from tripwright.plans.steps import log_report
from tripwright.sources.scratch import materialize, materialize_with_metric
from tripwright.sources.table import PART_COLUMN
from tripwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RepairReport:
    """Counts of events added to the archive and tracker rows added, marked as flushed or removed."""

    events_moved: int = 0
    rows_added: int = 0
    rows_stamped: int = 0
    rows_removed: int = 0


def repair_trip_tables(
    warehouse: Warehouse, now: str | datetime | None = None
) -> RepairReport:
    """Archive leftover staged events, then reconcile the tracker with the event tables.

    A staged event is left over if its trip is marked as flushed or already has an archived event. After the repair,
    every archived trip has a complete tracker row, with ``flushed_at`` set to ``now`` if it was null, and tracker rows
    with no events are deleted. Events whose trip id is not a UUID are not moved. Each step depends only on the stored
    tables, so the next run completes an interrupted repair.
    """
    tracker = warehouse.tracker
    snapshot = warehouse.tracker.snapshot()
    tracked = tracker.read("completed_batch_id", PART_COLUMN, snapshot=snapshot)
    flushed_ids = _select_trip_ids(warehouse.archive.read()).union(
        tracked.filter("flushed_at IS NOT NULL").select("trip_id")
    )
    leftover_ids = (
        _select_trip_ids(warehouse.staging.read())
        .distinct()
        .join(flushed_ids.distinct(), "trip_id", "left_semi")
    )
    events_moved = move_to_archive(warehouse, materialize(leftover_ids))

    events = filter_valid_trip_ids(warehouse.placed_events())
    archive_status = events.groupBy("trip_id").agg(
        F.expr("max(place = 'archive') AS is_archived")
    )
    action_sql = f"""CASE WHEN is_archived IS NULL THEN 'removed'
                      WHEN is_archived AND {PART_COLUMN} IS NULL THEN 'added'
                      WHEN is_archived AND flushed_at IS NULL THEN 'stamped' END AS action"""
    changes = archive_status.join(tracked, "trip_id", "full").selectExpr(
        "trip_id", "completed_batch_id", action_sql
    )
    counts_sql = ", ".join(
        f"count_if(action = '{name}')" for name in ("added", "stamped", "removed")
    )
    changes, (added, updated, removed) = materialize_with_metric(
        changes.filter("action IS NOT NULL"), f"struct({counts_sql})"
    )
    if removed:
        marked = tracked.join(changes.select("trip_id", "action"), "trip_id", "left")
        tracker.draft_removal(snapshot, marked, "action = 'removed'").publish()
    flush_columns = {
        "is_complete": F.lit(True),
        "flushed_at": time_literal(now or datetime.now(UTC)),
    }
    tracker.upsert(changes.filter("action != 'removed'").withColumns(flush_columns))
    return log_report(RepairReport(events_moved, added, updated, removed))


def _select_trip_ids(events: DataFrame) -> DataFrame:
    return filter_valid_trip_ids(events).select("trip_id")
