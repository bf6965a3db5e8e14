"""Maintenance jobs: staging deduplication and archive compaction."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.events import distinct_events
from tripwright.operators.keyed import skew_safe_join
from tripwright.schemas import EVENTS_PER_TRIP, FEED_POSITION
from tripwright.sources.scratch import materialize
from tripwright.sources.table import PendingWrite, Table
from tripwright.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 512 << 20


class RowCountMismatch(RuntimeError):
    """Raised when the row counts of rewritten files differ from those of the original files."""


def deduplicate_staging(warehouse: Warehouse) -> DataFrame:
    """Deduplicate staged events, keeping the first copy of each.

    A duplicate pickup makes an open trip look complete, and a duplicate dropoff hides a completed one. The retained
    events are therefore returned with their number of ``copies`` and their trip's completeness before and after.
    The ids of the dropped duplicates are recorded first, so that replaying their feed does not reinsert them.
    """
    snapshot = warehouse.staging.snapshot()
    staged = warehouse.staging.read(*FEED_POSITION.names, snapshot=snapshot)
    deduped = materialize(distinct_events(staged))
    if warehouse.removed_events.create().append(
        staged.join(deduped, "event_id", "left_anti")
    ):
        warehouse.staging.replace(snapshot, deduped)
    completeness = deduped.groupBy("trip_id").agg(
        F.expr(f"sum(copies) = {EVENTS_PER_TRIP} AS complete_before"),
        F.expr(f"count(*) = {EVENTS_PER_TRIP} AS complete_after"),
    )
    return skew_safe_join(
        deduped.select("event_id", "trip_id", "timestamp", "checkpoint", "copies"),
        completeness,
        ["trip_id"],
    )


def _count_rows_by_date(events: DataFrame) -> dict[date, int]:
    return dict(events.groupBy("event_date").count().collect())


def _verify_and_publish(
    pending_write: PendingWrite, expected_counts: dict[date, int]
) -> None:
    if _count_rows_by_date(pending_write.read()) != expected_counts:
        raise RowCountMismatch(
            "rewriting the archive changed its row counts; the old files stay in use"
        )
    pending_write.publish()


def _partition_by_date(archive: Table) -> None:
    snapshot = archive.snapshot()
    events = archive.read(*FEED_POSITION.names, "event_date", snapshot=snapshot)
    _verify_and_publish(
        archive.draft_replacement(snapshot, events), _count_rows_by_date(events)
    )


def compact_archive(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact the archive's date partitions that have too many files for their size and return the number compacted.

    Readers switch to the new files atomically, and only after each partition's row count has been verified.
    External files are first copied into the archive's own partition layout.
    """
    archive = warehouse.archive
    if archive.snapshot().adopted:
        _partition_by_date(archive)
    snapshot = archive.snapshot()
    agg_exprs = ["count(*) AS files", "sum(bytes) AS bytes", "sum(rows) AS rows"]
    partition_stats = (
        archive.data_files(snapshot)
        .groupBy("event_date")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )
    fragmented = [
        day
        for day in partition_stats
        if day.files > ceil(day.bytes / target_file_bytes)
    ]
    if not fragmented:
        return 0
    target_files = {
        day.event_date: ceil(day.bytes / target_file_bytes) for day in fragmented
    }
    target_files_sql = (
        "map("
        + ", ".join(f"DATE '{day}', {count}" for day, count in target_files.items())
        + ")[event_date]"
    )
    events = (
        archive.read(*FEED_POSITION.names, "event_date", snapshot=snapshot)
        .filter(f"{target_files_sql} IS NOT NULL")
        .repartition(
            sum(target_files.values()),
            "event_date",
            F.expr(f"pmod(xxhash64(event_id), {target_files_sql})"),
        )
    )
    _verify_and_publish(
        archive.draft_dates(snapshot, events),
        {day.event_date: day.rows for day in fragmented},
    )
    return len(fragmented)
