"""Streaming ingestion jobs: staging only, completion tracking only, or the full pipeline in one query.

Feed batches must arrive complete and in ascending order. Each job calls ``on_report`` with a report per micro-batch.
Only one job at a time may append to a staging table.
"""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright.operators.events import valid_events
from tripwright.operators.lifecycle import find_completion_batches, count_events
from tripwright.plans.ingest import Ingester, IngestReport, OnInvalid
from tripwright.plans.lifecycle import (
    TrackReport,
    add_to_tracker,
    flush_completed_trips,
    track_completed_trips,
)
from tripwright.plans.service import CycleReport
from tripwright.plans.steps import log_report
from tripwright.sources.files import HadoopFileSystem
from tripwright.sources.scratch import cached
from tripwright.sources.warehouse import Warehouse
from tripwright.streaming.runner import UNTIL_DRAINED, read_lines, start_stream

# Default trigger intervals for ingestion, tracking and flushing.
INGEST_INTERVAL = "1 second"
TRACK_INTERVAL = "5 seconds"
FLUSH_INTERVAL = "30 seconds"


def _ignore_report(report: object) -> None:
    """Default no-op callback. Reports are logged regardless of the callback."""


def stream_ingest(
    warehouse: Warehouse,
    feed: DataFrame,
    trigger: str = INGEST_INTERVAL,
    on_report: Callable[[IngestReport], None] = _ignore_report,
    merge: bool = True,
) -> StreamingQuery:
    """Start a stream that appends valid events to staging exactly once and quarantines invalid ones individually.

    Disable ``merge`` if a flush may run concurrently. The flush then compacts the staging table's small writes.
    """
    ingester = Ingester(warehouse, merge)

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        on_report(ingester.add_feed(batch_df, OnInvalid.QUARANTINE, tag))

    return start_stream(
        feed, ingest_batch, warehouse.progress_folder("ingest"), trigger
    )


def stream_completion(
    warehouse: Warehouse,
    feed: DataFrame,
    trigger: str = TRACK_INTERVAL,
    on_report: Callable[[TrackReport], None] = _ignore_report,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that tracks trips with exactly two valid events at the end of a feed batch.

    The stream keeps one count per trip as state and does not read staging. A micro-batch may span many feed batches,
    so it receives both the updated totals and the new events. Subtracting the new events from the total gives each
    trip's count at the start of the micro-batch.
    """
    events_df = valid_events(feed)
    totals_df = count_events(events_df).selectExpr(
        "trip_id", "CAST(NULL AS BIGINT) AS batch_id", "events"
    )
    deltas_df = events_df.selectExpr(
        "trip_id",
        "stack(2, batch_id, 1L, CAST(NULL AS BIGINT), -1L) AS (batch_id, events)",
    )

    def track_batch(batch_df: DataFrame, tag: str) -> None:
        counts_df = (
            batch_df.groupBy("trip_id", "batch_id")
            .agg(F.expr("sum(events) AS events"))
            .filter("events > 0")
        )
        with cached(find_completion_batches(counts_df)) as completed_df:
            on_report(
                log_report(
                    TrackReport(
                        add_to_tracker(warehouse, completed_df)
                        if completed_df.count()
                        else 0
                    )
                )
            )

    checkpoint_dir = warehouse.progress_folder("completion")
    return start_stream(
        totals_df.unionByName(deltas_df),
        track_batch,
        checkpoint_dir,
        trigger,
        "update",
        state_partitions,
    )


def stream_flush(
    warehouse: Warehouse,
    feed: DataFrame,
    trigger: str = FLUSH_INTERVAL,
    on_report: Callable[[CycleReport], None] = _ignore_report,
) -> StreamingQuery:
    """Stage, track and flush each micro-batch, with the same result as doing so after every feed batch.

    Tracking and flushing depend only on the stored tables, so a replayed micro-batch resumes where it stopped.
    """
    ingester = Ingester(warehouse.create_missing())

    def run_cycle(batch_df: DataFrame, tag: str) -> None:
        report = CycleReport(
            ingester.add_feed(batch_df, OnInvalid.QUARANTINE, tag),
            track_completed_trips(warehouse, after_each_batch=True),
            flush_completed_trips(warehouse, up_to_completion=True),
        )
        on_report(report)

    return start_stream(feed, run_cycle, warehouse.progress_folder("ingest"), trigger)


def start_ingest_stream(
    warehouse: Warehouse,
    folder: str,
    trigger: str = INGEST_INTERVAL,
    on_report: Callable[[IngestReport], None] = _ignore_report,
) -> StreamingQuery:
    """Start a stream that stages events from new JSON Lines files in ``folder``. Events need no feed position.

    Each file is loaded once. Lines are read as raw text so that rejected lines are quarantined verbatim.
    """
    ingester = Ingester(warehouse)
    lines_df = read_lines(warehouse.spark, folder)
    uri = HadoopFileSystem(warehouse.spark, folder).absolute(folder)
    checkpoint_dir = warehouse.progress_folder(
        f"lines-{sha256(uri.encode()).hexdigest()[:16]}"
    )
    return start_stream(
        lines_df,
        lambda batch_df, tag: on_report(ingester.add_lines(batch_df, tag)),
        checkpoint_dir,
        trigger,
    )


def start_pipeline_stream(
    warehouse: Warehouse,
    folder: str,
    trigger: str = FLUSH_INTERVAL,
    on_report: Callable[[CycleReport], None] = _ignore_report,
) -> StreamingQuery:
    """Run :func:`start_ingest_stream` on JSON Lines files, tracking and flushing after each micro-batch."""

    def finish_cycle(ingest_report: IngestReport) -> None:
        on_report(
            CycleReport(
                ingest_report,
                track_completed_trips(warehouse),
                flush_completed_trips(warehouse),
            )
        )

    return start_ingest_stream(
        warehouse.create_missing(), folder, trigger, finish_cycle
    )


def ingest_json_files(warehouse: Warehouse, folder: str) -> IngestReport:
    """Ingest the unprocessed JSON Lines files in ``folder``, quarantining invalid lines.

    This runs as a stream that stops once drained, so that Spark's checkpoint tracks which files have been read.
    """
    reports = []
    start_ingest_stream(
        warehouse, folder, UNTIL_DRAINED, reports.append
    ).awaitTermination()
    return IngestReport(
        sum(report.events_inserted for report in reports),
        sum(report.events_quarantined for report in reports),
    )
