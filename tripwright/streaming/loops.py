"""Run ingestion, tracking and flushing as three streaming queries on shared tables, each with its own trigger."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event, Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripwright.plans.lifecycle import flush_completed_trips, track_completed_trips
from tripwright.sources.scratch import create_scratch_dir
from tripwright.sources.warehouse import Warehouse
from tripwright.sources.writes import Write
from tripwright.streaming.ingest import (
    FLUSH_INTERVAL,
    INGEST_INTERVAL,
    TRACK_INTERVAL,
    stream_ingest,
)
from tripwright.streaming.runner import UNTIL_DRAINED, start_stream


@dataclass(frozen=True)
class LoopIntervals:
    """The trigger interval of each query."""

    ingest: str = INGEST_INTERVAL
    track: str = TRACK_INTERVAL
    flush: str = FLUSH_INTERVAL


class TimedLoops:
    """Context manager that runs the three queries and drains the remaining input on normal exit.

    Ingestion is never blocked, because a flush replaces only the staging snapshot it read. Tracking and flushing both
    write to the tracker, so a lock serializes them. Unlike in ``stream_flush``, a trip with three events is tracked
    only if a tracking run happens to see it while it has exactly two.

    The first tracking run and the first flush scan the full tables. Later runs are incremental, so a trigger with
    no new data is cheap.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: DataFrame,
        intervals: LoopIntervals | None = None,
    ):
        self._warehouse = warehouse
        self._feed = feed
        self._intervals = intervals or LoopIntervals()
        self._tracker_turn = Lock()
        self._stopping = Event()
        self._tracked_event: int | None = None
        self._flushed_write: Write | None = None
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "TimedLoops":
        self._warehouse.create_missing()
        try:
            self.queries["ingest"] = stream_ingest(
                self._warehouse, self._feed, self._intervals.ingest, merge=False
            )
            self.queries["track"] = self._every(self._intervals.track, self._track)
            self.queries["flush"] = self._every(self._intervals.flush, self._flush)
        except BaseException:
            self._stop()
            raise
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        # Collect failures first: stopping ingestion mid-batch can itself cause an error. Draining replays that batch.
        failures = [
            error for query in self.queries.values() if (error := query.exception())
        ]
        self._stop()
        if exc_type:
            return
        if failures:
            raise failures[0]
        stream_ingest(self._warehouse, self._feed, UNTIL_DRAINED).awaitTermination()
        self._track()
        self._flush()

    def catch_up(self) -> None:
        """Block until the ingest query has processed all available files."""
        self.queries["ingest"].processAllAvailable()

    def wait(self, timeout_seconds: float | None = None) -> None:
        """Block until the timeout, or indefinitely. Returns early if a query fails; exiting the context then raises."""
        deadline = time.monotonic() + (
            math.inf if timeout_seconds is None else timeout_seconds
        )
        while time.monotonic() < deadline and all(
            query.isActive for query in self.queries.values()
        ):
            self.queries["ingest"].awaitTermination(1)

    def _track(self) -> None:
        new_events_df = self._warehouse.staging.read()
        if self._tracked_event is not None:
            # The high-water mark is safe because only ingestion appends to staging, and it assigns increasing IDs.
            new_events_df = new_events_df.filter(f"event_id > {self._tracked_event}L")
        max_event_id, event_count = new_events_df.selectExpr(
            "max(event_id)", "count(*)"
        ).first()
        if event_count:
            track_completed_trips(self._warehouse, after_event=self._tracked_event)
            self._tracked_event = max_event_id

    def _flush(self) -> None:
        tracker = self._warehouse.tracker
        unprocessed_snapshot = (
            tracker.snapshot_after(self._flushed_write)
            if self._flushed_write
            else tracker.snapshot()
        )
        if unprocessed_snapshot:
            flush_completed_trips(self._warehouse, among=unprocessed_snapshot)
            self._flushed_write = tracker.snapshot().last
        self._warehouse.staging.merge_small_writes()

    def _every(self, interval: str, step: Callable[[], None]) -> StreamingQuery:
        def on_trigger(*_: object) -> None:
            with self._tracker_turn:
                if not self._stopping.is_set():
                    step()

        spark = self._warehouse.spark
        rate_df = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return start_stream(
            rate_df, on_trigger, create_scratch_dir(spark, "ticks"), interval
        )

    def _stop(self) -> None:
        """Wait for any running tracking or flush step to finish, then stop all queries."""
        with self._tracker_turn:
            self._stopping.set()
        for query in self.queries.values():
            query.stop()
