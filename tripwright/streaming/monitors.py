"""Streaming views over the event stream, each materialized in its own table.

None uses a watermark, because events can arrive weeks late and must still be counted. Wherever possible the state is
a fixed-size aggregate, which Spark pre-aggregates before the shuffle, and each micro-batch writes only changed rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripwright import schemas
from tripwright.functions.geo import EVENT_POINT, has_valid_coordinates
from tripwright.functions.times import (
    MICROS_PER_MINUTE,
    epoch_micros,
    hour_start,
    seconds_between,
)
from tripwright.functions.trips import first_event, overall_status, time_bounds
from tripwright.operators.events import valid_events
from tripwright.operators.keyed import skew_safe_join
from tripwright.schemas import DOUBLE, FLAG, LONG, TEXT, TIME, build_schema
from tripwright.sources.table import TableSpec
from tripwright.sources.warehouse import Warehouse
from tripwright.streaming.runner import start_stream

MONITOR_INTERVAL = "30 seconds"
MAX_RIDE_MINUTES = 120
_MAX_RIDE_INTERVAL = f"INTERVAL {MAX_RIDE_MINUTES} MINUTES"


@dataclass(frozen=True)
class Monitor:
    """A streaming transformation and its output table.

    ``follow`` transforms a stream with the ``source`` schema into changed rows. ``enrich`` optionally joins each
    micro-batch with warehouse tables. The result is upserted if the table has a key, and otherwise appended exactly
    once. ``present`` transforms the stored rows at read time.
    """

    table: TableSpec
    follow: Callable[[DataFrame], DataFrame]
    source: StructType
    output_mode: str = "update"
    enrich: Callable[[DataFrame, Warehouse], DataFrame] = lambda df, _: df
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self,
        warehouse: Warehouse,
        stream: DataFrame,
        trigger: str = MONITOR_INTERVAL,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        table = warehouse.side_table(self.table)

        def write_batch(batch_df: DataFrame, batch_tag: str) -> None:
            if self.table.key:
                table.upsert(self.enrich(batch_df, warehouse))
            elif table.has_tag(batch_tag):
                # This batch is already written, but Spark commits its state only once every row has been evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(self.enrich(batch_df, warehouse), batch_tag)
            table.merge_small_writes()

        checkpoint_dir = warehouse.progress_folder(self.table.name)
        return start_stream(
            self.follow(stream),
            write_batch,
            checkpoint_dir,
            trigger,
            self.output_mode,
            state_partitions,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the view as of the last completed micro-batch."""
        return self.present(warehouse.side_table(self.table).read())


def trip_summaries(events: DataFrame) -> DataFrame:
    """Return each trip's start and end times, event count, status, and first pickup and dropoff addresses."""
    return events.groupBy("trip_id").agg(
        *time_bounds(),
        F.expr("count(*) AS event_count"),
        overall_status().alias("status"),
        first_event("pickup", "address")["address"].alias("pickup_address"),
        first_event("dropoff", "address")["address"].alias("dropoff_address"),
    )


def first_sightings(feed: DataFrame) -> DataFrame:
    """Deduplicate valid events, emitting each one only in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate from a retry storm to one task, whereas an aggregate combines
    them map-side first. ``current_timestamp()`` is constant within a micro-batch, including when it is replayed.
    """
    # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
    events = valid_events(feed).withColumns(
        {name: F.expr(f"{name} + 0D") for name in EVENT_POINT}
    )
    grouped = events.selectExpr("*", "current_timestamp() AS seen_at").groupBy(
        *schemas.FLAT_EVENT.names
    )
    return (
        grouped.agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def hourly_checkpoint_counts(events: DataFrame) -> DataFrame:
    """Compute event counts by checkpoint and the cancellation rate over 1-hour windows sliding every 15 minutes."""
    counts = events.groupBy(F.window("timestamp", "1 hour", "15 minutes")).agg(
        F.expr("count(*) AS events"),
        F.expr("count_if(checkpoint = 'pickup') AS pickups"),
        F.expr("count_if(checkpoint = 'dropoff') AS dropoffs"),
        F.expr("count_if(checkpoint = 'cancelled') AS cancellations"),
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "* EXCEPT (window)",
        "try_divide(cancellations, dropoffs + cancellations) AS cancel_rate",
    )


def matched_rides(events: DataFrame, salts: int = 4) -> DataFrame:
    """Join pickups to the dropoffs of the same trip and rider that follow within ``MAX_RIDE_MINUTES``.

    The join key includes a time bucket of that length, so a reused trip ID is spread across tasks and its events are
    compared only with those close in time. Within a bucket, pickups are salted across ``salts`` keys and each dropoff
    is replicated to all of them, so no match is lost. ``salts`` cannot change once the query has state.
    """
    bucketed_events = events.withColumn("micros", epoch_micros("timestamp")).selectExpr(
        "*", f"micros DIV {MAX_RIDE_MINUTES * MICROS_PER_MINUTE} AS period"
    )
    pickups = bucketed_events.filter("checkpoint = 'pickup'").selectExpr(
        "trip_id",
        "rider_id",
        "explode(array(period, period + 1)) AS period",
        f"pmod(hash(event_id), {salts:d}) AS salt",
        "event_id AS pickup_event_id",
        "timestamp AS pickup_time",
    )
    dropoffs = bucketed_events.filter("checkpoint = 'dropoff'").selectExpr(
        "trip_id",
        "rider_id",
        "period",
        f"explode(sequence(0, {salts - 1:d})) AS salt",
        "event_id AS dropoff_event_id",
        "timestamp AS dropoff_time",
    )
    return (
        pickups.join(dropoffs, ["trip_id", "rider_id", "period", "salt"])
        .filter(
            f"dropoff_time >= pickup_time AND dropoff_time <= pickup_time + {_MAX_RIDE_INTERVAL}"
        )
        .withColumn("duration_seconds", seconds_between("pickup_time", "dropoff_time"))
    )


def trip_milestones(events: DataFrame) -> DataFrame:
    """Return the timestamps of each trip's first pickup, first dropoff or cancellation, and latest event."""
    return events.groupBy("trip_id").agg(
        F.expr("min(timestamp) FILTER (WHERE checkpoint = 'pickup') AS pickup_time"),
        F.expr(
            "min(timestamp) FILTER (WHERE checkpoint IN ('dropoff', 'cancelled')) AS closed_at"
        ),
        F.expr("max(timestamp) AS last_seen"),
    )


def overdue_trips(milestones: DataFrame) -> DataFrame:
    """Return trips not closed within ``MAX_RIDE_MINUTES`` of pickup, as of the latest event time across all trips."""
    max_event_time = milestones.selectExpr("max(last_seen)").scalar()
    deadlines = milestones.selectExpr(
        "trip_id",
        "pickup_time",
        f"pickup_time + {_MAX_RIDE_INTERVAL} AS due_at",
        "closed_at",
    )
    return deadlines.filter("closed_at IS NULL OR closed_at > due_at").filter(
        F.col("due_at") < max_event_time
    )


def driver_positions(events: DataFrame) -> DataFrame:
    """Return each driver's latest valid position, with ``on_trip`` set if that event was a pickup."""
    latest_sql = "max(struct(timestamp, event_id, trip_id, location_lat, location_lon, checkpoint <=> 'pickup' AS on_trip))"
    positions = (
        events.filter(has_valid_coordinates(EVENT_POINT))
        .groupBy("driver_id")
        .agg(F.expr(f"{latest_sql} AS latest"))
    )
    return positions.select("driver_id", "latest.*")


def driver_hours(events: DataFrame) -> DataFrame:
    """Aggregate each driver's activity by clock hour. Events in the same hour always belong to the same shift."""
    return events.groupBy("driver_id", hour_start("timestamp").alias("hour_start")).agg(
        *time_bounds(),
        F.expr("count(*) AS events"),
        F.expr("count_if(checkpoint = 'pickup') AS pickups"),
    )


def driver_shifts(hours: DataFrame) -> DataFrame:
    """Sessionize hourly activity into shifts, split by inactivity gaps of more than 60 minutes.

    A driver's window partition holds at most one row per hour, regardless of event volume.
    """
    window_sql = "OVER (PARTITION BY driver_id ORDER BY hour_start)"
    flagged_hours = hours.selectExpr(
        "*",
        f"start_time > lag(end_time) {window_sql} + INTERVAL 60 MINUTES AS after_break",
    )
    shifts = flagged_hours.selectExpr(
        "*", f"count_if(after_break) {window_sql} AS shift"
    ).groupBy("driver_id", "shift")
    return shifts.agg(
        F.expr("min(start_time) AS shift_start"),
        F.expr("max(end_time) AS shift_end"),
        F.expr("sum(events) AS events"),
        F.expr("sum(pickups) AS pickups"),
    ).drop("shift")


def events_after_flush(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return events whose trip is currently marked as flushed in the tracker. No later flush will include them."""
    flushed_trips = warehouse.tracker.read().filter("flushed_at IS NOT NULL")
    late_events = skew_safe_join(events, flushed_trips, ["trip_id"], "inner")
    return late_events.selectExpr(
        "*", "timestamp < flushed_at AS happened_before_flush"
    )


def _build_event_schema(*columns: str) -> StructType:
    return StructType(
        [
            schemas.EVENT[name]
            for name in ("event_id", "timestamp", "checkpoint", *columns)
        ]
    )


TRIP_SUMMARIES = Monitor(
    source=_build_event_schema("trip_id", "status", "address"),
    follow=trip_summaries,
    table=TableSpec(
        "trip_summaries",
        build_schema(
            trip_id=TEXT,
            start_time=TIME,
            end_time=TIME,
            event_count=LONG,
            status=TEXT,
            pickup_address=TEXT,
            dropoff_address=TEXT,
        ),
        key=("trip_id",),
    ),
)

DISTINCT_EVENTS = Monitor(
    source=schemas.FEED,
    follow=first_sightings,
    table=TableSpec("distinct_events", schemas.FLAT_EVENT),
)

CANCELLATION_RATE = Monitor(
    source=_build_event_schema(),
    follow=hourly_checkpoint_counts,
    table=TableSpec(
        "cancellation_rate",
        build_schema(
            window_start=TIME,
            events=LONG,
            pickups=LONG,
            dropoffs=LONG,
            cancellations=LONG,
            cancel_rate=DOUBLE,
        ),
        key=("window_start",),
    ),
)

MATCHED_RIDES = Monitor(
    source=_build_event_schema("trip_id", "rider_id"),
    follow=matched_rides,
    output_mode="append",
    table=TableSpec(
        "matched_rides",
        build_schema(
            pickup_event_id=LONG,
            dropoff_event_id=LONG,
            trip_id=TEXT,
            pickup_time=TIME,
            duration_seconds=DOUBLE,
        ),
    ),
)

OVERDUE_TRIPS = Monitor(
    source=_build_event_schema("trip_id"),
    follow=trip_milestones,
    table=TableSpec(
        "trip_milestones",
        build_schema(trip_id=TEXT, pickup_time=TIME, closed_at=TIME, last_seen=TIME),
        key=("trip_id",),
    ),
    present=overdue_trips,
)

DRIVER_POSITIONS = Monitor(
    source=_build_event_schema("driver_id", "trip_id", *EVENT_POINT),
    follow=driver_positions,
    table=TableSpec(
        "driver_positions",
        build_schema(
            driver_id=TEXT,
            event_id=LONG,
            trip_id=TEXT,
            timestamp=TIME,
            location_lat=DOUBLE,
            location_lon=DOUBLE,
            on_trip=FLAG,
        ),
        key=("driver_id",),
    ),
)

DRIVER_SHIFTS = Monitor(
    source=_build_event_schema("driver_id"),
    follow=driver_hours,
    table=TableSpec(
        "driver_hours",
        build_schema(
            driver_id=TEXT,
            hour_start=TIME,
            start_time=TIME,
            end_time=TIME,
            events=LONG,
            pickups=LONG,
        ),
        key=("driver_id", "hour_start"),
    ),
    present=driver_shifts,
)

EVENTS_AFTER_FLUSH = Monitor(
    source=schemas.FEED,
    follow=valid_events,
    output_mode="append",
    enrich=events_after_flush,
    table=TableSpec(
        "events_after_flush",
        build_schema(
            feed_id=LONG,
            trip_id=TEXT,
            timestamp=TIME,
            checkpoint=TEXT,
            flushed_at=TIME,
            happened_before_flush=FLAG,
        ),
    ),
)

MONITORS = {
    "trip-summaries": TRIP_SUMMARIES,
    "distinct-events": DISTINCT_EVENTS,
    "cancellation-rate": CANCELLATION_RATE,
    "matched-rides": MATCHED_RIDES,
    "overdue-trips": OVERDUE_TRIPS,
    "driver-positions": DRIVER_POSITIONS,
    "driver-shifts": DRIVER_SHIFTS,
    "events-after-flush": EVENTS_AFTER_FLUSH,
}
