"""The ride service's warehouse tables, stored under a single root directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripwright import schemas
from tripwright.operators.events import build_event_history
from tripwright.schemas import ERRORS, LONG, TEXT, build_schema
from tripwright.sources.table import Table, TableSpec
from tripwright.sources.writes import READER_GRACE_SECONDS

# Events are stored with their feed position so that a rerun can detect those already ingested.
STAGING = TableSpec(
    "staged_events",
    schemas.EVENT,
    bookkeeping=schemas.FEED_POSITION,
    dated_by="timestamp",
)
ARCHIVE = TableSpec(
    "archived_events",
    schemas.EVENT,
    bookkeeping=schemas.FEED_POSITION,
    date_column="event_date",
    dated_by="timestamp",
    sorted_by=("event_id",),
)
TRACKER = TableSpec(
    "trip_tracker",
    schemas.TRACKER,
    key=("trip_id",),
    bookkeeping=build_schema(completed_batch_id=LONG),
)
TRIPS = TableSpec(
    "trips",
    schemas.TRIP,
    key=("trip_id",),
    bookkeeping=build_schema(write_id=LONG, event_count=LONG),
    date_column="start_date",
    dated_by="start_time",
)
MAIN_TABLES = (STAGING, ARCHIVE, TRACKER, TRIPS)

# Tombstones for resent events deleted from staging. Ingestion must never store or assign these IDs again.
REMOVED_EVENTS = TableSpec("removed_events", build_schema(event_id=LONG, feed_id=LONG))
QUARANTINED_EVENTS = TableSpec(
    "quarantined_events", build_schema(schemas.FEED, errors=ERRORS)
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines", build_schema(source_file=TEXT, raw_line=TEXT, errors=ERRORS)
)
QUARANTINED_TRIPS = TableSpec(
    "quarantined_trips", build_schema(schemas.INCOMING_TRIP, errors=ERRORS)
)


class Warehouse:
    """The four main tables under ``root``, plus auxiliary tables that are created on first use.

    Files written by this instance are deleted ``grace_seconds`` after it supersedes them. Set the grace period to
    cover the longest-running read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.grace_seconds = grace_seconds
        self.staging = Table(spark, root, STAGING, grace_seconds)
        self.archive = Table(spark, root, ARCHIVE, grace_seconds)
        self.tracker = Table(spark, root, TRACKER, grace_seconds)
        self.trips = Table(spark, root, TRIPS, grace_seconds)
        self.removed_events = Table(spark, root, REMOVED_EVENTS, grace_seconds)

    @property
    def main_tables(self) -> dict[str, Table]:
        """The staging, archive, tracker and trips tables, keyed by table name."""
        return {
            table.spec.name: table
            for table in (self.staging, self.archive, self.tracker, self.trips)
        }

    def create_missing(self) -> "Warehouse":
        """Create any main tables that do not exist."""
        for table in self.main_tables.values():
            table.create()
        return self

    def side_table(self, spec: TableSpec) -> Table:
        """Get or create an auxiliary table under the warehouse root."""
        return Table(self.spark, self.root, spec, self.grace_seconds).create()

    @cached_property
    def quarantined_events(self) -> Table:
        """Rejected events, as received, with their validation errors."""
        return self.side_table(QUARANTINED_EVENTS)

    @cached_property
    def quarantined_lines(self) -> Table:
        """Rejected JSON lines, as received, with their validation errors."""
        return self.side_table(QUARANTINED_LINES)

    @cached_property
    def quarantined_trips(self) -> Table:
        """Incoming trip rows that violate a constraint of the trips table, with their validation errors."""
        return self.side_table(QUARANTINED_TRIPS)

    def tables_of_taken_ids(self) -> list[Table]:
        """Return the tables that together hold the event ID and feed position of every ingested event."""
        return [
            self.staging,
            self.archive,
            *([self.removed_events] if self.removed_events.exists() else []),
        ]

    def events(self) -> DataFrame:
        """Return the deduplicated union of staged and archived events.

        Staging is read first. A flush writes to the archive before deleting from staging, so this order misses no
        events even during a concurrent flush.
        """
        return build_event_history(self.staging.read(), self.archive.read())

    def placed_events(self, *extra_columns: str) -> DataFrame:
        """Union the staging and archive rows, with a leading ``place`` column identifying the source table."""
        staged_df = self.staging.read(*extra_columns).selectExpr(
            "'staging' AS place", "*"
        )
        return staged_df.union(
            self.archive.read(*extra_columns).selectExpr("'archive' AS place", "*")
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_progress/{stream_name}"


def create_tables(spark: SparkSession, root: str) -> Warehouse:
    """Create any of the four main tables missing under ``root``. Existing tables are left unchanged."""
    return Warehouse(spark, root).create_missing()


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    """Read the trips table, including the ``start_date`` column for partition pruning."""
    return Table(spark, root, TRIPS).read(TRIPS.date_column)
