"""Scheduler entry points for the ride service pipeline."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators.search import TripSearch
from tripwright.plans.ingest import IngestReport, OnInvalid, ingest_events
from tripwright.plans.lifecycle import (
    FlushReport,
    TrackReport,
    flush_completed_trips,
    track_completed_trips,
)
from tripwright.plans.trips import rollup_trips
from tripwright.sources.export import export_trips_json
from tripwright.sources.warehouse import Warehouse, create_tables


@dataclass(frozen=True)
class CycleReport:
    """Reports from one ingest, track and flush cycle."""

    ingest: IngestReport
    track: TrackReport
    flush: FlushReport


def run_service_cycle(
    warehouse: Warehouse, feed: DataFrame, now: str | datetime | None = None
) -> CycleReport:
    """Stage a feed's valid events, quarantine invalid events individually, then track and flush completed trips."""
    return CycleReport(
        ingest_events(warehouse, feed, OnInvalid.QUARANTINE),
        track_completed_trips(warehouse),
        flush_completed_trips(warehouse, now),
    )


def run_end_to_end(
    spark: SparkSession,
    root: str,
    feed: DataFrame,
    search: TripSearch,
    export_location: str,
) -> DataFrame:
    """Create the tables, run a service cycle on a feed and roll up trips, then export and return the search results."""
    warehouse = create_tables(spark, root)
    run_service_cycle(warehouse, feed)
    rollup_trips(warehouse)
    matches = search.apply(warehouse.trips.read("event_count", "start_date"))
    export_trips_json(matches, export_location)
    return matches
