"""Populate and refresh the trips table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripwright.functions.trips import DISTANCE_SEED
from tripwright.operators import rollup
from tripwright.operators.events import filter_valid_trip_ids, with_canonical_ids
from tripwright.operators.keyed import insert_if_absent, split_by_possible_match
from tripwright.operators.validation import IS_INVALID, IS_VALID, validate_trips
from tripwright.plans.steps import log_report, run_concurrently
from tripwright.sources.scratch import materialize
from tripwright.sources.warehouse import Warehouse

# Number of events a single task can sort and aggregate in memory.
_EVENTS_PER_TASK = 200_000


@dataclass(frozen=True)
class RollupReport:
    """Counts of trips inserted and events skipped because their trip id is not a UUID."""

    trips_inserted: int
    malformed_events: int


@dataclass(frozen=True)
class InsertReport:
    """Counts of incoming rows inserted, skipped for a duplicate trip id or rejected as invalid."""

    rows_inserted: int
    rows_skipped: int
    rows_unacceptable: int


def rollup_trips(warehouse: Warehouse, seed: int = DISTANCE_SEED) -> RollupReport:
    """Create any missing tables, then insert a row for each trip that has events but is not stored yet.

    The first write wins: a trip rolled up before its last event keeps that row until
    :func:`refresh_stale_trips` runs.
    """
    stored_ids = warehouse.create_missing().trips.versions().select("trip_id")
    history = warehouse.events()
    valid_count, total_count = (
        with_canonical_ids(history).selectExpr("count(trip_id)", "count(*)").first()
    )
    events, stored_ids = _copartition_by_trip(
        valid_count, filter_valid_trip_ids(history), stored_ids
    )
    unmatched = events.join(
        stored_ids.selectExpr("trip_id", "true AS stored"), "trip_id", "left"
    ).filter("stored IS NULL")
    inserted_count = warehouse.trips.append(
        rollup.build_trips(unmatched, seed), merge=True
    )
    return log_report(RollupReport(inserted_count, total_count - valid_count))


def refresh_stale_trips(warehouse: Warehouse, seed: int = DISTANCE_SEED) -> DataFrame:
    """Reconcile the trips table with the event history and return the action taken for each trip.

    Only missing and stale trips are rebuilt and written. An updated trip keeps its stored distance.
    """
    events = filter_valid_trip_ids(warehouse.events())
    stored_trips = warehouse.trips.read()
    actions = materialize(rollup.compare_with_stored(events, stored_trips))
    event_counts = dict(actions.groupBy("action").sum("slots").collect())

    def rebuild_trips(action: str) -> DataFrame:
        trip_ids = actions.filter(f"action = '{action}'").select("trip_id")
        candidates, _ = split_by_possible_match(events, trip_ids, "trip_id")
        candidates, trip_ids = _copartition_by_trip(
            event_counts.get(action, 0), candidates, trip_ids
        )
        return rollup.build_trips(candidates.join(trip_ids.distinct(), "trip_id"), seed)

    distances = stored_trips.select("trip_id", "distance_km")
    warehouse.trips.upsert(
        rebuild_trips("updated").drop("distance_km").join(distances, "trip_id")
    )
    warehouse.trips.append(rebuild_trips("inserted"), merge=True)
    return actions


def _copartition_by_trip(event_count: int, *dfs: DataFrame) -> list[DataFrame]:
    """Co-partition DataFrames by trip id, so that joining them and building trips needs no further shuffle.

    Use an inner or outer join on the results, since Spark would push a semi or anti join below this repartition.
    """
    num_partitions = event_count // _EVENTS_PER_TASK
    if num_partitions <= dfs[0].sparkSession.sparkContext.defaultParallelism:
        return [df.repartition("trip_id") for df in dfs]
    return [df.repartition(num_partitions, "trip_id") for df in dfs]


def insert_trips_if_absent(warehouse: Warehouse, incoming: DataFrame) -> InsertReport:
    """Insert the valid incoming row with the lowest ``write_id`` for each trip that is not stored yet.

    Rows that violate a table constraint are quarantined with their failure reasons, once per ``write_id``.
    """
    trips = warehouse.trips
    quarantine = warehouse.quarantined_trips
    validated = validate_trips(incoming)
    invalid_rows = (
        validated.filter(IS_INVALID)
        .drop("trip_id")
        .withColumnRenamed("sent_trip_id", "trip_id")
    )
    inserted_count, _, (valid_count, invalid_count) = run_concurrently(
        warehouse.spark,
        lambda: trips.append(
            insert_if_absent(
                trips.read(), validated.filter(IS_VALID), "trip_id", ["write_id"]
            )
        ),
        lambda: quarantine.append(
            insert_if_absent(quarantine.read(), invalid_rows, "write_id", ["write_id"])
        ),
        lambda: validated.selectExpr(
            f"count_if({IS_VALID})", f"count_if({IS_INVALID})"
        ).first(),
    )
    return log_report(
        InsertReport(inserted_count, valid_count - inserted_count, invalid_count)
    )
