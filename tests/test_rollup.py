"""Tests for rolling up events into trips and maintaining the trips table."""

import pytest

from tests.builders import (
    at_minute,
    column,
    make_event,
    make_df,
    incompressible_text,
    get_executed_plan,
    records,
    trip,
    trip_id,
)
from tripwright import schemas
from tripwright.operators import rollup
from tripwright.operators.lifecycle import detect_complete_trips
from tripwright.plans.trips import (
    InsertReport,
    RollupReport,
    insert_trips_if_absent,
    refresh_stale_trips,
    rollup_trips,
)
from tripwright.queries import trips as queries
from tripwright.sources.warehouse import Warehouse

# Each case: events as checkpoint/status, expected event positions in pickup, dropoff and route, and expected status.
CASES = [
    ("pickup/completed dropoff/completed", [1, None], [None, 2], [1, 2], "completed"),
    (
        "pickup/completed cancelled/cancelled",
        [1, None],
        [None, None],
        [1, None],
        "completed",
    ),
    ("pickup/cancelled dropoff/cancelled", [1, None], [None, 2], [1, 2], "cancelled"),
    ("pickup/in_progress", [1], [None], [1, None], "completed"),
    ("pickup/completed pickup/completed", [1, 2], [None, None], [1, None], "completed"),
    (
        "pickup/completed dropoff/completed dropoff/completed",
        [1, None, None],
        [None, 2, 3],
        [1, 2],
        "completed",
    ),
    ("dropoff/completed pickup/completed", [None, 2], [1, None], [2, 1], "completed"),
    ("pickup/ cancelled/cancelled", [1, None], [None, None], [1, None], "cancelled"),
    (
        "pickup/aborted waypoint/cancelled",
        [1, None],
        [None, None],
        [1, None],
        "cancelled",
    ),
    ("/", [None], [None], [None, None], "completed"),
]


@pytest.fixture
def case_events(spark):
    rows = [
        make_event(
            100 - 10 * case_index - position,
            case_index,
            checkpoint or None,
            status=status or None,
        )
        | {"timestamp": at_minute(position), "location_lat": float(position)}
        for case_index, (steps, *_) in enumerate(CASES)
        for position, (checkpoint, status) in enumerate(
            (step.split("/") for step in steps.split()), start=1
        )
    ]
    return make_df(spark, rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_build_trips_derives_locations_route_and_status(case_events, partitions):
    actual = [
        (
            *(
                [point and point["lat"] for point in row[name]]
                for name in ("pickup", "dropoff", "route")
            ),
            row["status"],
        )
        for row in records(
            rollup.build_trips(case_events.repartition(partitions)), "trip_id"
        )
    ]
    assert actual == [case[1:] for case in CASES]


def test_trip_is_complete_with_exactly_two_events(case_events):
    complete_ids = [
        trip_id(case_index)
        for case_index, case in enumerate(CASES)
        if len(case[1]) == 2
    ]
    assert column(detect_complete_trips(case_events), "trip_id") == complete_ids
    assert column(rollup.build_finished_trips(case_events), "trip_id") == complete_ids


@pytest.mark.parametrize("build", [rollup.build_trips, rollup.build_finished_trips])
def test_build_trips_uses_one_shuffle_and_no_join(case_events, build):
    plan = get_executed_plan(build(case_events))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_rollup_creates_missing_tables(spark, tmp_path):
    assert rollup_trips(Warehouse(spark, str(tmp_path))) == RollupReport(0, 0)


def test_existing_trip_is_not_updated_until_refresh(spark, warehouse):
    warehouse.staging.append(
        make_df(spark, [make_event(1, 1), make_event(2, "trip-7")])
    )
    assert rollup_trips(warehouse, seed=7) == RollupReport(
        trips_inserted=1, malformed_events=1
    )
    (original,) = records(warehouse.trips.read())

    warehouse.archive.append(
        make_df(
            spark,
            [make_event(3, trip_id(1).upper(), "dropoff", timestamp=at_minute(-5))],
        )
    )
    assert rollup_trips(warehouse).trips_inserted == 0
    assert records(warehouse.trips.read()) == [original]

    assert column(refresh_stale_trips(warehouse), "action") == ["updated"]
    (refreshed,) = records(warehouse.trips.read())
    assert (refreshed["start_time"], refreshed["distance_km"]) == (
        at_minute(-5),
        original["distance_km"],
    )
    assert refreshed["route"] == [
        {"lat": 0.01, "lon": -0.01},
        {"lat": 0.03, "lon": -0.03},
    ]


def test_interrupted_refresh_completes_on_retry(spark, warehouse, stopped):
    warehouse.trips.append(make_df(spark, [trip(1), trip(3)], schemas.TRIP))
    warehouse.staging.append(make_df(spark, [make_event(1, 1), make_event(2, 2)]))
    with stopped("after", "trips"):
        refresh_stale_trips(warehouse)
    refresh_stale_trips(warehouse)
    refreshed = records(warehouse.trips.read(), "trip_id")
    assert [row["end_time"] for row in refreshed] == [at_minute(1), at_minute(2), None]
    assert [row["distance_km"] is None for row in refreshed] == [True, False, True]
    assert column(refresh_stale_trips(warehouse), "action") == [
        "no_events",
        "unchanged",
        "unchanged",
    ]
    assert records(warehouse.trips.read(), "trip_id") == refreshed


def test_hot_trip_id_has_one_array_element_per_event_in_order(spark, warehouse):
    events = [
        make_event(
            n, 1, ["pickup", "dropoff", None][n % 3], timestamp=at_minute(-(n // 2))
        )
        for n in range(30_000)
    ]
    warehouse.staging.append(make_df(spark, events).repartition(5))
    rollup_trips(warehouse)

    (stored_trip,) = records(warehouse.trips.read())
    sorted_events = sorted(events, key=lambda row: (row["timestamp"], row["event_id"]))
    for name in ("pickup", "dropoff"):
        expected = [
            row["address"] if row["checkpoint"] == name else None
            for row in sorted_events
        ]
        assert [
            location and location["address"] for location in stored_trip[name]
        ] == expected


def test_refresh_updates_row_with_null_array(spark, warehouse):
    warehouse.staging.append(make_df(spark, [make_event(1, 1)]))
    warehouse.trips.append(
        rollup.build_trips(warehouse.staging.read()).selectExpr(
            "* EXCEPT (pickup)", "NULL AS pickup"
        )
    )
    assert column(refresh_stale_trips(warehouse), "action") == ["updated"]


def test_build_trips_query_triggers_no_spark_job(spark, datasets):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    queries.build_trips(spark, datasets["awkward"])
    assert set(get_job_ids()) <= job_ids_before


def test_insert_trips_reports_counts_and_quarantines_once(spark, warehouse):
    warehouse.trips.append(make_df(spark, [trip(1)], schemas.TRIP))
    rows = [
        trip(1, write_id=1, status="completed"),
        trip(2, write_id=2, status="done", trip_id=trip_id(2).upper()),
        *[trip(2, write_id=3, status="started")] * 2,
        trip(2, write_id=4, status="completed"),
    ]
    incoming_df = make_df(spark, rows, schemas.INCOMING_TRIP)
    assert insert_trips_if_absent(warehouse, incoming_df) == InsertReport(1, 3, 1)
    assert insert_trips_if_absent(warehouse, incoming_df) == InsertReport(0, 4, 1)
    assert [row["status"] for row in records(warehouse.trips.read(), "trip_id")] == [
        None,
        "started",
    ]
    (quarantined,) = records(warehouse.quarantined_trips.read())
    assert quarantined["trip_id"] == trip_id(2).upper()
    assert quarantined["errors"] == [
        {"field": "status", "problem": "not_allowed", "bad_value": "done"}
    ]


@pytest.fixture
def address_bytes(spark, warehouse):
    """Stage 500 trips and return their total address size. One is already stored and one also has an archived event."""
    events = [
        make_event(
            n, n // 2, ["pickup", "dropoff"][n % 2], address=incompressible_text(n)
        )
        for n in range(1000)
    ]
    warehouse.staging.append(make_df(spark, events))
    warehouse.archive.append(make_df(spark, events[-1:]))
    warehouse.trips.append(make_df(spark, [trip(0)], schemas.TRIP))
    return sum(len(row["address"]) for row in events)


def test_reading_event_history_does_not_shuffle_full_rows(
    warehouse, address_bytes, shuffled_bytes
):
    assert shuffled_bytes(warehouse.events().collect) < 0.1 * address_bytes
    assert column(warehouse.events(), "event_id") == list(range(1000))


def test_refresh_shuffles_locations_once_by_trip_and_once_by_date(
    warehouse, address_bytes, shuffled_bytes
):
    assert shuffled_bytes(lambda: refresh_stale_trips(warehouse)) < 2.6 * address_bytes
    assert column(warehouse.trips.read("event_count"), "event_count") == [2] * 500


def test_rollup_shuffles_locations_once_by_trip_and_once_by_date(
    warehouse, address_bytes, shuffled_bytes
):
    assert shuffled_bytes(lambda: rollup_trips(warehouse)) < 2.6 * address_bytes
    assert [
        row["event_count"]
        for row in records(warehouse.trips.read("event_count"), "trip_id")
    ] == [None] + [2] * 499


def test_flagging_new_trips_requires_no_shuffle(spark, datasets):
    assert "Exchange" not in get_executed_plan(
        queries.rollup_trips(spark, datasets["awkward"])
    )
