"""Tests that check each report against hand-calculated results on small inputs."""

from datetime import date

import pytest

from tests.builders import (
    at_minute,
    make_event,
    make_df,
    make_feed_event,
    trip,
    trip_id,
)
from tripwright import schemas
from tripwright.analytics import drivers, health, riders, trips

MONDAY, TUESDAY, NEXT_MONDAY = (date(2024, 1, day) for day in (1, 2, 8))
ONE_DEGREE_KM = pytest.approx(111.195, abs=0.001)


def collect_sorted_rows(df):
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def make_equator_location(lon):
    return {"location_lat": 0.0, "location_lon": float(lon)}


def make_route(*longitudes):
    return [None if lon is None else {"lat": 0.0, "lon": lon} for lon in longitudes]


def make_tracker_df(spark, states):
    rows = [
        {"trip_id": trip_id(n), "is_complete": state[0], "flushed_at": state[1]}
        for n, state in states.items()
    ]
    return make_df(spark, rows, schemas.TRACKER)


def test_batch_report_counts_valid_events_lost_and_trips_split_by_rejection(spark):
    feed = [
        make_feed_event(1, 1, 1),
        make_feed_event(2, 2, trip_id(1).upper()),
        make_feed_event(3, 2, 2),
        make_feed_event(5, 2, None),
        make_feed_event(4, 2, "junk"),
    ]
    report_df = health.batch_ingest_report(make_df(spark, feed, schemas.FEED))
    assert collect_sorted_rows(report_df) == [
        (1, 1, 0, True, None, 0, 0),
        (2, 4, 2, False, 4, 2, 1),
    ]


def test_backlog_assigns_one_reason_per_trip(spark):
    staged_events = [
        make_event(n, trip_key)
        for n, trip_key in enumerate([1, 2, 3, 4, 5, 5, 6, 6, "junk"])
    ] + [make_event(1500, 6)]
    tracker_df = make_tracker_df(
        spark, {1: (False, at_minute(0)), 2: (True, None), 3: (None, None)}
    )
    assert collect_sorted_rows(
        health.staging_backlog(make_df(spark, staged_events), tracker_df)
    ) == [
        ("already_stamped", MONDAY, 1, 1),
        ("awaiting_flush", MONDAY, 1, 1),
        ("awaiting_second_event", MONDAY, 1, 1),
        ("awaiting_tracker", MONDAY, 1, 2),
        ("malformed_id", MONDAY, 1, 1),
        ("marked_incomplete", MONDAY, 1, 1),
        ("too_many_events", TUESDAY, 1, 3),
    ]


def test_reconciliation_reports_partial_flush_and_trip_without_events(spark):
    staged_df = make_df(
        spark, [make_event(1, 1), make_event(2, 1), make_event(3, "junk")]
    )
    archived_df = make_df(spark, [make_event(1, 1)])
    trips_df = make_df(spark, [trip(2)], schemas.TRIP)
    assert collect_sorted_rows(
        health.reconcile_trip_tables(
            staged_df, archived_df, make_tracker_df(spark, {1: (True, None)}), trips_df
        )
    ) == [
        (False, False, True, "absent", 1, 0, 0, 0, trip_id(2)),
        (True, True, False, "pending", 1, 2, 1, 1, trip_id(1)),
    ]


def test_outcome_matrix_orders_events_by_timestamp(spark):
    events = [make_event(1, 1, timestamp=at_minute(9)), make_event(2, 1, "dropoff")]
    events += [make_event(n, n, None, status="cancelled") for n in (3, 4, 5)]
    assert collect_sorted_rows(health.trip_outcome_matrix(make_df(spark, events))) == [
        ("dropoff", "pickup", "two", "completed", 1, 0.25),
        ("none", "none", "one", "cancelled", 3, 0.75),
    ]


def test_conflicts_include_only_trips_with_multiple_id_formats_riders_or_drivers(spark):
    events = [
        make_event(1, 1),
        make_event(2, trip_id(1).upper(), driver_id="other"),
        make_event(3, 1),
        make_event(4, 2),
        make_event(5, 2),
    ]
    report_df = health.trip_id_conflicts(make_df(spark, events))
    assert collect_sorted_rows(report_df) == [
        (trip_id(1), 2, 1, 2, 3, at_minute(1), at_minute(3))
    ]


def test_lateness_is_measured_against_max_event_time_seen_so_far(spark):
    events = [
        make_event(n, n, timestamp=at_minute(minute))
        for n, minute in enumerate([1441, 1440.5, 1440, 1380, 1442])
    ]
    assert collect_sorted_rows(health.late_event_report(make_df(spark, events))) == [
        (MONDAY, 1, 1, 1, 1, 3660),
        (TUESDAY, 4, 2, 1, 0, 60),
    ]


def test_distances_use_shortest_path_across_antimeridian(spark):
    trip_rows = [
        trip(
            0, end_time=at_minute(60), route=make_route(179.5, -179.5), distance_km=7.0
        ),
        trip(1, route=make_route(0.0, None)),
    ]
    assert collect_sorted_rows(
        trips.trip_distances(make_df(spark, trip_rows, schemas.TRIP))
    ) == [
        (trip_id(0), ONE_DEGREE_KM, 3600, ONE_DEGREE_KM, 7),
        (trip_id(1), None, None, None, None),
    ]


def test_cube_includes_all_subtotals(spark):
    trip_rows = [
        trip(0, end_time=at_minute(2), status="completed", distance_km=10.0),
        trip(5, end_time=at_minute(4), distance_km=24.9),
    ]
    cube_df = trips.trip_summary_cube(make_df(spark, trip_rows, schemas.TRIP))
    metrics_by_status = {
        "all": (2, 1, 120),
        "completed": (1, 1, 120),
        "unknown": (1, 0, None),
    }
    assert collect_sorted_rows(cube_df) == [
        (day, status, band, *metrics)
        for day in ("2024-01-01", "all")
        for status, metrics in metrics_by_status.items()
        for band in ("all", "medium")
    ]


def test_duration_percentiles_are_not_interpolated(spark):
    trip_rows = [
        trip(n, end_time=at_minute(2 * n), status="completed") for n in range(12)
    ] + [trip(20, end_time=at_minute(99))]
    assert collect_sorted_rows(
        trips.duration_percentiles(make_df(spark, trip_rows, schemas.TRIP))
    ) == [(0, 11, 360, 600, 660)]


def test_peak_concurrency_treats_end_time_as_exclusive(spark):
    trip_rows = [
        trip(start, end_time=at_minute(end))
        for start, end in [(0, 90), (10, 20), (20, 61), (60, 70), (65, 65)]
    ]
    report_df = trips.peak_concurrent_trips(make_df(spark, trip_rows, schemas.TRIP))
    assert collect_sorted_rows(report_df) == [
        (at_minute(0), 3, 2, at_minute(10)),
        (at_minute(60), 1, 3, at_minute(60)),
    ]


@pytest.fixture
def rides(spark):
    """Return pickup and dropoff events for four rides, each travelling one degree east.

    Driver "a" has two overlapping rides and a third that starts exactly when the second ends.
    """
    ride_intervals = {
        1: ("a", 0, 60),
        2: ("a", 50, 110),
        3: ("a", 110, 170),
        4: ("b", 0, 60),
    }
    events = [
        make_event(
            2 * n + index,
            n,
            checkpoint,
            driver_id=driver,
            timestamp=at_minute(minutes[index]),
            **make_equator_location(index),
        )
        for n, (driver, *minutes) in ride_intervals.items()
        for index, checkpoint in enumerate(["pickup", "dropoff"])
    ]
    return make_df(spark, events)


def test_drivers_are_ranked_by_ride_count(rides):
    assert collect_sorted_rows(drivers.top_drivers_per_week(rides)) == [
        (MONDAY, 1, "a", 3, 0.75),
        (MONDAY, 2, "b", 1, 0.25),
    ]


def test_idle_gap_is_negative_for_overlapping_rides(rides):
    assert collect_sorted_rows(drivers.driver_idle_gaps(rides)) == [
        (trip_id(1), "a", None, None, None),
        (trip_id(2), "a", trip_id(1), -600, ONE_DEGREE_KM),
        (trip_id(3), "a", trip_id(2), 0, ONE_DEGREE_KM),
        (trip_id(4), "b", None, None, None),
    ]


def test_adjacent_rides_do_not_overlap(rides):
    overlaps_df = drivers.driver_overlapping_rides(rides)
    assert collect_sorted_rows(overlaps_df) == [
        (trip_id(1), "a", at_minute(0), at_minute(60), 1),
        (trip_id(2), "a", at_minute(50), at_minute(110), 1),
    ]


def test_flags_one_degree_moves_within_ten_minutes_as_impossible(rides):
    moves_df = drivers.impossible_driver_moves(rides)
    assert collect_sorted_rows(moves_df) == [
        (3, "a", 4, ONE_DEGREE_KM, 600),
        (6, "a", 5, ONE_DEGREE_KM, 0),
    ]


def test_daily_activity_rolling_sum_covers_seven_calendar_days(spark):
    events = [
        make_event(1, 1),
        make_event(2, 2, rider_id="other"),
        make_event(1441, 2, "cancelled"),
        make_event(10_081, 3),
    ]
    assert collect_sorted_rows(
        drivers.driver_daily_activity(make_df(spark, events)).drop("driver_id")
    ) == [
        (MONDAY, 2, 2, 0, at_minute(1), at_minute(2), 2),
        (TUESDAY, 1, 1, 1, at_minute(1441), at_minute(1441), 3),
        (NEXT_MONDAY, 1, 1, 0, at_minute(10_081), at_minute(10_081), 2),
    ]


def test_cohort_retention_counts_only_pickups(spark):
    events = [
        make_event(1, 1),
        make_event(10_081, 2),
        make_event(2, 3, rider_id="gone"),
        make_event(10_082, 3, "dropoff", rider_id="gone"),
    ]
    assert collect_sorted_rows(
        riders.rider_retention_cohorts(make_df(spark, events))
    ) == [
        (MONDAY, 0, 2, 2, 1),
        (MONDAY, 1, 1, 2, 0.5),
    ]


def test_rebooking_requires_different_trip_within_30_minutes(spark):
    events = [
        make_event(1, 1, "cancelled"),
        make_event(2, 1),
        make_event(31, 2, driver_id="other"),
    ]
    events += [
        make_event(40, 3, "cancelled"),
        make_event(41, 4, timestamp=at_minute(40)),
        make_event(71, 5),
    ]
    assert collect_sorted_rows(
        riders.rider_rebooking(make_df(spark, events)).drop("rider_id")
    ) == [
        (trip_id(1), at_minute(1), trip_id(2), 1800, False),
        (trip_id(3), at_minute(40), None, None, None),
    ]
