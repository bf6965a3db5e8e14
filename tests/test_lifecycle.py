"""Tests for trip tracking, flushing and full service cycles."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    at_minute,
    column,
    make_event,
    make_df,
    incompressible_text,
    get_executed_plan,
    records,
    make_feed_event,
    trip_id,
)
from tripwright import schemas
from tripwright.operators.lifecycle import evict_flushed_events
from tripwright.operators.search import TripSearch
from tripwright.plans.lifecycle import (
    FlushReport,
    TrackReport,
    archive_inactive_trips,
    flush_completed_trips,
    track_completed_trips,
    get_trips_to_flush,
)
from tripwright.plans.repair import RepairReport, repair_trip_tables
from tripwright.plans.service import run_end_to_end, run_service_cycle
from tripwright.sources.export import read_export
from tripwright.sources.warehouse import Warehouse
from tripwright.streaming.loops import TimedLoops

NOW = datetime(2024, 2, 5)
# Trips 1 and 7 are pending, but 7 has no events. Trip 6 has no tracker row.
TRACKER_STATES = {
    1: (True, None),
    2: (True, at_minute(0)),
    3: (False, None),
    4: (None, None),
    5: (False, at_minute(0)),
    7: (True, None),
}


@pytest.fixture
def tracked(spark, warehouse):
    rows = [
        {"trip_id": trip_id(n), "is_complete": state[0], "flushed_at": state[1]}
        for n, state in TRACKER_STATES.items()
    ]
    warehouse.tracker.append(make_df(spark, rows, schemas.TRACKER))
    staged_events = [
        *(make_event(n, n) for n in range(1, 7)),
        make_event(8, trip_id(1).upper(), "dropoff"),
        make_event(9, "trip-7"),
    ]
    warehouse.staging.append(make_df(spark, staged_events))
    return warehouse


def assert_flushed(warehouse):
    assert column(warehouse.staging.read(), "event_id") == [2, 3, 4, 5, 6, 9]
    assert records(warehouse.archive.read(), "event_id") == [
        make_event(1, 1),
        make_event(8, 1, "dropoff"),
    ]
    flush_timestamps = [
        row["flushed_at"] for row in records(warehouse.tracker.read(), "trip_id")
    ]
    assert flush_timestamps == [NOW, at_minute(0), None, None, at_minute(0), NOW]


def test_tracking_inserts_only_untracked_trips_and_reports_malformed_ids(
    spark, tracked
):
    initial_rows = records(tracked.tracker.read(), "trip_id")
    tracked.staging.append(
        make_df(
            spark,
            [
                make_event(10, 3),
                make_event(11, f"{{{trip_id(6)}}}"),
                make_event(12, "trip-7"),
            ],
        )
    )
    assert track_completed_trips(tracked) == TrackReport(
        trips_tracked=1, malformed_events=2
    )
    assert track_completed_trips(tracked) == TrackReport(
        trips_tracked=0, malformed_events=2
    )
    inserted_row = {"trip_id": trip_id(6), "is_complete": True, "flushed_at": None}
    assert records(tracked.tracker.read(), "trip_id") == [
        *initial_rows[:5],
        inserted_row,
        initial_rows[5],
    ]


def test_flush_skips_trips_tracked_with_flushed_at_set(spark, warehouse):
    warehouse.staging.append(make_df(spark, [make_event(1, 1), make_event(2, 1)]))
    assert track_completed_trips(warehouse, flushed_at=NOW).trips_tracked == 1
    assert flush_completed_trips(warehouse) == FlushReport()
    assert warehouse.staging.read().count() == 2


def test_flush_archives_pending_trips_and_is_idempotent(tracked):
    assert flush_completed_trips(tracked, NOW) == FlushReport(
        trips_flushed=2, events_archived=2
    )
    assert flush_completed_trips(tracked) == FlushReport()
    assert_flushed(tracked)


@pytest.mark.parametrize("table", ["archived_events", "staged_events", "trip_tracker"])
def test_flush_interrupted_between_writes_does_not_lose_or_duplicate_events(
    tracked, stopped, table
):
    with stopped("before", table):
        flush_completed_trips(tracked, NOW)
    assert column(tracked.events(), "event_id") == [1, 2, 3, 4, 5, 6, 8, 9]
    assert flush_completed_trips(tracked, NOW).trips_flushed == 2
    assert_flushed(tracked)


def test_archive_inactive_trips_skips_active_and_malformed_trips_and_recovers_from_failure(
    tracked, stopped
):
    with stopped("after", "archived_events"):
        archive_inactive_trips(tracked, since=at_minute(5))
    assert archive_inactive_trips(tracked, since=at_minute(5)) == FlushReport()
    assert column(tracked.archive.read(), "event_id") == [2, 3, 4]
    assert column(tracked.staging.read(), "event_id") == [1, 5, 6, 8, 9]


def test_eviction_covers_all_unflushed_trips_when_completion_is_not_required(tracked):
    remaining_df = evict_flushed_events(
        tracked.staging.read(), tracked.tracker.read(), require_complete=False
    )
    assert column(remaining_df, "event_id") == [2, 5, 6, 9]


@pytest.mark.parametrize("table", ["trip_tracker", "archived_events"])
def test_restarted_service_cycle_reaches_same_table_state(
    spark, warehouse, stopped, table
):
    feed_df = make_df(
        spark,
        [
            make_feed_event(1, 1, 1),
            make_feed_event(2, 1, 2),
            make_feed_event(3, 2, 1, "dropoff"),
            make_feed_event(4, 2, None),
        ],
        schemas.FEED,
    )
    with stopped("after", table):
        run_service_cycle(warehouse, feed_df, NOW)
    assert run_service_cycle(warehouse, feed_df, NOW).flush.trips_flushed == 1
    source_tables = [
        (row["event_id"], row["place"])
        for row in records(warehouse.placed_events(), "event_id")
    ]
    assert source_tables == [(1, "archive"), (2, "staging"), (3, "archive")]
    assert records(warehouse.tracker.read()) == [
        {"trip_id": trip_id(1), "is_complete": True, "flushed_at": NOW}
    ]
    assert column(warehouse.quarantined_events.read(), "feed_id") == [4]


def test_end_to_end_run_is_idempotent(spark, tmp_path):
    feed_df = make_df(
        spark,
        [
            make_feed_event(1, 1, 1),
            make_feed_event(2, 1, 2),
            make_feed_event(3, 2, 2, "dropoff"),
            make_feed_event(4, 2, 3),
        ],
        schemas.FEED,
    )
    args = (
        spark,
        str(tmp_path / "tables"),
        feed_df,
        TripSearch(start_time=at_minute(2)),
        str(tmp_path / "export"),
    )
    first_result = records(run_end_to_end(*args), "trip_id")
    assert [row["event_count"] for row in first_result] == [2, 1]
    assert records(run_end_to_end(*args), "trip_id") == first_result
    assert column(read_export(spark, args[-1]), "trip_id") == [trip_id(2), trip_id(3)]


def test_repeated_flushes_bound_directory_count_without_rewriting_incomplete_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripwright.sources.table.MAX_SMALL_WRITES", 3)
    warehouse = Warehouse(spark, str(tmp_path), grace_seconds=0).create_missing()
    warehouse.staging.append(
        make_df(spark, [make_event(-n, 1000 + n) for n in range(1, 2000)])
    )
    incomplete_trip_files = set(warehouse.staging.read().inputFiles())
    for cycle in range(8):
        new_events = [
            make_event(3 * cycle, cycle),
            make_event(3 * cycle + 1, cycle),
            make_event(3 * cycle + 2, 100 + cycle),
        ]
        warehouse.staging.append(make_df(spark, new_events).coalesce(1))
        track_completed_trips(warehouse)
        assert "Window" not in get_executed_plan(get_trips_to_flush(warehouse))
        assert flush_completed_trips(warehouse) == FlushReport(1, 2)
        assert all(
            len(list(Path(table.location).glob("write=*"))) <= 7
            for table in warehouse.main_tables.values()
        )
    assert incomplete_trip_files <= set(warehouse.staging.read().inputFiles())
    assert column(warehouse.placed_events(), "event_id") == list(range(-1999, 24))
    assert warehouse.tracker.read().filter("flushed_at IS NOT NULL").count() == 8


@pytest.mark.parametrize(
    "stop", [None, "archived_events", "staged_events", "trip_tracker"]
)
def test_repair_restores_table_consistency_even_after_interruption(
    spark, tracked, stopped, stop
):
    tracked.archive.append(
        make_df(spark, [make_event(1, 1), make_event(20, trip_id(6).upper())])
    )
    if stop:
        with stopped("after", stop):
            repair_trip_tables(tracked, NOW)
    report = repair_trip_tables(tracked, NOW)
    assert stop or report == RepairReport(
        events_moved=4, rows_added=1, rows_stamped=1, rows_removed=1
    )
    assert stop or repair_trip_tables(tracked) == RepairReport()
    assert column(tracked.staging.read(), "event_id") == [3, 4, 9]
    assert column(tracked.archive.read(), "event_id") == [1, 2, 5, 6, 8, 20]
    states = [
        (row["is_complete"], row["flushed_at"])
        for row in records(tracked.tracker.read(), "trip_id")
    ]
    assert states == [
        (True, NOW),
        *(TRACKER_STATES[n] for n in (2, 3, 4, 5)),
        (True, NOW),
    ]


def test_flush_does_not_shuffle_events_retained_in_staging(
    spark, tracked, shuffled_bytes
):
    tracked.staging.append(
        make_df(
            spark,
            [make_event(n, n, address=incompressible_text(n)) for n in range(100, 600)],
        )
    )
    assert (
        shuffled_bytes(lambda: flush_completed_trips(tracked, NOW)) < 0.1 * 500 * 2000
    )
    assert column(tracked.archive.read(), "event_id") == [1, 8]
    assert column(tracked.staging.read(), "event_id") == [
        2,
        3,
        4,
        5,
        6,
        9,
        *range(100, 600),
    ]


def test_flush_shuffles_archived_events_only_to_partition_by_date(
    spark, tracked, shuffled_bytes
):
    tracked.archive.append(make_df(spark, [make_event(100, 1)]))
    tracked.staging.append(
        make_df(
            spark,
            [make_event(n, 1, address=incompressible_text(n)) for n in range(100, 600)],
        )
    )
    assert (
        shuffled_bytes(lambda: flush_completed_trips(tracked, NOW)) < 1.5 * 500 * 2000
    )
    assert column(tracked.archive.read(), "event_id") == [1, 8, *range(100, 600)]


def test_flush_is_exact_with_saturated_key_prefilter(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tripwright.operators.keyed._SIEVE_INDEX_BITS", 1)
    warehouse.staging.append(
        make_df(spark, [make_event(n, n // 2 if n < 100 else n) for n in range(200)])
    )
    warehouse.archive.append(make_df(spark, [make_event(n, n // 2) for n in range(50)]))
    assert track_completed_trips(warehouse).trips_tracked == 50
    assert flush_completed_trips(warehouse) == FlushReport(
        trips_flushed=50, events_archived=50
    )
    assert column(warehouse.archive.read(), "event_id") == list(range(100))
    assert column(warehouse.staging.read(), "event_id") == list(range(100, 200))


def test_incremental_tracking_counts_all_trip_events_and_reports_all_malformed_ids(
    spark, warehouse
):
    old_events = [make_event(1, 1), make_event(2, 2), make_event(3, "trip-7")]
    new_events = [make_event(4, 1), make_event(5, 2), make_event(6, 2)]
    warehouse.staging.append(make_df(spark, old_events + new_events))
    assert track_completed_trips(warehouse, after_event=3) == TrackReport(
        trips_tracked=1, malformed_events=1
    )
    assert column(warehouse.tracker.read(), "trip_id") == [trip_id(1)]


def test_subsequent_loop_iterations_shuffle_only_new_data(
    spark, warehouse, shuffled_bytes, monkeypatch
):
    monkeypatch.setattr("tripwright.sources.table.MAX_SMALL_WRITES", 3)
    warehouse.staging.append(
        make_df(
            spark,
            [make_event(-n, incompressible_text(n, 32)) for n in range(1, 10_000)],
        )
    )
    warehouse.staging.rewrite()
    loops = TimedLoops(warehouse, feed=None)

    def track_and_flush():
        loops._track()
        loops._flush()

    initial_shuffle_bytes = shuffled_bytes(track_and_flush)
    assert shuffled_bytes(track_and_flush) < 1000
    for cycle in range(4):
        warehouse.staging.append(
            make_df(
                spark,
                [make_event(2 * cycle, cycle), make_event(2 * cycle + 1, cycle + 1)],
            )
        )
        assert (
            shuffled_bytes(track_and_flush) < 30_000
        ), f"the first tick shuffled {initial_shuffle_bytes} bytes"
    assert column(warehouse.archive.read(), "event_id") == [1, 2, 3, 4, 5, 6]
    assert column(
        warehouse.tracker.read().filter("flushed_at IS NOT NULL"), "trip_id"
    ) == [*map(trip_id, (1, 2, 3))]
