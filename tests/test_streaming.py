"""Tests for streaming queries under failure, restart and replay."""

import json
import os
import time
from functools import partial
from pathlib import Path

import pytest

from tests.builders import (
    at_minute,
    column,
    make_event,
    make_df,
    records,
    make_feed_event,
    trip_id,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql
from tripwright import schemas
from tripwright.queries import streams
from tripwright.sources.warehouse import Warehouse
from tripwright.streaming import monitors
from tripwright.streaming.ingest import (
    stream_completion,
    stream_flush,
    stream_ingest,
    start_pipeline_stream,
)
from tripwright.streaming.loops import LoopIntervals, TimedLoops
from tripwright.streaming.replay import Replay
from tripwright.streaming.runner import UNTIL_DRAINED, read_stream, start_stream

# Trip 1 completes in batch 2 and gets a late third event. Trip 2 jumps from one event to three. Trip 3 stays open.
BATCHES = [
    [make_feed_event(1, 1, 1), make_feed_event(2, 1, 2), make_feed_event(3, 1, None)],
    [
        make_feed_event(4, 2, 1, "dropoff"),
        make_feed_event(5, 2, 2),
        make_feed_event(6, 2, 2),
    ],
    [make_feed_event(7, 3, 1, "dropoff"), make_feed_event(8, 3, 3)],
]


class FileStreamSource:
    """An input directory for test files and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._folder, self._schema = folder, schema
        self.stream = read_stream(spark, str(folder), schema)

    def drop(self, rows):
        return write_parquet_file(
            self._folder / f"{time.monotonic_ns()}.parquet", rows, self._schema
        )

    def drain(self, start_query, warehouse, **options):
        start_query(
            warehouse, self.stream, trigger=UNTIL_DRAINED, **options
        ).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", schemas.FEED)


@pytest.fixture
def events(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "events", schemas.EVENT)


def wait_until(condition):
    deadline = time.monotonic() + 300
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


def get_feed_ids(table):
    return column(table.read("feed_id"), "feed_id")


def test_ingest_is_idempotent_on_micro_batch_replay(warehouse, feed, stopped):
    reports = []
    feed.drop(BATCHES[0])
    with stopped("after", "staged_events"):
        feed.drain(stream_ingest, warehouse)
    feed.drop(BATCHES[1])
    feed.drain(stream_ingest, warehouse, on_report=reports.append)
    assert [report.events_inserted for report in reports] == [0, 3]
    assert [
        row["feed_id"] for row in records(warehouse.staging.read("feed_id"), "event_id")
    ] == [1, 2, 4, 5, 6]
    assert column(warehouse.staging.read(), "event_id") == [1, 2, 3, 4, 5]
    assert column(warehouse.quarantined_events.read(), "feed_id") == [3]


def test_completion_preserves_counts_across_restart_and_replay(
    warehouse, feed, stopped
):
    feed.drop(BATCHES[0])
    feed.drain(stream_completion, warehouse)
    feed.drop(BATCHES[1] + BATCHES[2])
    with stopped("after", "trip_tracker"):
        feed.drain(stream_completion, warehouse)
    feed.drop([make_feed_event(9, 4, 3)])
    feed.drain(stream_completion, warehouse)
    tracker = records(warehouse.tracker.read("completed_batch_id"), "trip_id")
    assert [(row["trip_id"], row["completed_batch_id"]) for row in tracker] == [
        (trip_id(1), 2),
        (trip_id(3), 4),
    ]


@pytest.mark.parametrize("table", ["trip_tracker", "archived_events"])
def test_stream_flush_recovers_from_failure_between_writes(
    warehouse, feed, stopped, table
):
    for batch in BATCHES:
        feed.drop(batch)
    with stopped("after", table):
        feed.drain(stream_flush, warehouse)
    reports = []
    feed.drain(stream_flush, warehouse, on_report=reports.append)
    assert [report.flush.trips_flushed for report in reports] == [1]
    assert (get_feed_ids(warehouse.archive), get_feed_ids(warehouse.staging)) == (
        [1, 4],
        [2, 5, 6, 7, 8],
    )


def test_deduplicates_events_across_replay_and_restart(warehouse, feed, stopped):
    original = make_feed_event(
        1, 1, 1, location={"lat": 0.0, "lon": 1.0, "address": ""}
    )
    equivalent_fields = {
        "trip_id": trip_id(1).upper(),
        "location": {"lat": -0.0, "lon": 1.0, "address": ""},
    }
    feed.drop([original, original])
    with stopped("after", "distinct_events"):
        feed.drain(monitors.DISTINCT_EVENTS.start, warehouse)
    feed.drop([{**original, **equivalent_fields}, make_feed_event(2, 2, 2)])
    feed.drain(monitors.DISTINCT_EVENTS.start, warehouse)
    assert column(monitors.DISTINCT_EVENTS.read(warehouse), "trip_id") == [
        trip_id(1),
        trip_id(2),
    ]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_summaries_do_not_double_count_events(warehouse, events, stopped, moment):
    events.drop([make_event(2, 1)])
    with stopped(moment, "trip_summaries"):
        events.drain(monitors.TRIP_SUMMARIES.start, warehouse)
    events.drop([make_event(1, 1)])
    events.drain(monitors.TRIP_SUMMARIES.start, warehouse)
    (summary,) = records(monitors.TRIP_SUMMARIES.read(warehouse))
    assert (summary["event_count"], summary["pickup_address"]) == (2, "1 Test Street")


def test_late_dropoff_clears_overdue_trip(warehouse, events):
    events.drop([make_event(1, 1), make_event(500, 2)])
    events.drain(monitors.OVERDUE_TRIPS.start, warehouse)
    assert column(monitors.OVERDUE_TRIPS.read(warehouse), "trip_id") == [trip_id(1)]
    events.drop([make_event(501, 1, "dropoff", timestamp=at_minute(121))])
    events.drain(monitors.OVERDUE_TRIPS.start, warehouse)
    assert monitors.OVERDUE_TRIPS.read(warehouse).isEmpty()


def test_stream_state_config_does_not_leak_into_session(spark, warehouse, events):
    events.drop([make_event(1, 1)])
    events.drain(monitors.DRIVER_POSITIONS.start, warehouse, state_partitions=2)
    changelogs = Path(warehouse.progress_folder("driver_positions")).glob(
        "state/0/*/1.changelog"
    )
    assert sorted(changelog.parent.name for changelog in changelogs) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replay_never_splits_feed_batch_across_micro_batches(spark, tmp_path):
    rows = [make_feed_event(n, n // 4, 1) for n in range(22)]
    micro_batches = []
    replay = Replay(make_df(spark, rows, schemas.FEED), arrival="batch_id")
    start_query = partial(
        start_stream,
        handle=lambda batch_df, _: micro_batches.append(column(batch_df, "batch_id")),
    )
    replay.through(partial(start_query, progress_folder=str(tmp_path)))
    assert len(micro_batches) == 3
    assert [batch_id for batch_ids in micro_batches for batch_id in batch_ids] == [
        row["batch_id"] for row in rows
    ]
    assert sum(len(set(batch_ids)) for batch_ids in micro_batches) == 6


def test_loops_flush_while_running_and_drain_on_exit(spark, warehouse, feed):
    with TimedLoops(
        warehouse, feed.stream, LoopIntervals("1 second", "1 second", "2 seconds")
    ) as loops:
        feed.drop(BATCHES[0] + BATCHES[1])
        wait_until(lambda: not warehouse.archive.read().isEmpty())
        feed.drop([*BATCHES[2], make_feed_event(9, 4, 3, "cancelled")])
    assert (get_feed_ids(warehouse.archive), get_feed_ids(warehouse.staging)) == (
        [1, 4, 8, 9],
        [2, 5, 6, 7],
    )
    assert column(warehouse.placed_events(), "event_id") == list(range(1, 9))
    assert not any(query.isActive for query in loops.queries.values())


def test_loops_stopped_mid_ingest_write_exactly_once(spark, warehouse, feed):
    feed.drop(BATCHES[0] + BATCHES[1])
    with TimedLoops(warehouse, feed.stream) as loops:
        get_ingest_job_ids = partial(
            spark.sparkContext.statusTracker().getJobIdsForGroup,
            loops.queries["ingest"].runId,
        )
        wait_until(get_ingest_job_ids)
    assert (get_feed_ids(warehouse.archive), get_feed_ids(warehouse.staging)) == (
        [1, 4],
        [2, 5, 6],
    )
    assert column(warehouse.quarantined_events.read(), "feed_id") == [3]


def test_loop_failure_stops_other_loops_and_propagates(warehouse, feed, stopped):
    feed.drop(BATCHES[0] + BATCHES[1])
    with stopped("before", "trip_tracker"), TimedLoops(
        warehouse, feed.stream, LoopIntervals(track="1 second")
    ) as loops:
        loops.wait(300)
    assert not any(query.isActive for query in loops.queries.values())


def test_loops_do_not_lose_or_duplicate_events(spark, datasets):
    result_df = streams.run_timed_loops(spark, datasets["awkward"])
    assert result_df.filter("is_complete AND NOT flushed").isEmpty()
    totals_df = result_df.selectExpr(
        "trip_id", "staged_count + archived_count AS events"
    ).filter("events > 0")
    assert_matches_sql(
        totals_df, datasets["awkward"], streams.EVENTS_PER_TRIP_AFTER_FEED_SQL
    )


def backdate_file(path):
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


def test_stream_reads_file_with_old_modification_time(warehouse, feed):
    for n in (1, 2, 3):
        path = feed.drop([make_feed_event(n, n, n)])
        if n == 2:
            backdate_file(path)
        feed.drain(stream_ingest, warehouse)
        feed.drain(monitors.DISTINCT_EVENTS.start, warehouse, state_partitions=1)
    assert get_feed_ids(warehouse.staging) == [1, 2, 3]
    assert monitors.DISTINCT_EVENTS.read(warehouse).count() == 3


def test_long_running_ingest_bounds_directory_and_marker_counts(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr("tripwright.sources.table.MAX_SMALL_WRITES", 2)
    warehouse = Warehouse(
        spark, str(tmp_path / "tables"), grace_seconds=0
    ).create_missing()
    for n in range(12):
        feed.drop([make_feed_event(n, n, n)])
    rate_limited_stream = read_stream(
        spark, str(tmp_path / "feed"), max_files_per_trigger=1
    )
    stream_ingest(warehouse, rate_limited_stream, UNTIL_DRAINED).awaitTermination()
    assert get_feed_ids(warehouse.staging) == list(range(12))
    assert len(list(Path(warehouse.staging.location).glob("write=*"))) <= 5
    assert len(list(Path(warehouse.staging.location).glob("_finished/write=*"))) <= 6


def test_hot_trip_join_emits_all_pairs_and_spreads_state_across_partitions(
    spark, warehouse, events
):
    for event_ids in (range(30), range(30, 60)):
        events.drop([make_event(n, 1, ["pickup", "dropoff"][n % 2]) for n in event_ids])
        events.drain(monitors.MATCHED_RIDES.start, warehouse)
    pairs = (
        monitors.MATCHED_RIDES.read(warehouse)
        .select("pickup_event_id", "dropoff_event_id")
        .collect()
    )
    assert sorted(pairs) == [
        (pickup, dropoff)
        for pickup in range(0, 60, 2)
        for dropoff in range(pickup + 1, 60, 2)
    ]
    checkpoint_dir = warehouse.progress_folder(monitors.MATCHED_RIDES.table.name)
    state_df = (
        spark.read.format("statestore").option("joinSide", "left").load(checkpoint_dir)
    )
    assert (
        min(
            column(
                state_df.select("value.period", "partition_id")
                .distinct()
                .groupBy("period")
                .count(),
                "count",
            )
        )
        > 1
    )


@pytest.mark.parametrize("table", ["staged_events", "archived_events"])
def test_pipeline_stream_ingests_json_lines_exactly_once(
    warehouse, tmp_path, stopped, table
):
    def write_jsonl(name, *trips):
        lines = [
            json.dumps(
                {
                    field: make_feed_event(1, 1, trip)[field]
                    for field in schemas.SENT_EVENT.names
                }
            )
            for trip in trips
        ]
        (input_dir / name).write_text("\n".join(lines))
        return input_dir / name

    def run_pipeline():
        start_pipeline_stream(
            warehouse, str(input_dir), UNTIL_DRAINED
        ).awaitTermination()

    (input_dir := tmp_path / "lines").mkdir()
    write_jsonl("first.jsonl", 1, 1, 2, None)
    with stopped("after", table):
        run_pipeline()
    run_pipeline()
    backdate_file(write_jsonl("second.jsonl", 2, 1))
    run_pipeline()
    event_tables = [
        (row["event_id"], row["place"])
        for row in records(warehouse.placed_events(), "event_id")
    ]
    assert event_tables == [
        (1, "archive"),
        (2, "archive"),
        (3, "archive"),
        (4, "archive"),
        (5, "staging"),
    ]
    assert warehouse.quarantined_lines.read().count() == 1
