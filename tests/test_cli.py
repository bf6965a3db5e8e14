"""End-to-end CLI tests, from feed ingestion to search."""

import json

import pytest

from tests.awkward import write_empty_dataset
from tests.builders import (
    make_event,
    make_feed_event,
    trip,
    trip_id,
    write_parquet_file,
)
from tripwright import schemas
from tripwright.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main(list(map(str, args))) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_batch_commands(run, tmp_path):
    root = tmp_path / "tables"
    feed_path = tmp_path / "feed.json"
    feed_path.write_text(
        "\n".join(
            map(
                json.dumps,
                [
                    make_feed_event(1, 1, 1),
                    make_feed_event(2, 1, 1, "dropoff"),
                    make_feed_event(3, 2, None),
                ],
            )
        )
    )
    assert run("create-tables", root) == [
        ["staged_events", "archived_events", "trip_tracker", "trips"]
    ]
    assert run("ingest", root, feed_path, "--format", "json") == [
        {"events_inserted": 2, "events_quarantined": 1, "batches_rejected": 1}
    ]
    assert run("track", root) == [{"trips_tracked": 1, "malformed_events": 0}]
    assert run("flush", root) == [{"trips_flushed": 1, "events_archived": 2}]
    assert run("rollup", root) == [{"trips_inserted": 1, "malformed_events": 0}]
    (result,) = run(
        "search", root, "--start-time", "2024-01-01", "--number-of-trips", 0
    )
    assert (result["trip_id"], result["end_time"], result["pickup"][1]) == (
        trip_id(1),
        "2024-01-01T00:02:00.000000",
        None,
    )
    assert run("search", root, "--end-time", "2024-01-01") == []


def test_maintenance_commands_on_adopted_files(run, tmp_path):
    root = tmp_path / "tables"
    data_dir = write_empty_dataset(tmp_path / "data")
    write_parquet_file(
        tmp_path / "data/staged_events.parquet",
        [make_event(1, 1), make_event(1, 1) | {"event_id": 2}],
        schemas.EVENT,
    )
    incoming_path = write_parquet_file(
        tmp_path / "incoming.parquet", [trip(1, write_id=1)], schemas.INCOMING_TRIP
    )
    run("create-tables", root, "--adopt", data_dir)
    assert run("deduplicate", root) == [{"events_kept": 1, "events_removed": 1}]
    assert run("archive-silent", root, "2024-02-01") == [
        {"trips_flushed": 0, "events_archived": 1}
    ]
    assert run("merge-trips", root, incoming_path) == [
        {"rows_inserted": 1, "rows_skipped": 0, "rows_unacceptable": 0}
    ]
    assert run("refresh", root) == [{"action": "updated", "count": 1}]
    assert run("compact", root) == [{"dates_compacted": 0}]

    (unused_folders,) = run("unused-folders", root)
    assert [len(folders) for folders in unused_folders.values()] == [1, 1, 0, 0]
    row_counts = {row["table_name"]: row["row_count"] for row in run("describe", root)}
    assert row_counts == {
        "staged_events": 0,
        "archived_events": 1,
        "trip_tracker": 0,
        "trips": 1,
    }


def test_service_commands_resume_from_each_other(run, tmp_path):
    root = tmp_path / "tables"
    input_dir = tmp_path / "inbox"

    def write_trip_events(trip_number):
        events = [
            make_feed_event(2 * trip_number, trip_number, trip_number),
            make_feed_event(2 * trip_number + 1, trip_number, trip_number, "dropoff"),
        ]
        write_parquet_file(input_dir / f"{trip_number}.parquet", events, schemas.FEED)

    write_trip_events(1)
    (stream_report,) = run("stream", root, input_dir, "--trigger", "until-drained")
    write_trip_events(2)
    run("loops", root, input_dir, "--seconds", 0)
    write_trip_events(3)
    (cycle_report,) = run("cycle", root, input_dir)
    assert stream_report == cycle_report
    assert cycle_report["flush"] == {"trips_flushed": 1, "events_archived": 2}
    assert run("feed-to-search", root, input_dir, "--export", tmp_path / "export") == [
        {"matches": 3}
    ]


def test_json_lines_events_can_be_streamed_repaired_and_purged(run, tmp_path):
    root = tmp_path / "tables"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.jsonl").write_text(
        f"{json.dumps(make_feed_event(1, 1, 1))}\n" * 2
    )
    (cycle_report,) = run("stream-lines", root, input_dir, "--trigger", "until-drained")
    assert cycle_report["flush"] == {"trips_flushed": 1, "events_archived": 2}
    (input_dir / "late.jsonl").write_text(json.dumps(make_feed_event(1, 1, 1)))
    assert (
        run("ingest-lines", root, input_dir, "--trigger", "until-drained")[0][
            "events_inserted"
        ]
        == 1
    )
    run(
        "ingest",
        root,
        write_parquet_file(
            tmp_path / "feed.parquet",
            [make_feed_event(1, 1, 1, status="done")],
            schemas.FEED,
        ),
    )
    assert (
        run("replay-quarantine", root, "--set", "status", "'completed'")[0][
            "events_recovered"
        ]
        == 1
    )
    assert run("repair", root)[0]["events_moved"] == 2
    assert (
        run("purge", root, "2999-01-01", "--grace-seconds", 0)[0]["archived_rows"] == 4
    )


def test_monitor_output_can_be_viewed_after_stream_drains(run, tmp_path):
    write_parquet_file(
        tmp_path / "events" / "1.parquet", [make_event(1, 1)], schemas.EVENT
    )
    run(
        "monitor",
        tmp_path / "tables",
        tmp_path / "events",
        "driver-positions",
        "--trigger",
        "until-drained",
    )
    assert [
        row["on_trip"] for row in run("view", tmp_path / "tables", "driver-positions")
    ] == [True]


def test_query_command_runs_named_query_on_dataset(run, datasets):
    assert len(run("query", "limit_trips", datasets["awkward"])) == 10


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--number-of-trips", "-1"], "negative"),
        (["--start-time", "soon"], "'soon' is not a time"),
    ],
)
def test_invalid_search_options_fail_with_error_message(
    warehouse, capsys, options, message
):
    assert main(["search", warehouse.root, *options]) == 2
    assert message in capsys.readouterr().err


def test_missing_table_fails_with_error_message(spark, tmp_path, capsys):
    assert main(["flush", str(tmp_path)]) == 2
    assert "create the tables first" in capsys.readouterr().err
