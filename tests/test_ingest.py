"""Tests for batch ingestion, using synthetic invalid events and JSON lines."""

import json

import pytest

from tests.builders import column, make_event, make_df, records, make_feed_event
from tripwright import schemas
from tripwright.operators.json_lines import validate_lines, validate_event_shape
from tripwright.plans.ingest import (
    IngestReport,
    OnInvalid,
    ReplayReport,
    ingest_events,
    replay_quarantine,
)
from tripwright.streaming.ingest import ingest_json_files

FEED = [
    make_feed_event(9, 1, 1),
    make_feed_event(2, 2, 1, "dropoff"),
    make_feed_event(3, 2, 2, timestamp="junk"),
    make_feed_event(5, 3, 3),
    make_feed_event(4, 3, 3),
]


def get_staged_id_pairs(warehouse):
    return [
        (row["event_id"], row["feed_id"])
        for row in records(warehouse.staging.read("feed_id"), "event_id")
    ]


def test_invalid_event_rejects_only_its_batch(spark, warehouse):
    report = ingest_events(warehouse, make_df(spark, FEED, schemas.FEED))
    assert report == IngestReport(
        events_inserted=3, events_quarantined=2, batches_rejected=1
    )
    assert get_staged_id_pairs(warehouse) == [(1, 9), (2, 4), (3, 5)]
    assert records(warehouse.quarantined_events.read(), "feed_id") == [
        {
            **FEED[1],
            "errors": [
                {"field": "batch_id", "problem": "batch_rejected", "bad_value": "2"}
            ],
        },
        {
            **FEED[2],
            "errors": [
                {"field": "timestamp", "problem": "malformed", "bad_value": "junk"}
            ],
        },
    ]


def test_rejected_batch_is_accepted_after_correction(spark, warehouse):
    ingest_events(warehouse, make_df(spark, FEED, schemas.FEED))
    corrected_feed = [*FEED[:2], make_feed_event(3, 2, 2), *FEED[3:]]
    assert ingest_events(
        warehouse, make_df(spark, corrected_feed, schemas.FEED)
    ) == IngestReport(events_inserted=2)
    assert get_staged_id_pairs(warehouse) == [(1, 9), (2, 4), (3, 5), (4, 2), (5, 3)]


def test_new_event_ids_exceed_max_id_in_staging_and_archive(spark, warehouse):
    warehouse.staging.append(make_df(spark, [make_event(7, 1)]))
    warehouse.archive.append(make_df(spark, [make_event(50, 1)]))
    assert ingest_events(
        warehouse, make_df(spark, FEED, schemas.FEED), OnInvalid.QUARANTINE
    ) == IngestReport(4, 1)
    assert column(warehouse.staging.read(), "event_id") == [7, 51, 52, 53, 54]


@pytest.mark.parametrize(
    "stop",
    [
        ("before", "staged_events"),
        ("after", "staged_events"),
        ("before", "quarantined_events"),
    ],
)
def test_retry_after_failure_writes_each_event_exactly_once(
    spark, warehouse, stopped, stop
):
    feed_df = make_df(spark, FEED, schemas.FEED)
    with stopped(*stop):
        ingest_events(warehouse, feed_df)
    ingest_events(warehouse, feed_df)
    assert get_staged_id_pairs(warehouse) == [(1, 9), (2, 4), (3, 5)]
    assert column(warehouse.quarantined_events.read(), "feed_id") == [2, 3]


def test_each_json_file_is_loaded_once(warehouse, tmp_path, stopped):
    input_dir = tmp_path / "lines"
    line = json.dumps(make_feed_event(1, 1, 1))
    input_dir.mkdir()
    (input_dir / "first.jsonl").write_text(f"{line}\n\n  \n{{oops\r\n{line}\r\n")
    with stopped("after", "staged_events"):
        ingest_json_files(warehouse, str(input_dir))
    ingest_json_files(warehouse, str(input_dir))
    (input_dir / "second.jsonl").write_text(line)
    assert ingest_json_files(warehouse, str(input_dir)) == IngestReport(
        events_inserted=1
    )
    assert ingest_json_files(warehouse, str(input_dir)) == IngestReport()

    assert column(warehouse.staging.read(), "event_id") == [1, 2, 3]
    (rejected,) = records(warehouse.quarantined_lines.read())
    assert rejected["source_file"].endswith("first.jsonl")
    assert (rejected["raw_line"], rejected["errors"][0]["problem"]) == (
        "{oops\r",
        "not_json",
    )


@pytest.mark.parametrize("position", ["feed_id", "batch_id"])
def test_rejects_feed_with_null_feed_id_or_batch_id(spark, warehouse, position):
    with pytest.raises(ValueError, match="no feed_id or batch_id"):
        ingest_events(
            warehouse,
            make_df(
                spark,
                [make_feed_event(1, 1, 1), make_feed_event(2, 1, 1) | {position: None}],
                schemas.FEED,
            ),
        )
    assert warehouse.staging.read().isEmpty()


def test_rejects_string_location_after_object_with_duplicate_key(spark):
    valid_line = json.dumps(make_feed_event(1, 1, 1))
    location_json = json.dumps(make_feed_event(1, 1, 1)["location"])
    last_values = [
        '"{}"',
        json.dumps(location_json),
        '"\\u007B}"',
        f'"{{}}", "location": {location_json}',
    ]
    rows = [
        {"line_id": n, "raw_line": f'{valid_line[:-1]}, "location": {value}}}'}
        for n, value in enumerate(last_values)
    ]
    lines_df = make_df(spark, rows, schemas.LINE)
    assert [
        row["errors"] for row in records(validate_event_shape(lines_df), "line_id")
    ] == ["location"] * 3 + [""]
    assert [
        bool(row["errors"]) for row in records(validate_lines(lines_df), "line_id")
    ] == [True] * 3 + [False]


@pytest.mark.parametrize("stop", [None, "staged_events"])
def test_replay_recovers_each_correctable_event_once(spark, warehouse, stopped, stop):
    unrecoverable_event = make_feed_event(3, 1, 3, status="Canceled\xa0")
    feed_df = make_df(
        spark,
        [
            make_feed_event(1, 1, 1),
            make_feed_event(2, 1, 2, "PICKUP\n", status=" Canceled"),
            unrecoverable_event,
        ],
        schemas.FEED,
    )
    ingest_events(warehouse, feed_df, OnInvalid.QUARANTINE)
    if stop:
        with stopped("after", stop):
            replay_quarantine(warehouse)
    assert replay_quarantine(warehouse) == ReplayReport(
        events_recovered=0 if stop else 1, events_quarantined=1
    )
    assert ingest_events(warehouse, feed_df, OnInvalid.QUARANTINE) == IngestReport()
    assert [row["status"] for row in records(warehouse.staging.read(), "event_id")] == [
        "completed",
        "cancelled",
    ]
    assert records(warehouse.quarantined_events.read().drop("errors")) == [
        unrecoverable_event
    ]
