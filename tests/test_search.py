"""Tests for searching and exporting trips."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import at_minute, column, make_df, get_executed_plan, trip, trip_id
from tripwright import schemas
from tripwright.operators.search import search_trips
from tripwright.sources.export import export_trips_json, read_export
from tripwright.sources.files import HadoopFileSystem
from tripwright.sources.warehouse import read_trips


@pytest.fixture
def trips(spark):
    rows = [
        ("a", 600, at_minute(630), 2.5),
        ("b", 660, at_minute(720), 3.5),
        ("c", 690, at_minute(750), 4.4),
        ("d", 780, None, None),
    ]
    return make_df(
        spark,
        [
            trip(start, trip_id=name, end_time=end, distance_km=km)
            for name, start, end, km in rows
        ],
        schemas.TRIP,
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, "abcd"),
        (
            {"start_time": "", "end_time": "", "distance_eq": 0, "number_of_trips": 0},
            "abcd",
        ),
        ({"start_time": "2024-01-01T11:00:00+05:00"}, "bcd"),
        ({"end_time": datetime(2024, 1, 1, 12)}, "ab"),
        ({"start_time": "2024-01-01 11:00:00", "end_time": "2024-01-01T12:00:00"}, "b"),
        ({"distance_eq": 2}, "a"),
        ({"distance_eq": 3}, ""),
        ({"distance_eq": 4}, "bc"),
        ({"distance_eq": 4.4}, ""),
        ({"number_of_trips": 2}, "ab"),
    ],
)
def test_search(trips, arguments, expected):
    assert column(search_trips(trips, **arguments), "trip_id") == list(expected)


@pytest.mark.parametrize(
    "arguments",
    [{"number_of_trips": -1}, {"start_time": "soon"}, {"end_time": "2024-02-30"}],
)
def test_search_rejects_invalid_arguments(trips, arguments):
    with pytest.raises(ValueError, match=r"negative|not a time"):
        search_trips(trips, **arguments)


def test_search_prunes_partitions_and_avoids_global_sort(spark, warehouse):
    warehouse.trips.append(
        make_df(spark, [trip(day * 1440) for day in range(3)], schemas.TRIP)
    )
    result_df = search_trips(read_trips(spark, warehouse.root), start_time="2024-01-02")
    assert result_df.columns == schemas.TRIP.names
    assert column(result_df, "trip_id") == [trip_id(1440), trip_id(2880)]
    assert "PartitionFilters: [isnotnull(start_date" in get_executed_plan(result_df)
    assert "TakeOrderedAndProject" in get_executed_plan(result_df)


def test_export_writes_json_lines_with_explicit_nulls(spark, tmp_path):
    location = {"lat": 5e-05, "lon": None, "address": 'Zum "Bären"\n霧'}
    export_dir = export_trips_json(
        make_df(spark, [trip(1, pickup=[location, None])], schemas.TRIP),
        str(tmp_path / "export"),
    )
    (line,) = [
        line
        for file in Path(export_dir).glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert json.loads(line) == {
        **dict.fromkeys(schemas.TRIP.names),
        "trip_id": trip_id(1),
        "start_time": "2024-01-01T00:01:00.000000",
        "pickup": [location, None],
    }


def test_export_overwrites_previous_export_only_on_success(
    spark, trips, tmp_path, monkeypatch
):
    export_dir = str(tmp_path / "export")
    original_move = HadoopFileSystem.move

    def fail_on_draft_move(fs, source, target):
        if "/draft-" in source:
            raise OSError("stopped by the test")
        original_move(fs, source, target)

    export_trips_json(trips, export_dir)
    with pytest.raises(Exception, match="stopped by the test"):
        export_trips_json(
            trips.filter("assert_true(trip_id < 'd', 'stopped by the test') IS NULL"),
            export_dir,
        )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(HadoopFileSystem, "move", fail_on_draft_move)
        export_trips_json(trips.filter("trip_id = 'a'"), export_dir)
    assert column(read_export(spark, export_dir), "trip_id") == list("abcd")
    export_trips_json(trips.filter("trip_id = 'b'"), export_dir)
    json_df = spark.read.json(export_dir)
    assert (column(json_df, "trip_id"), json_df.columns) == (
        ["b"],
        sorted(schemas.TRIP.names),
    )


def test_export_rejects_directory_with_unrelated_files(trips, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="not an export"):
        export_trips_json(trips, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
