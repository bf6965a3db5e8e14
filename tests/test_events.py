"""Tests for event validation and cleaning. The malformed lines and values are synthetic."""

import json
import random
from math import inf

from pyspark.sql import functions as F

from tests.builders import make_event, make_df, records, make_feed_event
from tripwright import schemas
from tripwright.operators import events, json_lines
from tripwright.operators.validation import explode_errors

VALID_LINE = json.dumps(
    {name: make_feed_event(1, 1, 1)[name] for name in schemas.SENT_EVENT.names}
)


def make_line_with_fields(fields_json: str) -> str:
    return f"{VALID_LINE[:-1]}, {fields_json}}}"


def make_lines_df(spark, lines):
    return make_df(
        spark,
        [{"line_id": line_id, "raw_line": line} for line_id, line in enumerate(lines)],
        schemas.LINE,
    )


def test_reports_every_validation_error_with_raw_value(spark):
    feed = [
        make_feed_event(1, 1, 1, None, status=None, rider_id=""),
        make_feed_event(2, 1, "trip-7", "Pickup", timestamp="junk", status="paused"),
        make_feed_event(3, 1, None, location=None),
    ]
    errors_df = explode_errors(
        events.validate_feed(make_df(spark, feed, schemas.FEED)), "feed_id"
    )
    assert sorted(map(tuple, errors_df.collect())) == [
        (2, "checkpoint", "not_allowed", "Pickup"),
        (2, "status", "not_allowed", "paused"),
        (2, "timestamp", "malformed", "junk"),
        (2, "trip_id", "malformed", "trip-7"),
        (3, "address", "missing", None),
        (3, "location_lat", "missing", None),
        (3, "location_lon", "missing", None),
        (3, "trip_id", "missing", None),
    ]


def test_flattening_drops_unknown_columns(spark):
    feed_df = make_df(spark, [make_feed_event(1, 1, 1)], schemas.FEED).withColumn(
        "app", F.lit("beta")
    )
    assert events.flatten_events(feed_df).columns == schemas.FLAT_EVENT.names


def test_validates_json_line_structure(spark):
    expected = {
        VALID_LINE: "",
        f"\t {VALID_LINE}\r": "",
        make_line_with_fields('"extra": {"a": 1, "a": 2}'): "",
        make_line_with_fields('"location": {}'): "",
        '{"status": 5, ' + VALID_LINE[1:]: "",
        make_line_with_fields('"status": 5'): "status",
        make_line_with_fields('"status": {"a": 1, "a": 2}'): "status",
        make_line_with_fields(
            '"checkpoint": null, "location": 3'
        ): "location,checkpoint",
        VALID_LINE.replace('"location"', '"Location"'): "location",
        "{}": "trip_id,rider_id,driver_id,timestamp,location,status,checkpoint",
        "null": "not_object",
        '"{}"': "not_object",
        f"[{VALID_LINE}]": "not_object",
        "": "not_json",
        "1, 2": "not_json",
        "{}] and more": "not_json",
        VALID_LINE[:-1]: "not_json",
        VALID_LINE + " x": "not_json",
        VALID_LINE.replace('"', "'"): "not_json",
        make_line_with_fields('"speed": NaN'): "not_json",
        make_line_with_fields('"note": "\\x"'): "not_json",
        make_line_with_fields(""): "not_json",
    }
    actual = json_lines.validate_event_shape(make_lines_df(spark, expected)).collect()
    assert {row.raw_line: row.errors for row in actual} == expected
    assert all(row.is_valid == (row.errors == "") for row in actual)


def reference_shape_errors(line: str) -> str:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(parsed, dict):
        return "not_object"
    field_types = {
        name: dict if name == "location" else str for name in schemas.SENT_EVENT.names
    }
    return ",".join(
        name
        for name, field_type in field_types.items()
        if not isinstance(parsed.get(name), field_type)
    )


def test_validation_of_fuzzed_lines_matches_python_json_parser(spark):
    rng = random.Random(0)
    fragments = [
        *"{}[]\",:\\ \t\r'/-+.e01é\x00\x7f\xa0\ufeff",
        "",
        "null",
        "true",
        "\\u12",
    ]
    fragments += ['"status": 1,', '"location": {},']

    def mutate(line):
        for _ in range(rng.randint(1, 3)):
            start = rng.choice(
                [
                    0,
                    1,
                    len(line),
                    rng.randrange(len(line) + 1),
                    rng.randrange(len(line) + 1),
                ]
            )
            line = (
                line[:start]
                + rng.choice(fragments)
                + line[start + rng.choice([0, 0, 0, 1, 5, 500]) :]
            )
        return line

    lines = [mutate(VALID_LINE) for _ in range(20_000)]
    actual = records(
        json_lines.validate_event_shape(make_lines_df(spark, lines)), "line_id"
    )
    assert [
        row
        for row in actual
        if row["errors"] != reference_shape_errors(row["raw_line"])
    ] == []
    assert len(actual) == len(lines)


def test_coerces_integers_to_strings_but_not_strings_to_numbers(spark):
    expected_first_errors = {
        make_line_with_fields('"driver_id": 17'): None,
        make_line_with_fields(f'"driver_id": {10**45}'): None,
        make_line_with_fields('"driver_id": 17.0'): ("driver_id", "wrong_type"),
        make_line_with_fields('"status": false'): ("status", "wrong_type"),
        make_line_with_fields('"status": {"a": 1, "a": 2}'): ("status", "wrong_type"),
        make_line_with_fields('"location": {"lat": "1.5", "lon": 2, "address": ""}'): (
            "location_lat",
            "wrong_type",
        ),
        make_line_with_fields('"location": [1, 2]'): ("location", "wrong_type"),
        VALID_LINE + "}": ("raw_line", "not_json"),
    }
    actual = records(
        json_lines.validate_lines(make_lines_df(spark, expected_first_errors)),
        "line_id",
    )
    errors = [
        [(error["field"], error["problem"]) for error in row["errors"]]
        for row in actual
    ]
    assert [row_errors[0] if row_errors else None for row_errors in errors] == list(
        expected_first_errors.values()
    )
    assert [row["driver_id"] for row in actual[:2]] == ["17", str(10**45)]


def test_rounds_coordinates_half_to_even_on_decimal_representation(spark):
    expected_by_lat = {
        5e-7: 0.0,
        1.5e-6: 2e-6,
        -12.3456785: -12.345678,
        999.12345651: 999.123457,
        1.5: 1.5,
        inf: inf,
    }
    staged_df = make_df(
        spark,
        [
            make_event(event_id, 1, location_lat=lat)
            for event_id, lat in enumerate(expected_by_lat)
        ],
    )
    rounded_df = events.round_coordinates(staged_df)
    assert [
        (row["location_lat"], row["changed"]) for row in records(rounded_df, "event_id")
    ] == [(after, before != after) for before, after in expected_by_lat.items()]
    assert events.round_coordinates(rounded_df).filter("changed").isEmpty()


def test_event_history_prefers_archived_row_over_staged_duplicate(spark):
    staged = [make_event(1, 1, address="staged"), make_event(2, 1, address="staged")]
    archived = [make_event(1, 1, address="archived")]
    history_df = events.build_event_history(
        make_df(spark, staged), make_df(spark, archived)
    )
    assert [row["address"] for row in records(history_df, "event_id")] == [
        "archived",
        "staged",
    ]
