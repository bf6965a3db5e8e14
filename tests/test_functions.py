"""Tests for column expressions using hand-picked values."""

from bisect import bisect_right
from datetime import UTC, date, datetime
from math import inf, nan, pi

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, records, trip_id
from tripwright.functions import geo, times
from tripwright.functions.addresses import address_key, single_line_address
from tripwright.functions.arrays import bucket_number
from tripwright.functions.ids import canonical_trip_id
from tripwright.functions.trips import placeholder_distance
from tripwright.schemas import DOUBLE, TEXT, TIME, build_schema

UUID = "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"
VALID_TIMESTAMPS = {
    "2024-02-29": datetime(2024, 2, 29),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-01-05 10:00:00.5": datetime(2024, 1, 5, 10, 0, 0, 500000),
    "2024-01-05T23:59:59.000001Z": datetime(2024, 1, 5, 23, 59, 59, 1),
    "2024-01-05T00:00:00-07:30": datetime(2024, 1, 5),
    "0001-01-01": datetime(1, 1, 1),
}
INVALID_TIMESTAMPS = [
    "",
    "today",
    "2024",
    "20240105",
    "2023-02-29",
    "0000-01-01",
    "2024-01-05T",
    "2024-01-05+02:00",
    "2024-01-05T10:00",
    "2024-01-05t10:00:00",
    "2024-01-05T24:00:00",
    "2024-01-05T10:00:00.",
    "2024-01-05T10:00:00+0200",
    "2024-01-05T10:00:00\n",
    "２０２４-01-05",
]


def evaluate(spark, expression, values, data_type=TEXT):
    df = make_df(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return df.select(expression).toArrow()[0].to_pylist()


def test_uuid_formats_share_one_canonical_form(spark):
    variants = [
        UUID,
        UUID.upper(),
        f"{{{UUID}}}",
        UUID.replace("-", ""),
        "{a0ee-bc99-9c0b4ef8-bb6d6bb9-bd38-0A11}",
    ]
    assert evaluate(spark, canonical_trip_id("value"), variants) == [UUID] * len(
        variants
    )


def test_canonical_trip_id_is_null_for_invalid_uuids(spark):
    invalid_ids = [None, "", UUID[1:], UUID.replace("-", "--")]
    invalid_ids += [f" {UUID}", f"{UUID}\n", f"{{{UUID}", f"{UUID}}}", f"{UUID}-"]
    assert evaluate(spark, canonical_trip_id("value"), invalid_ids) == [None] * len(
        invalid_ids
    )


def test_parses_timestamps_strictly_and_ignores_offsets(spark):
    parsed = evaluate(
        spark, times.parse_event_time("value"), [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
    )
    assert parsed == [*VALID_TIMESTAMPS.values(), *[None] * len(INVALID_TIMESTAMPS)]


def test_parses_time_arguments_like_event_times():
    assert {
        text: times.parse_time_argument(text) for text in VALID_TIMESTAMPS
    } == VALID_TIMESTAMPS
    assert times.parse_time_argument(datetime(2024, 1, 5, tzinfo=UTC)) == datetime(
        2024, 1, 5
    )


@pytest.mark.parametrize("text", INVALID_TIMESTAMPS)
def test_rejects_invalid_time_argument(text):
    with pytest.raises(ValueError, match="is not a time"):
        times.parse_time_argument(text)


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    time_fields = F.struct(
        times.hour_start("value").alias("hour"),
        times.week_start("value").alias("week"),
        times.seconds_between("TIMESTAMP_NTZ '2024-03-10 01:00:00'", "value").alias(
            "seconds"
        ),
        times.epoch_micros("value").alias("micros"),
    )
    assert evaluate(spark, time_fields, [datetime(2024, 3, 10, 2, 30, 0, 1)], TIME) == [
        {
            "hour": datetime(2024, 3, 10, 2),
            "week": date(2024, 3, 4),
            "seconds": 5400.000001,
            "micros": 1710037800000001,
        }
    ]


def test_normalises_addresses(spark):
    addresses = ["a\n\nB", " A\r\n  É ", "", None]
    assert evaluate(spark, single_line_address("value"), addresses) == [
        "a, , B",
        " A\r,   É ",
        "",
        None,
    ]
    assert evaluate(spark, address_key("value"), addresses) == [
        "a, , b",
        "a, É",
        "",
        None,
    ]


def test_great_circle_distance_crosses_antimeridian_and_is_null_for_invalid_points(
    spark,
):
    km_per_degree = pi * geo.EARTH_RADIUS_KM / 180
    distance = geo.great_circle_km(geo.Point("0D", "179.5D"), geo.Point("0D", "value"))
    actual = evaluate(
        spark, distance, [179.5, -179.5, -0.5, 180.5, nan, inf, None], DOUBLE
    )
    assert actual == [
        0,
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
        None,
        None,
        None,
        None,
    ]


def test_cell_ids_preserve_sort_order_and_round_trip(spark):
    points = [
        {"lat": lat, "lon": lon}
        for lat in (-90.0, -0.001, 0.0, 90.0)
        for lon in (-180.0, -0.001, 0.29, 180.0)
    ]
    cells_df = make_df(spark, points, build_schema(lat=DOUBLE, lon=DOUBLE)).select(
        *geo.point_to_cell(geo.Point("lat", "lon"))
    )
    actual = records(
        cells_df.withColumn("id", geo.cell_id()).select("id", *geo.cell_from_id("id")),
        "id",
    )
    expected = [
        (lat, lon) for lat in (-9000, -1, 0, 9000) for lon in (-18000, -1, 28, 18000)
    ]
    assert [(row["cell_lat"], row["cell_lon"]) for row in actual] == expected


@pytest.mark.parametrize(
    "edges", [[5], [1, 2], [1, 3, 3, 3, 7, 8, 9], list(range(1, 9))]
)
def test_bucket_number_matches_bisect(spark, edges):
    buckets_df = spark.range(11).select(
        bucket_number("id", f"array({', '.join(map(str, edges))})", len(edges))
    )
    assert [row[0] for row in buckets_df.collect()] == [
        bisect_right(edges, value) for value in range(11)
    ]


def test_placeholder_distances_are_uniform_and_deterministic_per_seed(spark):
    trip_ids = [trip_id(number) for number in range(4000)]
    distances = evaluate(spark, placeholder_distance("value"), trip_ids)
    assert all(2 <= km < 50 for km in distances)
    assert all(
        900 < sum(bin_start <= km < bin_start + 12 for km in distances) < 1100
        for bin_start in (2, 14, 26, 38)
    )
    assert (
        evaluate(spark, placeholder_distance("value"), trip_ids[::-1])
        == distances[::-1]
    )
    assert evaluate(spark, placeholder_distance("value", seed=1), trip_ids) != distances
