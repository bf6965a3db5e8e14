"""Tests for the PostgreSQL reader's partitioning and type casting. No database is required."""

import json

import pytest

from tests.builders import make_df, records, trip
from tripwright import schemas
from tripwright.sources import postgres
from tripwright.sources.datasets import load

ARRAY_COLUMNS = ("pickup", "dropoff", "route")
FETCHED_TRIP_SCHEMA = schemas.build_schema(
    **{
        f.name: schemas.TEXT if f.name in ARRAY_COLUMNS else f.dataType
        for f in schemas.TRIP
    }
)


@pytest.mark.parametrize(
    ("table", "key", "cuts"),
    [
        ("trips", "trip_id", postgres.get_uuid_partition_bounds(1)),
        ("trips", "trip_id", postgres.get_uuid_partition_bounds(5)),
        (
            "staged_events",
            "event_id",
            postgres.get_numeric_partition_bounds(0, 4900, 4),
        ),
    ],
)
def test_partition_predicates_cover_each_row_once_and_are_balanced(
    spark, datasets, table, key, cuts
):
    count_exprs = (
        f"count_if({predicate})"
        for predicate in postgres.build_partition_predicates(key, cuts)
    )
    total, *partition_counts = (
        load(spark, datasets["awkward"], table)
        .selectExpr("count(*)", *count_exprs)
        .first()
    )
    assert sum(partition_counts) == total
    assert partition_counts == pytest.approx(
        [total / (len(cuts) + 1)] * len(partition_counts), rel=0.2
    )


def test_parses_jsonb_text_into_arrays_preserving_null_elements(spark):
    arrays = {
        "pickup": [{"lat": 1, "lon": 2.5, "address": "é"}, None],
        "route": [None, {"lat": 0.5, "lon": -3}],
    }
    fetched_df = make_df(
        spark,
        [trip(1, **{name: json.dumps(value) for name, value in arrays.items()})],
        FETCHED_TRIP_SCHEMA,
    )
    expected = dict.fromkeys(schemas.TRIP.names) | trip(1, **arrays)
    assert records(postgres.cast_to_schema(fetched_df, schemas.TRIP)) == [expected]
