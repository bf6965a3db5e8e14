"""Tests that skew-safe operators match a Python reference and distribute hot keys across tasks."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at_minute,
    column,
    make_event,
    make_df,
    incompressible_text,
    get_executed_plan,
    records,
    write_parquet_file,
)
from tripwright.operators.keyed import insert_if_absent, skew_safe_join, top_n_per_key
from tripwright.operators.ordered import OrderedGroups
from tripwright.schemas import LONG, TEXT, TIME, build_schema
from tripwright.sources.datasets import load

READING_SCHEMA = build_schema(key=TEXT, time=TIME, id=LONG, value=LONG)


@pytest.fixture(scope="module")
def readings():
    """Return skewed rows: a third share a key, a third have a null key, half share a timestamp, most values are null."""
    rng = random.Random(0)
    return [
        {
            "key": rng.choice(["hot", None, f"key-{rng.randrange(300)}"]),
            "time": rng.choice([at_minute(1.0000123), at_minute(rng.randrange(4))]),
            "id": row_id,
            "value": rng.randrange(-50, 50) if rng.random() < 0.02 else None,
        }
        for row_id in rng.sample(range(10**6), 6000)
    ]


@pytest.fixture
def stored_readings(spark, readings, tmp_path):
    return spark.read.parquet(
        write_parquet_file(tmp_path / "readings.parquet", readings, READING_SCHEMA)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_python_reference(readings, stored_readings, keys):
    def get_group_key(row):
        return [str(row[key]) for key in keys]

    expected = []
    for _, group in groupby(
        sorted(readings, key=lambda row: (get_group_key(row), row["time"], row["id"])),
        get_group_key,
    ):
        values = []
        for position, row in enumerate(group, start=1):
            previous = values[-1] if values else None
            values += [] if row["value"] is None else [row["value"]]
            window_values = {
                "n": position,
                "total": sum(values),
                "top": max(values, default=None),
                "before": previous,
            }
            expected.append(row | window_values)

    ordered = OrderedGroups.of(stored_readings, keys, ["time", "id"])
    actual = (
        ordered.running_sum(n="1L", total="coalesce(value, 0)")
        .running_max(top="value")
        .previous(before="value")
    )
    assert records(actual.rows, "id") == sorted(expected, key=lambda row: row["id"])


def test_hot_groups_are_sliced_even_with_tied_timestamps(stored_readings):
    sliced_df = OrderedGroups.of(stored_readings, ["key"], ["time", "id"]).sliced
    assert (
        max(Counter(sliced_df.select("key", "_slice").collect()).values())
        < stored_readings.count() / 10
    )


def test_join_between_aggregations_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    joined_df = (
        skew_safe_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("noise"), F.max("count"))
    )
    assert len(joined_df.collect()) == 10_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_top_n_per_key_applies_partial_limit_before_shuffle(stored_readings):
    plan = get_executed_plan(top_n_per_key(stored_readings, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_insert_if_absent_keeps_first_row_per_new_key(spark):
    incoming_df = make_df(
        spark,
        [{"key": key, "id": row_id} for row_id, key in enumerate("abbcab")],
        READING_SCHEMA,
    )
    assert column(
        insert_if_absent(
            make_df(spark, [{"key": "a"}], READING_SCHEMA), incoming_df, "key", ["id"]
        ),
        "id",
    ) == [1, 3]


def make_clustered_events(count):
    rng = random.Random(2)
    for n in range(count):
        location = {
            "location_lat": rng.gauss(10, 0.02),
            "location_lon": rng.gauss(20, 0.02),
        }
        timestamp = at_minute(rng.uniform(0, 120))
        checkpoint = ["pickup", "dropoff"][n % 2]
        yield make_event(
            n,
            n // 2,
            checkpoint,
            driver_id=incompressible_text(n, 500),
            timestamp=timestamp,
            **location,
        )
