"""Approximate metrics that use small mergeable sketches to avoid large shuffles, with known error bounds."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.analytics.trips import PERCENTILES
from tripwright.functions.addresses import address_key
from tripwright.functions.times import seconds_between, week_start
from tripwright.operators.keyed import top_n_per_key

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Midpoint between the share of pickups at which an address must be reported (0.5%) and must be excluded (0.4%).
FREQUENT_SHARE = 0.0045
# This many counters keep the count error below 0.05% of all pickups.
TRACKED_ADDRESSES = 6000

_DISTINCT_COUNT_COLUMNS = {
    "riders": "rider_id",
    "drivers": "driver_id",
    "trips": "trip_id",
}


def approx_active_people(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct riders, drivers and trips per day, week and month.

    Events are scanned once to build daily sketches, which are then merged into weeks and months.
    """
    # Hash the values first because the sketch ignores empty strings.
    daily_sketches = events.groupBy(F.expr("CAST(timestamp AS DATE) AS day")).agg(
        *(
            F.hll_sketch_agg(F.xxhash64(column), DISTINCT_SKETCH_BITS).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        )
    )
    period_sketches = daily_sketches.withColumn("week", week_start("day")).selectExpr(
        *_DISTINCT_COUNT_COLUMNS,
        "stack(3, 'day', day, 'week', week, 'month', trunc(day, 'month')) AS (grain, period_start)",
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in _DISTINCT_COUNT_COLUMNS
        )
    )


def approx_completion_wait(events: DataFrame) -> DataFrame:
    """Estimate percentiles of the time between a trip's first two events, per start date and for ``all`` dates."""
    first_two_by_trip = top_n_per_key(
        events.select("trip_id", "timestamp"), ["trip_id"], ["timestamp"], 2
    ).groupBy("trip_id")
    event_pairs = first_two_by_trip.agg(
        F.expr("min(timestamp) AS opened"),
        F.expr("max(timestamp) FILTER (WHERE position = 2) AS answered"),
    )
    wait_times = event_pairs.filter("answered IS NOT NULL").select(
        F.expr(
            "explode(array(CAST(CAST(opened AS DATE) AS STRING), 'all')) AS start_date"
        ),
        seconds_between("opened", "answered").alias("wait"),
    )
    quantiles_sql = f"percentile_approx(wait, array({', '.join(f'{p / 100}D' for p in PERCENTILES)}), {QUANTILE_ACCURACY})"
    return wait_times.groupBy("start_date").agg(
        F.expr("count(*) AS trips"),
        *(
            F.expr(f"{quantiles_sql}[{index}] AS p{percentile}_seconds")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def approx_frequent_addresses(
    events: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return estimated pickup counts for normalised addresses with roughly ``min_share`` or more of all pickups.

    Tasks shuffle frequent-item sketches instead of raw addresses. The sketches are merged in two stages so that
    no single task has to merge them all.
    """
    addresses = (
        events.filter("checkpoint = 'pickup'")
        .select(address_key().alias("address"))
        .filter("address != ''")
    )
    addresses_by_bucket = addresses.selectExpr(
        "address", "spark_partition_id() DIV 1000 AS bundle"
    ).groupBy("bundle")
    partial_sketches = addresses_by_bucket.agg(
        F.expr(f"approx_top_k_accumulate(address, {TRACKED_ADDRESSES}) AS sketch"),
        F.expr("count(*) AS total"),
    )
    # Without a grouping key, Spark fails on a partition that has no sketch to combine.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_ADDRESSES}) AS sketch"),
        F.expr("sum(total) AS total"),
    )
    top_addresses = merged_sketch.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)}))"
    )
    return top_addresses.filter(f"count >= {min_share}D * total").selectExpr(
        "item AS address", "count AS pickups"
    )
