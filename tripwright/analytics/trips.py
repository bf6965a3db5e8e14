"""Distance, duration and concurrency metrics computed from the trips table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.geo import ROUTE_END, ROUTE_START, great_circle_km
from tripwright.functions.times import hour_start, seconds_between
from tripwright.operators.ordered import OrderedGroups
from tripwright.schemas import TRIP_DOMAINS

SHORT_BELOW_KM, MEDIUM_BELOW_KM = 10, 25
PERCENTILES = (50, 90, 99)


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, which can be negative due to clock skew and is null if ``end_time`` is missing."""
    return trips.withColumn(
        "duration_seconds", seconds_between("start_time", "end_time")
    )


def trip_distances(trips: DataFrame) -> DataFrame:
    """Return each trip's great-circle distance, duration and speed, along with the stored placeholder distance."""
    trip_metrics = with_duration(trips).withColumn(
        "route_km", great_circle_km(ROUTE_START, ROUTE_END)
    )
    return trip_metrics.selectExpr(
        "trip_id",
        "route_km",
        "duration_seconds",
        "IF(duration_seconds > 0, route_km / (duration_seconds / 3600), NULL) AS speed_kmh",
        "distance_km AS placeholder_km",
    )


def trip_summary_cube(trips: DataFrame) -> DataFrame:
    """Compute trip counts and mean duration by start date, status and distance band, with ``all`` marking subtotals."""
    dimensions = {
        "start_date": "CAST(CAST(start_time AS DATE) AS STRING)",
        "status": f"IF(status IN {TRIP_DOMAINS['status']}, status, 'unknown')",
        "distance_band": f"""CASE WHEN distance_km IS NULL THEN 'unknown'
                                  WHEN distance_km < {SHORT_BELOW_KM} THEN 'short'
                                  WHEN distance_km < {MEDIUM_BELOW_KM} THEN 'medium'
                                  ELSE 'long' END""",
    }
    # Pre-aggregate at the finest grain because the cube expands each input row into eight.
    pre_aggregated = (
        with_duration(trips)
        .groupBy(
            *(
                F.expr(f"{expression} AS {name}")
                for name, expression in dimensions.items()
            )
        )
        .agg(
            F.expr("count(*) AS counted"),
            F.expr("count_if(duration_seconds >= 0) AS timed"),
            F.expr(
                "sum(duration_seconds) FILTER (WHERE duration_seconds >= 0) AS seconds"
            ),
        )
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        F.expr("sum(counted) AS trips"),
        F.expr("sum(timed) AS timed_trips"),
        F.expr("try_divide(sum(seconds), sum(timed)) AS mean_duration_seconds"),
    )
    return totals.fillna("all", list(dimensions))


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact nearest-rank duration percentiles for completed trips, per hour of the day."""
    durations = with_duration(
        trips.filter("status = 'completed' AND end_time > start_time")
    ).selectExpr(
        "hour(start_time) AS start_hour",
        "duration_seconds",
        "xxhash64(trip_id) AS tie_break",
    )
    counts_by_hour = dict(durations.groupBy("start_hour").count().collect())
    ordered = OrderedGroups.of(
        durations,
        ["start_hour"],
        ["duration_seconds", "tie_break"],
        sum(counts_by_hour.values()),
    )
    hourly_count_sql = f"array({', '.join(f'{counts_by_hour.get(hour, 0)}L' for hour in range(24))})[start_hour] AS trips"
    percentile_aggs = [
        f"max(duration_seconds) FILTER (WHERE rank = ({percentile} * trips + 99) DIV 100) AS p{percentile}_seconds"
        for percentile in PERCENTILES
    ]
    ranked = ordered.numbered("rank").rows.selectExpr("*", hourly_count_sql)
    return ranked.groupBy("start_hour", "trips").agg(*map(F.expr, percentile_aggs))


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each clock hour's peak concurrent trip count, measured at trip starts, and when it was first reached."""
    deltas = trips.filter("end_time > start_time").selectExpr(
        "stack(2, start_time, 1, end_time, -1) AS (moment, change)",
        "xxhash64(trip_id) AS tie_break",
    )
    # Ends sort before starts, so the running sum at a timestamp's last start is the full count for that timestamp.
    running_counts = (
        OrderedGroups.of(deltas, [], ["moment", "change", "tie_break"])
        .running_sum(active="change")
        .rows
    )
    return (
        running_counts.filter("change = 1")
        .groupBy(hour_start("moment").alias("hour_start"))
        .agg(
            F.expr("count(*) AS trips_started"),
            F.expr("max(active) AS peak_active"),
            F.expr("min(struct(-active, moment)).moment AS peak_at"),
        )
    )
