"""Sketch-based approximate queries, each with the exact SQL used to check its accuracy."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.analytics import estimates
from tripwright.queries.shared import seconds_between_sql, load_staged_events
from tripwright.sources.datasets import load


def approx_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders, drivers and trips per day, week and month over the full event history."""
    return estimates.approx_active_people(
        load_staged_events(spark, data_dir).union(
            load(spark, data_dir, "archived_events")
        )
    )


EXACT_ACTIVE_PEOPLE_SQL = """
SELECT grain, date_trunc(grain, timestamp)::DATE AS period_start, count(DISTINCT rider_id) AS riders,
    count(DISTINCT driver_id) AS drivers, count(DISTINCT trip_id) AS trips
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (FROM staged_events UNION ALL FROM archived_events))
GROUP BY ALL
"""


def approx_completion_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time between the first and second events of staged trips, by start date."""
    return estimates.approx_completion_wait(load_staged_events(spark, data_dir))


COMPLETION_WAITS_SQL = f"""
SELECT coalesce(day, 'all') AS start_date, list(wait ORDER BY wait) AS waits
FROM (
    SELECT strftime(times[1], '%Y-%m-%d') AS day, {seconds_between_sql("times[1]", "times[2]")} AS wait
    FROM (SELECT list(timestamp ORDER BY timestamp) AS times FROM staged_events GROUP BY trip_id HAVING count(*) > 1)
) GROUP BY ROLLUP (day) HAVING count(*) > 0
"""


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for roughly 0.5% or more of staged pickups."""
    return estimates.approx_frequent_addresses(load_staged_events(spark, data_dir))


PICKUPS_PER_ADDRESS_SQL = """
SELECT normalised AS address, count(*) AS pickups
FROM (
    SELECT trim(regexp_replace(translate(replace(replace(address, chr(10), ', '), chr(13), ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' ') AS normalised
    FROM staged_events WHERE checkpoint = 'pickup'
) WHERE normalised != '' GROUP BY normalised
"""
