"""Model queries. Supervised models use a time-based train/holdout split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.times import time_literal
from tripwright.models import (
    cancellation,
    demand,
    destinations,
    duration,
    unusual,
    zones,
)
from tripwright.queries.shared import history, load_staged_events
from tripwright.sources.datasets import load

# Start dates of the holdout periods for stored trips and staged events.
TRIPS_HELD_OUT_FROM = "2024-01-15"
EVENTS_HELD_OUT_FROM = "2024-01-22"


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each holdout trip."""
    return duration.predict_trip_duration(
        load(spark, data_dir, "trips"), TRIPS_HELD_OUT_FROM
    )


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout trip's cancellation label and predicted probability at pickup time."""
    return cancellation.predict_cancellation(
        load_staged_events(spark, data_dir), EVENTS_HELD_OUT_FROM
    )


def cluster_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged pickups into at most 40 service zones and assign each pickup to the nearest one."""
    return zones.cluster_pickup_zones(load_staged_events(spark, data_dir))


def forecast_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast pickup counts per area and hour for the holdout week."""
    return demand.forecast_hourly_pickups(
        load_staged_events(spark, data_dir), EVENTS_HELD_OUT_FROM
    )


def suggest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's three most likely destinations, using only events before the holdout week."""
    train_df = load_staged_events(spark, data_dir).filter(
        F.col("timestamp") < time_literal(EVENTS_HELD_OUT_FROM)
    )
    return destinations.suggest_destinations(train_df)


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each trip in the full event history."""
    return unusual.score_unusual_trips(history(spark, data_dir))
