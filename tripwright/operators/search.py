"""Trip search by earliest start time, latest end time and distance in whole kilometres, with a row limit."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.times import time_literal

DEFAULT_LIMIT = 10
RESULT_ORDER = ("start_time", "trip_id")


def filter_started_from(trips: DataFrame, start_time: str | datetime) -> DataFrame:
    """Return trips that start at or after ``start_time``, pruning partitions on ``start_date`` if present."""
    lower_bound = time_literal(start_time)
    if "start_date" in trips.columns:
        trips = trips.filter(F.col("start_date") >= lower_bound.cast("date"))
    return trips.filter(F.col("start_time") >= lower_bound)


def filter_ended_by(trips: DataFrame, end_time: str | datetime) -> DataFrame:
    """Return trips that end at or before ``end_time``. Trips with a null end time are excluded.

    ``start_date`` partitions cannot be pruned here, because clock skew can put a trip's end before its start.
    """
    return trips.filter(F.col("end_time") <= time_literal(end_time))


def filter_rounded_distance(trips: DataFrame, distance_eq: float) -> DataFrame:
    """Return trips whose distance, rounded half-to-even to whole kilometres, equals ``distance_eq``."""
    return trips.filter(F.rint("distance_km") == float(distance_eq))


def limit_trips(trips: DataFrame, n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Return the first ``n`` trips by start time, then id. Zero or ``None`` disables the limit."""
    if not n:
        return trips
    if n < 0:
        raise ValueError(f"the number of trips must not be negative, got {n}")
    return trips.orderBy(*RESULT_ORDER).limit(n)


def search_trips(
    trips: DataFrame,
    start_time: str | datetime | None = None,
    end_time: str | datetime | None = None,
    distance_eq: float | None = None,
    number_of_trips: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return up to ``number_of_trips`` trips that fall entirely within the time range and match the distance.

    ``None``, an empty string or zero disables the corresponding filter or limit. An unparseable time bound or a
    negative limit raises ``ValueError`` before any data is read.
    """
    if start_time:
        trips = filter_started_from(trips, start_time)
    if end_time:
        trips = filter_ended_by(trips, end_time)
    if distance_eq:
        trips = filter_rounded_distance(trips, distance_eq)
    return limit_trips(trips.drop("start_date"), number_of_trips)


class TripSearch(NamedTuple):
    """Arguments for a deferred :func:`search_trips` call."""

    start_time: str | datetime | None = None
    end_time: str | datetime | None = None
    distance_eq: float | None = None
    number_of_trips: int | None = DEFAULT_LIMIT

    def apply(self, trips: DataFrame) -> DataFrame:
        """Run the search."""
        return search_trips(trips, *self)
