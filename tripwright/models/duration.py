"""Predict trip duration from route endpoints and start time."""

from dataclasses import dataclass
from datetime import datetime
from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.analytics.trips import with_duration
from tripwright.functions.geo import (
    ROUTE_END,
    ROUTE_START,
    point_to_cell,
    great_circle_km,
    has_valid_coordinates,
)
from tripwright.functions.times import time_literal

SHORTEST_SECONDS, LONGEST_SECONDS = 60, 10_800
# Longer distances come from bad coordinates and carry no information about the duration.
MAX_PLAUSIBLE_KM = 40
# Smoothing strength: an area with this many trips has its offset shrunk by half.
AREA_PRIOR_TRIPS = 5

_TIME_OF_DAY_ANGLE = "2 * pi() * (hour(start_time) * 60 + minute(start_time)) / 1440"
_FEATURES = [
    f"CAST(km > {MAX_PLAUSIBLE_KM} AS DOUBLE)",
    *(f"IF(km > {MAX_PLAUSIBLE_KM}, 0, pow(log1p(km), {power}))" for power in (1, 2)),
    "CAST(weekday(start_time) >= 5 AS DOUBLE)",
    *(
        f"{trig_fn}({harmonic} * {_TIME_OF_DAY_ANGLE})"
        for harmonic in (1, 2, 3, 4)
        for trig_fn in ("sin", "cos")
    ),
]


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and keep trips with a plausible duration and valid route endpoints."""
    located_trips = with_duration(
        trips.filter(has_valid_coordinates(ROUTE_START, ROUTE_END))
    )
    return located_trips.filter(
        f"duration_seconds >= {SHORTEST_SECONDS} AND duration_seconds <= {LONGEST_SECONDS}"
    )


def _with_route_features(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*",
        great_circle_km(ROUTE_START, ROUTE_END).alias("km"),
        *point_to_cell(ROUTE_START, "area", 1),
    )


@dataclass(frozen=True)
class DurationModel:
    """A regression of log duration on distance and time of day, with a residual offset per whole-degree area."""

    formula: str
    area_offsets: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit on :func:`filter_usable_trips` output. If empty, use the geometric mean of the duration limits."""
        training = _with_route_features(trips).selectExpr(
            "*", "ln(duration_seconds) AS label"
        )
        formula = f"{log(SHORTEST_SECONDS * LONGEST_SECONDS) / 2}D"
        if not training.isEmpty():
            features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
            examples = training.select("label", features.alias("features"))
            model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
            terms = (
                f"{weight}D * {feature}"
                for weight, feature in zip(model.coefficients, _FEATURES, strict=True)
            )
            formula = " + ".join([f"{model.intercept}D", *terms])
        offset = F.expr(
            f"sum(label - ({formula})) / (count(*) + {AREA_PRIOR_TRIPS}) AS area_offset"
        )
        return cls(formula, training.groupBy("area_lat", "area_lon").agg(offset))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to trips with valid route endpoints. Only ``route`` and ``start_time`` are used."""
        # Safe to broadcast: there are at most 181 x 361 areas.
        with_offsets = _with_route_features(trips).join(
            F.broadcast(self.area_offsets), ["area_lat", "area_lon"], "left"
        )
        seconds = f"exp({self.formula} + coalesce(area_offset, 0))"
        return with_offsets.selectExpr(
            *trips.columns,
            f"least({LONGEST_SECONDS}, greatest({SHORTEST_SECONDS}, {seconds})) AS predicted_seconds",
        )


def predict_trip_duration(trips: DataFrame, train_before: str | datetime) -> DataFrame:
    """Fit on trips that start before ``train_before``, and return actual and predicted durations for the rest."""
    usable_trips = filter_usable_trips(trips)
    is_training = F.col("start_time") < time_literal(train_before)
    predictions = DurationModel.fit(usable_trips.filter(is_training)).predict(
        usable_trips.filter(~is_training)
    )
    return predictions.selectExpr(
        "trip_id", "duration_seconds AS actual_seconds", "predicted_seconds"
    )
