"""Predict a trip's cancellation probability from features available at pickup."""

from dataclasses import dataclass
from datetime import datetime
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.addresses import address_key
from tripwright.functions.times import time_literal
from tripwright.functions.trips import first_event
from tripwright.operators.keyed import skew_safe_join
from tripwright.sources.scratch import materialize

# Pickup features to target-encode, mapped to their SQL expressions.
_CATEGORICAL_FEATURES = {
    "hour": "hour(pickup_time)",
    "area": "floor(location_lat), floor(location_lon)",
    "address": "address",
    "rider": "rider_id",
    "driver": "driver_id",
}
# Smoothing strength: the base rate carries the weight of this many trips in each category.
PRIOR_TRIPS = 20


def get_ended_trips(events: DataFrame) -> DataFrame:
    """Return the first pickup of each dropped-off or cancelled trip, with a ``cancelled`` flag."""
    trips = events.groupBy("trip_id").agg(
        first_event(
            "pickup", "rider_id", "driver_id", "location_lat", "location_lon", "address"
        ).alias("pickup"),
        F.expr(
            "max(checkpoint = 'cancelled') FILTER (WHERE checkpoint IN ('dropoff', 'cancelled')) AS cancelled"
        ),
    )
    ended = trips.filter("pickup IS NOT NULL AND cancelled IS NOT NULL").select(
        "trip_id", "pickup.*", "cancelled"
    )
    return ended.withColumnRenamed("timestamp", "pickup_time").withColumn(
        "address", address_key()
    )


def _with_training_counts(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add the training set's trip and cancellation counts for each categorical feature value."""
    for name, expr in _CATEGORICAL_FEATURES.items():
        counts = history.filter(f"trait = '{name}'").selectExpr(
            f"value AS {name}_value",
            f"trips AS {name}_trips",
            f"cancellations AS {name}_cancellations",
        )
        trips = skew_safe_join(
            trips.selectExpr("*", f"xxhash64({expr}) AS {name}_value"),
            counts,
            [f"{name}_value"],
        )
    return trips


def _log_odds_sql(base_rate: float, leave_own_out: bool) -> list[str]:
    """Build SQL for each feature's smoothed cancellation log-odds. Train with leave-one-out to avoid target leakage."""
    own_trip, own_cancellation = (
        ("1", "CAST(cancelled AS INT)") if leave_own_out else ("0", "0")
    )
    features = []
    for name in _CATEGORICAL_FEATURES:
        positives = f"(coalesce({name}_cancellations, 0) - {own_cancellation} + {PRIOR_TRIPS * base_rate}D)"
        features.append(
            f"ln({positives} / (coalesce({name}_trips, 0) - {own_trip} + {PRIOR_TRIPS} - {positives}))"
        )
    return features


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on the past cancellation rates of a pickup's hour, area, address, rider and driver."""

    history: DataFrame
    base_rate: float
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, trips: DataFrame) -> "CancellationModel":
        """Fit on :func:`get_ended_trips` output. Fall back to the smoothed base rate if either class is missing."""
        stack_args = ", ".join(
            f"'{name}', xxhash64({expr})"
            for name, expr in _CATEGORICAL_FEATURES.items()
        )
        history = materialize(
            trips.selectExpr(
                "cancelled",
                f"stack({len(_CATEGORICAL_FEATURES)}, {stack_args}) AS (trait, value)",
            )
            .groupBy("trait", "value")
            .agg(
                F.expr("count(*) AS trips"),
                F.expr("count_if(cancelled) AS cancellations"),
            )
        )
        total, cancellations = trips.selectExpr(
            "count(*)", "count_if(cancelled)"
        ).first()
        base_rate = (cancellations + 1) / (total + 2)
        if cancellations in (0, total):
            return cls(
                history,
                base_rate,
                log(base_rate / (1 - base_rate)),
                [0.0] * len(_CATEGORICAL_FEATURES),
            )

        features = f"array({', '.join(_log_odds_sql(base_rate, leave_own_out=True))}) AS features"
        examples = materialize(
            _with_training_counts(trips, history).selectExpr(
                "CAST(cancelled AS DOUBLE) AS label", features
            )
        )
        vectors = examples.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
        return cls(
            history, base_rate, model.intercept, model.coefficients.toArray().tolist()
        )

    def predict(self, pickups: DataFrame) -> DataFrame:
        """Add the ``probability`` of cancellation. Unseen categories are encoded with the base rate."""
        features = _log_odds_sql(self.base_rate, leave_own_out=False)
        terms = " + ".join(
            f"{weight}D * {feature}"
            for weight, feature in zip(self.weights, features, strict=True)
        )
        probability = f"1 / (1 + exp(-({self.intercept}D + {terms}))) AS probability"
        return _with_training_counts(pickups, self.history).selectExpr(
            *pickups.columns, probability
        )


def predict_cancellation(events: DataFrame, train_before: str | datetime) -> DataFrame:
    """Fit on trips picked up before ``train_before``, and return outcomes and predicted probabilities for the rest."""
    trips = materialize(get_ended_trips(events))
    is_training = F.col("pickup_time") < time_literal(train_before)
    predictions = CancellationModel.fit(trips.filter(is_training)).predict(
        trips.filter(~is_training)
    )
    return predictions.select("trip_id", "pickup_time", "cancelled", "probability")
