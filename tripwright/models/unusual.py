"""Detect anomalous trips that may indicate fraud or a faulty device.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012). The method is unsupervised and
non-parametric, and each score is reported with the feature that contributed most.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.geo import (
    EVENT_POINT,
    Point,
    point_to_cell,
    great_circle_km,
    has_valid_coordinates,
)
from tripwright.functions.ids import canonical_trip_id
from tripwright.functions.times import seconds_between
from tripwright.schemas import EVENT_DOMAINS
from tripwright.sources.scratch import materialize

# Minimum score to flag a trip: roughly the natural log of how much rarer it is than the most typical trip.
ANOMALY_THRESHOLD = 15.0


def _log_bin_sql(column: str) -> str:
    """Build SQL for log-scale binning, with two bins per doubling. A few thousand bins cover any double."""
    return f"floor(2 * log2(1 + {column}))"


# Binning expression per feature. A null bin means that the feature does not apply, and adds nothing to the score.
_FEATURES = {
    "start_hour": "hour(start_time)",
    "duration": _log_bin_sql("duration_seconds"),
    "route_length": _log_bin_sql("route_km"),
    "speed": _log_bin_sql("speed_kmh"),
    "area": "IF(off_globe, -1, (area_lat + 90) * 361 + area_lon + 180)",
    "event_pattern": "least(events, 9) * 100 + first_step * 10 + last_step",
    "identity": "CAST(malformed_id AS INT) * 100 + CAST(several_riders AS INT) * 10 + CAST(several_drivers AS INT)",
}


def build_trip_profiles(events: DataFrame) -> DataFrame:
    """Aggregate events into one row of metrics per trip. Malformed trip ids are grouped by their raw value."""
    step = (
        f"coalesce(array_position(array{EVENT_DOMAINS['checkpoint']}, checkpoint), 0)"
    )
    event_struct = f"struct(timestamp, event_id, location_lat AS lat, location_lon AS lon, {step} AS step)"
    keyed = events.withColumns(
        {
            "canonical": canonical_trip_id(),
            "on_globe": has_valid_coordinates(EVENT_POINT),
        }
    )
    trips = keyed.groupBy(F.expr("coalesce(canonical, trip_id) AS trip_id")).agg(
        F.expr("count(*) AS events"),
        F.expr(f"min({event_struct}) AS opening"),
        F.expr(f"max({event_struct}) AS closing"),
        F.expr("max(checkpoint <=> 'dropoff') AND count(*) > 1 AS driven"),
        F.expr("NOT min(on_globe) AS off_globe"),
        F.expr("max(canonical IS NULL) AS malformed_id"),
        F.expr("min(rider_id) != max(rider_id) AS several_riders"),
        F.expr("min(driver_id) != max(driver_id) AS several_drivers"),
    )
    start_point = Point.inside("opening")
    end_point = Point.inside("closing")
    duration = seconds_between("opening.timestamp", "closing.timestamp")
    with_metrics = trips.select(
        "*",
        *point_to_cell(start_point, "area", 1),
        F.when(F.expr("events > 1"), duration).alias("duration_seconds"),
        F.when(F.expr("driven"), great_circle_km(start_point, end_point)).alias(
            "route_km"
        ),
    )
    return with_metrics.selectExpr(
        "* EXCEPT (opening, closing, driven)",
        "opening.timestamp AS start_time",
        "opening.step AS first_step",
        "closing.step AS last_step",
        "try_divide(route_km * 3600, duration_seconds) AS speed_kmh",
    )


@dataclass(frozen=True)
class NormalTrips:
    """Baseline for anomaly scoring: a histogram of trip counts per feature, and each histogram's peak count."""

    histograms: DataFrame
    peaks: dict[str, int]

    @classmethod
    def fit(cls, profiles: DataFrame) -> "NormalTrips":
        """Fit on :func:`build_trip_profiles` output."""
        stack_args = ", ".join(
            f"'{feature}', CAST({bin_sql} AS BIGINT)"
            for feature, bin_sql in _FEATURES.items()
        )
        binned = profiles.selectExpr(
            f"stack({len(_FEATURES)}, {stack_args}) AS (aspect, bin)"
        ).filter("bin IS NOT NULL")
        histograms = materialize(
            binned.groupBy("aspect", "bin").agg(F.expr("count(*) AS trips"))
        )
        return cls(
            histograms, dict(histograms.groupBy("aspect").max("trips").collect())
        )

    def score(
        self, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Add ``score``, ``main_reason`` and ``is_unusual``. A trip in the peak bin of every feature scores 0."""
        scored = reduce(self._with_surprise, _FEATURES, profiles)
        feature_scores = ", ".join(
            f"struct({feature}_surprise AS surprise, '{feature}' AS aspect)"
            for feature in _FEATURES
        )
        total_score = " + ".join(f"{feature}_surprise" for feature in _FEATURES)
        return scored.selectExpr(
            *profiles.columns,
            f"{total_score} AS score",
            f"greatest({feature_scores}).aspect AS main_reason",
            f"{total_score} >= {threshold}D AS is_unusual",
        )

    def _with_surprise(self, profiles: DataFrame, feature: str) -> DataFrame:
        """Add ``<feature>_surprise``, the smoothed log ratio of the peak bin count to the trip's bin count."""
        histogram = self.histograms.filter(f"aspect = '{feature}'")
        bin_sql = _FEATURES[feature]
        log_ratio = f"ln({self.peaks.get(feature, 0) + 1} / (coalesce(trips, 0) + 1))"
        # Safe to broadcast: no feature has more bins than there are whole-degree areas.
        with_counts = profiles.join(
            F.broadcast(histogram), F.expr(f"bin = {bin_sql}"), "left"
        )
        return with_counts.selectExpr(
            *profiles.columns,
            f"IF(({bin_sql}) IS NULL, 0, {log_ratio}) AS {feature}_surprise",
        )


def score_unusual_trips(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Fit a baseline on all trips and score each trip against it."""
    profiles = materialize(build_trip_profiles(events))
    scored = NormalTrips.fit(profiles).score(profiles, threshold)
    metric_columns = [
        "start_time",
        "events",
        "duration_seconds",
        "route_km",
        "speed_kmh",
    ]
    return scored.select(
        "trip_id", *metric_columns, "score", "main_reason", "is_unusual"
    )
