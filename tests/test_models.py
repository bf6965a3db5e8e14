"""Tests that evaluate models on holdout data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import at_minute, make_event, make_df, records, trip_id
from tripwright.functions.geo import EVENT_POINT, point_to_cell
from tripwright.models import (
    cancellation,
    demand,
    destinations,
    duration,
    unusual,
    zones,
)
from tripwright.operators.events import filter_located_events
from tripwright.queries import predictions
from tripwright.sources.datasets import load

HOLDOUT_START = datetime(2024, 1, 22)


@pytest.fixture(params=["small", "large"])
def data_dir(request, datasets):
    return datasets[request.param]


def test_duration_model_beats_median_baseline(spark, data_dir):
    trips_pdf = (
        duration.filter_usable_trips(load(spark, data_dir, "trips"))
        .select("start_time", "duration_seconds")
        .toPandas()
    )
    train_mask = trips_pdf.start_time < predictions.TRIPS_HELD_OUT_FROM
    result_pdf = predictions.predict_trip_duration(spark, data_dir).toPandas()
    assert len(result_pdf) == (~train_mask).sum()
    baseline_mae = (
        (result_pdf.actual_seconds - trips_pdf.duration_seconds[train_mask].median())
        .abs()
        .mean()
    )
    assert (
        result_pdf.actual_seconds - result_pdf.predicted_seconds
    ).abs().mean() < 0.5 * baseline_mae


def test_duration_predictions_do_not_depend_on_holdout_end_times(spark, datasets):
    trips_df = duration.filter_usable_trips(
        load(spark, datasets["awkward"], "trips")
    ).drop("duration_seconds")
    altered_end_time_expr = (
        "IF(start_time < '2024-01-22', end_time, start_time + INTERVAL 1 HOUR)"
    )
    altered_df = trips_df.withColumn("end_time", F.expr(altered_end_time_expr))
    original_predictions, altered_predictions = (
        [
            row["predicted_seconds"]
            for row in records(
                duration.predict_trip_duration(df, HOLDOUT_START), "trip_id"
            )
        ]
        for df in (trips_df, altered_df)
    )
    assert original_predictions == pytest.approx(altered_predictions)
    assert 60 <= min(original_predictions) <= max(original_predictions) <= 10_800


def test_cancellation_probabilities_meet_auc_and_calibration_thresholds(
    spark, data_dir
):
    events_pdf = pd.read_parquet(f"{data_dir}/staged_events.parquet")
    pickup_times = (
        events_pdf[events_pdf.checkpoint == "pickup"].groupby("trip_id").timestamp.min()
    )
    end_events_pdf = events_pdf[
        events_pdf.checkpoint.isin(["dropoff", "cancelled"])
        & events_pdf.trip_id.map(pickup_times).ge(HOLDOUT_START)
    ]
    result_pdf = predictions.predict_cancellation(spark, data_dir).toPandas()
    labels = (
        end_events_pdf.checkpoint.eq("cancelled").groupby(end_events_pdf.trip_id).any()
    )
    assert sorted(zip(result_pdf.trip_id, result_pdf.cancelled)) == sorted(
        labels.items()
    )
    num_positives = result_pdf.cancelled.sum()
    num_negatives = (~result_pdf.cancelled).sum()
    rank_sum = result_pdf.probability.rank()[result_pdf.cancelled].sum()
    roc_auc = (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
    assert roc_auc >= 0.58
    assert result_pdf.probability.mean() == pytest.approx(
        result_pdf.cancelled.mean(), abs=0.06
    )


def test_cancellation_probabilities_do_not_depend_on_holdout_labels(spark):
    def predict_probabilities(holdout_outcome):
        rows = []
        for n in range(90):
            rider = "stranger" if n == 89 else f"rider-{n % 3}"
            outcome = (
                holdout_outcome if n >= 60 else "cancelled" if n % 3 == 0 else "dropoff"
            )
            rows += [
                make_event(2 * n, n, rider_id=rider, location_lat=float("nan")),
                make_event(2 * n + 1, n, outcome),
            ]
        result_df = cancellation.predict_cancellation(
            make_df(spark, rows), at_minute(120)
        )
        return [row["probability"] for row in records(result_df, "trip_id")]

    probabilities = predict_probabilities("dropoff")
    assert 0 < probabilities[1] < probabilities[-1] < probabilities[0] < 1
    assert predict_probabilities("cancelled") == pytest.approx(probabilities)


def test_zones_are_compact_and_pickups_are_assigned_to_nearest_centre(spark, data_dir):
    pickups_df = filter_located_events(
        load(spark, data_dir, "staged_events"), "pickup"
    ).select("event_id", *EVENT_POINT)
    result_pdf = pickups_df.join(
        predictions.cluster_pickup_zones(spark, data_dir), "event_id", "left"
    ).toPandas()
    centres_pdf = result_pdf[["zone", "centre_lat", "centre_lon"]].drop_duplicates()
    assert centres_pdf.zone.is_unique
    assert centres_pdf.zone.between(0, 39).all()
    assert result_pdf.distance_km.median() <= 5
    assert (result_pdf.distance_km <= 20).mean() >= 0.95

    lat, lon = np.radians(result_pdf[list(EVENT_POINT)].to_numpy().T[:, :, None])
    centre_lat, centre_lon = np.radians(
        centres_pdf[["centre_lat", "centre_lon"]].to_numpy().T
    )
    sin_half_dlat = np.sin((lat - centre_lat) / 2)
    sin_half_dlon = np.sin((lon - centre_lon) / 2)
    haversine = sin_half_dlat**2 + np.cos(lat) * np.cos(centre_lat) * sin_half_dlon**2
    assert np.allclose(
        result_pdf.distance_km,
        12742 * np.arcsin(np.sqrt(haversine.min(axis=1))),
        rtol=0,
        atol=1e-3,
    )


def test_zones_cover_all_dispersed_clusters_despite_outliers(spark):
    rng = np.random.default_rng(0)
    true_centres = np.repeat(
        rng.uniform((-50, -170), (50, 170), (30, 2)), [1500] * 15 + [200] * 15, axis=0
    )
    points = np.vstack(
        [
            true_centres + rng.laplace(0, 0.027, true_centres.shape),
            rng.uniform((-90, -180), (90, 180), (900, 2)),
        ]
    )
    rows = [
        make_event(n, n, location_lat=lat, location_lon=lon)
        for n, (lat, lon) in enumerate(points)
    ]
    result_pdf = zones.cluster_pickup_zones(make_df(spark, rows)).toPandas()
    assert result_pdf.distance_km.median() <= 5
    assert (result_pdf.distance_km <= 20).mean() >= 0.95
    assert result_pdf.distance_km[result_pdf.event_id < len(true_centres)].max() < 60


def test_single_zone_spans_antimeridian_and_ignores_outlier(spark):
    cluster_events = [
        make_event(n, n, location_lat=0.0, location_lon=lon)
        for n, lon in enumerate([179.99, -179.99] * 5)
    ]
    *inliers, outlier = records(
        zones.cluster_pickup_zones(
            make_df(spark, [*cluster_events, make_event(99, 99)]), zones=1
        ),
        "event_id",
    )
    assert [row["distance_km"] for row in inliers] == pytest.approx(
        [1.112] * 10, abs=0.01
    )
    assert outlier["distance_km"] > 10_000


@pytest.mark.parametrize(("dataset", "allowed"), [("small", 1.0), ("large", 0.75)])
def test_forecast_beats_per_area_hourly_mean_baseline(
    spark, datasets, dataset, allowed
):
    result_pdf = predictions.forecast_hourly_pickups(
        spark, datasets[dataset]
    ).toPandas()
    by_area = result_pdf.groupby(["area_lat", "area_lon"])
    assert set(by_area.hour_start.nunique()) == set(by_area.size()) == {168}
    assert (result_pdf.forecast >= 0).all()

    events_pdf = pd.read_parquet(f"{datasets[dataset]}/staged_events.parquet")
    pickups_pdf = events_pdf.query(
        "checkpoint == 'pickup' and abs(location_lat) <= 90 and abs(location_lon) <= 180"
    )
    keys = list(
        zip(
            pickups_pdf.location_lat // 1,
            pickups_pdf.location_lon // 1,
            pickups_pdf.timestamp.dt.floor("h"),
        )
    )
    hourly_counts = Counter(keys)
    train_counts = Counter(
        key[:2] for key in keys if at_minute(0) <= key[2] < HOLDOUT_START
    )
    assert set(by_area.groups) == {
        area for area, count in train_counts.items() if count >= 21
    }
    assert result_pdf.actual.tolist() == [
        hourly_counts[key]
        for key in zip(result_pdf.area_lat, result_pdf.area_lon, result_pdf.hour_start)
    ]
    hourly_mean = np.array(
        [
            train_counts[area] / 504
            for area in zip(result_pdf.area_lat, result_pdf.area_lon)
        ]
    )
    assert ((result_pdf.actual - result_pdf.forecast) ** 2).sum() <= allowed * (
        (result_pdf.actual - hourly_mean) ** 2
    ).sum()


def test_forecast_learns_per_area_seasonality_from_training_window_only(spark):
    def make_pickups(lat, hour, days):
        return [
            make_event(
                1, 1, timestamp=at_minute(1440 * day + 60 * hour), location_lat=lat
            )
            for day in days
            for _ in range(9)
        ]

    morning_pickups = make_pickups(1.5, 8, range(-3, 21))
    evening_pickups = make_pickups(2.5, 20, range(21))
    rows = (
        morning_pickups
        + evening_pickups
        + make_pickups(1.5, 3, [21])
        + make_pickups(3.5, 0, [0, 1])
    )
    result_pdf = demand.forecast_hourly_pickups(
        make_df(spark, rows), HOLDOUT_START
    ).toPandas()
    assert result_pdf.groupby("area_lat").forecast.sum().to_dict() == pytest.approx(
        {1: 63, 2: 63}
    )
    assert {
        (row.area_lat, row.hour_start.hour)
        for row in result_pdf[result_pdf.forecast > 5].itertuples()
    } == {(1, 8), (2, 20)}
    assert result_pdf[result_pdf.actual > 0].hour_start.tolist() == [
        datetime(2024, 1, 22, 3)
    ]


def test_destination_suggestions_meet_minimum_holdout_hit_rate(spark, data_dir):
    suggestions_by_rider = defaultdict(list)
    for row in records(predictions.suggest_destinations(spark, data_dir)):
        suggestions_by_rider[row["rider_id"]].append((row["cell_lat"], row["cell_lon"]))
    dropoffs = filter_located_events(load(spark, data_dir, "staged_events"), "dropoff")
    dropoffs = records(
        dropoffs.select("rider_id", "timestamp", *point_to_cell(EVENT_POINT))
    )
    assert suggestions_by_rider.keys() == {
        row["rider_id"] for row in dropoffs if row["timestamp"] < HOLDOUT_START
    }
    assert all(
        len(cells) == len(set(cells)) == 3 for cells in suggestions_by_rider.values()
    )
    holdout_dropoffs = [
        row
        for row in dropoffs
        if row["timestamp"] >= HOLDOUT_START and row["rider_id"] in suggestions_by_rider
    ]
    assert (
        np.mean(
            [
                (row["cell_lat"], row["cell_lon"])
                in suggestions_by_rider[row["rider_id"]]
                for row in holdout_dropoffs
            ]
        )
        >= 0.35
    )


def test_destination_suggestions_fall_back_to_area_then_global_popularity(spark):
    visits = [
        ("new", 1.005),
        ("neighbour", 1.015),
        *[("far", 50.005)] * 3,
        ("far", 50.015),
    ]
    rows = [
        make_event(1, 1, "dropoff", rider_id=rider, location_lat=lat)
        for rider, lat in visits
    ]
    suggestions = records(
        destinations.suggest_destinations(make_df(spark, rows)).where(
            "rider_id = 'new'"
        ),
        "position",
    )
    assert [(row["position"], row["cell_lat"]) for row in suggestions] == [
        (1, 100),
        (2, 101),
        (3, 5000),
    ]


def test_injected_anomalies_get_highest_scores(spark):
    def make_trip_events(trip_number, minutes=20, lat=10.55, **overrides):
        location = {"location_lat": 10.5, "location_lon": 10.5}
        return [
            make_event(
                2 * trip_number,
                trip_number,
                timestamp=at_minute(trip_number),
                **location,
            ),
            make_event(
                2 * trip_number + 1,
                trip_number,
                "dropoff",
                timestamp=at_minute(trip_number + minutes),
                **location,
                **overrides,
            )
            | {"location_lat": lat},
        ]

    rows = [
        row
        for trip_number in range(300)
        for row in make_trip_events(trip_number, 15 + trip_number % 10)
    ]
    rows += (
        make_trip_events(301, minutes=0.05)
        + make_trip_events(302, lat=60.0)
        + make_trip_events(303, lat=999.0)
        + make_trip_events(304, driver_id="driver-2")
    )
    scored_trips = records(
        unusual.score_unusual_trips(make_df(spark, rows), threshold=6), "score"
    )
    assert len(scored_trips) == 304
    flagged = {
        row["trip_id"]: row["main_reason"] for row in scored_trips if row["is_unusual"]
    }
    injected_anomalies = {
        301: "duration",
        302: "route_length",
        303: "area",
        304: "identity",
    }
    assert flagged == {
        trip_id(trip_number): reason
        for trip_number, reason in injected_anomalies.items()
    }


@pytest.mark.parametrize("dataset", ["awkward", "small"])
def test_anomaly_scores_are_finite_and_few_trips_are_flagged(spark, datasets, dataset):
    result_pdf = predictions.score_unusual_trips(spark, datasets[dataset]).toPandas()
    assert result_pdf.trip_id.is_unique
    assert result_pdf.score.between(0, 200).all()
    assert result_pdf.is_unusual.mean() < 0.05
