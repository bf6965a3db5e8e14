"""Cluster pickups into service zones.

Standard k-means squares distances, so it wastes centres on outliers such as positions in the ocean. Here pickups
beyond ``MAX_DISTANCE_KM`` are excluded from centre updates, so centres follow demand. They are initialised as in
k-means|| (Bahmani et al., 2012) and refined until convergence. Every step uses all pickups.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripwright.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    EVENT_POINT,
    Point,
    cartesian_km,
    great_circle_km,
)
from tripwright.operators.events import filter_located_events
from tripwright.sources.scratch import materialize

MAX_ZONES = 40
MAX_DISTANCE_KM = 50
# Pickups are pre-aggregated into 3D grid cells of this size, so fitting cost is independent of their density.
GRID_CELL_KM = 0.5
SEEDING_PASSES, CANDIDATES_PER_ZONE = 3, 8
CONVERGENCE_TOLERANCE_KM = 0.1


def _aggregate_points(points: DataFrame, *keys: str) -> DataFrame:
    means = [F.expr(f"sum({axis} * weight) / sum(weight) AS {axis}") for axis in AXES]
    return points.groupBy(*map(F.expr, keys)).agg(
        *means, F.expr("sum(weight) AS weight")
    )


def _grid_keys_sql(cell_size_km: float) -> list[str]:
    return [f"floor({axis} / {cell_size_km}D) AS cube_{axis}" for axis in AXES]


def _project_to_surface(points: np.ndarray) -> np.ndarray:
    return points * (EARTH_RADIUS_KM / np.linalg.norm(points, axis=1, keepdims=True))


def _with_nearest_candidate(cells: DataFrame, candidates: list[Row]) -> DataFrame:
    """Add each cell's nearest ``candidate`` in range, if any, and distance (``way``) capped at ``MAX_DISTANCE_KM``."""
    coords_json = json.dumps(
        [[candidate[axis] for axis in AXES] for candidate in candidates]
    )
    lookup = cells.sparkSession.sql(
        f"SELECT posexplode(from_json('{coords_json}', 'array<array<double>>')) AS (number, at)"
    )
    for index, axis in enumerate(AXES):
        grid_key = f"floor(at[{index}] / {MAX_DISTANCE_KM}D)"
        lookup = lookup.selectExpr(
            "*", f"explode(sequence({grid_key} - 1, {grid_key} + 1)) AS cube_{axis}"
        )
    neighbours = cells.selectExpr("*", *_grid_keys_sql(MAX_DISTANCE_KM)).join(
        F.broadcast(lookup), [f"cube_{axis}" for axis in AXES], "left"
    )
    squared_distance = " + ".join(
        f"pow({axis} - at[{index}], 2)" for index, axis in enumerate(AXES)
    )
    aggregates = [
        f"least(min(km), {MAX_DISTANCE_KM}D) AS way",
        f"min_by(number, km) FILTER (WHERE km < {MAX_DISTANCE_KM}) AS candidate",
    ]
    return (
        neighbours.selectExpr("*", f"sqrt({squared_distance}) AS km")
        .groupBy(*cells.columns)
        .agg(*map(F.expr, aggregates))
    )


def _sample_weighted_candidates(cells: DataFrame, zones: int) -> np.ndarray:
    """Sample candidate centres, and return the centroid and total weight of the pickups assigned to each.

    Each pass samples from all cells, weighted by pickup count times capped distance to the nearest existing candidate.
    """
    cells = cells.select(*AXES, "weight")
    candidates = []
    for pass_index in range(SEEDING_PASSES):
        uniform = f"(shiftrightunsigned(xxhash64({pass_index}, floor(x * 8), floor(y * 8), floor(z * 8)), 12) + 0.5D)"
        sampling_key = F.expr(f"-ln({uniform} / {2**52}D) / (weight * way)")
        eligible = _with_nearest_candidate(cells, candidates).filter("way > 0")
        candidates += (
            eligible.orderBy(sampling_key).limit(CANDIDATES_PER_ZONE * zones).collect()
        )
    centroids = _aggregate_points(
        _with_nearest_candidate(cells, candidates).filter("candidate IS NOT NULL"),
        "candidate",
    )
    return np.array(sorted(centroids.collect())).reshape(-1, 5)[:, 1:]


def _init_centres(candidates: np.ndarray, zones: int) -> np.ndarray:
    """Greedily select the candidates that most reduce the total weighted distance to the nearest centre."""
    points = candidates[:, :3]
    weights = candidates[:, 3]
    pairwise_distances = np.linalg.norm(points[:, None] - points[None, :], axis=2)
    min_distances = np.full(len(points), float(MAX_DISTANCE_KM))
    selected = []
    for _ in range(min(zones, len(points))):
        selected.append(
            int(np.argmax(np.maximum(min_distances - pairwise_distances, 0) @ weights))
        )
        min_distances = np.minimum(min_distances, pairwise_distances[selected[-1]])
    return _project_to_surface(points[selected])


@dataclass(frozen=True)
class ZoneModel:
    """The zone centres, as rows of ``x``, ``y`` and ``z`` in kilometres from the Earth's centre."""

    centres: np.ndarray

    @classmethod
    def fit(cls, pickups: DataFrame, zones: int = MAX_ZONES) -> "ZoneModel":
        """Fit at most ``zones`` centres on events with valid coordinates."""
        points = pickups.select(*cartesian_km(EVENT_POINT), F.expr("1 AS weight"))
        cells = materialize(_aggregate_points(points, *_grid_keys_sql(GRID_CELL_KM)))
        centres = _init_centres(_sample_weighted_candidates(cells, zones), zones)
        max_shift_km = np.inf
        while len(centres) and max_shift_km > CONVERGENCE_TOLERANCE_KM:
            inliers = (
                cls(centres)
                ._nearest(cells)
                .filter(f"squared_km <= {MAX_DISTANCE_KM**2}")
            )
            means = centres.copy()
            for zone, *mean, _weight in _aggregate_points(inliers, "zone").collect():
                means[zone] = mean
            max_shift_km = np.linalg.norm(
                _project_to_surface(means) - centres, axis=1
            ).max()
            centres = _project_to_surface(means)
        return cls(centres)

    def assign(self, pickups: DataFrame) -> DataFrame:
        """Add each event's nearest ``zone``, that zone's centre and the ``distance_km`` to it."""
        x, y, z = self.centres.T
        centre_coords = {
            "centre_lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
            "centre_lon": np.degrees(np.arctan2(y, x)),
        }
        assigned = self._nearest(
            pickups.select("*", *cartesian_km(EVENT_POINT))
        ).selectExpr(
            *pickups.columns,
            "zone",
            *(
                f"get({_double_array_sql(values)}, zone) AS {name}"
                for name, values in centre_coords.items()
            ),
        )
        return assigned.withColumn(
            "distance_km", great_circle_km(EVENT_POINT, Point(*centre_coords))
        )

    def _nearest(self, points: DataFrame) -> DataFrame:
        centres = f"CAST(array({', '.join(map(_double_array_sql, self.centres))}) AS ARRAY<ARRAY<DOUBLE>>)"
        squared_distance = " + ".join(
            f"pow({axis} - centre[{index}], 2)" for index, axis in enumerate(AXES)
        )
        with_distances = points.selectExpr(
            "*", f"transform({centres}, centre -> {squared_distance}) AS squares"
        )
        return with_distances.selectExpr(
            *points.columns,
            "array_min(squares) AS squared_km",
            "CAST(array_position(squares, array_min(squares)) - 1 AS INT) AS zone",
        )


def _double_array_sql(values: np.ndarray) -> str:
    return f"CAST(array({', '.join(f'{value}D' for value in values)}) AS ARRAY<DOUBLE>)"


def cluster_pickup_zones(events: DataFrame, zones: int = MAX_ZONES) -> DataFrame:
    """Fit service zones on all pickups with valid coordinates, and assign each pickup to its nearest zone."""
    pickups = filter_located_events(events, "pickup").select("event_id", *EVENT_POINT)
    return ZoneModel.fit(pickups, zones).assign(pickups).drop(*EVENT_POINT)
