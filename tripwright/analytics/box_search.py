"""Nearest-dropoff search using a bounding-box tree, for events that fit in a single task's memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripwright.functions.geo import AXES, EARTH_RADIUS_KM

# Chord distance is a lower bound on great-circle distance. This margin absorbs floating-point error.
MARGIN_KM = 1e-9

_BOX_SIZE = 4
_CURVE_BITS = 21
_PAIRS_AT_ONCE = 1 << 15

Arrays = dict[str, np.ndarray]


def find_nearest_pairs(
    pickups: pa.Table, dropoffs: pa.Table, max_km: float, window_micros: int
) -> tuple[pa.Table, pa.Table]:
    """Return row-aligned tables of matched pickups and their nearest eligible dropoffs within ``max_km``.

    Both inputs must have ``event_id``, plus non-null ``driver_id``, ``trip_id``, ``micros`` and valid coordinates.
    """
    if not pickups.num_rows or not dropoffs.num_rows:
        return pickups.slice(0, 0), dropoffs.slice(0, 0)
    dropoffs = dropoffs.sort_by(
        [("event_id", "ascending"), ("driver_id", "ascending")],
        null_placement="at_start",
    )
    pickup_cols = _encode_events(pickups, dropoffs)
    dropoff_cols = _encode_events(dropoffs, dropoffs)
    no_match = dropoffs.num_rows
    bound_km = np.full(pickups.num_rows, max_km + MARGIN_KM)
    nearest = np.full(pickups.num_rows, no_match)

    levels = _build_tree_levels(dropoff_cols, window_micros)
    stack = list(
        _batch_pairs(
            len(levels) - 1,
            np.arange(pickups.num_rows),
            np.zeros(pickups.num_rows, np.int64),
        )
    )
    while stack:
        depth, pickup_idx, box_idx = stack.pop()
        boxes = levels[depth]
        pickup_idx, box_idx = _prune_pairs(
            pickup_cols, pickup_idx, boxes, box_idx, bound_km, window_micros
        )
        dropoff_idx = boxes["min_row"][box_idx]
        km = _haversine_km(pickup_cols, pickup_idx, dropoff_cols, dropoff_idx)
        age = pickup_cols["micros"][pickup_idx] - dropoff_cols["micros"][dropoff_idx]
        eligible = (km <= bound_km[pickup_idx]) & (age >= 0) & (age <= window_micros)
        for name in ("driver_id", "trip_id"):
            eligible &= pickup_cols[name][pickup_idx] != dropoff_cols[name][dropoff_idx]
        _update_nearest(
            bound_km, nearest, pickup_idx[eligible], km[eligible], dropoff_idx[eligible]
        )
        if depth:
            # If all dropoffs in a box share the same coordinates, none can outrank the one with the lowest id.
            can_improve = (km < bound_km[pickup_idx]) | (
                (km == bound_km[pickup_idx]) & (dropoff_idx < nearest[pickup_idx])
            )
            should_expand = can_improve | ~boxes["is_point"][box_idx]
            child_idx = (
                box_idx[should_expand, None] * _BOX_SIZE + np.arange(_BOX_SIZE)
            ).ravel()
            exists = child_idx < len(levels[depth - 1]["min_row"])
            stack += _batch_pairs(
                depth - 1,
                pickup_idx[should_expand].repeat(_BOX_SIZE)[exists],
                child_idx[exists],
            )
    return pickups.filter(nearest < no_match), dropoffs.take(
        nearest[nearest < no_match]
    )


def _encode_events(events: pa.Table, dropoffs: pa.Table) -> Arrays:
    """Convert events to numeric arrays, dictionary-encoding driver and trip ids against ``dropoffs`` (-1 if absent)."""
    lat = events["location_lat"].to_numpy()
    lon = events["location_lon"].to_numpy()
    cos_lat = np.cos(np.radians(lat))
    unit_vector = (
        cos_lat * np.cos(np.radians(lon)),
        cos_lat * np.sin(np.radians(lon)),
        np.sin(np.radians(lat)),
    )
    arrays = {
        "micros": events["micros"].to_numpy(),
        "lat": lat,
        "lon": lon,
        "cos_lat": cos_lat,
    }
    for name in ("driver_id", "trip_id"):
        arrays[name] = (
            pc.index_in(events[name], dropoffs[name].unique()).fill_null(-1).to_numpy()
        )
    return arrays | {
        axis: EARTH_RADIUS_KM * component
        for axis, component in zip(AXES, unit_vector, strict=True)
    }


def _build_tree_levels(dropoff_cols: Arrays, window_micros: int) -> list[Arrays]:
    """Build each level's bounding boxes, from single dropoffs to the root, packed by time bucket and Z-order."""
    z_values = np.zeros(len(dropoff_cols["micros"]), np.int64)
    for axis_idx, axis in enumerate(AXES):
        quantized = (
            (dropoff_cols[axis] / EARTH_RADIUS_KM + 1) / 2 * ((1 << _CURVE_BITS) - 1)
        ).astype(np.int64)
        for bit in range(_CURVE_BITS):
            z_values |= (quantized & (1 << bit)) << (2 * bit + axis_idx)
    order = np.lexsort(
        (
            dropoff_cols["micros"],
            dropoff_cols["lon"],
            dropoff_cols["lat"],
            z_values,
            dropoff_cols["micros"] // window_micros,
        )
    )
    mins = maxs = {name: values[order] for name, values in dropoff_cols.items()} | {
        "row": order
    }
    levels = []
    while True:
        level = {f"min_{name}": mins[name] for name in mins} | {
            f"max_{name}": maxs[name] for name in maxs
        }
        levels.append(
            level
            | {"is_point": (mins["lat"] == maxs["lat"]) & (mins["lon"] == maxs["lon"])}
        )
        if len(mins["row"]) == 1:
            return levels
        offsets = np.arange(0, len(mins["row"]), _BOX_SIZE)
        mins = {
            name: np.minimum.reduceat(values, offsets) for name, values in mins.items()
        }
        maxs = {
            name: np.maximum.reduceat(values, offsets) for name, values in maxs.items()
        }


def _batch_pairs(
    depth: int, pickup_idx: np.ndarray, box_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start in range(0, len(pickup_idx), _PAIRS_AT_ONCE):
        yield depth, pickup_idx[start : start + _PAIRS_AT_ONCE], box_idx[
            start : start + _PAIRS_AT_ONCE
        ]


def _prune_pairs(
    pickup_cols: Arrays,
    pickup_idx: np.ndarray,
    boxes: Arrays,
    box_idx: np.ndarray,
    bound_km: np.ndarray,
    window_micros: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (pickup, box) pairs whose box may contain an eligible dropoff within the pickup's distance bound."""
    micros = pickup_cols["micros"][pickup_idx]
    in_window = (boxes["min_micros"][box_idx] <= micros) & (
        boxes["max_micros"][box_idx] >= micros - window_micros
    )
    pickup_idx = pickup_idx[in_window]
    box_idx = box_idx[in_window]
    squared_distance = 0.0
    for axis in AXES:
        coord = pickup_cols[axis][pickup_idx]
        squared_distance += (
            coord
            - coord.clip(boxes[f"min_{axis}"][box_idx], boxes[f"max_{axis}"][box_idx])
        ) ** 2
    within_bound = np.sqrt(squared_distance) - MARGIN_KM <= bound_km[pickup_idx]
    pickup_idx = pickup_idx[within_bound]
    box_idx = box_idx[within_bound]
    has_other_ids = True
    for name in ("driver_id", "trip_id"):
        own_id = pickup_cols[name][pickup_idx]
        has_other_ids &= (boxes[f"min_{name}"][box_idx] != own_id) | (
            boxes[f"max_{name}"][box_idx] != own_id
        )
    return pickup_idx[has_other_ids], box_idx[has_other_ids]


def _haversine_km(
    pickup_cols: Arrays,
    pickup_idx: np.ndarray,
    dropoff_cols: Arrays,
    dropoff_idx: np.ndarray,
) -> np.ndarray:
    hav_lat, hav_lon = (
        np.sin(
            np.radians(dropoff_cols[name][dropoff_idx] - pickup_cols[name][pickup_idx])
            / 2
        )
        ** 2
        for name in ("lat", "lon")
    )
    haversine = (
        hav_lat
        + pickup_cols["cos_lat"][pickup_idx]
        * dropoff_cols["cos_lat"][dropoff_idx]
        * hav_lon
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _update_nearest(
    bound_km: np.ndarray,
    nearest: np.ndarray,
    pickup_idx: np.ndarray,
    km: np.ndarray,
    dropoff_idx: np.ndarray,
) -> None:
    """Update ``bound_km`` and ``nearest`` in place, breaking distance ties by the lowest dropoff index."""
    nearest[pickup_idx[km < bound_km[pickup_idx]]] = np.iinfo(nearest.dtype).max
    np.minimum.at(bound_km, pickup_idx, km)
    is_nearest = km == bound_km[pickup_idx]
    np.minimum.at(nearest, pickup_idx[is_nearest], dropoff_idx[is_nearest])
