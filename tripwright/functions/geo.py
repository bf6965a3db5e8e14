"""Geospatial expressions for coordinates, grid cells and distances."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
CELLS_PER_DEGREE = 100
# Maximum absolute cell index on each axis; the ranges are symmetric around zero.
_LAT_CELLS = 90 * CELLS_PER_DEGREE
LON_CELLS = 180 * CELLS_PER_DEGREE
_CELLS_PER_ROW = 2 * LON_CELLS + 1


class Point(NamedTuple):
    """The latitude and longitude columns of a position, in degrees."""

    lat: str
    lon: str

    @classmethod
    def inside(cls, struct_col: str) -> "Point":
        """Create a point from the ``lat`` and ``lon`` fields of a struct column."""
        return cls(f"{struct_col}.lat", f"{struct_col}.lon")


EVENT_POINT = Point("location_lat", "location_lon")
ROUTE_START = Point.inside("get(route, 0)")
ROUTE_END = Point.inside("get(route, 1)")


def _valid_coordinates_sql(*points: Point) -> str:
    return " AND ".join(
        f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180"
        for lat, lon in points
    )


def has_valid_coordinates(*points: Point) -> Column:
    """Check that all coordinates are in range. Ingest does not validate ranges, so stored points may be invalid."""
    return F.expr(_valid_coordinates_sql(*points))


def great_circle_km(start: Point, end: Point) -> Column:
    """Return the haversine distance in km, or null if either point is invalid."""
    haversine = (
        f"pow(sin(radians({end.lat} - {start.lat}) / 2), 2)"
        f" + cos(radians({start.lat})) * cos(radians({end.lat})) * pow(sin(radians({end.lon} - {start.lon}) / 2), 2)"
    )
    return F.expr(
        f"IF({_valid_coordinates_sql(start, end)}, {2 * EARTH_RADIUS_KM}D * asin(sqrt(least(1, {haversine}))), NULL)"
    )


def point_to_cell(
    point: Point, prefix: str = "cell", cells_per_degree: int = CELLS_PER_DEGREE
) -> list[Column]:
    """Return the grid cell of a valid point as the columns ``<prefix>_lat`` and ``<prefix>_lon``."""
    return [
        F.expr(
            f"try_cast(floor({degrees} * {cells_per_degree}) AS INT) AS {prefix}_{axis}"
        )
        for axis, degrees in point._asdict().items()
    ]


def cartesian_km(point: Point) -> list[Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` columns, which are continuous at the poles and the antimeridian."""
    lat = f"radians({point.lat})"
    lon = f"radians({point.lon})"
    unit_vector = (
        f"cos({lat}) * cos({lon})",
        f"cos({lat}) * sin({lon})",
        f"sin({lat})",
    )
    return [
        F.expr(f"{EARTH_RADIUS_KM}D * {coord} AS {axis}")
        for axis, coord in zip(AXES, unit_vector, strict=True)
    ]


def cell_id(prefix: str = "cell") -> Column:
    """Encode ``<prefix>_lat`` and ``<prefix>_lon`` as a single id that sorts by latitude, then longitude."""
    return F.expr(
        f"({prefix}_lat + {_LAT_CELLS}L) * {_CELLS_PER_ROW} + {prefix}_lon + {LON_CELLS}"
    )


def cell_from_id(id_col: str, prefix: str = "cell") -> list[Column]:
    """Decode a :func:`cell_id` into the columns ``<prefix>_lat`` and ``<prefix>_lon``."""
    return [
        F.expr(
            f"CAST({id_col} DIV {_CELLS_PER_ROW} - {_LAT_CELLS} AS INT) AS {prefix}_lat"
        ),
        F.expr(
            f"CAST(pmod({id_col}, {_CELLS_PER_ROW}) - {LON_CELLS} AS INT) AS {prefix}_lon"
        ),
    ]
