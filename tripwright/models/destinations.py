"""Suggest likely next destinations for each rider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.geo import CELLS_PER_DEGREE, EVENT_POINT, point_to_cell
from tripwright.operators.events import filter_located_events
from tripwright.operators.keyed import skew_safe_join, top_n_per_key
from tripwright.sources.scratch import materialize

DEFAULT_NUM_SUGGESTIONS = 3

_CELL_COLUMNS = ["cell_lat", "cell_lon"]
_AREA_SQL = f"struct(floor(cell_lat / {CELLS_PER_DEGREE}), floor(cell_lon / {CELLS_PER_DEGREE}))"
# Only applied to groups already limited to their top N cells, so the collected list stays small.
_CELLS_BY_POSITION = "sort_array(collect_list(struct(position, struct(cell_lat, cell_lon) AS cell))).cell"


def suggest_destinations(
    events: DataFrame, n: int = DEFAULT_NUM_SUGGESTIONS
) -> DataFrame:
    """Return the ``n`` most likely dropoff cells for each rider who has a dropoff with valid coordinates.

    A rider's visited cells rank first, by visit count and then overall popularity. Remaining positions are filled
    with the most popular cells in the area of the rider's top cell, and then the most popular cells globally.
    """
    dropoffs = filter_located_events(events, "dropoff").groupBy(
        "rider_id", *point_to_cell(EVENT_POINT)
    )
    visits = materialize(dropoffs.agg(F.expr("count(*) AS visits")))
    cells = materialize(
        visits.groupBy(*_CELL_COLUMNS).agg(
            F.expr("sum(visits) AS popularity"), F.expr(f"{_AREA_SQL} AS area")
        )
    )

    top_by_rider = (
        top_n_per_key(
            skew_safe_join(visits, cells, _CELL_COLUMNS),
            ["rider_id"],
            ["visits DESC", "popularity DESC", *_CELL_COLUMNS],
            n,
        )
        .groupBy("rider_id")
        .agg(
            F.expr(f"{_CELLS_BY_POSITION} AS own"),
            F.expr("min_by(area, position) AS area"),
        )
    )
    top_by_area = (
        top_n_per_key(cells, ["area"], ["popularity DESC", *_CELL_COLUMNS], n)
        .groupBy("area")
        .agg(F.expr(f"{_CELLS_BY_POSITION} AS local"))
    )
    top_overall = (
        cells.orderBy(F.desc("popularity"), *_CELL_COLUMNS)
        .limit(n)
        .selectExpr("*", "-popularity AS position")
    )
    global_fallback = top_overall.selectExpr(_CELLS_BY_POSITION).scalar()

    candidates = skew_safe_join(top_by_rider, top_by_area, ["area"]).withColumn(
        "anywhere", global_fallback
    )
    top_n_sql = f"slice(array_distinct(concat(own, local, anywhere)), 1, {n:d})"
    suggestions = candidates.selectExpr(
        "rider_id", f"posexplode({top_n_sql}) AS (offset, cell)"
    )
    return suggestions.selectExpr("rider_id", "offset + 1 AS position", "cell.*")
