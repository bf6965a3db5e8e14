"""Graph analytics on the rider-driver network and the route network between map cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.analytics.places import route_cells
from tripwright.analytics.trips import with_duration
from tripwright.functions.geo import cell_from_id, cell_id
from tripwright.operators.graphs import connected_components, page_rank, shortest_paths
from tripwright.operators.keyed import skew_safe_join
from tripwright.sources.scratch import materialize

REGULAR_TRIPS = 3
RANK_STEPS, RANK_DAMPING = 20, 0.85
HUBS, SHORTEST_LEG_SECONDS = 10, 60


def rider_driver_groups(events: DataFrame, min_trips: int = REGULAR_TRIPS) -> DataFrame:
    """Find connected components of riders and drivers, where an edge requires at least ``min_trips`` shared trips.

    Returns one row per person. Each group is identified by its smallest ``driver_id``.
    """
    pair_trip_counts = events.groupBy("rider_id", "driver_id").agg(
        F.expr("count(DISTINCT trip_id) AS trips")
    )
    edges = pair_trip_counts.filter(f"trips >= {min_trips:d}").selectExpr(
        "concat('rider:', rider_id) AS source", "concat('driver:', driver_id) AS target"
    )
    members = materialize(
        connected_components(edges).selectExpr(
            "component",
            "substring_index(node, ':', 1) AS role",
            "substr(node, instr(node, ':') + 1) AS person_id",
        )
    )
    group_stats = members.groupBy("component").agg(
        F.expr("min(person_id) FILTER (WHERE role = 'driver') AS group_id"),
        F.expr("count_if(role = 'rider') AS group_riders"),
        F.expr("count_if(role = 'driver') AS group_drivers"),
    )
    return skew_safe_join(members, group_stats, ["component"]).drop("component")


def _build_cell_edges(trips: DataFrame) -> DataFrame:
    return route_cells(trips).withColumns(
        {"source": cell_id("from"), "target": cell_id("to")}
    )


def cell_flow_rank(
    trips: DataFrame, num_iterations: int = RANK_STEPS, damping: float = RANK_DAMPING
) -> DataFrame:
    """Compute the PageRank of each map cell, with edges weighted by trip count."""
    weighted_edges = (
        _build_cell_edges(trips)
        .groupBy("source", "target")
        .agg(F.expr("count(*) AS weight"))
    )
    ranked = page_rank(weighted_edges, num_iterations, damping).withColumnsRenamed(
        {"weight_out": "departures", "weight_in": "arrivals"}
    )
    return ranked.select(*cell_from_id("node"), "score", "departures", "arrivals")


def cell_travel_times(trips: DataFrame, num_hubs: int = HUBS) -> DataFrame:
    """Compute each cell's shortest-path travel time and leg count from any of the ``num_hubs`` busiest cells."""
    legs = with_duration(_build_cell_edges(trips)).filter(
        f"source != target AND duration_seconds >= {SHORTEST_LEG_SECONDS}"
    )
    min_cost_edges = materialize(
        legs.groupBy("source", "target").agg(
            F.expr("floor(min(duration_seconds)) AS cost"), F.expr("count(*) AS legs")
        )
    )
    departure_counts = min_cost_edges.groupBy(F.expr("source AS node")).agg(
        F.expr("sum(legs) AS legs")
    )
    hubs = departure_counts.orderBy(F.desc("legs"), "node").limit(num_hubs)
    paths = shortest_paths(min_cost_edges, hubs).withColumnsRenamed(
        {"cost": "travel_seconds", "hops": "legs"}
    )
    return paths.select(*cell_from_id("node"), "travel_seconds", "legs")
