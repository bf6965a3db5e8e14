"""Exact spatiotemporal nearest-neighbour join that matches each pickup to its nearest recent dropoff.

Events are partitioned by time slot and by cube of an Earth-centred grid. Cubes and slots are much larger than the
search range, so most pickups are shuffled to only one cube. Each cube's dropoffs are sorted along a space-filling curve
and packed into a hierarchy of bounding boxes. The search traverses it level by level: a few representative dropoffs per
box give an upper bound on the distance, and boxes that cannot match that bound are pruned. Dropoffs with identical
coordinates are sorted by time, so they need no special handling. The traversal runs within a single task or, for skewed
cubes that are too large for one task, as one join per level.

Times are in microseconds. ``lookback_micros`` is the maximum age of a dropoff at pickup time.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.analytics.box_search import MARGIN_KM, find_nearest_pairs
from tripwright.functions.geo import (
    AXES,
    EVENT_POINT,
    Point,
    cartesian_km,
    great_circle_km,
)
from tripwright.functions.times import MICROS_PER_MINUTE, epoch_micros
from tripwright.operators.events import filter_located_events
from tripwright.operators.keyed import skew_safe_join
from tripwright.operators.ordered import OrderedGroups
from tripwright.schemas import build_schema
from tripwright.sources.scratch import materialize, materialize_with_metric
from tripwright.sources.workers import distribute_package

NEARBY_KM, RECENT_MINUTES = 3.0, 15

# Cube side length in search radii, and bits per axis of the Z-order curve.
_RADII_PER_CUBE, _CURVE_BITS = 32, 20
_WINDOWS_PER_SLOT = 4
# Small cubes are searched together in buckets of about this many events.
_EVENTS_PER_BUCKET = 50_000
_SITE = Point("site_lat", "site_lon")
_SITE_AXES = [f"site_{axis}" for axis in AXES]
_DROPOFF_COLUMNS = [
    "dropoff_event_id",
    "other_driver_id",
    "other_trip_id",
    "dropped_at",
    *_SITE,
]
# Representative dropoffs stored per box: those with the min or max of columns used for eligibility or tie-breaking.
_MIN_MAX_AGGREGATES = {
    "earliest": ("min", "dropped_at"),
    "latest": ("max", "dropped_at"),
    "first_driver": ("min", "other_driver_id"),
    "last_driver": ("max", "other_driver_id"),
    "lowest": ("min", "dropoff_event_id"),
}


@dataclass(frozen=True)
class SkewConfig:
    """Event count thresholds above which a cube is too large for one task, and the box fan-out for such cubes.

    These settings affect performance only, not the result.
    """

    dropoffs_per_cube: int = 200_000
    box_size: int = 8
    pickups_per_cube: int = 200_000

    def __post_init__(self) -> None:
        if self.box_size < 2:
            raise ValueError("a box holds at least two entries")


def nearest_recent_dropoff(
    events: DataFrame,
    max_km: float = NEARBY_KM,
    lookback_minutes: int = RECENT_MINUTES,
    skew_config: SkewConfig | None = None,
) -> DataFrame:
    """Find each pickup's nearest dropoff by a different driver on a different trip within the lookback window.

    Ties are broken by the smallest dropoff event id. Pickups with no match within ``max_km`` get nulls.
    """
    lookback_micros = lookback_minutes * MICROS_PER_MINUTE
    skew_config = skew_config or SkewConfig()
    pickups = _select_cartesian_events(events, "pickup").withColumnRenamed(
        "event_id", "pickup_event_id"
    )
    cube_key_sql = f"xxhash64({', '.join(_cube_index_sql(max_km))}, {_time_slot_sql('micros', lookback_micros)})"
    dropoffs = (
        _select_cartesian_events(events, "dropoff")
        .selectExpr("*", cube_key_sql)
        .toDF(*_DROPOFF_COLUMNS, *_SITE_AXES, "cube")
    )
    dropoffs = dropoffs.dropna(
        subset=["other_driver_id", "other_trip_id", "dropped_at"]
    )
    probes = _build_probes(
        pickups.dropna(subset=["driver_id", "trip_id", "micros"]),
        max_km,
        lookback_micros,
    )
    num_buckets = max(
        events.count() // _EVENTS_PER_BUCKET,
        events.sparkSession.sparkContext.defaultParallelism,
    )

    skewed_cubes, max_cube_dropoffs = materialize_with_metric(
        _find_skewed_cubes(probes, dropoffs, skew_config), "max(dropoffs)"
    )
    non_skewed_dfs = [
        (
            df
            if max_cube_dropoffs is None
            else skew_safe_join(df, skewed_cubes, ["cube"], "left_anti")
        )
        for df in (probes, dropoffs)
    ]
    candidates = _find_candidates_in_buckets(
        *non_skewed_dfs, num_buckets, max_km, lookback_micros
    )
    if max_cube_dropoffs:
        probes, dropoffs = (
            skew_safe_join(df, skewed_cubes, ["cube"], "left_semi")
            for df in (probes, dropoffs)
        )
        candidates = candidates.union(
            _find_candidates_in_boxes(
                probes,
                _with_z_order_position(dropoffs, max_km, lookback_micros),
                max_cube_dropoffs,
                skew_config.box_size,
            )
        )
    # A plain filter would be pushed down into the join and compute every distance twice.
    nearest_agg = F.expr(
        f"min(offer) FILTER (WHERE offer.distance_km <= {max_km}D) AS best"
    )
    return pickups.join(
        candidates.groupBy("pickup_event_id").agg(nearest_agg),
        "pickup_event_id",
        "left",
    ).select(
        "pickup_event_id",
        "best.dropoff_event_id",
        "best.other_driver_id",
        "best.distance_km",
    )


def _select_cartesian_events(events: DataFrame, checkpoint: str) -> DataFrame:
    columns = [
        "event_id",
        "driver_id",
        "trip_id",
        epoch_micros("timestamp").alias("micros"),
        *EVENT_POINT,
    ]
    return filter_located_events(events, checkpoint).select(
        *columns, *cartesian_km(EVENT_POINT)
    )


def _time_slot_sql(micros_sql: str, lookback_micros: int) -> str:
    slot_micros = _WINDOWS_PER_SLOT * lookback_micros
    return f"({micros_sql} - pmod({micros_sql}, {slot_micros})) DIV {slot_micros}"


def _cube_index_sql(max_km: float, offset_km: float = 0.0) -> list[str]:
    return [
        f"floor(({axis} + {offset_km}D) / {_RADII_PER_CUBE * max_km}D)" for axis in AXES
    ]


def _build_probes(pickups: DataFrame, max_km: float, lookback_micros: int) -> DataFrame:
    """Replicate each pickup to every ``cube`` in its search range, with an initial upper ``bound`` for pruning."""
    search_radius_km = max_km + MARGIN_KM
    probes = pickups
    for axis, low, high in zip(
        AXES,
        _cube_index_sql(max_km, -search_radius_km),
        _cube_index_sql(max_km, search_radius_km),
        strict=True,
    ):
        probes = probes.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cube_{axis}"
        )
    slots_sql = f"sequence({_time_slot_sql(f'micros - {lookback_micros}', lookback_micros)}, {_time_slot_sql('micros', lookback_micros)})"
    return probes.selectExpr("*", f"explode({slots_sql}) AS slot").selectExpr(
        *pickups.columns,
        f"micros - {lookback_micros} AS since",
        f"struct({max_km}D AS km, {2**63 - 1}L AS id) AS bound",
        "xxhash64(cube_x, cube_y, cube_z, slot) AS cube",
    )


def _find_skewed_cubes(
    probes: DataFrame, dropoffs: DataFrame, skew_config: SkewConfig
) -> DataFrame:
    cube_events = probes.selectExpr("cube", "true AS is_pickup").union(
        dropoffs.selectExpr("cube", "false")
    )
    count_aggs = F.expr("count_if(is_pickup) AS pickups"), F.expr(
        "count_if(NOT is_pickup) AS dropoffs"
    )
    cube_counts = cube_events.groupBy("cube").agg(*count_aggs)
    return cube_counts.filter(
        f"dropoffs > {skew_config.dropoffs_per_cube:d} OR pickups > {skew_config.pickups_per_cube:d}"
    )


def _find_candidates_in_buckets(
    probes: DataFrame,
    dropoffs: DataFrame,
    num_buckets: int,
    max_km: float,
    lookback_micros: int,
) -> DataFrame:
    """Return each pickup's nearest eligible dropoff in every bucket of cubes it probes, shuffling each side once."""
    distribute_package(probes.sparkSession)
    pickup_columns = ["event_id", *EVENT_POINT]
    dropoff_columns = ["event_id", *EVENT_POINT, "driver_id"]
    bucket_sql = f"pmod(cube, {num_buckets:d})"
    probes = probes.selectExpr(
        "pickup_event_id", *EVENT_POINT, "driver_id", "trip_id", "micros", bucket_sql
    )
    dropoffs = dropoffs.selectExpr(
        "dropoff_event_id",
        *_SITE,
        "other_driver_id",
        "other_trip_id",
        "dropped_at",
        bucket_sql,
    )
    schema = build_schema(
        probes.schema[: len(pickup_columns)], dropoffs.schema[: len(dropoff_columns)]
    )

    def search_bucket(pickups: pa.Table, candidates: pa.Table) -> pa.Table:
        matched_pickups, nearest_dropoffs = find_nearest_pairs(
            pickups, candidates, max_km, lookback_micros
        )
        return pa.table(
            matched_pickups.select(pickup_columns).columns
            + nearest_dropoffs.select(dropoff_columns).columns,
            schema.names,
        )

    left, right = (
        df.toDF(*dropoff_columns, "trip_id", "micros", "bundle").groupBy("bundle")
        for df in (probes, dropoffs)
    )
    return _select_candidates(left.cogroup(right).applyInArrow(search_bucket, schema))


def _eligibility_sql(prefix: str = "") -> str:
    return f"""{prefix}dropped_at >= since AND {prefix}dropped_at <= micros
               AND {prefix}other_driver_id != driver_id AND {prefix}other_trip_id != trip_id"""


def _distance_lower_bound_sql(axis_deltas: list[str]) -> str:
    return f"sqrt({' + '.join(f'({delta}) * ({delta})' for delta in axis_deltas)}) - {MARGIN_KM}D"


def _join_candidates(
    probes: DataFrame, dropoffs: DataFrame, join_keys: list[str]
) -> DataFrame:
    min_distance_sql = _distance_lower_bound_sql(
        [f"{axis} - site_{axis}" for axis in AXES]
    )
    return _select_candidates(
        skew_safe_join(
            probes,
            dropoffs,
            join_keys,
            "inner",
            f"{min_distance_sql} <= bound.km AND {_eligibility_sql()}",
        )
    )


def _select_candidates(pairs: DataFrame) -> DataFrame:
    candidate = F.struct(
        great_circle_km(EVENT_POINT, _SITE).alias("distance_km"),
        "dropoff_event_id",
        "other_driver_id",
    )
    return pairs.select("pickup_event_id", candidate.alias("offer"))


def _with_z_order_position(
    dropoffs: DataFrame, max_km: float, lookback_micros: int
) -> DataFrame:
    """Add each dropoff's zero-based ``position`` within its cube, ordered by period, Z-order value and then time."""
    quantised_axes = {
        f"step_{axis}": F.expr(
            f"floor(pmod(site_{axis} / {_RADII_PER_CUBE * max_km}D, 1) * {1 << _CURVE_BITS})"
        )
        for axis in AXES
    }
    interleaved_bits = [
        " | ".join(
            f"shiftleft(step_{axis} & {1 << bit}, {2 * bit + axis_index})"
            for axis_index, axis in enumerate(AXES)
        )
        for bit in range(_CURVE_BITS)
    ]
    with_z_value = dropoffs.withColumns(quantised_axes).selectExpr(
        *dropoffs.columns, f"({') | ('.join(interleaved_bits)}) AS curve"
    )
    with_z_value, row_count = materialize_with_metric(
        with_z_value.selectExpr("*", f"dropped_at DIV {lookback_micros} AS period"),
        "count(*)",
    )
    sort_columns = ["period", "curve", *_SITE, "dropped_at", "dropoff_event_id"]
    numbered = (
        OrderedGroups.of(with_z_value, ["cube"], sort_columns, row_count)
        .numbered("position")
        .rows
    )
    return materialize(
        numbered.selectExpr(*dropoffs.columns, "position - 1 AS position")
    )


def _build_bounding_boxes(indexed_dropoffs: DataFrame, spans: list[int]) -> DataFrame:
    """Compute the extent and representative dropoffs of each ``box`` of ``span`` consecutive dropoffs."""
    dropoffs_per_level = indexed_dropoffs.selectExpr(
        "*", f"explode(array({', '.join(f'{span}L' for span in spans)})) AS span"
    )
    extent_aggs = [
        f"{agg_func}(site_{axis}) AS {agg_func}_{axis}"
        for axis in AXES
        for agg_func in ("min", "max")
    ]
    representative_aggs = [
        f"{agg_func}_by(struct({', '.join(_DROPOFF_COLUMNS)}), {key}) AS {name}"
        for name, (agg_func, key) in _MIN_MAX_AGGREGATES.items()
    ]
    summary_aggs = [
        "min(site_lat) = max(site_lat) AND min(site_lon) = max(site_lon) AS is_point",
        "IF(min(other_trip_id) = max(other_trip_id), min(other_trip_id), NULL) AS only_trip_id",
    ]
    dropoffs_by_box = dropoffs_per_level.groupBy(
        "cube", "span", F.expr("position DIV span AS box")
    )
    return materialize(
        dropoffs_by_box.agg(
            *map(F.expr, extent_aggs + representative_aggs + summary_aggs)
        )
    )


def _dropoff_rank_key(dropoff_column: str) -> Column:
    """Build the (distance to pickup, event id) sort key of a representative dropoff, comparable with ``bound``."""
    dropoff_point = Point(*(f"{dropoff_column}.{name}" for name in _SITE))
    return F.struct(
        great_circle_km(EVENT_POINT, dropoff_point).alias("km"),
        F.col(f"{dropoff_column}.dropoff_event_id").alias("id"),
    )


def _find_candidates_in_boxes(
    probes: DataFrame,
    indexed_dropoffs: DataFrame,
    max_cube_dropoffs: int,
    box_size: int,
) -> DataFrame:
    """Find candidates by branch-and-bound search. The box containing the nearest eligible dropoff is never pruned."""
    spans = [box_size]
    while spans[0] * box_size < max_cube_dropoffs:
        spans.insert(0, spans[0] * box_size)
    boxes = _build_bounding_boxes(indexed_dropoffs, spans).withColumn(
        "parent", F.expr(f"box DIV {box_size}")
    )
    min_distance_sql = _distance_lower_bound_sql(
        [f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in AXES]
    )
    box_eligibility_sql = """earliest.dropped_at <= micros AND latest.dropped_at >= since AND NOT only_trip_id <=> trip_id
        AND (first_driver.other_driver_id != driver_id OR last_driver.other_driver_id != driver_id)"""
    box_upper_bound = F.least(
        "bound",
        *(
            F.when(F.expr(_eligibility_sql(f"{name}.")), _dropoff_rank_key(name))
            for name in _MIN_MAX_AGGREGATES
        ),
    )
    box_lower_bound = F.when(F.col("is_point"), _dropoff_rank_key("lowest")).otherwise(
        F.expr(f"struct({min_distance_sql} AS km, 0L AS id)")
    )

    frontier = probes
    for span in spans:
        join_keys = ["cube"] if span == spans[0] else ["cube", "parent"]
        level_boxes = boxes.filter(f"span = {span}")
        expanded_frontier = skew_safe_join(
            frontier,
            level_boxes,
            join_keys,
            "inner",
            f"{min_distance_sql} <= bound.km AND {box_eligibility_sql}",
        )
        pickup_upper_bound = F.min(box_upper_bound).over(
            Window.partitionBy("pickup_event_id")
        )
        candidate_boxes = (
            expanded_frontier.withColumn("at_best", box_lower_bound)
            .withColumn("bound", pickup_upper_bound)
            .filter("at_best <= bound")
        )
        frontier = candidate_boxes.selectExpr(*probes.columns, "box AS parent")
    return _join_candidates(
        frontier,
        indexed_dropoffs.withColumn("parent", F.expr(f"position DIV {box_size}")),
        ["cube", "parent"],
    )
