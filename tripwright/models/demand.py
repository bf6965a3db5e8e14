"""Forecast a week of hourly pickups per area from the preceding weeks."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.geo import EVENT_POINT, point_to_cell
from tripwright.functions.times import parse_time_argument, time_literal
from tripwright.operators.events import filter_located_events
from tripwright.sources.scratch import materialize

TRAINING_WEEKS = 3
HOURS_PER_WEEK = 7 * 24
# Areas averaging less than one pickup a day are too sparse to forecast.
MIN_PICKUPS_PER_WEEK = 7

_AREA_COLUMNS = "area_lat, area_lon"


def _with_seasonal_share(
    hourly_counts: DataFrame, period: str, global_counts: np.ndarray
) -> DataFrame:
    """Add ``<period>_share``, the fraction of an area's pickups in each weekday or hour of the day.

    Uses James-Stein shrinkage: the global share is adjusted towards the area's own only to the extent that their
    difference exceeds sampling noise. Each window partition holds at most one week of rows for one area.
    """
    shares = (global_counts + 1) / (global_counts + 1).sum()
    with_shares = hourly_counts.selectExpr(
        "*",
        f"array({', '.join(f'{share}D' for share in shares)})[{period}] AS common",
        f"sum(past) OVER (PARTITION BY {_AREA_COLUMNS}, {period}) / total AS own",
    )
    chi_square = f"total * {len(shares)} * avg(pow(own - common, 2) / common) OVER (PARTITION BY {_AREA_COLUMNS})"
    area_weight = f"greatest(0, 1 - try_divide({len(shares) - 1}, {chi_square}))"
    return with_shares.selectExpr(
        *hourly_counts.columns,
        f"common + {area_weight} * (own - common) AS {period}_share",
    )


def forecast_hourly_pickups(
    events: DataFrame, week_start: str | datetime, weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return ``forecast`` and ``actual`` pickups per whole-degree area for the 168 hours from ``week_start``.

    The area's weekly mean is scaled by weekday and hourly seasonality. Only the preceding ``weeks`` are used to train.
    """
    start = parse_time_argument(week_start)
    pickups = filter_located_events(events, "pickup").withColumn(
        "origin", time_literal(start - timedelta(weeks=weeks))
    )
    in_period = pickups.filter(
        f"timestamp >= origin AND timestamp < origin + INTERVAL {7 * (weeks + 1):d} DAYS"
    )
    hour_offset = F.expr("(timestamp - origin) DIV INTERVAL 1 HOUR AS age")
    bucketed = in_period.select(*point_to_cell(EVENT_POINT, "area", 1), hour_offset)
    counts = materialize(
        bucketed.groupBy(
            "area_lat",
            "area_lon",
            F.expr(f"CAST(pmod(age, {HOURS_PER_WEEK}) AS INT) AS slot"),
        ).agg(
            F.expr(f"count_if(age < {weeks * HOURS_PER_WEEK}) AS past"),
            F.expr(f"count_if(age >= {weeks * HOURS_PER_WEEK}) AS actual"),
        )
    )
    global_counts = np.zeros((7, 24))
    for slot, pickup_count in counts.groupBy("slot").sum("past").collect():
        global_counts[divmod(slot, 24)] = pickup_count

    area_totals = counts.groupBy("area_lat", "area_lon").agg(
        F.expr("sum(past) AS total")
    )
    hourly_counts = (
        area_totals.filter(f"total >= {MIN_PICKUPS_PER_WEEK * weeks}")
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")
        .join(counts, ["area_lat", "area_lon", "slot"], "left")
        .fillna(0)
        .selectExpr("*", "slot DIV 24 AS day", "pmod(slot, 24) AS hour")
    )
    with_shares = _with_seasonal_share(
        _with_seasonal_share(hourly_counts, "day", global_counts.sum(axis=1)),
        "hour",
        global_counts.sum(axis=0),
    )
    return with_shares.withColumn("origin", time_literal(start)).selectExpr(
        "area_lat",
        "area_lon",
        "timestampadd(HOUR, slot, origin) AS hour_start",
        "actual",
        f"total / {weeks} * day_share * hour_share AS forecast",
    )
