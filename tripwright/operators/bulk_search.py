"""Run a table of trip search requests in bulk, without cross-joining requests and trips.

Trips are partitioned into *lanes*: one per distance in whole kilometres, plus lane 0 with all trips, because a
distance of zero means no filter. Each request then reads a single lane.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.arrays import bucket_number
from tripwright.functions.times import epoch_micros, parse_event_time
from tripwright.operators.keyed import skew_safe_join
from tripwright.operators.ordered import OrderedGroups
from tripwright.operators.search import DEFAULT_LIMIT, RESULT_ORDER
from tripwright.sources.scratch import materialize, materialize_with_metric

# Index fan-out: trips per leaf page, and child pages per parent page.
PAGE_SIZE = 32
# Estimation error is limited to one start and one end quantile: at most 2/128 + 4/2000 of the lane, or 1.8%.
QUANTILES, _QUANTILE_ACCURACY = 128, 2000

# Sentinels, in epoch microseconds, for a missing bound or end time. Both lie far outside any real timestamp.
_DAWN, _NEVER = -(2**61), 2**61
_TRIP_COLUMNS = ("trip_id", "start_time", "end_time", "distance_km")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse requests into ``lane``, ``earliest`` start, ``latest`` end, limit (``wanted``) and a ``readable`` flag."""
    parsed = requests.withColumns(
        {"since": parse_event_time("start_time"), "until": parse_event_time("end_time")}
    )
    return parsed.withColumns(
        {name: epoch_micros(name) for name in ("since", "until")}
    ).selectExpr(
        "request_id",
        "coalesce(distance_eq, 0) AS lane",
        f"coalesce(since, {_DAWN}) AS earliest",
        f"coalesce(until, {_NEVER}) AS latest",
        f"coalesce(number_of_trips, {DEFAULT_LIMIT}) AS wanted",
        "(since IS NULL AND start_time != '' OR until IS NULL AND end_time != '') IS NOT TRUE AS readable",
    )


def _build_index_entries(trips: DataFrame) -> DataFrame:
    return trips.select(
        *_TRIP_COLUMNS,
        epoch_micros("start_time").alias("starts"),
        F.coalesce(epoch_micros("end_time"), F.lit(_NEVER)).alias("ends"),
        F.expr(
            "explode(IF(rint(distance_km) != 0, array(0D, rint(distance_km)), array(0D))) AS lane"
        ),
    )


def _summarise_pages(entries: DataFrame, num_levels: int) -> DataFrame:
    """Compute time ranges and counts for each ``page`` of ``PAGE_SIZE ** level`` consecutive trips, at every level."""
    entry_stats = entries.selectExpr(
        "lane",
        f"(rank - 1) DIV {PAGE_SIZE} AS page",
        "starts AS first_start",
        "starts AS last_start",
        "ends AS first_end",
        f"nullif(ends, {_NEVER}) AS last_end",
        "1 AS trips",
        f"CAST(ends < {_NEVER} AS INT) AS ended_trips",
    )
    agg_functions = {
        "first_start": "min",
        "last_start": "max",
        "first_end": "min",
        "last_end": "max",
    }
    aggregates = [
        F.expr(f"{agg_functions.get(name, 'sum')}({name}) AS {name}")
        for name in entry_stats.columns[2:]
    ]
    stack_args = ", ".join(
        f"{level}, page DIV {PAGE_SIZE ** (level - 1)}"
        for level in range(1, num_levels + 1)
    )
    leaf_pages = entry_stats.groupBy("lane", "page").agg(*aggregates)
    stacked = leaf_pages.selectExpr(
        "* EXCEPT (page)", f"stack({num_levels}, {stack_args}) AS (level, page)"
    )
    return stacked.groupBy("lane", "level", "page").agg(*aggregates)


def _expand_pages(searches: DataFrame, child_pages: DataFrame) -> DataFrame:
    """Replace each search's pages with the child pages that contain a match and are needed to reach its limit."""
    children = child_pages.selectExpr(
        "* EXCEPT (page)", "page AS inner_page", f"page DIV {PAGE_SIZE} AS page"
    )
    candidates = skew_safe_join(
        searches,
        children,
        ["lane", "page"],
        "inner",
        "last_start >= earliest AND first_end <= latest",
    )
    min_matches = f"""CASE WHEN first_start < earliest THEN 0
                               WHEN latest = {_NEVER} THEN trips
                               WHEN last_end <= latest THEN ended_trips
                               ELSE 1 END"""
    # A search without a limit keeps every page, so its pages need not share a window partition.
    preceding_window = """OVER (PARTITION BY request_id, IF(wanted = 0, inner_page, 0)
                      ORDER BY inner_page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    with_counts = candidates.selectExpr(
        "*", f"coalesce(sum({min_matches}) {preceding_window}, 0) AS found_before"
    )
    required_pages = with_counts.filter("wanted = 0 OR found_before < wanted")
    return required_pages.withColumn("page", F.col("inner_page")).select(
        *searches.columns
    )


def answer_search_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each request's exact matches, numbered by ``position``, or a single ``empty`` or ``error`` row.

    Each lane is ranked in result order and summarised in a multi-level page index. Requests descend the index
    through equi-joins, pruning pages that cannot be needed to reach their limit. The work per request therefore
    scales with the size of its result rather than the size of the trips table.
    """
    ranked = (
        OrderedGroups.of(_build_index_entries(trips), ["lane"], RESULT_ORDER)
        .numbered("rank")
        .rows
    )
    entries, max_lane_size = materialize_with_metric(ranked, "coalesce(max(rank), 0)")
    num_levels = 1
    while PAGE_SIZE ** (num_levels + 1) < max_lane_size:
        num_levels += 1
    pages = materialize(_summarise_pages(entries, num_levels))

    parsed = parse_requests(requests).selectExpr(
        "* EXCEPT (readable)", "readable AND wanted >= 0 AS answerable"
    )
    searches = parsed.filter("answerable").selectExpr("*", "0L AS page")
    for level in range(num_levels, 0, -1):
        searches = _expand_pages(searches, pages.filter(f"level = {level}"))
    paged = entries.selectExpr("*", f"(rank - 1) DIV {PAGE_SIZE} AS page")
    matches = skew_safe_join(
        searches,
        paged,
        ["lane", "page"],
        "inner",
        "starts >= earliest AND ends <= latest",
    )
    matches, match_count = materialize_with_metric(
        matches.select("request_id", "wanted", "rank", *_TRIP_COLUMNS), "count(*)"
    )

    numbered = (
        OrderedGroups.of(matches, ["request_id"], ["rank"], match_count)
        .numbered("position")
        .rows
    )
    results = numbered.filter("wanted = 0 OR position <= wanted")
    unmatched = parsed.join(
        matches.select("request_id").distinct(), "request_id", "left_anti"
    )
    return results.selectExpr(
        "request_id", "position", "'found' AS outcome", *_TRIP_COLUMNS
    ).unionByName(
        unmatched.selectExpr(
            "request_id",
            "0L AS position",
            "IF(answerable, 'empty', 'error') AS outcome",
        ),
        allowMissingColumns=True,
    )


def _build_histogram(trips: DataFrame) -> DataFrame:
    """Build a 2D histogram of each lane's trips, bucketed by start and end time quantiles."""
    entries = _build_index_entries(trips).select("lane", "starts", "ends")
    time_columns = ("starts", "ends")
    probabilities = ", ".join(f"{i / QUANTILES}D" for i in range(1, QUANTILES + 1))
    quantiles = entries.groupBy("lane").agg(
        *(
            F.expr(
                f"percentile_approx({name}, array({probabilities}), {_QUANTILE_ACCURACY}) AS {name}"
            )
            for name in time_columns
        )
    )
    # Give each quantile value its own bucket so that trips tied at that timestamp are counted exactly.
    edges = [
        f"sort_array(array_union({name}, transform({name}, at -> at + 1))) AS {name}_edges"
        for name in time_columns
    ]
    buckets = [
        bucket_number(name, f"{name}_edges", 2 * QUANTILES).alias(f"{name}_bucket")
        for name in time_columns
    ]
    return (
        skew_safe_join(
            entries,
            materialize(quantiles.selectExpr("lane", *edges)),
            ["lane"],
            "inner",
        )
        .groupBy("lane", *buckets)
        .agg(
            F.expr("min(starts) AS first_start"),
            F.expr("max(starts) AS last_start"),
            F.expr("min(ends) AS first_end"),
            F.expr("max(ends) AS last_end"),
            F.expr("count(*) AS trips"),
        )
    )


def estimate_search_counts(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Estimate the number of ``matches`` for each parseable request, to within 2% of its lane's trip count.

    Each estimate sums the overlapping buckets of the lane's histogram, whose size does not depend on the number of
    trips. Partially overlapping buckets are prorated.
    """
    parsed = parse_requests(requests)
    start_fraction = (
        "least(1, (last_start - earliest + 1) / (last_start - first_start + 1))"
    )
    end_fraction = "least(1, (latest - first_end + 1) / (last_end - first_end + 1))"
    overlap_condition = "readable AND last_start >= earliest AND first_end <= latest"
    # Assume trips that start later end later, so the two bounds exclude disjoint parts of a bucket.
    estimated_count = f"sum(trips * greatest(0, {start_fraction} + {end_fraction} - 1))"
    grouped = skew_safe_join(
        parsed, _build_histogram(trips), ["lane"], "left", overlap_condition
    ).groupBy("request_id", "readable")
    return grouped.agg(
        F.expr(
            f"IF(readable, CAST(rint(coalesce({estimated_count}, 0)) AS BIGINT), NULL) AS matches"
        )
    )
