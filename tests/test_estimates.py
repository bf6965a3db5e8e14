"""Check that approximate queries stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.builders import records
from tests.comparison import run_sql
from tripwright.queries import estimates, search


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, datasets):
    return datasets[request.param]


def pair_with_exact_rows(approx_df, data_dir, sql, *join_keys):
    """Pair each approximate row with the exact row for the same key, asserting a one-to-one match."""
    exact_by_key = {
        tuple(row[key] for key in join_keys): row
        for row in run_sql(data_dir, sql).to_pylist()
    }
    pairs = [
        (row, exact_by_key.pop(tuple(row[key] for key in join_keys)))
        for row in records(approx_df)
    ]
    assert not exact_by_key
    return pairs


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    approx_df = estimates.approx_active_people(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        approx_df, data_dir, estimates.EXACT_ACTIVE_PEOPLE_SQL, "grain", "period_start"
    ):
        for column in ("riders", "drivers", "trips"):
            assert row[column] == pytest.approx(exact[column], rel=0.05)


def test_wait_percentiles_are_within_half_percent_rank_error(spark, data_dir):
    approx_df = estimates.approx_completion_wait(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        approx_df, data_dir, estimates.COMPLETION_WAITS_SQL, "start_date"
    ):
        waits = exact["waits"]
        assert row["trips"] == len(waits)
        assert (
            waits[0]
            <= row["p50_seconds"]
            <= row["p90_seconds"]
            <= row["p99_seconds"]
            <= waits[-1]
        )
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert (
                bisect_left(waits, estimate)
                <= (percentile / 100 + 0.005) * len(waits) + 1
            )
            assert (
                bisect_right(waits, estimate)
                >= (percentile / 100 - 0.005) * len(waits) - 1
            )


def test_includes_all_frequent_addresses_and_excludes_rare_ones(spark, data_dir):
    exact_counts = {
        row["address"]: row["pickups"]
        for row in run_sql(data_dir, estimates.PICKUPS_PER_ADDRESS_SQL).to_pylist()
    }
    approx_counts = dict(estimates.approx_frequent_addresses(spark, data_dir).collect())
    total = sum(exact_counts.values())
    assert approx_counts.keys() >= {
        address for address, pickups in exact_counts.items() if pickups >= 0.005 * total
    }
    for address, estimate in approx_counts.items():
        assert exact_counts[address] >= 0.004 * total
        assert abs(estimate - exact_counts[address]) <= 0.001 * total


def test_search_count_error_is_within_two_percent_of_same_distance_trips(
    spark, data_dir
):
    approx_df = search.approx_search_counts(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        approx_df, data_dir, search.EXACT_SEARCH_COUNTS_SQL, "request_id"
    ):
        assert row["readable"] == exact["readable"]
        if exact["readable"]:
            assert row["matches"] >= 0
            assert (
                abs(row["matches"] - exact["matches"])
                <= 1 + 0.02 * exact["same_distance"]
            )
        else:
            assert row["matches"] is None
