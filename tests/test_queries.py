"""Tests that compare each query with its reference SQL on sample, edge-case and empty datasets."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import get_executed_plan
from tests.comparison import assert_matches_sql
from tripwright.queries.catalog import get_all_queries, get_reference_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since queries this small spend most of their time waiting."""

    def compare_with_sql(name: str, dataset: str) -> None:
        query, data_dir = QUERIES[name], datasets[dataset]
        result_df = query(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
        )
        assert_matches_sql(result_df, data_dir, get_reference_sql(query))

    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
@pytest.mark.parametrize("dataset", ["awkward", "empty", "small"])
def test_query_matches_its_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, datasets, name
):
    assert QUERIES[name](spark, datasets["empty"]).collect() == []


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("detect_complete_trips", "trip_id:string"),
        ("late_event_report", "event_id:bigint,timestamp:timestamp_ntz"),
        ("single_line_address", "feed_id:bigint,location:struct<address:string>"),
    ],
)
def test_scans_prune_unused_columns(spark, datasets, name, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(QUERIES[name](spark, datasets["small"])),
    )
    assert set(read_schemas) == {columns}


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
