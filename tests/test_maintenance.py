"""Tests for event deduplication, purging expired trips and archive compaction."""

import pytest

from tests.builders import (
    at_minute,
    column,
    make_event,
    make_df,
    records,
    make_feed_event,
    trip,
    trip_id,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql
from tripwright import schemas
from tripwright.plans.ingest import ingest_events
from tripwright.plans.maintenance import (
    RowCountMismatch,
    compact_archive,
    deduplicate_staging,
)
from tripwright.plans.retention import PurgeReport, purge_expired_trips
from tripwright.plans.setup import register_external_tables
from tripwright.queries import lifecycle as queries
from tripwright.sources.table import Table
from tripwright.sources.warehouse import Warehouse

EVENTS = [
    make_event(n, n // 2, timestamp=at_minute(1440 * (n % 2) + n)) for n in range(12)
] + [make_event(12, 6, timestamp=at_minute(9000))]


@pytest.fixture
def scattered(spark, warehouse):
    for batch in (EVENTS[:4], EVENTS[4:8], EVENTS[8:]):
        warehouse.archive.append(make_df(spark, batch))
    return warehouse


def count_files_per_date(warehouse):
    return [
        row["count"]
        for row in records(
            warehouse.archive.data_files().groupBy("event_date").count(), "event_date"
        )
    ]


def test_deduplication_keeps_first_occurrence_unchanged(spark, warehouse):
    first_event = make_event(1, 1, None, status=None)
    other_event = make_event(3, 1, "dropoff")
    warehouse.staging.append(
        make_df(spark, [{**first_event, "event_id": 2}, first_event, other_event])
    )
    deduplicate_staging(warehouse)
    assert records(warehouse.staging.read(), "event_id") == [first_event, other_event]


def test_compaction_rewrites_only_fragmented_partitions(scattered):
    assert count_files_per_date(scattered) == [3, 3, 1]
    assert compact_archive(scattered) == 2
    assert compact_archive(scattered) == 0
    assert count_files_per_date(scattered) == [1, 1, 1]
    assert records(scattered.archive.read(), "event_id") == EVENTS


def test_compaction_partitions_external_archive_by_date(spark, tmp_path):
    write_parquet_file(tmp_path / "archived_events.parquet", EVENTS, schemas.EVENT)
    warehouse = register_external_tables(
        Warehouse(spark, str(tmp_path / "tables")), str(tmp_path), ["archived_events"]
    )
    compact_archive(warehouse)
    assert count_files_per_date(warehouse) == [1, 1, 1]
    assert records(warehouse.archive.read(), "event_id") == EVENTS


def test_compaction_skips_files_that_meet_target_size(scattered):
    assert compact_archive(scattered, target_file_bytes=100) == 0


def test_interrupted_compaction_leaves_archive_unchanged_and_can_be_retried(
    scattered, stopped
):
    with stopped("before", "archived_events"):
        compact_archive(scattered)
    assert records(scattered.archive.read(), "event_id") == EVENTS
    assert compact_archive(scattered) == 2
    assert records(scattered.archive.read(), "event_id") == EVENTS


def test_compaction_is_not_committed_on_row_count_mismatch(scattered, monkeypatch):
    original_draft_dates = Table.draft_dates
    monkeypatch.setattr(
        Table,
        "draft_dates",
        lambda table, snapshot, df: original_draft_dates(
            table, snapshot, df.filter("event_id > 0")
        ),
    )
    with pytest.raises(RowCountMismatch):
        compact_archive(scattered)
    assert records(scattered.archive.read(), "event_id") == EVENTS


def test_compaction_preserves_rows_and_reduces_file_count(spark, datasets):
    result_df = queries.compact_archive(spark, datasets["awkward"])
    assert_matches_sql(
        result_df.drop("files_before", "files_after"),
        datasets["awkward"],
        queries.ARCHIVE_PER_DATE_SQL,
    )
    partition_stats = result_df.collect()
    assert all(1 <= row.files_after <= row.files_before for row in partition_stats)
    assert sum(row.files_after for row in partition_stats) < sum(
        row.files_before for row in partition_stats
    )


def test_reingesting_feed_does_not_restore_removed_duplicates(spark, warehouse):
    feed = [make_feed_event(1, 1, 1), make_feed_event(1, 1, 1) | {"feed_id": 2}]
    ingest_events(warehouse, make_df(spark, feed, schemas.FEED))
    deduplicate_staging(warehouse)
    assert (
        ingest_events(
            warehouse, make_df(spark, [*feed, make_feed_event(3, 2, 2)], schemas.FEED)
        ).events_inserted
        == 1
    )
    assert column(warehouse.staging.read(), "event_id") == [1, 3]


@pytest.fixture
def aged(spark, tmp_path):
    """Return a warehouse in which trips 1, 5 and "odd" have expired.

    Trip 2 is still staged, trip 3 has a recent event and trip 4 has a recent flush timestamp.
    """
    warehouse = Warehouse(spark, str(tmp_path), grace_seconds=0).create_missing()
    archived_events = [
        make_event(1, trip_id(1).upper()),
        make_event(2, 2),
        make_event(3, 3),
        make_event(4, 4),
        make_event(5, "odd"),
        make_event(5000, 3),
    ]
    tracker_rows = [
        {"trip_id": trip_id(n), "flushed_at": flushed_at}
        for n, flushed_at in ((1, at_minute(9)), (4, at_minute(4000)), (5, None))
    ]
    warehouse.staging.append(make_df(spark, [make_event(6, 2)]))
    warehouse.archive.append(make_df(spark, archived_events))
    warehouse.tracker.append(make_df(spark, tracker_rows, schemas.TRACKER))
    warehouse.trips.append(make_df(spark, [trip(1), trip(3)], schemas.TRIP))
    return warehouse


def assert_purged(warehouse):
    assert column(warehouse.archive.read(), "event_id") == [2, 3, 4, 5000]
    assert column(warehouse.tracker.read(), "trip_id") == [trip_id(4)]
    assert column(warehouse.trips.read(), "trip_id") == [trip_id(3)]


def test_purge_deletes_whole_trips_without_rewriting_other_partitions(aged):
    recent_files = set(
        aged.archive.read()
        .filter("event_id = 5000")
        .selectExpr("input_file_name()")
        .first()
    )
    report = purge_expired_trips(aged, at_minute(4000))
    assert (
        report.archived_rows,
        report.tracker_rows,
        report.trip_rows,
        report.bytes_unused,
    ) == (2, 2, 1, 0)
    assert report.bytes_freed > 0
    assert recent_files <= set(aged.archive.read().inputFiles())
    assert purge_expired_trips(aged, at_minute(4000)) == PurgeReport()
    compact_archive(aged)
    assert_purged(aged)


def test_retry_completes_interrupted_purge_and_reports_unused_bytes(
    spark, aged, stopped
):
    with stopped("before", "trip_tracker"):
        purge_expired_trips(aged, at_minute(4000))
    report = purge_expired_trips(
        Warehouse(spark, aged.root, grace_seconds=0), at_minute(4000)
    )
    assert (report.tracker_rows, report.bytes_freed) == (2, 0)
    assert report.bytes_unused > 0
    assert_purged(aged)
