"""Tests for table read consistency under committed, failed and concurrent writes."""

from pathlib import Path

import pytest

from tests.builders import (
    at_minute,
    column,
    make_event,
    make_df,
    records,
    write_parquet_file,
)
from tripwright import schemas
from tripwright.plans.setup import load_tables
from tripwright.schemas import LONG, build_schema
from tripwright.sources.scratch import materialize
from tripwright.sources.table import PART_COLUMN, Table, TableNotFound, TableSpec
from tripwright.sources.warehouse import create_tables

NUMBERS_SPEC = TableSpec("numbers", build_schema(id=LONG, value=LONG), key=("id",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a folder, oddly named"), NUMBERS_SPEC).create()


def make_numbers_df(spark, start, stop, value=0):
    return spark.range(start, stop, numPartitions=2).selectExpr(
        "id", f"{value} AS value"
    )


def test_new_tables_are_empty_with_expected_schemas(warehouse):
    expected = [schemas.EVENT, schemas.EVENT, schemas.TRACKER, schemas.TRIP]
    assert [table.read().schema for table in warehouse.main_tables.values()] == expected
    assert all(table.read().isEmpty() for table in warehouse.main_tables.values())


def test_create_and_load_tables_are_idempotent(spark, warehouse, datasets):
    assert load_tables(warehouse, datasets["awkward"], ["staged_events"]) == {
        "staged_events": 700
    }
    reopened = create_tables(spark, warehouse.root)
    assert load_tables(reopened, datasets["awkward"], ["staged_events"]) == {
        "staged_events": 0
    }
    assert reopened.staging.read().count() == 700


def test_adopted_files_are_read_in_place_and_never_modified(spark, tmp_path):
    source = Path(
        write_parquet_file(
            tmp_path / "old.parquet",
            [{"id": n, "value": 0} for n in range(3)],
            NUMBERS_SPEC.schema,
        )
    )
    original_bytes = source.read_bytes()
    Table(spark, str(tmp_path), NUMBERS_SPEC).create(adopt=str(source)).append(
        make_numbers_df(spark, 3, 4)
    )
    reopened = Table(spark, str(tmp_path), NUMBERS_SPEC, grace_seconds=0).create()
    reopened.upsert(make_numbers_df(spark, 1, 2, value=1))
    assert (
        [row["value"] for row in records(reopened.read(), "id")],
        reopened.unused_folders(),
    ) == ([0, 1, 0, 0], [])
    reopened.rewrite()
    assert [row["value"] for row in records(reopened.read(), "id")] == [0, 1, 0, 0]
    assert reopened.snapshot().adopted is None
    assert source.read_bytes() == original_bytes


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(TableNotFound):
        Table(spark, str(tmp_path), NUMBERS_SPEC).read()


def test_draft_is_invisible_until_published(spark, table):
    draft = table.draft_append(make_numbers_df(spark, 0, 3))
    assert (
        draft.read().count(),
        table.read().count(),
        len(table.unused_folders()),
    ) == (3, 0, 1)
    assert (draft.publish(), table.read().count(), table.unused_folders()) == (3, 3, [])


def test_tagged_append_is_idempotent_after_replace(spark, table):
    assert table.append(make_numbers_df(spark, 0, 3), "trigger-1") == 3
    table.replace(table.snapshot(), make_numbers_df(spark, 0, 0))
    assert table.append(make_numbers_df(spark, 0, 3), "trigger-1") == 0
    assert table.read().isEmpty()


def test_replace_preserves_concurrent_appends(spark, table):
    table.append(make_numbers_df(spark, 0, 3))
    pending_append = table.draft_append(make_numbers_df(spark, 10, 11))
    snapshot = table.snapshot()
    pending_append.publish()
    table.append(make_numbers_df(spark, 20, 21))
    table.replace(snapshot, table.read(snapshot=snapshot).filter("id = 1"))
    assert column(table.read(), "id") == [1, 10, 20]


def test_compaction_preserves_rows_and_bounds_directory_count(spark, table):
    table = Table(
        spark, str(Path(table.location).parent), NUMBERS_SPEC, grace_seconds=0
    )
    expected = {}
    for step, action in enumerate(
        "append append append upsert upsert upsert upsert append upsert".split()
    ):
        ids = range(step if action == "append" else step - 3, step + 1)
        getattr(table, action)(make_numbers_df(spark, ids.start, ids.stop, value=step))
        expected |= dict.fromkeys(ids, step)
        table.merge_small_writes(limit=2)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert len(table.snapshot().folders + table.snapshot().upserts) <= 4


def test_cleanup_removes_only_directories_written_by_same_run(spark, table):
    table.append(make_numbers_df(spark, 0, 1))
    existing_dirs = table.snapshot().folders
    reopened = Table(
        spark, str(Path(table.location).parent), NUMBERS_SPEC, grace_seconds=0
    )
    reopened.append(make_numbers_df(spark, 1, 2), "trigger-1")
    reopened.append(make_numbers_df(spark, 2, 3), "trigger-2")
    *_, first_dir, second_dir = reopened.snapshot().folders
    reopened.rewrite()
    assert [
        Path(path).exists() for path in (*existing_dirs, first_dir, second_dir)
    ] == [True, True, False, False]
    assert reopened.has_tag("trigger-2")
    assert column(table.read(), "id") == [0, 1, 2]


def test_delete_rewrites_and_removes_only_affected_files(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "a folder, oddly named"), NUMBERS_SPEC, grace_seconds=0
    ).create()
    table.append(make_numbers_df(spark, 0, 4))
    table.append(make_numbers_df(spark, 4, 8))
    files_before = set(table.read().inputFiles())
    for id_to_delete in (1, 99):
        table.draft_removal(
            table.snapshot(), table.read(PART_COLUMN), f"id = {id_to_delete}"
        ).publish()
    assert column(table.read(), "id") == [0, 2, 3, 4, 5, 6, 7]
    assert len(files_before & set(table.read().inputFiles())) == 3
    assert table.bytes_freed > 0
    assert table.unused_folders() == []


def test_write_committed_during_cleanup_is_preserved(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), NUMBERS_SPEC, grace_seconds=0).create()
    pending_append = table.draft_append(make_numbers_df(spark, 0, 2))
    list_unused = table.unused_folders

    def list_unused_then_publish():
        unused = list_unused()
        pending_append.publish()
        return unused

    monkeypatch.setattr(table, "unused_folders", list_unused_then_publish)
    table.free_replaced()
    assert column(table.read(), "id") == [0, 1]


def test_date_partition_overwrite_preserves_other_partitions(spark, warehouse):
    archive = warehouse.archive
    archive.append(
        make_df(spark, [make_event(1, 1), make_event(2, 1, timestamp=at_minute(1440))])
    )
    archive.draft_dates(
        archive.snapshot(), make_df(spark, [make_event(3, 1)])
    ).publish()
    assert column(archive.read(), "event_id") == [2, 3]
    assert Path(archive.unused_folders()[-1]).name == "event_date=2024-01-01"


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)
