"""Tests for writing, normalising and reading WARC archives."""

import gzip
import hashlib
import json
import random
from datetime import UTC, datetime

import pytest

from tests.llm.corpus import with_conflicting_columns
from tripwright.llm import warc


def round_trip(spark, tmp_path, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    warc.write_archives(
        pages_df,
        f"{tmp_path}/whole files",
        datetime(2024, 1, 1, tzinfo=UTC),
        records_per_file=3,
    )
    report = warc.normalise_archives(
        spark, f"{tmp_path}/whole files", f"{tmp_path}/100% seekable"
    ).collect()
    assert sum(row.records for row in report) == len(rows) and not any(
        row.error for row in report
    )
    return warc.read_records(
        warc.read_index(spark, f"{tmp_path}/100% seekable"), split_bytes=500
    )


def make_resource_record(record_number, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_number}>\r\nNote: folded\r\n  value\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_stores_large_duplicates_as_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0😀"
    rows = [
        (1, "http://a/", large_html),
        (9, None, large_html),
        (4, "http://a/\r\nWARC-Type: revisit", large_html),
        (4, "", large_html),
    ]
    rows += [
        (2, "b", small_html),
        (3, "b", small_html),
        (5, "c", None),
        (6, "c", ""),
        (7, "d", warc_like_html),
        (8, "e", "y" * 9_000_000),
    ]
    rows += [(9, None, large_html), (None, "f", large_html)]
    actual = warc.describe_pages(round_trip(spark, tmp_path, rows)).collect()
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 9) if page_id in (1, 4) else ("response", None)),
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in rows
        )
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.describe_pages(round_trip(spark, tmp_path, [])).count() == 0


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [
        random.Random(size).randbytes(size) for size in (0, 1, 70_000, 5_000_000, 12)
    ]
    records = [
        make_resource_record(*indexed_block) for indexed_block in enumerate(blocks)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/crawl.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    archive_path, index_path = sorted((tmp_path / "out").iterdir())
    content = archive_path.read_bytes()
    entries = map(json.loads, index_path.read_text().splitlines())
    assert [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == records
    assert gzip.decompress(content) == b"".join(records)
    [selected_record] = warc.read_records(
        warc.read_index(spark, f"{tmp_path}/out").filter("record_id = '<urn:test:2>'")
    ).collect()
    assert (selected_record.payload, selected_record.headers["note"]) == (
        blocks[2],
        "folded value",
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # These archives are corrupted on purpose.
    valid_archive = make_resource_record(1, b"first") + make_resource_record(
        2, random.Random(0).randbytes(900_000)
    )
    corrupt_archives = {
        "cut": gzip.compress(valid_archive)[:-5000],
        "short": gzip.compress(valid_archive[:-99]),
        "plain": b"not compressed",
    }
    (tmp_path / "in").mkdir()
    for name, content in corrupt_archives.items():
        (tmp_path / f"in/{name}.gz").write_bytes(content)
    report = (
        warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        .orderBy("source")
        .collect()
    )
    assert [(row.records, bool(row.error)) for row in report] == [
        (1, True),
        (0, True),
        (1, True),
    ]
    assert [
        row.payload
        for row in warc.read_records(
            warc.read_index(spark, f"{tmp_path}/out")
        ).collect()
    ] == [b"first"] * 2
