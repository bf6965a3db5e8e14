"""Web archives (WARC 1.1): writing pages, making whole-file gzip archives seekable, and reading records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially. Normalisation
decompresses it once, rewrites each record as its own gzip member and indexes the members in a sidecar file. This gives
tasks random access to records, and the archive remains a valid ``.warc.gz`` for other tools.
"""

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from io import BytesIO
from posixpath import basename, dirname
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.tasks import map_batches, materialise, materialise_with_metrics
from tripwright.operators.keyed import skew_safe_join
from tripwright.sources.files import HadoopFileSystem

SIDECAR_SUFFIX = ".index.jsonl"

_LINE_END = "\r\n"
_RECORD_END = 2 * _LINE_END
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 64 << 20
_READ_BYTES = 4 << 20

_SIDECAR_SCHEMA = "offset long, length long, record_type string, record_id string, url string, payload_digest string"
_REPORT_SCHEMA = "source string, archive string, records long, error string"
_RECORD_SCHEMA = "record_type string, record_id string, url string, headers map<string,string>, payload binary"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 100_000,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new directory, as one gzip stream per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response record and the others as revisit records. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and line breaks in URLs are percent-encoded. Pages with a null id are always written as responses,
    and duplicate rows produce duplicate records.
    """
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    eligible = materialise(
        payloads.filter(F.octet_length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = eligible.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = materialise(
        skew_safe_join(
            eligible, originals, ["digest"], "inner", "page_id < original"
        ).distinct()
    )
    records = payloads.join(revisits, ["page_id", "digest"], "left").select(
        _format_record(crawled_at)
    )
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(
        output_dir, compression="gzip", lineSep=_RECORD_END
    )


def _build_record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so task retries are idempotent and a revisit can reference its original record."""
    md5_hex = F.md5(
        F.concat_ws(":", F.coalesce(page_id.cast("string"), "url"), "digest")
    )
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(crawled_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_header = F.format_string(
        _LINE_END.join(
            [
                "HTTP/1.1 200 OK",
                "Content-Type: text/html; charset=utf-8",
                "Content-Length: %d",
                "",
                "",
            ]
        ),
        F.octet_length("payload"),
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(F.col("page_id")),
        "WARC-Date": F.lit(f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.expr(
            r"coalesce(replace(replace(url, '\r', '%0D'), '\n', '%0A'), 'about:blank')"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id(F.col("original"))),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines),
        F.lit(_RECORD_END),
        http_header,
        body,
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite every ``*.gz`` archive under ``source`` into the new directory ``target``, one gzip member per record.

    Each file is streamed by one task in constant memory and gets a JSON Lines sidecar with the offset and length
    of each member. Returns one row per file: ``source``, ``archive``, its number of ``records`` and an ``error``,
    which is null unless the file is corrupt. Records before the point of corruption are kept and indexed.

    Tasks access both directories through ``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
    """
    fs = HadoopFileSystem(spark, target)
    if fs.names(target):
        raise FileExistsError(f"{target} is not empty")
    fs.make_folder(target)
    listing = spark.read.format("binaryFile").load(
        source, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    paths, metrics = materialise_with_metrics(
        listing.select("_metadata.file_path"), files="count(*)"
    )
    rewrite = partial(
        _normalise_files,
        target=quote(fs.absolute(target), safe=":/@"),
        level=compression_level,
    )
    return materialise(
        map_batches(
            paths.repartition(max(metrics["files"], 1)), rewrite, _REPORT_SCHEMA
        )
    )


def _normalise_files(paths: pa.RecordBatch, target: str, level: int) -> Iterator[dict]:
    for source in paths["file_path"].to_pylist():
        stem = re.sub(r"(\.warc|\.txt)?\.gz$", "", basename(source)).lstrip("._")
        archive = (
            f"{target}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
        )
        count, error = 0, None
        fs, path = _resolve_filesystem(source)
        with (
            fs.open_input_stream(
                path, compression=None, buffer_size=_READ_BYTES
            ) as compressed,
            _open_atomic_output(archive + SIDECAR_SUFFIX) as sidecar,
            _open_atomic_output(archive) as output,
        ):
            try:
                for entry in _recompress_records(
                    gzip.GzipFile(fileobj=compressed, mode="rb"), output, level
                ):
                    sidecar.write(f"{json.dumps(entry)}\n".encode())
                    count += 1
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
        yield {
            "source": [source],
            "archive": [archive],
            "records": [count],
            "error": pa.array([error], pa.string()),
        }


def _recompress_records(
    stream: BinaryIO, members: BinaryIO, level: int
) -> Iterator[dict]:
    """Write each record as a separate gzip member and yield its sidecar index entry."""
    while header := _read_header(stream):
        raw_header, fields = header
        offset = members.tell()
        remaining = int(fields["content-length"])
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        # Delay writes by one chunk, so a truncated record that fits in a single read produces no partial output.
        pending = compressor.compress(raw_header)
        while remaining:
            chunk = stream.read(min(remaining, _READ_BYTES))
            if len(chunk) < min(remaining, _READ_BYTES):
                raise EOFError("the archive ends inside a record")
            members.write(pending)
            pending = compressor.compress(chunk)
            remaining -= len(chunk)
        members.write(
            pending + compressor.compress(_RECORD_END.encode()) + compressor.flush()
        )
        yield {
            "offset": offset,
            "length": members.tell() - offset,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest"),
        }


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at end of file."""
    while (raw_header := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not raw_header:
        return None
    if not raw_header.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    fields, name = {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw_header))).rstrip(
        b"\r\n"
    ):
        raw_header += line
        field = line.decode(errors="replace").rstrip("\r\n")
        if field[0] in " \t" and name:
            fields[name] += f" {field.strip()}"
        else:
            name = field.partition(":")[0].lower()
            fields[name] = field.partition(":")[2].strip(" \t")
    if not line or not fields.get("content-length", "").isdecimal():
        raise ValueError("a record's header is cut off or has no length")
    return raw_header + line, fields


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and move it to ``uri`` on success. Task retries write identical bytes."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{dirname(path)}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per record of the normalised archives in a directory, reading only the sidecar files.

    Each row has the ``archive`` and the member's ``offset`` and ``length``, plus ``record_type``, ``record_id``,
    ``url`` and ``payload_digest`` for filtering records before :func:`read_records` fetches them.
    """
    entries = spark.read.schema(_SIDECAR_SCHEMA).json(
        directory, pathGlobFilter=f"*{SIDECAR_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive",
        F.regexp_replace("_metadata.file_path", f"{re.escape(SIDECAR_SUFFIX)}$", ""),
    )


def read_records(index: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Fetch the records listed in ``index``, distributing each archive across tasks in splits of ``split_bytes``.

    Returns ``record_type``, ``record_id``, ``url``, all ``headers`` keyed by lowercase name, and the ``payload``:
    the HTTP body as stored, or the entire content block for non-HTTP records.
    """
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = index.select("archive", "offset", "length")
    members = members.repartition(
        num_partitions, "archive", F.floor(F.col("offset") / split_bytes)
    )
    return map_batches(
        members.sortWithinPartitions("archive", "offset"),
        _fetch_records,
        _RECORD_SCHEMA,
    )


def _fetch_records(members: pa.RecordBatch) -> Iterator[dict]:
    for archive, offset, lengths in _group_adjacent_members(members):
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as file:
            buffer = BytesIO(file.read_at(sum(lengths), offset))
        headers, payloads = zip(
            *(_parse_member(buffer.read(length)) for length in lengths)
        )
        field_map = {
            "record_type": "warc-type",
            "record_id": "warc-record-id",
            "url": "warc-target-uri",
        }
        yield {
            **{
                name: pa.array([fields.get(key) for fields in headers], pa.string())
                for name, key in field_map.items()
            },
            "headers": pa.array(headers, pa.map_(pa.string(), pa.string())),
            "payload": pa.array(payloads, pa.binary()),
        }


def _group_adjacent_members(
    members: pa.RecordBatch,
) -> Iterator[tuple[str, int, list[int]]]:
    """Coalesce contiguous members into range reads, yielding the archive, start offset and member lengths of each."""
    current_archive = None
    start = 0
    end = 0
    lengths = []
    for archive, offset, length in zip(*members.to_pydict().values()):
        if (archive, offset) != (
            current_archive,
            end,
        ) or end - start >= _READ_BYTES // 4:
            if lengths:
                yield current_archive, start, lengths
            current_archive = archive
            start = offset
            lengths = []
        lengths.append(length)
        end = offset + length
    if lengths:
        yield current_archive, start, lengths


def _parse_member(member: bytes) -> tuple[dict[str, str], bytes]:
    record = BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = _read_header(record)
    block = record.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_RECORD_END.encode())[2] if is_http else block


def describe_pages(records: DataFrame) -> DataFrame:
    """Summarise the pages written by :func:`write_archives`, resolving each revisit to its response record.

    Returns ``page_id``, the ``payload_bytes`` and SHA-1 ``payload_digest`` of the payload as read back,
    ``record_type``, and ``refers_to``, the id of the original page for revisit records.
    """
    record_stats = materialise(
        records.selectExpr(
            "try_cast(headers['page-id'] AS long) AS page_id",
            "record_type",
            "coalesce(headers['warc-refers-to'], record_id) AS holder",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )
    responses = record_stats.filter("record_type = 'response'")
    originals = responses.select(
        "holder", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    revisits = record_stats.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    pages = responses.unionByName(
        skew_safe_join(revisits, originals.distinct(), ["holder"]),
        allowMissingColumns=True,
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
