"""Parquet tables with atomic append, upsert and overwrite operations."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from itertools import takewhile
from posixpath import basename, dirname

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tripwright.operators.keyed import first_per_key
from tripwright.schemas import TEXT, build_schema
from tripwright.sources.files import HadoopFileSystem
from tripwright.sources.writes import READER_GRACE_SECONDS, Write, WriteDirectories

# Write kinds: full overwrite, date partition overwrite, append and upsert.
_FULL = "full"
_DATES = "dates"
_APPEND = "append"
_UPSERT = "upsert"
# A metadata-only initial write that references external Parquet files, and the file that stores their path.
_ADOPTED = "adopted"
_ADOPTED_PATH = "_adopted_path"
# A partial rewrite, and its manifest of retained paths. The new files and those paths make up the whole table.
_REST, _KEPT_PARTS = "rest", "_kept_parts"

MAX_SMALL_WRITES = 64
# Optional ``read`` column identifying a row's part, the smallest rewritable unit: a date partition or else a file.
PART_COLUMN = "stored_part"
# Optional ``read`` expression: true for rows in files written by the table, false for rows in adopted files.
NOT_IMPORTED_FILTER = f"{PART_COLUMN} != '{_ADOPTED}'"


class TableNotFound(LookupError):
    """Raised when no table exists at the given location."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``key`` is the upsert key. ``bookkeeping`` defines metadata columns that are stored but read only on request.
    If ``date_column`` is set, the table is partitioned by the date of ``dated_by``; otherwise that date is only
    used to cluster rewritten rows into files. Rows within each file are sorted by ``sorted_by``.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    bookkeeping: StructType = field(default_factory=StructType)
    date_column: str | None = None
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Snapshot:
    """The data paths of a table as of the write ``last``."""

    last: Write
    folders: list[str]
    upserts: list[str]
    adopted: str | None


@dataclass(frozen=True)
class PendingWrite:
    """An uncommitted write. ``read`` returns its rows; ``publish`` commits it and returns the row count."""

    read: Callable[[], DataFrame]
    publish: Callable[[], int]


def _is_incremental_write(write: Write) -> bool:
    return write.kind in (_APPEND, _UPSERT) and not write.revision


def _get_active_writes(writes: list[Write]) -> list[Write]:
    """Filter out writes superseded by a later table rewrite or by compaction."""
    active_writes = []
    for write in writes:
        if write.kind in (_FULL, _REST):
            active_writes.clear()
        while (
            write.kind in (_APPEND, _UPSERT)
            and write.revision
            and active_writes
            and _is_incremental_write(active_writes[-1])
        ):
            active_writes.pop()
        active_writes.append(write)
    return active_writes


class Table:
    """A Parquet table that supports one job adding rows, one job rewriting and any number of readers concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        self.spark = spark
        self.spec = spec
        self.location = f"{root.rstrip('/')}/{spec.name}"
        self._layout = [spec.date_column] if spec.date_column else []
        self._writes = WriteDirectories(spark, self.location, grace_seconds)
        self.bytes_freed = 0

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._writes.finished())

    def create(self, adopt: str | None = None) -> "Table":
        """Create the table if it does not exist, either empty or backed by the external Parquet files at ``adopt``.

        Adopted files are never modified. They are read in place until the table is first overwritten.
        """
        if not self.exists():
            initial_write = Write(0, 0, _ADOPTED if adopt else _FULL)
            fs = self._writes.files
            fs.make_folder(self._writes.folder(initial_write))
            if adopt:
                source_uri = HadoopFileSystem(self.spark, adopt).absolute(adopt)
                fs.write_text(
                    f"{self._writes.folder(initial_write)}/{_ADOPTED_PATH}", source_uri
                )
            self._writes.finish(initial_write)
        return self

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, so that a caller can read and later overwrite exactly the same data."""
        return self._snapshot_of(_get_active_writes(self._finished()))

    def snapshot_after(self, write: Write) -> Snapshot | None:
        """Return an incremental snapshot of the rows written after ``write`` and their later versions, if any.

        It may also include older rows as a result of compaction or rewrites.
        """
        later_writes = [
            active_write
            for active_write in _get_active_writes(self._finished())
            if active_write > write
        ]
        return self._snapshot_of(later_writes) if later_writes else None

    def read(self, *extra_columns: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the schema columns, followed by any metadata, date or ``PART_COLUMN`` columns in ``extra_columns``."""
        snapshot = snapshot or self.snapshot()
        key_columns = list(self.spec.key)
        dfs = self._added(snapshot)
        if snapshot.upserts:
            upserts_df = self._scan(snapshot.upserts)
            latest_df = (
                first_per_key(upserts_df, key_columns, ["write DESC"])
                if len(snapshot.upserts) > 1
                else upserts_df
            )
            dfs = [
                latest_df,
                *(df.join(upserts_df, key_columns, "left_anti") for df in dfs),
            ]
        return reduce(
            DataFrame.union,
            (df.selectExpr(*self.spec.schema.names, *extra_columns) for df in dfs),
        )

    def versions(
        self, *extra_columns: str, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include rows superseded by upserts. This plain scan allows predicate pushdown."""
        snapshot = snapshot or self.snapshot()
        dfs = self._added(snapshot) + (
            [self._scan(snapshot.upserts)] if snapshot.upserts else []
        )
        return reduce(
            DataFrame.union,
            (df.selectExpr(*self.spec.schema.names, *extra_columns) for df in dfs),
        )

    def data_files(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the partition date (if any), ``path``, ``bytes`` and ``rows`` of each data file the table wrote."""
        snapshot = snapshot or self.snapshot()
        file_metadata_df = self._scan(snapshot.folders + snapshot.upserts).selectExpr(
            *self._layout, "_metadata.file_path AS path", "_metadata.file_size AS bytes"
        )
        return file_metadata_df.groupBy(*file_metadata_df.columns).agg(
            F.expr("count(*) AS rows")
        )

    def has_tag(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(write.tag == tag for write in self._finished())

    def draft_append(self, df: DataFrame, tag: str = "") -> PendingWrite:
        """Stage an append without committing it."""
        return self._draft(
            self._balanced(df), self._finished()[-1].followed_by(_APPEND, tag)
        )

    def draft_upsert(self, df: DataFrame) -> PendingWrite:
        """Stage an upsert on the table's key. Keys must be unique within ``df``."""
        if not self.spec.key:
            raise ValueError(f"table {self.spec.name} has no key to upsert on")
        return self._draft(
            self._balanced(df), self._finished()[-1].followed_by(_UPSERT)
        )

    def draft_replacement(self, snapshot: Snapshot, df: DataFrame) -> PendingWrite:
        """Stage an overwrite of the snapshot's rows. Rows added since the snapshot are preserved."""
        return self._draft(self._balanced(df), snapshot.last.rewritten_as(_FULL))

    def draft_dates(self, snapshot: Snapshot, df: DataFrame) -> PendingWrite:
        """Stage an overwrite of the snapshot's date partitions that appear in ``df``, without repartitioning."""
        return self._draft(self._stored_form(df), snapshot.last.rewritten_as(_DATES))

    def draft_removal(
        self, snapshot: Snapshot, df: DataFrame, condition: str
    ) -> PendingWrite:
        """Stage a delete of rows matching the SQL ``condition``. ``df`` is the snapshot read with ``PART_COLUMN``.

        Only the affected partitions or files are rewritten, unless the table has adopted files or unmerged upserts.
        """
        affected_parts = [
            part
            for (part,) in df.filter(condition).select(PART_COLUMN).distinct().collect()
        ]
        retained_df = df.filter(f"({condition}) IS NOT TRUE")
        if not affected_parts:
            return PendingWrite(read=lambda: retained_df.limit(0), publish=lambda: 0)
        if snapshot.adopted or snapshot.upserts:
            return self.draft_replacement(snapshot, retained_df)
        affected_paths = {f"{self.location}/{part}" for part in affected_parts}
        affected_dirs = set(map(dirname, affected_paths))
        parts = [
            part
            for path in snapshot.folders
            for part in (self._parts(path) if path in affected_dirs else [path])
        ]
        rewrite_df = retained_df.filter(
            f"{PART_COLUMN} IN ({', '.join(map(repr, affected_parts))})"
        )
        return self._draft_rest(
            snapshot, rewrite_df, [part for part in parts if part not in affected_paths]
        )

    def append(self, df: DataFrame, tag: str = "", merge: bool = False) -> int:
        """Append rows and return the row count. This is a no-op if ``tag`` has already been committed.

        With ``merge``, small writes are compacted once they reach the threshold, which counts as a table rewrite.
        """
        writes = self._finished()
        if tag and any(write.tag == tag for write in writes):
            return 0
        row_count = self._draft(
            self._balanced(df), writes[-1].followed_by(_APPEND, tag)
        ).publish()
        if merge and len(_get_active_writes(writes)) >= MAX_SMALL_WRITES:
            self.merge_small_writes()
        return row_count

    def upsert(self, df: DataFrame) -> int:
        """Stage and commit an upsert."""
        return self.draft_upsert(df).publish()

    def replace(self, snapshot: Snapshot, df: DataFrame) -> int:
        """Stage and commit an overwrite of the snapshot's rows."""
        return self.draft_replacement(snapshot, df).publish()

    def rewrite(self) -> None:
        """Compact the whole table into a single write."""
        snapshot = self.snapshot()
        self.replace(
            snapshot, self.read(*self.spec.bookkeeping.names, snapshot=snapshot)
        )

    def merge_small_writes(self, limit: int | None = None) -> None:
        """Compact every ``limit`` new writes into one, to keep reads of a frequently written table fast.

        Once more than ``limit`` older write directories accumulate, the smaller half is compacted. That requires a
        full rewrite only if the table has adopted files or upserts, since upserts apply to all earlier writes.
        """
        limit = limit or MAX_SMALL_WRITES
        writes = _get_active_writes(self._finished())
        recent_writes = list(takewhile(_is_incremental_write, reversed(writes)))[::-1]
        snapshot = self._snapshot_of(writes)
        is_fragmented = (
            len(set(map(self._writes.write_of, snapshot.folders + snapshot.upserts)))
            - len(recent_writes)
            > limit
        )
        if is_fragmented and (snapshot.upserts or snapshot.adopted):
            self.rewrite()
        elif is_fragmented:
            self._merge_smaller_half(snapshot)
        elif len(recent_writes) >= limit:
            increment = self._snapshot_of(recent_writes)
            df = self.read(*self.spec.bookkeeping.names, snapshot=increment)
            self._draft(
                self._balanced(df),
                increment.last.rewritten_as(_UPSERT if increment.upserts else _APPEND),
            ).publish()

    def unused_folders(self) -> list[str]:
        """List unreferenced directories and files: superseded data and the output of failed or in-progress writes."""
        writes = _get_active_writes(self._finished())
        snapshot = self._snapshot_of(writes)
        used_paths = {*snapshot.folders, *snapshot.upserts}
        unused_paths = []
        used_writes = {*writes, *map(self._writes.write_of, used_paths)}
        for name in self._writes.files.names(self.location):
            write_dir = f"{self.location}/{name}"
            if (
                name.startswith("write=")
                and write_dir not in used_paths
                and (write := Write.named(name)).kind != _ADOPTED
            ):
                unused_paths += (
                    [part for part in self._parts(write_dir) if part not in used_paths]
                    if write in used_writes
                    else [write_dir]
                )
        return unused_paths

    def free_replaced(self) -> None:
        """Delete superseded files written by this instance once the grace period expires. Updates ``bytes_freed``."""
        # List commits first: a write committed concurrently by another thread looks unused but is not superseded.
        committed_writes = set(self._finished())
        superseded_paths = [
            path
            for path in self.unused_folders()
            if self._writes.write_of(path) in committed_writes
        ]
        self.bytes_freed += self._writes.retire(superseded_paths)

    def _merge_smaller_half(self, snapshot: Snapshot) -> None:
        bytes_by_write = Counter()
        for path in snapshot.folders:
            bytes_by_write[self._writes.write_of(path)] += self._writes.files.size(path)
        large_writes = dict(bytes_by_write.most_common(len(bytes_by_write) // 2))
        retained_paths = [
            path
            for path in snapshot.folders
            if self._writes.write_of(path) in large_writes
        ]
        compaction_snapshot = Snapshot(
            snapshot.last, sorted(set(snapshot.folders) - set(retained_paths)), [], None
        )
        self._draft_rest(
            snapshot,
            self.read(*self.spec.bookkeeping.names, snapshot=compaction_snapshot),
            retained_paths,
        ).publish()

    def _draft_rest(
        self, snapshot: Snapshot, df: DataFrame, retained_paths: list[str]
    ) -> PendingWrite:
        write = snapshot.last.rewritten_as(_REST)
        output_df = self._balanced(df)
        if self.spec.dated_by and not self._layout:
            # Cluster by date so that old rows that are never deleted land in separate files, which later deletes skip.
            output_df = (
                output_df.withColumn("_day", F.to_date(self.spec.dated_by))
                .hint("rebalance", "_day")
                .drop("_day")
            )
        pending_write = self._draft(output_df, write)
        manifest = "\n".join(
            path.removeprefix(f"{self.location}/") for path in retained_paths
        )
        self._writes.files.write_text(
            f"{self._writes.folder(write)}/{_KEPT_PARTS}", manifest
        )
        return pending_write

    def _finished(self) -> list[Write]:
        writes = self._writes.finished()
        if not writes:
            raise TableNotFound(
                f"there is no table at {self.location}; create the tables first"
            )
        return writes

    def _snapshot_of(self, writes: list[Write]) -> Snapshot:
        base_paths, upsert_paths, adopted_path = [], [], None
        for write in writes:
            write_dir = self._writes.folder(write)
            if write.kind == _DATES:
                overwritten_dates = set(map(basename, self._parts(write_dir)))
                base_paths = [
                    part
                    for path in base_paths
                    for part in self._parts(path)
                    if basename(part) not in overwritten_dates
                ]
            if write.kind == _REST:
                retained_parts = self._writes.files.read_text(
                    f"{write_dir}/{_KEPT_PARTS}"
                ).splitlines()
                base_paths = [f"{self.location}/{part}" for part in retained_parts]
            if write.kind == _ADOPTED:
                adopted_path = self._writes.files.read_text(
                    f"{write_dir}/{_ADOPTED_PATH}"
                )
            else:
                (upsert_paths if write.kind == _UPSERT else base_paths).append(
                    write_dir
                )
        return Snapshot(writes[-1], base_paths, upsert_paths, adopted_path)

    def _parts(self, path: str) -> list[str]:
        prefix = f"{self.spec.date_column}=" if self._layout else "part-"
        if basename(path).startswith(prefix):
            return [path]
        return [
            f"{path}/{name}"
            for name in self._writes.files.names(path)
            if name.startswith(prefix)
        ]

    def _added(self, snapshot: Snapshot) -> list[DataFrame]:
        """Return scans of all rows that did not come from an upsert."""
        dfs = [self._scan(snapshot.folders)] if snapshot.folders else []
        if snapshot.adopted:
            adopted_df = self.spark.read.schema(
                build_schema(self.spec.schema, self.spec.bookkeeping)
            ).parquet(snapshot.adopted)
            dfs.append(
                self._stored_form(adopted_df).selectExpr(
                    "*", f"'{_ADOPTED}' AS {PART_COLUMN}"
                )
            )
        return dfs

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = build_schema(
            self.spec.schema,
            self.spec.bookkeeping,
            write=TEXT,
            **dict.fromkeys(self._layout, DateType()),
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )
        part_expr = (
            f"'{self.spec.date_column}=' || {self.spec.date_column}"
            if self._layout
            else "_metadata.file_name"
        )
        return df.selectExpr(
            "*", f"'write=' || write || '/' || {part_expr} AS {PART_COLUMN}"
        )

    def _stored_form(self, df: DataFrame) -> DataFrame:
        spec, input_columns = self.spec, set(df.columns)
        fields = [
            *spec.schema,
            *(column for column in spec.bookkeeping if column.name in input_columns),
        ]
        cast_exprs = [
            f"CAST({column.name} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in fields
        ]
        return df.selectExpr(
            *cast_exprs,
            *(f"CAST({spec.dated_by} AS DATE) AS {name}" for name in self._layout),
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition date to avoid small files. Unlike ``repartition``, this splits skewed partitions."""
        output_df = self._stored_form(df)
        return output_df.hint("rebalance", *self._layout) if self._layout else output_df

    def _draft(self, df: DataFrame, write: Write) -> PendingWrite:
        if self.spec.sorted_by:
            df = df.sortWithinPartitions(*self._layout, *self.spec.sorted_by)
        write_dir = self._writes.folder(write)
        observation = Observation()
        df.observe(observation, F.expr("count(*) AS rows")).write.partitionBy(
            *self._layout
        ).parquet(write_dir)
        return PendingWrite(
            read=lambda: self._scan([write_dir]),
            publish=lambda: self._publish(write, observation.get["rows"]),
        )

    def _publish(self, write: Write, row_count: int) -> int:
        if row_count or write.kind in (_FULL, _REST):
            self._writes.finish(write)
        else:
            self._writes.abandon(write)
        if write.revision:
            self.free_replaced()
        return row_count
