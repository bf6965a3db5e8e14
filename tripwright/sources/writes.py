"""Atomic writes using commit markers.

Spark's append and overwrite modes can leave partial output on failure. Each write therefore goes to a new directory
and is committed only once an empty marker file with that directory's name exists::

    <location>/write=0000000003.0.append.<tag>.<random>/part-*.parquet
    <location>/_finished/write=0000000003.0.append.<tag>.<random>
"""

import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tripwright.sources.files import HadoopFileSystem

# How long superseded files are retained for queries that are still reading them.
READER_GRACE_SECONDS = 3600.0


@dataclass(frozen=True, order=True)
class Write:
    """A write directory ID. A rewrite reuses the ``number`` of the last write it covers, with a higher ``revision``."""

    number: int
    revision: int
    kind: str
    tag: str = ""
    nonce: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @property
    def name(self) -> str:
        """The directory name, which Spark reads as the partition column ``write``."""
        return f"write={self.number:010d}.{self.revision}.{self.kind}.{self.tag}.{self.nonce}"

    @classmethod
    def named(cls, name: str) -> "Write":
        """Parse a write from its directory name."""
        number, revision, kind, tag_and_nonce = name.removeprefix("write=").split(
            ".", 3
        )
        return cls(int(number), int(revision), kind, *tag_and_nonce.rsplit(".", 1))

    def followed_by(self, kind: str, tag: str = "") -> "Write":
        """Return a new incremental write with the next sequence number."""
        return Write(self.number + 1, 0, kind, tag)

    def rewritten_as(self, kind: str) -> "Write":
        """Return the next revision, which sorts directly after this write and before any added in the meantime."""
        return Write(self.number, self.revision + 1, kind)


class WriteDirectories:
    """Manages the write directories and commit markers under one location."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        self.location = location.rstrip("/")
        self.files = HadoopFileSystem(spark, location)
        self._grace_seconds = grace_seconds
        self._own: set[Write] = set()
        self._emptied: set[Write] = set()
        self._replaced_at: dict[str, float] = {}

    def folder(self, write: Write) -> str:
        """Return the output directory of a write."""
        return f"{self.location}/{write.name}"

    def finished(self) -> list[Write]:
        """List the committed writes, oldest first."""
        marker_names = self.files.names(f"{self.location}/_finished")
        return sorted(
            Write.named(name) for name in marker_names if name.startswith("write=")
        )

    def finish(self, write: Write) -> None:
        """Commit a write, making it visible to readers."""
        self.files.write_text(self._marker(write))
        self._own.add(write)

    def abandon(self, write: Write) -> None:
        """Abort an uncommitted write started by this run and delete its directory."""
        self.files.remove(self.folder(write))

    def write_of(self, path: str) -> Write:
        """Return the write whose directory is or contains ``path``."""
        return Write.named(path.removeprefix(f"{self.location}/").partition("/")[0])

    def retire(self, superseded_paths: Iterable[str]) -> int:
        """Mark paths as superseded, delete those whose grace period has expired, and return the bytes freed.

        Only writes committed by this instance are ever deleted. The commit marker of the latest tagged write is
        retained, because a restarted stream uses it to detect that its last micro-batch was committed.
        """
        now = time.monotonic()
        owned_writes = self._own.copy()
        bytes_freed = 0
        latest_tagged_write = max(
            (write for write in owned_writes if write.tag), default=None
        )
        for path in superseded_paths:
            write = self.write_of(path)
            if (
                write in owned_writes
                and now - self._replaced_at.setdefault(path, now) >= self._grace_seconds
            ):
                bytes_freed += self.files.size(path)
                self.files.remove(path)
                del self._replaced_at[path]
                if path == self.folder(write):
                    self._emptied.add(write)
        for write in self._emptied - {latest_tagged_write}:
            self.files.remove(self._marker(write))
            self._own.remove(write)
            self._emptied.remove(write)
        return bytes_freed

    def _marker(self, write: Write) -> str:
        return f"{self.location}/_finished/{write.name}"
