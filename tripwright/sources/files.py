"""File and directory operations on any file system that Spark is configured to access."""

from contextlib import closing
from posixpath import basename

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system: JavaObject = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_local(self) -> bool:
        """Whether this is the local file system."""
        return self._system.getUri().getScheme() == "file"

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        # Fetch the listing as one string, since each Py4J round trip costs a fraction of a millisecond.
        entries = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(path)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(entries).mkString("\n")
        )
        return sorted(basename(entry) for entry in listing.split("\n") if entry)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def write_text(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it exists."""
        self.write_bytes(path, text.encode())

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of a file or directory, failing if it does not exist."""
        if not self._system.exists(self._path(path)):
            raise FileNotFoundError(f"{path} does not exist")
        return self._system.makeQualified(self._path(path)).toString()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory created by this run."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, directory: str) -> None:
        """Mark a directory created by this run for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._path(directory))
