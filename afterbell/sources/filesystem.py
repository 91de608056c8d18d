"""Directory metadata via the Hadoop FileSystem API, supporting any path that Spark can read."""

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A path on the session's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._filesystem = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._filesystem.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._filesystem.mkdirs(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, for use by other processes."""
        return self._filesystem.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the path."""
        return self._filesystem.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> Iterator[str]:
        """Return non-hidden entry names in arbitrary order; empty if the directory is missing."""
        if not self.exists() or not (entries := self._list()):
            return iter(())
        # Fetch all paths as one "{path,path}" string to avoid three JVM round trips per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        serialized_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = (
            name[:-1]
            for name in serialized_paths.split(f"{paths[0].getParent().toString()}/")[
                1:
            ]
        )
        return (name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def modification_times(self) -> dict[str, int]:
        """Return subdirectory modification times in milliseconds, if the file system tracks them."""
        entries = filter(lambda entry: entry.isDirectory(), self._list())
        return {
            entry.getPath().getName(): entry.getModificationTime() for entry in entries
        }

    def holds_a_file(self) -> bool:
        """Return whether the directory contains a non-hidden file, stopping at the first match."""
        entries = self._filesystem.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if entry.isFile() and not entry.getPath().getName().startswith(
                _HIDDEN_PREFIXES
            ):
                return True
        return False

    def folders_holding(self, pattern: str) -> list["Folder"]:
        """Return the parent directory of each file matching a relative glob, newest file first."""
        matches = self._filesystem.globStatus((self / pattern)._hadoop_path) or ()
        sorted_matches = sorted(matches, key=lambda match: -match.getModificationTime())
        return [
            Folder(self._spark, entry.getPath().getParent().toString())
            for entry in sorted_matches
        ]

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._filesystem.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _list(self) -> Sequence:
        return self._filesystem.listStatus(self._hadoop_path)

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)
