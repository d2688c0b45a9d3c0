"""Path operations on any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or folder, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}") if name else self

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._file_system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM, since fetching each name takes three Py4J round trips.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._path).getLen()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. An existing file is never overwritten."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename to ``target``, which must not exist, creating its parent folder if needed."""
        parent = target._path.getParent()
        if not self._file_system.exists(parent):
            self._file_system.mkdirs(parent)
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
