"""Lightweight file operations using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def children(self) -> list[str]:
        """Return the names of a directory's direct children, or [] if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Write a new file, creating parent directories. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename a directory. If the target already exists, its files are not overwritten."""
        self._system.mkdirs(target._path.getParent())
        self._system.rename(self._path, target._path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subdirectory of ``parent`` and delete only that subdirectory on exit."""
    path = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    temp_dir = Location(spark, path)
    temp_dir._system.mkdirs(temp_dir._path)
    try:
        yield path
    finally:
        temp_dir._system.delete(temp_dir._path, True)
