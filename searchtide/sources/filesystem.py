"""File utilities built on the Hadoop FileSystem API, for any storage that Spark supports."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        self.spark = spark
        self.path = os.fspath(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, in the format used by ``DataFrame.inputFiles``."""
        return self._system.makeQualified(self._path).toUri().toString().rstrip("/")

    def overlaps(self, other: StoragePath) -> bool:
        """Return whether the paths are equal or one contains the other."""
        self_uri = f"{self.uri()}/"
        other_uri = f"{other.uri()}/"
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete this directory now, but only if ``make_temporary`` created it."""
        if self._system.cancelDeleteOnExit(self._path):
            self.remove()

    def remove(self) -> None:
        """Recursively delete this path. Only use on paths the caller created in this run."""
        self._system.delete(self._path, True)
