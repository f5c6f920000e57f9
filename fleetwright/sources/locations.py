"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = self._hadoop("fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, in the format Spark uses."""
        return self._files.makeQualified(self._handle).toString()

    def uri(self) -> str:
        """Return the full URI, for use with other file system libraries."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._files.isDirectory(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        # Concatenate in the JVM, so a large directory takes one Py4J call, not several per entry.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._handle)
        )
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_file = Location(
            self.spark, f"{self._handle.getParent()}/.draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"{self.path} was created by another writer")

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")


class PrivateFolder(Location):
    """A uniquely named directory. It is not shared, so its owner can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._handle, True)
