"""A minimal wrapper around the Hadoop FileSystem API, for any storage Spark can access."""

from __future__ import annotations

from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a local disk. Intended only for metadata operations and small text files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI as Spark resolves it, for libraries that access storage directly."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid a JVM round trip per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_file(self, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot make the folder {self}")

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted when the application exits. It must not already exist."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"cannot make the new folder {self}")
        self._files.deleteOnExit(self._path)

    def move_to(self, target: SharedPath) -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    @cached_property
    def _path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)
