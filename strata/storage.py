"""Access to folders and small text files on any file system that Spark supports."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

from strata.functions.times import EPOCH


class StorageUsage(NamedTuple):
    files: int
    size_bytes: int


class StoragePath:
    """A path on local disk, HDFS or an object store. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the session and working directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def is_local(self) -> bool:
        """Whether the path is on a local disk or mount rather than a storage service."""
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the names of this folder's direct children that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def modified_at(self) -> datetime:
        status = self._file_system.getFileStatus(self._hadoop_path)
        return EPOCH + timedelta(milliseconds=status.getModificationTime())

    def usage(self) -> StorageUsage:
        """Return the count and total size of the files at or below this path."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        parent = self.path.rpartition("/")[0]
        temp_file = StoragePath(self.spark, f"{parent}/.draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path, raising ``FileExistsError`` if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or ()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedDirectory(StoragePath):
    """A randomly named folder owned by this process, and therefore the only kind it may delete."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_partition(self, column: str, value: int) -> None:
        """Delete the ``<column>=<value>`` subfolder for an integer partition column."""
        self._file_system.delete((self / f"{column}={value:d}")._hadoop_path, True)
