"""Thin wrappers around the Hadoop FileSystem API, for any storage Spark is configured to use."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. ``name`` arguments are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path; the catalog would resolve a relative one differently."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._at("")) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(bytearray(content))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"can't create {self.path}/{new_name}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A new, uniquely named folder under ``parent``. The library deletes only managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def discard(self, name: str = "") -> None:
        """Delete this folder, or one of its subfolders, immediately."""
        self._files.delete(self._at(name), True)
        self._files.cancelDeleteOnExit(self._at(name))


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._files.deleteOnExit(self._at(""))
