"""Helpers for small files and directories on the cluster's file system: HDFS, an object store or local disk."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, matching how Spark reports file paths."""
        return self._fs.makeQualified(self._at()).toString().rstrip("/")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark also ignores."""
        if not self.has(""):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def folders_at(self, name: str, depth: int) -> list[str]:
        """List the partition directories ``depth`` levels below ``name``, relative to this directory."""
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._at(name + "/*=*" * depth))
        )
        return ["/".join(path.split("/")[-1 - depth :]) for path in paths]

    def extent(self, name: str) -> tuple[int, int]:
        """Return the total size in bytes and the file count under ``name``."""
        summary = self._fs.getContentSummary(self._at(name))
        return summary.getLength(), summary.getFileCount()

    def walk(self, prefix: str = "") -> Iterator[tuple[str, int, int]]:
        """Recursively yield (relative path, mtime in ms, size in bytes) per file, including hidden and empty files."""
        for status in self._fs.listStatus(self._at(prefix)):
            path = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self.walk(f"{path}/")
            else:
                yield path, status.getModificationTime(), status.getLen()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._at(f"_{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._at(name), epoch_millis, -1)


class TemporaryFolder(Folder):
    """A unique temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._at())
        self._fs.deleteOnExit(self._at())

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._at())
        self._fs.delete(self._at(), True)
