"""Directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the directory is missing."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or ()
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._files.exists(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._child(name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._child(name), False)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        with closing(self._files.open(self._child(name))) as file:
            return file.readAllBytes().decode()

    def create(self) -> str:
        """Create the directory if needed and return its fully qualified URI."""
        dir_path = self._hadoop_path(self.path)
        self._files.mkdirs(dir_path)
        return self._files.makeQualified(dir_path).toUri().toASCIIString()

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
