"""File and directory operations on any Hadoop-compatible file system: local, HDFS or cloud storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from insiderlens.session import get_java_class


def generate_sortable_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


class HadoopFileSystem:
    """Wraps the Hadoop FileSystem operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession):
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = get_java_class(spark, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def data_files(self, directory: str) -> dict[str, int]:
        """Map path to size in bytes for each file directly in `directory` that Spark would read."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._glob(f"{directory}/[!_.]*")
            if status.isFile()
        }

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in lexicographic order."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or None."""
        matches = self._glob(pattern)
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory with a single rename. Raise `FileExistsError` if `target` exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"cannot move {source} to {target}")
        # If another process created `target` concurrently, Hadoop moved the source inside it. Roll back.
        nested_path = self._path(f"{target}/{base_name(source)}")
        if fs.isDirectory(target_path) and fs.exists(nested_path):
            fs.rename(nested_path, self._path(source))
            raise FileExistsError(target)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique staging path under `parent` that readers ignore, and delete it on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            fs, hadoop_path = self._locate(staging_dir)
            fs.delete(hadoop_path, True)

    def _glob(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
