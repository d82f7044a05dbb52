"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage Spark can write to and
use the cluster's credentials.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def url_to_path(url: str) -> str:
    """Normalize a Spark file URL to the format of `FileSystemClient.location`."""
    return unquote(url).replace(":///", ":/", 1)


def is_under_paths(url: str, paths: Iterable[str]) -> bool:
    """Return whether the file at `url` equals or is nested under any of `paths`."""
    return f"{url_to_path(url)}/".startswith(tuple(f"{path}/" for path in paths))


class FileSystemClient:
    """Client for the Hadoop file system containing `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(location)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(root).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def count(self, path: str) -> int:
        """Count the files in a folder recursively. Returns 1 if `path` is a file."""
        return self._system.getContentSummary(self._path(path)).getFileCount()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in `folder` that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(folder, pattern)) or ()
        ]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last entry of `names(folder, pattern)`, if any, without fetching the rest from the JVM."""
        matches = self._system.globStatus(self._path(folder, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file without overwriting. Raises FileExistsError if `new_path` already exists."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.pending"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.rename(temp_path, path)
        except FileExistsError:
            self._system.delete(self._path(temp_path), False)
            raise

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())
