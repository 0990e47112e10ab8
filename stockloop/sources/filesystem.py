"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, for use outside Spark."""
        return self._files.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match the glob ``pattern``."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def make_folder(self, path: str) -> None:
        """Create the directory ``path`` and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
        # If the target was created concurrently, Hadoop moves the source into it
        # and still reports success.
        if self.exists(f"{target}/{self._path(source).getName()}"):
            raise FileExistsError(target)

    def new_folder(self, path: str) -> Callable[[], object]:
        """Create directory ``path``, which must not exist, and return a callback to delete it."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        return lambda: self._files.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 text file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file into memory."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
