"""File and folder operations on the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper for the Hadoop file system (HDFS, object store or local disk) of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(folder).getFileSystem(sc._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in any context."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        entries = self._system.globStatus(self._path(pattern)) or []
        return sorted(entry.getPath().toString() for entry in entries)

    def walk(self, path: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the qualified path and size of every file, including hidden files."""
        for entry in self._system.listStatus(self._path(path)):
            if entry.isDirectory():
                yield from self.walk(entry.getPath().toString())
            else:
                yield entry.getPath().toString(), entry.getLen()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raises FileExistsError if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def new_path(self, prefix: str) -> str:
        """Generate a unique folder path that this instance owns and may later delete."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def delete_if_own(self, folder: str) -> bool:
        """Delete a folder if it or its direct parent came from this instance's ``new_path``.

        The library deletes nothing else. Returns whether this instance owns the folder.
        """
        is_owned = not self._own.isdisjoint({folder, folder.rpartition("/")[0]})
        if is_owned:
            self._system.delete(self._path(folder), True)
        return is_owned


class TemporaryFolder(HadoopFileSystem):
    """A new, uniquely named folder, deleted at the latest when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self._folder = self.new_path(f"{parent.rstrip('/')}/termstar-")
        self.make_folder(self._folder)
        self._system.deleteOnExit(self._path(self._folder))

    def path(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self._folder}/{name}"

    def discard(self) -> None:
        self.delete_if_own(self._folder)
        self._system.cancelDeleteOnExit(self._path(self._folder))
