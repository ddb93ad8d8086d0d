"""File utilities for any Hadoop-compatible file system: local, HDFS or object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def scheme(self) -> str:
        """Return the file system's URI scheme, such as `file` or `hdfs`."""
        return self._system.getUri().getScheme()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._to_path(self._root, name))

    def has_file(self, name: str) -> bool:
        """Return whether the named entry is a file."""
        return self._system.isFile(self._to_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._to_path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new temporary subfolder, and delete only that subfolder on exit."""
        temp_dir = self._to_path(self._root, f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def lies_in(self, other: "Folder") -> bool:
        """Return whether this folder is `other` or one of its descendants."""
        path, other_path = (
            folder._system.makeQualified(folder._root).toString()
            for folder in (self, other)
        )
        return f"{path}/".startswith(f"{other_path}/")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target exists or the rename fails."""
        source, target = (
            self._to_path(self._root, entry_name) for entry_name in (name, new_name)
        )
        if self._system.exists(target) or not self._system.rename(source, target):
            raise FileExistsError(f"{target} was created by another writer")
