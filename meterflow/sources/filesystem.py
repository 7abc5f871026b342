"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system. Methods take paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, sorted by path."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._path(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a temporary file and rename it into place, failing if the target already exists.

        Concurrent writes are safe only where rename is atomic and does not overwrite, as on
        HDFS. On an object store, writers need external coordination.
        """
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._path(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Like :meth:`make_temporary`, but delete the subfolder when the context exits."""
        path = self.make_temporary(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)
            self._files.cancelDeleteOnExit(self._hadoop_path(path))

    def _path(self, name: str):
        return self._hadoop_path(self._root, name)
