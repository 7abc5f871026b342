"""Shared storage access from inside a Python task."""

import re

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it.

    Mounted directories need no extra setup. HDFS requires ``libhdfs`` on the executors, and object
    stores read their credentials from the executors' environment.
    """
    if path.startswith("file:") or ":/" not in path:
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
