"""File access from Python tasks, where Spark's Hadoop file systems are unavailable."""

import re
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem


def resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="/:@")))


def is_reachable(uri: str) -> bool:
    """Return whether PyArrow can access the file at a Hadoop-style URI."""
    try:
        file_system, path = resolve_path(uri)
        return file_system.get_file_info(path).is_file
    except (ArrowException, OSError):
        return False
