"""Read and write small metadata files on the cluster's configured file system."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(location)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the directory itself if no name is given."""
        return self._fs.exists(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """The sorted names inside a subfolder; none if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a new JSON file."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path(name)} was written by another job")

    def create_temporary(self, name: str) -> None:
        """Create a subdirectory that is deleted when the application exits."""
        if self.exists(name) or not self._fs.mkdirs(self._entry(name)):
            raise FileExistsError(self.path(name))
        self._fs.deleteOnExit(self._entry(name))

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory created by this process."""
        self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._new_path(self.path(name))
