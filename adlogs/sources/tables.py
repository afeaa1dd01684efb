"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so a failed job loses the table. Here each write
goes to a new directory, which becomes part of the table only when a small commit file lists it::

    campaign_days/_data/write=81aa.../report_date=2025-03-03/part-*.parquet
    campaign_days/_commits/00000002.json
    campaign_days/not-plain-parquet.parquet

The last file makes plain Parquet readers fail instead of mixing stale and current rows.
A table supports one writer at a time. Each process deletes its own directories once they are no
longer needed; ``Table.unused_folders`` lists those orphaned by earlier processes.
"""

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlogs.errors import TableNotFoundError
from adlogs.functions.text import quoted
from adlogs.sources.storage import Folder

# Number of recent versions to retain. A DataFrame stays readable while its version is retained.
RETAINED_VERSIONS = 3

_DATA_DIR = "_data"
_NOTICE_FILE = "not-plain-parquet.parquet"
_own_writes: set[str] = set()


@dataclass(frozen=True)
class Commit:
    """A table snapshot, listing all of its ``folders`` and those ``appended`` by this commit.

    ``position`` is the source offset: a micro-batch ID or the version of the upstream table.
    It is committed atomically with the data, so no input is applied twice.
    """

    version: int
    schema: dict
    folders: list[str]
    appended: list[str]
    position: int | None = None


class Table:
    """A versioned table, optionally partitioned by one non-null date or integer column."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._seen_version = 0

    def version(self) -> int:
        """Return the latest version number, or 0 if the table has no commits."""
        while self._folder.exists(_commit_path(self._seen_version + 1)):
            # Versions are contiguous, so exponential search finds the latest in few lookups.
            step = 1
            while self._folder.exists(_commit_path(self._seen_version + 2 * step)):
                step *= 2
            self._seen_version += step
        return self._seen_version

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def position(self) -> int | None:
        """Return the source offset recorded in the latest commit."""
        return self._latest().position

    def folders(self) -> list[str]:
        """Return the paths of the Parquet directories in the current snapshot."""
        return [self._folder.path(folder) for folder in self._latest().folders]

    def unused_folders(self) -> list[str]:
        """List directories from failed writes and expired versions. Do not call during a write."""
        retained_versions = range(
            self.version() - RETAINED_VERSIONS + 1, self.version() + 1
        )
        referenced_dirs = {
            folder
            for version in retained_versions
            for folder in self._load(version).folders
        }
        referenced_write_dirs = {_get_write_dir(folder) for folder in referenced_dirs}
        write_dirs = {f"{_DATA_DIR}/{name}" for name in self._folder.names(_DATA_DIR)}
        partition_dirs = {
            folder
            for write_dir in referenced_write_dirs
            for folder in self._partition_folders(write_dir)
        }
        return [
            self._folder.path(folder)
            for folder in sorted(
                write_dirs - referenced_write_dirs | partition_dirs - referenced_dirs
            )
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions.

        Falls back to reading plain Parquet if another tool wrote the data at this location.
        """
        if not self.exists():
            return self._read_plain(partitions)
        latest = self._latest()
        folders = (
            latest.folders
            if partitions is None
            else _filter_by_partitions(latest.folders, partitions)
        )
        return self._scan(folders, latest.schema)

    def read_previous(self) -> DataFrame:
        """Read the snapshot preceding the latest commit."""
        if self.version() < 2:
            raise TableNotFoundError(f"{self.location} has no earlier version")
        previous = self._load(self.version() - 1)
        return self._scan(previous.folders, previous.schema)

    def read_new_since(self, version: int) -> DataFrame:
        """Read the rows appended after ``version``."""
        new_commits = [
            self._load(commit_version)
            for commit_version in range(version + 1, self.version() + 1)
        ]
        return self._scan(
            [folder for commit in new_commits for folder in commit.appended],
            self._latest().schema,
        )

    def replace(self, df: DataFrame, position: int | None = None) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return self._publish(df, [], position)

    def append(self, df: DataFrame, position: int | None = None) -> int:
        """Append to the table and return the number of rows written."""
        return self._publish(df, self._latest().folders, position, is_append=True)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable, position: int | None = None
    ) -> int:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched."""
        folders = self._latest().folders
        return self._publish(
            df, set(folders) - set(_filter_by_partitions(folders, partitions)), position
        )

    def commit(self, commit: Commit) -> None:
        """Write the commit file. This is the only step that makes changes visible to readers."""
        self._folder.create_json(_commit_path(commit.version), asdict(commit))

    def _latest(self) -> Commit:
        return self._load(self.version())

    def _load(self, version: int) -> Commit:
        if version <= 0:
            return Commit(0, StructType().jsonValue(), [], [])
        return Commit(**self._folder.read_json(_commit_path(version)))

    def _read_plain(self, partitions: Iterable | None) -> DataFrame:
        if not self._folder.exists() or self._folder.exists(_NOTICE_FILE):
            raise TableNotFoundError(f"no table is published at {self.location}")
        df = self.spark.read.parquet(self.location)
        if partitions is None:
            return df
        return df.filter(F.col(self.partition_by).isin(list(partitions)))

    def _scan(self, folders: list[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(schema)
        if not folders:
            return reader.parquet().limit(0)
        paths = [self._folder.path(folder) for folder in folders]
        if partition_of(folders[0]) is None:
            return reader.parquet(*paths)
        df = reader.option("basePath", self._folder.path(_DATA_DIR)).parquet(*paths)
        return df.select(*map(quoted, schema.names))

    def _publish(
        self,
        df: DataFrame,
        retained_dirs: Iterable[str],
        position: int | None,
        is_append: bool = False,
    ) -> int:
        version = self.version() + 1
        if version == 1 and not self._folder.exists(_NOTICE_FILE):
            self._folder.create_json(
                _NOTICE_FILE, {"read with": "adlogs, or the views that it exposes"}
            )
        new_dirs, row_count = self._write(df)
        folders = sorted([*retained_dirs, *new_dirs])
        appended = new_dirs if is_append else []
        self.commit(Commit(version, df.schema.jsonValue(), folders, appended, position))
        expired, oldest_retained = (
            self._load(version - RETAINED_VERSIONS + offset) for offset in (0, 1)
        )
        self._retire(set(expired.folders) - set(oldest_retained.folders))
        return row_count

    def _retire(self, folders: set[str]) -> None:
        owned_dirs = {
            folder for folder in folders if self._folder.path(folder) in _own_writes
        }
        for folder in owned_dirs:
            _own_writes.remove(self._folder.path(folder))
            self._folder.remove(folder)
        for write_dir in set(map(_get_write_dir, owned_dirs)) - owned_dirs:
            if not self._partition_folders(write_dir):
                self._folder.remove(write_dir)

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        write_dir = f"{_DATA_DIR}/write={uuid.uuid4().hex}"
        observation = Observation()
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", self.partition_by)
        try:
            df.observe(observation, F.expr("count(*) AS rows")).write.parquet(
                self._folder.path(write_dir), partitionBy=self.partition_by
            )
        except Exception:
            self._folder.remove(write_dir)
            raise
        new_dirs = (
            self._partition_folders(write_dir) if self.partition_by else [write_dir]
        )
        if not new_dirs:
            self._folder.remove(write_dir)
        _own_writes.update(map(self._folder.path, new_dirs))
        return new_dirs, observation.get["rows"]

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if "=" in name
        ]


def partition_of(folder: str) -> str | None:
    """Return a directory's partition value as a string, or None for an unpartitioned table."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return None if column == "write" else value


def _commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _get_write_dir(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _filter_by_partitions(folders: list[str], partitions: Iterable) -> list[str]:
    partition_values = {str(partition) for partition in partitions}
    return [
        folder for folder in folders if str(partition_of(folder)) in partition_values
    ]
