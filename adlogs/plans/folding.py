"""Compact partitions that have become slow to read after many small appends."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from adlogs.sources.tables import Table, partition_of

COMPACTION_SETTING = "spark.adlogs.foldAfterAppends"
DEFAULT_COMPACT_AFTER_APPENDS = 32


def count_writes_per_partition(table: Table) -> Counter:
    """Count the writes in each partition. An unpartitioned table uses the single key ``None``."""
    return Counter(map(partition_of, table.folders()))


def compact_partitions(
    table: Table, merge_fn: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Rewrite partitions whose write count exceeds the threshold, applying ``merge_fn`` if given."""
    threshold = int(
        table.spark.conf.get(COMPACTION_SETTING, str(DEFAULT_COMPACT_AFTER_APPENDS))
    )
    partitions = [
        name
        for name, count in count_writes_per_partition(table).items()
        if count > threshold
    ]
    if partitions:
        df = table.read(partitions)
        table.replace_partitions(
            merge_fn(df) if merge_fn else df, partitions, table.position()
        )
