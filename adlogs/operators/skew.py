"""Isolate hot keys that would overload a single task in a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.operators.frames import MAX_PARTITIONS, count_rows_by_partition

_BUCKETS_PER_PARTITION = 8
# Buckets up to this size cannot overload a task, regardless of their share of the input.
_MIN_SKEW_ROWS = 1000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``key`` into (non-skewed, skewed) DataFrames. No key appears in both.

    A single pass counts rows per hash bucket of the key. The bucket count scales with the number
    of shuffle partitions, not the input size. A bucket is hot if it exceeds twice the mean size,
    so a non-skewed key adds at most about an eighth to its task's load. If no bucket is hot, Spark
    skips the scan for the skewed side.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions * _BUCKETS_PER_PARTITION, MAX_PARTITIONS)
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    bucket_sizes = count_rows_by_partition(df.select(bucket.alias("bucket")), "bucket")
    threshold = max(2 * sum(bucket_sizes.values()) / num_buckets, _MIN_SKEW_ROWS)
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    return df.filter(~is_hot), df.filter(is_hot)
