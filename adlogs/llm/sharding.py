"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A document's address is the hash of its id, and a shard holds the addresses with a given bit prefix.
Only oversized buckets split on their next bit. As a result, documents never move between existing
shards as the corpus grows, and a document's shard can be looked up from its id.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlogs.operators.frames import union_all
from adlogs.operators.joins import broadcast_if_small
from adlogs.sources.scratch import checkpoint, materialize, materialize_and_aggregate

MAX_SHARD_BYTES = 64 * 1024 * 1024
# Per-row overhead added to the text size, so that empty rows also count towards the shard limit.
ROW_BYTES = 16
SHARD_COLUMNS = ("shard", "depth", "n_bytes")

_ADDRESS_BITS = 63
# Extra directory depth beyond what uniform buckets need, so one directory is nearly always enough.
_SPARE_BITS = 3
_BITS_PER_SUBDIRECTORY = 8


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add ``shard``, the bucket ``depth`` and the row size ``n_bytes`` to each row.

    A shard is named ``s`` plus its bit prefix, as in ``s0110``, and the ``n_bytes`` of its rows
    (the UTF-8 size of ``text`` plus ``ROW_BYTES``) sum to at most ``max_bytes``. Rows with the same
    id, including null, cannot be split by hash: if they exceed the limit, they go to overflow
    shards named like ``s0110-7``. A shard exceeds the limit only if it is a single oversized row.

    Null text counts as empty. Existing columns with these three names are replaced and all others
    are preserved. Empty input returns no rows.
    """
    rows = documents.drop(*SHARD_COLUMNS).selectExpr(
        "shiftrightunsigned(xxhash64(doc_id), 1) AS address",
        f"bigint(coalesce(octet_length(text), 0)) + {ROW_BYTES} AS n_bytes",
        "struct(*) AS document",
        "CAST(NULL AS struct<depth: int, rows_per_page: long>) AS bucket",
    )
    unassigned, total_bytes = materialize_and_aggregate(
        rows.select("address", "n_bytes"), F.sum("n_bytes"), materialize
    )
    min_depth = 0
    max_depth = math.ceil((total_bytes or 0) / max_bytes).bit_length() + _SPARE_BITS
    has_overflow = False
    while True:
        directory = broadcast_if_small(
            _build_bucket_directory(unassigned, min_depth, max_depth, max_bytes)
        )
        rows = rows.join(
            directory, _prefix(max_depth) == F.col("slot"), "left"
        ).selectExpr(
            "address", "n_bytes", "document", "coalesce(bucket, entry) AS bucket"
        )
        slot_counts = directory.selectExpr(
            "count_if(entry IS NULL)", "count(entry.rows_per_page)"
        )
        n_oversized_slots, n_overflow_slots = slot_counts.first()
        has_overflow |= n_overflow_slots > 0
        if not n_oversized_slots:
            break
        oversized = directory.filter("entry IS NULL")
        unassigned = materialize(
            unassigned.join(oversized, _prefix(max_depth) == F.col("slot"), "semi")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_SUBDIRECTORY, _ADDRESS_BITS)

    parts = [
        rows.filter("bucket.rows_per_page IS NULL").withColumn("page", F.lit(None))
    ]
    if has_overflow:
        parts.append(
            _assign_overflow_pages(rows.filter("bucket.rows_per_page IS NOT NULL"))
        )
    prefix_sql = f"left(lpad(bin(address), {_ADDRESS_BITS}, '0'), bucket.depth)"
    return union_all(parts).selectExpr(
        "document.*",
        f"concat_ws('-', 's' || {prefix_sql}, page) AS shard",
        "bucket.depth",
        "n_bytes",
    )


def write_shards(
    documents: DataFrame, location: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and read it back.

    The location must not exist yet.
    """
    sharded = assign_shards(documents, max_bytes)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(location)
    return documents.sparkSession.read.schema(sharded.schema).parquet(location)


def _prefix(depth: int | str, address_col: str = "address") -> Column:
    return F.expr(f"shiftright({address_col}, {_ADDRESS_BITS} - {depth})")


def _build_bucket_directory(
    row_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``slot`` (a prefix of ``max_depth`` bits) to the ``entry`` for its bucket.

    The bucket is the slot's shortest prefix that fits in ``max_bytes`` or cannot be split. If there
    is none, the entry is null and the slot needs a subdirectory.
    """
    slots = row_sizes.groupBy(_prefix(max_depth)).agg(
        F.sum("n_bytes").alias("bytes"),
        F.max("n_bytes").alias("largest_row"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    buckets = checkpoint(
        slots.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy("depth", _prefix("depth", "lowest").alias("bits"))
        .agg(
            F.sum("bytes").alias("bytes"),
            F.max("largest_row").alias("largest_row"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .withColumn("splits", F.expr(f"bytes > {max_bytes} AND lowest < highest"))
    )
    child_buckets = buckets.filter("splits").selectExpr(
        "depth + 1 AS depth", "explode(array(2 * bits, 2 * bits + 1)) AS bits"
    )
    reachable_buckets = buckets.join(child_buckets, ["depth", "bits"], "semi").union(
        buckets.filter(F.col("depth") == min_depth)
    )
    overflow_sql = f"bytes > greatest({max_bytes}, largest_row)"
    rows_per_page_sql = (
        f"if({overflow_sql}, greatest({max_bytes} div largest_row, 1), NULL)"
    )
    return reachable_buckets.filter(f"NOT splits OR depth = {max_depth}").select(
        F.explode(
            F.sequence(_prefix(max_depth, "lowest"), _prefix(max_depth, "highest"))
        ).name("slot"),
        F.expr(
            f"if(splits, NULL, struct(depth, {rows_per_page_sql} AS rows_per_page)) AS entry"
        ),
    )


def _assign_overflow_pages(rows: DataFrame) -> DataFrame:
    """Assign each row an overflow ``page`` without shuffling all rows of an address to one task."""
    materialized = materialize(rows)
    split_id = F.xxhash64(
        "_metadata.file_path", F.expr("_metadata.row_index div 100000")
    )
    materialized = materialized.withColumn("split", split_id)
    cumulative_window = Window.partitionBy("address").orderBy("split")
    offsets = materialized.groupBy("address", "split").count()
    offsets = offsets.withColumn(
        "before", F.sum("count").over(cumulative_window) - F.col("count")
    )
    split_row_number = F.row_number().over(
        Window.partitionBy("address", "split").orderBy("row")
    )
    return (
        materialized.withColumn("row", F.col("_metadata.row_index"))
        .join(broadcast_if_small(offsets), ["address", "split"])
        .withColumn("place", F.col("before") + split_row_number - 1)
        .selectExpr(*rows.columns, "string(place div bucket.rows_per_page) AS page")
    )
