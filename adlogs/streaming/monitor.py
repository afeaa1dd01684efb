"""Feed quality metrics per delivery date, for detecting a bad nightly load while it is running."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.functions.numbers import missing_count
from adlogs.functions.text import strip
from adlogs.operators.cleaning import has_negative_measure
from adlogs.operators.frames import sum_columns
from adlogs.plans.deliveries import read_merge_candidates, with_delivery_day
from adlogs.plans.totals import IncrementalAggregate
from adlogs.schema import ACCEPTED_GENDERS, ID_COLUMNS, MEASURES
from adlogs.sources import inputs
from adlogs.sources.tables import Table
from adlogs.sources.warehouse import Warehouse
from adlogs.streaming.runner import append_once, read_stream, run_stream

_QUALITY_FLAGS = ("null_keys", "missing_measures", "negative_measures", "bad_genders")


def with_quality_flags(feed: DataFrame) -> DataFrame:
    """Add a boolean column to the raw records for each type of data quality issue."""
    is_valid_gender = F.lower(strip(F.col("gender"))).isin(*ACCEPTED_GENDERS)
    return feed.withColumns(
        {
            "null_keys": missing_count(
                feed.schema[name] for name in ("report_date", *ID_COLUMNS)
            )
            > 0,
            "missing_measures": missing_count(feed.schema[name] for name in MEASURES)
            > 0,
            "negative_measures": has_negative_measure(),
            "bad_genders": ~is_valid_gender.eqNullSafe(True),
        }
    )


def _compute_deltas(sightings: DataFrame) -> DataFrame:
    return sightings.selectExpr(
        "delivery_date",
        "int(is_first) AS records",
        "copies - int(is_first) AS redeliveries",
        *[f"int(is_first AND {flag}) AS {flag}" for flag in _QUALITY_FLAGS],
    )


def _aggregate(rows: DataFrame) -> DataFrame:
    return rows.groupBy("delivery_date").agg(
        *sum_columns("records", "redeliveries", *_QUALITY_FLAGS)
    )


FEED_QUALITY = IncrementalAggregate(
    "feed_quality", _compute_deltas, _aggregate, day="delivery_date"
)


def update_quality(feed: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Log the records seen in a micro-batch and update the counts for their delivery dates."""
    seen_table = warehouse.table(
        f"{FEED_QUALITY.name}_sightings", partition_by="delivery_week"
    )
    append_once(
        seen_table,
        _sightings(with_quality_flags(with_delivery_day(feed)), seen_table),
        batch_id,
    )
    FEED_QUALITY.update(warehouse, seen_table)


def stream_quality_monitor(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Count the feed's records, redeliveries and data quality issues per UTC delivery date.

    A record's issues are counted once, even if it is redelivered. Returns the counts once all
    available input has been processed.
    """
    warehouse = Warehouse.at(spark, root)
    feed = read_stream(spark, source, inputs.FEED)
    run_stream(FEED_QUALITY.name, feed, update_quality, warehouse, every)
    return FEED_QUALITY.read(warehouse)


def _sightings(batch_df: DataFrame, seen_table: Table) -> DataFrame:
    """Count each record's ``copies`` in a batch and flag records not seen in earlier batches."""
    counts_df = batch_df.groupBy(
        "record_id", "delivery_date", "delivery_week", *_QUALITY_FLAGS
    ).agg(F.count("*").alias("copies"))
    if not seen_table.exists():
        return counts_df.withColumn("is_first", F.lit(True))
    existing_df = read_merge_candidates(
        seen_table, batch_df, ["record_id"], "delivery_date"
    ).filter("is_first")
    return counts_df.join(
        existing_df.select("record_id", "is_first"), "record_id", "left"
    ).withColumn("is_first", F.isnull("is_first"))
