"""Weekly accounting close of campaign spend.

Closed weeks are immutable. Late-arriving, restated and reassigned records are posted as
adjustments at the close of the week in which they are delivered.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.functions.dates import utc_date, week_start
from adlogs.functions.numbers import to_cents
from adlogs.functions.windows import so_far
from adlogs.operators.ad_days import AD_DAY_KEYS, DEDUP_ORDER_COLUMNS
from adlogs.operators.frames import sum_columns
from adlogs.sources.cleaned import read_cleaned_feed
from adlogs.sources.warehouse import Warehouse

SPEND_LEDGER = "spend_ledger"

_ACCOUNT_KEYS = ("campaign_id", "report_week")


def close_weeks(
    records: DataFrame, warehouse: Warehouse, last_day: date | None = None
) -> int:
    """Close each open week that has deliveries, through the week containing ``last_day``.

    ``records`` holds all valid feed records to date; only report weeks with new records are
    recomputed. Weeks are identified by their Monday, in UTC. Returns the number of new postings,
    which is zero on a rerun.
    """
    ledger = warehouse.table(SPEND_LEDGER, partition_by="close_week")
    records = records.withColumns(
        {
            "close_week": week_start(utc_date("delivered_at")),
            "report_week": week_start("report_date"),
        }
    )
    close_week = F.col("close_week")
    close_day = F.unix_date("close_week")
    if last_day:
        records = records.filter(close_week <= last_day)
    watermark = ledger.position()
    new_records = (
        records if watermark is None else records.filter(close_day > watermark)
    )
    min_close_day, max_close_day, affected_weeks = new_records.agg(
        F.min(close_day), F.max(close_day), F.collect_set(F.unix_date("report_week"))
    ).first()
    if not affected_weeks and ledger.exists():
        return 0
    # The first open week recomputes each balance in full and subtracts the amount already posted.
    first_close = F.date_from_unix_date(F.lit(min_close_day))
    is_affected = F.unix_date("report_week").isin(affected_weeks)
    records = records.filter(is_affected).withColumn(
        "close_week", F.greatest(close_week, first_close)
    )
    deltas = _compute_spend_deltas(records).withColumn("posted", F.lit(0))
    if ledger.exists():
        posted = ledger.read().filter(is_affected)
        deltas = deltas.union(
            posted.select(first_close, *_ACCOUNT_KEYS, F.lit(0), "posted_cents")
        )
    balance_window = so_far(Window.partitionBy(*_ACCOUNT_KEYS).orderBy(close_week))
    postings = (
        deltas.groupBy(close_week, *_ACCOUNT_KEYS)
        .agg(*sum_columns("cents", posted_cents="cents - posted"))
        .withColumn("balance_cents", F.sum("cents").over(balance_window))
        .filter("posted_cents != 0")
        .drop("cents")
    )
    return ledger.append(postings, position=max_close_day)


def close_spend_ledger(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run the weekly spend close, posting late-arriving changes as adjustments.

    Returns the ledger, with one row per close, campaign and report week whose balance changed.
    """
    warehouse = Warehouse.at(spark, root)
    close_weeks(read_cleaned_feed(spark, source), warehouse, last_day)
    return warehouse.read(SPEND_LEDGER)


def _compute_spend_deltas(records: DataFrame) -> DataFrame:
    """For each close and ad-day, add the latest record's spend and reverse the previous record's."""
    record = F.struct(
        *DEDUP_ORDER_COLUMNS, "xyz_campaign_id", to_cents("spent").alias("cents")
    )
    ad_day_window = Window.partitionBy(*AD_DAY_KEYS).orderBy("close_week")
    entries_sql = (
        "stack(2, new.xyz_campaign_id, new.cents, old.xyz_campaign_id, -old.cents)"
    )
    return (
        records.groupBy(*AD_DAY_KEYS, "report_week", "close_week")
        .agg(F.max(record).alias("new"))
        .withColumn("old", F.lag("new").over(ad_day_window))
        .selectExpr(
            "close_week", "report_week", f"{entries_sql} AS (campaign_id, cents)"
        )
        .select("close_week", *_ACCOUNT_KEYS, "cents")
    )
