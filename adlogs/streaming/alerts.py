"""Alerts for spikes in daily campaign spend, retracted if a restatement removes the spike."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.functions.dates import report_date_window
from adlogs.functions.numbers import to_cents
from adlogs.operators.ad_days import CAMPAIGN_DAY_KEYS, get_valid_records
from adlogs.operators.frames import sum_columns
from adlogs.plans.ledger import get_ledger_table, append_to_ledger
from adlogs.plans.totals import IncrementalAggregate
from adlogs.sources import inputs
from adlogs.sources.warehouse import Warehouse
from adlogs.streaming.runner import read_stream, run_stream

SPEND_ALERTS = "spend_alerts"

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
SPIKE_FACTOR = 3


def _compute_deltas(entries: DataFrame) -> DataFrame:
    return entries.filter("xyz_campaign_id IS NOT NULL").select(
        *CAMPAIGN_DAY_KEYS,
        (F.col("sign") * to_cents("spent")).alias("spent_cents"),
        F.col("sign").alias("_records"),
    )


def _aggregate(rows: DataFrame) -> DataFrame:
    return rows.groupBy("xyz_campaign_id", "report_date").agg(
        *sum_columns("spent_cents", "_records")
    )


def _finalize(days: DataFrame) -> DataFrame:
    return days.filter("_records > 0")


DAILY_SPEND = IncrementalAggregate(
    "daily_spend", _compute_deltas, _aggregate, _finalize, day="report_date"
)


def detect_spikes(spend_df: DataFrame) -> DataFrame:
    """Return the days when a campaign spent over three times its mean for the preceding week."""
    baseline_window = report_date_window(-BASELINE_DAYS, -1, "xyz_campaign_id")
    return spend_df.withColumns(
        {
            "base_days": F.count("*").over(baseline_window).cast("int"),
            "base_cents": F.sum("spent_cents").over(baseline_window),
        }
    ).filter(
        f"base_days >= {MIN_BASELINE_DAYS} AND base_cents > 0"
        f" AND spent_cents * base_days > {SPIKE_FACTOR} * base_cents"
    )


def update_alerts(feed: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Apply a micro-batch and recompute alerts from the earliest affected date onward."""
    ledger = get_ledger_table(warehouse, DAILY_SPEND.name)
    append_to_ledger(get_valid_records(feed), ledger, ["xyz_campaign_id", "spent"])
    DAILY_SPEND.update(warehouse, ledger)
    alerts_table = warehouse.table(SPEND_ALERTS)
    spend_df = DAILY_SPEND.read(warehouse)
    if not alerts_table.exists():
        alerts_table.replace(detect_spikes(spend_df), ledger.version())
        return
    changes_df = ledger.read_new_since(alerts_table.position())
    if first_changed_date := changes_df.agg(F.min("report_date")).first()[0]:
        alerts_table.replace(
            _recompute_alerts(alerts_table.read(), spend_df, first_changed_date),
            ledger.version(),
        )


def stream_spend_spikes(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain a table of days when a campaign's spend spiked above its recent baseline.

    A restatement can raise or retract an alert on its report date or in the following week.
    Returns the active alerts once all available input has been processed.
    """
    warehouse = Warehouse.at(spark, root)
    feed = read_stream(spark, source, inputs.FEED)
    run_stream(SPEND_ALERTS, feed, update_alerts, warehouse, every)
    return warehouse.read(SPEND_ALERTS)


def _recompute_alerts(
    alerts_df: DataFrame, spend_df: DataFrame, start_date: date
) -> DataFrame:
    report_date = F.col("report_date")
    recomputed_df = detect_spikes(
        spend_df.filter(report_date >= start_date - timedelta(BASELINE_DAYS))
    )
    return alerts_df.filter(report_date < start_date).unionByName(
        recomputed_df.filter(report_date >= start_date)
    )
