"""Daily campaign metrics updated from the feed, with one week of allowed lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.functions.dates import utc_date
from adlogs.functions.rates import click_through_rate
from adlogs.operators.ad_days import (
    CAMPAIGN_DAY_KEYS,
    CAMPAIGN_METRIC_COLUMNS,
    get_valid_records,
)
from adlogs.operators.frames import sum_columns
from adlogs.operators.models import CAMPAIGN_TOTALS
from adlogs.plans.ledger import get_ledger_table, append_to_ledger
from adlogs.plans.totals import IncrementalAggregate, signed_measures, summed_measures
from adlogs.sources import inputs
from adlogs.sources.warehouse import Warehouse
from adlogs.streaming.record_log import append_new_records
from adlogs.streaming.runner import read_stream, run_stream

LATE_RECORDS = "late_records"
ALLOWED_LATENESS_DAYS = 7


def _compute_deltas(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        *CAMPAIGN_DAY_KEYS, "sign AS total_ads", *signed_measures(CAMPAIGN_TOTALS)
    )


def _aggregate(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CAMPAIGN_DAY_KEYS).agg(
        *sum_columns("total_ads"), *summed_measures(CAMPAIGN_TOTALS)
    )


def _finalize(totals: DataFrame) -> DataFrame:
    ctr = click_through_rate("total_clicks", "total_impressions")
    return totals.filter("total_ads > 0").withColumn("ctr", ctr)


DAY_METRICS = IncrementalAggregate(
    "campaign_day_metrics", _compute_deltas, _aggregate, _finalize, day="report_date"
)


def update_day_metrics(feed: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Route a micro-batch's late records to ``late_records`` and apply the rest to the metrics.

    Lateness is based on ``delivered_at`` rather than processing time, so replays are deterministic.
    """
    valid_df = get_valid_records(feed)
    is_late = (
        F.datediff(utc_date("delivered_at"), "report_date") > ALLOWED_LATENESS_DAYS
    )
    append_new_records(valid_df.filter(is_late), batch_id, warehouse, LATE_RECORDS)
    ledger = get_ledger_table(warehouse, DAY_METRICS.name)
    append_to_ledger(valid_df.filter(~is_late), ledger, CAMPAIGN_METRIC_COLUMNS)
    DAY_METRICS.update(warehouse, ledger)


def stream_campaign_day_metrics(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain ad counts, totals and click-through rate per campaign and day from the feed.

    Records more than a week late go to ``late_records`` so that previously reported figures do
    not change. Returns the metrics once all available input has been processed.
    """
    warehouse = Warehouse.at(spark, root)
    feed = read_stream(spark, source, inputs.FEED)
    run_stream(DAY_METRICS.name, feed, update_day_metrics, warehouse, every)
    return DAY_METRICS.read(warehouse)
