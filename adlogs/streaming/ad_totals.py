"""Lifetime totals and rates per ad, updated incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.functions.rates import total_ratio
from adlogs.operators.ad_days import CAMPAIGN_METRIC_COLUMNS, get_valid_records
from adlogs.operators.frames import sum_columns
from adlogs.plans.ledger import get_ledger_table, append_to_ledger
from adlogs.plans.totals import IncrementalAggregate, signed_measures, summed_measures
from adlogs.schema import MEASURES
from adlogs.sources import inputs
from adlogs.sources.warehouse import Warehouse
from adlogs.streaming.runner import read_stream, run_stream

_TOTALS = {name: name for name in MEASURES}


def _compute_deltas(entries: DataFrame) -> DataFrame:
    # A superseded record sorts before its replacement, so the maximum entry is always current.
    latest_expr = (
        "struct(report_date, delivered_at, record_id, xyz_campaign_id) AS _latest"
    )
    return entries.selectExpr(
        "ad_id", "sign AS days", *signed_measures(_TOTALS), latest_expr
    )


def _aggregate(rows: DataFrame) -> DataFrame:
    latest = F.max("_latest")
    return rows.groupBy("ad_id").agg(
        latest["xyz_campaign_id"].alias("campaign_id"),
        *sum_columns("days"),
        latest["report_date"].alias("last_date"),
        *summed_measures(_TOTALS),
        latest.alias("_latest"),
    )


def _finalize(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "click_rate": total_ratio("clicks", "impressions") * 100,
            "spent_rate": total_ratio("spent", "clicks") * 100,
        }
    )


AD_TOTALS = IncrementalAggregate("ad_totals", _compute_deltas, _aggregate, _finalize)


def update_ad_totals(feed: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Append a micro-batch to the ledger and upsert totals for the affected ads."""
    ledger = get_ledger_table(warehouse, AD_TOTALS.name)
    append_to_ledger(get_valid_records(feed), ledger, CAMPAIGN_METRIC_COLUMNS)
    AD_TOTALS.update(warehouse, ledger)


def stream_ad_totals(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Incrementally update each ad's totals and rates from the feed between nightly rebuilds.

    Each ad is attributed to the campaign on its latest report date. Late records are always
    accepted. Returns the totals once all available input has been processed.
    """
    warehouse = Warehouse.at(spark, root)
    feed = read_stream(spark, source, inputs.FEED)
    run_stream(AD_TOTALS.name, feed, update_ad_totals, warehouse, every)
    return AD_TOTALS.read(warehouse)
