"""Campaign metrics over the whole feed, updated incrementally from each delivery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adlogs.operators.frames import sum_columns
from adlogs.operators.models import (
    SEGMENT_KEYS,
    SEGMENT_TOTALS,
    with_report_labels,
    with_segment_rates,
)
from adlogs.plans.deliveries import DEFAULT_CUTOFF, split_by_delivery
from adlogs.plans.ledger import get_ledger_table, append_to_ledger
from adlogs.plans.totals import IncrementalAggregate, signed_measures, summed_measures
from adlogs.schema import MEASURES, TARGETING_COLUMNS
from adlogs.sources.cleaned import read_cleaned_feed
from adlogs.sources.warehouse import Warehouse


def _compute_deltas(entries: DataFrame) -> DataFrame:
    labelled_df = with_report_labels(entries)
    return labelled_df.selectExpr(
        *SEGMENT_KEYS, *signed_measures(SEGMENT_TOTALS), "sign AS _records"
    )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SEGMENT_KEYS).agg(
        *summed_measures(SEGMENT_TOTALS), *sum_columns("_records")
    )


def _finalise_metrics(totals: DataFrame) -> DataFrame:
    return with_segment_rates(totals.filter("_records > 0"))


FEED_METRICS = IncrementalAggregate(
    "feed_campaign_metrics", _compute_deltas, _aggregate_totals, _finalise_metrics
)


def apply_delivery(records: DataFrame, warehouse: Warehouse) -> None:
    """Update the metrics with a delivery of valid records. The update is idempotent."""
    ledger = get_ledger_table(warehouse, FEED_METRICS.name)
    append_to_ledger(records, ledger, (*TARGETING_COLUMNS, *MEASURES))
    FEED_METRICS.update(warehouse, ledger)


def incremental_campaign_metrics(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Incrementally update the feed's campaign metrics from a new delivery.

    The metrics are built from records delivered before ``cut`` and updated with the rest. The old
    values of restated or reassigned records are retracted, and groups left empty are dropped.
    """
    warehouse = Warehouse.at(spark, root)
    for delivery in split_by_delivery(read_cleaned_feed(spark, source), cut):
        apply_delivery(delivery, warehouse)
    return FEED_METRICS.read(warehouse)
