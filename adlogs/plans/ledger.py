"""An append-only ledger of the feed's inserted records and the retractions of superseded ones.

Entries are immutable. A restatement appends the new record with ``sign`` 1 and retracts the old one
with ``sign`` -1, so any signed sum over the ledger equals the sum over the latest records. A
delivery writes at most twice its own row count, regardless of how much data its dates already hold.

Late-arriving records spread each delivery across many days, so the ledger is partitioned by week
to limit the file count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.functions.dates import week_start
from adlogs.operators.ad_days import AD_DAY_KEYS, DEDUP_ORDER_COLUMNS, standing_records
from adlogs.plans.deliveries import read_merge_candidates
from adlogs.sources.tables import Table
from adlogs.sources.warehouse import Warehouse

_WEEK_COLUMN = "report_week"


def get_ledger_table(warehouse: Warehouse, name: str) -> Table:
    """Return the ledger that backs the named table."""
    return warehouse.table(f"{name}_ledger", partition_by=_WEEK_COLUMN)


def append_to_ledger(
    records: DataFrame, ledger: Table, value_columns: Sequence[str]
) -> None:
    """Append the changes from a delivery of valid records, keeping ``value_columns``.

    Records that are already in the ledger, or older than the existing version, add no entries. The
    append is therefore idempotent and deliveries may arrive out of order.
    """
    incoming_df = records.select(*AD_DAY_KEYS, *DEDUP_ORDER_COLUMNS, *value_columns)
    if ledger.exists():
        existing_df = read_merge_candidates(
            ledger, _with_week(incoming_df), AD_DAY_KEYS, "report_date"
        )
        entries = _build_ledger_entries(incoming_df, existing_df, value_columns)
    else:
        entries = standing_records(incoming_df).withColumn("sign", F.lit(1))
    ledger.append(_with_week(entries))


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn(_WEEK_COLUMN, week_start("report_date"))


def _build_ledger_entries(
    incoming_df: DataFrame, existing_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    record = F.struct(*DEDUP_ORDER_COLUMNS, *value_columns)
    candidates_df = incoming_df.unionByName(
        existing_df.filter("sign = 1"), allowMissingColumns=True
    )
    return (
        candidates_df.groupBy(*AD_DAY_KEYS)
        .agg(
            F.max(record).alias("new"),
            F.max(F.when(F.isnotnull("sign"), record)).alias("old"),
        )
        .filter("new.record_id IS DISTINCT FROM old.record_id")
        .selectExpr(*AD_DAY_KEYS, "stack(2, new, 1, old, -1) AS (record, sign)")
        .filter("record IS NOT NULL")
        .select(*AD_DAY_KEYS, "record.*", "sign")
    )
