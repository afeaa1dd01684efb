"""Test data builders that apply per-test overrides to a valid default row."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LOG_FIELDS = [
    ("ad_id", pa.int64()),
    ("xyz_campaign_id", pa.int64()),
    ("fb_campaign_id", pa.int64()),
    ("age", pa.string()),
    ("gender", pa.string()),
    ("interest", pa.int64()),
    ("impressions", pa.int64()),
    ("clicks", pa.int64()),
    ("spent", pa.float64()),
    ("total_conversion", pa.int64()),
    ("approved_conversion", pa.int64()),
]
EXPORT_SCHEMA = pa.schema([*_LOG_FIELDS, ("ad_name", pa.string())])
STAGING_SCHEMA = EXPORT_SCHEMA.set(
    EXPORT_SCHEMA.get_field_index("interest"), pa.field("interest", pa.string())
)
FEED_SCHEMA = pa.schema(
    [
        ("record_id", pa.int64()),
        ("delivered_at", pa.timestamp("us", "UTC")),
        ("report_date", pa.date32()),
        *_LOG_FIELDS,
    ]
)

_VALID_ROW = {
    "ad_id": 1,
    "xyz_campaign_id": 10,
    "fb_campaign_id": 100,
    "age": "30-34",
    "gender": "m",
    "interest": 7,
    "impressions": 1000,
    "clicks": 10,
    "spent": 12.5,
    "total_conversion": 2,
    "approved_conversion": 1,
}


def export(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a raw export DataFrame. Each row gets a unique ``ad_id`` unless overridden."""
    return spark.createDataFrame(_make_table(overrides, EXPORT_SCHEMA, {}))


def staging(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a DataFrame with the staging schema produced by the cleaning step."""
    return spark.createDataFrame(
        _make_table(overrides, STAGING_SCHEMA, {"interest": "7"})
    )


def feed(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a feed DataFrame from dicts created by ``record``."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records), FEED_SCHEMA))


def record(record_id: int, day: int, delay: float = 1, **overrides) -> dict:
    """Build a feed record for ad 1 on a day in March, delivered ``delay`` days after its start."""
    delivered_at = datetime(2025, 3, day, tzinfo=UTC) + timedelta(delay)
    delivery = {
        "record_id": record_id,
        "delivered_at": delivered_at,
        "report_date": march(day),
    }
    return _VALID_ROW | delivery | overrides


def march(day: int) -> date:
    return date(2025, 3, day)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several columns as tuples, preserving row order."""
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def _make_table(
    overrides: Iterable[dict], schema: pa.Schema, defaults: dict
) -> pa.Table:
    rows = [
        _VALID_ROW | defaults | {"ad_id": ad_id} | row
        for ad_id, row in enumerate(overrides, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)
