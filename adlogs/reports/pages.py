"""Build the data for the 14 campaign report pages from the two published aggregate models.

All pages share one schema, so a dashboard needs a single table: a ``category`` for the axis, an
optional ``series`` for the legend, and a common set of metrics.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators import models
from adlogs.operators.frames import sum_columns
from adlogs.plans.models import (
    publish_campaign_daily_metrics,
    publish_campaign_metrics,
    create_warehouse_from_staging,
)
from adlogs.sources.warehouse import (
    CAMPAIGN_DAILY_METRICS,
    CAMPAIGN_METRICS,
    STAGING,
    Warehouse,
)


@dataclass(frozen=True)
class Page:
    """A report page and the SQL expressions its metrics are grouped by."""

    number: int
    title: str
    category: str
    series: str | None = None


def _bucket_expr(column: str, *boundaries: float) -> str:
    labels = [
        f"below {boundaries[0]}",
        *(f"{low} to {high}" for low, high in pairwise(boundaries)),
    ]
    cases = " ".join(
        f"WHEN {column} < {boundary} THEN '{label}'"
        for boundary, label in zip(boundaries, labels, strict=True)
    )
    is_valid = f"{column} IS NOT NULL AND NOT isnan({column})"
    return f"CASE {cases} WHEN {is_valid} THEN '{boundaries[-1]} and above' END"


SEGMENT_PAGES = (
    Page(1, "Account overview", "'all'"),
    Page(2, "Campaigns", "campaign_id"),
    Page(3, "Platform campaigns", "campaign_id", "fb_campaign_id"),
    Page(4, "Age groups", "age"),
    Page(5, "Genders", "gender"),
    Page(6, "Interests", "interest"),
    Page(7, "Age groups by gender", "age", "gender"),
    Page(8, "Interests by gender", "interest", "gender"),
    Page(9, "Campaigns by age group", "campaign_id", "age"),
    Page(10, "Campaigns by gender", "campaign_id", "gender"),
    Page(
        11,
        "Audiences by click rate",
        _bucket_expr("click_rate", 0.002, 0.005, 0.01, 0.02, 0.05),
    ),
    Page(
        12, "Audiences by cost per click", _bucket_expr("spent_rate", 0.5, 1, 1.5, 2, 5)
    ),
)
CAMPAIGN_PAGES = (
    Page(
        13,
        "Campaigns by number of ads",
        _bucket_expr("total_ads", 10, 100, 1000, 10000),
    ),
    Page(
        14,
        "Campaigns by click-through rate",
        _bucket_expr("ctr", 0.002, 0.005, 0.01, 0.02, 0.05),
    ),
)


def build_page_data(
    campaign_metrics: DataFrame, campaign_daily_metrics: DataFrame
) -> DataFrame:
    """Compute totals, rates and costs for every page with one scan per model and one shuffle.

    Every page covers the whole account. Null keys are labelled ``unknown``; NaN spend is excluded.
    """
    segments = _explode_by_page(campaign_metrics, SEGMENT_PAGES, "approved_conversion")
    campaigns = _explode_by_page(
        campaign_daily_metrics, CAMPAIGN_PAGES, "total_approved_conversion"
    )
    titles = F.lit([page.title for page in SEGMENT_PAGES + CAMPAIGN_PAGES])
    metric_columns = ("impressions", "clicks", "spent", "enquiries", "purchases")
    return (
        segments.union(campaigns)
        .groupBy("page_no", "category", "series")
        .agg(*sum_columns(*metric_columns))
        .withColumn("page", F.element_at(titles, F.col("page_no")))
        .selectExpr(
            "page_no",
            "page",
            "category",
            "series",
            *metric_columns,
            "try_divide(clicks, impressions) AS click_rate",
            "try_divide(purchases, enquiries) AS approval_rate",
            "try_divide(spent, clicks) AS cost_per_click",
            "try_divide(spent, purchases) AS cost_per_purchase",
        )
    )


def load_page_data(warehouse: Warehouse) -> DataFrame:
    """Build the report data from the warehouse's published models."""
    return build_page_data(
        warehouse.read(CAMPAIGN_METRICS), warehouse.read(CAMPAIGN_DAILY_METRICS)
    )


def report_pages(spark: SparkSession, source: str) -> DataFrame:
    """Build the campaign report data from the source's staging table.

    No data quality gate is run, so both models are published to an isolated warehouse.
    """
    warehouse = create_warehouse_from_staging(spark, source, None)
    staging = warehouse.read(STAGING)
    publish_campaign_metrics(warehouse, models.with_report_labels(staging))
    publish_campaign_daily_metrics(warehouse, models.daily_ad_logs(staging))
    return load_page_data(warehouse)


def _explode_by_page(
    model_df: DataFrame, pages: tuple[Page, ...], purchases_column: str
) -> DataFrame:
    stack_args = ", ".join(
        f"{p.number}, {_label_expr(p.category)}, {_label_expr(p.series)}" for p in pages
    )
    return model_df.selectExpr(
        f"stack({len(pages)}, {stack_args}) AS (page_no, category, series)",
        "total_impressions AS impressions",
        "total_clicks AS clicks",
        "nanvl(total_spent, NULL) AS spent",
        "total_conversion AS enquiries",
        f"{purchases_column} AS purchases",
    )


def _label_expr(expression: str | None) -> str:
    return (
        f"coalesce(string({expression}), 'unknown')" if expression else "string(NULL)"
    )
