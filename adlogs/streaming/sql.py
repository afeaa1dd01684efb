"""DuckDB reference queries used by the tests to verify the final streaming output tables."""

from adlogs.operators.sql import (
    CENTS,
    DELIVERY_DATE,
    IS_NEGATIVE,
    LOG_COLUMN_LIST,
    LOG_COLUMNS_ARE_EMPTY,
    WITH_PARSED_EXPORT,
    campaign_totals_sql,
    cleaned,
    latest_records_sql,
    strip_sql,
)

STAGED_LINES = f"""
{WITH_PARSED_EXPORT}
SELECT line_id, file_id, {LOG_COLUMN_LIST}, ad_name FROM staged
"""

CLEAN_REPORTS = f"""
SELECT DISTINCT * FROM {cleaned("ad_reports", f"NOT {LOG_COLUMNS_ARE_EMPTY}")}
"""

_ON_TIME_REPORTS = latest_records_sql(f"{DELIVERY_DATE} - report_date <= 7")
CAMPAIGN_DAY_METRICS = f"""
SELECT * FROM {campaign_totals_sql(_ON_TIME_REPORTS, "report_date, xyz_campaign_id", "count(*)")}
"""

AD_TOTALS = f"""
SELECT ad_id, last(xyz_campaign_id ORDER BY report_date) AS campaign_id, count(*) AS days,
       max(report_date) AS last_date, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spent) AS spent,
       sum(total_conversion)::BIGINT AS total_conversion,
       sum(approved_conversion)::BIGINT AS approved_conversion,
       coalesce(100 * sum(clicks) / nullif(sum(impressions), 0), 0) AS click_rate,
       coalesce(100 * sum(spent) / nullif(sum(clicks), 0), 0) AS spent_rate
FROM {latest_records_sql()} GROUP BY ad_id
"""

FEED_QUALITY = f"""
SELECT {DELIVERY_DATE} AS delivery_date, count(DISTINCT record_id) AS records,
       count(*) - records AS redeliveries,
       count(DISTINCT record_id) FILTER (
           report_date IS NULL OR list_count([ad_id, xyz_campaign_id, fb_campaign_id]) < 3
       ) AS null_keys,
       count(DISTINCT record_id) FILTER (
           list_count([impressions, clicks, spent, total_conversion, approved_conversion]) < 5
           OR isnan(spent)
       ) AS missing_measures,
       count(DISTINCT record_id) FILTER ({IS_NEGATIVE}) AS negative_measures,
       count(DISTINCT record_id) FILTER (
           gender IS NULL OR lower({strip_sql("gender")}) NOT IN ('m', 'f')
       ) AS bad_genders
FROM ad_reports GROUP BY delivery_date
"""

SPEND_ALERTS = f"""
WITH days AS (
    SELECT xyz_campaign_id, report_date, sum({CENTS})::BIGINT AS spent_cents
    FROM {latest_records_sql()} GROUP BY ALL)
SELECT today.*, count(*)::INT AS base_days, sum(past.spent_cents)::BIGINT AS base_cents
FROM days today JOIN days past ON today.xyz_campaign_id = past.xyz_campaign_id
WHERE today.report_date - past.report_date BETWEEN 1 AND 7
GROUP BY today.xyz_campaign_id, today.report_date, today.spent_cents
HAVING base_days >= 3 AND base_cents > 0 AND today.spent_cents * base_days > 3 * base_cents
"""
