"""DuckDB reference queries over the inputs, used by the tests to verify batch job output."""

from adlogs.operators.sql import (
    AGE_IS_VALID,
    CENTS,
    CLEANED_LOGS,
    CLEANED_PRIOR_LOGS,
    DELIVERY_DATE,
    GENDER_LABEL,
    IS_EMPTY,
    IS_NEGATIVE,
    LOG_COLUMN_LIST,
    VALID_RECORDS,
    WITH_PARSED_EXPORT,
    campaign_totals_sql,
    daily_log_tests_sql,
    daily_logs_sql,
    data_model,
    segment_metrics_sql,
    staging_checks_sql,
    latest_records_sql,
)
from adlogs.schema import MEASURES

CLEAN_AD_LOGS = f"SELECT * FROM {CLEANED_LOGS}"

_NEGATIVE_NAMES = ", ".join(f"if({name} < 0, '{name}', NULL)" for name in MEASURES)
CLEANING_REJECTED_ROWS = f"""
SELECT *, if({IS_NEGATIVE}, 'negative', 'empty') AS reason,
       [name FOR name IN [{_NEGATIVE_NAMES}] IF name IS NOT NULL] AS negative_columns
FROM ad_logs WHERE {IS_NEGATIVE} OR {IS_EMPTY}
"""

READ_CSV_EXPORT = f"""
{WITH_PARSED_EXPORT}
SELECT line_id, file_id, {LOG_COLUMN_LIST}, ad_name FROM parsed ANTI JOIN refused USING (file_id)
"""

STAGED_CSV_ROWS = f"""
{WITH_PARSED_EXPORT}
SELECT {LOG_COLUMN_LIST}, ad_name FROM staged ANTI JOIN refused USING (file_id)
"""

STAGING_QUALITY_CHECKS = f"SELECT * FROM {staging_checks_sql('ad_staging')}"

DAILY_LOG_TEST_RESULTS = f"""
WITH logs AS {daily_logs_sql("ad_staging")} SELECT * FROM {daily_log_tests_sql("logs")}
"""

DAILY_AD_LOGS = f"SELECT * FROM {daily_logs_sql('ad_staging')}"

CAMPAIGN_DAILY_METRICS = f"""
SELECT * FROM {campaign_totals_sql("ad_staging", "xyz_campaign_id", "count(DISTINCT ad_id)")}
"""

DATA_MODEL = f"""
SELECT * FROM {data_model("ad_staging")}
WHERE NOT EXISTS (FROM ad_staging WHERE NOT {AGE_IS_VALID})
"""

CAMPAIGN_METRICS = f"SELECT * FROM {segment_metrics_sql('ad_staging')}"


def _run_ctes_sql(staging: str) -> str:
    """Build CTEs ``staging`` and ``run`` (failed rules per gate; first failed step, 8 if none)."""
    return f"""
    WITH staging AS MATERIALIZED ({staging}), run AS (
        SELECT *, CASE WHEN checks > 0 THEN 2 WHEN tests > 0 THEN 4 WHEN ages > 0 THEN 5
                       ELSE 8 END AS stop
        FROM (SELECT (SELECT count(*) FROM {staging_checks_sql("staging")} WHERE NOT passed) AS checks,
                     (SELECT count(*) FROM {daily_log_tests_sql("staging")} WHERE NOT passed) AS tests,
                     (SELECT count(*) FROM staging WHERE NOT {AGE_IS_VALID}) AS ages,
                     (SELECT count(*) FROM staging) AS staged_rows,
                     (SELECT count(DISTINCT [xyz_campaign_id]) FROM staging) AS campaigns,
                     (SELECT count(*) FROM {segment_metrics_sql("staging")}) AS segments))"""


def refreshed_metrics_sql(staging: str) -> str:
    """Build the query for the campaign metrics a refresh publishes (no rows if a step fails)."""
    return f"""
    {_run_ctes_sql(staging)}
    SELECT * FROM {segment_metrics_sql("staging")} WHERE (SELECT stop FROM run) = 8"""


def _step_results_sql(run_no: int, staging: str) -> str:
    return f"""(
    {_run_ctes_sql(staging)}
    SELECT {run_no} AS run_no, step_no,
           CASE WHEN step_no < stop THEN 'succeeded' WHEN step_no = stop THEN 'failed'
                ELSE 'skipped' END AS status,
           if(step_no <= stop, [NULL, checks, NULL, tests, NULL, NULL, 0][step_no], NULL)
               AS failed_checks,
           if(step_no < stop, [staged_rows, NULL, campaigns, NULL, staged_rows, segments][step_no],
              NULL) AS written
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS step_no FROM run))"""


NIGHTLY_REFRESH_GATED = f"""
SELECT run_no, step_no, status, failed_checks,
       coalesce(written, lag(written) OVER (PARTITION BY step_no ORDER BY run_no)) AS table_rows
FROM ({_step_results_sql(1, CLEANED_PRIOR_LOGS)} UNION ALL {_step_results_sql(2, CLEANED_LOGS)})
"""

NIGHTLY_REFRESH_RESTART = f"""
{_run_ctes_sql(CLEANED_PRIOR_LOGS)}
SELECT table_name, row_count,
       (SELECT coalesce(sum(impressions), 0)::BIGINT FROM staging) AS impressions,
       (SELECT coalesce(sum(clicks), 0)::BIGINT FROM staging) AS clicks,
       (SELECT coalesce(sum(spent), 0) FROM staging) AS spent,
       (SELECT coalesce(sum(approved_conversion), 0)::BIGINT FROM staging) AS purchases
FROM (
    SELECT stop, unnest([1, 3, 3, 5, 6]) AS step_no,
           unnest(['staging', 'daily_ad_logs', 'campaign_daily_metrics', 'data_model',
                   'campaign_metrics']) AS table_name,
           unnest([staged_rows, staged_rows, campaigns, staged_rows, segments]) AS row_count
    FROM run)
WHERE step_no < stop
"""

PUBLISH_WITH_QUARANTINE = f"""
WITH passing AS (
    SELECT * FROM (FROM {CLEANED_LOGS} QUALIFY count(*) OVER (PARTITION BY ad_id) = 1)
    WHERE ad_id IS NOT NULL AND xyz_campaign_id IS NOT NULL AND fb_campaign_id IS NOT NULL
      AND gender IN ('m', 'f') AND {AGE_IS_VALID})
SELECT * FROM {segment_metrics_sql("passing")}
"""

UPSERT_AD_REPORTS = f"SELECT * FROM {latest_records_sql()}"

INCREMENTAL_CAMPAIGN_METRICS = (
    f"SELECT * FROM {segment_metrics_sql(latest_records_sql())}"
)

_KNOWN_AFTER_BACKFILL = latest_records_sql(
    """delivered_at < TIMESTAMPTZ '2025-03-25 00:00:00+00'
       OR report_date BETWEEN DATE '2025-03-16' AND DATE '2025-03-22'"""
)
BACKFILL_REPORT_DAYS = f"""
SELECT * FROM {campaign_totals_sql(_KNOWN_AFTER_BACKFILL, "report_date, xyz_campaign_id", "count(*)")}
"""

_TARGETING = "xyz_campaign_id, fb_campaign_id, age, gender, interest"
AD_TARGETING_HISTORY = f"""
WITH starts AS (
    SELECT * FROM {latest_records_sql()}
    QUALIFY struct_pack({_TARGETING}) IS DISTINCT FROM
            lag(struct_pack({_TARGETING})) OVER (PARTITION BY ad_id ORDER BY report_date))
SELECT ad_id, (row_number() OVER days)::INT AS version, {_TARGETING},
       report_date AS valid_from, lead(report_date) OVER days AS valid_to
FROM starts WINDOW days AS (PARTITION BY ad_id ORDER BY report_date)
"""

# Facts with their dimension attributes. Surrogate keys are omitted as their values are unspecified.
DESCRIBED_FACTS = f"""
SELECT load_no, ad_id, xyz_campaign_id AS campaign_id, fb_campaign_id, age,
       {GENDER_LABEL} AS gender, interest, {", ".join(MEASURES)}
FROM (SELECT 1 AS load_no, * FROM {CLEANED_PRIOR_LOGS} UNION ALL SELECT 2, * FROM {CLEANED_LOGS})"""

SPEND_LEDGER = f"""
WITH records AS (
    SELECT *, xyz_campaign_id AS campaign_id, date_trunc('week', report_date)::DATE AS report_week,
           date_trunc('week', {DELIVERY_DATE})::DATE AS delivery_week
    FROM {VALID_RECORDS}
), known AS (
    SELECT *, row_number() OVER (PARTITION BY close_week, ad_id, report_date
                                 ORDER BY delivered_at DESC, record_id DESC) = 1 AS stands
    FROM records JOIN (SELECT DISTINCT delivery_week AS close_week FROM records)
        ON delivery_week <= close_week
), balances AS (
    SELECT close_week, campaign_id, report_week,
           sum(if(stands, {CENTS}, 0))::BIGINT AS balance_cents
    FROM known GROUP BY ALL
)
SELECT close_week, campaign_id, report_week,
       balance_cents - lag(balance_cents, 1, 0) OVER (
           PARTITION BY campaign_id, report_week ORDER BY close_week) AS posted_cents,
       balance_cents
FROM balances QUALIFY posted_cents <> 0"""
