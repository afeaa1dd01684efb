"""What the quality queries return, in DuckDB SQL over the inputs. The tests compare the two."""

from adlogs.operators.sql import (
    AGE_IS_VALID,
    CLEANED_LOGS,
    CLEANED_PRIOR_LOGS,
    IS_EMPTY,
    IS_NEGATIVE,
    LOG_COLUMN_LIST,
    WITH_PARSED_EXPORT,
    daily_logs_sql,
    data_model,
    latest_records_sql,
)
from adlogs.schema import AUDIENCE_COLUMNS, EXPORT_COLUMNS, LOG_COLUMNS, MEASURES

CSV_MALFORMED_LINES = f"""
{WITH_PARSED_EXPORT}
SELECT line_id, file_id, reason, if(reason = 'bad_number', bad_column, NULL) AS bad_column, line
FROM parsed WHERE reason IS NOT NULL
"""

CSV_FILE_REPORT = f"""
{WITH_PARSED_EXPORT}, counted AS (
    SELECT *, file_id NOT IN (FROM refused) AS loads,
           (SELECT count(*) FROM export_lines WHERE file_id = h.file_id) AS line_count,
           (SELECT count(*) FROM export_lines
            WHERE file_id = h.file_id AND trim(line, ' ' || chr(9)) = '') AS blank_lines,
           (SELECT count(*) FROM parsed WHERE file_id = h.file_id AND list_count(fields) = 0) AS e,
           (SELECT count(*) FROM parsed WHERE file_id = h.file_id AND {IS_NEGATIVE}) AS n,
           (SELECT count(*) FROM staged WHERE file_id = h.file_id) AS s
    FROM headers h)
SELECT file_id, CASE WHEN bad_header THEN 'bad_header' WHEN loads THEN 'loaded'
                     ELSE 'bad_lines' END AS status,
       list_sort([m FOR m IN {list(MEASURES)} IF m NOT IN names]) AS missing_measures,
       list_sort(list_distinct([c FOR c IN names IF c NOT IN {list(LOG_COLUMNS)}]))
           AS extra_columns,
       line_count, blank_lines, if(loads, e, NULL) AS empty_rows,
       if(loads, n, NULL) AS negative_rows, if(loads, s, NULL) AS staged_rows
FROM counted
"""

CLEANING_IMPACT_BY_CAMPAIGN = f"""
SELECT xyz_campaign_id, count(*) AS raw_rows, count(*) FILTER (is_empty) AS empty_rows,
       count(*) FILTER (is_negative) AS negative_rows, count(*) FILTER (is_staged) AS staged_rows,
       coalesce(sum(5 - list_count([impressions, clicks, paid, total_conversion,
                                    approved_conversion])) FILTER (is_staged), 0)::BIGINT
           AS filled_measures,
       coalesce(sum(3 - list_count([age, gender, interest::VARCHAR])) FILTER (is_staged), 0)::BIGINT
           AS filled_audience,
       coalesce(sum(paid) FILTER (is_staged), 0) AS staged_spent,
       coalesce(sum(paid) FILTER (is_negative AND paid > 0), 0) AS lost_spent
FROM (SELECT *, {IS_EMPTY} AS is_empty, {IS_NEGATIVE} AS is_negative,
             NOT is_empty AND NOT is_negative AS is_staged, if(isnan(spent), NULL, spent) AS paid
      FROM ad_logs)
GROUP BY xyz_campaign_id
"""

LENIENT_DATA_MODEL = f"""
SELECT *, {AGE_IS_VALID} AS age_readable FROM {data_model(CLEANED_LOGS)}
"""

DEDUPE_ADS = f"""
SELECT {LOG_COLUMN_LIST}, count(*) OVER (PARTITION BY ad_id) AS copies
FROM {CLEANED_LOGS} WHERE ad_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ad_id
    ORDER BY impressions DESC, clicks DESC, spent DESC, total_conversion DESC,
             approved_conversion DESC, xyz_campaign_id DESC NULLS LAST,
             fb_campaign_id DESC NULLS LAST, age DESC, gender DESC, interest DESC) = 1
"""

EXPORT_DIFF = f"""
WITH earlier AS (SELECT {LOG_COLUMN_LIST} FROM {CLEANED_PRIOR_LOGS}),
     latest AS (SELECT {LOG_COLUMN_LIST} FROM {CLEANED_LOGS}),
     differing AS (
         SELECT DISTINCT ad_id
         FROM ((FROM earlier EXCEPT ALL FROM latest) UNION (FROM latest EXCEPT ALL FROM earlier))
         WHERE ad_id IS NOT NULL),
     p AS (SELECT ad_id, count(*) n, sum(impressions) i, sum(spent) s FROM earlier GROUP BY ad_id),
     l AS (SELECT ad_id, count(*) n, sum(impressions) i, sum(spent) s FROM latest GROUP BY ad_id)
SELECT ad_id, CASE WHEN p.n IS NULL THEN 'added' WHEN l.n IS NULL THEN 'removed'
                   ELSE 'changed' END AS change,
       coalesce(p.n, 0) AS prior_rows, coalesce(l.n, 0) AS latest_rows,
       coalesce(p.i, 0)::BIGINT AS prior_impressions,
       coalesce(l.i, 0)::BIGINT AS latest_impressions,
       coalesce(p.s, 0) AS prior_spent, coalesce(l.s, 0) AS latest_spent
FROM differing LEFT JOIN p USING (ad_id) LEFT JOIN l USING (ad_id)
"""

DUPLICATE_KEY_GROUPS = """
SELECT ad_id, xyz_campaign_id, fb_campaign_id, count(*) AS row_count,
       count(DISTINCT ad_staging) AS versions
FROM ad_staging GROUP BY ALL HAVING count(*) > 1
"""

UNIQUE_AD_FAILURES = """
SELECT ad_id, count(*) AS row_count,
       count(DISTINCT [xyz_campaign_id, fb_campaign_id]) AS campaign_pairs,
       campaign_pairs = row_count AS missed_by_key_check
FROM ad_staging WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1
"""

NOT_NULL_FAILURES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, * FROM {daily_logs_sql('ad_staging')} WHERE {name} IS NULL"
    for name in LOG_COLUMNS
    if name != "total_conversion"
)

NON_NEGATIVE_FAILURES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, * FROM {daily_logs_sql('ad_staging')} WHERE {name} < 0"
    for name in MEASURES
)

ACCEPTED_VALUES_FAILURES = f"""
SELECT gender, count(*) AS row_count, count(DISTINCT xyz_campaign_id) AS campaigns
FROM {daily_logs_sql("ad_staging")} WHERE gender NOT IN ('m', 'f') GROUP BY gender
"""

QUALITY_BY_CAMPAIGN = """
SELECT xyz_campaign_id, count(*) AS row_count, count(*) - count(ad_id) AS null_ad_ids,
       count(*) - count(impressions) AS null_impressions, count(*) - count(clicks) AS null_clicks,
       count(*) FILTER (copy = 2) AS duplicate_keys,
       count(*) FILTER (impressions < 0) AS negative_impressions,
       count(*) FILTER (clicks < 0) AS negative_clicks,
       count(*) FILTER (spent < 0) AS negative_spent,
       null_ad_ids + null_impressions + null_clicks + duplicate_keys + negative_impressions
           + negative_clicks + negative_spent = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, xyz_campaign_id, fb_campaign_id) AS copy
      FROM ad_staging)
GROUP BY xyz_campaign_id
"""

FUNNEL_VIOLATIONS = f"""
WITH logs AS (
    SELECT * EXCLUDE (age, gender, interest, ad_name) FROM ad_logs WHERE NOT {IS_NEGATIVE})
SELECT 'clicks_over_impressions' AS violation, * FROM logs WHERE clicks > impressions
UNION ALL
SELECT 'purchases_over_enquiries', * FROM logs WHERE approved_conversion > total_conversion
UNION ALL
SELECT 'spend_without_clicks', * FROM logs WHERE isfinite(spent) AND spent > 0 AND clicks = 0
"""


def _column_profile_sql(name: str) -> str:
    is_text = name in ("age", "gender", "ad_name")
    value = name if is_text else f"if(isnan({name}), NULL, {name})"
    numbers = (
        "NULL, NULL, NULL" if is_text else "count(*) FILTER (v < 0), min(v), max(v)"
    )
    return f"""
    SELECT '{name}', count(*) - count(v), count(DISTINCT v), {numbers},
           {"avg(v)" if name in MEASURES else "NULL"},
           {"max(length(v))::INT" if is_text else "NULL"}
    FROM (SELECT {value} AS v FROM ad_logs)"""


COLUMN_PROFILE = f"""
SELECT * FROM ({" UNION ALL ".join(map(_column_profile_sql, EXPORT_COLUMNS))}) AS profile(
    column_name, missing, distinct_values, negatives, min_value, max_value, mean_value, max_length)
"""

_AUDIENCE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name} AS value, sum(p) AS p, sum(l) AS l"
    " FROM sides GROUP BY ALL"
    for name in AUDIENCE_COLUMNS
)
AUDIENCE_DRIFT = f"""
WITH sides AS (
    SELECT *, impressions AS p, 0 AS l FROM {CLEANED_PRIOR_LOGS}
    UNION ALL SELECT *, 0, impressions FROM {CLEANED_LOGS}
), shares AS (
    SELECT dimension, value,
           coalesce(p / nullif(sum(p) OVER (PARTITION BY dimension), 0), 0) AS prior_share,
           coalesce(l / nullif(sum(l) OVER (PARTITION BY dimension), 0), 0) AS latest_share
    FROM ({_AUDIENCE_VALUES}))
SELECT *, sum(abs(prior_share - latest_share)) OVER (PARTITION BY dimension) / 2 AS drift
FROM shares
"""

LINKED_CAMPAIGN_GROUPS = """
WITH RECURSIVE bookings AS (
    SELECT DISTINCT xyz_campaign_id AS campaign_id, fb_campaign_id
    FROM ad_logs WHERE xyz_campaign_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.campaign_id AS a, b.campaign_id AS b
    FROM bookings a JOIN bookings b USING (fb_campaign_id)
), reachable(campaign_id, other) AS (
    SELECT campaign_id, campaign_id FROM bookings
    UNION SELECT campaign_id, b FROM reachable JOIN links ON other = a)
SELECT campaign_id, min(other) AS group_id, count(*) AS group_size
FROM reachable GROUP BY campaign_id
"""


def _audience_shares_sql(logs: str) -> str:
    return f"""(
    SELECT xyz_campaign_id AS campaign_id, [age, gender, interest] AS audience,
           sum(clicks) / sum(impressions) AS rate,
           sum(impressions) / sum(sum(impressions)) OVER (PARTITION BY campaign_id) AS share
    FROM {logs} WHERE impressions > 0 GROUP BY campaign_id, audience)"""


CLICK_RATE_CHANGES = f"""
SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id,
       sum(a.share * a.rate) AS prior_rate, sum(b.share * b.rate) AS latest_rate,
       coalesce(sum((a.share + b.share) / 2 * (b.rate - a.rate)), 0) AS rate_effect,
       sum((coalesce(b.share, 0) - coalesce(a.share, 0)) * list_avg([a.rate, b.rate])) AS mix_effect
FROM {_audience_shares_sql(CLEANED_PRIOR_LOGS)} a FULL JOIN {_audience_shares_sql(CLEANED_LOGS)} b
  ON a.campaign_id IS NOT DISTINCT FROM b.campaign_id AND a.audience = b.audience
GROUP BY 1 HAVING count(a.share) > 0 AND count(b.share) > 0
"""

UNMATCHED_FEED_ADS = f"""
WITH exported AS MATERIALIZED (FROM {CLEANED_LOGS}), reported AS (
    SELECT ad_id, last(xyz_campaign_id ORDER BY report_date) AS xyz_campaign_id,
           max(report_date) AS last_report_date
    FROM {latest_records_sql()} GROUP BY ad_id)
SELECT *, if(EXISTS (FROM exported e WHERE e.ad_id = r.ad_id), 'other_campaign', 'not_exported')
              AS finding
FROM reported r WHERE NOT EXISTS (
    FROM exported e
    WHERE e.ad_id = r.ad_id AND e.xyz_campaign_id IS NOT DISTINCT FROM r.xyz_campaign_id)
"""
