"""What the exact reports return, in DuckDB SQL over the inputs. The tests compare the two."""

from itertools import combinations

from adlogs.operators.sql import (
    CENTS,
    CLEANED_LOGS,
    DELIVERY_DATE,
    GENDER_LABEL,
    VALID_RECORDS,
    latest_records_sql,
)
from adlogs.schema import MEASURES

_LABELLED_LOGS = f"(SELECT * REPLACE ({GENDER_LABEL} AS gender) FROM {CLEANED_LOGS})"
_AD_TOTALS = f"""(
    SELECT xyz_campaign_id AS campaign_id, ad_id, sum(approved_conversion)::BIGINT AS purchases,
           sum(clicks)::BIGINT AS clicks, sum(spent) AS spent
    FROM {CLEANED_LOGS} WHERE ad_id IS NOT NULL GROUP BY ALL)"""

CAMPAIGN_FUNNEL = f"""
SELECT *, clicks / nullif(impressions, 0) AS click_rate,
       enquiries / nullif(clicks, 0) AS enquiry_rate,
       purchases / nullif(enquiries, 0) AS approval_rate,
       1000 * spent / nullif(impressions, 0) AS cost_per_thousand,
       spent / nullif(clicks, 0) AS cost_per_click,
       spent / nullif(enquiries, 0) AS cost_per_enquiry,
       spent / nullif(purchases, 0) AS cost_per_purchase
FROM (SELECT xyz_campaign_id AS campaign_id, sum(impressions)::BIGINT AS impressions,
             sum(clicks)::BIGINT AS clicks, sum(spent) AS spent,
             sum(total_conversion)::BIGINT AS enquiries,
             sum(approved_conversion)::BIGINT AS purchases
      FROM {CLEANED_LOGS} GROUP BY ALL)
"""

AUDIENCE_CUBE = f"""
SELECT age, gender, interest, count(DISTINCT ad_id) AS ads,
       sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
       sum(spent) AS total_spent, sum(approved_conversion)::BIGINT AS purchases,
       coalesce(total_clicks / nullif(total_impressions, 0), 0) AS click_rate,
       coalesce(total_spent / nullif(total_clicks, 0), 0) AS spent_rate
FROM {_LABELLED_LOGS} GROUP BY CUBE (age, gender, interest) HAVING count(*) > 0
"""

CAMPAIGN_DRILLDOWN = f"""
SELECT * EXCLUDE (parent),
       if(level = 'account', NULL, spent / nullif(sum(spent) OVER siblings, 0)) AS spent_share,
       if(level = 'account', NULL, purchases / nullif(sum(purchases) OVER siblings, 0))
           AS purchase_share
FROM (
    SELECT CASE grouping(xyz_campaign_id, fb_campaign_id)
               WHEN 0 THEN 'platform' WHEN 1 THEN 'campaign' ELSE 'account' END AS level,
           xyz_campaign_id AS campaign_id, fb_campaign_id, sum(spent) AS spent,
           sum(approved_conversion)::BIGINT AS purchases,
           if(grouping(fb_campaign_id) = 0, xyz_campaign_id, NULL) AS parent
    FROM {CLEANED_LOGS} GROUP BY ROLLUP (xyz_campaign_id, fb_campaign_id) HAVING count(*) > 0)
WINDOW siblings AS (PARTITION BY level, parent)
"""

TOP_ADS_PER_CAMPAIGN = f"""
SELECT campaign_id, (row_number() OVER (
           PARTITION BY campaign_id ORDER BY purchases DESC, clicks DESC, ad_id))::INT AS place,
       ad_id, purchases, clicks, spent
FROM {_AD_TOTALS} WHERE campaign_id IS NOT NULL QUALIFY place <= 5
"""

BEST_INTERESTS_PER_AUDIENCE = f"""
SELECT age, gender, (row_number() OVER (
           PARTITION BY age, gender ORDER BY spent_cents / purchases, interest))::INT AS place,
       interest, purchases, spent_cents, spent_cents / purchases / 100 AS cost_per_purchase
FROM (SELECT age, gender, try_cast(interest AS BIGINT) AS interest,
             sum(approved_conversion)::BIGINT AS purchases, sum({CENTS})::BIGINT AS spent_cents
      FROM {_LABELLED_LOGS} GROUP BY ALL)
WHERE interest IS NOT NULL AND purchases >= 10 QUALIFY place <= 3
"""

WASTED_SPEND = f"""
SELECT campaign_id, count(*) AS paid_ads, count(*) FILTER (purchases = 0) AS wasted_ads,
       sum(spent) AS spent, coalesce(sum(spent) FILTER (purchases = 0), 0) AS wasted_spent,
       wasted_spent / sum(spent) AS wasted_share
FROM {_AD_TOTALS} WHERE spent > 0 GROUP BY campaign_id
"""

SPEND_CONCENTRATION = f"""
WITH ads AS (
    SELECT sum({CENTS}) AS cents, sum(approved_conversion) AS bought,
           (row_number() OVER (ORDER BY cents DESC, ad_id) - 1) * 100 // count(*) OVER () AS before
    FROM {CLEANED_LOGS} WHERE ad_id IS NOT NULL GROUP BY ad_id
), buckets AS (
    SELECT (before + 1)::INT AS bucket, count(*) AS ads, sum(cents)::BIGINT AS spent_cents,
           sum(bought)::BIGINT AS purchases
    FROM ads GROUP BY ALL)
SELECT *,
       sum(spent_cents) OVER so_far / nullif(sum(spent_cents) OVER (), 0) AS cumulative_spent_share,
       sum(purchases) OVER so_far / nullif(sum(purchases) OVER (), 0) AS cumulative_purchase_share
FROM buckets WINDOW so_far AS (ORDER BY bucket)
"""

AUDIENCE_LIFT = f"""
SELECT campaign_id, age, gender, n1::BIGINT AS impressions, c1 / n1 AS click_rate,
       (c - c1) / (n - n1) AS rest_rate, click_rate / nullif(rest_rate, 0) AS lift,
       (click_rate - rest_rate) / nullif(sqrt(c / n * (1 - c / n) * (1 / n1 + 1 / (n - n1))), 0)
           AS z_score
FROM (SELECT xyz_campaign_id AS campaign_id, age, gender, sum(impressions) AS n1, sum(clicks) AS c1,
             sum(n1) OVER (PARTITION BY campaign_id) AS n,
             sum(c1) OVER (PARTITION BY campaign_id) AS c
      FROM {CLEANED_LOGS} WHERE xyz_campaign_id IS NOT NULL AND clicks <= impressions
      GROUP BY campaign_id, age, gender)
WHERE n1 > 0 AND n > n1
"""

COST_PER_CLICK_OUTLIERS = f"""
WITH costs AS (
    SELECT xyz_campaign_id AS campaign_id, ad_id, clicks, spent, spent / clicks AS cost_per_click
    FROM {CLEANED_LOGS} WHERE clicks > 0 AND spent > 0
), medians AS (
    SELECT campaign_id, list_sort(list(cost_per_click))[(count(*) + 1) // 2] AS median_cost
    FROM costs GROUP BY campaign_id HAVING count(*) >= 10)
SELECT * FROM costs JOIN medians USING (campaign_id) WHERE cost_per_click > 4 * median_cost
"""

_MEAN_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS {name}_rank"
    for name in MEASURES
)
_PAIRS = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, nullif(corr({a}, {b}), 'nan') AS pearson,
               nullif(corr({a}_rank, {b}_rank), 'nan') AS spearman FROM ranked"""
    for a, b in combinations(MEASURES, 2)
)
MEASURE_CORRELATIONS = f"""
WITH ranked AS MATERIALIZED (SELECT *, {_MEAN_RANKS} FROM {CLEANED_LOGS}) {_PAIRS}
"""

CAMPAIGN_ROLLING_WEEK = f"""
WITH days AS (
    SELECT xyz_campaign_id, report_date, sum(impressions) AS i, sum(clicks) AS c, sum(spent) AS s
    FROM {latest_records_sql()} GROUP BY ALL
), lookback AS (
    SELECT today.xyz_campaign_id, today.report_date, today.report_date - past.report_date AS ago,
           past.i, past.c, past.s
    FROM days today
    JOIN days past ON today.xyz_campaign_id IS NOT DISTINCT FROM past.xyz_campaign_id
    WHERE past.report_date <= today.report_date)
SELECT xyz_campaign_id, report_date, (sum(i) FILTER (ago < 7))::BIGINT AS week_impressions,
       (sum(c) FILTER (ago < 7))::BIGINT AS week_clicks, sum(s) FILTER (ago < 7) AS week_spent,
       coalesce(sum(s) FILTER (ago BETWEEN 7 AND 13), 0) AS previous_week_spent,
       coalesce(week_clicks / nullif(week_impressions, 0), 0) AS week_click_rate,
       sum(s) AS spent_to_date
FROM lookback GROUP BY xyz_campaign_id, report_date
"""

RESTATEMENT_IMPACT = f"""
SELECT report_date, count(*) FILTER (place = 1) AS ad_days, count(*) FILTER (place = 2) AS restated,
       count(*) FILTER (place = 1 AND {DELIVERY_DATE} - report_date > 1) AS late,
       sum(spent) FILTER (place = 1) AS first_spent, sum(spent) FILTER (place = n) AS final_spent,
       (sum(approved_conversion) FILTER (place = 1))::BIGINT AS first_purchases,
       (sum(approved_conversion) FILTER (place = n))::BIGINT AS final_purchases
FROM (SELECT *, count(*) OVER (PARTITION BY ad_id, report_date) AS n,
             row_number() OVER (
                 PARTITION BY ad_id, report_date ORDER BY delivered_at, record_id) AS place
      FROM (SELECT DISTINCT * FROM {VALID_RECORDS}))
GROUP BY report_date
"""

REPORT_GAPS = f"""
SELECT ad_id, report_date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - report_date - 1)::INT AS missing_days
FROM (SELECT *, lead(report_date) OVER (PARTITION BY ad_id ORDER BY report_date) AS next_date
      FROM {VALID_RECORDS})
WHERE next_date - report_date > 1
"""

FEED_FRESHNESS = f"""
SELECT xyz_campaign_id, max(report_date) AS last_report_date,
       max({DELIVERY_DATE}) AS last_delivery_date,
       (max(last_report_date) OVER () - last_report_date)::INT AS days_behind,
       CASE WHEN days_behind <= 1 THEN 'fresh' WHEN days_behind <= 7 THEN 'late'
            ELSE 'stale' END AS status
FROM {VALID_RECORDS} GROUP BY xyz_campaign_id
"""
