"""Check every query expressible in SQL against its reference SQL, on generated and edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from adlogs.learning import response_curves
from adlogs.learning import sql as learning_sql
from adlogs.plans import (
    ad_days,
    backfill,
    csv_load,
    drills,
    feed_metrics,
    gates,
    history,
    models,
    quarantine,
    staging,
    weekly_close,
)
from adlogs.plans import sql as plans_sql
from adlogs.quality import (
    campaign_links,
    csv_audit,
    export_audit,
    export_changes,
    failures,
    profile,
    reconciliation,
    repair,
)
from adlogs.quality import sql as quality_sql
from adlogs.reports import audiences, campaigns, correlations, feed, spend
from adlogs.reports import sql as reports_sql
from tests.compare import assert_matches_sql

STATEMENTS = {
    staging.clean_ad_logs: plans_sql.CLEAN_AD_LOGS,
    staging.cleaning_rejected_rows: plans_sql.CLEANING_REJECTED_ROWS,
    csv_load.read_csv_export: plans_sql.READ_CSV_EXPORT,
    gates.staging_quality_checks: plans_sql.STAGING_QUALITY_CHECKS,
    gates.daily_log_test_results: plans_sql.DAILY_LOG_TEST_RESULTS,
    models.build_daily_ad_logs: plans_sql.DAILY_AD_LOGS,
    models.build_campaign_daily_metrics: plans_sql.CAMPAIGN_DAILY_METRICS,
    models.build_data_model: plans_sql.DATA_MODEL,
    models.build_campaign_metrics: plans_sql.CAMPAIGN_METRICS,
    drills.nightly_refresh_gated: plans_sql.NIGHTLY_REFRESH_GATED,
    drills.nightly_refresh_restart: plans_sql.NIGHTLY_REFRESH_RESTART,
    weekly_close.close_spend_ledger: plans_sql.SPEND_LEDGER,
    quarantine.publish_with_quarantine: plans_sql.PUBLISH_WITH_QUARANTINE,
    ad_days.upsert_ad_reports: plans_sql.UPSERT_AD_REPORTS,
    feed_metrics.incremental_campaign_metrics: plans_sql.INCREMENTAL_CAMPAIGN_METRICS,
    backfill.backfill_report_days: plans_sql.BACKFILL_REPORT_DAYS,
    history.ad_targeting_history: plans_sql.AD_TARGETING_HISTORY,
    csv_audit.csv_malformed_lines: quality_sql.CSV_MALFORMED_LINES,
    csv_audit.csv_file_report: quality_sql.CSV_FILE_REPORT,
    export_audit.cleaning_impact_by_campaign: quality_sql.CLEANING_IMPACT_BY_CAMPAIGN,
    export_audit.funnel_violations: quality_sql.FUNNEL_VIOLATIONS,
    repair.lenient_data_model: quality_sql.LENIENT_DATA_MODEL,
    repair.dedupe_ads: quality_sql.DEDUPE_ADS,
    export_changes.export_diff: quality_sql.EXPORT_DIFF,
    export_changes.audience_drift: quality_sql.AUDIENCE_DRIFT,
    export_changes.click_rate_changes: quality_sql.CLICK_RATE_CHANGES,
    reconciliation.unmatched_feed_ads: quality_sql.UNMATCHED_FEED_ADS,
    failures.duplicate_key_groups: quality_sql.DUPLICATE_KEY_GROUPS,
    failures.unique_ad_failures: quality_sql.UNIQUE_AD_FAILURES,
    failures.not_null_failures: quality_sql.NOT_NULL_FAILURES,
    failures.accepted_values_failures: quality_sql.ACCEPTED_VALUES_FAILURES,
    failures.non_negative_failures: quality_sql.NON_NEGATIVE_FAILURES,
    failures.quality_by_campaign: quality_sql.QUALITY_BY_CAMPAIGN,
    profile.column_profile: quality_sql.COLUMN_PROFILE,
    campaign_links.linked_campaign_groups: quality_sql.LINKED_CAMPAIGN_GROUPS,
    campaigns.campaign_funnel: reports_sql.CAMPAIGN_FUNNEL,
    campaigns.campaign_drilldown: reports_sql.CAMPAIGN_DRILLDOWN,
    campaigns.top_ads_per_campaign: reports_sql.TOP_ADS_PER_CAMPAIGN,
    campaigns.wasted_spend: reports_sql.WASTED_SPEND,
    audiences.audience_cube: reports_sql.AUDIENCE_CUBE,
    audiences.best_interests_per_audience: reports_sql.BEST_INTERESTS_PER_AUDIENCE,
    audiences.audience_lift: reports_sql.AUDIENCE_LIFT,
    spend.spend_concentration: reports_sql.SPEND_CONCENTRATION,
    spend.cost_per_click_outliers: reports_sql.COST_PER_CLICK_OUTLIERS,
    correlations.measure_correlations: reports_sql.MEASURE_CORRELATIONS,
    feed.campaign_rolling_week: reports_sql.CAMPAIGN_ROLLING_WEEK,
    feed.restatement_impact: reports_sql.RESTATEMENT_IMPACT,
    feed.report_gaps: reports_sql.REPORT_GAPS,
    feed.feed_freshness: reports_sql.FEED_FRESHNESS,
    response_curves.spend_response_curves: learning_sql.SPEND_RESPONSE_CURVES,
}

NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "Pacific/Auckland"}
# Simulate large inputs: disable broadcast joins and keep rows spread across several partitions.
LARGE_DATA_SETTINGS = {
    "spark.adlogs.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SETTINGS = {
    "generated": NON_UTC_SETTINGS,
    "odd": NON_UTC_SETTINGS | LARGE_DATA_SETTINGS,
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, small_source, odd_source
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    sources = {"generated": small_source, "odd": odd_source}
    sessions = {data: spark.newSession() for data in SETTINGS}
    for data, settings in SETTINGS.items():
        for key, value in settings.items():
            sessions[data].conf.set(key, value)

    def compare(query, data: str) -> None:
        assert_matches_sql(
            query(sessions[data], sources[data]), sources[data], STATEMENTS[query]
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(compare, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS)
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, data):
    comparisons[query, data].result()
