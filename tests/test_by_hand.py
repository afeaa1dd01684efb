"""Tests for reports and audits on small inputs with hand-computed expected results."""

import math

import pytest

from adlogs.learning.response_curves import spend_response_curves
from adlogs.quality.export_audit import funnel_violations
from adlogs.quality.export_changes import audience_drift
from adlogs.quality.profile import column_profile
from adlogs.quality.repair import dedupe_ads
from adlogs.reports import audiences, campaigns, correlations, spend
from adlogs.reports import feed as feed_reports
from tests.compare import assert_same_rows
from tests.rows import export, feed, march, record


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on given inputs and checks all or selected columns."""

    def assert_result(
        query, expected_rows: list[tuple], columns: str = "", **inputs: list[dict]
    ) -> None:
        for table, rows in inputs.items():
            input_df = (
                feed(spark, *rows) if table == "ad_reports" else export(spark, *rows)
            )
            input_df.write.parquet(f"{tmp_path}/{table}.parquet")
        result_df = query(spark, str(tmp_path))
        column_names = columns.split() or result_df.columns
        expected = [dict(zip(column_names, row, strict=True)) for row in expected_rows]
        assert_same_rows(result_df.select(column_names).toArrow().to_pylist(), expected)

    return assert_result


def ad(**overrides) -> dict:
    """Build row overrides, mapping the reports' column aliases to source column names."""
    aliases = {
        "campaign": "xyz_campaign_id",
        "platform": "fb_campaign_id",
        "enquiries": "total_conversion",
        "purchases": "approved_conversion",
    }
    return {aliases.get(name, name): value for name, value in overrides.items()}


def test_funnel_computes_ratios_of_sums_and_avoids_division_by_zero(expect):
    inactive_ad = ad(
        campaign=None, clicks=None, spent=math.nan, enquiries=0, purchases=0
    )
    expect(
        campaigns.campaign_funnel,
        [
            (10, 4000, 40, 20.0, 4, 1, 0.01, 0.1, 0.25, 5.0, 0.5, 5.0, 20.0),
            (None, 1000, 0, 0.0, 0, 0, 0.0, None, None, 0.0, None, None, None),
        ],
        ad_logs=[
            {},
            ad(impressions=3000, clicks=30, spent=7.5, purchases=0),
            ad(spent=-1),
            inactive_ad,
        ],
    )


def test_drilldown_distinguishes_null_ids_from_subtotals(expect):
    expect(
        campaigns.campaign_drilldown,
        [
            ("account", None, None, 10.0, 4, None, None),
            ("campaign", 10, None, 4.0, 4, 0.4, 1.0),
            ("campaign", None, None, 6.0, 0, 0.6, 0.0),
            ("platform", 10, 100, 1.0, 3, 0.25, 0.75),
            ("platform", 10, None, 3.0, 1, 0.75, 0.25),
            ("platform", None, 100, 6.0, 0, 1.0, None),
        ],
        ad_logs=[
            ad(spent=1, purchases=3),
            ad(platform=None, spent=3),
            ad(campaign=None, spent=6, purchases=0),
        ],
    )


def test_top_ads_rank_by_purchases_then_clicks_then_id(expect):
    rows = [(1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 1, 5), (5, 1, 9), (6, 1, 1), (6, 1, 1)]
    logs = [
        ad(ad_id=ad_id, purchases=purchases, clicks=clicks)
        for ad_id, purchases, clicks in rows
    ]
    expect(
        campaigns.top_ads_per_campaign,
        [
            (10, 1, 6, 2),
            (10, 2, 5, 1),
            (10, 3, 4, 1),
            (10, 4, 1, 0),
            (10, 5, 2, 0),
            (11, 1, 3, 1),
        ],
        "campaign_id place ad_id purchases",
        ad_logs=[
            *logs,
            ad(ad_id=3, campaign=11),
            ad(ad_id=None, purchases=9),
            ad(campaign=None),
        ],
    )


def test_wasted_spend_excludes_ads_with_any_purchase(expect):
    rows = [(1, 2, 0), (1, 4, 1), (2, 2, 0), (3, 0, 0), (None, 50, 0)]
    logs = [
        ad(ad_id=ad_id, spent=spent, purchases=purchases)
        for ad_id, spent, purchases in rows
    ]
    expect(
        campaigns.wasted_spend,
        [(10, 2, 1, 8.0, 2.0, 0.25), (None, 1, 0, 12.5, 0.0, 0.0)],
        ad_logs=[*logs, ad(ad_id=2, campaign=None), ad(campaign=11, spent=0)],
    )


def test_cube_counts_distinct_ads_per_subtotal(expect):
    by_gender = [("Male", 1, 10, 0.01), ("Other", 1, 30, 0.03), (None, 1, 40, 0.02)]
    expect(
        audiences.audience_cube,
        [
            (age, code, *row)
            for age in ("30-34", None)
            for code in ("7", None)
            for row in by_gender
        ],
        "age interest gender ads total_clicks click_rate",
        ad_logs=[ad(gender=" M"), ad(ad_id=1, gender=None, clicks=30)],
    )


@pytest.mark.parametrize("copies", [2, 1001], ids=["ordinary ads", "hot ads"])
def test_cube_sums_all_rows_but_counts_only_distinct_non_null_ads(expect, copies):
    single_audience = [ad(ad_id=1)]
    multi_audience = [ad(ad_id=2), ad(ad_id=2, gender="f")]
    logs = [*single_audience, *multi_audience, ad(ad_id=None, gender=None)] * copies + [
        ad(ad_id=3)
    ]
    by_gender = [
        ("Male", 3, 2 * copies + 1),
        ("Female", 1, copies),
        ("Other", 0, copies),
        (None, 3, 4 * copies + 1),
    ]
    expect(
        audiences.audience_cube,
        [
            (age, code, *row)
            for age in ("nan", None)
            for code in ("NA", None)
            for row in by_gender
        ],
        "age interest gender ads purchases",
        ad_logs=[row | ad(age=None, interest=None) for row in logs],
    )


@pytest.mark.parametrize("logs", [[], [ad(clicks=-1)]])
def test_cube_has_no_grand_total_without_valid_rows(expect, logs):
    expect(audiences.audience_cube, [], ad_logs=logs)


def test_lift_compares_audience_with_rest_of_campaign(expect):
    z_score = 0.2 / math.sqrt(0.2 * 0.8 * 2 / 100)
    expect(
        audiences.audience_lift,
        [
            (10, "30-34", "m", 100, 0.3, 0.1, 3.0, z_score),
            (10, "30-34", "f", 100, 0.1, 0.3, 1 / 3, -z_score),
        ],
        ad_logs=[
            ad(impressions=100, clicks=30),
            ad(gender="F", impressions=100),
            ad(impressions=5),
            ad(campaign=11),
        ],
    )


def test_best_interests_require_at_least_ten_purchases(expect):
    rows = [
        (1, 0.5, 9),
        (10, 20, 10),
        (9, 40, 20),
        (3, 1.005, 5),
        (3, 9, 5),
        (4, 99, 10),
    ]
    expect(
        audiences.best_interests_per_audience,
        [
            ("Male", 1, 3, 1001, 1.001),
            ("Male", 2, 9, 4000, 2.0),
            ("Male", 3, 10, 2000, 2.0),
        ],
        "gender place interest spent_cents cost_per_purchase",
        ad_logs=[
            ad(interest=code, spent=spent, purchases=purchases)
            for code, spent, purchases in rows
        ],
    )


def test_spend_concentration_assigns_three_ads_to_three_percentile_buckets(expect):
    expect(
        spend.spend_concentration,
        [
            (1, 1, 600, 2, 0.6, 0.5),
            (34, 1, 200, 0, 0.8, 0.5),
            (67, 1, 200, 2, 1.0, 1.0),
        ],
        ad_logs=[
            ad(spent=2, purchases=0),
            ad(spent=2, purchases=2),
            *[ad(ad_id=3, spent=3)] * 2,
        ],
    )


def test_cpc_outliers_exceed_four_times_the_lower_median(expect):
    costs = [1, 1, 1, 1, 2, 3, 3, 3, 8, 9]
    small_campaign = [ad(campaign=11, clicks=1, spent=cost) for cost in costs[:-1]]
    expect(
        spend.cost_per_click_outliers,
        [(10, 10, 2, 18.0, 9.0, 2.0)],
        ad_logs=[
            *(ad(clicks=2, spent=2 * cost) for cost in costs),
            ad(spent=0),
            *small_campaign,
        ],
    )


def test_computes_pearson_and_spearman_correlations(expect):
    # Deviations from the mean: impressions -3 -1 4 (ranks -1 0 1);
    # clicks -1 -1 2 (ranks proportional); spent 1 0 -1.
    non_null_results = [
        ("impressions", "clicks", 12 / math.sqrt(26 * 6), 3 / math.sqrt(12)),
        ("impressions", "spent", -7 / math.sqrt(26 * 2), -1.0),
        ("clicks", "spent", -3 / math.sqrt(12), -3 / math.sqrt(12)),
    ]
    constant_cols = ("total_conversion", "approved_conversion")
    null_pairs = [
        constant_cols,
        *((a, b) for a in ("impressions", "clicks", "spent") for b in constant_cols),
    ]
    rows = [(1, 0, 3), (3, None, 2), (8, 3, 1)]
    expect(
        correlations.measure_correlations,
        [*non_null_results, *((*pair, None, None) for pair in null_pairs)],
        ad_logs=[
            ad(impressions=impressions, clicks=clicks, spent=spent)
            for impressions, clicks, spent in rows
        ],
    )


def test_rolling_week_spans_seven_calendar_days(expect):
    records = [
        record(day, day, spent=spent)
        for day, spent in ((1, 1), (7, 2), (8, 4), (15, 8))
    ]
    expect(
        feed_reports.campaign_rolling_week,
        [
            (10, march(1), 1000, 10, 1.0, 0.0, 0.01, 1.0),
            (10, march(7), 2000, 20, 3.0, 0.0, 0.01, 3.0),
            (10, march(8), 2000, 20, 6.0, 1.0, 0.01, 7.0),
            (10, march(15), 1000, 10, 8.0, 6.0, 0.01, 15.0),
        ],
        ad_reports=[*records, record(99, day=7, delay=0.5, spent=500)],
    )


def test_duplicate_delivery_is_not_counted_as_restatement(expect):
    restated = [
        record(2, day=1, delay=1.99, spent=1),
        record(1, day=1, delay=5, spent=3),
    ]
    late_record = record(3, day=1, delay=2, ad_id=2, spent=10, approved_conversion=4)
    expect(
        feed_reports.restatement_impact,
        [(march(1), 2, 1, 1, 11.0, 13.0, 5, 5)],
        ad_reports=[*restated, late_record, late_record],
    )


def test_invalid_record_does_not_fill_report_gap(expect):
    other_records = [record(20, day=4, clicks=-1), record(21, day=20, ad_id=2)]
    expect(
        feed_reports.report_gaps,
        [(1, march(3), march(5), 3), (1, march(7), march(7), 1)],
        ad_reports=[*(record(day, day) for day in (1, 2, 2, 6, 8)), *other_records],
    )


def test_audience_drift_equals_total_variation_distance(expect):
    expect(
        audience_drift,
        [
            ("age", "30-34", 1.0, 1.0, 0.0),
            ("gender", "m", 0.5, 0.25, 0.25),
            ("gender", "f", 0.5, 0.75, 0.25),
            ("interest", "7", 1.0, 0.25, 0.75),
            ("interest", "NA", 0.0, 0.75, 0.75),
        ],
        ad_logs_prior=[{}, ad(gender="F")],
        ad_logs=[{}, ad(gender="f", interest=None, impressions=3000)],
    )


def test_dedupe_keeps_entire_row_with_highest_measures(expect):
    rows = [(1, 9, 5, 1), (1, 8, 7, 2), (1, 9, 6, 3)]
    rows += [(2, 1, 1, None), (2, 1, 1, -4), (None, 1, 1, 1)]
    expect(
        dedupe_ads,
        [(1, 9, 6, 3, 3), (2, 1, 1, -4, 2)],
        "ad_id impressions clicks xyz_campaign_id copies",
        ad_logs=[
            ad(ad_id=a, impressions=b, clicks=c, campaign=d) for a, b, c, d in rows
        ],
    )


def test_column_profile_ignores_missing_values(expect):
    def make_constant_profile(
        name: str, value: float, is_measure: bool = False
    ) -> tuple:
        return (name, 0, 1, 0, value, value, value if is_measure else None, None)

    expect(
        column_profile,
        [
            ("ad_id", 0, 3, 0, 1.0, 3.0, None, None),
            make_constant_profile("xyz_campaign_id", 10.0),
            make_constant_profile("fb_campaign_id", 100.0),
            ("age", 0, 1, None, None, None, None, 5),
            ("gender", 0, 3, None, None, None, None, 2),
            make_constant_profile("interest", 7.0),
            make_constant_profile("impressions", 1000.0, True),
            ("clicks", 1, 1, 0, 10.0, 10.0, 10.0, None),
            ("spent", 1, 2, 1, -1.0, 4.0, 1.5, None),
            make_constant_profile("total_conversion", 2.0, True),
            make_constant_profile("approved_conversion", 1.0, True),
            ("ad_name", 3, 0, None, None, None, None, None),
        ],
        ad_logs=[
            ad(spent=math.nan, gender="M"),
            ad(spent=-1, gender="😀 "),
            ad(spent=4, clicks=None),
        ],
    )


def test_funnel_violations_returns_one_row_per_violation(expect):
    expect(
        funnel_violations,
        [
            ("clicks_over_impressions", 1),
            ("purchases_over_enquiries", 1),
            ("spend_without_clicks", 2),
        ],
        "violation ad_id",
        ad_logs=[
            ad(impressions=9, purchases=3),
            ad(clicks=0),
            ad(clicks=0, spent=math.nan),
            ad(impressions=None, enquiries=None),
            ad(impressions=9, spent=-1),
            ad(impressions=10, purchases=2),
        ],
    )


def test_response_curves_fit_noise_free_data(expect):
    sqrt_curve = [ad(spent=n**2, enquiries=2 * n - 1) for n in range(1, 11)]
    flat_curve = [ad(campaign=11, spent=n) for n in range(1, 11)]
    expect(
        spend_response_curves,
        [(10, 10, 0.5, math.log(2), 1.0), (11, 10, 0.0, math.log(3), None)],
        ad_logs=[*sqrt_curve, ad(spent=0), *flat_curve, *[ad(campaign=12)] * 10],
    )
