"""Tests for the data dictionary and cross-source reconciliation, using hand-built rows."""

import pytest

from adlogs.operators.ad_days import get_valid_records
from adlogs.plans import sql
from adlogs.quality.dictionary import data_dictionary
from adlogs.quality.export_changes import find_changed_ads, decompose_click_rate_change
from adlogs.quality.reconciliation import find_unmatched_ads
from adlogs.reports.feed import compute_freshness
from adlogs.schema import TARGETING_COLUMNS
from tests.compare import run_sql
from tests.rows import feed, record, staging, values


def test_data_dictionary_has_description_and_counts_for_every_column(spark, odd_source):
    statements = {
        "staging": "FROM ad_staging",
        "daily_ad_logs": sql.DAILY_AD_LOGS,
        "campaign_daily_metrics": sql.CAMPAIGN_DAILY_METRICS,
        "data_model": sql.DATA_MODEL,
        "campaign_metrics": sql.CAMPAIGN_METRICS,
    }
    expected = [
        (table, position, name, len(column), sum(v is None or v != v for v in column))
        for table, statement in statements.items()
        for position, (name, column) in enumerate(
            run_sql(odd_source, statement).to_pydict().items(), start=1
        )
    ]
    entries = data_dictionary(spark, odd_source).collect()
    counts = [(*entry[:3], entry.row_count, entry.missing) for entry in entries]
    assert sorted(counts) == sorted(expected)
    assert all(entry.description for entry in entries)
    assert {
        entry.table_name: entry.tests
        for entry in entries
        if entry.column_name == "ad_id"
    } == {
        "staging": ["not_null", "duplicate_key"],
        "daily_ad_logs": ["not_null", "unique"],
        "data_model": [],
    }


@pytest.mark.parametrize("copies", [1, 1001], ids=["ordinary ads", "hot ads"])
def test_diff_compares_ad_rows_as_multisets(spark, copies):
    base = {}
    modified = {"clicks": 11}
    null_targeting = dict.fromkeys(TARGETING_COLUMNS)
    cases = {
        None: ([base], [modified]),
        1: ([base, modified, null_targeting], [null_targeting, modified, base]),
        2: ([{"spent": 0.0}], [{"spent": -0.0}]),
        3: ([base, base, modified], [base, modified, modified]),
        4: ([base], [base, base]),
        5: ([{"fb_campaign_id": None}], [{"fb_campaign_id": 0}]),
        6: ([base, modified | null_targeting], [modified, null_targeting]),
        7: ([], [base, modified]),
        8: ([null_targeting], []),
    }
    prior_df, latest_df = (
        staging(
            spark,
            *[row | {"ad_id": ad_id} for ad_id in cases for row in cases[ad_id][side]]
            * copies
        )
        for side in (0, 1)
    )
    expected_changes = dict.fromkeys((3, 4, 5, 6), "changed") | {
        7: "added",
        8: "removed",
    }
    assert sorted(find_changed_ads(prior_df, latest_df).collect()) == [
        (
            ad_id,
            change,
            *[
                len(rows) * copies * per_row
                for per_row in (1, 1000, 12.5)
                for rows in cases[ad_id]
            ],
        )
        for ad_id, change in expected_changes.items()
    ]


def test_diff_against_empty_export_marks_all_ads_added_or_removed(spark):
    empty_df = staging(spark)
    logs_df = staging(spark, {}, *[{"ad_id": 2}] * 1001)
    assert values(find_changed_ads(empty_df, logs_df), "change") == ["added"] * 2
    assert values(find_changed_ads(logs_df, empty_df), "change") == ["removed"] * 2
    assert find_changed_ads(empty_df, empty_df).isEmpty()


def test_click_rate_change_decomposes_into_mix_and_rate_effects(spark):
    def make_ad(campaign_id: int, gender: str, impressions: int, clicks: int) -> dict:
        measures = {"impressions": impressions, "clicks": clicks}
        return {"xyz_campaign_id": campaign_id, "gender": gender, **measures}

    prior_df = staging(
        spark,
        make_ad(1, "m", 100, 10),
        make_ad(1, "f", 100, 30),
        make_ad(2, "m", 100, 10),
    )
    latest_df = staging(
        spark,
        make_ad(1, "m", 100, 10),
        make_ad(1, "f", 300, 90),
        make_ad(2, "m", 200, 50),
        make_ad(3, "m", 10, 1),
    )
    effects_df = decompose_click_rate_change(prior_df, latest_df).orderBy("campaign_id")
    assert values(effects_df, "rate_effect") == pytest.approx([0, 0.15])
    assert values(effects_df, "mix_effect") == pytest.approx([0.05, 0])


def test_reconciliation_matches_ads_on_latest_reported_campaign(spark):
    feed_df = feed(
        spark,
        record(1, day=1, delay=9, xyz_campaign_id=11),
        record(2, day=2),
        record(3, day=2, ad_id=2, xyz_campaign_id=None),
        record(4, day=2, ad_id=3, xyz_campaign_id=None),
        record(5, day=2, ad_id=4),
    )
    export_df = staging(
        spark, {}, {"xyz_campaign_id": None}, {}, {"ad_id": 1, "xyz_campaign_id": 12}
    )
    actual = values(
        find_unmatched_ads(get_valid_records(feed_df), export_df), "ad_id", "finding"
    )
    assert sorted(actual) == [(3, "other_campaign"), (4, "not_exported")]


def test_campaign_is_late_after_one_day_and_stale_after_one_week(spark):
    feed_df = feed(
        spark, *(record(day, day, xyz_campaign_id=day) for day in (2, 3, 8, 9, 10))
    )
    actual = values(
        compute_freshness(get_valid_records(feed_df)), "days_behind", "status"
    )
    assert sorted(actual) == [
        (0, "fresh"),
        (1, "fresh"),
        (2, "late"),
        (7, "late"),
        (8, "stale"),
    ]
