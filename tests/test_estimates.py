"""Tests comparing sketches and samples with exact results, plus campaign report page tests."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from adlogs.operators import models
from adlogs.operators.frames import create_local_df
from adlogs.operators.sql import CLEANED_LOGS, VALID_RECORDS
from adlogs.reports import estimates, pages, rivals
from adlogs.sources.cleaned import read_cleaned_export
from tests.compare import run_sql
from tests.rows import staging, values


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_distinct_estimates_are_exact_for_small_campaigns(spark, either_source):
    expected = run_sql(
        either_source,
        f"""SELECT xyz_campaign_id, count(*), count(DISTINCT ad_id), count(DISTINCT fb_campaign_id)
            FROM {CLEANED_LOGS} GROUP BY ALL""",
    )
    actual = estimates.approx_campaign_ads(spark, either_source).collect()
    assert set(map(tuple, actual)) == {
        tuple(row.values()) for row in expected.to_pylist()
    }


def test_large_campaign_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    ads = spark.range(200_000).selectExpr(
        "1 AS xyz_campaign_id", "id AS ad_id", "bigint(NULL) AS fb_campaign_id"
    )
    baseline = estimates.estimate_distinct_counts(ads.coalesce(1)).first()
    duplicated = estimates.estimate_distinct_counts(
        ads.union(ads).repartition(3)
    ).first()
    assert is_within_tolerance(baseline.approx_ads, 200_000)
    assert (duplicated.approx_ads, duplicated.approx_platform_campaigns) == (
        baseline.approx_ads,
        0,
    )


def test_active_ads_are_estimated_from_stored_sketches(spark, either_source, warehouse):
    query = f"SELECT report_date, ad_id FROM {VALID_RECORDS} WHERE impressions > 0"
    active_ad_days = [
        tuple(row.values()) for row in run_sql(either_source, query).to_pylist()
    ]

    def count_active_ads(first_day: date, last_day: date) -> int:
        return len({ad for day, ad in active_ad_days if first_day <= day <= last_day})

    actual = estimates.approx_active_ads(spark, either_source, warehouse.root).collect()
    assert {row.report_date for row in actual} == {day for day, _ in active_ad_days}
    for day, day_ads, week_ads, ads_to_date in actual:
        assert is_within_tolerance(day_ads, count_active_ads(day, day))
        assert is_within_tolerance(week_ads, count_active_ads(day - timedelta(6), day))
        assert is_within_tolerance(ads_to_date, count_active_ads(date.min, day))
    sketches = warehouse.read(estimates.ACTIVE_AD_SKETCHES)
    for period in [
        (date(2025, 3, 15), date(2025, 3, 29)),
        (date(2020, 1, 1), date(2020, 1, 2)),
    ]:
        assert is_within_tolerance(
            estimates.estimate_active_ads_between(sketches, *period),
            count_active_ads(*period),
        )


def test_quantile_rank_error_is_within_one_percent(spark, either_source):
    exact_rates = run_sql(
        either_source,
        f"""SELECT xyz_campaign_id AS id, metric, list(rate ORDER BY rate) AS rates
            FROM (SELECT *, unnest(['click_rate', 'spent_rate']) AS metric,
                         unnest([clicks / nullif(impressions, 0), spent / nullif(clicks, 0)]) * 100
                             AS rate
                  FROM {CLEANED_LOGS})
            WHERE rate IS NOT NULL GROUP BY ALL""",
    )
    rates_by_group = {
        (row["id"], row["metric"]): row["rates"] for row in exact_rates.to_pylist()
    }
    actual = estimates.approx_rate_quantiles(spark, either_source).collect()
    assert len(actual) == len(rates_by_group)
    for campaign, metric, count, *quantiles in actual:
        rates = rates_by_group[campaign, metric]
        assert count == len(rates)
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count) + 1, count)
            assert rates[min_rank - 1] <= quantile <= rates[max_rank - 1]


def test_stratified_sample_takes_ten_percent_per_campaign(
    spark, either_source, many_partitions
):
    ad_counts = run_sql(
        either_source,
        f"""SELECT xyz_campaign_id AS id, count(DISTINCT ad_id) AS ads
            FROM {CLEANED_LOGS} WHERE ad_id IS NOT NULL GROUP BY ALL""",
    )
    sample = estimates.stratified_ad_sample(spark, either_source).collect()
    for campaign in ad_counts.to_pylist():
        weights = {
            row.ad_id: row.weight for row in sample if row.campaign_id == campaign["id"]
        }
        assert len(weights) == math.ceil(campaign["ads"] / 10)
        assert sum(weights.values()) == pytest.approx(campaign["ads"])
    resampled = estimates.sample_ads(
        read_cleaned_export(spark, either_source).repartition(3)
    )
    assert set(values(resampled, "campaign_id", "ad_id")) == {
        tuple(row[:2]) for row in sample
    }


def test_sample_is_uniform_across_ad_ids(spark, medium_source):
    ads = read_cleaned_export(spark, medium_source).drop("xyz_campaign_id")
    ads = ads.selectExpr("*", "1L AS xyz_campaign_id")
    ids = pd.Series(
        sorted(values(ads.dropna(subset="ad_id").select("ad_id").distinct(), "ad_id"))
    )
    is_sampled = ids.isin(values(estimates.sample_ads(ads), "ad_id"))
    assert (
        is_sampled.groupby(ids.index * 5 // len(ids)).mean().between(0.08, 0.12).all()
    )


def test_all_fourteen_report_pages_match_account_totals(spark, either_source):
    query = "SELECT sum(impressions)::BIGINT, sum(approved_conversion)::BIGINT FROM ad_staging"
    account_totals = tuple(run_sql(either_source, query).to_pylist()[0].values())
    report = pages.report_pages(spark, either_source)
    page_totals = (
        report.groupBy("page_no", "page").sum("impressions", "purchases").collect()
    )
    assert sorted(row.page_no for row in page_totals) == list(range(1, 15))
    assert {tuple(row[2:]) for row in page_totals} == {account_totals}
    genders = values(report.where("page = 'Genders'"), "category")
    assert sorted(genders) == ["Female", "Male", "Other"]


def test_buckets_include_lower_bound_and_rates_are_computed_from_sums(spark):
    ads = [
        {"xyz_campaign_id": n, "clicks": clicks}
        for n, clicks in enumerate((0, 2, 4, 5, 50))
    ]
    logs = staging(spark, *ads)
    segments = models.campaign_metrics(models.with_report_labels(logs))
    report = pages.build_page_data(segments, models.campaign_daily_metrics(logs))
    metrics = ("click_rate", "approval_rate", "cost_per_click", "cost_per_purchase")
    for page_no in (11, 14):
        assert sorted(
            values(report.where(f"page_no = {page_no}"), "category", *metrics)
        ) == [
            ("0.002 to 0.005", 0.003, 0.5, 25 / 6, 12.5),
            ("0.005 to 0.01", 0.005, 0.5, 2.5, 12.5),
            ("0.05 and above", 0.05, 0.5, 0.25, 12.5),
            ("below 0.002", 0.0, 0.5, None, 12.5),
        ]


@pytest.mark.parametrize("block", [40, rivals.BLOCK_CAMPAIGNS])
def test_top_rivals_match_exact_audience_overlaps(
    spark, either_source, monkeypatch, block
):
    monkeypatch.setattr(rivals, "BLOCK_CAMPAIGNS", block)
    query = f"""
        WITH shares AS (
            SELECT xyz_campaign_id AS id, age, gender, interest,
                   sum(impressions) / sum(sum(impressions)) OVER (PARTITION BY id) AS share
            FROM {CLEANED_LOGS} WHERE impressions > 0 GROUP BY id, age, gender, interest)
        SELECT a.id AS campaign_id, b.id AS rival_id, sum(least(a.share, b.share)) AS exact
        FROM shares a JOIN shares b USING (age, gender, interest) WHERE a.id <> b.id
        GROUP BY ALL ORDER BY exact DESC"""
    pairs = run_sql(either_source, query).to_pandas()
    expected = pairs.groupby("campaign_id").head(5)
    actual = (
        rivals.audience_overlap(spark, either_source)
        .orderBy("campaign_id", "place")
        .toPandas()
    )
    rival_counts = actual.groupby("campaign_id").rival_id.nunique()
    assert rival_counts.equals(expected.groupby("campaign_id").size())
    assert actual.overlap.tolist() == pytest.approx(
        actual.merge(pairs, how="left").exact.tolist()
    )
    assert not (actual.groupby("campaign_id").overlap.diff() > 0).any()
    assert actual.overlap.sum() == pytest.approx(expected.exact.sum(), rel=1e-12)


@pytest.mark.parametrize("campaigns", [0, 3, 300, 3000])
def test_top_rivals_match_brute_force_for_any_campaign_count(spark, campaigns):
    # Shares of 64 impressions sum without floating-point error, so ties are exact.
    impressions = np.random.default_rng(1).multinomial(64, [1 / 24] * 24, campaigns)
    rows = [
        (c, "30-34", "m", str(i), int(n)) for (c, i), n in np.ndenumerate(impressions)
    ]
    ddl = "xyz_campaign_id long, age string, gender string, interest string, impressions long"
    expected = []
    for campaign, campaign_impressions in enumerate(impressions):
        overlaps = np.minimum(campaign_impressions, impressions).sum(axis=1) / 64
        overlaps[campaign] = 0
        ranked = enumerate(np.argsort(-overlaps, kind="stable")[:5], 1)
        expected += [
            (campaign, rank, rival, overlaps[rival])
            for rank, rival in ranked
            if overlaps[rival]
        ]
    actual = rivals.find_top_rivals(create_local_df(spark, rows, ddl))
    assert sorted(map(tuple, actual.collect())) == expected


def make_logs(spark, impressions: np.ndarray):
    """Build cleaned logs from an impressions matrix of shape (campaigns, interests)."""
    rows = [
        (c, "30-34", "m", str(i), int(n)) for (c, i), n in np.ndenumerate(impressions)
    ]
    ddl = "xyz_campaign_id long, age string, gender string, interest string, impressions long"
    return create_local_df(spark, rows, ddl)


def test_blocks_prune_most_candidates_outside_top_k(spark, monkeypatch):
    # All campaigns overlap, but each overlaps most with the 1/6 that share its main interest.
    impressions = np.random.default_rng(1).integers(1, 50, (300, 6))
    impressions[np.arange(300), np.arange(300) % 6] += 500
    monkeypatch.setattr(rivals, "BLOCK_CAMPAIGNS", 50)
    monkeypatch.setattr(
        rivals, "top_per_group", lambda df, *_: df.selectExpr("*", "0 place")
    )
    assert (
        5 * 300
        <= rivals.find_top_rivals(make_logs(spark, impressions)).count()
        <= 6 * 300
    )


@pytest.mark.parametrize("count", [5, 60])
def test_top_rivals_handle_ties_and_sparse_overlaps_across_blocks(
    spark, monkeypatch, count
):
    # Four impressions per campaign make ties common. The last three have at most one rival each.
    impressions = np.zeros((153, 14), int)
    impressions[:150, :12] = np.random.default_rng(1).multinomial(4, [1 / 12] * 12, 150)
    impressions[[150, 151, 152], [12, 12, 13]] = 4
    monkeypatch.setattr(rivals, "BLOCK_CAMPAIGNS", 40)
    expected = []
    for campaign, campaign_impressions in enumerate(impressions):
        overlaps = np.minimum(campaign_impressions, impressions).sum(axis=1) / 4
        overlaps[campaign] = 0
        ranked = enumerate(np.argsort(-overlaps, kind="stable")[:count], 1)
        expected += [
            (campaign, rank, rival, overlaps[rival])
            for rank, rival in ranked
            if overlaps[rival]
        ]
    actual = rivals.find_top_rivals(make_logs(spark, impressions), count)
    assert sorted(map(tuple, actual.collect())) == expected
