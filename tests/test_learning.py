"""Validate the statistical models against brute force, defining properties or held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from adlogs.learning import (
    approval_rates,
    audience_effects,
    beta_binomial,
    bootstrap,
    budget,
    click_rate,
    clusters,
    factors,
    forecast,
    interests,
    purchase,
    suspicious_traffic,
)
from adlogs.operators.ad_days import get_valid_records
from adlogs.operators.frames import create_local_df
from adlogs.operators.sql import CLEANED_LOGS, CLEANED_PRIOR_LOGS, latest_records_sql
from adlogs.schema import AUDIENCE_COLUMNS, MEASURES
from adlogs.sources.cleaned import read_cleaned_export
from tests.compare import assert_same_rows, run_sql
from tests.rows import feed, march, record, staging, values

NEW_ADS = f"(FROM {CLEANED_LOGS} ANTI JOIN ad_logs_prior USING (ad_id) WHERE ad_id IS NOT NULL)"
IS_TRIAL = "impressions > 0 AND clicks <= impressions"


def query_pandas(source: str, query: str) -> pd.DataFrame:
    return run_sql(source, query).to_pandas()


def query_scalar(source: str, query: str) -> float:
    return run_sql(source, query)[0][0].as_py()


def test_audience_factors_reproduce_marginal_click_totals(spark, either_source):
    cells = audience_effects.audience_click_effects(spark, either_source).toPandas()
    query = f"SELECT sum(clicks)::BIGINT FROM {CLEANED_LOGS} WHERE {IS_TRIAL}"
    assert cells.clicks.sum() == query_scalar(either_source, query)
    product = (
        cells.impressions
        * cells.age_factor
        * cells.gender_factor
        * cells.interest_factor
    )
    assert np.allclose(product, cells.expected_clicks)
    for column in AUDIENCE_COLUMNS:
        assert (cells.groupby(column)[f"{column}_factor"].nunique() == 1).all()
        totals = cells.groupby(column)[["clicks", "expected_clicks"]].sum()
        error = (totals.clicks - totals.expected_clicks).abs()
        assert (error <= np.maximum(0.001 * totals.clicks, 0.5)).all()


@pytest.mark.parametrize("windowed_cells", [0, 100])
def test_fit_converges_when_factors_tend_to_zero(spark, monkeypatch, windowed_cells):
    monkeypatch.setattr(factors, "MAX_WINDOWED_CELLS", windowed_cells)
    chain = [
        {
            "age": str(n // 2),
            "interest": str((n + 1) // 2),
            "clicks": 0 if n % 2 else 5000,
        }
        for n in range(11)
    ]
    logs = staging(spark, *(cell | {"impressions": 10_000} for cell in chain))
    cells = audience_effects.fit_click_effects(logs).toPandas()
    for column in AUDIENCE_COLUMNS:
        totals = cells.groupby(column)[["clicks", "expected_clicks"]].sum()
        assert np.allclose(totals.expected_clicks, totals.clicks, rtol=0.001, atol=0)


def test_non_windowed_fit_matches_windowed_fit(spark, odd_source, monkeypatch):
    logs = read_cleaned_export(spark, odd_source)
    windowed = click_rate.fit_click_rates(logs, sweeps=1).toArrow().to_pylist()
    monkeypatch.setattr(factors, "MAX_WINDOWED_CELLS", 0)
    assert_same_rows(
        click_rate.fit_click_rates(logs, sweeps=1).toArrow().to_pylist(), windowed
    )


def test_click_rate_model_beats_overall_rate_on_new_ads(
    spark, medium_source, warehouse
):
    scored = click_rate.predict_click_rate(
        spark, medium_source, warehouse.root
    ).toPandas()
    trials = query_scalar(
        medium_source, f"SELECT count(*) FROM {NEW_ADS} WHERE {IS_TRIAL}"
    )
    assert len(scored) == trials
    query = f"SELECT sum(clicks) / sum(impressions) FROM {CLEANED_PRIOR_LOGS} WHERE {IS_TRIAL}"
    overall_rate = query_scalar(medium_source, query)
    error = (scored.clicks - scored.impressions * scored.predicted_rate).abs().sum()
    assert (
        error <= 0.6 * (scored.clicks - scored.impressions * overall_rate).abs().sum()
    )

    unseen = staging(
        spark, {"xyz_campaign_id": None, "age": "?", "gender": "?", "interest": "?"}
    )
    scored = click_rate.with_predicted_rate(
        unseen, warehouse.read(click_rate.CLICK_RATE_MODEL)
    )
    assert values(scored, "predicted_rate") == [pytest.approx(overall_rate)]


def test_purchase_model_auc_and_brier_score_on_new_ads(spark, medium_source):
    scored = purchase.predict_purchase(spark, medium_source).toPandas()
    assert len(scored) == query_scalar(medium_source, f"SELECT count(*) FROM {NEW_ADS}")
    n_pos = scored.purchased.sum()
    n_neg = (~scored.purchased).sum()
    u_statistic = (
        scored.probability.rank()[scored.purchased].sum() - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) >= 0.83
    query = f"SELECT avg((approved_conversion > 0)::INT) FROM {CLEANED_PRIOR_LOGS}"
    base_rate = query_scalar(medium_source, query)
    brier_score = ((scored.probability - scored.purchased) ** 2).mean()
    assert brier_score <= 0.7 * ((base_rate - scored.purchased) ** 2).mean()


def test_purchase_model_predicts_one_half_without_training_data(spark):
    model = purchase.fit_purchases(staging(spark))
    scored = purchase.with_probability(staging(spark, {"age": None}), model)
    assert values(scored, "probability") == [pytest.approx(0.5)]


def test_purchase_model_stays_finite_under_perfect_separation(spark):
    ads = [{"clicks": n, "approved_conversion": int(n > 20)} for n in (0, 3, 90, 800)]
    scored = purchase.with_probability(
        staging(spark, *ads), purchase.fit_purchases(staging(spark, *ads * 100))
    )
    assert values(scored.orderBy("ad_id"), "probability") == pytest.approx(
        [0, 0, 1, 1], abs=0.05
    )


def assert_maximum_likelihood(counts: pd.DataFrame, alpha: float, beta: float) -> None:
    pair_counts = Counter(zip(counts.purchases, counts.enquiries, strict=True))

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(a: float, b: float) -> float:
        total = sum(
            freq * log_beta(k + a, n - k + b) for (k, n), freq in pair_counts.items()
        )
        return total / len(counts) - log_beta(a, b)

    grid = [
        (a, b) for a in np.geomspace(0.01, 1e4, 25) for b in np.geomspace(0.01, 1e4, 25)
    ]
    neighbors = [
        (alpha * a, beta * b) for a in (0.98, 1, 1.02) for b in (0.98, 1, 1.02)
    ]
    candidates = [
        prior for prior in grid + neighbors if 0.01 <= min(prior) and max(prior) <= 1e4
    ]
    assert (
        log_likelihood(alpha, beta)
        >= max(log_likelihood(*prior) for prior in candidates) - 1e-8
    )


def test_approval_rate_prior_maximizes_likelihood(spark, either_source):
    result = approval_rates.smoothed_approval_rates(spark, either_source).orderBy(
        "fb_campaign_id"
    )
    result = result.toPandas()
    counts = query_pandas(
        either_source,
        f"""SELECT fb_campaign_id, sum(total_conversion)::BIGINT AS enquiries,
                   sum(least(approved_conversion, total_conversion))::BIGINT AS purchases
            FROM {CLEANED_LOGS} WHERE fb_campaign_id IS NOT NULL
            GROUP BY ALL HAVING enquiries > 0 ORDER BY ALL""",
    )
    assert result[counts.columns].equals(counts)
    alpha, beta = result.alpha[0], result.beta[0]
    assert_maximum_likelihood(counts, alpha, beta)
    expected = (counts.purchases + alpha) / (counts.enquiries + alpha + beta)
    assert np.allclose(result.smoothed_rate, expected)


@pytest.mark.parametrize("prior", [(3, 40), (900, 7000), (1e7, 3e7)])
def test_prior_maximizes_likelihood_for_large_counts(spark, prior):
    rng = np.random.default_rng(1)
    enquiries = rng.integers(100_000, 2_000_000, 60)
    purchases = rng.binomial(enquiries, rng.beta(*prior, 60))
    counts = pd.DataFrame({"enquiries": enquiries, "purchases": purchases})
    result = beta_binomial.fit_beta_prior(
        spark.createDataFrame(counts), "purchases", "enquiries"
    )
    assert_maximum_likelihood(counts, *result)


def test_prior_stays_in_bounds_without_purchases(spark):
    logs = staging(
        spark, *({"fb_campaign_id": n, "approved_conversion": 0} for n in range(5))
    )
    result = approval_rates.smooth_approval_rates(logs).first()
    assert 0.01 <= result.alpha < 0.011 and 9000 < result.beta <= 10_000


def test_budgets_match_bisection_solution(spark, either_source, many_partitions):
    result = budget.budget_reallocation(spark, either_source).toPandas()
    query = f"""SELECT count(DISTINCT [xyz_campaign_id, fb_campaign_id]) FROM {CLEANED_LOGS}
                    WHERE spent > 0 AND xyz_campaign_id IS NOT NULL
                      AND fb_campaign_id IS NOT NULL"""
    assert len(result) == query_scalar(either_source, query)
    for _, campaign in result.groupby("campaign_id"):
        spent = campaign.spent.to_numpy()
        weight = campaign.purchases.to_numpy() + 1
        low, high = 1e-12, 1e12
        for _ in range(80):
            marginal_return = math.sqrt(low * high)
            allocation = np.clip(
                (weight / 2 / marginal_return) ** 2 / spent, spent / 2, spent * 2
            )
            over_budget = allocation.sum() > spent.sum()
            low, high = (
                (marginal_return, high) if over_budget else (low, marginal_return)
            )
        assert np.allclose(campaign.new_spent, allocation, rtol=1e-9, atol=0)


def test_budget_reallocation_handles_bounds_and_extreme_magnitudes(spark):
    platforms = [
        (1, 7.77, 0),
        (2, 10.0, 50),
        (2, 20.0, 0),
        (3, 1e-9, 9),
        (3, 1e9, 0),
        (3, 1e9, 0),
    ]
    rows = [
        {
            "xyz_campaign_id": campaign,
            "fb_campaign_id": n,
            "spent": spent,
            "approved_conversion": k,
        }
        for n, (campaign, spent, k) in enumerate(platforms)
    ]
    result = values(
        budget.reallocate_budget(staging(spark, *rows)).orderBy("fb_campaign_id"),
        "new_spent",
    )
    assert result[0] == 7.77
    assert result[1:] == pytest.approx([20.0, 10.0, 2e-9, 1e9, 1e9], rel=1e-9, abs=0)


def test_bootstrap_intervals_agree_with_standard_error(spark, medium_source):
    result = bootstrap.bootstrap_cost_intervals(spark, medium_source).toPandas()
    expected = query_pandas(
        medium_source,
        f"""SELECT campaign_id, count(*) AS n, min(r) AS r,
                   sqrt(sum((spent - r * clicks) ** 2)) / sum(clicks) AS error
            FROM (SELECT *, xyz_campaign_id AS campaign_id, sum(spent) OVER w / sum(clicks) OVER w r
                  FROM {CLEANED_LOGS} WHERE clicks > 0 AND xyz_campaign_id IS NOT NULL
                  WINDOW w AS (PARTITION BY xyz_campaign_id))
            GROUP BY ALL HAVING n >= 30""",
    )
    merged = result.merge(expected, how="outer")
    assert (merged.row_count == merged.n).all() and np.allclose(
        merged.cost_per_click, merged.r
    )
    width = (merged.high - merged.low) / merged.error
    assert (
        merged.r.between(merged.low, merged.high) & width.between(2.5, 6)
    ).mean() >= 0.9


def test_bootstrap_resamples_duplicates_independently_and_is_partition_invariant(
    spark, setting
):
    dupes = [
        {"ad_id": 1, "clicks": 1, "spent": spent}
        for spent in (1.0, 3.0)
        for _ in range(200)
    ]
    logs = staging(
        spark, *dupes, *({"xyz_campaign_id": 2, "spent": n} for n in range(300))
    )
    baseline = (
        bootstrap.compute_cost_intervals(logs)
        .orderBy("campaign_id")
        .toArrow()
        .to_pylist()
    )
    assert 2.5 * 0.05 < baseline[1]["high"] - baseline[1]["low"] < 6 * 0.05
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    assert_same_rows(
        bootstrap.compute_cost_intervals(logs).toArrow().to_pylist(), baseline
    )


def test_clusters_are_compact_and_distances_are_to_centroids(spark, medium_source):
    result = (
        clusters.cluster_campaigns(spark, medium_source)
        .toPandas()
        .set_index("campaign_id")
    )
    logs = query_pandas(medium_source, f"FROM {CLEANED_LOGS} WHERE impressions > 0")
    pivots = [
        logs.pivot_table("impressions", "xyz_campaign_id", c, "sum", 0)
        for c in AUDIENCE_COLUMNS[:2]
    ]
    profiles = pd.concat(pivots, axis=1).div(pivots[0].sum(axis=1), axis=0)
    assert len(result) == len(profiles)
    points = profiles.loc[result.index].to_numpy()
    labels = result.cluster.to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(result.distance, distances[np.arange(len(points)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(("kinds", "copies"), [(1, 300), (5, 300), (2, 0)])
def test_cluster_count_matches_distinct_profile_count(spark, kinds, copies):
    ages = ["0"] * copies + [str(age) for age in range(kinds)]
    logs = staging(
        spark, *({"xyz_campaign_id": n, "age": age} for n, age in enumerate(ages))
    )
    result = clusters.assign_clusters(clusters.build_audience_profiles(logs)).toPandas()
    assert result.cluster.nunique() == kinds and result.distance.max() < 1e-9


def test_clustering_handles_high_cardinality_ages(spark):
    logs = staging(
        spark, *({"xyz_campaign_id": n % 50, "age": str(n)} for n in range(10_001))
    )
    result = clusters.assign_clusters(clusters.build_audience_profiles(logs)).toPandas()
    assert (len(result), result.cluster.nunique()) == (50, 5)


def test_suggestion_adoption_beats_popularity_baseline(spark, medium_source):
    def load_interests(logs: str) -> dict[int, set[int]]:
        query = f"""SELECT DISTINCT xyz_campaign_id, interest::BIGINT FROM {logs}
                        WHERE xyz_campaign_id IS NOT NULL AND interest <> 'NA'"""
        by_campaign = defaultdict(set)
        for campaign, interest in query_pandas(medium_source, query).to_numpy():
            by_campaign[campaign].add(interest)
        return by_campaign

    prior = load_interests(CLEANED_PRIOR_LOGS)
    latest = load_interests(CLEANED_LOGS)
    campaign_counts = Counter(interest for used in prior.values() for interest in used)
    popular = sorted(
        campaign_counts, key=lambda interest: (-campaign_counts[interest], interest)
    )
    unused = {
        campaign: [i for i in popular if i not in used]
        for campaign, used in prior.items()
    }
    result = interests.recommend_interests(spark, medium_source).collect()
    assert len(result) == sum(len(ranked[:5]) for ranked in unused.values())
    for row in result:
        assert row.interest in unused[row.campaign_id]
        assert row.adopted == (row.interest in latest[row.campaign_id])
    baseline = sum(
        len(latest[campaign] & {*ranked[:5]}) for campaign, ranked in unused.items()
    )
    assert sum(row.adopted for row in result) >= 2 * baseline


def test_suggestions_match_hand_computed_scores(spark):
    pairs = [(1, 1), (1, 2), (2, 2), (2, -3), (3, 4)]
    df = create_local_df(spark, pairs, "campaign_id bigint, interest bigint")
    # Interest 2 has cosine similarity 0.5 / sqrt(1 * 0.5) with 1 and -3; 4 has no co-occurrences.
    half_cosine = pytest.approx(0.5**0.5 / 2)
    assert sorted(map(tuple, interests.suggest_interests(df, count=2).collect())) == [
        (1, 1, -3, half_cosine),
        (1, 2, 4, 0.0),
        (2, 1, 1, half_cosine),
        (2, 2, 4, 0.0),
        (3, 1, -3, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_suggestions_scale_to_50k_interests_with_one_broad_campaign(spark):
    narrow = spark.range(50_000).selectExpr(
        "id AS campaign_id", "explode(array(id, (id + 1) % 50000)) AS interest"
    )
    broad = spark.range(17_000).selectExpr("-1L AS campaign_id", "id AS interest")
    result = interests.suggest_interests(narrow.union(broad)).toPandas()
    assert len(result) == 5 * 50_001
    top_two = result[result.place <= 2].groupby("campaign_id").interest.agg(set)
    assert (top_two[30_000], top_two[-1]) == ({29_999, 30_002}, {17_000, 49_999})


@pytest.mark.parametrize(("codes", "broad"), [(60, []), (500, [300, 200, 140])])
def test_suggestions_match_brute_force_mean_cosine_similarity(spark, codes, broad):
    rng = np.random.default_rng(1)
    interest_counts = np.array([*broad, *rng.integers(1, 9, 600)])[:, None]
    used = np.array([rng.permutation(codes) for _ in interest_counts]) < interest_counts
    used = used[:, used.any(axis=0)]
    cooccurrence = used.T @ (used / interest_counts)
    norms = np.sqrt(cooccurrence.diagonal())
    scores = np.where(
        used, -1, used / interest_counts @ (cooccurrence / np.outer(norms, norms))
    )
    df = create_local_df(
        spark, np.argwhere(used).tolist(), "campaign_id bigint, interest bigint"
    )
    result = (
        interests.suggest_interests(df).toPandas().sort_values(["campaign_id", "place"])
    )
    assert result.score.to_numpy() == pytest.approx(-np.sort(-scores)[:, :5].ravel())
    assert result.score.to_numpy() == pytest.approx(
        scores[result.campaign_id, result.interest]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_source):
    result = forecast.forecast_campaign_spend(spark, medium_source).toPandas()
    query = f"""SELECT xyz_campaign_id AS campaign_id, report_date + {{}} AS report_date,
                           sum(spent) AS spent FROM standing GROUP BY ALL"""
    actual_spend, prior_week_spend = (
        result.merge(
            query_pandas(
                medium_source,
                f"WITH standing AS {latest_records_sql()} {query.format(lag)}",
            ),
            how="left",
        ).spent.fillna(0)
        for lag in (0, 7)
    )
    assert (result.groupby("campaign_id").size() == 7).all()
    assert np.allclose(result.actual_spent, actual_spend)
    error = (result.forecast_spent - actual_spend).abs().sum()
    assert error < 0.85 * (prior_week_spend - actual_spend).abs().sum()


def test_forecast_ignores_spikes_stopped_ads_and_holdout_week(spark):
    steady = [
        record(day, day, spent=900.0 if day == 20 else 5.0) for day in range(1, 22)
    ]
    stopped = record(50, day=2, ad_id=2, xyz_campaign_id=11)
    records = get_valid_records(
        feed(spark, *steady, stopped, record(60, day=22, spent=1e6))
    )
    result = values(
        forecast.forecast_spend(records, march(22)), "campaign_id", "forecast_spent"
    )
    assert Counter(result) == {(10, 5.0): 7, (11, 0.0): 7}


def test_injected_anomalies_are_flagged_with_reasons(spark):
    baseline = {
        "impressions": 50_000,
        "clicks": 500,
        "spent": 600.0,
        "total_conversion": 40,
    }
    anomalies = {
        "clicks_over_impressions": {"impressions": 400},
        "purchases_over_enquiries": {"approved_conversion": 41},
        "spend_without_clicks": {"clicks": 0},
        "click_flood": {"impressions": 2000},
        "clicks_without_enquiries": {"total_conversion": 1},
        "enquiry_flood": {"total_conversion": 490},
        "overpriced_clicks": {"spent": 9000.0},
        "unbilled_clicks": {"spent": 0.0},
    }
    normal_rows = [baseline | {"clicks": clicks} for clicks in range(300, 800, 10)]
    low_volume_row = {
        "impressions": 20,
        "clicks": 1,
        "spent": 1.0,
        "total_conversion": 1,
    }
    anomalous_rows = [baseline | anomaly for anomaly in anomalies.values()]
    rows = [*anomalous_rows, *normal_rows, low_volume_row | {"xyz_campaign_id": None}]
    result = (
        suspicious_traffic.score_traffic(staging(spark, *rows))
        .orderBy("ad_id")
        .collect()
    )
    for row, reason in zip(result, anomalies):
        assert reason in row.reasons and 0.5 < row.score <= 1
    assert all(row.score < 0.1 and not row.reasons for row in result[len(anomalies) :])


def test_missing_measures_are_not_flagged(spark):
    baseline = {
        "impressions": 50_000,
        "clicks": 500,
        "spent": 600.0,
        "total_conversion": 40,
    }
    missing = [
        *({name: None} for name in MEASURES),
        {"spent": math.nan},
        dict.fromkeys(MEASURES),
    ]
    rows = [
        *(baseline | fields for fields in missing),
        baseline | {"ad_id": 1},
        *[baseline] * 20,
    ]
    result = (
        suspicious_traffic.score_traffic(staging(spark, *rows))
        .orderBy("ad_id")
        .collect()
    )
    assert all(row.score < 0.1 and not row.reasons for row in result)
    assert (result[0].impressions, result[0].clicks) == (None, 1000)


def test_few_generated_ads_are_flagged_as_suspicious(spark, medium_source):
    scores = (
        suspicious_traffic.suspicious_traffic_scores(spark, medium_source)
        .toPandas()
        .score
    )
    assert scores.between(0, 1).all() and 0 < (scores > 0.5).mean() < 0.03
