"""Test the four data models against hand-computed cases."""

import pytest

from adlogs.operators import models
from adlogs.plans.models import InvalidAgeError, publish_data_model
from adlogs.sources.warehouse import DATA_MODEL, STAGING
from tests.rows import staging, values

AGE_MIDPOINTS = {
    "30-34": 32.0,
    "30 - 34": 32.0,
    "30\xa0-\t34": 32.0,
    "30-34-39": 32.0,
    "30-34-old": 32.0,
    "17.5-21": 19.25,
    "+3e1-34.": 32.0,
    "45": None,
    "NaN": None,
    None: None,
}
UNPARSEABLE_AGES = [
    "65+",
    "40-",
    "-40",
    "30d-34",
    "30-34d",
    "30\N{EN DASH}34",
    "nan-34",
    "",
    "  ",
]


def test_age_midpoints(spark):
    logs = staging(
        spark, *({"age": age} for age in [*AGE_MIDPOINTS, *UNPARSEABLE_AGES])
    )
    result = dict(values(models.data_model(logs), "age", "age_mid"))
    assert result == AGE_MIDPOINTS | dict.fromkeys(UNPARSEABLE_AGES)
    assert sorted(values(models.find_invalid_ages(logs), "age")) == sorted(
        UNPARSEABLE_AGES
    )


def test_gender_labels_require_exact_match(spark):
    logs = staging(
        spark, *({"gender": gender} for gender in ["m", "f", "o", "M", " m", None])
    )
    assert values(models.data_model(logs), "gender") == [
        "Male",
        "Female",
        *["Other"] * 4,
    ]


def test_row_rates_are_scaled_by_100_and_zero_when_undefined(spark):
    logs = staging(
        spark,
        {"impressions": 10, "clicks": 5, "spent": 2.5},
        {"impressions": 0, "clicks": 0, "spent": 3.0},
        {"impressions": None, "clicks": 4, "spent": float("nan")},
        {"impressions": -8, "clicks": 4, "spent": -1.0},
    )
    assert values(models.data_model(logs), "click_rate", "spent_rate", "reach") == [
        (50.0, 50.0, 0.5),
        (0.0, 0.0, 0.0),
        (0.0, 0.0, 0.0),
        (-50.0, -25.0, -0.5),
    ]


def test_click_through_rate_rounds_half_away_from_zero(spark):
    cases = {
        (1, 800): 0.0013,
        (3, 20_000): 0.0002,
        (-3, 20_000): -0.0002,
        (499_996, 10**10): 0.0001,
        (499_994, 10**10): 0.0,
        (2**62, 1): float(2**62),
        (5, 0): None,
        (None, 5): None,
    }
    rows = [
        {"xyz_campaign_id": campaign, "clicks": clicks, "impressions": impressions}
        for campaign, (clicks, impressions) in enumerate(cases)
    ]
    metrics = models.campaign_daily_metrics(staging(spark, *rows)).orderBy(
        "xyz_campaign_id"
    )
    assert values(metrics, "ctr") == list(cases.values())


def test_segment_rates_are_fractions_and_zero_without_positive_denominator(spark):
    logs = staging(
        spark,
        {"fb_campaign_id": 1, "impressions": 10, "clicks": 5, "spent": 2.5},
        {"fb_campaign_id": 2, "impressions": 0, "clicks": -1},
        {"fb_campaign_id": 3, "clicks": None},
    )
    metrics = models.campaign_metrics(models.data_model(logs)).orderBy("fb_campaign_id")
    assert values(metrics, "click_rate", "spent_rate") == [
        (0.5, 0.5),
        (0.0, 0.0),
        (None, 0.0),
    ]


def test_extra_columns_propagate_to_data_model_but_not_daily_logs(spark):
    logs = staging(spark, {}).selectExpr("*", "'theirs' AS campaign_id")
    assert values(models.data_model(logs), "campaign_id", "export_campaign_id") == [
        (10, "theirs")
    ]
    assert len(models.daily_ad_logs(logs).columns) == 11


def test_invalid_age_leaves_published_data_model_unchanged(spark, warehouse):
    warehouse.table(STAGING).replace(staging(spark, {}, {}))
    assert publish_data_model(warehouse) == 2
    warehouse.table(STAGING).replace(staging(spark, {"age": "65+"}))
    with pytest.raises(InvalidAgeError, match=r"65\+"):
        publish_data_model(warehouse)
    assert warehouse.read(DATA_MODEL).count() == 2
