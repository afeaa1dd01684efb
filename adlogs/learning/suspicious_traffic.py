"""Score ads for invalid traffic and broken tracking, with reason codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.functions.logic import any_of, matching_labels
from adlogs.functions.numbers import missing_count, missing_sql
from adlogs.operators.cleaning import drop_negative_rows
from adlogs.operators.grouping import FUNNEL_MEASURES, group_by_campaign
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.sources import inputs
from adlogs.sources.scratch import materialize

# Conditions that are impossible in valid data.
INTEGRITY_RULES = {
    "clicks_over_impressions": "clicks > impressions",
    "purchases_over_enquiries": "purchases > enquiries",
    "spend_without_clicks": "spent > 0 AND clicks = 0",
}

# Possible but unusual patterns, each mapped to the signed deviation that detects it.
ANOMALY_SIGNALS = {
    "click_flood": "click_deviation",
    "clicks_without_enquiries": "-enquiry_deviation",
    "enquiry_flood": "enquiry_deviation",
    "overpriced_clicks": "price_deviation",
    "unbilled_clicks": "-price_deviation",
}

# Typical log-scale deviation of legitimate ads from their campaign's baseline.
_BASELINE_STDDEV = 0.5
# The z-score that maps to a score of 0.5.
_Z_SCORE_THRESHOLD = 3.5
# Smooth each campaign with this many average ads so that small campaigns also have a baseline.
_PRIOR_AD_COUNT = 5

_METRICS = ("impressions", "clicks", "spent", "enquiries")


def score_traffic(logs: DataFrame) -> DataFrame:
    """Return each ad's totals, a ``score`` from 0 to 1, and the ``reasons`` that score above 0.5.

    The deviation columns are z-scores of the ad's clicks, enquiries and cost per click relative to
    the other ads in its campaign. They are damped for small counts.

    Pass raw logs: cleaning fills missing measures with 0, which would look like an anomaly. Here a
    missing measure makes its total null, and the ad is scored on its remaining metrics.
    """
    ads = materialize(_aggregate_ad_totals(logs))
    deviations = {
        "click_deviation": _z_score_sql(
            "clicks", _expected_value_sql("clicks", per="impressions")
        ),
        "enquiry_deviation": _z_score_sql(
            "enquiries", _expected_value_sql("enquiries", per="clicks")
        ),
        "price_deviation": _z_score_sql(
            _expected_value_sql("clicks", per="spent"), "clicks"
        ),
    }
    signals = {
        name: F.expr(f"double({condition})")
        for name, condition in INTEGRITY_RULES.items()
    } | {
        name: F.expr(f"1 / (1 + exp(2 * ({_Z_SCORE_THRESHOLD} - ({deviation}))))")
        for name, deviation in ANOMALY_SIGNALS.items()
    }
    return (
        _with_peer_totals(ads)
        .withColumns({name: F.expr(formula) for name, formula in deviations.items()})
        .select(
            "campaign_id",
            "ad_id",
            *_METRICS,
            "purchases",
            *deviations,
            F.greatest(*signals.values()).alias("score"),
            matching_labels(
                {name: signal > 0.5 for name, signal in signals.items()}
            ).alias("reasons"),
        )
    )


def suspicious_traffic_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every ad in the latest export for invalid traffic and broken tracking."""
    return score_traffic(inputs.read(spark, source, inputs.LATEST_EXPORT))


def _aggregate_ad_totals(logs: DataFrame) -> DataFrame:
    """Aggregate totals per ad; ``sound`` is true if none is missing or breaks an integrity rule."""
    totals = [
        F.expr(
            f"if(any({missing_sql(logs.schema[measure])}), NULL, sum({measure})) AS {name}"
        )
        for name, measure in FUNNEL_MEASURES.items()
    ]
    ads = group_by_campaign(
        drop_negative_rows(logs).filter("ad_id IS NOT NULL"), "ad_id"
    ).agg(*totals)
    is_complete = missing_count(ads.schema[name] for name in FUNNEL_MEASURES) == 0
    return ads.withColumn(
        "sound", is_complete & ~any_of(map(F.expr, INTEGRITY_RULES.values()))
    )


def _with_peer_totals(ads: DataFrame) -> DataFrame:
    """Add ``peer_<metric>`` columns with smoothed totals of the campaign's other valid ads."""

    def aggregate_valid_ads_sql(agg_func: str) -> str:
        fields = [
            f"coalesce({agg_func}({metric}) FILTER (WHERE sound), 0) AS {metric}"
            for metric in _METRICS
        ]
        return f"struct({', '.join(fields)})"

    campaign_totals = ads.groupBy("campaign_id").agg(
        F.expr(f"{aggregate_valid_ads_sql('sum')} AS campaign")
    )
    peer_totals = {
        f"peer_{name}": F.expr(
            f"campaign.{name} - if(sound, {name}, 0) + {_PRIOR_AD_COUNT} * average.{name}"
        )
        for name in _METRICS
    }
    return (
        join_null_safe(ads, broadcast_if_small(campaign_totals), ["campaign_id"])
        .withColumn("average", ads.selectExpr(aggregate_valid_ads_sql("avg")).scalar())
        .withColumns(peer_totals)
    )


def _expected_value_sql(metric: str, per: str) -> str:
    return f"{per} * try_divide(peer_{metric}, peer_{per})"


def _z_score_sql(observed: str, expected: str) -> str:
    """Build SQL for two counts' log ratio, scaled by baseline and Poisson noise; 0 if one is null."""
    stddev = f"sqrt({_BASELINE_STDDEV**2} + 2 / ({observed} + {expected} + 2))"
    return f"coalesce(ln(({observed} + 1) / ({expected} + 1)) / {stddev}, 0)"
