"""Descriptions of published columns, stored with the tables as column comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.functions.text import quoted
from adlogs.sources import warehouse

_CAMPAIGN_DESCRIPTION = "The advertiser's own campaign."

_LOG_DESCRIPTIONS = {
    "ad_id": "The ad. Unique in an export that passes the gates.",
    "xyz_campaign_id": _CAMPAIGN_DESCRIPTION,
    "fb_campaign_id": "The campaign under which the ad platform books the ad.",
    "age": "Targeted age group, such as 30-34; nan if unknown.",
    "gender": "Targeted gender in lower case, m or f; nan if unknown.",
    "interest": "Targeted interest code as text; NA if unknown.",
    "impressions": "Times shown.",
    "clicks": "Times clicked.",
    "spent": "Money paid to the ad platform.",
    "total_conversion": "Enquiries that followed.",
    "approved_conversion": "Purchases that followed.",
    "ad_name": "Free-text name of the ad.",
}

_LABEL_DESCRIPTIONS = {
    "campaign_id": _CAMPAIGN_DESCRIPTION,
    "gender": "Targeted gender: Male, Female or Other.",
}

_TOTAL_DESCRIPTIONS = {
    "total_impressions": "Sum of impressions.",
    "total_clicks": "Sum of clicks.",
    "total_spent": "Sum of money paid.",
    "total_conversion": "Sum of enquiries.",
}

_CAMPAIGN_DAILY_METRICS_DESCRIPTIONS = {
    **_TOTAL_DESCRIPTIONS,
    "xyz_campaign_id": _CAMPAIGN_DESCRIPTION,
    "total_ads": "Exact number of different ads.",
    "total_approved_conversion": "Sum of purchases.",
    "ctr": "Clicks per impression to four places; null without impressions.",
}

_DATA_MODEL_DESCRIPTIONS = {
    **_LOG_DESCRIPTIONS,
    **_LABEL_DESCRIPTIONS,
    "age_mid": "Middle of the age group in years; null unless the age is a range.",
    "click_rate": "Clicks per 100 impressions; 0 without impressions.",
    "spent_rate": "Money paid per 100 clicks; 0 without clicks.",
    "reach": "Clicks per impression; 0 without impressions.",
}

_CAMPAIGN_METRICS_DESCRIPTIONS = {
    **_LOG_DESCRIPTIONS,
    **_LABEL_DESCRIPTIONS,
    **_TOTAL_DESCRIPTIONS,
    "approved_conversion": "Sum of purchases.",
    "click_rate": "Clicks per impression, not a percentage; 0 without impressions.",
    "spent_rate": "Money paid per click; 0 without clicks.",
    "reach": "Clicks per impression, equal to click_rate.",
}

_DESCRIPTIONS_BY_TABLE = {
    warehouse.STAGING: _LOG_DESCRIPTIONS,
    warehouse.DAILY_AD_LOGS: _LOG_DESCRIPTIONS,
    warehouse.CAMPAIGN_DAILY_METRICS: _CAMPAIGN_DAILY_METRICS_DESCRIPTIONS,
    warehouse.DATA_MODEL: _DATA_MODEL_DESCRIPTIONS,
    warehouse.CAMPAIGN_METRICS: _CAMPAIGN_METRICS_DESCRIPTIONS,
}


def with_column_comments(table_name: str, df: DataFrame) -> DataFrame:
    """Add comment metadata to each column of a nightly table that has a description."""
    descriptions = _DESCRIPTIONS_BY_TABLE[table_name]
    columns = [
        (
            F.col(name).alias(name, metadata={"comment": descriptions[name]})
            if name in descriptions
            else F.col(quoted(name))
        )
        for name in df.columns
    ]
    return df.select(columns)
