"""Column names and schemas for the ad logs."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_COLUMNS = ("ad_id", "xyz_campaign_id", "fb_campaign_id")
AUDIENCE_COLUMNS = ("age", "gender", "interest")
MEASURES = ("impressions", "clicks", "spent", "total_conversion", "approved_conversion")
LOG_COLUMNS = ID_COLUMNS + AUDIENCE_COLUMNS + MEASURES
EXPORT_COLUMNS = (*LOG_COLUMNS, "ad_name")
# An ad's campaign IDs and target audience.
TARGETING_COLUMNS = ("xyz_campaign_id", "fb_campaign_id", *AUDIENCE_COLUMNS)

ACCEPTED_GENDERS = ("m", "f")

# Placeholders that cleaning fills in for a missing age or gender, and for a missing interest.
UNKNOWN_TEXT = "nan"
UNKNOWN_INTEREST = "NA"

LOG_SCHEMA = (
    StructType()
    .add("ad_id", LongType())
    .add("xyz_campaign_id", LongType())
    .add("fb_campaign_id", LongType())
    .add("age", StringType())
    .add("gender", StringType())
    .add("interest", LongType())
    .add("impressions", LongType())
    .add("clicks", LongType())
    .add("spent", DoubleType())
    .add("total_conversion", LongType())
    .add("approved_conversion", LongType())
)

EXPORT_SCHEMA = StructType([*LOG_SCHEMA.fields, StructField("ad_name", StringType())])

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("delivered_at", TimestampType()),
        StructField("report_date", DateType()),
        *LOG_SCHEMA.fields,
    ]
)

RULE_SCHEMA = (
    StructType()
    .add("rule_id", LongType())
    .add("test_name", StringType())
    .add("column_names", ArrayType(StringType()))
    .add("min_value", DoubleType())
    .add("accepted", ArrayType(StringType()))
)

EXPORT_FILE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("file_name", StringType())
    .add("header", StringType())
)

EXPORT_LINE_SCHEMA = (
    StructType()
    .add("line_id", LongType())
    .add("file_id", LongType())
    .add("line", StringType())
)
