"""Pre-load audit of a raw export: the impact of cleaning and inconsistencies it does not catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.functions.logic import any_of, matching_labels
from adlogs.functions.numbers import missing_count
from adlogs.operators.cleaning import drop_negative_rows, rejection_reason
from adlogs.schema import AUDIENCE_COLUMNS, ID_COLUMNS, MEASURES
from adlogs.sources import inputs

# Spark treats NaN as greater than any number, so it must be excluded explicitly.
CONSISTENCY_CHECKS = {
    "clicks_over_impressions": "clicks > impressions",
    "purchases_over_enquiries": "approved_conversion > total_conversion",
    "spend_without_clicks": "spent > 0 AND NOT isnan(spent) AND clicks = 0",
}


def compute_cleaning_impact(logs: DataFrame) -> DataFrame:
    """Summarise the rows dropped, values filled and spend lost in cleaning, per campaign."""
    classified = logs.select(
        "xyz_campaign_id",
        F.coalesce(rejection_reason(logs), F.lit("staged")).alias("fate"),
        missing_count(logs.schema[name] for name in MEASURES).alias("measure_gaps"),
        missing_count(logs.schema[name] for name in AUDIENCE_COLUMNS).alias(
            "audience_gaps"
        ),
        F.expr("greatest(nanvl(spent, 0), 0) AS paid"),
    )
    return classified.groupBy("xyz_campaign_id").agg(
        F.expr("count(*) AS raw_rows"),
        F.expr("count_if(fate = 'empty') AS empty_rows"),
        F.expr("count_if(fate = 'negative') AS negative_rows"),
        F.expr("count_if(fate = 'staged') AS staged_rows"),
        F.expr("sum(if(fate = 'staged', measure_gaps, 0)) AS filled_measures"),
        F.expr("sum(if(fate = 'staged', audience_gaps, 0)) AS filled_audience"),
        F.expr("sum(if(fate = 'staged', paid, 0)) AS staged_spent"),
        F.expr("sum(if(fate = 'negative', paid, 0)) AS lost_spent"),
    )


def find_inconsistent_rows(logs: DataFrame) -> DataFrame:
    """Return one row per consistency ``violation``, ignoring rows with negative measures."""
    violations = {
        name: F.expr(condition) for name, condition in CONSISTENCY_CHECKS.items()
    }
    return (
        drop_negative_rows(logs)
        .filter(any_of(violations.values()))
        .select(
            F.explode(matching_labels(violations)).alias("violation"),
            *ID_COLUMNS,
            *MEASURES
        )
    )


def cleaning_impact_by_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the latest export with the staging table it would produce, per campaign."""
    return compute_cleaning_impact(inputs.read(spark, source, inputs.LATEST_EXPORT))


def funnel_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows of the latest export that have inconsistent measures."""
    return find_inconsistent_rows(inputs.read(spark, source, inputs.LATEST_EXPORT))
