"""Pearson and exact Spearman rank correlations between measures."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.frames import count_rows_by_partition
from adlogs.operators.joins import fits_broadcast
from adlogs.operators.ranking import with_running_totals
from adlogs.schema import MEASURES
from adlogs.sources.cleaned import read_cleaned_export
from adlogs.sources.scratch import materialize


def compute_correlations(logs_df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per pair of measures; null if either is constant.

    Only distinct values are sorted, as there are far fewer of them than rows. Ranks are joined
    back from lookup tables that can usually be broadcast, which avoids shuffling the rows.
    """
    df = logs_df.selectExpr(*[f"double({name}) AS {name}" for name in MEASURES])
    deviations_df = materialize(_compute_deviations(df))
    distinct_counts = count_rows_by_partition(deviations_df, "measure")
    for index, name in enumerate(MEASURES):
        lookup_df = deviations_df.filter(F.col("measure") == index).selectExpr(
            f"value AS {name}",
            f"from_mean AS {name}_value",
            f"from_mean_rank AS {name}_rank",
        )
        can_broadcast = fits_broadcast(lookup_df, distinct_counts.get(index, 0))
        df = df.join(F.broadcast(lookup_df) if can_broadcast else lookup_df, name)
    pair_exprs = [
        f"""struct('{a}' AS measure_a, '{b}' AS measure_b,
                   {_correlation_expr(f"{a}_value", f"{b}_value")} AS pearson,
                   {_correlation_expr(f"{a}_rank", f"{b}_rank")} AS spearman)"""
        for a, b in combinations(MEASURES, 2)
    ]
    return df.agg(F.expr(f"array({', '.join(pair_exprs)}) AS pairs")).select(
        F.inline("pairs")
    )


def measure_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Report pairwise correlations between the five measures over the latest export's rows.

    The measures are long-tailed, so a few large ads dominate the Pearson coefficient. The
    rank-based Spearman coefficient shows whether the relationship also holds for typical ads.
    """
    return compute_correlations(read_cleaned_export(spark, source))


def _compute_deviations(df: DataFrame) -> DataFrame:
    """Compute deviations from the mean value and mean rank for each distinct value of a measure.

    Ties get their average rank. Deviations are null for a constant measure.
    """
    counts_df = (
        df.select(F.posexplode(F.array(*MEASURES)).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
        .withColumn("total", F.expr("value * count"))
    )
    has_variance = "count < group_count"
    return with_running_totals(
        counts_df, ["measure"], ["value"], ["count", "total"]
    ).selectExpr(
        "measure",
        "value",
        f"if({has_variance}, value - group_total / group_count, NULL) AS from_mean",
        f"if({has_variance}, running_count - (count + group_count) / 2, NULL) AS from_mean_rank",
    )


def _correlation_expr(a: str, b: str) -> str:
    """Build SQL correlating two deviation columns, clamped to [-1, 1] in case of rounding error."""
    corr_sql = (
        f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a})) * sqrt(sum({b} * {b})))"
    )
    return f"if(abs({corr_sql}) > 1, sign({corr_sql}), {corr_sql})"
