"""Reallocate a campaign's budget towards its best-converting platform campaigns.

With returns of (purchases + 1) * sqrt(new_spent / spent), the optimal allocation for each platform
campaign is ``level * appetite``, clamped between its floor and ceiling. ``appetite`` is the weight
(purchases + 1)**2 / spent, and ``level`` is the per-campaign multiplier that preserves total spend.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.frames import sum_columns
from adlogs.operators.grouping import group_by_campaign
from adlogs.operators.joins import broadcast_if_small
from adlogs.operators.ranking import with_running_totals
from adlogs.sources.cleaned import read_cleaned_export
from adlogs.sources.scratch import materialize


def reallocate_budget(
    cleaned_df: DataFrame, floor: float = 0.5, ceiling: float = 2.0
) -> DataFrame:
    """Compute ``new_spent`` per paid platform campaign: ``floor`` to ``ceiling`` times its spend."""
    if not 0 < floor < 1 < ceiling:
        raise ValueError("the floor must lie between 0 and 1, and the ceiling above 1")
    valid_df = cleaned_df.filter(
        "xyz_campaign_id IS NOT NULL AND fb_campaign_id IS NOT NULL"
    )
    platform_totals_df = materialize(
        group_by_campaign(valid_df, "fb_campaign_id")
        .agg(*sum_columns("spent", purchases="approved_conversion"))
        .filter("spent > 0")
        .withColumn("appetite", F.expr("pow(purchases + 1, 2) / spent"))
    )
    clamped = f"greatest({floor} * spent, least({ceiling} * spent, level * appetite))"
    # Don't report floating-point error as a change, e.g. for a campaign's only platform campaign.
    new_spent = f"if(abs({clamped} / spent - 1) < 1e-12, spent, {clamped}) AS new_spent"
    return platform_totals_df.join(
        broadcast_if_small(
            _solve_allocation_levels(platform_totals_df, floor, ceiling)
        ),
        "campaign_id",
    ).selectExpr("campaign_id", "fb_campaign_id", "spent", "purchases", new_spent)


def _solve_allocation_levels(
    platform_totals_df: DataFrame, floor: float, ceiling: float
) -> DataFrame:
    """Solve for each campaign's exact ``level`` without iterating.

    As the level decreases, each allocation first drops below its ceiling and later hits its floor.
    The campaign total is linear between these breakpoints, so running totals evaluate it at each
    one, and the level is interpolated between the two breakpoints that bracket the budget.
    """
    breakpoints_df = (
        platform_totals_df.selectExpr(
            "campaign_id",
            f"""stack(2,
                    {ceiling} * spent / appetite, appetite, {ceiling} * spent, spent,
                    {floor} * spent / appetite, -appetite, -{floor} * spent, 0D
                ) AS (level, slope, released, budget)""",
        )
        .groupBy("campaign_id", "level")
        .agg(*sum_columns("slope", "released", "budget"))
    )
    running_totals_df = with_running_totals(
        breakpoints_df,
        ["campaign_id"],
        [F.desc("level")],
        ["slope", "released", "budget"],
    )
    excess = (
        f"({ceiling} - 1) * group_budget - running_released + level * running_slope"
    )
    return (
        running_totals_df.withColumn("excess", F.expr(excess))
        .groupBy("campaign_id")
        .agg(
            F.expr("max(struct(level, excess)) FILTER (WHERE excess <= 0) AS under"),
            F.expr("min(struct(level, excess)) FILTER (WHERE excess > 0) AS above"),
        )
        .selectExpr(
            "campaign_id",
            """(under.level * above.excess - above.level * under.excess)
               / (above.excess - under.excess) AS level""",
        )
    )


def budget_reallocation(spark: SparkSession, source: str) -> DataFrame:
    """Optimally allocate each campaign's spend in the latest export to its platform campaigns."""
    return reallocate_budget(read_cleaned_export(spark, source, drop_empty=False))
