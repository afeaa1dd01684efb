"""Recommend interests to campaigns with item-to-item collaborative filtering.

Two interests are similar if the same campaigns use them, with each campaign weighted by the inverse
of its breadth (its number of interests). A campaign's score for an unused interest is the mean
cosine similarity between that interest and the ones it uses.

The score is a sum of partial scores over the campaigns that link the two, each computed exactly by
the cheaper of two strategies. A narrow campaign enumerates its interest pairs. A broad campaign,
which has more such pairs than overlaps with other campaigns, is joined to those campaigns instead.

Partial scores far outnumber the input rows, so the input is repartitioned by campaign first. As
long as the similarities can be broadcast, scores are computed, summed and ranked without a shuffle.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogs.operators.frames import sum_columns, union_all
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.operators.ranking import top_per_group, with_row_numbers
from adlogs.schema import UNKNOWN_INTEREST
from adlogs.sources import inputs
from adlogs.sources.cleaned import read_cleaned_export
from adlogs.sources.scratch import materialize

# Target number of partial scores per task, low enough to avoid spilling. Does not affect results.
PARTIAL_SCORES_PER_TASK = 4_000_000


def get_campaign_interests(cleaned: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``campaign_id`` and ``interest`` code."""
    return (
        cleaned.filter(
            f"xyz_campaign_id IS NOT NULL AND interest != '{UNKNOWN_INTEREST}'"
        )
        .selectExpr(
            "xyz_campaign_id AS campaign_id", "try_cast(interest AS BIGINT) AS interest"
        )
        .distinct()
    )


def suggest_interests(interactions: DataFrame, count: int = 5) -> DataFrame:
    """Return each campaign's top ``count`` interests among those used only by other campaigns.

    Short lists are padded with the most popular interests the campaign has not used, scored 0.
    """
    interactions = materialize(interactions)
    breadths = broadcast_if_small(
        interactions.groupBy("campaign_id").agg(F.count("*").alias("breadth"))
    )
    interactions = join_null_safe(interactions, breadths, ["campaign_id"])
    weights = broadcast_if_small(
        interactions.groupBy("interest").agg(
            *sum_columns(weight="1 / breadth", users="1")
        )
    )
    interactions = materialize(interactions.join(weights, "interest"))
    broad_campaigns = broadcast_if_small(
        interactions.groupBy("campaign_id", "breadth")
        .agg(*sum_columns(meetings="users"))
        .filter("breadth * breadth > meetings")
        .select("campaign_id")
    )
    narrow_df, broad_df = (
        interactions.join(broad_campaigns, "campaign_id", how)
        for how in ("anti", "semi")
    )
    similarities = broadcast_if_small(_compute_similarities(narrow_df))
    num_partitions = _estimate_task_count(similarities, weights)
    candidates = (
        interactions.repartition(num_partitions, "campaign_id")
        .join(similarities, "interest")
        .selectExpr("campaign_id", "other AS interest", "similarity / breadth AS score")
    )
    # The top breadth + count interests include at least count that the campaign has not used.
    popularity_ranks = broadcast_if_small(
        with_row_numbers(weights, [], [F.desc("weight"), "interest"])
    )
    fallbacks = (
        breadths.selectExpr(
            "campaign_id", f"explode(sequence(1, breadth + {count})) AS position"
        )
        .join(popularity_ranks, "position")
        .selectExpr("campaign_id", "interest", "0D AS score")
    )
    exclusions = interactions.selectExpr(
        "campaign_id", "interest", "double('-infinity') AS score"
    )
    # A union of co-partitioned DataFrames preserves their partitioning.
    partial_scores = candidates.union(
        fallbacks.union(exclusions).repartition(num_partitions, "campaign_id")
    )
    all_narrow = broad_campaigns.isEmpty()
    scores = (
        _sum_partial_scores(partial_scores)
        if all_narrow
        else _add_broad_campaign_scores(
            partial_scores, interactions, broad_df, count, num_partitions
        )
    )
    unused_interests = scores.withColumn("score", F.round("score", 12)).filter(
        "score >= 0"
    )
    top_interests = top_per_group(
        unused_interests, ["campaign_id"], [F.desc("score"), "interest"], count
    )
    return top_interests.select("campaign_id", "place", "interest", "score")


def recommend_interests(spark: SparkSession, source: str) -> DataFrame:
    """Recommend five interests per campaign from the prior export; flag those used in the latest."""
    prior = get_campaign_interests(
        read_cleaned_export(spark, source, inputs.PRIOR_EXPORT, drop_empty=False)
    )
    latest = get_campaign_interests(
        read_cleaned_export(spark, source, drop_empty=False)
    )
    return (
        suggest_interests(prior)
        .join(
            latest.withColumn("used", F.lit(True)), ["campaign_id", "interest"], "left"
        )
        .selectExpr(
            "campaign_id", "place", "interest", "score", "used IS NOT NULL AS adopted"
        )
    )


def _compute_similarities(interactions: DataFrame) -> DataFrame:
    """Sum these rows' contributions to the ``similarity`` of each (``interest``, ``other``) pair."""
    others = interactions.selectExpr(
        "campaign_id", "interest AS other", "weight AS other_weight"
    )
    return (
        interactions.join(others, "campaign_id")
        .filter("interest != other")
        .groupBy("interest", "other")
        .agg(*sum_columns(similarity="1 / breadth / sqrt(weight * other_weight)"))
    )


def _estimate_task_count(similarities: DataFrame, weights: DataFrame) -> int:
    """Estimate the number of tasks needed to sum the partial scores.

    Each interaction yields one partial score, plus one per similarity row of its interest.
    """
    fanout = similarities.select("interest").union(weights.select("interest"))
    num_partial_scores = (
        fanout.join(weights, "interest").agg(F.sum("users")).first()[0] or 0
    )
    parallelism = weights.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(num_partial_scores / PARTIAL_SCORES_PER_TASK), parallelism)


def _add_broad_campaign_scores(
    partial_scores: DataFrame,
    interactions: DataFrame,
    broad_df: DataFrame,
    count: int,
    num_partitions: int,
) -> DataFrame:
    """Sum ``partial_scores`` and add the contributions of the broad campaigns in ``broad_df``.

    Interests used by the same set of broad campaigns form a ``family``. Those campaigns add
    ``pull / sqrt(weight)`` to each member's score, with ``pull`` shared across the family. An
    interest with no other partial score can therefore only reach a campaign's top results if it is
    among the breadth + count lowest-weight members of its family.
    """
    links = broad_df.selectExpr(
        "campaign_id AS via", "interest", "weight", "1 / breadth / sqrt(weight) AS pull"
    )
    campaigns_by_interest = materialize(
        links.groupBy("interest", "weight").agg(
            F.sort_array(F.collect_list("via")).alias("vias")
        )
    )
    families = broadcast_if_small(
        campaigns_by_interest.groupBy("vias").agg(
            F.min("interest").alias("family"), F.count("*").alias("size")
        )
    )
    members = campaigns_by_interest.join(families, "vias").select(
        "interest", "weight", "family"
    )
    members = broadcast_if_small(
        with_row_numbers(members, ["family"], [F.round("weight", 12), "interest"])
    )
    contributions = materialize(
        interactions.join(broadcast_if_small(links.drop("weight")), "interest")
        .filter("campaign_id != via")
        .groupBy("campaign_id", "breadth", "via")
        .agg(*sum_columns(pull="pull / breadth"))
        .join(
            broadcast_if_small(
                families.selectExpr("explode(vias) AS via", "family", "size")
            ),
            "via",
        )
        .groupBy("campaign_id", "breadth", "family", "size")
        .agg(*sum_columns("pull"))
    )
    positions = f"explode(sequence(1, least(breadth + {count}, size))) AS position"
    candidates = (
        contributions.selectExpr("campaign_id", "family", positions)
        .join(members, ["family", "position"])
        .selectExpr("campaign_id", "interest", "0D AS score")
        .repartition(num_partitions, "campaign_id")
    )
    summed_scores = _sum_partial_scores(partial_scores.union(candidates)).join(
        members, "interest", "left"
    )
    # Attach the contributions with a union and a window; a join would shuffle all the summed scores.
    contributions = contributions.select("campaign_id", "family", "pull").repartition(
        num_partitions, "campaign_id"
    )
    score = "score + coalesce(pull / sqrt(weight), 0) AS score"
    return (
        union_all([summed_scores, contributions], fill=True)
        .withColumn(
            "pull", F.max("pull").over(Window.partitionBy("campaign_id", "family"))
        )
        .filter("score IS NOT NULL")
        .selectExpr("campaign_id", "interest", score)
    )


def _sum_partial_scores(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy("campaign_id", "interest").agg(*sum_columns("score"))
