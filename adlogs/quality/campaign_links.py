"""Reconcile advertiser campaign ids with platform campaign ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.components import connected_components
from adlogs.operators.joins import broadcast_if_small
from adlogs.sources import inputs
from adlogs.sources.scratch import materialize


def find_campaign_groups(logs: DataFrame) -> DataFrame:
    """Find the connected components of campaigns linked by shared platform campaigns.

    A group's id is its minimum campaign id. Campaigns that share a platform campaign are linked to
    the one with the lowest id rather than pairwise, so edges never outnumber the distinct id pairs.
    """
    id_pairs = materialize(
        logs.selectExpr("xyz_campaign_id AS campaign_id", "fb_campaign_id")
        .filter("campaign_id IS NOT NULL")
        .distinct()
    )
    shared_platform_ids = (
        id_pairs.groupBy("fb_campaign_id")
        .agg(F.min("campaign_id").alias("lowest"), F.count("*").alias("campaigns"))
        .filter("fb_campaign_id IS NOT NULL AND campaigns > 1")
    )
    edges = (
        id_pairs.join(broadcast_if_small(shared_platform_ids), "fb_campaign_id")
        .filter("campaign_id != lowest")
        .selectExpr("campaign_id AS a", "lowest AS b")
    )
    components = connected_components(edges).toDF("campaign_id", "leader")
    members = (
        id_pairs.select("campaign_id")
        .distinct()
        .join(components, "campaign_id", "left")
        .withColumn("leader", F.coalesce("leader", "campaign_id"))
    )
    groups = members.groupBy("leader").agg(
        F.min("campaign_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(broadcast_if_small(groups), "leader").drop("leader")


def linked_campaign_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group campaigns that share platform campaigns, to reconcile the two id systems."""
    return find_campaign_groups(inputs.read(spark, source, inputs.LATEST_EXPORT))
