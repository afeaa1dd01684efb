"""Cluster campaigns into peer groups with k-means on their audience profiles.

Age and gender are dirty free text, so their cardinality grows with the logs. Profiles stay sparse
throughout, so a campaign's cost scales with the values it reaches, not with total cardinality.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlogs.operators.frames import sum_columns
from adlogs.operators.grouping import group_by_campaign
from adlogs.operators.joins import broadcast_if_small
from adlogs.operators.ranking import with_row_numbers
from adlogs.sources.cleaned import read_cleaned_export
from adlogs.sources.scratch import materialize, materialize_and_aggregate

_PROFILE_TOLERANCE = 1e-12


def build_audience_profiles(cleaned: DataFrame) -> DataFrame:
    """Return each campaign's impressions and ``profile`` of impression shares by age and gender.

    Each age and gender value maps to a feature ``index`` less than ``width``.
    """
    exploded = cleaned.filter(
        "xyz_campaign_id IS NOT NULL AND impressions > 0"
    ).withColumn("value", F.expr("explode(array('age ' || age, 'gender ' || gender))"))
    reach = materialize(
        group_by_campaign(exploded, "value").agg(*sum_columns("impressions"))
    )
    feature_indices = with_row_numbers(
        reach.select("value").distinct(), [], ["value"]
    ).selectExpr("value", "int(position - 1) AS index", "int(group_size) AS width")
    return (
        reach.join(broadcast_if_small(feature_indices), "value")
        .groupBy("campaign_id", "width")
        .agg(
            # The explode counts each impression twice: once for age and once for gender.
            F.expr("sum(impressions) DIV 2 AS impressions"),
            F.expr(
                "sort_array(collect_list(struct(index, impressions AS shown))) AS reach"
            ),
        )
        .selectExpr(
            "campaign_id",
            "impressions",
            "width",
            "transform(reach, it -> struct(it.index, it.shown / impressions AS share)) AS profile",
        )
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each campaign's ``cluster`` and its ``distance`` from the cluster centroid."""
    points = _with_sparse_features(profiles)
    if points.isEmpty():
        return points.selectExpr(
            "campaign_id", "impressions", "0 AS cluster", "0D AS distance"
        )
    # The block solver fails when there are fewer than k distinct points.
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, solver="row", predictionCol="cluster"
    )
    assignments, used_clusters = materialize_and_aggregate(
        k_means.fit(points).transform(points).drop("features"), F.collect_set("cluster")
    )
    # K-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
    for empty_cluster in sorted(set(range(num_clusters)) - set(used_clusters)):
        farthest = (
            _compute_centroid_distances(assignments)
            .orderBy(F.desc("distance"), "campaign_id")
            .first()
        )
        if farthest.distance <= _PROFILE_TOLERANCE:
            break
        has_same_profile = F.xxhash64("profile") == farthest.profile_hash
        new_cluster = F.when(has_same_profile, empty_cluster).otherwise(
            F.col("cluster")
        )
        assignments = assignments.withColumn("cluster", new_cluster)
    return _compute_centroid_distances(assignments).drop("profile_hash")


def cluster_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Group campaigns with similar audiences into five clusters for peer comparison."""
    return assign_clusters(
        build_audience_profiles(read_cleaned_export(spark, source, drop_empty=False))
    )


def _with_sparse_features(profiles: DataFrame) -> DataFrame:
    """Add ``features`` by writing VectorUDT's storage struct, as SQL cannot build sparse vectors."""
    fields = (
        "0Y AS type, width AS size, profile.index AS indices, profile.share AS values"
    )
    schema = StructType([*profiles.schema]).add("features", VectorUDT())
    return materialize(
        profiles.withColumn("features", F.expr(f"struct({fields})")), schema
    )


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    campaign_columns = ("campaign_id", "impressions", "cluster", "profile_hash")
    shares = assignments.selectExpr("*", "xxhash64(profile) AS profile_hash").select(
        *campaign_columns, F.inline("profile")
    )
    # Only DataFrames with one row per cluster are broadcast without a size check.
    centroids = broadcast_if_small(
        shares.groupBy("cluster", "index")
        .agg(*sum_columns("share"))
        .join(F.broadcast(assignments.groupBy("cluster").count()), "cluster")
        .selectExpr("cluster", "index", "share / count AS mean")
    )
    centroid_totals = centroids.groupBy("cluster").agg(
        *sum_columns(all_values="1", all_squares="mean * mean")
    )
    nonzero_dim_sums = sum_columns(
        values="1", squares="mean * mean", apart="pow(share - mean, 2)"
    )
    zero_dim_squares_sql = (
        "if(values = all_values, 0, greatest(all_squares - squares, 0))"
    )
    return (
        shares.join(centroids, ["cluster", "index"])
        .groupBy(*campaign_columns)
        .agg(*nonzero_dim_sums)
        .join(F.broadcast(centroid_totals), "cluster")
        .selectExpr(
            *campaign_columns, f"sqrt(apart + {zero_dim_squares_sql}) AS distance"
        )
    )
