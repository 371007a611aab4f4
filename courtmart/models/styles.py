"""Similarity search and clustering of player seasons by playing style."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.models.profiles import STYLE_MEASURES, build_style_vectors
from courtmart.operators.neighbours import nearest_neighbours
from courtmart.sources.inputs import read_input

FEATURE_INDICES = range(len(STYLE_MEASURES))


def find_similar_seasons(stats: DataFrame, k: int = 5) -> DataFrame:
    """Find each player season's ``k`` nearest neighbours by style, excluding the same player."""
    vectors = build_style_vectors(stats).toDF("owner", "item", "vector")
    return nearest_neighbours(vectors, k).select(
        F.col("owner").alias("player"),
        F.col("item").alias("season"),
        F.col("rank").alias("match_rank"),
        F.col("match_owner").alias("match_player"),
        F.col("match_item").alias("match_season"),
        F.col("distance").alias("profile_distance"),
    )


def cluster_archetypes(stats: DataFrame, k: int = 6) -> DataFrame:
    """Return each player season's k-means cluster and its distance to the cluster mean."""
    vectors = build_style_vectors(stats)
    centroids = [[0.0 for _ in FEATURE_INDICES]]
    if not vectors.isEmpty():
        features = vectors.select(array_to_vector("vector").alias("features"))
        model = KMeans(k=k, seed=0, tol=0.01).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # k-means may leave clusters empty. Reseed each with the point farthest from its assigned centroid.
    while True:
        assigned = _assign_clusters(vectors, centroids)
        clusters = (
            assigned.groupBy("archetype")
            .agg(
                F.array(*(F.avg(F.col("vector")[i]) for i in FEATURE_INDICES)).alias(
                    "mean"
                ),
                F.max(F.struct("distance", "vector")).alias("farthest"),
            )
            .collect()
        )
        clusters.sort()
        distance, outlier = max(
            (cluster.farthest for cluster in clusters), default=(0, None)
        )
        if len(clusters) == k or distance == 0:
            break
        centroids = [*(centroids[cluster.archetype] for cluster in clusters), outlier]

    for cluster in clusters:
        centroids[cluster.archetype] = cluster.mean
    centroid_distance = _centroid_distances(centroids)[F.col("archetype")]
    return assigned.select(
        "player", "season", "archetype", centroid_distance.alias("centre_distance")
    )


def similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar seasons by other players for each player season in ``data_dir``."""
    return find_similar_seasons(read_input(spark, data_dir, schemas.PLAYER_STATS))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the player seasons in ``data_dir`` into six playing styles."""
    return cluster_archetypes(read_input(spark, data_dir, schemas.PLAYER_STATS))


def _assign_clusters(
    vectors: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of the nearest centroid as ``archetype``, and the ``distance`` to it."""
    return (
        vectors.withColumn("distances", _centroid_distances(centroids))
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "archetype",
            (F.array_position("distances", F.col("distance")) - 1).cast("int"),
        )
    )


def _centroid_distances(centroids: Sequence[Sequence[float]]) -> Column:
    def euclidean_distance(centroid: Sequence[float]) -> Column:
        return F.sqrt(
            sum((F.col("vector")[i] - centroid[i]) ** 2 for i in FEATURE_INDICES)
        )

    return F.array(*map(euclidean_distance, centroids))
