"""Cluster documents by their L2-normalized latent vectors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, size

from lexmill.functions.vectors import aggregate_elementwise, distance
from lexmill.operators.neighbours import unit_vectors
from lexmill.plans.workspace import materialize


@dataclass(frozen=True)
class Clustering:
    """Cluster assignments (``id``, ``cluster_no``, ``distance``) and centroids (``mean``)."""

    members: DataFrame
    means: DataFrame


def cluster_vectors(
    vectors: DataFrame, num_clusters: int = 10, max_iterations: int = 20, seed: int = 42
) -> Clustering:
    """Run k-means on the non-zero vectors, normalized to unit length.

    Distances are measured to the mean of each cluster's final members, not to the model's centre.
    """
    normalized_df = materialize(unit_vectors(vectors))
    points = normalized_df.withColumn("point", array_to_vector(col("features")))
    first_row = points.select(size("features")).first()
    if first_row is None:
        assignments = points.withColumn("cluster_no", lit(0))
        num_features = 1
    else:
        kmeans = KMeans(k=num_clusters, maxIter=max_iterations, seed=seed)
        kmeans.setFeaturesCol("point").setPredictionCol("cluster_no")
        assignments = kmeans.fit(points).transform(points)
        num_features = first_row[0]
    mean = aggregate_elementwise("avg", "features", num_features)
    means = materialize(assignments.groupBy("cluster_no").agg(mean.alias("mean")))
    members = assignments.join(broadcast(means), "cluster_no").select(
        "id", "cluster_no", distance("features", "mean").alias("distance")
    )
    return Clustering(members, means)
