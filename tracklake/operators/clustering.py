"""Deterministic k-means clustering."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when, xxhash64

from tracklake.operators.frames import derive, literal_rows, summarise
from tracklake.operators.ranking import top_per_group
from tracklake.scratch import checkpoint
from tracklake.session import run_in_parallel

RESTARTS = 4
_VECTORS_PER_TASK = 50_000


def _assign_clusters(points: DataFrame, count: int) -> DataFrame:
    """Add a cluster ``label`` with ``count`` values, or one per distinct vector if fewer."""
    distinct_vectors = checkpoint(
        summarise(points, ["vector"], weight="count(*)", first="min(id)")
    )
    vector_count = distinct_vectors.count()
    if vector_count <= count:
        return derive(points, label="xxhash64(vector)")

    # Centroid initialisation samples by partition and row order, so both must depend only on ids.
    partitioned = distinct_vectors.repartition(
        math.ceil(vector_count / _VECTORS_PER_TASK), "first"
    )
    features = array_to_vector("vector")
    training_data = checkpoint(
        partitioned.sortWithinPartitions("first").withColumn("features", features)
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=count, seed=seed, weightCol="weight", maxIter=100, tol=0.01
        ).fit(training_data)

    models = run_in_parallel(points.sparkSession, fit, range(RESTARTS)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    label = col("prediction")
    if empty_count := count - sum(size > 0 for size in best_model.summary.clusterSizes):
        # Empty clusters are rare. Fill each with a vector whose own cluster stays non-empty.
        ranked = top_per_group(
            best_model.transform(training_data),
            ["prediction"],
            ["first"],
            count,
            "place",
        )
        to_reassign = (
            ranked.filter("place > 1").orderBy("weight", "first").limit(empty_count)
        )
        reassigned_hashes = [
            row[0] for row in to_reassign.select(xxhash64("vector")).collect()
        ]
        label = when(
            xxhash64("vector").isin(reassigned_hashes), xxhash64("vector")
        ).otherwise(label)
    return best_model.transform(points.withColumn("features", features)).withColumn(
        "label", label
    )


def k_means(points: DataFrame, dimensions: int, count: int) -> DataFrame:
    """Assign each ``id``, ``vector`` row a ``cluster`` and a ``distance`` to its centroid.

    Clusters are numbered from 0 by descending size. Duplicate vectors are fitted as one weighted
    point, and the lowest-cost model from several seeded runs is used.
    """
    assignments = _assign_clusters(checkpoint(points), count)
    centroid_sql = (
        f"array({', '.join(f'avg(vector[{axis}])' for axis in range(dimensions))})"
    )
    clusters = summarise(
        assignments, ["label"], size="count(*)", first="min(id)", mean=centroid_sql
    ).collect()
    clusters.sort(key=lambda cluster: (-cluster.size, cluster.first))
    centroids = literal_rows(
        points.sparkSession,
        (
            {"cluster": cluster_id, **cluster.asDict()}
            for cluster_id, cluster in enumerate(clusters)
        ),
        "label bigint, cluster int, mean array<double>",
    )
    squared_distance = " + ".join(
        f"pow(vector[{axis}] - mean[{axis}], 2)" for axis in range(dimensions)
    )
    return assignments.join(broadcast(centroids), "label").selectExpr(
        "id", "cluster", f"sqrt({squared_distance}) AS distance"
    )
