"""Behavioural clustering of clients, to distinguish humans from scanners, pollers and brute-force attackers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode, struct, when

from logweir.workspace import checkpoint

FEATURES = ("error_share", "write_share", "path_variety")

Centroid = Sequence[float]


def build_client_features(logs: DataFrame) -> DataFrame:
    """Compute each IP's request count, error rate, non-GET rate and ratio of distinct paths to requests."""
    per_path = logs.groupBy("ip", "url").agg(
        expr("count(*) AS hits"),
        expr("count_if(response_code >= 400) AS errors"),
        expr("count_if(http_method != 'GET') AS writes"),
    )
    return per_path.groupBy("ip").agg(
        expr("sum(hits) AS requests"),
        expr("sum(errors) / sum(hits) AS error_share"),
        expr("sum(writes) / sum(hits) AS write_share"),
        expr("count(*) / sum(hits) AS path_variety"),
    )


def fit_centroids(
    clients: DataFrame, k: int = 4, seed: int = 1, reassignment_tol: float = 0.01
) -> list[Centroid]:
    """Fit k-means centroids, weighting clients equally and merging identical ones into a single weighted point.

    No cluster is empty, and fewer than ``k`` centroids are returned only if there are fewer distinct points.
    The fraction of clients closer to another cluster's mean than to their own is at most ``reassignment_tol``.
    """
    points = checkpoint(clients.groupBy(*FEATURES).count())
    if points.isEmpty():
        return []
    vectors = points.withColumn("features", array_to_vector(array(*FEATURES)))
    # Unlike the default solver, the row solver handles having fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, weightCol="count", tol=1e-3, solver="row").fit(
        vectors
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    # KMeans may stop early or leave a cluster empty, so iterate until both guarantees hold.
    while True:
        cluster_stats = _collect_cluster_stats(points, centroids)
        active_centroids = [centroids[row.cluster] for row in cluster_stats]
        means = [row.mean for row in cluster_stats]
        max_distance, farthest_point = max(row.farthest for row in cluster_stats)
        if len(active_centroids) < k and max_distance > 0:
            centroids = [*active_centroids, farthest_point]
        elif (
            _compute_reassigned_fraction(points, active_centroids, means)
            > reassignment_tol
        ):
            centroids = means
        else:
            return active_centroids


def assign_clusters(clients: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add a ``cluster`` column with the index of the nearest centroid."""
    return clients.withColumn(
        "cluster",
        _nearest_centroid(centroids)["cluster"] if centroids else lit(None).cast("int"),
    )


def centroids_to_df(spark: SparkSession, centroids: Sequence[Centroid]) -> DataFrame:
    """Convert centroids to a DataFrame for saving."""
    centroid_array = lit([list(centroid) for centroid in centroids]).cast(
        "ARRAY<ARRAY<DOUBLE>>"
    )
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(centroid_array).alias("cluster", "centre")
    )
    return indexed.selectExpr(
        "cluster",
        *[f"centre[{index}] AS {name}" for index, name in enumerate(FEATURES)],
    )


def centroids_from_df(df: DataFrame) -> list[Centroid]:
    """Collect saved centroids for use with :func:`assign_clusters`."""
    return [list(row) for row in df.orderBy("cluster").select(*FEATURES).collect()]


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(FEATURES, centroid)
        )

    candidates = [
        f"struct({squared_distance(c)} AS distance, {i} AS cluster)"
        for i, c in enumerate(centroids)
    ]
    return expr(f"array_min(array({', '.join(candidates)}))")


def _collect_cluster_stats(
    points: DataFrame, centroids: Sequence[Centroid]
) -> list[Row]:
    means = ", ".join(f"sum({name} * count) / sum(count)" for name in FEATURES)
    cluster_stats = (
        points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.cluster")
        .agg(
            expr(f"array({means}) AS mean"),
            F.max(struct("nearest.distance", array(*FEATURES))).alias("farthest"),
        )
    )
    return sorted(cluster_stats.collect())


def _compute_reassigned_fraction(
    points: DataFrame, before: Sequence[Centroid], after: Sequence[Centroid]
) -> float:
    is_reassigned = (
        _nearest_centroid(before)["cluster"] != _nearest_centroid(after)["cluster"]
    )
    return points.agg(
        F.sum(when(is_reassigned, col("count")).otherwise(0)) / F.sum("count")
    ).first()[0]
