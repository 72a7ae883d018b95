"""Train and save the traffic models, and apply saved models to new traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.operators.logs import anomalies, clients
from logweir.sources.results import Edition, ResultFolder
from logweir.workspace import checkpoint


def train_client_clusters(
    logs: DataFrame, output: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster clients by behaviour, save the centroids as ``centres`` and return each client's features and cluster."""
    spark = logs.sparkSession
    features = checkpoint(clients.build_client_features(logs))
    centroids = clients.fit_centroids(features, num_clusters)
    ResultFolder(spark, output).publish(
        {"centres": clients.centroids_to_df(spark, centroids)}
    )
    return clients.assign_clusters(features, centroids)


def assign_new_clients(logs: DataFrame, output: str) -> DataFrame:
    """Assign the clients in new logs to the clusters saved in ``output``."""
    centroids = clients.centroids_from_df(
        ResultFolder(logs.sparkSession, output).read("centres")
    )
    return clients.assign_clusters(clients.build_client_features(logs), centroids)


def train_anomaly_model(
    requests: DataFrame, output: str, alert_fraction: float = 0.01
) -> DataFrame:
    """Train on flattened requests, save the ``model``, ``scores`` and ``threshold``, and return the flagged scores."""
    requests = checkpoint(requests.select("record_id", *anomalies.MODEL_FIELDS))
    with ResultFolder(requests.sparkSession, output).next_edition() as staged:
        # Each step reads the previous output back from storage, so Spark knows the model's size when planning joins.
        staged.replace("model", anomalies.fit_traffic_model(requests))
        staged.replace(
            "scores", anomalies.score_requests(requests, staged.read("model"))
        )
        staged.replace(
            "threshold",
            anomalies.compute_alert_threshold(staged.read("scores"), alert_fraction),
        )
    return _flag_scores(staged.read("scores"), staged)


def score_new_requests(requests: DataFrame, output: str) -> DataFrame:
    """Score new flattened requests and flag anomalies using the model saved in ``output``."""
    snapshot = ResultFolder(requests.sparkSession, output).current()
    return _flag_scores(
        anomalies.score_requests(requests, snapshot.read("model")), snapshot
    )


def _flag_scores(scores: DataFrame, snapshot: Edition) -> DataFrame:
    return anomalies.flag_anomalies(scores, snapshot.read("threshold"))
