"""Tests for client clustering and anomaly scoring on held-out traffic."""

from __future__ import annotations

import json
import random

import pytest

from logweir.jobs import learning
from logweir.operators.logs import clients
from logweir.operators.logs.records import flatten_records
from tests.expectations import assert_clusters_converged
from tests.made_up import log
from tests.support import create_df, collect_records

# Synthetic client profiles: (error rate, write rate, number of possible paths).
CLIENT_PROFILES = {
    "person": (0.05, 0.4, 40),
    "scanner": (0.95, 0.0, 10**6),
    "poller": (0.0, 0.0, 1),
    "guesser": (0.95, 1.0, 1),
}


def generate_client_logs(spark, seed: int):
    rng = random.Random(seed)
    rows = [
        log(
            ip=f"{profile} {client_index}",
            response_code=404 if rng.random() < error_rate else 200,
            http_method="POST" if rng.random() < write_rate else "GET",
            url=f"/{rng.randrange(num_paths)}",
        )
        for profile, (error_rate, write_rate, num_paths) in CLIENT_PROFILES.items()
        for client_index in range(15)
        for _ in range(40)
    ]
    return create_df(spark, rows, "stored_logs")


def test_saved_centroids_cluster_new_clients_by_profile(spark, tmp_path):
    train_assignments = collect_records(
        learning.train_client_clusters(generate_client_logs(spark, 1), str(tmp_path))
    )
    new_assignments = collect_records(
        learning.assign_new_clients(generate_client_logs(spark, 2), str(tmp_path))
    )
    profile_clusters = {
        (row["ip"].split()[0], row["cluster"])
        for row in train_assignments + new_assignments
    }
    assert (
        len(profile_clusters) == len({cluster for _, cluster in profile_clusters}) == 4
    )


@pytest.mark.parametrize("shares", [[0.1], [0.1, 0.7], [0.0, 1e-9, 2e-9, 1.0]])
def test_few_or_near_duplicate_points_use_all_possible_clusters(spark, shares):
    schema = ", ".join(f"{name} DOUBLE" for name in clients.FEATURES)
    features_df = create_df(
        spark, [(share, 0.3, 0.1) for share in shares + shares[:1] * 50], schema
    )
    assert_clusters_converged(
        collect_records(
            clients.assign_clusters(features_df, clients.fit_centroids(features_df))
        )
    )


def generate_normal_request(rng: random.Random) -> dict:
    method = rng.choice([1, 1, 1, 2])
    device = rng.choice([1, 2])
    return {
        "encoded_http_method": method,
        "encoded_device": device,
        "encoded_http_version": device + 1,
        "encoded_country": rng.randint(1, 5),
        "encoded_status": rng.choice([2] * 9 + [4]),
        "latency_us": rng.lognormvariate(9, 0.4),
        "response_size": int(rng.lognormvariate(9 if method == 1 else 4, 0.3)),
    }


def test_unseen_anomalies_are_flagged_and_attributed_to_correct_feature(
    spark, tmp_path
):
    def create_requests_df(payloads):
        return flatten_records(
            create_df(spark, enumerate(map(json.dumps, payloads)), "request_records")
        )

    # The last two are anomalous only in combination; each value is common on its own.
    anomalies = [
        {"encoded_country": 99},
        {"latency_us": 3e7},
        {"encoded_http_version": 3, "encoded_device": 1},
        {"response_size": 8000, "encoded_http_method": 2, "encoded_status": 2},
    ] * 25
    rng = random.Random(1)
    learning.train_anomaly_model(
        create_requests_df(generate_normal_request(rng) for _ in range(8000)),
        str(tmp_path),
    )
    held_out = [
        {**generate_normal_request(rng), **anomaly}
        for anomaly in anomalies + [{}] * 1000
    ]
    scored = collect_records(
        learning.score_new_requests(
            create_requests_df(held_out), str(tmp_path)
        ).orderBy("record_id")
    )

    assert sum(row["is_anomaly"] for row in scored[:100]) >= 95
    assert sum(row["is_anomaly"] for row in scored[100:]) <= 25
    assert (
        sum(
            row["main_factor"] == next(iter(anomaly))
            for row, anomaly in zip(scored, anomalies)
        )
        >= 95
    )
