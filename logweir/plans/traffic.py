"""Route and client analytics over stored request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import DAY, HOUR
from logweir.jobs.learning import train_client_clusters
from logweir.operators.logs import routes, traffic
from logweir.operators.projection import union_by_name
from logweir.plans.outputs import resolve_output_folder, publish
from logweir.sources.tables import read_table

_ROUTED = """
    routes(route, methods) AS (VALUES
        ('/api/users', ['POST', 'DELETE']),
        ('/api/users/_login', ['POST']),
        ('/api/users/_current', ['GET', 'PATCH']),
        ('/api/contacts', ['GET', 'POST']),
        ('/api/contacts/:contactId', ['GET', 'PUT', 'DELETE']),
        ('/api/contacts/:contactId/addresses', ['GET', 'POST']),
        ('/api/contacts/:contactId/addresses/:addressId', ['GET', 'PUT', 'DELETE'])),
    routed AS (
        FROM stored_logs LEFT JOIN routes
        ON list_contains(methods, http_method)
            AND regexp_full_match(url, regexp_replace(route, ':[^/]+', '[^/]+', 'g')))"""

MATCH_ROUTES_SQL = f"""
    WITH {_ROUTED}
    SELECT log_time, ip, http_method, url, route,
        if(contains(route, ':contactId'), split_part(url, '/', 4), NULL) AS contact_id,
        if(contains(route, ':addressId'), split_part(url, '/', 6), NULL) AS address_id,
        http_method || ' ' || route NOT IN ('POST /api/users', 'POST /api/users/_login') AS needs_token
    FROM routed"""


def match_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each request to its API route, extract path parameters and flag whether it requires an auth token."""
    logs = read_table(spark, sf_dir, "stored_logs")
    return routes.match_routes(logs.select("log_time", "ip", "http_method", "url"))


ROUTE_HEALTH_HOURLY_SQL = f"""
    WITH {_ROUTED}
    SELECT date_trunc('hour', log_time) AS hour_start, coalesce(http_method || ' ' || route, 'other') AS route,
        count(*) AS requests, count(*) FILTER (response_code // 100 = 4) AS client_errors,
        count(*) FILTER (response_code // 100 = 5) AS server_errors, sum(response_byte)::BIGINT AS total_bytes,
        quantile_cont(response_time, 0.95) AS p95_response_time
    FROM routed GROUP BY 1, 2"""


def route_health_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute traffic, error counts and p95 response time per API route and hour."""
    return routes.compute_hourly_route_health(read_table(spark, sf_dir, "stored_logs"))


def parse_search_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode and count the query parameters of logged contact searches."""
    return routes.count_search_params(read_table(spark, sf_dir, "stored_logs"))


TRAFFIC_BY_CONTACT_OWNER_SQL = """
    SELECT user_id, count(*) AS requests, count(DISTINCT id) AS contacts_touched,
        count(*) FILTER (http_method IN ('POST', 'PUT', 'PATCH', 'DELETE')) AS writes,
        sum(response_byte)::BIGINT AS total_bytes, avg(response_time) AS avg_response_time
    FROM stored_logs JOIN contacts ON id = split_part(url, '/', 4)
    WHERE starts_with(url, '/api/contacts/') GROUP BY ALL"""


def traffic_by_contact_owner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate contact and address requests by the user who owns the contact."""
    logs = read_table(spark, sf_dir, "stored_logs")
    contacts = read_table(spark, sf_dir, "contacts")
    return routes.aggregate_traffic_by_contact_owner(logs, contacts)


TOP_CLIENTS_HOURLY_SQL = """
    SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, ip))::INTEGER AS place,
        ip, requests, total_bytes, requests / sum(requests) OVER (PARTITION BY hour_start) AS share
    FROM (
        SELECT date_trunc('hour', log_time) AS hour_start, ip, count(*) AS requests,
            sum(response_byte)::BIGINT AS total_bytes
        FROM stored_logs GROUP BY ALL)
    QUALIFY place <= 10"""


def top_clients_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten client IPs by request count for each hour, with their share of requests."""
    return traffic.get_hourly_top_clients(read_table(spark, sf_dir, "stored_logs"))


CLIENT_SESSIONS_SQL = """
    WITH paused AS (
        SELECT *, epoch_us(log_time) - lag(epoch_us(log_time)) OVER (PARTITION BY ip ORDER BY log_time) AS pause
        FROM stored_logs),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY ip ORDER BY log_time) AS visit FROM paused)
    SELECT ip, min(log_time) AS session_start, max(log_time) AS session_end, count(*) AS requests,
        count(DISTINCT url) AS distinct_urls, count(*) FILTER (response_code >= 400) AS errors,
        sum(response_byte)::BIGINT AS total_bytes
    FROM numbered GROUP BY ip, visit"""


def client_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize requests per client, starting a new session after more than 30 minutes of inactivity."""
    return traffic.sessionize_requests(read_table(spark, sf_dir, "stored_logs"))


TRAFFIC_SPIKE_MINUTES_SQL = """
    WITH counts AS (SELECT date_trunc('minute', log_time) AS minute_start, count(*) AS n FROM stored_logs GROUP BY ALL),
    baselines AS (
        SELECT now.minute_start, now.n, coalesce(sum(past.n), 0) AS total, coalesce(sum(past.n * past.n), 0) AS squares
        FROM counts now LEFT JOIN counts past
        ON past.minute_start >= now.minute_start - INTERVAL 60 MINUTE AND past.minute_start < now.minute_start
        GROUP BY ALL)
    SELECT minute_start, n AS request_count, total / 60 AS baseline_mean,
        sqrt(60 * squares - total * total) / 60 AS baseline_stddev
    FROM baselines
    WHERE minute_start >= (SELECT min(minute_start) FROM counts) + INTERVAL 60 MINUTE
        AND 60 * n > total AND (60 * n - total) * (60 * n - total) > 9 * (60 * squares - total * total)"""


def traffic_spike_minutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect minutes whose request count is more than three standard deviations above the trailing one-hour mean."""
    return traffic.detect_traffic_spikes(read_table(spark, sf_dir, "stored_logs"))


def distinct_clients_approx(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct client and path counts per hour and per day."""
    sketches = publish(
        "hourly_sketches",
        traffic.build_hourly_sketches(read_table(spark, sf_dir, "stored_logs")),
        output,
    )
    return union_by_name(
        traffic.estimate_distinct(sketches, seconds).selectExpr(
            f"'{grain}' AS grain", "*"
        )
        for grain, seconds in {"hour": HOUR, "day": DAY}.items()
    )


def cluster_client_behaviour(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Group clients into four clusters by behaviour and save the centroids for assigning new clients."""
    return train_client_clusters(
        read_table(spark, sf_dir, "stored_logs"), resolve_output_folder(spark, output)
    )
