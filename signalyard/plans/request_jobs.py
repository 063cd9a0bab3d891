"""Request analytics jobs over the http_requests table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import failure_patterns as patterns
from signalyard.operators import requests as req
from signalyard.sources.tables import read_table


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "http_requests")


def service_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    return req.service_health_summary(_requests(spark, folder))


def request_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return req.request_latency_percentiles(_requests(spark, folder))


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return req.approx_latency_percentiles(_requests(spark, folder))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return req.approx_distinct_users(_requests(spark, folder))


def top_users(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return req.top_users(_requests(spark, folder), k)


def top_error_routes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return req.top_error_routes(_requests(spark, folder), k)


def error_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    return req.error_spike_detection(_requests(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return req.duration_histogram(_requests(spark, folder))


def trace_id_ratio_sample(spark: SparkSession, folder: str, ratio: float = 0.1) -> DataFrame:
    return req.trace_id_ratio_sample(_requests(spark, folder), ratio)


def request_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    return req.request_minute_stats(_requests(spark, folder))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
SERVICE_HEALTH_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT service_name, date_trunc('hour', ts) AS hour, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599)::BIGINT AS errors,
       100.0 * count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) AS error_pct,
       quantile_disc(duration_ms, 0.5) AS p50_ms, quantile_disc(duration_ms, 0.95) AS p95_ms,
       quantile_disc(duration_ms, 0.99) AS p99_ms
FROM r GROUP BY 1, 2
"""

REQUEST_LATENCY_PERCENTILES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests WHERE duration_ms IS NOT NULL)
SELECT service_name, http_route, strftime(ts, '%Y-%m-%d') AS day, count(*)::BIGINT AS n,
       quantile_disc(duration_ms, 0.5) AS p50_ms, quantile_disc(duration_ms, 0.95) AS p95_ms,
       quantile_disc(duration_ms, 0.99) AS p99_ms
FROM r GROUP BY 1, 2, 3
"""

TOP_USERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests WHERE user_id IS NOT NULL),
u AS (SELECT user_id, count(*)::BIGINT AS requests FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id) AS INTEGER) AS rank, user_id,
       requests, requests / sum(requests) OVER () AS share
FROM u QUALIFY rank <= 20
"""

TOP_ERROR_ROUTES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
g AS (SELECT strftime(ts, '%Y-%m-%d') AS day, service_name, http_route,
             count(*) FILTER (WHERE status_code BETWEEN 500 AND 599)::BIGINT AS errors,
             count(*)::BIGINT AS requests
      FROM r GROUP BY 1, 2, 3 HAVING errors > 0)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY errors DESC, service_name,
       http_route NULLS LAST) AS INTEGER) AS rank, service_name, http_route, errors, requests
FROM g QUALIFY rank <= 5
"""

REQUEST_MINUTE_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT service_name, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599)::BIGINT AS errors,
       avg(duration_ms) AS avg_ms
FROM r GROUP BY 1, 2
"""

REQUEST_TABLE_SQL = "SELECT DISTINCT ON (request_id) * FROM http_requests"


def failure_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Values that a service's failed requests have in common."""
    return patterns.failure_patterns(_requests(spark, folder))
