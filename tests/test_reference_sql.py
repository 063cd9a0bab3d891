"""Jobs that plain SQL can state give the same rows as their reference SQL
run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from signalyard.plans import (dashboard_jobs, logger_jobs, metric_jobs, request_jobs,
                              stream_jobs)
from signalyard.plans.reference_sql import REFERENCE_SQL
from tests.helpers import rows_of, spark_rows

JOBS = {
    "service_health_summary": request_jobs.service_health_summary,
    "request_latency_percentiles": request_jobs.request_latency_percentiles,
    "top_users": request_jobs.top_users,
    "top_error_routes": request_jobs.top_error_routes,
    "request_minute_stats_stream": stream_jobs.request_minute_stats_stream,
    "request_table_upsert": stream_jobs.request_table_upsert,
    "normalize_severity": logger_jobs.normalize_severity,
    "counter_resets": metric_jobs.counter_resets,
    "series_gaps": metric_jobs.series_gaps,
    "downsample_samples": metric_jobs.downsample_samples,
    "retain_samples": metric_jobs.retain_samples,
    "select_series": dashboard_jobs.select_series,
    "select_series_regex": dashboard_jobs.select_series_regex,
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["http_requests", "scraped_samples", "logger_calls", "log_batches",
                 "alert_messages", "metric_batches", "trace_batches"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    expected = rows_of(duck(folder, REFERENCE_SQL[name]))
    got = spark_rows(JOBS[name](spark, folder))
    assert len(got) == len(expected)
    assert got == expected
