"""Reference SQL of the jobs that plain SQL can state, by job name.

Each statement runs in DuckDB over the landed tables registered as views
under their table names, and must give the same rows as the Spark job.
"""

from signalyard.plans import dashboard_jobs, logger_jobs, metric_jobs, request_jobs

REFERENCE_SQL = {
    "service_health_summary": request_jobs.SERVICE_HEALTH_SUMMARY_SQL,
    "request_latency_percentiles": request_jobs.REQUEST_LATENCY_PERCENTILES_SQL,
    "top_users": request_jobs.TOP_USERS_SQL,
    "top_error_routes": request_jobs.TOP_ERROR_ROUTES_SQL,
    "request_minute_stats_stream": request_jobs.REQUEST_MINUTE_STATS_SQL,
    "request_table_upsert": request_jobs.REQUEST_TABLE_SQL,
    "normalize_severity": logger_jobs.NORMALIZE_SEVERITY_SQL,
    "counter_resets": metric_jobs.COUNTER_RESETS_SQL,
    "series_gaps": metric_jobs.SERIES_GAPS_SQL,
    "downsample_samples": metric_jobs.DOWNSAMPLE_SAMPLES_SQL,
    "retain_samples": metric_jobs.RETAIN_SAMPLES_SQL,
    "select_series": dashboard_jobs.SELECT_SERIES_SQL,
    "select_series_regex": dashboard_jobs.SELECT_SERIES_REGEX_SQL,
}
