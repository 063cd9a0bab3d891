"""Dashboard and series jobs over the scraped samples of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import dashboard as dash
from signalyard.operators import series
from signalyard.sources.tables import read_table


def _scraped(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scraped_samples")


def counter_rate(spark: SparkSession, folder: str, start: str = series.DEFAULT_START,
                 end: str = series.DEFAULT_END, step_s: int = 60,
                 range_s: int = 60) -> DataFrame:
    """Rate of every counter series at every step."""
    df = dash._in_time(_scraped(spark, folder), start, end, range_s)
    rates = series.counter_rate(series.samples(df), start, end, step_s, range_s)
    return rates.select("series", "eval_ts", "rate")


def requests_per_sec(spark: SparkSession, folder: str) -> DataFrame:
    return dash.requests_per_sec(_scraped(spark, folder))


def error_rate_pct(spark: SparkSession, folder: str) -> DataFrame:
    return dash.error_rate_pct(_scraped(spark, folder))


def error_5xx_rate(spark: SparkSession, folder: str) -> DataFrame:
    return dash.error_5xx_rate(_scraped(spark, folder))


def throughput_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return dash.throughput_by_status(_scraped(spark, folder))


def p95_latency(spark: SparkSession, folder: str) -> DataFrame:
    return dash.p95_latency(_scraped(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return dash.latency_percentiles(_scraped(spark, folder))


def histogram_quantile_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return dash.histogram_quantile_by_service(_scraped(spark, folder))


def event_loop_p99(spark: SparkSession, folder: str) -> DataFrame:
    return dash.event_loop_p99(_scraped(spark, folder))


def event_loop_delay(spark: SparkSession, folder: str) -> DataFrame:
    return dash.event_loop_delay(_scraped(spark, folder))


def heap_used_vs_limit(spark: SparkSession, folder: str) -> DataFrame:
    return dash.heap_used_vs_limit(_scraped(spark, folder))


def error_ratio_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return dash.error_ratio_by_service(_scraped(spark, folder))


def rank_series(spark: SparkSession, folder: str) -> DataFrame:
    return dash.rank_series(_scraped(spark, folder))


def stat_panels(spark: SparkSession, folder: str) -> DataFrame:
    return dash.stat_panels(_scraped(spark, folder))


def instant_vector(spark: SparkSession, folder: str, metric: str = dash.HEAP_USED,
                   start: str = series.DEFAULT_START, end: str = series.DEFAULT_END,
                   step_s: int = 60) -> DataFrame:
    df = dash._in_time(_scraped(spark, folder).filter(F.col("metric") == metric), start, end, 300)
    return series.instant_vector(series.samples(df), start, end, step_s, 300)


def range_vector(spark: SparkSession, folder: str, metric: str = dash.REQUEST_COUNT,
                 range_s: int = 60, start: str = series.DEFAULT_START,
                 end: str = series.DEFAULT_END, step_s: int = 60) -> DataFrame:
    df = dash._in_time(_scraped(spark, folder).filter(F.col("metric") == metric),
                       start, end, range_s)
    return series.range_vector(series.samples(df), start, end, step_s, range_s)


def select_series(spark: SparkSession, folder: str, metric: str = dash.REQUEST_COUNT,
                  eq: dict[str, str] | None = None) -> DataFrame:
    eq = {"exported_job": dash.DEFAULT_SERVICE} if eq is None else eq
    return series.select_series(_scraped(spark, folder), metric, eq)


def select_series_regex(spark: SparkSession, folder: str, metric: str = dash.REQUEST_COUNT,
                        label: str = "http_status_code", pattern: str = "5..") -> DataFrame:
    return series.select_series_regex(_scraped(spark, folder), metric, label, pattern)


# Reference SQL (DuckDB) for the selection jobs; label text is written with
# sorted keys and unquoted commas never occur in values.
SELECT_SERIES_SQL = """
SELECT DISTINCT metric || labels AS series, ts, value FROM scraped_samples
WHERE metric = 'otel_http_client_duration_milliseconds_count'
  AND coalesce(regexp_extract(labels, '[{,]exported_job="([^"]*)"', 1), '') = 'storefront-api'
"""

SELECT_SERIES_REGEX_SQL = """
SELECT DISTINCT metric || labels AS series, ts, value FROM scraped_samples
WHERE metric = 'otel_http_client_duration_milliseconds_count'
  AND regexp_full_match(coalesce(regexp_extract(labels, '[{,]http_status_code="([^"]*)"', 1), ''), '5..')
"""
