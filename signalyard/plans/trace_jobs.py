"""Trace jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import dashboard, incidents, journeys, links, logs, traces
from signalyard.operators.series import DEFAULT_END, DEFAULT_START
from signalyard.sources.tables import read_table

ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _spans(spark: SparkSession, folder: str) -> DataFrame:
    return traces.spans(read_table(spark, folder, "trace_batches"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_records(read_table(spark, folder, "log_batches"))


def trace_spans(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored span, each span once."""
    return _spans(spark, folder)


def orphan_spans(spark: SparkSession, folder: str) -> DataFrame:
    return traces.orphan_spans(_spans(spark, folder))


def trace_summary(spark: SparkSession, folder: str) -> DataFrame:
    return traces.trace_summary(_spans(spark, folder))


def trace_tree(spark: SparkSession, folder: str) -> DataFrame:
    return traces.trace_tree(_spans(spark, folder))


def trace_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return traces.trace_sessions(traces.arrival_counts(read_table(spark, folder, "trace_batches")))


def service_dependency_graph(spark: SparkSession, folder: str) -> DataFrame:
    return traces.service_dependency_graph(_spans(spark, folder))


def service_call_closure(spark: SparkSession, folder: str) -> DataFrame:
    return traces.service_call_closure(_spans(spark, folder))


def span_self_time(spark: SparkSession, folder: str) -> DataFrame:
    return traces.span_self_time(_spans(spark, folder))


def exception_summary(spark: SparkSession, folder: str) -> DataFrame:
    return traces.exception_summary(_spans(spark, folder))


def slow_traces_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return traces.slow_traces_top_k(traces.trace_summary(_spans(spark, folder)), k)


def db_statement_stats(spark: SparkSession, folder: str) -> DataFrame:
    return traces.db_statement_stats(_spans(spark, folder))


def logs_to_traces(spark: SparkSession, folder: str) -> DataFrame:
    return links.logs_to_traces(_records(spark, folder), _spans(spark, folder))


def log_trace_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return links.log_trace_coverage(_records(spark, folder), _spans(spark, folder))


def spike_drilldown(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """5xx spikes at every whole minute that the samples reach, with failed traces and their log lines."""
    scraped = read_table(spark, folder, "scraped_samples")
    first, last = scraped.where(F.col("metric") == dashboard.REQUEST_COUNT).agg(
        F.date_format(F.date_trunc("minute", F.min("ts")), ISO), F.date_format(F.max("ts") + F.expr("interval 1 minute"), ISO)).first()
    start, end = first or DEFAULT_START, last or DEFAULT_END
    rates = dashboard.request_rates(scraped, None, start, end, 60)
    return links.spike_drilldown(rates, _spans(spark, folder), read_table(spark, folder, "log_batches"), start, 60, 60, threshold)


def incident_report(spark: SparkSession, folder: str, gap_minutes: int = 10) -> DataFrame:
    """Incidents of every service and what lies behind them."""
    return incidents.incident_report(read_table(spark, folder, "http_requests"), _spans(spark, folder), _records(spark, folder), gap_minutes)


def failed_request_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Where every failed request began to fail."""
    return incidents.failed_request_causes(read_table(spark, folder, "http_requests"), _spans(spark, folder), _records(spark, folder))


def request_journey(spark: SparkSession, folder: str) -> DataFrame:
    """Every traced request with its spans, span events and log lines on one time line."""
    return journeys.request_journey(read_table(spark, folder, "http_requests"), _spans(spark, folder), _records(spark, folder))
