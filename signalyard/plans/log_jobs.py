"""Log jobs over a folder of landed tables: each takes (spark, folder) and
returns the result DataFrame without running it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import log_noise, logs
from signalyard.operators.series import DEFAULT_END, DEFAULT_START
from signalyard.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_batches")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_records(_messages(spark, folder))


def promote_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record as an entry of a labelled stream with searchable metadata."""
    return logs.promote_labels(_records(spark, folder))


def classify_log_batches(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR / OK / PARSE_ERROR and its count for every distinct log message."""
    return logs.classify_log_batches(_messages(spark, folder))


def error_alerts(spark: SparkSession, folder: str, window_s: int = 60,
                 threshold: int = 17) -> DataFrame:
    """Replay of the alert job over the whole stored log topic."""
    return logs.error_alerts(_messages(spark, folder), window_s, threshold)


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record of every distinct message, rejected ones flagged."""
    return _records(spark, folder).select(*logs.LOG_TABLE_COLUMNS)


def extract_trace_ids(spark: SparkSession, folder: str) -> DataFrame:
    return logs.extract_trace_ids(_records(spark, folder))


def grep_logs(spark: SparkSession, folder: str, text: str = "upstream timeout") -> DataFrame:
    records = logs.log_records(_messages(spark, folder), logs.grep_predicate(text))
    return logs.grep_logs(records, text)


def latest_logs(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    return logs.latest_logs(_messages(spark, folder), limit)


def select_logs(spark: SparkSession, folder: str, service: str = "orders-svc",
                min_severity: int = 17, start: str = DEFAULT_START,
                end: str = DEFAULT_END) -> DataFrame:
    where = logs.select_predicate(service, min_severity, start, end)
    records = logs.log_records(_messages(spark, folder), where)
    return logs.select_logs(records, service, min_severity, start, end)


def log_rate(spark: SparkSession, folder: str, start: str = DEFAULT_START,
             end: str = DEFAULT_END, step_s: int = 60) -> DataFrame:
    return logs.log_rate(_records(spark, folder), start, end, step_s, 60)


def log_volume(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_volume(_records(spark, folder))


def log_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_lateness(_records(spark, folder))


def log_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_pattern_counts(_records(spark, folder))


def log_label_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Log streams and daily index entries that each attribute would create as a label."""
    return logs.label_costs(promote_labels(spark, folder))


def log_noise_filter(spark: SparkSession, folder: str, quiet_s: int = 60) -> DataFrame:
    """Log lines without their repeats within a minute, and how many were held back."""
    return log_noise.filter_noise(_records(spark, folder), quiet_s)
