"""Logger-call jobs over the logger_calls table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import logger
from signalyard.sources.tables import read_table


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "logger_calls")


def normalize_severity(spark: SparkSession, folder: str) -> DataFrame:
    return logger.normalize_severity(_calls(spark, folder))


def enrich_logger_calls(spark: SparkSession, folder: str) -> DataFrame:
    return logger.enrich_logger_calls(_calls(spark, folder)).drop("trace_id", "span_id")


def stamp_resource(spark: SparkSession, folder: str, service_version: str = "1.0.0",
                   scope_name: str = "nestjs-app", scope_version: str = "1.0.0") -> DataFrame:
    """Logger records that name their service, its version and their scope."""
    return logger.stamp_resource(logger.enrich_logger_calls(_calls(spark, folder)), service_version, scope_name, scope_version)


def pack_log_batches(spark: SparkSession, folder: str) -> DataFrame:
    return logger.pack_log_batches(logger.enrich_logger_calls(_calls(spark, folder)))


# Reference SQL (DuckDB) for the severity mapping.
NORMALIZE_SEVERITY_SQL = """
SELECT call_id, level,
  CAST(CASE level WHEN 'verbose' THEN 1 WHEN 'debug' THEN 5 WHEN 'log' THEN 9 WHEN 'warn' THEN 13
       WHEN 'error' THEN 17 WHEN 'fatal' THEN 21 ELSE 9 END AS INTEGER) AS severity_number,
  CASE level WHEN 'verbose' THEN 'TRACE' WHEN 'debug' THEN 'DEBUG' WHEN 'log' THEN 'INFO'
       WHEN 'warn' THEN 'WARN' WHEN 'error' THEN 'ERROR' WHEN 'fatal' THEN 'FATAL'
       ELSE 'INFO' END AS severity_text
FROM logger_calls
"""
