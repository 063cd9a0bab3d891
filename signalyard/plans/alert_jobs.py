"""Alert-topic jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import alerts, logs
from signalyard.sources.tables import read_table


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_messages")


def dedupe_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.dedupe_alerts(_alerts(spark, folder))


def unified_logs(spark: SparkSession, folder: str) -> DataFrame:
    records = logs.log_records(read_table(spark, folder, "log_batches"))
    return alerts.unified_logs(records, _alerts(spark, folder))


def alerts_vs_logs(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alerts_vs_logs(_alerts(spark, folder), read_table(spark, folder, "log_batches"))


def push_payloads(spark: SparkSession, folder: str, env: str = "local",
                  now_ns: int = 0) -> DataFrame:
    """The push body each alert would be sent with (no sending)."""
    return alerts.push_payload(_alerts(spark, folder), env, now_ns).select(
        "kafka_partition", "kafka_offset", "payload")


def alert_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes in which errors raised no alert."""
    return alerts.alert_blind_spots(read_table(spark, folder, "log_batches"))
