"""Streaming and storage jobs run over a folder of landed tables.

Each function runs its job to completion on what the folder holds (an
``availableNow`` trigger), in a new folder under the session's checkpoint
root, and returns the table the job wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.operators import logs
from signalyard.operators import metric_messages as mm
from signalyard.operators import requests as req
from signalyard.operators.alerts import alert_log_lines as lines_of_alerts, alert_minutes
from signalyard.session import checkpointed, run_folder
from signalyard.sources.store import read_days, read_stored
from signalyard.sources.tables import HTTP_REQUESTS_SCHEMA, read_table
from signalyard.sources.trace_store import find_traces, stored_spans
from signalyard.streaming import jobs
from signalyard.streaming.deliveries import delivered_ranges


def error_alerting_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "error_alerting")
    jobs.run_error_alerting(spark, folder, f"{run}/topics", f"{run}/checkpoint")
    return jobs.alert_table(spark, f"{run}/topics")


def alert_loop_stream(spark: SparkSession, folder: str, env: str = "local") -> DataFrame:
    """Publish the alerts to a topic, read them back and store them as log lines."""
    run = run_folder(spark, "alert_loop")
    jobs.run_error_alerting(spark, folder, f"{run}/topics", f"{run}/alerting")
    jobs.run_alert_storing(spark, f"{run}/topics", f"{run}/store", f"{run}/storing", env)
    return jobs.stored_alerts(spark, f"{run}/store")


def topic_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless offset ranges of every topic, with missing and repeated messages."""
    run = run_folder(spark, "delivery_audit")
    for topic in jobs.TOPICS:
        jobs.run_delivery_audit(spark, folder, topic, f"{run}/{topic}", f"{run}/checkpoints/{topic}")
    ranges = [delivered_ranges(spark, f"{run}/{topic}").withColumn("topic", F.lit(topic)) for topic in jobs.TOPICS]
    return reduce(DataFrame.unionByName, ranges).select(
        "topic", "kafka_partition", "first_offset", "last_offset", "messages", "repeats", "missing_before", "first_arrival", "last_arrival")


def metric_batch_counting_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "metric_counting")
    jobs.run_metric_counting(spark, folder, f"{run}/counts", f"{run}/checkpoint")
    return jobs.metric_count_table(spark, f"{run}/counts")


def alert_forwarding_stream(spark: SparkSession, folder: str, url: str | None = None,
                            env: str = "local") -> DataFrame:
    """Without a receiver URL every push fails as a transport error."""
    run = run_folder(spark, "alert_forwarding")
    jobs.run_alert_forwarding(spark, folder, f"{run}/status", f"{run}/checkpoint", url, env)
    return read_stored(spark, f"{run}/status").select("kafka_partition", "kafka_offset",
                                                      "payload", "outcome")


def request_minute_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "request_minutes")
    jobs.run_request_minute_stats(spark, folder, f"{run}/table", f"{run}/checkpoint")
    return jobs.request_minute_table(spark, f"{run}/table")


def _log_schema(spark: SparkSession, folder: str) -> StructType:
    return logs.log_records(read_table(spark, folder, "log_batches")).select(*logs.LOG_TABLE_COLUMNS).schema


def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "log_ingest")
    jobs.run_log_ingest(spark, folder, f"{run}/store", f"{run}/checkpoint")
    schema = _log_schema(spark, folder)
    parts = [read_stored(spark, f"{run}/store/{name}", schema).select(*logs.LOG_TABLE_COLUMNS) for name in ("logs", "rejects")]
    return parts[0].union(parts[1])


def alert_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored log lines of every alert's minute; only the days that alerts name are read from the store."""
    run = run_folder(spark, "alert_log_lines")
    jobs.run_log_ingest(spark, folder, f"{run}/store", f"{run}/checkpoint")
    minutes = checkpointed(alert_minutes(read_table(spark, folder, "alert_messages")))
    days = [r.day for r in minutes.select("day").where("day is not null").distinct().collect()]
    return lines_of_alerts(minutes, read_days(spark, f"{run}/store/logs", days, _log_schema(spark, folder)))


def metric_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "metric_ingest")
    jobs.run_metric_ingest(spark, folder, f"{run}/store", f"{run}/checkpoint")
    schema = mm.metric_samples(read_table(spark, folder, "metric_batches")).schema
    return read_stored(spark, f"{run}/store/samples", schema).select(
        "metric", "labels", "ts", "value", "kafka_partition", "kafka_offset")


def trace_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "trace_ingest")
    jobs.run_trace_ingest(spark, folder, f"{run}/store", f"{run}/checkpoint")
    return stored_spans(spark, f"{run}/store/spans")


def trace_lookup(spark: SparkSession, folder: str, trace_ids: Sequence[str] | None = None) -> DataFrame:
    """Whole traces from the trace store, by default those that FATAL log lines name."""
    run = run_folder(spark, "trace_lookup")
    jobs.run_trace_ingest(spark, folder, f"{run}/store", f"{run}/checkpoint")
    if trace_ids is None:
        fatal = logs.log_records(read_table(spark, folder, "log_batches"), F.col("severity_number") >= 21)
        trace_ids = fatal.select(F.col("body_trace_id").alias("trace_id"))
    return find_traces(spark, f"{run}/store/spans", trace_ids).select(
        "trace_id", "found", "span_id", "parent_span_id", "service_name", "name", "kind", "start_ns", "end_ns", "status_code", "status_message")


def trace_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of spans per trace, and which of them are over."""
    run = run_folder(spark, "trace_sessions")
    jobs.run_trace_sessions(spark, folder, f"{run}/table", f"{run}/checkpoint")
    return jobs.session_table(spark, f"{run}/table")


def route_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver all exports to their destinations and report what each holds."""
    run = run_folder(spark, "routing")
    for signal in jobs.ROUTES:
        jobs.run_signal_routing(spark, folder, signal, f"{run}/store", f"{run}/checkpoints/{signal}")
    return jobs.delivery_report(spark, f"{run}/store")


def request_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed requests into a request table, then merge them again
    (a rerun); the second merge adds nothing."""
    run = run_folder(spark, "request_table")
    landed = read_table(spark, folder, "http_requests")
    req.merge_requests(landed, f"{run}/requests")
    req.merge_requests(landed, f"{run}/requests")
    cols = [c.strip().split(" ")[0] for c in HTTP_REQUESTS_SCHEMA.split(",")]
    return read_stored(spark, f"{run}/requests").select(*[F.col(c) for c in cols])
