"""Joins across signals: log lines to traces, metric spikes to failed traces
and their logs, alerts to the logs they were computed from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.series import is_5xx
from signalyard.operators.logs import RECORD_KEY, log_records
from signalyard.operators.series import US, _ts_us
from signalyard.operators.traces import trace_info
from signalyard.sources.tables import MESSAGE_KEY


def logs_to_traces(records: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Every log record with the trace its body names, if that trace is stored.

    The trace side is one row per trace, so a trace that many lines name is a
    single hot key on the log side only; adaptive skew-join splitting handles
    it without replicating log rows.
    """
    info = trace_info(spans_df).withColumnRenamed("trace_id", "found")
    found = records.select(*RECORD_KEY, F.col("body_trace_id").alias("found"))
    joined = found.join(info, "found", "left")
    return joined.select(
        *RECORD_KEY, "found",
        F.col("span_count").isNotNull().alias("trace_found"),
        F.coalesce("span_count", F.lit(0)).cast("bigint").alias("span_count"),
        "root_service", "root_name")


def log_trace_coverage(records: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Per service and day: lines, lines naming a trace, lines whose trace is stored."""
    stored = spans_df.select(F.col("trace_id").alias("found")).distinct().withColumn(
        "_stored", F.lit(True))
    found = records.select("service_name", "ts", F.col("body_trace_id").alias("found"))
    joined = found.join(stored, "found", "left")
    return (joined.groupBy("service_name", F.date_format("ts", "yyyy-MM-dd").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("found").alias("with_id"),
                 F.count(F.when(F.col("_stored"), 1)).alias("linked")))


def spike_drilldown(rates: DataFrame, spans_df: DataFrame, messages: DataFrame,
                    start: str, step_s: int = 60, range_s: int = 60,
                    threshold: float = 0.01) -> DataFrame:
    """From (service, step) 5xx-rate spikes to the service's failed server
    spans starting in (t - range, t], then to the log records of those traces.

    ``rates`` are per-series request-counter rates with exported_job and
    status. Spans are matched to steps by computing the step their start falls
    in, so the time condition is an equi-join on (service, eval_ts), not a range
    join.
    """
    spikes = (rates.filter(is_5xx(F.col("status")))
              .groupBy("exported_job", "eval_ts").agg(F.sum("rate").alias("value"))
              .filter(F.col("value") >= F.lit(threshold))
              .select("exported_job", "eval_ts"))
    step = step_s * US
    start_us = _ts_us(start)
    d = F.floor(F.expr("start_ns div 1000") - start_us)
    k_lo = F.ceil(d / F.lit(step)).cast("bigint")
    k_hi = F.floor((d + F.lit(range_s * US - 1)) / F.lit(step)).cast("bigint")
    failed = (spans_df.filter((F.col("kind") == 2) & (F.col("status_code") == 2)
                              & F.col("start_ns").isNotNull())
              .select(F.col("service_name").alias("exported_job"), "trace_id", "start_ns")
              .withColumn("_klo", k_lo).withColumn("_khi", k_hi)
              .filter(F.col("_klo") <= F.col("_khi"))
              .withColumn("_k", F.explode(F.sequence("_klo", "_khi")))
              .withColumn("eval_ts", F.timestamp_micros(start_us + F.col("_k") * F.lit(step)))
              .select("exported_job", "eval_ts", "trace_id").distinct())
    traces = spikes.join(failed, ["exported_job", "eval_ts"])
    # Trace IDs find the records; bodies are read only from the messages that hold these.
    named = log_records(messages, F.col("trace_id").isNotNull()).select(F.lower("trace_id").alias("trace_id"), *RECORD_KEY)
    linked = traces.join(named, "trace_id", "left")
    holding = messages.join(linked.select(*MESSAGE_KEY).distinct(), MESSAGE_KEY, "left_semi")
    bodies = log_records(holding, F.col("trace_id").isNotNull()).select(*RECORD_KEY, "body")
    return linked.join(bodies, RECORD_KEY, "left").select(
        "exported_job", "eval_ts", "trace_id", *RECORD_KEY, "body")
