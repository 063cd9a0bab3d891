"""Structured Streaming jobs: error alerting, metric batch counting, alert
forwarding, per-minute request statistics, the three ingest jobs, trace
sessions and signal routing.

Every job reads a landing folder (or Kafka, through
``sources.tables.read_kafka_topic``) with a declared schema, keeps its
progress in a checkpoint folder and can be stopped and resumed. Every
micro-batch writes into its own ``batch`` partition of each table and replaces
it when replayed, so a failure between two writes neither loses nor repeats
rows. A table therefore belongs to one checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.json import is_object_sql, whole_json_sql
from signalyard.operators import alerts as alert_ops
from signalyard.operators import logs
from signalyard.operators import metric_messages as mm
from signalyard.operators import traces
from signalyard.sources.store import read_stored, table_exists, write_batch
from signalyard.sources.tables import MESSAGE_KEY, read_stream, table_path
from signalyard.sources.trace_store import store_spans
from signalyard.streaming.deliveries import new_messages, record_deliveries
from signalyard.streaming.sessions import stored_sessions, update_sessions
from signalyard.streaming.window_counts import newest_versions, start_with_timers, window_counts

# Files that one day of a micro-batch gets at most.
DAY_FILES = 8


def _start(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ----------------------------------------------------------------------------
# Error alerting: log topic -> 60 s windows -> alert topic
# ----------------------------------------------------------------------------

ALERT_TOPIC_SCHEMA = "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string, window_start bigint, label string, n bigint, version int"
# Offsets that the alert topic keeps for the versions of one alert.
VERSIONS = 1_000_000


def run_error_alerting(spark: SparkSession, source_folder: str, topic_folder: str, checkpoint: str, window_s: int = 60,
                       threshold: int = 17, available_now: bool = True):
    """Publish one alert per window with errors to the alert topic in ``topic_folder``.

    An alert comes out when its window is over. Messages read later, for
    example from a partition that lags after a restart, bring a corrected
    alert under the next offset. The topic is an ``alert_messages`` landing:
    ``run_alert_forwarding`` and ``run_alert_storing`` read it back as a stream.
    With ``available_now=False`` the running query is returned.
    """
    counted = (logs.classify_messages(read_stream(spark, source_folder, "log_batches"), threshold)
               .select(*MESSAGE_KEY, "arrival_ts", F.lit("ERROR").alias("label"), F.col("errors").alias("n")))
    ts = F.col("window_start") + window_s
    alerts = window_counts(counted, window_s).select(
        F.lit(0).alias("kafka_partition"), (ts * VERSIONS + F.col("version")).alias("kafka_offset"),
        F.timestamp_millis("published_ms").alias("arrival_ts"), logs.alert_json(F.col("n"), F.lit(window_s), ts).alias("value"),
        "window_start", "label", "n", "version")
    # The file sink's log makes every alert appear once, also when a micro-batch is replayed.
    writer = (alerts.writeStream.format("parquet").option("path", table_path(topic_folder, "alert_messages"))
              .option("checkpointLocation", checkpoint))
    q = start_with_timers(spark, writer, available_now)
    if available_now:
        q.awaitTermination()
    return q


def alert_table(spark: SparkSession, topic_folder: str, window_s: int = 60) -> DataFrame:
    """The newest version of every published alert."""
    topic = read_stored(spark, table_path(topic_folder, "alert_messages"), ALERT_TOPIC_SCHEMA)
    newest = topic.groupBy("window_start").agg(F.max_by(F.struct("label", "n", "value"), "version").alias("alert"))
    return newest.select((F.col("window_start") + window_s).alias("ts"), F.col("alert.label").alias("level"), F.col("alert.n").alias("count"),
                         F.lit(window_s).cast("int").alias("window_seconds"), "alert.value")


def run_alert_storing(spark: SparkSession, topic_folder: str, store_path: str, checkpoint: str, env: str = "local",
                      available_now: bool = True):
    """Read the alert topic back and keep its alerts where logs are searched, one per window.

    The store is written by day. A day that gets alerts is written anew under
    the micro-batch's number, with corrected alerts in place of earlier ones.
    """
    schema = "ts_ns bigint, pipeline string, env string, level string, line string, version int, day string, batch bigint"

    def sink(batch: DataFrame, batch_id: int) -> None:
        ts = F.expr(f"kafka_offset div {VERSIONS}")
        fresh = batch.select((ts * 1_000_000_000).alias("ts_ns"), F.lit(alert_ops.PIPELINE).alias("pipeline"), F.lit(env).alias("env"),
                             F.lit("ERROR").alias("level"), F.col("value").alias("line"), (F.col("kafka_offset") % VERSIONS).cast("int").alias("version"),
                             F.date_format(F.timestamp_seconds(ts), "yyyy-MM-dd").alias("day"))
        days = [r.day for r in fresh.select("day").distinct().collect()]
        if table_exists(spark, store_path):
            kept = newest_days(read_stored(spark, store_path, schema).where(F.col("day").isin(days) & (F.col("batch") < batch_id)))
            fresh = fresh.unionByName(kept)
        merged = fresh.groupBy("day", "ts_ns").agg(F.max_by(F.struct("pipeline", "env", "level", "line", "version"), "version").alias("a"))
        write_batch(merged.select("ts_ns", "a.*", "day").repartition("day"), store_path, batch_id, "day")

    stream = read_stream(spark, topic_folder, "alert_messages")
    q = _start(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)
    if available_now:
        q.awaitTermination()
    return q


def newest_days(stored: DataFrame) -> DataFrame:
    """Rows of the last micro-batch that wrote each day."""
    last = stored.groupBy("day").agg(F.max("batch").alias("batch"))
    return stored.join(F.broadcast(last), ["day", "batch"]).drop("batch")


def stored_alerts(spark: SparkSession, store_path: str) -> DataFrame:
    """The alerts that the log store holds."""
    schema = "ts_ns bigint, pipeline string, env string, level string, line string, day string, batch bigint"
    return newest_days(read_stored(spark, store_path, schema)).drop("day")


# ----------------------------------------------------------------------------
# Metric batch counting: metric topic -> 10 s windows -> console lines
# ----------------------------------------------------------------------------

def run_metric_counting(spark: SparkSession, source_folder: str, counts_path: str,
                        checkpoint: str, window_s: int = 10, available_now: bool = True, echo: bool = True):
    """Count the labels of metric messages per window; with ``echo`` print a
    line for each when its window is over, and again only if a message read
    later changes it."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("line", mm.metric_line(F.col("label"), F.col("n"), window_s)).persist()
        write_batch(lines, counts_path, batch_id)
        if echo:
            for row in lines.orderBy("window_start", "label").select("line").toLocalIterator():
                print(row.line)
        lines.unpersist()

    labelled = mm.label_metric_batches(read_stream(spark, source_folder, "metric_batches")).withColumn("n", F.lit(1))
    writer = window_counts(labelled, window_s).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    q = start_with_timers(spark, writer, available_now)
    if available_now:
        q.awaitTermination()
    return q


def metric_count_table(spark: SparkSession, counts_path: str, window_s: int = 10) -> DataFrame:
    """The newest count of every window and label."""
    counts = newest_versions(read_stored(spark, counts_path, "window_start bigint, label string, n bigint, version int"))
    return counts.select(F.timestamp_seconds("window_start").alias("window_start"), "label", "n",
                         mm.metric_line(F.col("label"), F.col("n"), window_s).alias("line"))


# ----------------------------------------------------------------------------
# Alert forwarding: alert topic -> push payload -> HTTP push -> status table
# ----------------------------------------------------------------------------

Transport = Callable[[str, bytes, float], int]


def push_outcomes(payloads: DataFrame, url: str | None, timeout_s: float = 2.0,
                  transport: Transport | None = None) -> DataFrame:
    """POST every payload once on the executors and record the outcome:
    OK for a 2xx reply, FAIL for another reply, HTTP_ERROR for an HTTP error
    status, ERROR for a timeout, a transport failure, a missing receiver or a
    payload that could not be built. Nothing is retried."""
    def post(target: str, body: bytes, timeout: float) -> int:
        import urllib.request as _request
        req = _request.Request(target, data=body, method="POST",
                               headers={"Content-Type": "application/json"})
        with _request.urlopen(req, timeout=timeout) as resp:
            return resp.getcode()

    send = transport or post

    def outcome(payload):
        import urllib.error as _error
        if payload is None or url is None:
            return "ERROR"
        try:
            status = send(url, payload.encode("utf-8"), timeout_s)
        except _error.HTTPError:
            return "HTTP_ERROR"
        except Exception:
            return "ERROR"
        return "OK" if 200 <= status < 300 else "FAIL"

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame({"kafka_partition": pdf["kafka_partition"],
                                "kafka_offset": pdf["kafka_offset"],
                                "payload": pdf["payload"],
                                "outcome": [outcome(p) for p in pdf["payload"]]})

    schema = "kafka_partition int, kafka_offset bigint, payload string, outcome string"
    return payloads.select("kafka_partition", "kafka_offset", "payload").mapInPandas(run, schema)


def run_alert_forwarding(spark: SparkSession, source_folder: str, status_path: str,
                         checkpoint: str, url: str | None, env: str = "local",
                         now_ns: int | None = None, timeout_s: float = 2.0,
                         transport: Transport | None = None, available_now: bool = True):
    """Forward every alert to the log store and write one status row per alert.

    The push runs inside the single write action of each micro-batch; a batch
    replayed after a failure pushes again, so delivery is at least once.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        stamped = alert_ops.push_payload(batch, env, now_ns)
        (push_outcomes(stamped, url, timeout_s, transport).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(status_path))

    stream = read_stream(spark, source_folder, "alert_messages")
    q = _start(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint),
               available_now)
    q.awaitTermination()
    return q


# ----------------------------------------------------------------------------
# Per-minute request statistics with late rows and upserts
# ----------------------------------------------------------------------------

REQUEST_DELTA_SCHEMA = ("service_name string, window_start timestamp, requests bigint, "
                        "errors bigint, dur_sum double, dur_n bigint")


def run_request_minute_stats(spark: SparkSession, source_folder: str, table_path: str,
                             checkpoint: str, available_now: bool = True, batch_bytes: int = 1 << 30):
    """Per-minute counts that every row updates, however late.

    Files are read in order, up to ``batch_bytes`` of them per micro-batch and
    at least one. Each micro-batch keeps the request_ids not seen in earlier
    batches (an anti-join on (day, request_id) against the seen-ID table, pruned
    to the days in the batch), records them, and writes the batch's additions per
    (service, minute) into its own partition. The table is the sum of the
    additions, i.e. an upsert on (service_name, window_start).
    """
    seen_path = f"{table_path}/_seen"
    delta_path = f"{table_path}/deltas"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("request_id", "ts", "service_name", "status_code", "duration_ms", F.date_format("ts", "yyyy-MM-dd").alias("day"))
        fresh = rows.dropDuplicates(["request_id"])
        if table_exists(spark, seen_path):
            days = [r.day for r in rows.select("day").distinct().collect()]
            seen = (read_stored(spark, seen_path, "request_id bigint, batch int, day string")
                    .filter(F.col("day").isin(days) & (F.col("batch") < batch_id)))
            fresh = fresh.join(seen.select("day", "request_id"), ["day", "request_id"], "left_anti")
        fresh = fresh.persist()
        write_batch(fresh.select("day", "request_id").repartition("day", F.col("request_id") % DAY_FILES), seen_path, batch_id, "day")
        errors = (F.col("status_code") >= 500) & (F.col("status_code") <= 599)
        write_batch(fresh.groupBy("service_name", F.window("ts", "1 minute").start.alias("window_start"))
                    .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(errors, 1)).alias("errors"),
                         F.sum("duration_ms").alias("dur_sum"), F.count("duration_ms").alias("dur_n")), delta_path, batch_id)
        fresh.unpersist()

    stream = read_stream(spark, source_folder, "http_requests", batch_bytes)
    q = _start(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint),
               available_now)
    q.awaitTermination()
    return q


def request_minute_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current per-minute statistics from the stored additions."""
    d = read_stored(spark, f"{table_path}/deltas")
    agg = d.groupBy("service_name", "window_start").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
        F.sum("dur_sum").alias("_s"), F.sum("dur_n").alias("_n"))
    return agg.select("service_name", "window_start", "requests", "errors",
                      F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_ms"))


# ----------------------------------------------------------------------------
# Ingest jobs
# ----------------------------------------------------------------------------

def _few_files(rows: DataFrame) -> DataFrame:
    """Rows dealt so that each day gets a bounded number of files, however many tasks made them."""
    return rows.repartition(F.col("date"), F.col("kafka_offset") % DAY_FILES)


def run_log_ingest(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                   available_now: bool = True):
    """Log topic -> log table by date, rejects table, quarantine of unreadable
    messages. A re-sent offset is written once."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        msgs = new_messages(batch, batch_id, table_path)
        records = logs.log_records(msgs).select(*logs.LOG_TABLE_COLUMNS).persist()
        write_batch(_few_files(records.filter(~F.col("rejected"))), f"{table_path}/logs", batch_id, "date")
        write_batch(_few_files(records.filter(F.col("rejected"))), f"{table_path}/rejects", batch_id, "date")
        write_batch(logs.unreadable_messages(msgs), f"{table_path}/quarantine", batch_id)
        records.unpersist()
        msgs.unpersist()

    stream = read_stream(spark, source_folder, "log_batches")
    q = _start(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint),
               available_now)
    q.awaitTermination()
    return q


def run_metric_ingest(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                      available_now: bool = True):
    """Metric topic -> named samples by date, quarantine of unreadable messages."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        msgs = new_messages(batch, batch_id, table_path)
        samples = mm.metric_samples(msgs, copies=False).withColumn("date", F.date_format("ts", "yyyy-MM-dd"))
        write_batch(_few_files(samples), f"{table_path}/samples", batch_id, "date")
        write_batch(logs.unreadable_messages(msgs), f"{table_path}/quarantine", batch_id)
        msgs.unpersist()

    stream = read_stream(spark, source_folder, "metric_batches")
    q = _start(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint),
               available_now)
    q.awaitTermination()
    return q


def run_trace_ingest(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                     available_now: bool = True):
    """Trace exports -> trace store (see ``sources.trace_store``), quarantine of unreadable batches."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batches = new_messages(batch, batch_id, table_path, ["batch_id"])
        store_spans(traces.span_arrivals(batches), f"{table_path}/spans", batch_id)
        readable = F.coalesce(F.expr(is_object_sql(whole_json_sql("value"))), F.lit(False))
        write_batch(batches.filter(~readable), f"{table_path}/quarantine", batch_id)
        batches.unpersist()

    stream = read_stream(spark, source_folder, "trace_batches")
    q = _start(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint),
               available_now)
    q.awaitTermination()
    return q


# ----------------------------------------------------------------------------
# Trace sessions: trace exports -> bursts of spans per trace
# ----------------------------------------------------------------------------

def run_trace_sessions(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                       idle_s: int = 10, available_now: bool = True):
    """Write each trace's sessions to a table as they close. Exports read late
    extend, join or add sessions there."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        exports = new_messages(batch, batch_id, table_path, ["batch_id"])
        update_sessions(traces.arrival_counts(exports), batch.agg(F.max("arrival_ts")).first()[0], table_path, batch_id, idle_s)
        exports.unpersist()

    stream = read_stream(spark, source_folder, "trace_batches")
    q = _start(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)
    q.awaitTermination()
    return q


def session_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Sessions of every trace; those that can still grow are not ``closed``."""
    return stored_sessions(spark, table_path)


# ----------------------------------------------------------------------------
# Delivery audit: topics -> gapless offset ranges
# ----------------------------------------------------------------------------

# Landing table of each topic.
TOPICS = {"telemetry.logs": "log_batches", "telemetry.metrics": "metric_batches", "telemetry.alerts": "alert_messages"}


def run_delivery_audit(spark: SparkSession, source_folder: str, topic: str, ranges_path: str, checkpoint: str,
                       available_now: bool = True):
    """Keep which offsets of a topic have arrived, as gapless ranges."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        record_deliveries(batch.select(*MESSAGE_KEY, "arrival_ts"), batch_id, ranges_path)

    q = _start(read_stream(spark, source_folder, TOPICS[topic]).writeStream.foreachBatch(sink)
               .option("checkpointLocation", checkpoint), available_now)
    q.awaitTermination()
    return q


# ----------------------------------------------------------------------------
# Signal routing: every export -> all destinations of its signal
# ----------------------------------------------------------------------------

# Per signal: its landing table, what identifies a message, and its destinations.
ROUTES = {
    "traces": ("trace_batches", ["batch_id"], ["debug", "otlp/tempo"]),
    "metrics": ("metric_batches", MESSAGE_KEY, ["kafka/metrics", "prometheus"]),
    "logs": ("log_batches", MESSAGE_KEY, ["kafka/logs", "otlphttp/loki"]),
}


def run_signal_routing(spark: SparkSession, source_folder: str, signal: str, store_path: str, checkpoint: str,
                       available_now: bool = True):
    """Write every message of a signal unchanged, and once, to the table of
    each of its destinations."""
    table, key, destinations = ROUTES[signal]

    def sink(batch: DataFrame, batch_id: int) -> None:
        messages = new_messages(batch, batch_id, f"{store_path}/{signal}", key)
        for destination in destinations:
            write_batch(messages, f"{store_path}/{signal}/{destination}", batch_id)
        messages.unpersist()

    q = _start(read_stream(spark, source_folder, table).writeStream.foreachBatch(sink)
               .option("checkpointLocation", checkpoint), available_now)
    q.awaitTermination()
    return q


def delivery_report(spark: SparkSession, store_path: str) -> DataFrame:
    """Messages and bytes that every destination holds, per day of arrival."""
    held = [read_stored(spark, f"{store_path}/{signal}/{destination}", "arrival_ts timestamp, value string")
            .groupBy(F.lit(signal).alias("signal"), F.lit(destination).alias("destination"),
                     F.date_format("arrival_ts", "yyyy-MM-dd").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"))
            for signal, (_, _, destinations) in ROUTES.items() for destination in destinations]
    return reduce(DataFrame.union, held)
