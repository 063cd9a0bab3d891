"""Metric-message validation and naming, logger-call enrichment and the
pack-then-flatten round trip."""

from __future__ import annotations

import datetime as dt
import json
import random
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from signalyard.operators import logger, logs, metric_messages
from signalyard.plans import logger_jobs, metric_jobs
from signalyard.sources.tables import read_table
from tests.helpers import spark_rows

# Payload texts made up for the test.
TEXTS = ['{"a":1}', '{"a":1} x', "42", "NaN", '{"a":NaN}', '{"a":1,"a":2}', "", "  ", "{bad",
         '[1,2] 3', '"abc"', "null", ' {"a":[1,{"b":null}]} ', "-Infinity", None]


def test_json_validity_matches_python(spark):
    def py(t):
        if t is None:
            return False
        try:
            json.loads(t)
            return True
        except ValueError:
            return False
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, value string")
    got = {r.i: r.ok for r in df.select("i", metric_messages.json_text_valid().alias("ok")).collect()}
    assert got == {i: py(t) for i, t in enumerate(TEXTS)}


def test_metric_batch_labels_match_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "metric_batches.parquet")).to_pylist()
    expected = {}
    for r in table:
        try:
            json.loads(r["value"])
            label = "metric_batches_received"
        except Exception:
            label = "parse_error"
        key = (int(r["arrival_ts"].timestamp() * 1e6) // 10_000_000 * 10, label)
        expected.setdefault(key, set()).add((r["kafka_partition"], r["kafka_offset"]))
    got = {(int(r.window_start.timestamp()), r.label): r.n
           for r in metric_jobs.metric_batch_counts(spark, sf001).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_metric_sample_names(spark):
    # An OTLP metric export made up for the test.
    msg = {"resourceMetrics": [{"resource": {"attributes": [
        {"key": "service.name", "value": {"stringValue": "svc"}},
        {"key": "service.instance.id", "value": {"stringValue": "pod-1"}}]},
        "scopeMetrics": [{"metrics": [
            {"name": "http.client.duration", "unit": "ms", "histogram": {"dataPoints": [
                {"attributes": [{"key": "http.method", "value": {"stringValue": "GET"}}],
                 "timeUnixNano": "1000000000123456789", "count": "3", "sum": 12.5,
                 "bucketCounts": ["1", 2, "0"], "explicitBounds": [5, 7.5]}]}},
            {"name": "heap.used", "unit": "By", "gauge": {"dataPoints": [
                {"timeUnixNano": "1000000000000000000", "asInt": "42"}]}},
            {"name": "orders", "unit": "{orders}", "sum": {"isMonotonic": True, "dataPoints": [
                {"timeUnixNano": "1000000000000000000", "asDouble": "NaN"}]}}]}]}]}
    df = spark.createDataFrame([(0, 1, dt.datetime(2001, 9, 9, tzinfo=dt.timezone.utc), json.dumps(msg))],
                               "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string")
    rows = {(r.metric, r.labels.get("le")): (r.value, r.labels) for r in metric_messages.metric_samples(df).collect()}
    assert rows[("otel_http_client_duration_milliseconds_count", None)][0] == 3
    assert rows[("otel_http_client_duration_milliseconds_sum", None)][0] == 12.5
    assert rows[("otel_http_client_duration_milliseconds_bucket", "5")][0] == 1
    assert rows[("otel_http_client_duration_milliseconds_bucket", "7.5")][0] == 3
    assert rows[("otel_http_client_duration_milliseconds_bucket", "+Inf")][0] == 3
    assert rows[("otel_heap_used_bytes", None)][0] == 42
    assert str(rows[("otel_orders_total", None)][0]) == "nan"
    labels = rows[("otel_heap_used_bytes", None)][1]
    assert labels == {"exported_job": "svc", "exported_instance": "pod-1"}
    assert rows[("otel_http_client_duration_milliseconds_count", None)][1]["http_method"] == "GET"


def test_enrich(spark):
    # Logger calls made up for the test.
    rows = [(1, "warn", '"hi  there"', "Ctx", "ab" * 16, "cd" * 8),
            (2, " error", '{"b": 1.50, "a": [1, "x"]}', "", None, None),
            (3, None, "[1, 2]", None, "ef" * 16, None)]
    df = spark.createDataFrame(rows, "call_id long, level string, message_json string, context string, "
                                     "trace_id string, span_id string") \
        .withColumn("ts", F.current_timestamp()).withColumn("service_name", F.lit("svc"))
    got = {r.call_id: r for r in logger.enrich_logger_calls(df).collect()}
    assert (got[1].severity_number, got[1].severity_text) == (13, "WARN")
    assert got[1].body == "trace_id=" + "ab" * 16 + " hi  there"
    assert got[1].attributes == {"nestjs.context": "Ctx", "trace_id": "ab" * 16, "span_id": "cd" * 8}
    assert (got[2].severity_number, got[2].body, got[2].attributes) == (9, '{"b":1.50,"a":[1,"x"]}', {})
    assert got[3].body == "trace_id=" + "ef" * 16 + " [1,2]"
    assert got[3].attributes == {"trace_id": "ef" * 16, "span_id": None}


def test_pack_round_trip(spark, sf001):
    enriched = logger.enrich_logger_calls(
        spark.read.parquet(os.path.join(sf001, "logger_calls.parquet")))
    packed = logger.pack_log_batches(enriched, size=3)
    assert packed.agg(F.sum("n_records")).first()[0] == enriched.count()
    assert packed.agg(F.max("n_records")).first()[0] <= 3
    msgs = packed.select(F.lit(0).alias("kafka_partition"),
                         F.monotonically_increasing_id().alias("kafka_offset"),
                         F.col("bucket_start").alias("arrival_ts"), "value")
    back = logs.log_records(msgs).select(
        "service_name", "ts", "severity_number", "severity_text", "body", "trace_id")
    want = enriched.select("service_name", "ts", "severity_number", "severity_text", "body", "trace_id")
    assert spark_rows(back) == spark_rows(want)


def test_normalize_severity_words(spark, sf001):
    rows = {r.level: (r.severity_number, r.severity_text)
            for r in logger_jobs.normalize_severity(spark, sf001).collect()}
    assert rows.get("fatal", (21, "FATAL")) == (21, "FATAL")
    assert rows.get("WARN", (9, "INFO")) == (9, "INFO")
    assert rows.get(None, (9, "INFO")) == (9, "INFO")


def test_points_with_clashing_attribute_names(spark):
    """Dots become underscores, so two attributes may meet; the last one counts. Made up for the test."""
    attributes = [{"key": k, "value": {"stringValue": v}} for k, v in (("http.method", "GET"), ("http_method", "POST"))]
    point = {"timeUnixNano": "1769904000000000000", "asDouble": 1.5, "attributes": attributes}
    text = json.dumps({"resourceMetrics": [{"scopeMetrics": [{"metrics": [{"name": "a.b", "gauge": {"dataPoints": [point]}}]}]}]})
    df = spark.createDataFrame([(0, 0, text)], "kafka_partition int, kafka_offset long, value string").withColumn(
        "arrival_ts", F.current_timestamp())
    rows = metric_messages.metric_samples(df).collect()
    assert [r["value"] for r in rows] == [1.5] and "POST" in str(rows[0]["labels"])


def test_compact_json_of_a_long_string(spark):
    from signalyard.functions.text import compact_json
    long = '{"a": "' + 'x \\" ' * 300_000 + '"}'
    df = spark.createDataFrame([(long,), ('{"b" : [1, 2]}',)], "t string")
    assert [r[0] for r in df.select(compact_json(F.col("t"))).collect()] == [long.replace('": "', '":"', 1), '{"b":[1,2]}']


def test_resource_stamp(spark, sf001):
    calls = read_table(spark, sf001, "logger_calls")
    services = {r.call_id: r.service_name for r in calls.collect()}
    rows = logger_jobs.stamp_resource(spark, sf001, service_version="2.1").collect()
    assert len(rows) == calls.count()
    assert all(r.resource == {"service.name": services[r.call_id], "service.version": "2.1"} for r in rows)
    assert {(r.scope_name, r.scope_version) for r in rows} == {("nestjs-app", "1.0.0")}


def _metric_messages(spark, points, copies=1):
    """Made-up histogram export, landed ``copies`` times."""
    value = json.dumps({"resourceMetrics": [{"resource": {"attributes": [{"key": "service.name", "value": {"stringValue": "shop"}}]},
                                             "scopeMetrics": [{"metrics": points}]}]})
    return spark.createDataFrame([(0, 1, value)] * copies, "kafka_partition int, kafka_offset bigint, value string") \
        .selectExpr("*", "timestamp'2026-02-01 00:00:00Z' AS arrival_ts")


def test_copies_of_metric_messages(spark):
    """Two equal points of one message are two samples; a copy of the message adds none."""
    point = {"timeUnixNano": "1769904001000000000", "asDouble": 2.5}
    df = _metric_messages(spark, [{"name": "heap", "gauge": {"dataPoints": [point, point]}}], copies=3)
    assert [r.value for r in metric_messages.metric_samples(df).collect()] == [2.5, 2.5]


def test_scrape_times(spark):
    """A sample at second 1 answers the scrapes after it for five minutes, until a newer one does."""
    points = [{"timeUnixNano": f"{1769904000 + s}000000000", "asDouble": v} for s, v in ((1, 1.0), (30, 2.0))]
    df = _metric_messages(spark, [{"name": "heap", "gauge": {"dataPoints": points}}], copies=2)
    samples = metric_messages.metric_samples(df, copies=False)
    got = {int(r.ts.timestamp()) - 1769904000: r.value for r in metric_messages.scrape_resample(samples).collect()}
    assert got == {15: 1.0} | {s: 2.0 for s in range(30, 330, 15)}


def test_scrapes_repeat_samples_after_the_shuffle(spark):
    """Same rows as a direct search over hours of samples; what is shuffled is samples, not scrapes."""
    rng = random.Random(5)
    made = {(s, 1769904000 + rng.randrange(0, 20000)): rng.random() for s in ("a", "b") for _ in range(300)}
    rows = [("heap", {"id": s}, t, v) for (s, t), v in made.items()] * 2
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, s long, value double").selectExpr(
        "metric", "labels", "timestamp_seconds(s) AS ts", "value")
    expected = {}
    for series, t in sorted(made):
        for g in range(-(-t // 15) * 15, t + 300, 15):
            expected[f'heap{{id="{series}"}}', g] = made[series, t]
    found = metric_messages.scrape_resample(samples)
    got = found.collect()
    assert len(got) == len(expected) and {(r.series, int(r.ts.timestamp())): r.value for r in got} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and plan.index("_g") < plan.index("Window")


def test_exemplars_and_their_traces(spark):
    """Stored with ended spans, stored without any, and not stored."""
    exemplars = [{"timeUnixNano": "1769904001000000000", "asDouble": 5.0, "traceId": t} for t in ("AA", "bb", "cc")]
    df = _metric_messages(spark, [{"name": "d", "histogram": {"dataPoints": [{"exemplars": exemplars}]}}], copies=2)
    spans = spark.createDataFrame([("aa", 1_000_000, 4_000_000), ("aa", 2_000_000, 6_000_000), ("aa", 0, None), ("bb", 1, None)],
                                  "trace_id string, start_ns bigint, end_ns bigint")
    rows = metric_messages.exemplars_to_traces(metric_messages.exemplars(df), spans).collect()
    assert sorted((r.exemplar_index, r.trace_id, r.trace_found, r.trace_ms, r.service_name) for r in rows) == [
        (0, "aa", True, 5.0, "shop"), (1, "bb", True, None, "shop"), (2, "cc", False, None, "shop")]
