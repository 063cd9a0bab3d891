"""Log classification, alert windows and record flattening, checked against
a straightforward per-message reading of the same payloads."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from signalyard.operators import logs
from signalyard.plans import log_jobs


def classify_one(text):
    """Label and count of one message, by the JSON kind of each value on the way to the severities."""
    unreadable = ("PARSE_ERROR", 1)
    try:
        level = [json.loads(text or "")]
    except ValueError:
        return unreadable
    for field in ("resourceLogs", "scopeLogs", "logRecords"):
        if not all(isinstance(node, dict) for node in level):
            return unreadable
        lists = [node[field] for node in level if field in node and node[field] != {}]
        if not all(isinstance(items, list) for items in lists):
            return unreadable
        level = [item for items in lists for item in items]
    if not all(isinstance(record, dict) for record in level):
        return unreadable
    severities = [record.get("severityNumber", 0) for record in level]
    if not all(isinstance(s, (int, float)) for s in severities):
        return unreadable
    failed = sum(s >= 17 for s in severities)
    return ("ERROR", failed) if failed else ("OK", len(level))


def R(*sevs):
    recs = []
    for s in sevs:
        recs.append({} if s is Ellipsis else {"severityNumber": s})
    return json.dumps({"resourceLogs": [{"scopeLogs": [{"logRecords": recs}]}]})


# Edge-case messages, made up for the test.
EDGE_CASES = [
    (R(9, 17, 21), ("ERROR", 2)),
    (R(9, 16), ("OK", 2)),
    (R(17.5), ("ERROR", 1)),
    (R(...), ("OK", 1)),
    ("{}", ("OK", 0)),
    (R(None), ("PARSE_ERROR", 1)),
    (R("17"), ("PARSE_ERROR", 1)),
    (R(17, "X"), ("PARSE_ERROR", 1)),
    (R(True), ("OK", 1)),
    ('{"resourceLogs":null}', ("PARSE_ERROR", 1)),
    ('{"resourceLogs":[null]}', ("PARSE_ERROR", 1)),
    ('{"resourceLogs":{}}', ("OK", 0)),
    ("[]", ("PARSE_ERROR", 1)),
    ("42", ("PARSE_ERROR", 1)),
    ("null", ("PARSE_ERROR", 1)),
    ("", ("PARSE_ERROR", 1)),
    ("{bad", ("PARSE_ERROR", 1)),
    ("{'a':1}", ("PARSE_ERROR", 1)),
    ('{"a":1} x', ("PARSE_ERROR", 1)),
    ('{"a":NaN}', ("OK", 0)),
    ('{"a":1,"a":2}', ("OK", 0)),
    (None, ("PARSE_ERROR", 1)),
]


def _messages(spark, values, arrivals=None):
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, (arrivals[i] if arrivals else base), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, "
                                       "arrival_ts timestamp, value string")


def test_edge_cases(spark):
    df = logs.classify_log_batches(_messages(spark, [v for v, _ in EDGE_CASES]))
    got = {r.kafka_offset: (r.label, r.n) for r in df.collect()}
    for i, (_, expected) in enumerate(EDGE_CASES):
        assert got[i] == expected, EDGE_CASES[i][0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classification_matches_reference(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(folder, "log_batches.parquet")).to_pylist()
    expected = {(r["kafka_partition"], r["kafka_offset"]): classify_one(r["value"]) for r in table}
    got = {(r.kafka_partition, r.kafka_offset): (r.label, r.n)
           for r in log_jobs.classify_log_batches(spark, folder).collect()}
    assert got == expected


def test_alert_windows(spark):
    t0 = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    at = [t0 + dt.timedelta(seconds=s) for s in (0, 59.999, 60, 130, 140)]
    msgs = _messages(spark, [R(17, 9), R(21, 17), R(17), R(9), "{bad"], at)
    got = [(r.ts, r["count"], r.value) for r in logs.error_alerts(msgs).orderBy("ts").collect()]
    assert got == [
        (60, 3, '{"level": "ERROR", "count": 3, "window_seconds": 60, "ts": 60}'),
        (120, 1, '{"level": "ERROR", "count": 1, "window_seconds": 60, "ts": 120}')]


@pytest.mark.parametrize("window_s", [60, 3600])
def test_alert_totals_equal_error_records(spark, sf001, window_s):
    table = pq.read_table(os.path.join(sf001, "log_batches.parquet")).to_pylist()
    seen, errors, windows = set(), 0, {}
    for r in table:
        key = (r["kafka_partition"], r["kafka_offset"])
        if key in seen:
            continue
        seen.add(key)
        label, n = classify_one(r["value"])
        if label == "ERROR":
            errors += n
            end = (int(r["arrival_ts"].timestamp() * 1_000_000) // (window_s * 1_000_000) + 1) * window_s
            windows[end] = windows.get(end, 0) + n
    got = {r.ts: r["count"] for r in log_jobs.error_alerts(spark, sf001, window_s).collect()}
    assert sum(got.values()) == errors
    assert got == windows


def test_records_match_reference(spark, data_root):
    folder = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(folder, "log_batches.parquet")).to_pylist()
    expected = {}
    for r in table:
        try:
            data = json.loads(r["value"])
        except Exception:
            continue
        if not isinstance(data, dict):
            continue
        i = 0
        for rl in data.get("resourceLogs") or []:
            scopes = rl.get("scopeLogs") if isinstance(rl, dict) else None
            for sl in scopes or []:
                recs = sl.get("logRecords") if isinstance(sl, dict) else None
                for rec in recs or []:
                    if isinstance(rec, dict):
                        expected[(r["kafka_partition"], r["kafka_offset"], i)] = rec.get("traceId") or None
                    i += 1
    got = {(r.kafka_partition, r.kafka_offset, r.record_index): r.trace_id
           for r in log_jobs.log_records(spark, folder).collect()}
    assert got == expected


# Log bodies made up for the test.
BODIES = [
    ("trace_id=0123456789abcdef0123456789ABCDEF rest", "0123456789abcdef0123456789abcdef"),
    ('{"traceID":"0123456789abcdef0123456789abcdef"}', "0123456789abcdef0123456789abcdef"),
    ('{"traceId":"0123456789abcdef0123456789abcdef"}', None),
    ('{"trace_id": "0123456789abcdef0123456789abcdef"}', None),
    ("traceid:0123456789abcdef0123456789abcdefXYZ", "0123456789abcdef0123456789abcdef"),
    ("no id here", None),
]


def test_trace_id_in_body(spark):
    from pyspark.sql import functions as F
    from signalyard.functions.text import trace_id_in_body
    df = spark.createDataFrame([(b,) for b, _ in BODIES], "body string")
    got = [r.f for r in df.select(trace_id_in_body(F.col("body")).alias("f")).collect()]
    assert got == [e for _, e in BODIES]


def test_line_template(spark):
    from pyspark.sql import functions as F
    from signalyard.functions.text import line_template
    df = spark.createDataFrame([("  user 123 hit deadbeefcafe01 at 5.5ms\nstack",)], "b string")
    assert df.select(line_template(F.col("b"))).first()[0] == "user <n> hit <hex> at <n>.<n>ms"


def test_latest_logs_is_ordered_and_bounded(spark, sf001):
    rows = log_jobs.latest_logs(spark, sf001, 50).collect()
    assert [r["rank"] for r in rows] == list(range(1, 51))
    ts = [r.ts_ns for r in rows]
    assert ts == sorted(ts, reverse=True)


def test_promote_labels(spark):
    """Made-up records: clashing and repeated keys, an empty environment, a resource without attributes."""
    def attributes(*pairs):
        return [{"key": k, "value": {"stringValue": v}} for k, v in pairs]

    value = json.dumps({"resourceLogs": [
        {"resource": {"attributes": attributes(("service.name", " Shop "), ("deployment.environment", ""), ("host.name", "h1"), ("zone", "r"))},
         "scopeLogs": [{"logRecords": [
             {"timeUnixNano": "1769904000000000000", "body": {"stringValue": "made up"},
              "attributes": attributes(("host_name", "own"), ("user.id", "1"), ("user.id", "2"), ("service.name", "x"))}]}]},
        {"scopeLogs": [{"logRecords": [{}]}]}]})
    messages = spark.createDataFrame([(0, 7, value)] * 2, "kafka_partition int, kafka_offset bigint, value string") \
        .selectExpr("*", "timestamp'2026-02-01 00:00:00Z' AS arrival_ts")
    got = {r.record_index: (r.labels, r.metadata, r.body) for r in logs.promote_labels(logs.log_records(messages)).collect()}
    assert got == {0: ({"service_name": " Shop "},
                       {"host_name": "own", "zone": "r", "user_id": "2", "service_name": "x"}, "made up"),
                   1: ({}, {}, None)}
