"""Log, alert and trace queries on a few messages with results worked out by hand.

All messages, identifiers and alert texts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from signalyard.operators import alerts, links, logs, traces

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
EPOCH = int(T0.timestamp())
START, END = "2026-02-01T00:00:00Z", "2026-02-01T00:02:00Z"
A, B, C = "a" * 32, "b" * 32, "c" * 32
MESSAGE = "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string"
TIMEOUT = f"upstream timeout trace_id={A}"
OTHER_TIMEOUT = f"upstream timeout é traceid:{C.upper()}"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def ns(seconds: float) -> str:
    return str(int((EPOCH + seconds) * 1000) * 1_000_000)


def plain(df) -> set[tuple]:
    """Rows with times as seconds after T0."""
    def value(v):
        return (v.astimezone(dt.timezone.utc) - T0).total_seconds() if isinstance(v, dt.datetime) else v
    rows = [tuple(value(v) for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def attributes(**values) -> list[dict]:
    return [{"key": k.replace("_", "."), "value": {"stringValue": v}} for k, v in values.items()]


def export(service: str, *records: dict) -> str:
    return json.dumps({"resourceLogs": [{"resource": {"attributes": attributes(service_name=service)},
                                         "scopeLogs": [{"logRecords": records}]}]})


def line(seconds: float, severity: int, name: str, body: str, trace_id: str = "") -> dict:
    return {"timeUnixNano": ns(seconds), "severityNumber": severity, "severityText": name,
            "body": {"stringValue": body}, "traceId": trace_id}


@pytest.fixture(scope="module")
def messages(spark):
    orders = export("orders-svc", line(5, 17, "ERROR", TIMEOUT, A), line(6, 9, "INFO", "user 12 ok"))
    pay = export("pay", line(70, 17, "ERROR", OTHER_TIMEOUT, B))
    rows = [(0, 0, at(10), orders), (0, 0, at(10), orders), (0, 1, at(200), pay), (0, 2, at(200), "not json"), (0, 3, at(200), None)]
    return spark.createDataFrame(rows, MESSAGE)


@pytest.fixture(scope="module")
def records(messages):
    return logs.log_records(messages)


@pytest.fixture(scope="module")
def spans(spark):
    def span(span_id, parent, name, start, end, **more):
        return {"traceId": A.upper(), "spanId": span_id, "parentSpanId": parent, "name": name, "kind": 2,
                "startTimeUnixNano": ns(start), "endTimeUnixNano": ns(end)} | more
    failed = span("2", "1", "query", 30, 31, status={"code": 2}, attributes=attributes(db_statement="SELECT 1"), events=[
        {"name": "exception", "timeUnixNano": ns(30.5), "attributes": attributes(exception_type="IOError", exception_message="gone")}])
    lost = span("3", "9", "charge", 40, 41) | {"traceId": B, "endTimeUnixNano": "0"}
    batch = {"resourceSpans": [
        {"resource": {"attributes": attributes(service_name=service)}, "scopeSpans": [{"spans": [s]}]}
        for service, s in [("web", span("1", "", "GET /", 1, 3)), ("orders-svc", failed), ("pay", lost)]]}
    later = {"resourceSpans": [{"scopeSpans": [{"spans": [span("1", "", "a later copy", 1, 9)]}]}]}
    rows = [("one", at(50), json.dumps(batch)), ("two", at(60), json.dumps(later)), ("three", at(60), "{"), ("four", at(60), None)]
    return traces.spans(spark.createDataFrame(rows, "batch_id string, arrival_ts timestamp, value string"))


def test_trace_ids(records):
    assert plain(logs.extract_trace_ids(records)) == {(0, 0, 0, A, True), (0, 0, 1, None, False), (0, 1, 0, C, False)}


def test_searches(records):
    assert plain(logs.grep_logs(records, "upstream timeout")) == {
        (0, 0, 0, 5.0, "orders-svc", TIMEOUT), (0, 1, 0, 70.0, "pay", OTHER_TIMEOUT)}
    assert plain(logs.grep_logs(records, "upstream.timeout")) == set()
    assert plain(logs.select_logs(records, "orders-svc", 17, START, END)) == {(0, 0, 0, 5.0, 17, TIMEOUT)}


def test_latest(messages):
    assert [r[:4] for r in sorted(logs.latest_logs(messages, 2).collect())] == [(1, 0, 1, 0), (2, 0, 0, 1)]
    assert {r["body"] for r in logs.latest_logs(messages, 2).collect()} == {OTHER_TIMEOUT, "user 12 ok"}


def test_rate_volume_and_lateness(records):
    assert plain(logs.log_rate(records, START, END)) == {
        ("orders-svc", "ERROR", 60.0, 1 / 60), ("orders-svc", "INFO", 60.0, 1 / 60), ("pay", "ERROR", 120.0, 1 / 60)}
    assert plain(logs.log_volume(records)) == {
        (0.0, "orders-svc", 2, len(TIMEOUT) + len("user 12 ok")), (0.0, "pay", 1, len(OTHER_TIMEOUT) + 1)}
    assert plain(logs.log_lateness(records)) == {
        ("orders-svc", "2026-02-01", 2, 0, 0, 5.0), ("pay", "2026-02-01", 1, 1, 0, 130.0)}


def test_patterns(records):
    assert plain(logs.log_pattern_counts(records)) == {
        ("orders-svc", "ERROR", "upstream timeout trace_id=<hex>", 1, 5.0, 5.0),
        ("orders-svc", "INFO", "user <n> ok", 1, 6.0, 6.0),
        ("pay", "ERROR", "upstream timeout é traceid:<hex>", 1, 70.0, 70.0)}


def test_no_body_is_shuffled_that_is_not_returned(records):
    for df in (logs.log_volume(records), logs.log_pattern_counts(records), logs.extract_trace_ids(records)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        copies = [part for part in plan.splitlines() if "Aggregate [kafka_partition" in part]
        assert copies and not any("first(body#" in part for part in copies)


def test_links(spark, messages, records, spans):
    assert plain(links.logs_to_traces(records, spans)) == {
        (0, 0, 0, A, True, 2, "web", "GET /"), (0, 0, 1, None, False, 0, None, None), (0, 1, 0, C, False, 0, None, None)}
    assert plain(links.log_trace_coverage(records, spans)) == {
        ("orders-svc", "2026-02-01", 2, 1, 1), ("pay", "2026-02-01", 1, 1, 0)}
    rates = spark.createDataFrame([("orders-svc", "500", at(60), 0.02), ("orders-svc", "200", at(120), 1.0), ("pay", "500", at(60), 0.001)],
                                  "exported_job string, status string, eval_ts timestamp, rate double")
    assert plain(links.spike_drilldown(rates, spans, messages, START)) == {("orders-svc", 60.0, A, 0, 0, 0, TIMEOUT)}


def test_spans_and_trace_reports(spans):
    assert plain(spans.select("trace_id", "span_id", "parent_span_id", "service_name", "name", "status_code", "duration_ms")) == {
        (A, "1", None, "web", "GET /", 0, 2000.0), (A, "2", "1", "orders-svc", "query", 2, 1000.0), (B, "3", "9", "pay", "charge", 0, None)}
    summary = traces.trace_summary(spans)
    assert plain(summary.select("trace_id", "root_service", "root_name", "spans", "services", "start", "duration_ms", "error", "orphans")) == {
        (A, "web", "GET /", 2, 2, 1.0, 30000.0, True, 0), (B, None, None, 1, 1, 40.0, None, False, 1)}
    assert plain(traces.slow_traces_top_k(summary)) == {("web", "2026-02-01", 1, A, 30000.0)}
    assert plain(traces.service_dependency_graph(spans)) == {("web", "orders-svc", 1, 1, 1000.0)}
    assert plain(traces.exception_summary(spans)) == {("orders-svc", "IOError", "gone", 1, 1, 30.5, 30.5)}
    assert plain(traces.db_statement_stats(spans)) == {("orders-svc", "SELECT 1", 1, 1000.0, 1000.0, 1)}


def alert_rows(spark, *values):
    return spark.createDataFrame([(0, i, at(i), v) for i, v in enumerate(values)], MESSAGE)


def test_alert_payloads(spark):
    levels = ['"ERROR"', "1.0", "17", '["a", null]', '{"k": true}', "true", "null"]
    texts = [f'{{"level": {level}, "ts": 5}}' for level in levels] + ['{"ts": 5.0}', "[]", None]
    got = [r.payload and json.loads(r.payload)["streams"][0]
           for r in alerts.push_payload(alert_rows(spark, *texts), now_ns=7).orderBy("kafka_offset").collect()]
    assert [s and s["stream"]["level"] for s in got] == [
        "ERROR", "1.0", "17", "['a', None]", "{'k': True}", "True", "None", "UNKNOWN", None, None]
    assert [s["values"] for s in got[:8]] == [[["5000000000", t]] for t in texts[:7]] + [[["7", texts[7]]]]


def test_alert_tables(spark, messages, records):
    alert = '{{"level": "ERROR", "count": {}, "window_seconds": 60, "ts": {}}}'.format
    first, extra = alert(1, EPOCH + 60), alert(3, EPOCH + 120)
    sent = alert_rows(spark, first, first, extra, "broken", None)
    assert plain(alerts.dedupe_alerts(sent)) == {
        (first, 0.0, 0, 0, 2, True), (extra, 2.0, 0, 2, 1, True), ("broken", 3.0, 0, 3, 1, False)}
    assert plain(alerts.alerts_vs_logs(sent, messages)) == {
        (EPOCH + 60, 1, 1, "match"), (EPOCH + 120, 3, None, "extra_alert"), (EPOCH + 240, None, 1, "missing_alert")}
    both = alerts.unified_logs(records, sent).select("source", "kafka_offset", "ts", "service_name", "level", "body")
    assert plain(both) == {
        ("app", 0, 5.0, "orders-svc", "ERROR", TIMEOUT), ("app", 0, 6.0, "orders-svc", "INFO", "user 12 ok"),
        ("app", 1, 70.0, "pay", "ERROR", OTHER_TIMEOUT), ("alert", 0, 60.0, None, "ERROR", first), ("alert", 1, 60.0, None, "ERROR", first),
        ("alert", 2, 120.0, None, "ERROR", extra), ("alert", 3, 3.0, None, None, "broken"), ("alert", 4, 4.0, None, None, None)}
