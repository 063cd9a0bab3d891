"""Request journeys, failure patterns, label costs and log lines of alerts
against direct computations, over the test tables and over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from signalyard.operators import failure_patterns as patterns
from signalyard.operators import logs
from signalyard.plans import log_jobs, request_jobs, stream_jobs, trace_jobs
from signalyard.sources.tables import read_table
from tests.helpers import rows_of, spark_rows

UTC = dt.timezone.utc
KEY = ("kafka_partition", "kafka_offset", "record_index")


def _ns(ts):
    return (ts.replace(tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1) * 1000


@pytest.fixture(scope="module")
def requests(spark, sf001):
    return list({r.request_id: r for r in read_table(spark, sf001, "http_requests").collect()}.values())


def test_request_journey(spark, sf001, requests):
    traces = defaultdict(list)
    for r in requests:
        if r.trace_id:
            traces[r.trace_id.lower()].append(("request", str(r.request_id), _ns(r.ts), r.service_name, r.url_path))
    for s in trace_jobs.trace_spans(spark, sf001).drop("attributes").collect():
        if s.trace_id in traces:
            traces[s.trace_id].append(("span", s.span_id, s.start_ns, s.service_name, s.name))
            traces[s.trace_id] += [("event", f"{s.span_id}/{i}", e.ts_ns, s.service_name, e.name) for i, e in enumerate(s.events)]
    for r in log_jobs.log_records(spark, sf001).where("trace_id is not null").collect():
        if r.trace_id.lower() in traces:
            traces[r.trace_id.lower()].append(("log", "/".join(str(r[c]) for c in KEY), r.ts_ns, r.service_name, r.body))
    expected = []
    for trace, entries in traces.items():
        times = sorted(e[2] for e in entries if e[2] is not None)
        first = {t: i + 1 for i, t in reversed(list(enumerate(times)))}
        expected += [(trace, source, ref, first.get(at), at, None if at is None else (at - times[0]) / 1e6, service, text)
                     for source, ref, at, service, text in entries]
    assert {e[1] for e in expected} == {"request", "span", "event", "log"}
    assert spark_rows(trace_jobs.request_journey(spark, sf001)) == rows_of(expected)


def _failure_patterns(requests, min_share, min_ratio):
    """All patterns by trying every combination of values."""
    seen, services = Counter(), Counter()
    for service, *values, failed in requests:
        services[service, failed] += 1
        for size in range(1, 6):
            for dims in combinations(range(5), size):
                seen[service, tuple((d, values[d]) for d in dims), failed] += 1
    found = {}
    for service, pattern, failed in list(seen):
        bad, good = seen[service, pattern, True], seen[service, pattern, False]
        other_bad, other_good = services[service, True] - bad, services[service, False] - good
        if failed and other_bad + other_good and bad >= Fraction(str(min_share)) * services[service, True]:
            ratio = Fraction(bad, bad + good) / Fraction(other_bad, other_bad + other_good) if other_bad else None
            if ratio is None or ratio >= Fraction(str(min_ratio)):
                found[service, pattern] = (bad + good, bad, None if ratio is None else float(ratio))
    for (service, pattern), figures in found.items():
        if not any((service, part) in found for size in range(1, len(pattern)) for part in combinations(pattern, size)):
            values = dict(pattern)
            yield (service, ",".join(patterns.DIMENSIONS[d] for d, _ in pattern), *[values.get(d) for d in range(5)], *figures)


def test_failure_patterns(spark, sf001, requests):
    rows = [(r.service_name, r.instance, r.http_method, r.http_route, r.user_id, r.ts.replace(minute=0, second=0, microsecond=0),
             r.status_code is not None and 500 <= r.status_code <= 599) for r in requests]
    expected = rows_of(_failure_patterns(rows, 0.01, 3.0))
    assert len(expected) > 10 and spark_rows(request_jobs.failure_patterns(spark, sf001)) == expected


def test_failure_patterns_limits_and_nulls(spark):
    at = dt.datetime(2026, 2, 1, 5, 30)
    groups = [("a", "p1", None, 500, 3), ("a", "p1", "/x", 200, 7), ("a", "p2", "/x", 500, 1), ("a", "p2", "/x", None, 9),
              ("b", "p1", "/x", 503, 2), ("c", "p1", "/x", 200, 2), ("d", "p1", None, 599, 1), ("d", "p2", None, 600, 1)]
    rows = [(service, pod, route, status) for service, pod, route, status, n in groups for _ in range(n)]
    table = spark.createDataFrame([(i, at, s, pod, "GET", route, "/", status, 1.0, None, None) for i, (s, pod, route, status) in enumerate(rows)],
                                  "request_id long, ts timestamp, service_name string, instance string, http_method string, "
                                  "http_route string, url_path string, status_code int, duration_ms double, user_id long, trace_id string")
    hour = at.replace(minute=0)
    plain = [(s, pod, "GET", route, None, hour, status is not None and 500 <= status <= 599) for s, pod, route, status in rows]
    for share, ratio in ((0.01, 3.0), (0.25, 1.0), (0.75, 3.0), (1.0, 0.1)):
        got = patterns.failure_patterns(table.union(table.limit(5)), share, ratio)
        assert spark_rows(got) == rows_of(_failure_patterns(plain, share, ratio))


def _label_costs(streams):
    keys = {k for *_, metadata in streams for k in metadata}
    for key in keys:
        values = [(day, labels, metadata.get(key, ()) if key in metadata else ()) for day, labels, metadata in streams]
        held = [v for *_, v in values if v != ()]
        yield key, len(held), len(set(held)), len({s[1] for s in streams}), len({v[1:] for v in values}), len(set(values))


def test_label_costs(spark, sf001):
    streams = [(r.ts and r.ts.date(), tuple(sorted(r.labels.items())), r.metadata) for r in log_jobs.promote_labels(spark, sf001).collect()]
    assert spark_rows(log_jobs.log_label_costs(spark, sf001)) == rows_of(_label_costs(streams))


def test_label_costs_of_odd_records(spark):
    day = dt.datetime(2026, 2, 1)
    rows = [(day, {"s": "a", "e": "x"}, {"k": "", "K": "1"}), (day, {"e": "x", "s": "a"}, {"K": "1"}), (None, {}, {"k": "v"}), (None, {}, {}),
            (day + dt.timedelta(1), {"s": "a", "e": "x"}, {"k": "", "K": "1"}), (day, {}, {"k": "v "})]
    table = spark.createDataFrame(rows, "ts timestamp, labels map<string,string>, metadata map<string,string>")
    plain = [(ts, tuple(sorted(labels.items())), metadata) for ts, labels, metadata in rows]
    assert spark_rows(logs.label_costs(table)) == rows_of(_label_costs(plain))
    assert logs.label_costs(table.limit(0)).count() == 0


def test_repeated_attributes_keep_the_last_value(spark):
    attribute = lambda key, value: {"key": key, "value": {"stringValue": value}}
    record = {"attributes": [attribute("a.b", "1"), attribute("z", "2"), attribute("a.b", "3"), {"value": {}}, attribute("a_b", "4")]}
    message = json.dumps({"resourceLogs": [{"resource": {"attributes": [attribute("z", "0"), attribute("r", "5")]}, "scopeLogs": [{"logRecords": [record, {}]}]}]})
    rows = logs.log_records(spark.createDataFrame([(0, 1, dt.datetime(2026, 2, 1), message)], "kafka_partition int, kafka_offset long, arrival_ts timestamp, value string"))
    got = {r.record_index: (r.attributes, r.metadata) for r in rows.collect()}
    assert got == {0: ({"a.b": "3", "z": "2", "a_b": "4"}, {"a_b": "4", "z": "2", "r": "5"}), 1: ({}, {"z": "0", "r": "5"})}


def test_alert_log_lines(spark, sf001):
    ends = set()
    for r in read_table(spark, sf001, "alert_messages").collect():
        try:
            ts = json.loads(r.value or "")["ts"]
        except (ValueError, KeyError, TypeError):
            continue
        if type(ts) is int:
            ends.add(ts // 60 * 60)
    lines = defaultdict(list)
    for r in log_jobs.log_records(spark, sf001).where("not rejected and ts is not null").collect():
        lines[_ns(r.ts) // 60_000_000_000 * 60 + 60].append((*[r[c] for c in KEY], r.ts, r.service_name, r.severity_number, r.body))
    expected = [(end, *line) for end in ends for line in lines.get(end, [(None,) * 7])]
    assert any(e[1] is None for e in expected) and any(e[1] is not None for e in expected)
    assert spark_rows(stream_jobs.alert_log_lines(spark, sf001)) == rows_of(expected)
