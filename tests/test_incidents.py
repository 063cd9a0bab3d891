"""Incident and failure reports, heap growth and status history against direct
computations, over the test tables and over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from signalyard.functions.bands import ERROR_RATE_PCT_BANDS, P95_LATENCY_BANDS
from signalyard.operators import series_health
from signalyard.operators.dashboard import HEAP_LIMIT, HEAP_USED
from signalyard.operators.incidents import join_spikes
from signalyard.plans import alert_jobs, dashboard_jobs, log_jobs, metric_jobs, request_jobs, trace_jobs
from signalyard.sources.tables import read_table
from tests.helpers import rows_of, spark_rows

BASE = dt.datetime(2026, 2, 1)


@pytest.fixture(scope="module")
def collected(spark, sf001):
    """Requests, spans by trace and error lines per trace, collected once."""
    requests = {r.request_id: r for r in read_table(spark, sf001, "http_requests").collect()}
    spans = defaultdict(list)
    for r in trace_jobs.trace_spans(spark, sf001).drop("attributes").collect():
        spans[r.trace_id].append(r)
    lines = Counter(r.trace_id.lower() for r in log_jobs.log_records(spark, sf001).where("severity_number >= 17 and trace_id is not null")
                    .select("trace_id").collect())
    return list(requests.values()), spans, lines


def _failed(r):
    return r.status_code is not None and 500 <= r.status_code <= 599


def _thrown(span):
    return [e for e in span.events or [] if e["name"] == "exception"]


def test_failed_request_causes(spark, sf001, collected):
    requests, spans, lines = collected
    expected = []
    for r in filter(_failed, requests):
        trace = (r.trace_id or "").lower()
        failed = [s for s in spans.get(trace, []) if s.status_code == 2]
        parents = {s.parent_span_id for s in failed}
        origin = min((s for s in failed if s.span_id not in parents), key=lambda s: (s.start_ns is None, s.start_ns or 0, s.span_id), default=None)
        cause = (None,) * 4
        if origin:
            first = min(enumerate(_thrown(origin)), key=lambda e: (e[1]["ts_ns"] is None, e[1]["ts_ns"] or 0, e[0]), default=None)
            cause = (origin.service_name, origin.name, origin.status_message, first[1]["attributes"].get("exception.type") if first else None)
        expected.append((r.request_id, r.ts, r.service_name, r.http_route, r.status_code, trace in spans, *cause, lines[trace]))
    got = trace_jobs.failed_request_causes(spark, sf001)
    assert spark_rows(got) == rows_of(expected) and any(e[9] for e in expected)


def _most(counts):
    return min(counts, key=lambda x: (-counts[x], x is None, (x or "").encode())) if counts else None


def test_incident_report(spark, sf001, collected):
    requests, spans, lines = collected
    spikes = defaultdict(list)
    for r in request_jobs.error_spike_detection(spark, sf001).collect():
        spikes[r.service_name].append(r.minute)
    expected = []
    for service, minutes in spikes.items():
        minutes.sort()
        cuts = [0, *[i for i in range(1, len(minutes)) if minutes[i] - minutes[i - 1] > dt.timedelta(minutes=10)], len(minutes)]
        for a, b in zip(cuts, cuts[1:]):
            start, end = minutes[a], minutes[b - 1] + dt.timedelta(minutes=1)
            inside = [r for r in requests if r.service_name == service and start <= r.ts < end]
            failed = [r for r in inside if _failed(r)]
            traces = {r.trace_id.lower() for r in failed if r.trace_id}
            types = Counter(t for trace in traces for s in spans.get(trace, []) for e in _thrown(s) if (t := e["attributes"].get("exception.type")))
            expected.append((service, start, end, len(inside), len(failed), _most(Counter(r.http_route for r in failed)),
                             len(traces & spans.keys()), _most(types), sum(lines[t] for t in traces)))
    assert expected and spark_rows(trace_jobs.incident_report(spark, sf001)) == rows_of(expected)


def test_heap_growth(spark):
    rng, nan, hour = random.Random(5), float("nan"), 3600
    rows, expected = [], []

    def run(pod, start, values, limits=()):
        times = [start + 15 * i for i in range(len(values))]
        rows.extend((HEAP_USED, f'{{pod="{pod}",a="x"}}', BASE + dt.timedelta(seconds=t), v) for t, v in zip(times, values))
        rows.extend((HEAP_LIMIT, f'{{a="x",pod="{pod}"}}', BASE + dt.timedelta(seconds=t), v) for t, v in limits)
        limit = max(((t, v) for t, v in limits if times[0] <= t <= times[-1] and not math.isnan(v)), default=(0, None))[1]
        slope = np.polyfit(np.array(times) - times[0], values, 1)[0]
        left = None if limit is None else limit - values[-1]
        expected.append((f'{{a="x",pod="{pod}"}}', BASE + dt.timedelta(seconds=times[0]), BASE + dt.timedelta(seconds=times[-1]), len(values), values[-1],
                         slope, limit, None if left is None else 0.0 if left <= 0 else left / slope if slope > 0 else None))

    run("a", hour - 100, [1e8 + 5e3 * i + rng.random() * 1e4 for i in range(900)], [(hour, 2e8), (hour + 5000, 3e8), (hour + 5010, nan), (9 * hour, 1e8)])
    run("a", 20 * hour, [3e8 - 1e3 * i for i in range(50)], [(20 * hour + 5, 4e8)])
    run("b", 10, [5.0, 9.0], [(12, 8.0)])
    run("c", 2 * hour - 15, [1.0, 2.0, 4.0])
    rows += [(HEAP_USED, '{a="x",pod="c"}', BASE + dt.timedelta(seconds=2 * hour + t), v) for t, v in ((30, nan), (45, 1.0), (46, nan))]
    got = series_health.heap_leak_report(spark.createDataFrame(rows + rows[:5], "metric string, labels string, ts timestamp, value double")).collect()
    assert [tuple(r)[:4] for r in sorted(got)] == [e[:4] for e in sorted(expected)]
    for r, e in zip(sorted(got), sorted(expected)):
        assert all(a == b if b is None else a == pytest.approx(b, rel=1e-6) for a, b in zip(tuple(r)[4:], e[4:]))


def test_heap_report_of_the_tables(spark, sf001):
    rows = metric_jobs.heap_leak_report(spark, sf001).collect()
    assert rows and all(r.samples > 1 and r.run_start < r.run_end for r in rows)


def test_neighbouring_spikes(spark):
    minutes = {"a": [0, 1, 11, 22, 40], "b": [5]}
    table = spark.createDataFrame([(s, BASE + dt.timedelta(minutes=m)) for s, at in minutes.items() for m in at], "service_name string, minute timestamp")
    got = {(r.service_name, (r.incident_start - BASE).seconds // 60, (r.incident_end - BASE).seconds // 60) for r in join_spikes(table).collect()}
    assert got == {("a", 0, 12), ("a", 22, 23), ("a", 40, 41), ("b", 5, 6)}


def test_status_history(spark, data_root):
    folder = f"{data_root}/sf0.1"
    steps = defaultdict(dict)
    for r in dashboard_jobs.error_ratio_by_service(spark, folder).collect():
        steps[r.exported_job, "error_rate_pct"][r.eval_ts] = r.value * 100
    for r in dashboard_jobs.histogram_quantile_by_service(spark, folder).where("q = 0.95").collect():
        steps[r.exported_job, "p95_latency"][r.eval_ts] = r.value
    expected, minute = [], dt.timedelta(minutes=1)
    for (job, panel), values in steps.items():
        bands = ERROR_RATE_PCT_BANDS if panel == "error_rate_pct" else P95_LATENCY_BANDS
        found = {t: [name for bound, name in bands if bound is None or v * (1 + 1e-9) >= bound][-1]
                 for t, v in values.items() if v is not None and not math.isnan(v)}
        for t in sorted(found):
            if found.get(t - minute) == found[t]:
                last = expected[-1]
                last[3], last[5], last[6] = t + minute, last[5] + 1, max(last[6], values[t])
            else:
                expected.append([job, panel, t, t + minute, found[t], 1, values[t]])
    assert len(expected) > 20 and spark_rows(metric_jobs.service_status_history(spark, folder)) == rows_of(map(tuple, expected))


def test_alert_blind_spots(spark, sf001):
    end = lambda t: (int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 60 + 1) * 60
    messages = {(r.kafka_partition, r.kafka_offset): r for r in log_jobs.classify_log_batches(spark, sf001).collect()}
    unclassified = Counter(end(r.arrival_ts) for r in messages.values() if r.label == "PARSE_ERROR")
    errors = Counter(end(r.arrival_ts) for r in log_jobs.log_records(spark, sf001).where("severity_number >= 17 or severity_text in ('ERROR', 'FATAL')").collect())
    alerted = {r.ts: r["count"] for r in log_jobs.error_alerts(spark, sf001).collect()}
    expected = [(t, unclassified[t], errors[t], alerted.get(t, 0), errors[t] - alerted.get(t, 0)) for t in unclassified.keys() | errors.keys()]
    assert spark_rows(alert_jobs.alert_blind_spots(spark, sf001)) == rows_of(e for e in expected if e[1] > 0 or e[4] > 0)
