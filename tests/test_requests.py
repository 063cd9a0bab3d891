"""Request sampling, percentiles, error spikes and series cardinality against direct computations."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

from signalyard.operators import requests
from signalyard.plans import metric_jobs, request_jobs


def test_trace_id_ratio_sample(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "http_requests.parquet")).to_pylist()
    cut = (1 << 64) // 10
    expected = {r["request_id"] for r in table
                if r["trace_id"] and re.fullmatch(r"[0-9a-fA-F]{32}", r["trace_id"])
                and int(r["trace_id"][16:], 16) < cut}
    got = [r.request_id for r in request_jobs.trace_id_ratio_sample(spark, sf001).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
    bigger = {r.request_id for r in request_jobs.trace_id_ratio_sample(spark, sf001, 0.5).collect()}
    assert set(got) <= bigger


def test_label_cardinality(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "scraped_samples.parquet")).to_pylist()
    series = {}
    for r in table:
        labels = dict(kv.split("=", 1) for kv in r["labels"][1:-1].split(",") if kv)
        series[(r["metric"], r["labels"])] = {k: v.strip('"') for k, v in labels.items()}
    expected = {}
    for (metric, _), labels in series.items():
        total = sum(1 for (m, _) in series if m == metric)
        for k in labels:
            vals = {lab[k] for (m, _), lab in series.items() if m == metric and k in lab}
            have = sum(1 for (m, _), lab in series.items() if m == metric and k in lab)
            expected[(metric, k)] = (total, len(vals), total - have)
    got = {(r.metric, r.label): (r.series, r.distinct_values, r.missing)
           for r in metric_jobs.label_cardinality(spark, sf001).collect()}
    assert got == expected


def test_distinct_users_within_five_percent(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "http_requests.parquet")).to_pylist()
    users, request_ids = {}, {}
    for r in table:
        key = (r["service_name"], r["ts"].strftime("%Y-%m-%d"))
        request_ids.setdefault(key, set()).add(r["request_id"])
        if r["user_id"] is not None:
            users.setdefault(key, set()).add(r["user_id"])
    got = {(r[0], r[1]): r for r in request_jobs.approx_distinct_users(spark, sf001).collect()}
    assert {k: r.requests for k, r in got.items()} == {k: len(v) for k, v in request_ids.items()}
    assert all(abs(r.users - len(users.get(k, ()))) <= 0.05 * len(users.get(k, ())) for k, r in got.items())


def test_approximate_percentiles_keep_their_rank(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "http_requests.parquet")).to_pylist()
    groups = {}
    for r in {r["request_id"]: r for r in table if r["duration_ms"] is not None}.values():
        groups.setdefault((r["service_name"], r["http_route"]), []).append(r["duration_ms"])
    got = {(r.service_name, r.http_route): r for r in request_jobs.approx_latency_percentiles(spark, sf001).collect()}
    assert {k: r.n for k, r in got.items()} == {k: len(v) for k, v in groups.items()}
    for key, durations in groups.items():
        slack = len(durations) / 10_000 + 1
        for q in (50, 95, 99):
            value, rank = got[key][f"p{q}_ms"], q / 100 * len(durations)
            assert sum(d < value for d in durations) - slack <= rank <= sum(d <= value for d in durations) + slack


def test_error_spikes(spark):
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    calm = [(f"calm-{m}", "shop", start + dt.timedelta(minutes=m), 200) for m in range(0, 61, 5)]
    burst = [(f"burst-{i}", "shop", start + dt.timedelta(minutes=61, seconds=i), 500) for i in range(6)]
    few = [(f"few-{i}", "pay", start + dt.timedelta(seconds=i), 500) for i in range(4)]
    again = [(f"again-{i}", "shop", start + dt.timedelta(minutes=62, seconds=i), 500) for i in range(2)]
    df = spark.createDataFrame(calm + burst + burst + few + again, "request_id string, service_name string, ts timestamp, status_code int")
    got = [(r.service_name, r.minute.astimezone(dt.timezone.utc), r.errors, r.mean, r.sd) for r in requests.error_spike_detection(df).collect()]
    assert got == [("shop", start + dt.timedelta(minutes=61), 6, 0.0, 0.0)]
