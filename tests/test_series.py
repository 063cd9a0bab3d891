"""Counter rates, as-of lookups and histogram quantiles: worked cases and a
sample-by-sample reference over a whole table."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalyard.functions.bands import ERROR_RATE_PCT_BANDS, band
from signalyard.functions.series import full_match, is_5xx
from signalyard.operators import series
from signalyard.plans import dashboard_jobs

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
START, END = "2026-02-01T00:00:00Z", "2026-02-01T00:01:00Z"


def _samples(spark, points):
    rows = [("m_count", '{a="1"}', T0 + dt.timedelta(seconds=s), float(v)) for s, v in points]
    return series.samples(spark.createDataFrame(rows, "metric string, labels string, "
                                                      "ts timestamp, value double"))


RATE_CASES = [
    ([(15, 100), (30, 115), (45, 130), (60, 145)], 1.0),
    ([(15, 100), (30, 115), (45, 5), (60, 20)], 0.777778),
    ([(15, 2), (30, 17), (45, 32), (60, 47)], 0.783333),
    ([(45, 100), (60, 115)], 0.375),
    ([(15, 9), (60, 9)], 0.0),
    ([(60, 7)], None),
    ([(0, 0), (60, 60)], None),
]


@pytest.mark.parametrize("points,expected", RATE_CASES)
def test_rate_cases(spark, points, expected):
    df = series.counter_rate(_samples(spark, points), START, END, 60, 60)
    rows = [r.rate for r in df.filter(F.col("eval_ts") == F.to_timestamp(F.lit(END))).collect()]
    if expected is None:
        assert rows == []
    else:
        assert rows and abs(rows[0] - expected) < 1e-6


def test_quantiles(spark):
    rows = [("svc", T0, le, v) for le, v in
            [("50", 20.0), ("100", 50.0), ("250", 90.0), ("500", 98.0), ("+Inf", 100.0)]]
    rows += [("zero", T0, le, 0.0) for le in ["50", "+Inf"]]
    df = spark.createDataFrame(rows, "exported_job string, eval_ts timestamp, le string, value double")
    got = {(r.exported_job, r.q): r.value for r in
           series.histogram_quantiles(df, ["exported_job"], [0.1, 0.5, 0.95, 0.99]).collect()}
    assert got[("svc", 0.1)] == pytest.approx(25.0)
    assert got[("svc", 0.5)] == pytest.approx(100.0)
    assert got[("svc", 0.95)] == pytest.approx(406.25)
    assert got[("svc", 0.99)] == pytest.approx(500.0)
    assert math.isnan(got[("zero", 0.5)])


def test_bands_and_matching(spark):
    df = spark.createDataFrame([(4.99, "500"), (5.0, "1500"), (15.0, "5000"), (float("nan"), "503")],
                               "v double, s string")
    got = df.select(band(F.col("v"), ERROR_RATE_PCT_BANDS).alias("b"),
                    is_5xx(F.col("s")).alias("five"), full_match(F.col("s"), "5..").alias("m")).collect()
    assert [r.b for r in got] == ["green", "yellow", "red", None]
    assert [r.five for r in got] == [True, False, False, True]
    assert [r.m for r in got] == [True, False, False, True]


def reference_rates(table, start_s, end_s, step, rng):
    """Rate of every counter series at every step, sample by sample."""
    by_series = {}
    for r in table:
        if not r["metric"].endswith(("_count", "_sum", "_bucket", "_total")) or math.isnan(r["value"]):
            continue
        key = r["metric"] + r["labels"]
        by_series.setdefault(key, {})[int(r["ts"].timestamp() * 1e6)] = r["value"]
    out = {}
    for key, pts in by_series.items():
        items = sorted(pts.items())
        times = [t for t, _ in items]
        lo_k = max(0, math.ceil((times[0] / 1e6 - start_s) / step))
        hi_k = min((end_s - start_s) // step, math.ceil((times[-1] / 1e6 + rng - start_s) / step))
        for k in range(lo_k, hi_k + 1):
            t = (start_s + k * step) * 1_000_000
            win = [(ts, v) for ts, v in items if t - rng * 1e6 < ts <= t]
            if len(win) < 2:
                continue
            first, last = win[0][1], win[-1][1]
            delta = last - first + sum(win[i - 1][1] for i in range(1, len(win)) if win[i][1] < win[i - 1][1])
            span = (win[-1][0] - win[0][0]) / 1e6
            avg = span / (len(win) - 1)
            left = (win[0][0] - (t - rng * 1e6)) / 1e6
            right = (t - win[-1][0]) / 1e6
            left = avg / 2 if left >= 1.1 * avg else left
            right = avg / 2 if right >= 1.1 * avg else right
            if delta > 0 and first >= 0:
                left = min(left, span * first / delta)
            out[(key, t)] = delta * (span + left + right) / span / rng
    return out


def test_counter_rate_matches_reference(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "scraped_samples.parquet")).to_pylist()
    start_s = int(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp())
    end_s = int(dt.datetime(2026, 2, 22, tzinfo=dt.timezone.utc).timestamp())
    expected = reference_rates(table, start_s, end_s, 60, 60)
    got = {(r.series, int(r.eval_ts.timestamp() * 1e6)): r.rate
           for r in dashboard_jobs.counter_rate(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    assert all(v >= 0 for v in got.values())


def test_instant_vector_matches_reference(spark, sf001):
    table = [r for r in pq.read_table(os.path.join(sf001, "scraped_samples.parquet")).to_pylist()
             if r["metric"] == "otel_v8js_memory_heap_used_bytes"]
    start_s = int(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp())
    expected = {}
    steps = set()
    for r in table:
        ts = r["ts"].timestamp()
        k0 = math.ceil((ts - start_s) / 60)
        for k in range(k0, k0 + 6):
            t = start_s + k * 60
            if t - 300 < ts <= t:
                steps.add((r["metric"] + r["labels"], t))
    for key, t in steps:
        cands = [r for r in table if r["metric"] + r["labels"] == key and t - 300 < r["ts"].timestamp() <= t]
        newest = max(cands, key=lambda r: r["ts"])
        if not math.isnan(newest["value"]):
            expected[(key, t)] = newest["value"]
    got = {(r.series, int(r.eval_ts.timestamp())): r.value
           for r in dashboard_jobs.instant_vector(spark, sf001).collect()}
    assert got == expected


def test_latency_percentiles_rise_with_q(spark, sf001):
    rows = dashboard_jobs.latency_percentiles(spark, sf001).collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r.eval_ts, {})[r.series] = r.value
    for vals in by_step.values():
        if len(vals) == 3 and not any(math.isnan(v) for v in vals.values()):
            assert vals["p50 (median)"] <= vals["p95"] <= vals["p99"]


def test_union_and_last_value(spark):
    a = spark.createDataFrame([(T0, 1.0), (T0 + dt.timedelta(minutes=1), float("nan"))],
                              "eval_ts timestamp, value double")
    b = spark.createDataFrame([(T0, 2.0)], "eval_ts timestamp, value double")
    u = series.union_series({"p50": a, "p99": b})
    last = {r.series: r.value for r in series.last_not_null(u, ["series"]).collect()}
    assert last == {"p50": 1.0, "p99": 2.0}


def test_duration_histogram_counts(spark):
    from signalyard.operators.requests import duration_histogram
    # Requests made up for the test: two copies of request 1, one null duration.
    rows = [(1, 0.5, 4.0), (1, 0.5, 4.0), (2, 12.0, 30.0), (3, 25.0, None), (4, 31.0, 2000.0)]
    df = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=s), "svc", "GET", 200, d) for i, s, d in rows],
        "request_id long, ts timestamp, service_name string, http_method string, "
        "status_code int, duration_ms double")
    got = [(int((r.export_ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()), r["count"], r.sum_ms, r.buckets)
           for r in duration_histogram(df).orderBy("export_ts").collect()]
    assert got == [
        (10, 1, 4.0, [1, 1, 1, 1, 1, 1, 1, 1, 1, 1]),
        (20, 2, 34.0, [1, 1, 1, 2, 2, 2, 2, 2, 2, 2]),
        (30, 2, 34.0, [1, 1, 1, 2, 2, 2, 2, 2, 2, 2]),
        (40, 3, 2034.0, [1, 1, 1, 2, 2, 2, 2, 2, 2, 3])]
