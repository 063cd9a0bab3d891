"""Dashboard panels over counters that rise evenly, so every rate is known."""

from __future__ import annotations

import datetime as dt

import pytest

from signalyard.operators import dashboard, series

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
WINDOW = {"start": "2026-02-01T00:00:00Z", "end": "2026-02-01T00:05:00Z"}
STEPS = [60, 120, 180, 240, 300]
P95 = 100 + 400 * 0.45 / 0.46  # between the bounds 100 and 500, which hold 0.50 and 0.96 of the requests


@pytest.fixture(scope="module")
def scraped(spark):
    rows = []

    def add(metric, labels, seconds, value):
        rows.append((metric, labels, T0 + dt.timedelta(seconds=seconds), float(value)))

    counters = [(dashboard.REQUEST_COUNT, f'{{exported_job="{job}",http_status_code="{status}"}}', rate)
                for job, status, rate in [("shop", "200", 0.9), ("shop", "500", 0.1), ("pay", "200", 2.0)]]
    counters += [(dashboard.REQUEST_BUCKET, f'{{exported_job="shop",le="{le}"}}', rate)
                 for le, rate in [("100", 0.5), ("500", 0.96), ("+Inf", 1.0)]]
    for metric, labels, rate in counters:
        for seconds in range(0, 301, 15):
            add(metric, labels, seconds, 1000 + rate * seconds)
    shop = '{exported_job="shop"}'
    for metric, value in [(dashboard.LOOP_P50, 0.004), (dashboard.LOOP_P99, 0.012)]:
        add(metric, shop, 0, value)
        add(metric, shop, 240, float("nan"))  # the series went away
    for space, used in [("new", 10), ("old", 20)]:
        add(dashboard.HEAP_USED, f'{{exported_job="shop",space="{space}"}}', 0, used)
    add(dashboard.HEAP_LIMIT, shop, 0, 100)
    return spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double").repartition(3)


def panel(df) -> dict[tuple, float]:
    """Value by the other columns; times as seconds after T0."""
    found = {}
    for r in df.collect():
        key = tuple(int((v.astimezone(dt.timezone.utc) - T0).total_seconds()) if isinstance(v, dt.datetime) else v
                    for c, v in r.asDict().items() if c != "value")
        assert key not in found
        found[key] = r["value"]
    return found


def test_request_panels(scraped):
    assert panel(dashboard.requests_per_sec(scraped, "shop", **WINDOW)) == pytest.approx({(t,): 1.0 for t in STEPS})
    assert panel(dashboard.error_rate_pct(scraped, "shop", **WINDOW)) == pytest.approx({(t,): 10.0 for t in STEPS})
    assert panel(dashboard.error_5xx_rate(scraped, "shop", **WINDOW)) == pytest.approx({(t,): 0.1 for t in STEPS})
    assert panel(dashboard.throughput_by_status(scraped, "shop", **WINDOW)) == pytest.approx(
        {(f"HTTP {s}", t): v for s, v in [("200", 0.9), ("500", 0.1)] for t in STEPS})
    # A service without 5xx series has no error ratio.
    assert panel(dashboard.error_rate_pct(scraped, "pay", **WINDOW)) == {}
    assert panel(dashboard.error_ratio_by_service(scraped, **WINDOW)) == pytest.approx({("shop", t): 0.1 for t in STEPS})
    assert panel(dashboard.rank_series(scraped, **WINDOW)) == pytest.approx(
        {(t, *service): v for service, v in [(("pay", 1), 2.0), (("shop", 2), 1.0)] for t in STEPS})


def test_latency_panels(scraped):
    assert panel(dashboard.p95_latency(scraped, "shop", **WINDOW)) == pytest.approx({(t,): P95 for t in STEPS})
    named = {"p50 (median)": 100.0, "p95": P95, "p99": 500.0}
    assert panel(dashboard.latency_percentiles(scraped, "shop", **WINDOW)) == pytest.approx(
        {(name, t): v for name, v in named.items() for t in STEPS})
    assert panel(dashboard.histogram_quantile_by_service(scraped, **WINDOW)) == pytest.approx(
        {("shop", t, q): v for q, v in zip((0.5, 0.95, 0.99), named.values()) for t in STEPS})


def test_gauge_panels(scraped):
    shop, before_end = '{exported_job="shop"}', [0, 60, 120, 180]
    assert panel(dashboard.event_loop_p99(scraped, **WINDOW)) == pytest.approx({(shop, t): 12.0 for t in before_end})
    assert panel(dashboard.event_loop_delay(scraped, **WINDOW)) == pytest.approx(
        {(name, shop, t): v for name, v in [("p50", 4.0), ("p99", 12.0)] for t in before_end})
    assert panel(dashboard.heap_used_vs_limit(scraped, "shop", **WINDOW)) == {
        (name, t): v for name, v in [("Heap Used", 30.0), ("Heap Limit", 100.0)] for t in [*before_end, 240]}


def test_stat_panels(scraped):
    got = {r.panel: (r.series, round(r.value, 6), r.band) for r in dashboard.stat_panels(scraped, "shop", **WINDOW).collect()}
    assert got == {"requests_per_sec": ("", 1.0, "green"), "error_rate_pct": ("", 10.0, "yellow"),
                   "p95_latency": ("", round(P95, 6), "yellow"), "event_loop_p99": ('{exported_job="shop"}', 12.0, "yellow")}


def test_range_vector(scraped):
    gauge = series.samples(scraped.where(f"metric = '{dashboard.LOOP_P99}'"))
    got = series.range_vector(gauge, **WINDOW, range_s=120)
    assert panel(got) == {(dashboard.LOOP_P99 + '{exported_job="shop"}', t, 0): 0.012 for t in (0, 60)}
