"""Service-health dashboard panels over scraped samples.

Each panel is one Catalyst plan: a pushed-down metric and time filter, the
step-expanded rate or as-of lookup, and a grouped sum. Request counts and
latency buckets are the client-side ``otel_http_client_duration_milliseconds``
histogram; ``exported_job`` names the service.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.bands import (
    ERROR_RATE_PCT_BANDS, EVENT_LOOP_P99_BANDS, P95_LATENCY_BANDS,
    REQUESTS_PER_SEC_BANDS, band)
from signalyard.functions.series import is_5xx, label, render_labels
from signalyard.operators.series import (
    DEFAULT_END, DEFAULT_START, US, counter_rate, histogram_quantiles,
    instant_vector, prefilter_label, samples)

REQUEST_COUNT = "otel_http_client_duration_milliseconds_count"
REQUEST_BUCKET = "otel_http_client_duration_milliseconds_bucket"
LOOP_P50 = "otel_nodejs_eventloop_delay_p50_seconds"
LOOP_P99 = "otel_nodejs_eventloop_delay_p99_seconds"
HEAP_USED = "otel_v8js_memory_heap_used_bytes"
HEAP_LIMIT = "otel_v8js_memory_heap_limit_bytes"
DEFAULT_SERVICE = "storefront-api"
PERCENTILE_NAMES = {0.5: "p50 (median)", 0.95: "p95", 0.99: "p99"}


def _in_time(df: DataFrame, start: str, end: str, lookback_s: int) -> DataFrame:
    """Keep samples that can reach a step in [start, end]; pushed to the scan."""
    lo = F.to_timestamp(F.lit(start)) - F.expr(f"INTERVAL {lookback_s} SECONDS")
    return df.filter((F.col("ts") > lo) & (F.col("ts") <= F.to_timestamp(F.lit(end))))


def _metric_samples(scraped: DataFrame, metrics: Sequence[str], start: str, end: str,
                    lookback_s: int, service: str | None = None) -> DataFrame:
    df = _in_time(scraped.filter(F.col("metric").isin(*metrics)), start, end, lookback_s)
    if service is not None:
        df = prefilter_label(df, "exported_job", service)
    df = samples(df).withColumn("exported_job", label(F.col("label_map"), "exported_job"))
    if service is not None:
        df = df.filter(F.col("exported_job") == F.lit(service))
    return (df.withColumn("status", label(F.col("label_map"), "http_status_code"))
            .withColumn("le", label(F.col("label_map"), "le")))


def request_rates(scraped: DataFrame, service: str | None, start: str, end: str,
                  step_s: int, range_s: int = 60) -> DataFrame:
    """Per-series rates of the request counter, with exported_job and status."""
    df = _metric_samples(scraped, [REQUEST_COUNT], start, end, range_s, service)
    return counter_rate(df, start, end, step_s, range_s, keep=["exported_job", "status"])


def requests_per_sec(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                     start: str = DEFAULT_START, end: str = DEFAULT_END,
                     step_s: int = 60) -> DataFrame:
    rates = request_rates(scraped, service, start, end, step_s)
    return rates.groupBy("eval_ts").agg(F.sum("rate").alias("value"))


def _ratio(e: F.Column, t: F.Column, scale: float) -> F.Column:
    return F.when(t == 0, F.lit(float("nan"))).otherwise(F.lit(scale) * e / t)


def error_rate_pct(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                   start: str = DEFAULT_START, end: str = DEFAULT_END,
                   step_s: int = 60) -> DataFrame:
    """100 x 5xx rate / total rate; no row where no 5xx series has a rate."""
    rates = request_rates(scraped, service, start, end, step_s)
    five = is_5xx(F.col("status"))
    agg = rates.groupBy("eval_ts").agg(
        F.sum("rate").alias("t"), F.sum(F.when(five, F.col("rate"))).alias("e"),
        F.count(F.when(five, 1)).alias("n5"))
    return agg.filter(F.col("n5") > 0).select(
        "eval_ts", _ratio(F.col("e"), F.col("t"), 100.0).alias("value"))


def error_5xx_rate(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                   start: str = DEFAULT_START, end: str = DEFAULT_END,
                   step_s: int = 60) -> DataFrame:
    df = _metric_samples(scraped, [REQUEST_COUNT], start, end, 60, service)
    rates = counter_rate(df.filter(is_5xx(F.col("status"))), start, end, step_s, 60)
    return rates.groupBy("eval_ts").agg(F.sum("rate").alias("value"))


def throughput_by_status(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                         start: str = DEFAULT_START, end: str = DEFAULT_END,
                         step_s: int = 60) -> DataFrame:
    """Request rate split by status code, legend ``HTTP <code>``."""
    rates = request_rates(scraped, service, start, end, step_s)
    return (rates.groupBy("eval_ts", "status").agg(F.sum("rate").alias("value"))
            .select(F.concat(F.lit("HTTP "), F.col("status")).alias("series"),
                    "eval_ts", "value"))


def bucket_rates(scraped: DataFrame, service: str | None, start: str, end: str,
                 step_s: int, range_s: int = 300) -> DataFrame:
    """Latency bucket rates summed by (exported_job, le) at each step."""
    df = _metric_samples(scraped, [REQUEST_BUCKET], start, end, range_s, service)
    rates = counter_rate(df, start, end, step_s, range_s, keep=["exported_job", "le"])
    return rates.groupBy("exported_job", "le", "eval_ts").agg(F.sum("rate").alias("value"))


def latency_quantiles(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                      qs: Sequence[float] = (0.5, 0.95, 0.99),
                      start: str = DEFAULT_START, end: str = DEFAULT_END,
                      step_s: int = 60) -> DataFrame:
    """Quantiles of one service's five-minute bucket rates (exported_job, eval_ts, q, value)."""
    return histogram_quantiles(bucket_rates(scraped, service, start, end, step_s),
                               ["exported_job"], qs)


def p95_latency(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                start: str = DEFAULT_START, end: str = DEFAULT_END,
                step_s: int = 60) -> DataFrame:
    return latency_quantiles(scraped, service, (0.95,), start, end, step_s).select(
        "eval_ts", "value")


def latency_percentiles(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                        start: str = DEFAULT_START, end: str = DEFAULT_END,
                        step_s: int = 60) -> DataFrame:
    names = F.create_map(*[x for q, n in PERCENTILE_NAMES.items() for x in (F.lit(q), F.lit(n))])
    qs = list(PERCENTILE_NAMES)
    return latency_quantiles(scraped, service, qs, start, end, step_s).select(
        F.element_at(names, F.col("q")).alias("series"), "eval_ts", "value")


def histogram_quantile_by_service(scraped: DataFrame, start: str = DEFAULT_START,
                                  end: str = DEFAULT_END, step_s: int = 60,
                                  qs: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    return histogram_quantiles(bucket_rates(scraped, None, start, end, step_s),
                               ["exported_job"], qs)


def _gauges(scraped: DataFrame, metrics: Sequence[str], start: str, end: str, step_s: int,
            service: str | None = None) -> DataFrame:
    df = _metric_samples(scraped, metrics, start, end, 300, service)
    return instant_vector(df, start, end, step_s, 300,
                          keep=["metric", "series_labels", "exported_job"])


def event_loop_p99(scraped: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   step_s: int = 60) -> DataFrame:
    """Latest p99 event-loop delay of every series, in ms."""
    v = _gauges(scraped, [LOOP_P99], start, end, step_s)
    return v.select(F.col("series_labels").alias("series"), "eval_ts",
                    (F.col("value") * 1000).alias("value"))


def event_loop_delay(scraped: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                     step_s: int = 60) -> DataFrame:
    v = _gauges(scraped, [LOOP_P50, LOOP_P99], start, end, step_s)
    legend = F.when(F.col("metric") == LOOP_P50, F.lit("p50")).otherwise(F.lit("p99"))
    return v.select(legend.alias("legend"), F.col("series_labels").alias("series"),
                    "eval_ts", (F.col("value") * 1000).alias("value"))


def heap_used_vs_limit(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                       start: str = DEFAULT_START, end: str = DEFAULT_END,
                       step_s: int = 60) -> DataFrame:
    v = _gauges(scraped, [HEAP_USED, HEAP_LIMIT], start, end, step_s, service)
    name = F.when(F.col("metric") == HEAP_USED, F.lit("Heap Used")).otherwise(F.lit("Heap Limit"))
    return (v.groupBy(name.alias("series"), "eval_ts").agg(F.sum("value").alias("value")))


def error_ratio_by_service(scraped: DataFrame, start: str = DEFAULT_START,
                           end: str = DEFAULT_END, step_s: int = 60) -> DataFrame:
    """5xx rate / total rate per service, matched on (service, step)."""
    rates = request_rates(scraped, None, start, end, step_s)
    five = is_5xx(F.col("status"))
    agg = rates.groupBy("exported_job", "eval_ts").agg(
        F.sum("rate").alias("t"), F.sum(F.when(five, F.col("rate"))).alias("e"),
        F.count(F.when(five, 1)).alias("n5"))
    return agg.filter(F.col("n5") > 0).select(
        "exported_job", "eval_ts", _ratio(F.col("e"), F.col("t"), 1.0).alias("value"))


def rank_series(scraped: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                step_s: int = 60) -> DataFrame:
    """Services ranked by request rate at each step, highest first, NaN last."""
    per_service = (request_rates(scraped, None, start, end, step_s)
                   .groupBy("eval_ts", "exported_job").agg(F.sum("rate").alias("value")))
    order = Window.partitionBy("eval_ts").orderBy(
        F.isnan("value").asc(), F.col("value").desc(), F.col("exported_job").asc())
    return per_service.select("eval_ts", "exported_job", "value",
                              F.row_number().over(order).cast("int").alias("rank"))


def _last_value(panel: str, df: DataFrame, series: F.Column, bands) -> DataFrame:
    valid = df.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    last = (valid.groupBy(series.alias("series"))
            .agg(F.max_by(F.struct("eval_ts", "value"), "eval_ts").alias("_l")))
    return last.select(F.lit(panel).alias("panel"), "series",
                       F.col("_l.eval_ts").alias("eval_ts"), F.col("_l.value").alias("value"),
                       band(F.col("_l.value"), bands).alias("band"))


def stat_panels(scraped: DataFrame, service: str = DEFAULT_SERVICE,
                start: str = DEFAULT_START, end: str = DEFAULT_END,
                step_s: int = 60) -> DataFrame:
    """Last non-null value of each stat panel's series and its colour band."""
    parts = [
        _last_value("requests_per_sec", requests_per_sec(scraped, service, start, end, step_s),
                    F.lit(""), REQUESTS_PER_SEC_BANDS),
        _last_value("error_rate_pct", error_rate_pct(scraped, service, start, end, step_s),
                    F.lit(""), ERROR_RATE_PCT_BANDS),
        _last_value("p95_latency", p95_latency(scraped, service, start, end, step_s),
                    F.lit(""), P95_LATENCY_BANDS),
        _last_value("event_loop_p99", event_loop_p99(scraped, start, end, step_s),
                    F.col("series"), EVENT_LOOP_P99_BANDS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
