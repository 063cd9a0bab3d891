"""Request analytics over the measured HTTP requests.

Copies of a request share its request_id, so every job first keeps one row
per request_id. That shuffle is keyed by a high-cardinality ID and is even;
later groupings are small enough for partial (map-side) aggregation, which
also absorbs a caller or service that holds a large share of the rows.
"""

from __future__ import annotations

from decimal import Decimal, ROUND_FLOOR

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bounds of the request-duration histogram in milliseconds, in order; the
# +Inf bucket is the total count.
DURATION_BOUNDS_MS = [5, 10, 25, 50, 75, 100, 250, 500, 1000]
QUANTILES = (0.5, 0.95, 0.99)


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def is_error(status: F.Column) -> F.Column:
    return (status >= 500) & (status <= 599)


def _nearest_rank(q: float) -> F.Column:
    """ceil(q * n)-th smallest duration of the group (SQL percentile_disc)."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY duration_ms)")


def service_health_summary(requests: DataFrame) -> DataFrame:
    """Hourly volume, 5xx share and nearest-rank latency percentiles."""
    reqs = distinct_requests(requests)
    hour = F.date_trunc("hour", "ts").alias("hour")
    return (reqs.groupBy("service_name", hour)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(is_error(F.col("status_code")), 1)).alias("errors"),
                 *[_nearest_rank(q).alias(f"p{int(q * 100)}_ms") for q in QUANTILES])
            .withColumn("error_pct", F.lit(100.0) * F.col("errors") / F.col("requests"))
            .select("service_name", "hour", "requests", "errors", "error_pct",
                    "p50_ms", "p95_ms", "p99_ms"))


def request_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Exact daily nearest-rank percentiles per service and route."""
    reqs = distinct_requests(requests).filter(F.col("duration_ms").isNotNull())
    return (reqs.groupBy("service_name", "http_route",
                         F.date_format("ts", "yyyy-MM-dd").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 *[_nearest_rank(q).alias(f"p{int(q * 100)}_ms") for q in QUANTILES]))


def approx_latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles per service and route over the whole period from a
    mergeable sketch: memory per group is bounded by ``accuracy`` and the rank
    error is at most n / accuracy."""
    reqs = distinct_requests(requests).filter(F.col("duration_ms").isNotNull())
    agg = (reqs.groupBy("service_name", "http_route")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("duration_ms", list(QUANTILES), accuracy).alias("_p")))
    return agg.select("service_name", "http_route", "n",
                      *[F.col("_p")[i].alias(f"p{int(q * 100)}_ms") for i, q in enumerate(QUANTILES)])


def approx_distinct_users(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct callers per service and day, and the
    exact request count. Copies go first: counting distinct requests beside a
    sketch would carry one sketch per request through the shuffle."""
    return (distinct_requests(requests.select("request_id", "service_name", "ts", "user_id")).groupBy("service_name", F.date_format("ts", "yyyy-MM-dd").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("users"),
                 F.count("request_id").alias("requests")))


def top_users(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k callers with the most requests and their share of identified
    traffic. ``orderBy().limit()`` is a distributed top-k."""
    per_user = (distinct_requests(requests).filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("requests")))
    total = per_user.agg(F.sum("requests")).first()[0] or 0
    order = [F.col("requests").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    share = F.col("requests") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "requests", share.alias("share"))


def top_error_routes(requests: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k service routes with the most 5xx responses."""
    reqs = distinct_requests(requests)
    per_route = (reqs.groupBy(F.date_format("ts", "yyyy-MM-dd").alias("day"),
                              "service_name", "http_route")
                 .agg(F.count(F.when(is_error(F.col("status_code")), 1)).alias("errors"),
                      F.count(F.lit(1)).alias("requests"))
                 .filter(F.col("errors") > 0))
    w = Window.partitionBy("day").orderBy(F.col("errors").desc(), F.col("service_name").asc(),
                                          F.col("http_route").asc_nulls_last())
    return (per_route.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "service_name",
                    "http_route", "errors", "requests"))


def error_spike_detection(requests: DataFrame, min_errors: int = 5, sigmas: float = 3.0,
                          history_minutes: int = 60) -> DataFrame:
    """Minutes whose 5xx count exceeds the trailing hour's mean + 3 sd.

    Per-minute counts are aggregated first; the dense minute grid per service
    and the trailing window then run on one row per service-minute, whatever
    the request volume.
    """
    reqs = distinct_requests(requests)
    minute_us = F.floor(F.unix_micros("ts") / F.lit(60_000_000)).cast("bigint")
    per_minute = (reqs.groupBy("service_name", minute_us.alias("m"))
                  .agg(F.count(F.when(is_error(F.col("status_code")), 1)).alias("errors")))
    span = per_minute.groupBy("service_name").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    grid = span.select("service_name", F.explode(F.sequence("lo", "hi")).alias("m"))
    dense = grid.join(per_minute, ["service_name", "m"], "left").withColumn(
        "errors", F.coalesce("errors", F.lit(0)).cast("bigint"))
    w = (Window.partitionBy("service_name").orderBy("m")
         .rowsBetween(-history_minutes, -1))
    n = float(history_minutes)
    mean = F.coalesce(F.sum("errors").over(w), F.lit(0)) / F.lit(n)
    mean_sq = F.coalesce(F.sum(F.col("errors") * F.col("errors")).over(w), F.lit(0)) / F.lit(n)
    stats = (dense.withColumn("mean", mean).withColumn("_msq", mean_sq)
             .withColumn("sd", F.sqrt(F.greatest(F.col("_msq") - F.col("mean") * F.col("mean"),
                                                 F.lit(0.0)))))
    return (stats.filter((F.col("errors") >= min_errors)
                         & (F.col("errors") > F.col("mean") + F.lit(sigmas) * F.col("sd")))
            .select("service_name", F.timestamp_seconds(F.col("m") * 60).alias("minute"),
                    "errors", "mean", "sd"))


def duration_histogram(requests: DataFrame, interval_s: int = 10) -> DataFrame:
    """Cumulative duration histograms per (service, method, status) at every
    export time, every ``interval_s`` seconds from just after the set's first
    request to just after its last.

    Requests are counted per export interval first (map-side partial
    aggregation). Running sums then run over the intervals that have requests
    only, and each cumulative row is repeated for the empty intervals up to the
    next one, so neither a dense grid nor a join is needed.
    """
    reqs = distinct_requests(requests).filter(F.col("duration_ms").isNotNull())
    keys = ["service_name", "http_method", "status_code"]
    step_us = interval_s * 1_000_000
    slot = (F.floor(F.unix_micros("ts") / F.lit(step_us)).cast("bigint") + 1)
    nb = len(DURATION_BOUNDS_MS)
    bucket_counts = [F.count(F.when(F.col("duration_ms") <= b, 1)).alias(f"_b{i}")
                     for i, b in enumerate(DURATION_BOUNDS_MS)]
    per_slot = (reqs.groupBy(*keys, slot.alias("slot"))
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("duration_ms").alias("_s"), *bucket_counts))
    order = Window.partitionBy(*keys).orderBy("slot")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_slot.select(
        *keys, "slot", F.lead("slot").over(order).alias("_next"),
        F.sum("_n").over(running).alias("count"), F.sum("_s").over(running).alias("sum_ms"),
        *[F.sum(f"_b{i}").over(running).alias(f"_c{i}") for i in range(nb)])
    last = F.coalesce(F.col("_next") - 1, F.col("slot"))
    spread = cum.withColumn("_t", F.explode(F.sequence("slot", last)))
    return spread.select(
        *keys, F.timestamp_seconds(F.col("_t") * interval_s).alias("export_ts"),
        F.col("count").cast("bigint").alias("count"), "sum_ms",
        F.array(*[F.col(f"_c{i}").cast("bigint") for i in range(nb)],
                F.col("count").cast("bigint")).alias("buckets"))


def trace_id_ratio_sample(requests: DataFrame, ratio: float = 0.1) -> DataFrame:
    """Requests kept by their trace ID: the low 64 bits of the ID, read as an
    unsigned integer, below floor(ratio * 2^64). All signals of a trace get the
    same decision, and a larger ratio keeps a superset."""
    cut = int((Decimal(repr(ratio)) * (1 << 64)).to_integral_value(ROUND_FLOOR))
    low = F.conv(F.substring("trace_id", 17, 16), 16, 10).cast("decimal(20,0)")
    valid = F.col("trace_id").rlike(r"^[0-9a-fA-F]{32}\z")
    return (distinct_requests(requests).filter(valid)
            .filter(low < F.lit(str(cut)).cast("decimal(20,0)"))
            .select("request_id", "trace_id", "service_name", "ts"))


def request_minute_stats(requests: DataFrame) -> DataFrame:
    """Requests, 5xx errors and mean latency per service and minute of ts."""
    reqs = distinct_requests(requests)
    return (reqs.groupBy("service_name", F.window("ts", "1 minute").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(is_error(F.col("status_code")), 1)).alias("errors"),
                 F.avg("duration_ms").alias("avg_ms")))


def merge_requests(batch: DataFrame, table_path: str) -> int:
    """Merge landed request rows into the request table (partitioned by day).

    A request already stored is skipped, so reloading or re-exporting rows
    never duplicates a request and merging the same rows again changes
    nothing. The anti-join is on (day, request_id); only the days present in the
    batch are read from the stored table. Returns the
    number of requests added.
    """
    from signalyard.sources.store import read_stored, table_exists
    spark = batch.sparkSession
    fresh = distinct_requests(batch).withColumn("day", F.date_format("ts", "yyyy-MM-dd"))
    if table_exists(spark, table_path):
        days = [r.day for r in fresh.select("day").distinct().collect()]
        stored = read_stored(spark, table_path).where(F.col("day").cast("string").isin(days)).select("day", "request_id")
        fresh = fresh.join(stored, ["day", "request_id"], "left_anti")
    fresh = fresh.persist()
    added = fresh.count()
    if added:
        fresh.write.mode("append").partitionBy("day").parquet(table_path)
    fresh.unpersist()
    return added
