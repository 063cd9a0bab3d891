"""Series bookkeeping: resets, missed scrapes, label cardinality,
downsampling and retention.

Consecutive-sample questions need each sample's predecessor in its series. A
plain window over the series would put a series that holds a large share of
all samples into one task, so the predecessor is found per (series, hour)
chunk, and only each chunk's first sample looks back to the previous chunk's
last sample through a small per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.bands import ERROR_RATE_PCT_BANDS, P95_LATENCY_BANDS, band
from signalyard.functions.series import is_counter
from signalyard.operators.dashboard import HEAP_LIMIT, HEAP_USED, error_ratio_by_service, histogram_quantile_by_service
from signalyard.operators.series import samples

CHUNK_US = 3600 * 1_000_000


def distinct_samples(scraped: DataFrame, skip_nan: bool = True) -> DataFrame:
    df = samples(scraped)
    if skip_nan:
        df = df.filter(~F.isnan("value"))
    return df.select("metric", "series", "ts", "value").dropDuplicates(["series", "ts"])


def with_previous(df: DataFrame) -> DataFrame:
    """Add ``prev_ts`` and ``prev_value``: the preceding sample of the series."""
    chunked = df.withColumn("_c", F.floor(F.unix_micros("ts") / F.lit(CHUNK_US)).cast("bigint"))
    w = Window.partitionBy("series", "_c").orderBy("ts")
    local = (chunked.withColumn("prev_ts", F.lag("ts").over(w))
             .withColumn("prev_value", F.lag("value").over(w)))
    last = (chunked.groupBy("series", "_c")
            .agg(F.max_by(F.struct("ts", "value"), "ts").alias("_last")))
    carry = (last.withColumn("_from", F.lag("_last").over(Window.partitionBy("series").orderBy("_c")))
             .select("series", "_c", "_from"))
    firsts = (local.filter(F.col("prev_ts").isNull()).drop("prev_ts", "prev_value")
              .join(carry, ["series", "_c"], "left")
              .select(*[c for c in local.columns if c not in ("prev_ts", "prev_value")],
                      F.col("_from.ts").alias("prev_ts"), F.col("_from.value").alias("prev_value")))
    rest = local.filter(F.col("prev_ts").isNotNull())
    return rest.unionByName(firsts).drop("_c")


def counter_resets(scraped: DataFrame) -> DataFrame:
    """Every counter sample lower than the sample before it in its series."""
    df = with_previous(distinct_samples(scraped.filter(is_counter(F.col("metric")))))
    return (df.filter(F.col("value") < F.col("prev_value"))
            .select("series", "ts", "prev_ts", "prev_value", "value"))


def series_gaps(scraped: DataFrame, max_gap_s: float = 30.0) -> DataFrame:
    """Consecutive samples of a series more than ``max_gap_s`` apart."""
    df = with_previous(distinct_samples(scraped))
    seconds = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    return (df.withColumn("seconds", seconds).filter(F.col("seconds") > F.lit(max_gap_s))
            .select("series", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    "seconds"))


def label_cardinality(scraped: DataFrame) -> DataFrame:
    """Per metric and label: series count, distinct label values, series lacking it."""
    series = samples(scraped).select("metric", "series", "label_map").dropDuplicates(["series"])
    totals = series.groupBy("metric").agg(F.count(F.lit(1)).alias("series"))
    per_label = (series.select("metric", "series", F.explode("label_map").alias("label", "v"))
                 .groupBy("metric", "label")
                 .agg(F.countDistinct("v").alias("distinct_values"),
                      F.count(F.lit(1)).alias("_with")))
    return (per_label.join(totals, "metric")
            .select("metric", "label", "series", "distinct_values",
                    (F.col("series") - F.col("_with")).alias("missing")))


def downsample_samples(scraped: DataFrame, bucket_s: int = 300) -> DataFrame:
    """Per series and epoch-aligned bucket: count, min, max, mean and last."""
    df = distinct_samples(scraped)
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / bucket_s) * bucket_s)
    return (df.groupBy("series", bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min"),
                 F.max("value").alias("max"), F.avg("value").alias("avg"),
                 F.max_by("value", "ts").alias("last")))


def with_run_start(df: DataFrame, starts: Column) -> DataFrame:
    """Add ``run_start``: the time of the last sample of the series, up to this one, for which ``starts`` is true.

    As in ``with_previous``, only what is left open in an hour looks back, through a small table of hours.
    """
    chunked = df.withColumn("_c", F.floor(F.unix_micros("ts") / F.lit(CHUNK_US)).cast("bigint")).withColumn("_start", F.when(starts, F.col("ts")))
    local = chunked.withColumn("run_start", F.max("_start").over(Window.partitionBy("series", "_c").orderBy("ts")))
    before = Window.partitionBy("series").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carried = (chunked.groupBy("series", "_c").agg(F.max("_start").alias("_last"))
               .select("series", "_c", F.max("_last").over(before).alias("_carried")))
    return (local.join(carried, ["series", "_c"]).withColumn("run_start", F.coalesce("run_start", "_carried"))
            .drop("_c", "_start", "_carried"))


def heap_leak_report(scraped: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """How fast each process's heap grows in every run, and how long until it reaches its limit.

    A run has no gap above ``max_gap_s`` and no NaN sample inside. The slope is
    the least-squares slope over the time since the run's start.
    """
    heap = (samples(scraped.where(F.col("metric").isin(HEAP_USED, HEAP_LIMIT))).drop("series").withColumnRenamed("series_labels", "series")
            .select("metric", "series", "ts", "value"))
    used = with_previous(heap.where(F.col("metric") == HEAP_USED).drop("metric").dropDuplicates(["series", "ts"])).where(~F.isnan("value"))
    pause = F.unix_micros("ts") - F.unix_micros("prev_ts") > max_gap_s * 1_000_000
    starts = F.col("prev_ts").isNull() | F.isnan("prev_value") | pause
    in_runs = with_run_start(used, starts)
    runs = (in_runs.withColumn("seconds", (F.unix_micros("ts") - F.unix_micros("run_start")) / 1e6).groupBy("series", "run_start")
            .agg(F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("samples"), F.max_by("value", "ts").alias("last_bytes"),
                 F.regr_slope("value", "seconds").alias("slope")).where("samples > 1"))
    # A limit sample belongs to the last run that started before it, if that was still going.
    limits = heap.where((F.col("metric") == HEAP_LIMIT) & ~F.isnan("value")).select("series", "ts", "value", F.lit(False).alias("starts"))
    heads = in_runs.where(F.col("ts") == F.col("run_start")).select("series", "ts", F.lit(None).cast("double").alias("value"), F.lit(True).alias("starts"))
    limits = (with_run_start(heads.union(limits), F.col("starts")).where("not starts")
              .join(runs.select("series", "run_start", "run_end"), ["series", "run_start"]).where("ts <= run_end")
              .groupBy("series", "run_start").agg(F.max_by("value", "ts").alias("limit_bytes")))
    left = F.col("limit_bytes") - F.col("last_bytes")
    return runs.join(limits, ["series", "run_start"], "left").select(
        "series", "run_start", "run_end", "samples", "last_bytes", "slope", "limit_bytes",
        F.when(left <= 0, F.lit(0.0)).when(F.col("slope") > 0, left / F.col("slope")).alias("seconds_to_limit"))


def stretches(states: DataFrame, step_s: int) -> DataFrame:
    """Longest stretches of consecutive steps in one state.

    ``states`` has ``series``, ``state``, ``ts`` and ``value``. Returns series,
    state, from_ts, to_ts (the last step's end), steps and the highest value.
    """
    # Steps in another state leave a gap among those of this one.
    keyed = states.withColumn("series", F.struct("series", "state"))
    starts = F.coalesce(F.unix_micros("ts") - F.unix_micros("prev_ts") > step_s * 1_000_000, F.lit(True))
    return (with_run_start(with_previous(keyed), starts).groupBy("series", "run_start")
            .agg(F.max("ts").alias("last"), F.count(F.lit(1)).alias("steps"), F.max("value").alias("worst"))
            .select("series.series", "series.state", F.col("run_start").alias("from_ts"),
                    (F.col("last") + F.expr(f"interval {step_s} seconds")).alias("to_ts"), "steps", "worst"))


def service_status_history(scraped: DataFrame, step_s: int = 60) -> DataFrame:
    """When and for how long each service's error rate and p95 latency stayed green, yellow or red."""
    error_rate = error_ratio_by_service(scraped, step_s=step_s).withColumn("value", F.col("value") * 100)
    latency = histogram_quantile_by_service(scraped, step_s=step_s, qs=(0.95,))
    upper = F.col("value") * (1 + 1e-9)  # a value at a bound, but for rounding, takes the upper band
    panels = [values.where(F.col("value").isNotNull() & ~F.isnan("value"))
              .select(F.struct("exported_job", F.lit(name).alias("panel")).alias("series"), band(upper, bands).alias("state"),
                      F.col("eval_ts").alias("ts"), "value")
              for name, values, bands in (("error_rate_pct", error_rate, ERROR_RATE_PCT_BANDS), ("p95_latency", latency, P95_LATENCY_BANDS))]
    return stretches(panels[0].union(panels[1]), step_s).select(
        "series.exported_job", "series.panel", "from_ts", "to_ts", F.col("state").alias("band"), "steps", "worst")


def retain_samples(scraped: DataFrame, now: str, days: int = 15) -> DataFrame:
    """Distinct samples no older than ``days`` before ``now`` (NaN kept)."""
    cut = F.to_timestamp(F.lit(now)) - F.expr(f"INTERVAL {days} DAYS")
    kept = scraped.filter((F.col("ts") >= cut) & (F.col("ts") <= F.to_timestamp(F.lit(now))))
    return distinct_samples(kept, skip_nan=False).select("series", "ts", "value")
