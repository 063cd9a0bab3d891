"""Metric-series operators: selection, counter rates, as-of and range lookups,
aggregation across series and histogram quantiles.

Range and as-of lookups are written as step expansion plus equi-grouping:
every sample is assigned to the evaluation steps whose window holds it
(range / step of them), and one ``groupBy(series, eval_ts)`` finishes the job.
No sort per series is needed, so a series that holds a large share of the
samples still spreads over many (series, step) groups, and each group holds
only the samples of one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.series import (
    full_match, is_counter, label, labels_map, render_labels)

US = 1_000_000
DEFAULT_START = "2026-02-01T00:00:00Z"
DEFAULT_END = "2026-02-22T00:00:00Z"


def _ts_us(text: str) -> F.Column:
    return F.unix_micros(F.to_timestamp(F.lit(text)))


def samples(scraped: DataFrame) -> DataFrame:
    """Add ``label_map`` and canonical ``series`` text to scraped samples."""
    m = labels_map(F.col("labels"))
    return (scraped.withColumn("label_map", m)
            .withColumn("series_labels", render_labels(F.col("label_map")))
            .withColumn("series", F.concat(F.col("metric"), F.col("series_labels"))))


def prefilter_label(df: DataFrame, name: str, value: str) -> DataFrame:
    """Cheap text filter on the raw label string before parsing it."""
    return df.filter(F.col("labels").contains(f'{name}="{value}"'))


def select_series(scraped: DataFrame, metric: str, eq: dict[str, str] | None = None) -> DataFrame:
    """Samples of ``metric`` whose labels equal the given values (a missing
    label equals ''). Distinct (series, ts) once; NaN samples kept."""
    df = scraped.filter(F.col("metric") == F.lit(metric))
    for k, v in (eq or {}).items():
        if v != "":
            df = prefilter_label(df, k, v)
    df = samples(df)
    for k, v in (eq or {}).items():
        df = df.filter(label(F.col("label_map"), k) == F.lit(v))
    return df.select("series", "ts", "value").dropDuplicates(["series", "ts"])


def select_series_regex(scraped: DataFrame, metric: str, label_name: str,
                        pattern: str) -> DataFrame:
    """Samples of ``metric`` whose label value fully matches ``pattern``."""
    df = samples(scraped.filter(F.col("metric") == F.lit(metric)))
    df = df.filter(full_match(label(F.col("label_map"), label_name), pattern))
    return df.select("series", "ts", "value").dropDuplicates(["series", "ts"])


def steps_covering(df: DataFrame, ts_col: str, start: str, end: str, step_s: int,
                   range_s: int) -> DataFrame:
    """One row per input row and evaluation step t = start + k*step in
    [start, end] with t - range < ts <= t, as column ``eval_ts``."""
    step = step_s * US
    rng = range_s * US
    start_us = _ts_us(start)
    k_max = F.floor((_ts_us(end) - start_us) / F.lit(step))
    d = F.unix_micros(F.col(ts_col)) - start_us
    k_lo = F.greatest(F.ceil(d / F.lit(step)), F.lit(0)).cast("bigint")
    k_hi = F.least(F.floor((d + F.lit(rng - 1)) / F.lit(step)), k_max).cast("bigint")
    with_k = df.withColumn("_klo", k_lo).withColumn("_khi", k_hi).filter(F.col("_klo") <= F.col("_khi"))
    out = with_k.withColumn("_k", F.explode(F.sequence("_klo", "_khi")))
    return (out.withColumn("eval_ts", F.timestamp_micros(start_us + F.col("_k") * F.lit(step)))
            .drop("_klo", "_khi", "_k"))


def _rate_sql(range_s: int) -> str:
    """Extrapolated per-second increase from the sorted points ``s`` of one
    (series, step) group; ``t`` is the step in microseconds."""
    r_us = range_s * US
    n = "size(s)"
    first, last = "s[0].v", f"s[{n} - 1].v"
    tf, tl = "s[0].t", f"s[{n} - 1].t"
    resets = (f"aggregate(sequence(1, {n} - 1), 0D, (acc, i) -> "
              f"acc + IF(s[i].v < s[i - 1].v, s[i - 1].v, 0D))")
    delta = f"({last} - {first} + {resets})"
    span = f"(({tl} - {tf}) / 1e6)"
    avg = f"({span} / ({n} - 1))"
    left0 = f"(({tf} - (t - {r_us})) / 1e6)"
    right0 = f"((t - {tl}) / 1e6)"
    left1 = f"IF({left0} >= 1.1 * {avg}, {avg} / 2, {left0})"
    right1 = f"IF({right0} >= 1.1 * {avg}, {avg} / 2, {right0})"
    left2 = (f"IF({delta} > 0 AND {first} >= 0, least({left1}, {span} * {first} / {delta}), "
             f"{left1})")
    return f"({delta} * ({span} + {left2} + {right1}) / {span} / {float(range_s)})"


def counter_rate(samples_df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                 step_s: int = 60, range_s: int = 60,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Per-second rate of every counter series at every evaluation step.

    Input: ``samples()`` rows. For each series and step t the samples in
    (t - range, t] give: delta = last - first plus the previous value at every
    decrease (a reset); the rate is delta extrapolated towards the range edges
    (a gap of 1.1 average intervals or more counts as half an interval, and the
    start is capped where the counter would reach zero) divided by the range.
    Fewer than two samples give no row. ``keep`` columns (functions of the
    series, such as label values) are carried through.
    """
    pts = (samples_df
           .filter(is_counter(F.col("metric")) & ~F.isnan("value"))
           .select("series", *keep, "ts", "value"))
    expanded = steps_covering(pts, "ts", start, end, step_s, range_s)
    grouped = (expanded.groupBy("series", *keep, "eval_ts")
               .agg(F.array_sort(F.collect_set(F.struct(
                   F.unix_micros("ts").alias("t"), F.col("value").alias("v")))).alias("s")))
    rated = (grouped.filter(F.size("s") >= 2)
             .withColumn("t", F.unix_micros("eval_ts"))
             .filter(F.expr(f"s[size(s) - 1].t > s[0].t"))
             .withColumn("rate", F.expr(_rate_sql(range_s))))
    return rated.select("series", *keep, "eval_ts", "rate")


def instant_vector(samples_df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   step_s: int = 60, lookback_s: int = 300,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Newest sample of every series at every step within (t - lookback, t].

    A NaN newest sample is a staleness marker: the series has no value there.
    Columns: series, keep..., eval_ts, sample_ts, value.
    """
    pts = samples_df.select("series", *keep, "ts", "value")
    expanded = steps_covering(pts, "ts", start, end, step_s, lookback_s)
    newest = (expanded.groupBy("series", *keep, "eval_ts")
              .agg(F.max_by(F.struct("ts", "value"), "ts").alias("_n")))
    return (newest.filter(~F.isnan("_n.value"))
            .select("series", *keep, "eval_ts", F.col("_n.ts").alias("sample_ts"),
                    F.col("_n.value").alias("value")))


def range_vector(samples_df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                 step_s: int = 60, range_s: int = 60) -> DataFrame:
    """Every distinct non-NaN sample of each series paired with each step t
    whose range (t - range, t] holds it."""
    pts = (samples_df.filter(~F.isnan("value")).select("series", "ts", "value")
           .dropDuplicates(["series", "ts"]))
    return steps_covering(pts, "ts", start, end, step_s, range_s).select(
        "series", "eval_ts", "ts", "value")


MONOTONE_BUCKETS_SQL = ("transform(b, (x, i) -> struct(x.le AS le, "
                        "array_max(transform(slice(b, 1, i + 1), y -> y.v)) AS v))")


def quantile_sql(q: str, m: str = "m") -> str:
    """Quantile ``q`` of cumulative buckets ``m`` (array of struct(le, v),
    sorted by le, counts already made non-decreasing). NaN without a +Inf
    bucket, with fewer than two buckets or a zero total; otherwise linear
    interpolation inside the first bucket whose count reaches q * total, the
    highest finite bound when that bucket is +Inf."""
    n = f"size({m})"
    total = f"element_at({m}, -1).v"
    rank = f"({q} * {total})"
    idx = (f"aggregate(sequence(0, {n} - 1), -1, (acc, i) -> "
           f"IF(acc = -1 AND {m}[i].v >= {rank}, i, acc))")
    lower_le = f"IF({idx} = 0, 0D, {m}[{idx} - 1].le)"
    lower_v = f"IF({idx} = 0, 0D, {m}[{idx} - 1].v)"
    upper_le = f"{m}[{idx}].le"
    cnt = f"({m}[{idx}].v - {lower_v})"
    interp = (f"{lower_le} + ({upper_le} - {lower_le}) * "
              f"IF({cnt} = 0, double('NaN'), ({rank} - {lower_v}) / IF({cnt} = 0, 1D, {cnt}))")
    return (f"(CASE WHEN {n} < 2 OR element_at({m}, -1).le != double('Infinity') "
            f"OR isnan({total}) OR NOT ({total} > 0) THEN double('NaN') "
            f"WHEN {idx} = {n} - 1 THEN {m}[{n} - 2].le "
            f"WHEN {idx} = 0 AND {m}[0].le <= 0 THEN {m}[0].le "
            f"ELSE {interp} END)")


def histogram_quantiles(bucket_rates: DataFrame, by: Sequence[str],
                        qs: Sequence[float]) -> DataFrame:
    """Quantiles of summed bucket rates per (by..., eval_ts).

    Input columns: by..., eval_ts, le (text bound, '+Inf' last), value. The
    buckets of one group are few (one per bound), so they are collected and
    solved with array functions; all quantiles share one pass.
    """
    le_num = (F.when(F.col("le") == "+Inf", F.lit(float("inf")))
              .otherwise(F.col("le").try_cast("double")))
    grouped = (bucket_rates.withColumn("_le", le_num)
               .groupBy(*by, "eval_ts")
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col("_le").alias("le"), F.col("value").alias("v")))).alias("b")))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    with_q = (grouped.withColumn("m", F.expr(MONOTONE_BUCKETS_SQL))
              .withColumn("q", F.explode(qarr)))
    return with_q.select(*by, "eval_ts", "q", F.expr(quantile_sql("q")).alias("value"))


def union_series(named: dict[str, DataFrame]) -> DataFrame:
    """Combine a panel's queries into one set of named series: each frame of
    (eval_ts, value) gets its name in a ``series`` column."""
    frames = [df.select(F.lit(name).alias("series"), "eval_ts", "value")
              for name, df in named.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def last_not_null(vector: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest value of each series that is neither null nor NaN."""
    valid = vector.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return (valid.groupBy(*by).agg(F.max_by(F.struct("eval_ts", "value"), "eval_ts").alias("_l"))
            .select(*by, F.col("_l.eval_ts").alias("eval_ts"), F.col("_l.value").alias("value")))
