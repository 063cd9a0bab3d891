"""Metric-topic operators: message validation, batch counts, OTLP metrics to
named samples, exemplars and the scrape resampling of the metric store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.json import (
    is_object_sql, otlp_attributes_sql, resource_attr_sql, whole_json_sql)
from signalyard.functions.series import render_labels
from signalyard.sources.tables import MESSAGE_KEY

US = 1_000_000
_EMPTY = "CAST(array() AS array<variant>)"
_RM_ATTRS = "try_variant_get(rm, '$.resource.attributes', 'array<variant>')"
_POINT_ATTRS = "try_variant_get(_p.pt, '$.attributes', 'array<variant>')"
# Unit suffixes the metric store appends to exported metric names.
UNIT_SUFFIXES = {"ms": "_milliseconds", "s": "_seconds", "By": "_bytes"}


def json_text_valid(value_sql: str = "value") -> F.Column:
    """True when the whole text is one JSON value (NaN and Infinity allowed,
    repeated object keys allowed, trailing text not)."""
    return F.expr(f"{whole_json_sql(value_sql)} IS NOT NULL")


def label_metric_batches(messages: DataFrame) -> DataFrame:
    """``metric_batches_received`` for a valid JSON message, else ``parse_error``."""
    label = F.when(json_text_valid(), F.lit("metric_batches_received")) \
        .otherwise(F.lit("parse_error"))
    return messages.select(*MESSAGE_KEY, "arrival_ts", label.alias("label"))


def metric_line(label: F.Column, n: F.Column, window_s: int) -> F.Column:
    return F.format_string(f"[METRICS] %s: %d batches/{window_s}s", label, n)


def metric_batch_counts(messages: DataFrame, window_s: int = 10) -> DataFrame:
    """Messages per label and tumbling window of arrival time."""
    return count_labels(label_metric_batches(messages), window_s)


def count_labels(labelled: DataFrame, window_s: int = 10) -> DataFrame:
    """Counts and their printed lines per window; copies of a message count once."""
    counted = (labelled.dropDuplicates(MESSAGE_KEY).groupBy(F.window("arrival_ts", f"{window_s} seconds").start.alias("window_start"),
                                "label")
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.select("window_start", "label", "n",
                          metric_line(F.col("label"), F.col("n"), window_s).alias("line"))


def _items(parent: str, field: str) -> str:
    return (f"(CASE WHEN {is_object_sql(parent)} THEN coalesce(try_variant_get("
            f"{parent}, '$.{field}', 'array<variant>'), {_EMPTY}) ELSE {_EMPTY} END)")


def _metric_points(messages: DataFrame) -> DataFrame:
    """One row per data point with its metric's name, unit, kind and resource."""
    parsed = messages.withColumn("_v", F.expr(whole_json_sql("value")))
    rms = parsed.withColumn("_rms", F.expr(
        f"CASE WHEN {is_object_sql('_v')} THEN coalesce(try_variant_get(_v, "
        f"'$.resourceMetrics', 'array<variant>'), {_EMPTY}) END"))
    res = rms.withColumn("_res", F.expr(
        f"transform(_rms, rm -> struct({resource_attr_sql(_RM_ATTRS, 'service.name')} AS job, "
        f"{resource_attr_sql(_RM_ATTRS, 'service.instance.id')} AS instance))"))
    kind = ("CASE WHEN variant_get(m, '$.histogram') IS NOT NULL THEN 'histogram' "
            "WHEN variant_get(m, '$.sum') IS NOT NULL THEN 'sum' "
            "WHEN variant_get(m, '$.gauge') IS NOT NULL THEN 'gauge' END")
    points = ("coalesce(try_variant_get(m, '$.histogram.dataPoints', 'array<variant>'), "
              "try_variant_get(m, '$.sum.dataPoints', 'array<variant>'), "
              f"try_variant_get(m, '$.gauge.dataPoints', 'array<variant>'), {_EMPTY})")
    flat = (f"flatten(transform(_rms, (rm, i) -> flatten(transform({_items('rm', 'scopeMetrics')}, "
            f"sm -> flatten(transform(filter({_items('sm', 'metrics')}, m -> {is_object_sql('m')}), "
            f"m -> transform(filter({points}, p -> {is_object_sql('p')}), p -> struct("
            f"i AS ri, try_variant_get(m, '$.name', 'string') AS name, "
            f"try_variant_get(m, '$.unit', 'string') AS unit, {kind} AS kind, "
            f"coalesce(try_variant_get(m, '$.sum.isMonotonic', 'boolean'), false) AS monotonic, "
            f"p AS pt))))))))")
    return res.select(*MESSAGE_KEY, "arrival_ts", "_res", F.posexplode(F.expr(flat)).alias("_point", "_p"))


def metric_base_name(name: F.Column, unit: F.Column) -> F.Column:
    """``otel_`` + name with dots as underscores + unit suffix."""
    suffix = F.coalesce(F.create_map(*[x for k, v in UNIT_SUFFIXES.items()
                                       for x in (F.lit(k), F.lit(v))])[unit], F.lit(""))
    return F.concat(F.lit("otel_"), F.regexp_replace(name, r"\.", "_"), suffix)


def metric_samples(messages: DataFrame, copies: bool = True) -> DataFrame:
    """Named samples from OTLP metric messages, as the metric store names them.

    Gauges give one sample; monotonic sums add ``_total``; a histogram point
    gives ``_count``, ``_sum`` and one cumulative ``_bucket`` per bound plus
    ``+Inf``. Labels are the point attributes (dots as underscores) plus
    ``exported_job`` and ``exported_instance`` (and ``le`` for buckets).
    Distinct messages count once: copies are removed on the finished samples,
    by message and position, so no message text is shuffled. Callers whose
    messages are distinct, or who remove equal samples anyway, turn that off
    with ``copies``. Columns: metric, labels, ts, value, kafka_partition,
    kafka_offset.
    """
    pts = _metric_points(messages)
    attrs = F.expr(otlp_attributes_sql(_POINT_ATTRS, dots="_"))
    own = F.map_filter(attrs, lambda k, v: ~k.isin("exported_job", "exported_instance", "le"))
    res = F.expr("_res[_p.ri]")
    ident = F.map_filter(F.create_map(F.lit("exported_job"), res["job"],
                                      F.lit("exported_instance"), res["instance"]),
                         lambda k, v: v.isNotNull())
    base = metric_base_name(F.col("_p.name"), F.col("_p.unit"))
    num = F.expr("coalesce(try_variant_get(_p.pt, '$.asDouble', 'double'), "
                 "try_variant_get(_p.pt, '$.asInt', 'double'))")
    count = F.expr("try_cast(try_variant_get(_p.pt, '$.count', 'string') AS bigint)")
    total = F.expr("try_variant_get(_p.pt, '$.sum', 'double')")
    counts = F.expr("try_variant_get(_p.pt, '$.bucketCounts', 'array<bigint>')")
    bounds = F.expr("coalesce(try_variant_get(_p.pt, '$.explicitBounds', 'array<double>'), "
                    "CAST(array() AS array<double>))")
    df = (pts.withColumn("_labels", F.map_concat(own, ident))
          .withColumn("_base", base).withColumn("_num", num).withColumn("_count", count)
          .withColumn("_total", total).withColumn("_counts", counts).withColumn("_bounds", bounds))
    le_text = ("IF(_bounds[k] = floor(_bounds[k]) AND abs(_bounds[k]) < 1e15, "
               "CAST(CAST(_bounds[k] AS bigint) AS string), CAST(_bounds[k] AS string))")
    hist_ok = ("_count IS NOT NULL AND _counts IS NOT NULL AND NOT exists(_counts, c -> c IS NULL) "
               "AND size(_counts) = size(_bounds) + 1")
    samples = F.expr(f"""CASE
      WHEN _p.kind = 'histogram' THEN IF({hist_ok}, concat(
        array(struct(concat(_base, '_count') AS metric, CAST(NULL AS string) AS le, CAST(_count AS double) AS value),
              struct(concat(_base, '_sum') AS metric, CAST(NULL AS string) AS le, _total AS value)),
        transform(sequence(0, size(_counts) - 1), k -> struct(concat(_base, '_bucket') AS metric,
          IF(k < size(_bounds), {le_text}, '+Inf') AS le,
          CAST(aggregate(slice(_counts, 1, k + 1), 0L, (a, c) -> a + c) AS double) AS value))),
        NULL)
      WHEN _p.kind = 'sum' AND _num IS NOT NULL THEN array(struct(
        concat(_base, IF(_p.monotonic, '_total', '')) AS metric, CAST(NULL AS string) AS le, _num AS value))
      WHEN _p.kind = 'gauge' AND _num IS NOT NULL THEN array(struct(
        _base AS metric, CAST(NULL AS string) AS le, _num AS value))
    END""")
    ts = F.timestamp_micros(F.expr("try_cast(try_variant_get(_p.pt, '$.timeUnixNano', 'string') AS bigint) div 1000"))
    out = (df.withColumn("_ts", ts)
           .select(*MESSAGE_KEY, "_point", "_labels", "_ts", F.posexplode(samples).alias("_sample", "_s")))
    if copies:
        out = out.dropDuplicates([*MESSAGE_KEY, "_point", "_sample"])
    labels = F.when(F.col("_s.le").isNull(), F.col("_labels")).otherwise(
        F.map_concat(F.col("_labels"), F.create_map(F.lit("le"), F.col("_s.le"))))
    return out.select(F.col("_s.metric").alias("metric"), labels.alias("labels"),
                      F.col("_ts").alias("ts"), F.col("_s.value").alias("value"), *MESSAGE_KEY)


def exemplars(messages: DataFrame) -> DataFrame:
    """Histogram exemplars of each distinct message in document order."""
    parsed = messages.withColumn("_v", F.expr(whole_json_sql("value")))
    rms = parsed.withColumn("_rms", F.expr(
        f"CASE WHEN {is_object_sql('_v')} THEN coalesce(try_variant_get(_v, "
        f"'$.resourceMetrics', 'array<variant>'), {_EMPTY}) END"))
    svc = rms.withColumn("_svc", F.expr(
        f"transform(_rms, rm -> {resource_attr_sql(_RM_ATTRS, 'service.name')})"))
    hist_points = ("filter(coalesce(try_variant_get(m, '$.histogram.dataPoints', 'array<variant>'), "
                   f"{_EMPTY}), p -> {is_object_sql('p')})")
    flat = (f"flatten(transform(_rms, (rm, i) -> flatten(transform({_items('rm', 'scopeMetrics')}, "
            f"sm -> flatten(transform(filter({_items('sm', 'metrics')}, m -> {is_object_sql('m')}), "
            f"m -> flatten(transform({hist_points}, p -> transform(filter({_items('p', 'exemplars')}, "
            f"x -> {is_object_sql('x')}), x -> struct(i AS ri, x AS ex))))))))))")
    ex = svc.select(*MESSAGE_KEY, "_svc", F.posexplode(F.expr(flat)).alias("exemplar_index", "_e"))
    return ex.select(
        *MESSAGE_KEY, F.col("exemplar_index").cast("int").alias("exemplar_index"),
        F.expr("_svc[_e.ri]").alias("service_name"),
        F.timestamp_micros(F.expr(
            "try_cast(try_variant_get(_e.ex, '$.timeUnixNano', 'string') AS bigint) div 1000")).alias("ts"),
        F.expr("try_variant_get(_e.ex, '$.asDouble', 'double')").alias("value"),
        F.lower(F.expr("try_variant_get(_e.ex, '$.traceId', 'string')")).alias("trace_id")
    ).dropDuplicates([*MESSAGE_KEY, "exemplar_index"])


def exemplars_to_traces(exemplar_rows: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Each exemplar with whether its trace is stored and the time its ended spans cover."""
    stored = spans_df.groupBy("trace_id").agg(
        F.lit(True).alias("trace_found"),
        ((F.max("end_ns") - F.min(F.when(F.col("end_ns").isNotNull(), F.col("start_ns")))) / F.lit(1e6)).alias("trace_ms"))
    joined = exemplar_rows.join(stored, "trace_id", "left")
    return joined.select(*MESSAGE_KEY, "exemplar_index", "service_name", "ts", "value", "trace_id",
                         F.coalesce("trace_found", F.lit(False)).alias("trace_found"), "trace_ms")


def scrape_resample(samples_df: DataFrame, interval_s: int = 15, lookback_s: int = 300) -> DataFrame:
    """The value a scrape every ``interval_s`` seconds would read: for each
    series and grid time g (multiples of the interval since the epoch) the
    newest sample with g - lookback < ts <= g. A sample answers the grid times
    until the next sample of its series does. Samples are put in order within
    blocks of time, so no task sorts a whole series, and are repeated over grid
    times only then; one that reaches into the next block is sent there too."""
    step = interval_s * US
    block = 12 * (lookback_s // interval_s + 1)
    t = F.unix_micros("ts")
    grid = (samples_df.select(F.concat("metric", render_labels(F.col("labels"))).alias("series"), t.alias("_t"), "value",
                              F.ceil(t / F.lit(step)).cast("bigint").alias("_lo"),
                              F.floor((t + F.lit(lookback_s * US - 1)) / F.lit(step)).cast("bigint").alias("_hi"))
            .filter(F.col("_lo") <= F.col("_hi"))
            .withColumn("_block", F.explode(F.sequence(F.floor(F.col("_lo") / block), F.floor(F.col("_hi") / block)))))
    later = F.lead("_lo").over(Window.partitionBy("series", "_block").orderBy("_t"))
    first = F.greatest(F.col("_lo"), F.col("_block") * block)
    last = F.least(F.col("_hi"), later - 1, (F.col("_block") + 1) * block - 1)
    answers = grid.select("series", "value", first.alias("_first"), last.alias("_last")).filter(F.col("_first") <= F.col("_last"))
    return (answers.select("series", F.explode(F.sequence("_first", "_last")).alias("_g"), "value")
            .select("series", F.timestamp_micros(F.col("_g") * F.lit(step)).alias("ts"), "value"))
