"""Log operators: batch classification, error alerts and log-record queries.

A log message is one OTLP/JSON export (``resourceLogs > scopeLogs >
logRecords``). Classification reduces each message to a label and a count in
one projection, with no explode and no shuffle; only the small per-message
result is shuffled to drop copies of a message and to form windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.json import (
    is_object_sql, nested_list_sql, otlp_attributes_sql, resource_attr_sql,
    variant_kind_sql, whole_json_sql)
from signalyard.functions.severity import ERROR_SEVERITY
from signalyard.functions.text import line_template, trace_id_in_body
from signalyard.session import checkpointed
from signalyard.sources.tables import MESSAGE_KEY

US = 1_000_000
RECORD_KEY = MESSAGE_KEY + ["record_index"]
MAX_AGE_S = 168 * 3600  # records older than this on arrival are rejected


def _severity_number_sql(rec: str) -> str:
    """Numeric severity of a record for comparison: missing 0, true 1,
    false 0, a number itself; NULL for a string, null or structure."""
    sev = f"variant_get({rec}, '$.severityNumber')"
    kind = variant_kind_sql(sev)
    return (f"(CASE WHEN {sev} IS NULL THEN 0D "
            f"WHEN {kind} = 'BOOLEAN' THEN IF(variant_get({sev}, '$', 'boolean'), 1D, 0D) "
            f"WHEN {kind} = 'NUMBER' THEN try_variant_get({sev}, '$', 'double') END)")


def classify_messages(messages: DataFrame, threshold: int = ERROR_SEVERITY) -> DataFrame:
    """Add ``label``, ``n`` and ``errors`` to every message row.

    A message is classifiable when it is a JSON object whose three nested
    lists hold only objects (a missing list or an empty object is empty) and
    every severityNumber is a number or a boolean. Then ``errors`` counts the
    records at or above ``threshold`` and the label is ERROR (n = errors) or
    OK (n = all records). Anything else is PARSE_ERROR with n = 1 and no
    errors, even when it holds real errors.
    """
    recs = nested_list_sql("_v", ["resourceLogs", "scopeLogs", "logRecords"])
    sev = _severity_number_sql("r")
    parsed = messages.withColumn("_v", F.expr(whole_json_sql("value")))
    walked = parsed.withColumn("_recs", F.expr(recs))
    ok = F.expr(f"_recs IS NOT NULL AND forall(_recs, r -> {is_object_sql('r')} "
                f"AND {sev} IS NOT NULL)")
    errors = F.expr(f"size(filter(_recs, r -> NOT isnan({sev}) AND {sev} >= {threshold}))")
    classified = (walked
                  .withColumn("classifiable", F.coalesce(ok, F.lit(False)))
                  .withColumn("errors", F.when(F.col("classifiable"), errors)
                              .otherwise(F.lit(0)).cast("bigint"))
                  .withColumn("records", F.when(F.col("classifiable"), F.size("_recs"))
                              .cast("bigint")))
    return (classified
            .withColumn("label", F.when(~F.col("classifiable"), F.lit("PARSE_ERROR"))
                        .when(F.col("errors") > 0, F.lit("ERROR")).otherwise(F.lit("OK")))
            .withColumn("n", F.when(~F.col("classifiable"), F.lit(1).cast("bigint"))
                        .when(F.col("errors") > 0, F.col("errors"))
                        .otherwise(F.col("records")))
            .drop("_v", "_recs"))


def classify_log_batches(messages: DataFrame, threshold: int = ERROR_SEVERITY) -> DataFrame:
    """One (label, n) row per distinct message, as the alert job sees it."""
    return (classify_messages(messages, threshold)
            .select(*MESSAGE_KEY, "arrival_ts", "label", "n")
            .dropDuplicates(MESSAGE_KEY))


def alert_json(count: F.Column, window_s: F.Column, ts: F.Column,
               level: str = "ERROR") -> F.Column:
    """Alert text with keys level, count, window_seconds and ts, in that order,
    a space after every colon and comma."""
    return F.format_string(
        f'{{"level": "{level}", "count": %d, "window_seconds": %d, "ts": %d}}',
        count, window_s, ts)


def error_alerts(messages: DataFrame, window_s: int = 60,
                 threshold: int = ERROR_SEVERITY) -> DataFrame:
    """Error records per tumbling window of arrival time, one alert per window.

    Windows are aligned to the epoch; ``ts`` is the window end in epoch seconds.
    Windows without errors emit nothing. Classification and the error filter
    run before any shuffle, so only (message key, arrival, errors) rows move.
    """
    width = window_s * US
    # The error filter runs after the dedupe: a filter below the projection
    # would be rewritten onto the parse expression and parse every message twice.
    errors = (classify_messages(messages, threshold)
              .select(*MESSAGE_KEY, "arrival_ts", "errors")
              .dropDuplicates(MESSAGE_KEY)
              .filter(F.col("errors") > 0))
    bucket = F.floor(F.unix_micros("arrival_ts") / F.lit(width)).cast("bigint")
    counted = (errors.groupBy(bucket.alias("_w"))
               .agg(F.sum("errors").alias("count")))
    ts = ((F.col("_w") + 1) * F.lit(window_s)).cast("bigint")
    return counted.select(
        ts.alias("ts"),
        F.lit("ERROR").alias("level"),
        F.col("count").cast("bigint").alias("count"),
        F.lit(window_s).cast("int").alias("window_seconds"),
        alert_json(F.col("count"), F.lit(window_s), ts).alias("value"))


# ----------------------------------------------------------------------------
# Log records
# ----------------------------------------------------------------------------

def _items(parent: str, field: str) -> str:
    return (f"(CASE WHEN {is_object_sql(parent)} THEN coalesce(try_variant_get("
            f"{parent}, '$.{field}', 'array<variant>'), CAST(array() AS array<variant>)) "
            f"ELSE CAST(array() AS array<variant>) END)")


_RES_ATTRS = "try_variant_get(rl, '$.resource.attributes', 'array<variant>')"
_REC_ATTRS = "try_variant_get(_r.rec, '$.attributes', 'array<variant>')"
_NO_ITEMS = "CAST(array() AS array<variant>)"
# Resource attributes that name a log stream; all others are searchable metadata.
STREAM_LABELS = {"service.name": "service_name", "deployment.environment": "deployment_environment"}


def log_records(messages: DataFrame, where: F.Column | None = None) -> DataFrame:
    """Flatten log messages into one row per log record.

    ``record_index`` is the record's position in document order across the
    three list levels. Messages that are not JSON objects give no rows; lists
    that are null or elements that are not objects are skipped. Copies of a
    message give the same records and are removed here, on the narrow record
    rows, after Catalyst has pruned the columns the caller does not use.

    Columns: kafka_partition, kafka_offset, record_index, ts, ts_ns,
    arrival_ts, date, service_name, deployment_environment, scope_name,
    severity_number, severity_text, body, trace_id, span_id, attributes,
    rejected, plus body_is_text (the body was a string value) and what queries
    read from a body: body_bytes, body_trace_id (the trace ID written in a string
    body, lower case) and body_template. These are computed before copies are
    removed, so a query that needs no body shuffles none. metadata holds the
    resource's other attributes and the record's own, with dots in keys as
    underscores; where keys meet, the record's value stays.

    ``where`` filters records before copies are removed: copies of a message
    agree on every column, so a selective search shuffles only its matches.
    """
    flat = (f"flatten(transform(_scopes, (ss, i) -> flatten(transform(ss, (sl, j) -> "
            f"transform({_items('sl', 'logRecords')}, r -> struct(i AS ri, j AS si, r AS rec))))))")
    parsed = messages.withColumn("_v", F.expr(whole_json_sql("value")))
    rls = parsed.withColumn(
        "_rls", F.expr(f"CASE WHEN {is_object_sql('_v')} THEN coalesce(try_variant_get("
                       f"_v, '$.resourceLogs', 'array<variant>'), CAST(array() AS array<variant>)) END"))
    levels = (rls
              .withColumn("_scopes", F.expr(f"transform(_rls, rl -> {_items('rl', 'scopeLogs')})"))
              .withColumn("_res", F.expr(
                  f"transform(_rls, rl -> struct({resource_attr_sql(_RES_ATTRS, 'service.name')} "
                  f"AS service_name, {resource_attr_sql(_RES_ATTRS, 'deployment.environment')} AS env))"))
              .withColumn("_other", F.expr(
                  f"transform(_rls, rl -> filter(coalesce({_RES_ATTRS}, {_NO_ITEMS}), a -> coalesce("
                  f"try_variant_get(a, '$.key', 'string'), '') NOT IN {tuple(STREAM_LABELS)}))")))
    exploded = levels.select(
        *MESSAGE_KEY, "arrival_ts", "_scopes", "_res", "_other",
        F.posexplode(F.expr(flat)).alias("record_index", "_r"))
    sev = "variant_get(_r.rec, '$.severityNumber')"
    body = "variant_get(_r.rec, '$.body')"
    string_value = f"variant_get({body}, '$.stringValue')"
    ts_ns = F.expr("try_cast(try_variant_get(_r.rec, '$.timeUnixNano', 'string') AS bigint)")
    rows = (exploded
            .filter(F.expr(is_object_sql("_r.rec")))
            .select(
                *MESSAGE_KEY,
                F.col("record_index").cast("int").alias("record_index"),
                ts_ns.alias("ts_ns"),
                "arrival_ts",
                F.expr("_res[_r.ri].service_name").alias("service_name"),
                F.expr("_res[_r.ri].env").alias("deployment_environment"),
                F.expr("try_variant_get(_scopes[_r.ri][_r.si], '$.scope.name', 'string')").alias("scope_name"),
                F.expr(f"CASE WHEN {sev} IS NULL THEN 0 WHEN {variant_kind_sql(sev)} = 'NUMBER' "
                       f"THEN try_cast(try_variant_get({sev}, '$', 'double') AS int) END").alias("severity_number"),
                F.expr("try_variant_get(_r.rec, '$.severityText', 'string')").alias("severity_text"),
                F.expr(f"CASE WHEN {variant_kind_sql(string_value)} = 'STRING' "
                       f"THEN variant_get({string_value}, '$', 'string') "
                       f"WHEN {body} IS NOT NULL AND NOT is_variant_null({body}) "
                       f"THEN to_json({body}) END").alias("body"),
                F.expr(f"coalesce({variant_kind_sql(string_value)} = 'STRING', false)").alias("body_is_text"),
                F.expr("nullif(try_variant_get(_r.rec, '$.traceId', 'string'), '')").alias("trace_id"),
                F.expr("nullif(try_variant_get(_r.rec, '$.spanId', 'string'), '')").alias("span_id"),
                F.expr(otlp_attributes_sql(_REC_ATTRS)).alias("attributes"),
                F.expr(otlp_attributes_sql(f"concat(_other[_r.ri], coalesce({_REC_ATTRS}, {_NO_ITEMS}))", dots="_"))
                .alias("metadata")))
    ts = F.timestamp_micros(F.expr("ts_ns div 1000"))
    arrival_ns = F.unix_micros("arrival_ts") * F.lit(1000)
    rows = (rows
            .withColumn("ts", ts)
            .withColumn("date", F.date_format("ts", "yyyy-MM-dd"))
            .withColumn("rejected", F.coalesce(
                F.col("ts_ns") < arrival_ns - F.lit(MAX_AGE_S * US * 1000), F.lit(False))))
    if where is not None:
        rows = rows.filter(where)
    text = F.when(F.col("body_is_text"), F.col("body"))
    rows = rows.withColumns({"body_bytes": F.octet_length("body"), "body_trace_id": trace_id_in_body(text),
                             "body_template": line_template(text)})
    return (rows.dropDuplicates(RECORD_KEY)
            .select(*RECORD_KEY, "ts", "ts_ns", "arrival_ts", "date", "service_name",
                    "deployment_environment", "scope_name", "severity_number",
                    "severity_text", "body", "trace_id", "span_id", "attributes", "metadata",
                    "rejected", "body_is_text", "body_bytes", "body_trace_id", "body_template"))


LOG_TABLE_COLUMNS = ["kafka_partition", "kafka_offset", "record_index", "ts", "ts_ns",
                     "arrival_ts", "date", "service_name", "deployment_environment",
                     "scope_name", "severity_number", "severity_text", "body",
                     "trace_id", "span_id", "attributes", "rejected"]


def unreadable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, with their offsets (quarantine)."""
    parsed = messages.withColumn("_v", F.expr(whole_json_sql("value")))
    return (parsed.filter(~F.coalesce(F.expr(is_object_sql("_v")), F.lit(False)))
            .select(*MESSAGE_KEY, "arrival_ts", "value")
            .dropDuplicates(MESSAGE_KEY))


def extract_trace_ids(records: DataFrame) -> DataFrame:
    """The trace ID written in each record's body, and whether the record carries the same one."""
    found = F.col("body_trace_id")
    return records.select(
        *RECORD_KEY, found.alias("found"),
        F.coalesce(found == F.lower("trace_id"), F.lit(False)).alias("matches_record"))


def grep_predicate(text: str) -> F.Column:
    return F.col("body_is_text") & F.col("body").contains(F.lit(text))


def grep_logs(records: DataFrame, text: str) -> DataFrame:
    """Records whose string body contains ``text`` exactly."""
    return records.filter(grep_predicate(text)).select(*RECORD_KEY, "ts", "service_name", "body")


def latest_logs(messages: DataFrame, limit: int = 1000) -> DataFrame:
    """The newest ``limit`` records, newest first, ranked 1, 2, ...

    ``orderBy().limit()`` plans as a distributed top-k over record keys and
    times. Bodies are then read only from the messages of those ``limit``
    records, which are few enough to broadcast.
    """
    order = [F.col("ts_ns").desc_nulls_last(), *[F.col(c).asc() for c in RECORD_KEY]]
    top = log_records(messages).select(*RECORD_KEY, "ts_ns").orderBy(*order).limit(limit)
    ranked = F.broadcast(top.select(*RECORD_KEY, F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")))
    holding = messages.join(ranked.select(*MESSAGE_KEY).distinct(), MESSAGE_KEY, "left_semi")
    return (log_records(holding).join(ranked, RECORD_KEY)
            .select("rank", *RECORD_KEY, "ts_ns", "service_name", "body").orderBy("rank"))


def select_predicate(service: str, min_severity: int, start: str, end: str) -> F.Column:
    return ((F.col("service_name") == F.lit(service))
            & (F.col("severity_number") >= F.lit(min_severity))
            & (F.col("ts") >= F.to_timestamp(F.lit(start)))
            & (F.col("ts") < F.to_timestamp(F.lit(end))))


def select_logs(records: DataFrame, service: str, min_severity: int,
                start: str, end: str) -> DataFrame:
    """Records of one service at or above a severity within [start, end)."""
    return (records.filter(select_predicate(service, min_severity, start, end))
            .select(*RECORD_KEY, "ts", "severity_number", "body"))


def log_rate(records: DataFrame, start: str, end: str, step_s: int = 60,
             range_s: int = 60) -> DataFrame:
    """Lines per second per service and severity text over a trailing range.

    Each record is assigned to the evaluation steps whose range (t - R, t]
    holds it (R / step of them), so the count is one grouped aggregation.
    """
    from signalyard.operators.series import steps_covering
    rows = records.filter(F.col("ts").isNotNull()).select("service_name", "severity_text", "ts")
    expanded = steps_covering(rows, "ts", start, end, step_s, range_s)
    return (expanded.groupBy("service_name", "severity_text", "eval_ts")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("service_name", "severity_text", "eval_ts",
                    (F.col("n") / F.lit(float(range_s))).alias("value")))


def log_volume(records: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Lines and UTF-8 body bytes per time bucket and service."""
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / bucket_s) * bucket_s)
    return (records.filter(F.col("ts").isNotNull())
            .groupBy(bucket.alias("bucket_start"), "service_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("body_bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def log_lateness(records: DataFrame, late_s: int = 60) -> DataFrame:
    """How late records reach the topic, per service and day of record time."""
    lateness = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(float(US))
    return (records.filter(F.col("ts").isNotNull())
            .withColumn("_late", lateness)
            .groupBy("service_name", F.date_format("ts", "yyyy-MM-dd").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_late") > late_s, 1)).alias("late"),
                 F.count(F.when(F.col("_late") > MAX_AGE_S, 1)).alias("rejected"),
                 F.max("_late").alias("max_lateness_s")))


def log_pattern_counts(records: DataFrame) -> DataFrame:
    """Lines per service, severity text and line template."""
    return (records.filter(F.col("body_is_text"))
            .groupBy("service_name", "severity_text", F.col("body_template").alias("template"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def promote_labels(records: DataFrame) -> DataFrame:
    """Log streams: the service and its environment as ``labels`` (none where
    missing or empty), all other attributes as ``metadata``."""
    named = F.create_map(*[x for name in STREAM_LABELS.values() for x in (F.lit(name), F.col(name))])
    return records.select(*RECORD_KEY, "ts", F.map_filter(named, lambda k, v: v.isNotNull() & (v != "")).alias("labels"),
                          "metadata", "body")


def label_costs(streams: DataFrame) -> DataFrame:
    """What each metadata key would cost as a label: log streams, and index entries as each day has its own index.

    ``streams`` are rows of ``promote_labels``. Records without a key stay
    together as one more value of it. Records are counted per stream, day, key
    and value once; all figures are sums over these counts, so a key or stream
    that most records share is added up before it moves.
    """
    entries = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))),
                       F.map_entries("metadata"))
    cells = checkpointed(
        streams.select(F.array_sort(F.map_entries("labels")).alias("stream"), F.coalesce(F.date_format("ts", "yyyy-MM-dd"), F.lit("")).alias("day"),
                       F.explode(entries).alias("entry"))
        .groupBy("stream", "day", "entry.key", "entry.value").agg(F.count(F.lit(1)).alias("n")))
    all_records, keyed = cells.where("key is null"), cells.where("key is not null")

    def covered(*index: str) -> DataFrame:
        """Per key, the streams (or streams and days) in which every record has it."""
        totals = all_records.groupBy(*index).agg(F.sum("n").alias("total"))
        return (keyed.groupBy("key", *index).agg(F.sum("n").alias("n")).join(totals, [*index]).where("n = total")
                .groupBy("key").agg(F.count(F.lit(1)).alias(f"covered_{len(index)}")))

    n_streams, n_entries = all_records.agg(F.count_distinct("stream"), F.count(F.lit(1))).first()
    per_value = (keyed.groupBy("key", "value", "stream").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"))
                 .groupBy("key", "value").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("streams"), F.sum("days").alias("days"))
                 .groupBy("key").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_values"),
                                     F.sum("streams").alias("streams"), F.sum("days").alias("days")))
    without = lambda total, index: F.lit(total) - F.coalesce(f"covered_{index}", F.lit(0))
    return (per_value.join(covered("stream"), "key", "left").join(covered("stream", "day"), "key", "left")
            .select("key", "records", "distinct_values", F.lit(n_streams).cast("long").alias("streams_now"),
                    (F.col("streams") + without(n_streams, 1)).alias("streams"), (F.col("days") + without(n_entries, 2)).alias("index_entries")))
