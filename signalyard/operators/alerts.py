"""Alert-topic operators: push payloads for the log store, delivery dedupe,
the combined log table and reconciliation with the raw logs."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from signalyard.functions.json import is_object_sql, variant_kind_sql, whole_json_sql
from signalyard.functions.severity import ERROR_SEVERITY
from signalyard.operators.logs import classify_messages, error_alerts, log_records
from signalyard.sources.tables import MESSAGE_KEY

PIPELINE = "flink-alert-forwarder"  # value of the pipeline label on pushed alerts
DEFAULT_ENV = "local"


def _integer_sql(field: str) -> str:
    """The field as a bigint when it is written as a JSON integer; ``5.0`` is none."""
    v = f"variant_get(_v, '$.{field}')"
    return (f"CASE WHEN {is_object_sql('_v')} AND {variant_kind_sql(v)} = 'NUMBER' "
            f"AND get_json_object(value, '$.{field}') RLIKE '^-?[0-9]+$' THEN try_variant_get({v}, '$', 'bigint') END")


@F.pandas_udf(StringType())
def _printed_level(alerts: pd.Series) -> pd.Series:
    """The level of each alert text as Python prints it; null stays null."""
    return alerts.map(lambda text: str(json.loads(text)["level"]), na_action="ignore")


# Seconds since 1970 of the years 1 to 9999.
EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)


def with_alert_fields(alerts: DataFrame) -> DataFrame:
    """Add ``_obj`` (value is a JSON object), ``level_text`` and ``ts_int``.

    level_text follows Python's ``str()`` of the parsed level: 'UNKNOWN' when
    missing, 'None' when null, the text itself for a string, True/False for a
    boolean. Numbers, lists and objects are rare as levels; only their alerts are
    handed to Python for printing. ts_int is the ts field when it is a JSON
    integer.
    """
    lv = "variant_get(_v, '$.level')"
    kind = variant_kind_sql(lv)
    level = (f"CASE WHEN NOT {is_object_sql('_v')} THEN NULL "
             f"WHEN {lv} IS NULL THEN 'UNKNOWN' "
             f"WHEN {kind} = 'NULL' THEN 'None' "
             f"WHEN {kind} = 'STRING' THEN variant_get({lv}, '$', 'string') "
             f"WHEN {kind} = 'BOOLEAN' THEN IF(variant_get({lv}, '$', 'boolean'), 'True', 'False') "
             f"END")
    other = F.expr(f"CASE WHEN {is_object_sql('_v')} AND {lv} IS NOT NULL "
                   f"AND {kind} NOT IN ('NULL', 'STRING', 'BOOLEAN') THEN value END")
    return (alerts.withColumn("_v", F.expr(whole_json_sql("value")))
            .withColumn("_obj", F.coalesce(F.expr(is_object_sql("_v")), F.lit(False)))
            .withColumn("level_text", F.coalesce(F.expr(level), _printed_level(other)))
            .withColumn("ts_int", F.expr(_integer_sql("ts")))
            .withColumn("count_int", F.expr(_integer_sql("count")))
            .drop("_v"))


def push_payload(alerts: DataFrame, env: str = DEFAULT_ENV, now_ns: int | None = None) -> DataFrame:
    """Log-store push body for each alert row, or null when the value is not a
    JSON object. The line is the alert text unchanged; its time is ts x 10^9
    when ts is an integer, else ``now_ns`` (the current time by default)."""
    now = F.lit(now_ns).cast("bigint") if now_ns is not None else \
        (F.unix_micros(F.current_timestamp()) * F.lit(1000))
    f = with_alert_fields(alerts)
    t = F.coalesce(F.col("ts_int").cast("decimal(38,0)") * F.lit(1_000_000_000), now.cast("decimal(38,0)"))
    body = F.struct(F.array(F.struct(
        F.struct(F.lit(PIPELINE).alias("pipeline"), F.lit(env).alias("env"),
                 F.col("level_text").alias("level")).alias("stream"),
        F.array(F.array(t.cast("string"), F.col("value"))).alias("values"))).alias("streams"))
    return f.withColumn("payload", F.when(F.col("_obj"), F.to_json(body)))


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One row per distinct alert text: first delivery, copies, validity.
    The text is parsed once per distinct value, after the grouping."""
    first = (alerts.filter(F.col("value").isNotNull())
             .groupBy("value")
             .agg(F.min(F.struct("arrival_ts", "kafka_partition", "kafka_offset")).alias("_f"),
                  F.count(F.lit(1)).alias("copies")))
    return (first.withColumn("_v", F.expr(whole_json_sql("value")))
            .select("value", F.col("_f.arrival_ts").alias("first_arrival"),
                    F.col("_f.kafka_partition").alias("kafka_partition"),
                    F.col("_f.kafka_offset").alias("kafka_offset"), "copies",
                    F.coalesce(F.expr(is_object_sql("_v")), F.lit(False)).alias("valid")))


def unified_logs(records: DataFrame, alerts: DataFrame) -> DataFrame:
    """Application records and forwarded alerts in one log table. An alert
    whose ``ts`` is no time between the years 1 and 9999 takes its arrival."""
    app = records.select(F.lit("app").alias("source"), *MESSAGE_KEY, "record_index", "ts",
                         "service_name", F.col("severity_text").alias("level"), "body")
    f = with_alert_fields(alerts)
    alert_rows = f.select(
        F.lit("alert").alias("source"), *MESSAGE_KEY, F.lit(0).cast("int").alias("record_index"),
        F.coalesce(F.when(F.col("ts_int").between(*EPOCH_SECONDS), F.timestamp_seconds("ts_int")), F.col("arrival_ts")).alias("ts"),
        F.lit(None).cast("string").alias("service_name"), F.col("level_text").alias("level"),
        F.col("value").alias("body"))
    return app.unionByName(alert_rows)


def alerts_vs_logs(alerts: DataFrame, messages: DataFrame, window_s: int = 60) -> DataFrame:
    """Alerts on the topic against error counts recomputed from the logs, per
    window end: match, count_mismatch, missing_alert or extra_alert."""
    f = with_alert_fields(alerts.filter(F.col("value").isNotNull()).select("value").distinct())
    alerted = (f.filter(F.col("_obj") & F.col("ts_int").isNotNull() & F.col("count_int").isNotNull())
               .groupBy(F.floor(F.col("ts_int") / window_s).cast("bigint") * window_s)
               .agg(F.sum("count_int").alias("alerted"))
               .toDF("window_end", "alerted"))
    logged = error_alerts(messages, window_s).select(F.col("ts").alias("window_end"),
                                                     F.col("count").alias("logged"))
    j = alerted.join(logged, "window_end", "full_outer")
    status = (F.when(F.col("alerted").isNull(), F.lit("missing_alert"))
              .when(F.col("logged").isNull(), F.lit("extra_alert"))
              .when(F.col("alerted") == F.col("logged"), F.lit("match"))
              .otherwise(F.lit("count_mismatch")))
    return j.select("window_end", F.col("alerted").cast("bigint"), F.col("logged").cast("bigint"),
                    status.alias("status"))


def alert_blind_spots(log_batches: DataFrame, window_s: int = 60) -> DataFrame:
    """Windows in which error records raised no alert, or messages could not be classified.

    ``hidden`` errors share a message with a malformed record, or their own
    severity number is no number.
    """
    end = lambda ts: ((F.floor(F.unix_seconds(ts) / window_s) + 1) * window_s).alias("ts")
    classified = classify_messages(log_batches).select(*MESSAGE_KEY, "arrival_ts", "classifiable", "errors").dropDuplicates(MESSAGE_KEY)
    seen = classified.groupBy(end("arrival_ts")).agg(F.count(F.when(~F.col("classifiable"), 1)).alias("unclassified"), F.sum("errors").alias("alerted"))
    error = (F.col("severity_number") >= ERROR_SEVERITY) | F.col("severity_text").isin("ERROR", "FATAL")
    errors = log_records(log_batches, error).groupBy(end("arrival_ts")).agg(F.count(F.lit(1)).alias("errors"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (seen.join(errors, "ts", "left").select("ts", "unclassified", count("errors"), "alerted")
            .withColumn("hidden", F.col("errors") - F.col("alerted")).where("unclassified > 0 or hidden > 0"))


def alert_minutes(alerts: DataFrame, window_s: int = 60) -> DataFrame:
    """Every distinct ``window_end`` that alerts name, with the ``day`` its window lies in (null outside the years 1 to 9999)."""
    ends = (with_alert_fields(alerts.where("value is not null")).where("ts_int is not null")
            .select(F.try_subtract("ts_int", F.pmod("ts_int", F.lit(window_s))).alias("window_end")).distinct())
    start = F.when(F.col("window_end").between(*EPOCH_SECONDS), F.timestamp_seconds(F.col("window_end") - window_s))
    return ends.withColumn("day", F.date_format(start, "yyyy-MM-dd"))


def alert_log_lines(minutes: DataFrame, records: DataFrame, window_s: int = 60) -> DataFrame:
    """The log records of every alert's window, by the records' own time; a window without any gives one row.

    Windows with and without records are found apart, so that Spark can split a
    window that holds many of the records.
    """
    seconds = F.unix_seconds("ts")
    timed = records.where("ts is not null").withColumn("window_end", seconds - F.pmod(seconds, F.lit(window_s)) + window_s)
    columns = ["window_end", *MESSAGE_KEY, "record_index", "ts", "service_name", "severity_number", "body"]
    silent = minutes.select("window_end").join(timed.select("window_end").distinct(), "window_end", "left_anti")
    return (timed.join(minutes.select("window_end"), "window_end").select(*columns)
            .unionByName(silent, allowMissingColumns=True))
