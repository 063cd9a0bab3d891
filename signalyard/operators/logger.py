"""Application logger calls: severities, export-ready records and packing
into OTLP export messages the way the collector batches them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.severity import severity_number, severity_text
from signalyard.functions.text import compact_json

BATCH_RECORDS = 512  # records per export message at most
BATCH_SECONDS = 5    # flush window of the batch processor
CONTEXT_ATTRIBUTE = "nestjs.context"  # attribute key that carries the caller context


def normalize_severity(calls: DataFrame) -> DataFrame:
    return calls.select("call_id", "level", severity_number(F.col("level")).alias("severity_number"),
                        severity_text(F.col("level")).alias("severity_text"))


def rendered_message(message_json: F.Column) -> F.Column:
    """A JSON string message as its decoded text; any other JSON value as
    compact JSON with keys in their order and numbers as written."""
    parsed = F.try_parse_json(message_json)
    is_text = F.schema_of_variant(parsed) == F.lit("STRING")
    return F.when(parsed.isNotNull() & is_text, F.try_variant_get(parsed, "$", "string")) \
        .otherwise(compact_json(message_json))


def enrich_logger_calls(calls: DataFrame) -> DataFrame:
    """Export-ready records: severity, body with the ``trace_id=`` stamp inside
    a span, and context and trace attributes."""
    body = F.when(F.col("trace_id").isNotNull(),
                  F.concat(F.lit("trace_id="), F.col("trace_id"), F.lit(" "), F.col("_rendered"))) \
        .otherwise(F.col("_rendered"))
    entries = F.array(
        F.struct(F.lit(CONTEXT_ATTRIBUTE).alias("k"), F.col("context").alias("v"),
                 (F.col("context").isNotNull() & (F.col("context") != "")).alias("keep")),
        F.struct(F.lit("trace_id").alias("k"), F.col("trace_id").alias("v"),
                 F.col("trace_id").isNotNull().alias("keep")),
        F.struct(F.lit("span_id").alias("k"), F.col("span_id").alias("v"),
                 F.col("trace_id").isNotNull().alias("keep")))
    attrs = F.map_from_entries(F.transform(F.filter(entries, lambda e: e["keep"]),
                                           lambda e: F.struct(e["k"], e["v"])))
    return (calls.withColumn("_rendered", rendered_message(F.col("message_json")))
            .select("call_id", "ts", "service_name",
                    severity_number(F.col("level")).alias("severity_number"),
                    severity_text(F.col("level")).alias("severity_text"),
                    body.alias("body"), attrs.alias("attributes"),
                    "trace_id", "span_id"))


def stamp_resource(enriched: DataFrame, service_version: str = "1.0.0", scope_name: str = "nestjs-app",
                   scope_version: str = "1.0.0") -> DataFrame:
    """Records with the resource (service name and version) and the scope that
    produced them. A record's attributes never change its resource."""
    resource = F.create_map(F.lit("service.name"), F.col("service_name"), F.lit("service.version"), F.lit(service_version))
    return enriched.select("call_id", "ts", "severity_number", "severity_text", "body", "attributes",
                           resource.alias("resource"), F.lit(scope_name).alias("scope_name"),
                           F.lit(scope_version).alias("scope_version"))


def pack_log_batches(enriched: DataFrame, size: int = BATCH_RECORDS,
                     window_s: int = BATCH_SECONDS) -> DataFrame:
    """Cut records into export messages per service and ``window_s`` bucket,
    ``size`` records at most, ordered by (ts, call_id).

    The chunk number comes from a row number within (service, bucket); each
    chunk is then collected on its own, so no group larger than ``size``
    records is ever gathered.
    """
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / window_s) * window_s)
    w = Window.partitionBy("service_name", "bucket_start").orderBy("ts", "call_id")
    numbered = (enriched.withColumn("bucket_start", bucket)
                .withColumn("seq", ((F.row_number().over(w) - 1) / F.lit(size)).cast("int")))
    attr_list = F.transform(F.map_entries("attributes"), lambda e: F.struct(
        e["key"].alias("key"), F.struct(e["value"].alias("stringValue")).alias("value")))
    record = F.struct(
        F.col("ts").alias("_ts"), F.col("call_id").alias("_id"),
        (F.unix_micros("ts") * F.lit(1000)).cast("string").alias("timeUnixNano"),
        F.col("severity_number").alias("severityNumber"),
        F.col("severity_text").alias("severityText"),
        F.struct(F.col("body").alias("stringValue")).alias("body"),
        attr_list.alias("attributes"),
        F.col("trace_id").alias("traceId"), F.col("span_id").alias("spanId"))
    chunks = (numbered.groupBy("service_name", "bucket_start", "seq")
              .agg(F.collect_list(record).alias("_r"), F.count(F.lit(1)).alias("_n")))
    ordered = F.array_sort("_r", lambda a, b: F.when(a["_ts"] < b["_ts"], -1)
                           .when(a["_ts"] > b["_ts"], 1)
                           .when(a["_id"] < b["_id"], -1).when(a["_id"] > b["_id"], 1).otherwise(0))
    records = F.transform(ordered, lambda r: r.dropFields("_ts", "_id"))
    resource = F.struct(F.array(F.struct(
        F.lit("service.name").alias("key"),
        F.struct(F.col("service_name").alias("stringValue")).alias("value"))).alias("attributes"))
    message = F.struct(F.array(F.struct(
        resource.alias("resource"),
        F.array(F.struct(F.struct(F.lit("app-logger").alias("name")).alias("scope"),
                         records.alias("logRecords"))).alias("scopeLogs"))).alias("resourceLogs"))
    return chunks.select("service_name", "bucket_start", "seq",
                         F.col("_n").cast("int").alias("n_records"),
                         F.to_json(message).alias("value"))
