"""What lies behind failures: incidents of a service, and where each failed request went wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.severity import ERROR_SEVERITY
from signalyard.operators.requests import distinct_requests, error_spike_detection, is_error

INCIDENT = ["service_name", "incident_start"]


def join_spikes(spikes: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Incidents (service_name, incident_start, incident_end): spike minutes of a service at most ``gap_minutes`` apart."""
    order = Window.partitionBy("service_name").orderBy("minute")
    apart = F.unix_seconds("minute") - F.unix_seconds(F.lag("minute").over(order)) > 60 * gap_minutes
    return (spikes.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("incident", F.sum("apart").over(order))
            .groupBy("service_name", "incident")
            .agg(F.min("minute").alias("incident_start"), (F.max("minute") + F.expr("interval 1 minute")).alias("incident_end")).drop("incident"))


def most_frequent(counted: DataFrame, value: str, *keys: str) -> DataFrame:
    """Per key the ``value`` with the highest ``n``; ties go to the smaller text, null last."""
    order = F.struct(-F.col("n"), F.col(value).isNull(), F.col(value))
    return counted.groupBy(*keys).agg(F.min_by(value, order).alias(value))


def incident_report(requests: DataFrame, spans_df: DataFrame, records: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Incidents with the requests, worst route, stored traces, main exception and error log lines behind each.

    An incident is cut into its minutes, so requests meet it in an equi-join on
    (service, minute). Log lines and spans join the trace IDs of failed
    requests only.
    """
    incidents = join_spikes(error_spike_detection(requests), gap_minutes)
    minutes = incidents.select(*INCIDENT, F.explode(F.expr(
        "sequence(incident_start, incident_end - interval 1 minute, interval 1 minute)")).alias("minute"))
    inside = (distinct_requests(requests).select("request_id", "service_name", "http_route", "status_code", F.lower("trace_id").alias("trace_id"),
                                                 F.date_trunc("minute", "ts").alias("minute"))
              .join(minutes, ["service_name", "minute"]))
    errors = inside.where(is_error(F.col("status_code")))
    counts = inside.groupBy(*INCIDENT).agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(is_error(F.col("status_code")), 1)).alias("errors"))
    routes = most_frequent(errors.groupBy(*INCIDENT, F.col("http_route").alias("top_route")).agg(F.count(F.lit(1)).alias("n")), "top_route", *INCIDENT)
    failed = errors.where("trace_id is not null").select(*INCIDENT, "trace_id").distinct()
    spans = failed.join(spans_df.select("trace_id", "events"), "trace_id")
    stored = spans.groupBy(*INCIDENT).agg(F.count_distinct("trace_id").alias("traces"))
    thrown = (spans.select(*INCIDENT, F.explode("events").alias("event")).where("event.name = 'exception'")
              .select(*INCIDENT, F.col("event.attributes")["exception.type"].alias("top_exception")).where("top_exception is not null"))
    exceptions = most_frequent(thrown.groupBy(*INCIDENT, "top_exception").agg(F.count(F.lit(1)).alias("n")), "top_exception", *INCIDENT)
    lines = (records.where(F.col("severity_number") >= ERROR_SEVERITY).select(F.lower("trace_id").alias("trace_id"))
             .join(failed, "trace_id").groupBy(*INCIDENT).agg(F.count(F.lit(1)).alias("error_logs")))
    report = incidents
    for part in (counts, routes, stored, exceptions, lines):
        report = report.join(part, INCIDENT, "left")
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return report.select(*INCIDENT, "incident_end", "requests", "errors", "top_route", none("traces"), "top_exception", none("error_logs"))


def first_exception(events: Column) -> Column:
    """Type of the earliest exception event, by time and then by place in the list."""
    thrown = F.filter(F.transform(events, lambda e, at: F.struct(
        e["ts_ns"].isNull().alias("timeless"), e["ts_ns"].alias("ts_ns"), at.alias("at"), e["name"].alias("name"),
        F.try_element_at(e["attributes"], F.lit("exception.type")).alias("type"))), lambda e: e["name"] == "exception")
    return F.array_min(thrown)["type"]


def failure_origins(spans_df: DataFrame) -> DataFrame:
    """Per trace the span where its failure began: failed itself, without a failed child, the earliest of these."""
    failed = spans_df.where("status_code = 2")
    parents = failed.select("trace_id", F.col("parent_span_id").alias("span_id"))
    order = F.struct(F.col("start_ns").isNull(), "start_ns", "span_id")
    origin = F.struct("service_name", "name", "status_message", first_exception(F.col("events")).alias("exception_type"))
    return (failed.join(parents, ["trace_id", "span_id"], "left_anti").groupBy("trace_id").agg(F.min_by(origin, order).alias("origin"))
            .select("trace_id", F.col("origin.service_name").alias("cause_service"), F.col("origin.name").alias("cause_span"),
                    F.col("origin.status_message").alias("cause_message"), "origin.exception_type"))


def failed_request_causes(requests: DataFrame, spans_df: DataFrame, records: DataFrame) -> DataFrame:
    """Every failed request with the span where its trace began to fail and its number of error log lines."""
    failed = (distinct_requests(requests).where(is_error(F.col("status_code")))
              .select("request_id", "ts", "service_name", "http_route", "status_code", F.lower("trace_id").alias("trace_id")))
    wanted = failed.select("trace_id").where("trace_id is not null").distinct()
    spans = spans_df.join(wanted, "trace_id", "left_semi")
    found = spans.select("trace_id").distinct().withColumn("trace_found", F.lit(True))
    lines = (records.where(F.col("severity_number") >= ERROR_SEVERITY).select(F.lower("trace_id").alias("trace_id"))
             .groupBy("trace_id").agg(F.count(F.lit(1)).alias("error_logs")))
    joined = failed
    for part in (found, failure_origins(spans), lines):
        joined = joined.join(part, "trace_id", "left")
    return joined.select("request_id", "ts", "service_name", "http_route", "status_code", F.coalesce("trace_found", F.lit(False)).alias("trace_found"),
                         "cause_service", "cause_span", "cause_message", "exception_type", F.coalesce("error_logs", F.lit(0)).alias("error_logs"))
