"""The way of each traced request through the system, on one time line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.operators.logs import RECORD_KEY
from signalyard.operators.requests import distinct_requests
from signalyard.session import checkpointed

SLICE_NS = 1_000_000_000  # entries of a trace are ranked second by second


def journey_entries(requests: DataFrame, spans_df: DataFrame, records: DataFrame) -> DataFrame:
    """Requests, spans, span events and log records that carry a request's trace ID (in any case)."""
    def entries(rows: DataFrame, source: str, ref: Column, at_ns: Column | str, text: str) -> DataFrame:
        at = F.col(at_ns) if isinstance(at_ns, str) else at_ns
        return rows.select(F.lower("trace_id").alias("trace_id"), F.lit(source).alias("source"), ref.alias("ref"),
                           at.alias("at_ns"), "service_name", F.col(text).alias("text"))

    traced = distinct_requests(requests.select("request_id", "ts", "service_name", "url_path", "trace_id").where("trace_id <> ''"))
    events = spans_df.select("trace_id", "span_id", "service_name", F.posexplode("events").alias("place", "event"))
    ids = requests.where("trace_id <> ''").select(F.lower("trace_id").alias("trace_id")).distinct()
    found = [entries(spans_df, "span", F.col("span_id"), "start_ns", "name"),
             entries(events, "event", F.concat_ws("/", "span_id", "place"), "event.ts_ns", "event.name"),
             entries(records, "log", F.concat_ws("/", *RECORD_KEY), "ts_ns", "body")]
    return (reduce(DataFrame.unionByName, found).join(ids, "trace_id", "left_semi")
            .unionByName(entries(traced, "request", F.col("request_id").cast("string"), F.try_multiply(F.unix_micros("ts"), F.lit(1000)), "url_path")))


def request_journey(requests: DataFrame, spans_df: DataFrame, records: DataFrame) -> DataFrame:
    """All entries of every traced request, numbered by time; entries at the same time share a ``step``.

    Entries without a time have no step. Each second of a trace is ranked by
    itself and continues the count of the seconds before it, so an ID that very
    many entries share is never sorted in one task.
    """
    entries = checkpointed(journey_entries(requests, spans_df, records).withColumn("slice", F.expr(f"at_ns div {SLICE_NS}")))
    timed = entries.where("at_ns is not null")
    before = Window.partitionBy("trace_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (timed.groupBy("trace_id", "slice").agg(F.count(F.lit(1)).alias("n"), F.min("at_ns").alias("first_ns"))
              .select("trace_id", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                      F.min("first_ns").over(Window.partitionBy("trace_id")).alias("start_ns")))
    within = F.rank().over(Window.partitionBy("trace_id", "slice").orderBy("at_ns"))
    numbered = (timed.withColumn("step", within).join(slices, ["trace_id", "slice"])
                .withColumn("step", F.col("step") + F.col("earlier"))
                .withColumn("offset_ms", (F.col("at_ns") - F.col("start_ns")) / F.lit(1e6)))
    return (numbered.unionByName(entries.where("at_ns is null"), allowMissingColumns=True)
            .select("trace_id", "source", "ref", "step", "at_ns", "offset_ms", "service_name", "text"))
