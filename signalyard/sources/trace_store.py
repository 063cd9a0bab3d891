"""The trace store: spans by start day and by shard of their trace ID.

Within a shard's files spans are sorted by trace ID and carry Bloom filters, so
fetching a trace opens the files of one shard and reads few of their rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.traces import SPAN_COLUMNS, first_copies
from signalyard.sources.store import read_stored, table_exists, write_batch

SHARDS = 16
NO_DAY = "none"  # day of spans without a start
SPAN_SCHEMA = (
    "trace_id string, span_id string, parent_span_id string, service_name string, name string, kind int, start_ns bigint, "
    "end_ns bigint, duration_ms double, status_code int, status_message string, attributes map<string,string>, "
    "events array<struct<name:string,ts_ns:bigint,attributes:map<string,string>>>, arrival_ts timestamp, batch_id bigint")


def _shard(trace_id: Column) -> Column:
    return (F.crc32(trace_id.cast("binary")) % SHARDS).cast("int")


def store_spans(arrivals: DataFrame, path: str, batch_id: int) -> None:
    """Adds the spans of one micro-batch that the store doesn't hold yet.

    ``arrivals`` comes from ``traces.span_arrivals``. Only the start days that
    it touches are read. A copy that arrived before the stored one is added
    too; ``stored_spans`` then returns the earlier.
    """
    spark = arrivals.sparkSession
    day = F.coalesce(F.date_format(F.timestamp_micros(F.expr("start_ns div 1000")), "yyyy-MM-dd"), F.lit(NO_DAY))
    spans = (first_copies(arrivals, "batch_id").withColumn("start_date", day)
             .withColumn("shard", _shard(F.col("trace_id"))).persist())
    fresh = spans
    if table_exists(spark, path):
        days = [r.start_date for r in spans.select("start_date").distinct().collect()]
        held = (read_stored(spark, path, SPAN_SCHEMA + ", batch int, start_date string, shard int")
                .where(F.col("start_date").isin(days) & (F.col("batch") < batch_id))
                .select("shard", "trace_id", "span_id", F.struct("arrival_ts", "batch_id").alias("held")))
        same = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in ("shard", "trace_id", "span_id")]
        earlier = F.col("old.held") <= F.struct("new.arrival_ts", "new.batch_id")
        fresh = spans.alias("new").join(held.alias("old"), [*same, earlier], "left_anti")
    write_batch(fresh.repartition("start_date", "shard").sortWithinPartitions("start_date", "shard", "trace_id"), path, batch_id,
                "start_date", "shard", **{"parquet.bloom.filter.enabled#trace_id": "true", "parquet.bloom.filter.expected.ndv#trace_id": "100000"})
    spans.unpersist()


def stored_spans(spark: SparkSession, path: str) -> DataFrame:
    """All spans of the store, each once."""
    return first_copies(read_stored(spark, path, SPAN_SCHEMA))


def find_traces(spark: SparkSession, path: str, trace_ids: Sequence[str] | DataFrame) -> DataFrame:
    """All spans of the traces asked for, in any case; ``found`` is false in the single row of an ID without spans.

    ``trace_ids`` is a list or a table with a ``trace_id`` column. Nulls are
    ignored and repeated IDs count once.
    """
    spans = read_stored(spark, path, SPAN_SCHEMA + ", shard int")
    if isinstance(trace_ids, DataFrame):
        wanted = trace_ids.where("trace_id is not null").select(F.lower("trace_id").alias("trace_id")).distinct()
        spans = spans.join(wanted.withColumn("shard", _shard(F.col("trace_id"))), ["shard", "trace_id"], "left_semi")
    else:
        ids = sorted({t.lower() for t in trace_ids if t is not None})
        wanted = spark.createDataFrame([(t,) for t in ids], "trace_id string")
        spans = spans.where(F.col("shard").isin(sorted({crc32(t.encode()) % SHARDS for t in ids})) & F.col("trace_id").isin(ids))
    found = first_copies(spans).withColumn("found", F.lit(True))
    return wanted.join(found, "trace_id", "left").select(
        "trace_id", F.coalesce("found", F.lit(False)).alias("found"), *[c for c in SPAN_COLUMNS if c != "trace_id"])
