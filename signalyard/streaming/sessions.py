"""Sessions of traces: bursts of arriving spans that close after a pause.

Closed sessions stand in a table by day; those that can still grow are kept in
a snapshot per micro-batch. Stored sessions are read again only for spans that
arrive behind the newest arrival, and only from the days these can touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.sources.store import read_stored, table_exists, write_batch

SESSION = ["trace_id", "session_start", "session_end", "spans"]
SESSION_SCHEMA = "trace_id string, session_start timestamp, session_end timestamp, spans bigint"
CLOSED_SCHEMA = SESSION_SCHEMA + ", removed boolean, batch int, day string"


def merge_sessions(sessions: DataFrame, idle_s: int) -> DataFrame:
    """Joins the sessions of each trace that lie at most ``idle_s`` seconds apart."""
    order = Window.partitionBy("trace_id").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - F.unix_micros(reach) > idle_s * 1_000_000
    return (sessions.withColumn("pause", F.coalesce(pause.cast("int"), F.lit(0))).withColumn("part", F.sum("pause").over(order))
            .groupBy("trace_id", "part").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                             F.sum("spans").alias("spans")).select(*SESSION))


def _newest(closed: DataFrame) -> DataFrame:
    """The last version of every closed session, without those that were joined to an earlier one."""
    last = closed.groupBy("trace_id", "session_start").agg(F.max_by(F.struct("session_end", "spans", "removed"), "batch").alias("last"))
    return last.where("not last.removed").select("trace_id", "session_start", "last.session_end", "last.spans")


def update_sessions(arrivals: DataFrame, newest: dt.datetime | None, path: str, batch_id: int, idle_s: int = 10) -> None:
    """Adds one micro-batch of arrivals (trace_id, arrival_ts, spans) to the sessions at ``path``.

    ``newest`` is the last arrival time in the micro-batch, that of unreadable
    exports included. A session closes when an arrival more than ``idle_s``
    seconds after its end has been read.
    """
    spark = arrivals.sparkSession
    before = None
    new = arrivals.select("trace_id", F.col("arrival_ts").alias("session_start"), F.col("arrival_ts").alias("session_end"), "spans").persist()
    touched = new
    if table_exists(spark, f"{path}/clock/batch={batch_id - 1}"):
        before = read_stored(spark, f"{path}/clock/batch={batch_id - 1}", "newest timestamp").first()[0]
        touched = touched.union(read_stored(spark, f"{path}/open/batch={batch_id - 1}", SESSION_SCHEMA))
    clock = max([t for t in (before, newest) if t is not None], default=None)
    late = new.where(F.col("session_start") < F.lit(before))
    first = late.agg(F.min("session_start")).first()[0]
    closed = spark.createDataFrame([], SESSION_SCHEMA)
    if first is not None and table_exists(spark, f"{path}/closed"):
        since = F.date_format(F.lit(first) - F.expr(f"interval {idle_s} seconds"), "yyyy-MM-dd")
        closed = _newest(read_stored(spark, f"{path}/closed", CLOSED_SCHEMA).where((F.col("day") >= since) & (F.col("batch") < batch_id))
                         .join(late.select("trace_id").distinct(), "trace_id", "left_semi")).persist()
    merged = merge_sessions(touched.union(closed), idle_s).withColumn(
        "over", F.coalesce(F.unix_micros(F.lit(clock)) - F.unix_micros("session_end") > idle_s * 1_000_000, F.lit(False))).persist()
    done = merged.where("over").select(*SESSION)
    gone = closed.join(done.select("trace_id", "session_start"), ["trace_id", "session_start"], "left_anti").select(*SESSION)
    changed = done.join(closed, SESSION, "left_anti").select(*SESSION, F.lit(False).alias("removed")).union(gone.withColumn("removed", F.lit(True)))
    write_batch(changed.withColumn("day", F.date_format("session_end", "yyyy-MM-dd")), f"{path}/closed", batch_id, "day")
    merged.where("not over").select(*SESSION).write.mode("overwrite").parquet(f"{path}/open/batch={batch_id}")
    spark.createDataFrame([(clock,)], "newest timestamp").write.mode("overwrite").parquet(f"{path}/clock/batch={batch_id}")
    for cached in (new, closed, merged):
        cached.unpersist()


def stored_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All sessions, with ``closed``."""
    last = read_stored(spark, f"{path}/clock", "newest timestamp, batch int").agg(F.max("batch")).first()[0]
    still_open = read_stored(spark, f"{path}/open/batch={last}", SESSION_SCHEMA).withColumn("closed", F.lit(False))
    return _newest(read_stored(spark, f"{path}/closed", CLOSED_SCHEMA)).withColumn("closed", F.lit(True)).union(still_open)
