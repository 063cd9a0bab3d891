"""Trace operators: span flattening, trace trees, summaries and service graphs.

Spans are keyed by (trace_id, span_id). Every per-trace computation is either
a grouped aggregate (partial aggregation keeps a very large trace cheap) or a
join on the (trace_id, span_id) pair, so one huge trace never lands in a
single task as a collected list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.json import (
    is_object_sql, otlp_attributes_sql, resource_attr_sql, whole_json_sql)
from signalyard.session import checkpointed

SPAN_COLUMNS = ["trace_id", "span_id", "parent_span_id", "service_name", "name", "kind",
                "start_ns", "end_ns", "duration_ms", "status_code", "status_message",
                "attributes", "events", "arrival_ts"]
_RS_ATTRS = "try_variant_get(rs, '$.resource.attributes', 'array<variant>')"
_EMPTY = "CAST(array() AS array<variant>)"
_EVENT_ATTRS = "try_variant_get(e, '$.attributes', 'array<variant>')"


def _items(parent: str, field: str) -> str:
    return (f"(CASE WHEN {is_object_sql(parent)} THEN coalesce(try_variant_get("
            f"{parent}, '$.{field}', 'array<variant>'), {_EMPTY}) ELSE {_EMPTY} END)")


def span_arrivals(batches: DataFrame, *keep: str) -> DataFrame:
    """Every span of every trace batch that parses, with the batch's
    ``batch_id``, ``arrival_ts`` and columns named in ``keep`` (a span exported
    twice appears twice)."""
    parsed = batches.withColumn("_v", F.expr(whole_json_sql("value")))
    rss = parsed.withColumn("_rss", F.expr(
        f"CASE WHEN {is_object_sql('_v')} THEN coalesce(try_variant_get(_v, "
        f"'$.resourceSpans', 'array<variant>'), {_EMPTY}) END"))
    flat = (f"flatten(transform(_rss, (rs, i) -> flatten(transform({_items('rs', 'scopeSpans')}, "
            f"ss -> transform({_items('ss', 'spans')}, sp -> struct(i AS ri, sp AS sp))))))")
    with_res = rss.withColumn("_svc", F.expr(
        f"transform(_rss, rs -> {resource_attr_sql(_RS_ATTRS, 'service.name')})"))
    exploded = with_res.select("batch_id", "arrival_ts", *keep, "_svc",
                               F.explode(F.expr(flat)).alias("_s"))
    sp = "_s.sp"

    def g(path: str) -> F.Column:
        return F.expr(f"try_variant_get({sp}, '$.{path}', 'string')")

    end_raw = F.expr(f"try_cast(try_variant_get({sp}, '$.endTimeUnixNano', 'string') AS bigint)")
    events = F.expr(
        f"transform(filter({_items(sp, 'events')}, e -> {is_object_sql('e')}), e -> struct("
        f"try_variant_get(e, '$.name', 'string') AS name, "
        f"try_cast(try_variant_get(e, '$.timeUnixNano', 'string') AS bigint) AS ts_ns, "
        f"{otlp_attributes_sql(_EVENT_ATTRS)} AS attributes))")
    rows = (exploded.filter(F.expr(is_object_sql(sp)))
            .select(
                "batch_id", "arrival_ts", *keep,
                F.lower(g("traceId")).alias("trace_id"),
                F.lower(g("spanId")).alias("span_id"),
                F.nullif(F.lower(g("parentSpanId")), F.lit("")).alias("parent_span_id"),
                F.expr("_svc[_s.ri]").alias("service_name"),
                g("name").alias("name"),
                F.expr(f"try_cast(try_variant_get({sp}, '$.kind', 'double') AS int)").alias("kind"),
                F.expr(f"try_cast(try_variant_get({sp}, '$.startTimeUnixNano', 'string') AS bigint)").alias("start_ns"),
                F.when(end_raw != 0, end_raw).alias("end_ns"),
                F.coalesce(F.expr(f"try_cast(try_variant_get({sp}, '$.status.code', 'double') AS int)"),
                           F.lit(0)).alias("status_code"),
                F.expr(f"try_variant_get({sp}, '$.status.message', 'string')").alias("status_message"),
                F.expr(otlp_attributes_sql(f"try_variant_get({sp}, '$.attributes', 'array<variant>')")).alias("attributes"),
                events.alias("events"))
            .withColumn("duration_ms", (F.col("end_ns") - F.col("start_ns")) / F.lit(1e6)))
    return rows


def spans(batches: DataFrame) -> DataFrame:
    """One row per (trace_id, span_id); a span exported more than once keeps
    the copy with the earliest arrival (then smallest batch_id)."""
    return first_copies(span_arrivals(batches))


def first_copies(arrivals: DataFrame, *keep: str) -> DataFrame:
    """The earliest copy of every identified span among ``span_arrivals``, with columns named in ``keep``."""
    arrivals = arrivals.filter(F.col("trace_id").isNotNull() & F.col("span_id").isNotNull())
    payload = [c for c in [*SPAN_COLUMNS, *keep] if c not in ("trace_id", "span_id")]
    first = F.struct("arrival_ts", "batch_id")
    # One min_by per column, so Catalyst drops the columns a caller never
    # reads (down to the JSON extraction) instead of building whole rows.
    kept = (arrivals.groupBy("trace_id", "span_id")
            .agg(*[F.min_by(c, first).alias(c) for c in payload]))
    return kept.select(*SPAN_COLUMNS, *keep)


def with_parent_flag(spans_df: DataFrame) -> DataFrame:
    """Add ``has_parent`` (parent found in the trace) and ``orphan`` (a parent
    is named but never arrived), via one join on (trace_id, span_id)."""
    parents = spans_df.select("trace_id", F.col("span_id").alias("parent_span_id"),
                              F.lit(True).alias("has_parent"))
    joined = spans_df.join(parents, on=["trace_id", "parent_span_id"], how="left")
    return (joined.withColumn("has_parent", F.coalesce("has_parent", F.lit(False)))
            .withColumn("orphan", F.col("parent_span_id").isNotNull() & ~F.col("has_parent")))


def orphan_spans(spans_df: DataFrame) -> DataFrame:
    parents = spans_df.select("trace_id", F.col("span_id").alias("parent_span_id"))
    return (spans_df.filter(F.col("parent_span_id").isNotNull())
            .join(parents, on=["trace_id", "parent_span_id"], how="left_anti")
            .select("trace_id", "span_id", "parent_span_id", "service_name", "name"))


def trace_info(spans_df: DataFrame) -> DataFrame:
    """Per trace: span count and the root (null parent, earliest start, then
    smallest span_id) service and name."""
    root_order = F.when(F.col("parent_span_id").isNull(), F.struct("start_ns", "span_id"))
    return (spans_df.groupBy("trace_id")
            .agg(F.count(F.lit(1)).alias("span_count"),
                 F.min_by(F.struct("service_name", "name"), root_order).alias("_root"))
            .select("trace_id", "span_count", F.col("_root.service_name").alias("root_service"),
                    F.col("_root.name").alias("root_name")))


def trace_summary(spans_df: DataFrame) -> DataFrame:
    """One row per trace: root, size, services, start, duration, error, orphans."""
    flagged = with_parent_flag(spans_df)
    root_order = F.when(F.col("parent_span_id").isNull(), F.struct("start_ns", "span_id"))
    agg = flagged.groupBy("trace_id").agg(
        F.min_by(F.struct("service_name", "name"), root_order).alias("_root"),
        F.count(F.lit(1)).alias("spans"),
        F.countDistinct("service_name").alias("services"),
        F.min("start_ns").alias("_start"),
        F.max("end_ns").alias("_end"),
        F.max(F.col("status_code") == 2).alias("error"),
        F.count(F.when(F.col("orphan"), 1)).alias("orphans"))
    return agg.select(
        "trace_id", F.col("_root.service_name").alias("root_service"),
        F.col("_root.name").alias("root_name"), "spans", "services",
        F.timestamp_micros(F.expr("_start div 1000")).alias("start"),
        ((F.col("_end") - F.col("_start")) / F.lit(1e6)).alias("duration_ms"),
        F.coalesce("error", F.lit(False)).alias("error"), "orphans")


def trace_tree(spans_df: DataFrame, trace_ids: Sequence[str] | DataFrame | None = None,
               checkpoint: bool = True) -> DataFrame:
    """Depth of every span and its start offset from the trace start.

    Roots (no parent, or a parent that never arrived) have depth 0. Depths
    come from pointer jumping: each round a span adopts its ancestor's
    ancestor and the distance doubles, so a chain of length L is resolved in
    about log2(L) rounds, each one equi-join on (trace_id, span_id). Spans on
    a cycle never reach a root and keep a null depth. Each round's state is
    checkpointed to cut the lineage.
    """
    chosen = spans_df
    if isinstance(trace_ids, DataFrame):
        chosen = spans_df.join(trace_ids.select("trace_id").distinct(), "trace_id", "left_semi")
    elif trace_ids is not None:
        chosen = spans_df.filter(F.col("trace_id").isin(list(trace_ids)))
    chosen = chosen.select("trace_id", "span_id", "parent_span_id", "service_name", "name",
                           "start_ns")
    if checkpoint:
        chosen = checkpointed(chosen)
    flagged = with_parent_flag(chosen)
    state = flagged.select(
        "trace_id", "span_id",
        F.when(F.col("has_parent"), F.col("parent_span_id")).alias("anc"),
        F.when(F.col("has_parent"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.when(~F.col("has_parent"), F.lit(0)).cast("long").alias("depth"))
    largest = chosen.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(largest + 1)) + 1)
    for _ in range(rounds):
        if checkpoint:
            state = checkpointed(state)
        if state.filter(F.col("depth").isNull() & F.col("anc").isNotNull()).isEmpty():
            break
        p = state.select("trace_id", F.col("span_id").alias("anc"), F.col("anc").alias("p_anc"),
                         F.col("dist").alias("p_dist"), F.col("depth").alias("p_depth"))
        j = state.join(p, on=["trace_id", "anc"], how="left")
        todo = F.col("depth").isNull() & F.col("anc").isNotNull()
        state = j.select(
            "trace_id", "span_id",
            F.when(todo & F.col("p_depth").isNull(), F.col("p_anc"))
             .when(todo, F.lit(None)).otherwise(F.col("anc")).alias("anc"),
            F.when(todo & F.col("p_depth").isNull(), F.col("dist") + F.col("p_dist"))
             .otherwise(F.col("dist")).alias("dist"),
            F.when(todo & F.col("p_depth").isNotNull(), F.col("dist") + F.col("p_depth"))
             .otherwise(F.col("depth")).alias("depth"))
    starts = chosen.groupBy("trace_id").agg(F.min("start_ns").alias("_t0"))
    out = (flagged.join(state.select("trace_id", "span_id", "depth"), ["trace_id", "span_id"])
           .join(starts, "trace_id"))
    return out.select("trace_id", "span_id", "parent_span_id", "service_name", "name",
                      F.col("depth").cast("int").alias("depth"), "orphan",
                      ((F.col("start_ns") - F.col("_t0")) / F.lit(1e6)).alias("offset_ms"))


def arrival_counts(batches: DataFrame) -> DataFrame:
    """Spans per distinct batch and trace (batch_id, trace_id, arrival_ts,
    spans). Copies of a batch are removed after counting, so no export text is
    shuffled."""
    rows = batches.withColumn("_row", F.monotonically_increasing_id())
    return (span_arrivals(rows, "_row").filter(F.col("trace_id").isNotNull())
            .groupBy("_row", "batch_id", "trace_id", "arrival_ts").agg(F.count(F.lit(1)).alias("spans"))
            .dropDuplicates(["batch_id", "trace_id"]).drop("_row"))


def trace_sessions(counts: DataFrame, idle_s: int = 10) -> DataFrame:
    """Sessions of span arrivals per trace that close after ``idle_s`` seconds
    without a new span (an arrival exactly ``idle_s`` later stays in).

    ``counts`` has trace_id, arrival_ts and spans. Arrivals at the same time
    are added up first, so a trace's task sorts times and not spans."""
    times = counts.groupBy("trace_id", "arrival_ts").agg(F.sum("spans").alias("spans"))
    return (times.groupBy("trace_id", F.session_window("arrival_ts", f"{idle_s} seconds"))
            .agg(F.min("arrival_ts").alias("session_start"),
                 F.max("arrival_ts").alias("session_end"),
                 F.sum("spans").alias("spans"))
            .select("trace_id", "session_start", "session_end", "spans"))


def call_edges(spans_df: DataFrame) -> DataFrame:
    """Child spans joined to their parent span: caller and callee services."""
    parents = spans_df.select("trace_id", F.col("span_id").alias("parent_span_id"),
                              F.col("service_name").alias("caller"))
    return spans_df.join(parents, ["trace_id", "parent_span_id"]).withColumnRenamed(
        "service_name", "callee")


def service_dependency_graph(spans_df: DataFrame) -> DataFrame:
    return (call_edges(spans_df).groupBy("caller", "callee")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(F.col("status_code") == 2, 1)).alias("errors"),
                 F.avg("duration_ms").alias("avg_ms")))


def service_call_closure(spans_df: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Every (source, target) service pair reachable along call edges, with
    the fewest hops. Breadth-first: each round extends the newest paths by one
    edge and keeps only pairs not seen before, until none are new."""
    edges = (service_dependency_graph(spans_df).filter(F.col("caller") != F.col("callee"))
             .select(F.col("caller").alias("source"), F.col("callee").alias("target")))
    if checkpoint:
        edges = checkpointed(edges)
    reach = edges.withColumn("hops", F.lit(1))
    frontier = reach
    hops = 1
    while True:
        if checkpoint:
            reach = checkpointed(reach)
            frontier = checkpointed(frontier)
        if frontier.isEmpty():
            break
        hops += 1
        step = (frontier.select("source", F.col("target").alias("via"))
                .join(edges.select(F.col("source").alias("via"), "target"), "via")
                .filter(F.col("source") != F.col("target"))
                .select("source", "target").distinct())
        new = step.join(reach, ["source", "target"], "left_anti").withColumn("hops", F.lit(hops))
        reach = reach.unionByName(new)
        frontier = new
    return reach.select("source", "target", F.col("hops").cast("int").alias("hops"))


def span_self_time(spans_df: DataFrame) -> DataFrame:
    """Span duration minus the union of its direct children's intervals
    (clipped to the span). The union length is a running maximum over the
    children sorted by start: each child adds what reaches past all earlier
    ones."""
    ended = spans_df.filter(F.col("end_ns").isNotNull())
    parents = ended.select("trace_id", F.col("span_id").alias("parent_span_id"),
                           F.col("start_ns").alias("ps"), F.col("end_ns").alias("pe"))
    kids = (ended.join(parents, ["trace_id", "parent_span_id"])
            .select("trace_id", "parent_span_id", "span_id",
                    F.greatest("start_ns", "ps").alias("cs"), F.least("end_ns", "pe").alias("ce"))
            .filter(F.col("ce") > F.col("cs")))
    w = (Window.partitionBy("trace_id", "parent_span_id").orderBy("cs", "ce", "span_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.max("ce").over(w)
    added = F.greatest(F.col("ce") - F.greatest(F.col("cs"), F.coalesce(reach, F.col("cs"))),
                       F.lit(0))
    covered = (kids.withColumn("_add", added).groupBy("trace_id", "parent_span_id")
               .agg(F.sum("_add").alias("covered"))
               .withColumnRenamed("parent_span_id", "span_id"))
    out = ended.join(covered, ["trace_id", "span_id"], "left")
    return out.select(
        "trace_id", "span_id", "service_name", "name", "duration_ms",
        ((F.col("end_ns") - F.col("start_ns") - F.coalesce("covered", F.lit(0))) / F.lit(1e6))
        .alias("self_ms"))


def exception_summary(spans_df: DataFrame) -> DataFrame:
    ev = (spans_df.select("trace_id", "service_name", F.explode("events").alias("e"))
          .filter(F.col("e.name") == "exception"))
    return (ev.groupBy("service_name",
                       F.col("e.attributes")["exception.type"].alias("exception_type"),
                       F.col("e.attributes")["exception.message"].alias("exception_message"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("trace_id").alias("traces"),
                 F.timestamp_micros(F.expr("min(e.ts_ns) div 1000")).alias("first_seen"),
                 F.timestamp_micros(F.expr("max(e.ts_ns) div 1000")).alias("last_seen")))


def slow_traces_top_k(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k slowest traces per root service and day. ``row_number() <= k``
    lets Spark keep only k rows per group on each partition before the
    shuffle."""
    df = (summary.filter(F.col("root_service").isNotNull() & F.col("duration_ms").isNotNull())
          .withColumn("day", F.date_format("start", "yyyy-MM-dd")))
    w = Window.partitionBy("root_service", "day").orderBy(F.col("duration_ms").desc(),
                                                           F.col("trace_id").asc())
    return (df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("root_service", "day", F.col("rank").cast("int").alias("rank"),
                    "trace_id", "duration_ms"))


def db_statement_stats(spans_df: DataFrame) -> DataFrame:
    stmt = F.col("attributes")["db.statement"]
    return (spans_df.filter(stmt.isNotNull())
            .groupBy("service_name", stmt.alias("statement"))
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("duration_ms").alias("total_ms"),
                 F.max("duration_ms").alias("max_ms"),
                 F.count(F.when(F.col("status_code") == 2, 1)).alias("errors")))
