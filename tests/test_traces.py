"""Trace trees, orphans, self time and the service closure against direct
per-trace computations."""

from __future__ import annotations

import os
from collections import deque

import pytest

from signalyard.operators import traces
from signalyard.plans import trace_jobs


@pytest.fixture(scope="module")
def spans_rows(spark, data_root):
    return [r.asDict() for r in trace_jobs.trace_spans(spark, os.path.join(data_root, "odd")).collect()]


def test_spans_unique(spans_rows):
    keys = [(r["trace_id"], r["span_id"]) for r in spans_rows]
    assert len(keys) == len(set(keys))


def test_tree_depths(spark, data_root, spans_rows):
    by_trace = {}
    for r in spans_rows:
        by_trace.setdefault(r["trace_id"], {})[r["span_id"]] = r
    expected = {}
    for tid, spans in by_trace.items():
        def depth(sid, seen=()):
            p = spans[sid]["parent_span_id"]
            if p is None or p not in spans:
                return 0
            if sid in seen:
                return None
            d = depth(p, seen + (sid,))
            return None if d is None else d + 1
        t0 = min(s["start_ns"] for s in spans.values())
        for sid, s in spans.items():
            orphan = s["parent_span_id"] is not None and s["parent_span_id"] not in spans
            expected[(tid, sid)] = (depth(sid), orphan, round((s["start_ns"] - t0) / 1e6, 6))
    got = {(r.trace_id, r.span_id): (r.depth, r.orphan, round(r.offset_ms, 6))
           for r in trace_jobs.trace_tree(spark, os.path.join(data_root, "odd")).collect()}
    assert got == expected


def test_tree_handles_cycles_and_chains(spark):
    rows = [("t", "a", None, 0), ("t", "b", "a", 1), ("t", "c", "b", 2), ("t", "d", "c", 3),
            ("t", "e", "d", 4), ("t", "x", "y", 5), ("t", "y", "x", 6), ("u", "o", "gone", 7)]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string, start_ns bigint") \
        .selectExpr("*", "'svc' AS service_name", "'op' AS name")
    got = {r.span_id: (r.depth, r.orphan) for r in traces.trace_tree(df).collect()}
    assert got == {"a": (0, False), "b": (1, False), "c": (2, False), "d": (3, False),
                   "e": (4, False), "x": (None, False), "y": (None, False), "o": (0, True)}


def test_orphans(spark, data_root, spans_rows):
    ids = {(r["trace_id"], r["span_id"]) for r in spans_rows}
    expected = {(r["trace_id"], r["span_id"]) for r in spans_rows
                if r["parent_span_id"] is not None and (r["trace_id"], r["parent_span_id"]) not in ids}
    got = {(r.trace_id, r.span_id) for r in trace_jobs.orphan_spans(spark, os.path.join(data_root, "odd")).collect()}
    assert got == expected


def test_self_time(spark, data_root, spans_rows):
    kids = {}
    for r in spans_rows:
        if r["end_ns"] is not None and r["parent_span_id"] is not None:
            kids.setdefault((r["trace_id"], r["parent_span_id"]), []).append((r["start_ns"], r["end_ns"]))
    expected = {}
    for r in spans_rows:
        if r["end_ns"] is None:
            continue
        ivs = sorted((max(s, r["start_ns"]), min(e, r["end_ns"]))
                     for s, e in kids.get((r["trace_id"], r["span_id"]), []))
        covered, reach = 0, None
        for s, e in ivs:
            if e <= s:
                continue
            if reach is None or s >= reach:
                covered += e - s
                reach = e
            elif e > reach:
                covered += e - reach
                reach = e
        expected[(r["trace_id"], r["span_id"])] = round((r["end_ns"] - r["start_ns"] - covered) / 1e6, 6)
    got = {(r.trace_id, r.span_id): round(r.self_ms, 6)
           for r in trace_jobs.span_self_time(spark, os.path.join(data_root, "odd")).collect()}
    assert got == expected


def test_call_closure(spark, data_root, spans_rows):
    ids = {(r["trace_id"], r["span_id"]): r["service_name"] for r in spans_rows}
    edges = set()
    for r in spans_rows:
        caller = ids.get((r["trace_id"], r["parent_span_id"]))
        if caller is not None and caller != r["service_name"]:
            edges.add((caller, r["service_name"]))
    expected = {}
    for src in {a for a, _ in edges}:
        dist, q = {src: 0}, deque([src])
        while q:
            n = q.popleft()
            for a, b in edges:
                if a == n and b not in dist:
                    dist[b] = dist[n] + 1
                    q.append(b)
        expected.update({(src, t): d for t, d in dist.items() if t != src})
    got = {(r.source, r.target): r.hops
           for r in trace_jobs.service_call_closure(spark, os.path.join(data_root, "odd")).collect()}
    assert got == expected


def test_sessions(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [("t", t0 + dt.timedelta(seconds=s)) for s in (0, 10, 21, 21.5)] + [("u", t0)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "trace_id string, arrival_ts timestamp, spans bigint")
    got = sorted((r.trace_id, r.spans) for r in traces.trace_sessions(df).collect())
    assert got == [("t", 2), ("t", 2), ("u", 1)]
