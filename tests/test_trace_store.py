"""The trace store and trace sessions, over exports made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random
import tempfile
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq

from signalyard.operators import traces
from signalyard.plans import stream_jobs, trace_jobs
from signalyard.sources.store import read_stored
from signalyard.sources.trace_store import SHARDS, SPAN_SCHEMA, find_traces
from signalyard.streaming import jobs
from tests.helpers import spark_rows

BASE = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _land(folder, part, exports):
    """One file of exports (batch, arrival second, [(trace, span, start second)])."""
    os.makedirs(f"{folder}/trace_batches.parquet", exist_ok=True)
    start = lambda s: str(int((BASE.timestamp() + s) * 10 ** 9))
    text = lambda spans: json.dumps({"resourceSpans": [{"scopeSpans": [{"spans": [
        {"traceId": t, "spanId": i, "name": f"{t}-{i}", "startTimeUnixNano": start(s)} for t, i, s in spans]}]}]})
    pq.write_table(pa.table({"batch_id": pa.array([e[0] for e in exports], pa.int64()),
                             "arrival_ts": pa.array([BASE + dt.timedelta(seconds=e[1]) for e in exports], pa.timestamp("us", "UTC")),
                             "value": [text(e[2]) for e in exports]}), f"{folder}/trace_batches.parquet/part-{part}.parquet")


def test_lookup_opens_few_files(spark):
    landing, run = tempfile.mkdtemp(prefix="signalyard-landing-"), tempfile.mkdtemp(prefix="signalyard-run-")
    ingest = lambda: jobs.run_trace_ingest(spark, landing, f"{run}/store", f"{run}/checkpoint")
    _land(landing, 0, [(20 * i + j, i, [(f"T{i}-{j}", "a", i), (f"T{i}-{j}", "b", i)]) for i in range(10) for j in range(20)])
    ingest()
    # A later copy adds nothing; one that arrived earlier counts.
    _land(landing, 1, [(1000, 50, [("T3-1", "a", 3), ("T3-1", "c", 3)]), (1001, 1, [("t3-1", "b", 3)]), (61, 3, [("T3-1", "z", 3)])])
    ingest()
    store = f"{run}/store/spans"
    # The export that was delivered again is not read, and of the second copies only the earlier is stored.
    assert read_stored(spark, store, SPAN_SCHEMA).where("trace_id = 't3-1'").count() == 4
    assert {r.span_id: r.arrival_ts.timestamp() - BASE.timestamp() for r in find_traces(spark, store, ["T3-1"]).collect()}["b"] == 1
    got = find_traces(spark, store, ["t3-1", "T3-1", None, "no such trace"])
    assert sorted((r.trace_id, r.found, r.span_id or "") for r in got.collect()) == [
        ("no such trace", False, ""), ("t3-1", True, "a"), ("t3-1", True, "b"), ("t3-1", True, "c")]
    table = spark.createDataFrame([("T3-1",), (None,), ("t3-1",), ("no such trace",)], "trace_id string")
    assert spark_rows(find_traces(spark, store, table)) == spark_rows(got)
    # Files of all other shards are made unreadable (on purpose, for this test): the lookup doesn't open them.
    shard = f"shard={crc32(b't3-1') % SHARDS}"
    files = [f for f in glob.glob(f"{store}/**/*.parquet", recursive=True)]
    assert sum(shard in f for f in files) <= 2 < 10 < len(files)
    for file in files:
        if shard not in file:
            with open(file, "w") as broken:
                broken.write("unreadable")
    assert find_traces(spark, store, ["t3-1"]).count() == 3


def test_ingest_equals_batch(spark, sf001):
    stored = stream_jobs.trace_ingest(spark, sf001)
    assert stored.columns == traces.SPAN_COLUMNS
    plain = ["trace_id", "span_id", "parent_span_id", "service_name", "name", "kind", "start_ns", "end_ns", "status_code", "arrival_ts"]
    assert spark_rows(stored.select(plain)) == spark_rows(trace_jobs.trace_spans(spark, sf001).select(plain))


def _direct_sessions(arrivals, idle=10):
    out = []
    newest = max(t for _, _, t in arrivals)
    for trace in sorted({a[1] for a in arrivals}):
        times = sorted(t for _, name, t in set(arrivals) if name == trace)
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > idle:
                out.append((trace, times[start], times[i - 1], i - start, newest > times[i - 1] + idle))
                start = i
    return out


def test_sessions_in_any_order_of_files(spark):
    rng = random.Random(3)
    exports = [(i, rng.randrange(86_300, 86_700), rng.choice("abc")) for i in range(60)]
    rng.shuffle(exports)
    landing, run, read = tempfile.mkdtemp(prefix="signalyard-landing-"), tempfile.mkdtemp(prefix="signalyard-run-"), []
    for part in range(5):
        new = exports[12 * part:12 * part + 12] + exports[:part]
        read += new
        _land(landing, part, [(i, t, [(trace, str(i), t)]) for i, t, trace in new])
        jobs.run_trace_sessions(spark, landing, run, f"{run}/checkpoint")
        got = sorted((r.trace_id, r.session_start.timestamp() - BASE.timestamp(), r.session_end.timestamp() - BASE.timestamp(), r.spans, r.closed)
                     for r in jobs.session_table(spark, run).collect())
        assert got == _direct_sessions([(i, trace, t) for i, t, trace in read])
