"""Streaming jobs give the batch result, resume from their checkpoints, and
push alerts through an injected transport (no receiver is contacted)."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile
import urllib.error

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalyard.operators import logs, metric_messages
from signalyard.plans import log_jobs, stream_jobs
from signalyard.sources.store import read_stored, stored_since
from signalyard.sources.tables import read_table
from signalyard.streaming import jobs
from tests.helpers import spark_rows


def _split_landing(src_folder: str, name: str, parts: int) -> str:
    """A landing folder of ``name`` whose rows arrive as ``parts`` files."""
    folder = tempfile.mkdtemp(prefix="signalyard-landing-")
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    step = max(1, (table.num_rows + parts - 1) // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step),
                       os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return folder


def test_error_alerting_equals_batch(spark, sf001):
    got = spark_rows(stream_jobs.error_alerting_stream(spark, sf001))
    assert got == spark_rows(log_jobs.error_alerts(spark, sf001))


def _write_messages(folder, name, part, rows):
    """One landed file of (partition, offset, arrival second, value) messages, made up for the test."""
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    table = pa.table({"kafka_partition": pa.array([r[0] for r in rows], pa.int32()),
                      "kafka_offset": pa.array([r[1] for r in rows], pa.int64()),
                      "arrival_ts": pa.array([base + dt.timedelta(seconds=r[2]) for r in rows], pa.timestamp("us", "UTC")),
                      "value": [r[3] for r in rows]})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet", f"part-{part}.parquet"))


ERROR = '{"resourceLogs":[{"scopeLogs":[{"logRecords":[{"severityNumber":17,"timeUnixNano":"1769904000000000000","body":{"stringValue":"made up"}}]}]}]}'


def test_alerts_count_messages_read_late(spark):
    """A second partition read minutes behind after a restart, a topic that ends in an error, and a rerun on nothing new."""
    landing, run = tempfile.mkdtemp(prefix="signalyard-landing-"), tempfile.mkdtemp(prefix="signalyard-run-")
    errors, progress = os.path.join(run, "errors"), os.path.join(run, "progress")
    _write_messages(landing, "log_batches", 0, [(0, i, 60 * i, ERROR) for i in range(5)])
    jobs.run_error_alerting(spark, landing, errors, progress)
    _write_messages(landing, "log_batches", 1, [(1, i, 60 * i, ERROR) for i in range(5)] + [(0, 0, 0, ERROR)])
    for _ in range(2):
        jobs.run_error_alerting(spark, landing, errors, progress)
        assert sorted(r["count"] for r in jobs.alert_table(spark, errors).collect()) == [2] * 5


def test_ingest_survives_failure_between_writes(spark, monkeypatch):
    landing, run = tempfile.mkdtemp(prefix="signalyard-landing-"), tempfile.mkdtemp(prefix="signalyard-run-")
    _write_messages(landing, "log_batches", 0, [(0, i, i, ERROR) for i in range(5)])
    whole, writes = jobs.write_batch, []

    def failing(df, path, *rest, **options):
        if len(writes) == 2:
            raise RuntimeError("lost between two writes")
        writes.append(path)
        whole(df, path, *rest, **options)

    store, progress = os.path.join(run, "store"), os.path.join(run, "progress")
    monkeypatch.setattr(jobs, "write_batch", failing)
    with pytest.raises(Exception):
        jobs.run_log_ingest(spark, landing, store, progress)
    monkeypatch.setattr(jobs, "write_batch", whole)
    jobs.run_log_ingest(spark, landing, store, progress)
    assert read_stored(spark, os.path.join(store, "logs")).count() == 5


def test_log_ingest_without_old_records(spark):
    landing = tempfile.mkdtemp(prefix="signalyard-landing-")
    _write_messages(landing, "log_batches", 0, [(0, 0, 0, ERROR)])
    assert stream_jobs.log_ingest(spark, landing).count() == 1


def test_metric_counting_equals_batch(spark, sf001):
    got = spark_rows(stream_jobs.metric_batch_counting_stream(spark, sf001))
    expected = spark_rows(metric_messages.metric_batch_counts(read_table(spark, sf001, "metric_batches")))
    assert got == expected


def test_forwarding_outcomes(spark, sf001):
    calls = []

    def transport(url, body, timeout):
        calls.append((url, timeout))
        if b'"count\\": 3,' in body:
            raise urllib.error.HTTPError(url, 500, "boom", {}, None)
        return 204

    run = tempfile.mkdtemp(prefix="signalyard-run-")
    jobs.run_alert_forwarding(spark, sf001, os.path.join(run, "status"), os.path.join(run, "ckpt"),
                              "http://log-store.invalid/push", transport=transport)
    rows = read_stored(spark, os.path.join(run, "status")).collect()
    n = read_table(spark, sf001, "alert_messages").count()
    assert len(rows) == n
    for r in rows:
        if r.payload is None:
            assert r.outcome == "ERROR"
        elif '\\"count\\": 3,' in r.payload:
            assert r.outcome == "HTTP_ERROR"
        else:
            assert r.outcome == "OK"


def test_ingest_equals_batch(spark, sf001):
    stored = stream_jobs.log_ingest(spark, sf001)
    assert spark_rows(stored.drop("attributes")) == spark_rows(
        log_jobs.log_records(spark, sf001).drop("attributes"))


def _write_exports(folder, part, rows):
    """One landed file of (batch, arrival second, trace IDs) span exports, made up for the test."""
    os.makedirs(os.path.join(folder, "trace_batches.parquet"), exist_ok=True)
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    text = lambda traces: None if traces is None else json.dumps(
        {"resourceSpans": [{"scopeSpans": [{"spans": [{"traceId": t, "spanId": str(i)} for i, t in enumerate(traces)]}]}]})
    pq.write_table(pa.table({"batch_id": pa.array([r[0] for r in rows], pa.int64()),
                             "arrival_ts": pa.array([base + dt.timedelta(seconds=r[1]) for r in rows], pa.timestamp("us", "UTC")),
                             "value": pa.array([text(r[2]) for r in rows], pa.string())}),
                   os.path.join(folder, "trace_batches.parquet", f"part-{part}.parquet"))


def test_sessions_take_in_late_spans(spark):
    """A late export joins two sessions after a restart; a copy adds nothing; an unreadable export moves the clock."""
    landing, run = tempfile.mkdtemp(prefix="signalyard-landing-"), tempfile.mkdtemp(prefix="signalyard-run-")
    table, progress = os.path.join(run, "table"), os.path.join(run, "progress")

    def sessions():
        jobs.run_trace_sessions(spark, landing, table, progress)
        base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp()
        return sorted((r.trace_id, r.session_start.timestamp() - base, r.session_end.timestamp() - base, r.spans, r.closed)
                      for r in jobs.session_table(spark, table).collect())

    _write_exports(landing, 0, [(1, 0, ["A", "a", "b"]), (2, 15, ["a"])])
    assert sessions() == [("a", 0, 0, 2, True), ("a", 15, 15, 1, False), ("b", 0, 0, 1, True)]
    _write_exports(landing, 1, [(3, 8, ["a"]), (1, 0, ["A", "a", "b"]), (4, 26, None)])
    assert sessions() == [("a", 0, 15, 4, True), ("b", 0, 0, 1, True)]


def test_routing_delivers_each_message_once(spark):
    landing, run = tempfile.mkdtemp(prefix="signalyard-landing-"), tempfile.mkdtemp(prefix="signalyard-run-")
    store = os.path.join(run, "store")

    def report():
        for signal in jobs.ROUTES:
            jobs.run_signal_routing(spark, landing, signal, store, os.path.join(run, signal))
        return sorted(tuple(r) for r in jobs.delivery_report(spark, store).collect())

    _write_exports(landing, 0, [(1, 0, None), (1, 0, None)])
    _write_messages(landing, "metric_batches", 0, [(0, 0, 0, "{cut off"), (0, 1, 90_000, "é")])
    _write_messages(landing, "log_batches", 0, [(0, 0, 0, ERROR)])
    first = report()
    assert first == sorted(
        [("traces", d, "2026-02-01", 1, 0) for d in ("debug", "otlp/tempo")]
        + [("metrics", d, day, 1, n) for d in ("kafka/metrics", "prometheus") for day, n in (("2026-02-01", 8), ("2026-02-02", 2))]
        + [("logs", d, "2026-02-01", 1, len(ERROR)) for d in ("kafka/logs", "otlphttp/loki")])
    _write_messages(landing, "metric_batches", 1, [(0, 1, 90_000, "é")])
    assert report() == first


def test_retention_drops_expired_days(spark):
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(base + dt.timedelta(days=d), d) for d in range(4)], "ts timestamp, n int")
    left = stored_since(df, "ts", "2026-02-03")
    assert sorted(r.n for r in left.collect()) == [2, 3]
    assert len({os.path.dirname(f) for f in left.inputFiles()}) == 2


def test_small_request_files_share_a_micro_batch(spark, sf001):
    """Many small files are one micro-batch with few stored files; one file at a time gives the same table."""
    landing = _split_landing(sf001, "http_requests", 4)
    tables = []
    for batch_bytes, batches in ((1 << 30, 1), (1, 4)):
        run = tempfile.mkdtemp(prefix="signalyard-minutes-")
        jobs.run_request_minute_stats(spark, landing, f"{run}/table", f"{run}/checkpoint", batch_bytes=batch_bytes)
        stored = [f for f in os.listdir(f"{run}/table/deltas") if f.startswith("batch=")]
        assert len(stored) == batches
        for day in os.scandir(f"{run}/table/_seen/batch=0"):
            assert len([f for f in os.listdir(day.path) if f.endswith(".parquet")]) <= jobs.DAY_FILES
        tables.append(spark_rows(jobs.request_minute_table(spark, f"{run}/table")))
    assert tables[0] == tables[1]
