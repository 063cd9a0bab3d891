"""Alerts that streams publish, read back and correct, and the offsets that
topics delivered. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

import numpy as np

from signalyard.plans import log_jobs, stream_jobs
from signalyard.sources.store import read_stored
from signalyard.streaming import jobs
from signalyard.streaming.deliveries import delivered_ranges
from signalyard.streaming.window_counts import add_offsets
from tests.helpers import spark_rows
from tests.test_streams import ERROR, _write_messages


def _folders(*names):
    run = tempfile.mkdtemp(prefix="signalyard-run-")
    return [tempfile.mkdtemp(prefix="signalyard-landing-"), *[os.path.join(run, n) for n in names]]


def test_corrected_alert_replaces_the_first(spark):
    landing, topics, store, status, *progress = _folders("topics", "store", "status", "a", "b", "c")

    def run():
        jobs.run_error_alerting(spark, landing, topics, progress[0])
        jobs.run_alert_storing(spark, topics, store, progress[1])
        return {r.ts_ns // 60_000_000_000 - 1769904000 // 60: r.line for r in jobs.stored_alerts(spark, store).collect()}

    _write_messages(landing, "log_batches", 0, [(0, i, 60 * i, ERROR) for i in range(3)])
    first = run()
    assert sorted(first) == [1, 2, 3] and all('"count": 1,' in line for line in first.values())
    _write_messages(landing, "log_batches", 1, [(1, 0, 65, ERROR), (0, 2, 120, ERROR), (0, 3, 9 * 86_400, ERROR)])
    second = run()
    assert '"count": 2,' in second.pop(2) and second.pop(9 * 1440 + 1) and second == {1: first[1], 3: first[3]}
    assert run().keys() == {1, 2, 3, 9 * 1440 + 1}
    assert sorted(r.version for r in read_stored(spark, f"{topics}/alert_messages.parquet", jobs.ALERT_TOPIC_SCHEMA).collect()) == [1, 1, 1, 1, 2]
    # The forwarder reads the same topic, every version once.
    jobs.run_alert_forwarding(spark, topics, status, progress[2], "http://log-store.invalid/push", transport=lambda *_: 204)
    assert [r.outcome for r in read_stored(spark, status).collect()] == ["OK"] * 5


def test_alert_comes_without_further_messages(spark):
    landing, topics, progress = _folders("topics", "a")
    now = time.time() - dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp()
    _write_messages(landing, "log_batches", 0, [(0, 0, int(now) + 4, ERROR)])
    query = jobs.run_error_alerting(spark, landing, topics, progress, window_s=8, available_now=False)
    try:
        published = lambda: jobs.alert_table(spark, topics, 8).collect() if os.path.exists(f"{topics}/alert_messages.parquet/_spark_metadata") else []
        until = time.time() + 60
        while not published() and time.time() < until:
            time.sleep(1)
        (alert,) = published()
        assert alert["count"] == 1 and alert.ts <= time.time()
    finally:
        query.stop()


def test_alert_loop_equals_batch(spark, sf001):
    got = {(r.ts_ns, r.line) for r in stream_jobs.alert_loop_stream(spark, sf001).collect()}
    assert got == {(r.ts * 10 ** 9, r.value) for r in log_jobs.error_alerts(spark, sf001).collect()}


def _direct_ranges(rows):
    found = []
    for partition, offset in sorted({r[:2] for r in rows}):
        if found and found[-1][0] == partition and found[-1][2] == offset - 1:
            found[-1][2] = offset
        else:
            found.append([partition, offset, offset])
    return found


def test_offsets_in_state():
    rng = random.Random(1)
    ranges, seen = [], []
    for _ in range(60):
        part = [(rng.randrange(2), rng.randrange(80)) for _ in range(rng.randrange(6))]
        ranges, fresh = add_offsets(ranges, np.array([p for p, _ in part], np.int64), np.array([o for _, o in part], np.int64))
        assert fresh.sum() == len(set(part) - set(seen)) and {part[i] for i in np.flatnonzero(fresh)} == set(part) - set(seen)
        seen += part
        assert sorted(ranges) == _direct_ranges(seen)


def test_delivered_ranges(spark):
    rng, rows = random.Random(2), []
    landing, ranges, progress = _folders("ranges", "a")
    for part in range(4):
        new = [(rng.randrange(2), rng.choice([0, 2 ** 20 - 10]) + rng.randrange(20), part, "x") for _ in range(25)]
        rows += new
        _write_messages(landing, "log_batches", part, new)
        jobs.run_delivery_audit(spark, landing, "telemetry.logs", ranges, progress)
        got = sorted((r.kafka_partition, r.first_offset, r.last_offset, r.messages, r.repeats, r.missing_before)
                     for r in delivered_ranges(spark, ranges).collect())
        expected, last = [], {}
        for p, a, b in _direct_ranges(rows):
            held = [r for r in rows if r[0] == p and a <= r[1] <= b]
            expected.append((p, a, b, b - a + 1, len(held) - (b - a + 1), a - last[p] - 1 if p in last else 0))
            last[p] = b
        assert got == expected


def test_later_batches_read_no_more_files(spark):
    """What a micro-batch must know of earlier ones stays in one small file."""
    landing, ranges, progress = _folders("ranges", "a")
    for part in range(3):
        _write_messages(landing, "log_batches", part, [(0, 100 * part + i, part, "x") for i in range(100)])
        jobs.run_delivery_audit(spark, landing, "telemetry.logs", ranges, progress)
        assert len([f for f in os.listdir(f"{ranges}/batch={part}") if f.endswith(".parquet")]) == 1
    assert [(r.messages, r.repeats) for r in delivered_ranges(spark, ranges).collect()] == [(300, 0)]


def test_audit_of_all_topics(spark, sf001):
    rows = stream_jobs.topic_delivery_audit(spark, sf001)
    import duckdb
    for topic, table in jobs.TOPICS.items():
        n, distinct = duckdb.sql(f"select count(*), count(distinct (kafka_partition, kafka_offset)) from '{sf001}/{table}.parquet'").fetchall()[0]
        held = [r for r in rows.where(rows.topic == topic).collect()]
        assert sum(r.messages for r in held) == distinct and sum(r.repeats for r in held) == n - distinct
    assert len(spark_rows(rows)) == rows.select("topic", "kafka_partition", "first_offset").distinct().count()
