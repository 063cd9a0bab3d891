"""The noise filter against a walk through all lines in order."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from signalyard.operators import log_noise, logs
from signalyard.plans import log_jobs
from signalyard.sources.tables import read_table
from tests.helpers import rows_of, spark_rows


def _walk(lines, quiet_ns):
    """(record key, lines held back after it) of every line that passes."""
    patterns = defaultdict(list)
    for pattern, ts_ns, key in lines:
        patterns[pattern].append((ts_ns, key))
    for times in patterns.values():
        passed = []
        for ts_ns, key in sorted(times):
            if not passed or ts_ns >= passed[-1][0] + quiet_ns:
                passed.append([ts_ns, key, 0])
            else:
                passed[-1][2] += 1
        yield from ((*key, held) for _, key, held in passed)


def test_noise_filter(spark, sf001):
    records = logs.log_records(read_table(spark, sf001, "log_batches")).where("body_is_text and ts_ns is not null").collect()
    rows = {(r.kafka_partition, r.kafka_offset, r.record_index): (r.ts, r.service_name, r.severity_text, r.body) for r in records}
    lines = [((r.service_name, r.severity_text, r.body_template), r.ts_ns, (r.kafka_partition, r.kafka_offset, r.record_index)) for r in records]
    expected = [(*key, *rows[tuple(key)], held) for *key, held in _walk(lines, 60 * 10**9)]
    assert len(expected) < len(lines) and spark_rows(log_jobs.log_noise_filter(spark, sf001)) == rows_of(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_steady_patterns_over_many_chunks(spark, seed):
    rng = random.Random(seed)
    second = 10**9
    rows = [(0, i, 0, rng.choice(["a", None]), "INFO", "x", at * second // 2) for i, at in enumerate(rng.choices(range(-3000, 6000), k=4000))]
    rows += [(1, i, 0, "b", None, "y", t) for i, t in enumerate([0, 0, 2 * second - 1, 2 * second, 2**63 - 1, 2**63 - 2, 480 * second - 1, 480 * second, 482 * second])]
    table = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, record_index int, service_name string, severity_text string, body string, ts_ns long")
    got = log_noise.filter_noise(table.selectExpr("*", "true as body_is_text", "body as body_template", "timestamp'2026-02-01' as ts"), 2)
    expected = list(_walk([((r[3], r[4], r[5]), r[6], r[:3]) for r in rows], 2 * second))
    assert spark_rows(got.select("kafka_partition", "kafka_offset", "record_index", "suppressed")) == rows_of(expected)
    assert sum(e[3] + 1 for e in expected) == len(rows)


def test_chunk_table():
    times = np.array([3, 5, 9, 14, 22])
    until, after = log_noise.chunk_table(times, 0, 6)
    for opens in range(-5, 6):
        last = times[log_noise.passing(times, opens, 6)[-1]]
        assert after[np.searchsorted(until, opens)] == last + 6
