"""Metric-topic and series bookkeeping jobs over a folder of landed tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import metric_messages as mm
from signalyard.operators import series_health as sh
from signalyard.operators import traces
from signalyard.sources.store import stored_since
from signalyard.sources.tables import read_table


def _scraped(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scraped_samples")


def metric_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid metric messages per 10 s arrival window."""
    return mm.metric_batch_counts(read_table(spark, folder, "metric_batches"))


def metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    """OTLP metric messages as named samples."""
    return mm.metric_samples(read_table(spark, folder, "metric_batches"))


def scrape_resample(spark: SparkSession, folder: str) -> DataFrame:
    return mm.scrape_resample(mm.metric_samples(read_table(spark, folder, "metric_batches"), copies=False))


def exemplars_to_traces(spark: SparkSession, folder: str) -> DataFrame:
    ex = mm.exemplars(read_table(spark, folder, "metric_batches"))
    return mm.exemplars_to_traces(ex, traces.spans(read_table(spark, folder, "trace_batches")))


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    return sh.counter_resets(_scraped(spark, folder))


def series_gaps(spark: SparkSession, folder: str, max_gap_s: float = 30.0) -> DataFrame:
    return sh.series_gaps(_scraped(spark, folder), max_gap_s)


def label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return sh.label_cardinality(_scraped(spark, folder))


def downsample_samples(spark: SparkSession, folder: str) -> DataFrame:
    return sh.downsample_samples(_scraped(spark, folder))


def retain_samples(spark: SparkSession, folder: str, now: str = "2026-02-22T00:00:00Z",
                   days: int = 15) -> DataFrame:
    """Store the samples by day, drop the expired days from the store, and read what is left."""
    first_day = (datetime.fromisoformat(now).astimezone(timezone.utc) - timedelta(days=days)).date().isoformat()
    return sh.retain_samples(stored_since(_scraped(spark, folder), "ts", first_day), now, days)


# Reference SQL (DuckDB) for the series bookkeeping jobs. Label text is
# already written with sorted keys, so metric || labels names a series. A NaN
# with its sign bit set prints as -nan and is missed by isnan, hence the text
# test.
_DISTINCT_SAMPLES = """
s AS (SELECT DISTINCT metric, metric || labels AS series, ts, value FROM scraped_samples
      WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan%'))
"""

COUNTER_RESETS_SQL = f"""
WITH {_DISTINCT_SAMPLES},
c AS (SELECT * FROM s WHERE regexp_matches(metric, '(_count|_sum|_bucket|_total)$')),
p AS (SELECT series, ts, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value, value
      FROM c WINDOW w AS (PARTITION BY series ORDER BY ts))
SELECT series, ts, prev_ts, prev_value, value FROM p WHERE value < prev_value
"""

SERIES_GAPS_SQL = f"""
WITH {_DISTINCT_SAMPLES},
p AS (SELECT series, lag(ts) OVER (PARTITION BY series ORDER BY ts) AS gap_start, ts AS gap_end
      FROM s)
SELECT series, gap_start, gap_end, epoch(gap_end) - epoch(gap_start) AS seconds
FROM p WHERE epoch(gap_end) - epoch(gap_start) > 30
"""

DOWNSAMPLE_SAMPLES_SQL = f"""
WITH {_DISTINCT_SAMPLES}
SELECT series, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*)::BIGINT AS n,
       min(value) AS min, max(value) AS max, avg(value) AS avg, arg_max(value, ts) AS last
FROM s GROUP BY 1, 2
"""

RETAIN_SAMPLES_SQL = """
SELECT DISTINCT metric || labels AS series, ts, value FROM scraped_samples
WHERE ts >= TIMESTAMPTZ '2026-02-22 00:00:00+00' - INTERVAL 15 DAY
  AND ts <= TIMESTAMPTZ '2026-02-22 00:00:00+00'
"""


def heap_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Heap growth of every process while it runs, and the time left until its limit."""
    return sh.heap_leak_report(_scraped(spark, folder))


def service_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Green, yellow and red stretches of every service's error rate and p95 latency."""
    return sh.service_status_history(_scraped(spark, folder))
