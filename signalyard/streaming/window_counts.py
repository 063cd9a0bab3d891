"""Counts per window of arrival time that are published when the window is over.

Each window keeps its counts and the offsets it has seen in the stream's state.
A timer publishes it at its end, also when no further message comes. A message
read later publishes the window again, with a higher version and the new count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT = "window_start bigint, label string, n bigint, version int, published_ms bigint"
STATE = "n bigint, published bigint, version int, ranges array<array<bigint>>"


def add_offsets(ranges: list[list[int]], partitions: np.ndarray, offsets: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Adds messages to gapless ranges (partition, first, last) and tells which of them are new."""
    fresh, merged = np.zeros(len(offsets), bool), [r for r in ranges if r[0] not in set(partitions.tolist())]
    for partition in np.unique(partitions):
        known = np.array([r[1:] for r in ranges if r[0] == partition], np.int64).reshape(-1, 2)
        rows = np.flatnonzero(partitions == partition)
        single, first = np.unique(offsets[rows], return_index=True)
        at = np.searchsorted(known[:, 0], single, "right") - 1
        new = (at < 0) | (single > known[at, 1]) if len(known) else np.ones(len(single), bool)
        fresh[rows[first[new]]] = True
        both = np.concatenate([known, np.stack([single[new]] * 2, 1)])
        both = both[np.argsort(both[:, 0])]
        starts = np.flatnonzero(np.concatenate([[True], both[1:, 0] > both[:-1, 1] + 1]))
        ends = np.concatenate([starts[1:], [len(both)]]) - 1
        merged += [[int(partition), int(both[a, 0]), int(both[b, 1])] for a, b in zip(starts, ends)]
    return merged, fresh


def count_until_end(window_s: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """State function of one window and label."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, label = int(key[0]), key[1]
        n, published, version, ranges = state.get if state.exists else (0, 0, 0, [])
        for batch in batches:
            ranges, fresh = add_offsets(ranges, batch["kafka_partition"].to_numpy(), batch["kafka_offset"].to_numpy())
            n += int(batch["n"].to_numpy()[fresh].sum())
        now, end = state.getCurrentProcessingTimeMs(), (start + window_s) * 1000
        if now >= end and n != published:
            published, version = n, version + 1
            yield pd.DataFrame({"window_start": [start], "label": [label], "n": [n], "version": [version], "published_ms": [now]})
        state.update((n, published, version, ranges))
        if now < end:
            state.setTimeoutDuration(end - now)

    return update


def window_counts(messages: DataFrame, window_s: int) -> DataFrame:
    """Published counts of a stream of messages (kafka_partition, kafka_offset, arrival_ts, label, n).

    A message counts once, however often it is delivered. Windows without a
    count publish nothing.
    """
    start = (F.floor(F.unix_seconds("arrival_ts") / window_s) * window_s).alias("window_start")
    rows = messages.select(start, "label", "kafka_partition", "kafka_offset", F.col("n").cast("bigint").alias("n"))
    return rows.groupBy("window_start", "label").applyInPandasWithState(
        count_until_end(window_s), OUTPUT, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)


def newest_versions(published: DataFrame) -> DataFrame:
    """The last published count of every window and label."""
    return published.groupBy("window_start", "label").agg(F.max_by("n", "version").alias("n"))


def start_with_timers(spark: SparkSession, writer, available_now: bool, interval: str = "1 second"):
    """Starts a stream that has timers.

    A continuous run checks them in every interval, with or without new data. A
    run over what is available ends after its last message; a window that is not
    over by then is published by the next run.
    """
    if not available_now:
        return writer.trigger(processingTime=interval).start()
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # timers would otherwise keep such a run going for ever
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, before)
