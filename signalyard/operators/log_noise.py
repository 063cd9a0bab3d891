"""Log lines without noise: repeats of a line are held back for a while and counted.

Whether a line passes depends on the line that passed before it, back to the
first. Lines are therefore cut into chunks of time. Each chunk says, for any
time from which lines may pass when it begins, from when they may pass after
it; these short tables are chained per pattern, and then every chunk finds its
own lines. A pattern that makes up most of the log is so spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.logs import RECORD_KEY
from signalyard.session import checkpointed

NS = 1_000_000_000
CHUNK = 60  # length of a chunk in quiet times
LATEST = np.iinfo(np.int64).max


def reopened(times: np.ndarray, quiet: int) -> np.ndarray:
    """From when lines may pass again after lines passed at ``times``."""
    return np.minimum(times, LATEST - quiet) + quiet


def chunk_table(times: np.ndarray, start: int, quiet: int) -> tuple[np.ndarray, np.ndarray]:
    """What a chunk does to the time from which lines may pass.

    ``times`` are its distinct times in order. Times up to ``until[i]``, and
    after ``until[i - 1]``, become ``after[i]``.
    """
    following = np.where(times > LATEST - quiet, len(times), np.searchsorted(times, reopened(times, quiet)))
    last = np.where(following < len(times), following, np.arange(len(times)))
    while (last[last] != last).any():
        last = last[last]
    # A line before the chunk closes it for less than the quiet time.
    reachable = np.searchsorted(times, min(start + quiet, LATEST)) + 1
    until, after = times[:reachable], reopened(times[last], quiet)[:reachable]
    ends = np.append(after[1:] != after[:-1], True)
    return until[ends], after[ends]


def passing(times: np.ndarray, opens: int, quiet: int) -> list[int]:
    """Places of the times at which a line passes, when lines may pass from ``opens``."""
    found = []
    at = int(np.searchsorted(times, opens))
    while at < len(times):
        found.append(at)
        at = int(np.searchsorted(times, reopened(times[at], quiet))) if times[at] <= LATEST - quiet else len(times)
    return found


def filter_noise(records: DataFrame, quiet_s: int = 60) -> DataFrame:
    """The first line of every pattern, and the next after each ``quiet_s`` seconds, with the number held back after it.

    Lines are records with a text body and a time; they are alike when service,
    severity and template agree. Of alike lines at the same time the one with
    the smallest record key comes first. A chunk's distinct times travel as one
    row, so their number is bounded by the clock and not by the lines.
    """
    quiet = quiet_s * NS
    length = CHUNK * quiet

    @F.pandas_udf("until array<long>, after array<long>")
    def tables(chunks: pd.Series, times: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chunk_table(at, chunk * length, quiet) for chunk, at in zip(chunks.tolist(), times)], columns=["until", "after"])

    @F.pandas_udf("chunk array<long>, opens array<long>")
    def chain(chunks: pd.Series, untils: pd.Series, afters: pd.Series) -> pd.DataFrame:
        chained = []
        for chunk, until, after in zip(chunks, untils, afters):
            numbers, starts = np.unique(chunk, return_index=True)
            opens, entries = -LATEST, []
            for start, end in zip(starts, [*starts[1:], len(chunk)]):
                entries.append(opens)
                place = start + np.searchsorted(until[start:end], opens)
                opens = int(after[place]) if place < end else opens
            chained.append((numbers, entries))
        return pd.DataFrame(chained, columns=["chunk", "opens"])

    @F.pandas_udf("ts_ns array<long>, suppressed array<long>")
    def select(times: pd.Series, lines: pd.Series, entries: pd.Series) -> pd.DataFrame:
        selected = []
        for at, n, opens in zip(times, lines, entries.tolist()):
            places = passing(at, opens, quiet)
            passed = [int(at[place]) for place in places]
            held = (np.add.reduceat(n, places) - 1).tolist() if places else []
            early = int(n[:places[0] if places else None].sum())
            # Lines held back at the chunk's beginning follow the last one that passed before it.
            selected.append((passed + [opens - quiet], held + [early]) if early else (passed, held))
        return pd.DataFrame(selected, columns=["ts_ns", "suppressed"])

    alike = F.md5(F.to_json(F.struct("service_name", "severity_text", "body_template")))
    chunk = F.expr(f"ts_ns div {length} - IF(ts_ns % {length} < 0, 1, 0)")
    times = checkpointed(records.where("body_is_text and ts_ns is not null").groupBy(alike.alias("alike"), "ts_ns")
                         .agg(F.count(F.lit(1)).alias("lines"), F.min(F.struct(*RECORD_KEY)).alias("first")).withColumn("chunk", chunk))
    chunks = checkpointed(times.groupBy("alike", "chunk").agg(F.sort_array(F.collect_list(F.struct("ts_ns", "lines"))).alias("times")))
    steps = (chunks.withColumn("table", tables("chunk", "times.ts_ns"))
             .select("alike", "chunk", F.explode(F.arrays_zip("table.until", "table.after")).alias("step"))
             .groupBy("alike").agg(F.sort_array(F.collect_list(F.struct("chunk", "step.until", "step.after"))).alias("steps")))
    entries = (steps.withColumn("chained", chain("steps.chunk", "steps.until", "steps.after"))
               .select("alike", F.explode(F.arrays_zip("chained.chunk", "chained.opens")).alias("entry")).select("alike", "entry.*"))
    passed = (chunks.join(entries, ["alike", "chunk"]).withColumn("passed", select("times.ts_ns", "times.lines", "opens"))
              .select("alike", F.explode(F.arrays_zip("passed.ts_ns", "passed.suppressed")).alias("line"))
              .groupBy("alike", "line.ts_ns").agg(F.sum("line.suppressed").alias("suppressed")))
    kept = passed.join(times, ["alike", "ts_ns"]).select("first.*", "suppressed")
    return records.join(kept, RECORD_KEY).select(*RECORD_KEY, "ts", "service_name", "severity_text", "body", "suppressed")
