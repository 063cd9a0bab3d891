"""SimHash near-duplicates.

A document's fingerprint holds 64 majority votes of its shingle hashes. To find
fingerprints that differ in few bits, each one is mapped to the bit counts of
its 32 two-bit segments. Flipping a bit changes one count by one, so the
Manhattan distance between two count vectors never exceeds the number of
differing bits. The vectors are joined on a grid: with a distance of at most d,
the segments split into d + 1 bands hold at least one band where both vectors
are equal, so only fingerprints sharing a grid cell of some band are compared,
first by Manhattan distance, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.shared import components, stored

LOW_BITS = 0x5555555555555555
CHUNK = 1 << 16
# Fingerprints per comparison group, and per part of a cell: both bound a task's memory.
GROUP_ROWS = 50_000
PART_ROWS = 4_000_000


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without any word.

    Letters A-Z are lower-cased and words are split at ASCII white space. A text
    of fewer than ``words`` words is a single shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    shingles = max(1, len(tokens) - words + 1)
    stops = ends[min(words, len(tokens)) - 1:] - 1
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, shingles, CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), stops[at:at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > shingles, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int = 4) -> Column:
    """``fingerprint`` of a text column."""
    @F.pandas_udf("long")
    def of(batch: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, words) for x in batch], dtype="int64")
    return of(text)


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links (position, positions) that connect all fingerprints within reach of each other.

    Walks each group of near fingerprints breadth first, so a group of n
    members gives n - 1 links, never all pairs.
    """
    counts = prints - ((prints >> np.uint64(1)) & np.uint64(LOW_BITS))
    left = np.arange(len(prints))
    while left.size > 1:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            at = queue.pop()
            apart = counts[left] ^ counts[at]
            single = apart & np.uint64(LOW_BITS)
            double = (apart >> np.uint64(1)) & np.uint64(LOW_BITS) & ~single
            near = np.bitwise_count(single) + 2 * np.bitwise_count(double) <= max_bits
            if near.any():
                near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits
                if near.any():
                    found = left[near]
                    yield at, found
                    queue.extend(found)
                    left = left[~near]


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between owners of near fingerprints.

    ``prints`` has one row per distinct ``fingerprint`` and its ``owner``.
    """
    n = prints.count()
    bands = max_bits + 1
    edges = [round(i * 32 / bands) for i in range(bands + 1)]
    masks = [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    groups, parts = n // GROUP_ROWS + 1, n // PART_ROWS + 1
    counts = F.expr(f"((fingerprint ^ shiftrightunsigned(fingerprint, 1)) & {LOW_BITS}L)"
                    f" | shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & {LOW_BITS}L, 1)")
    cells = (prints.withColumn("counts", counts)
             .select("fingerprint", "owner", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in signed]))
                     .alias("band", "cell"))
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.lit(parts)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .select("band", "cell", "fingerprint", "owner",
                     F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
             .withColumn("bucket", F.pmod(F.xxhash64("band", "cell", "p", "q"), F.lit(groups * bands * 4))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band", "cell", "p", "q", "fingerprint"])
        keys = rows[["band", "cell", "p", "q"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        prints, owners = rows["fingerprint"].to_numpy().view(np.uint64), rows["owner"].to_numpy()
        a, b = [], []
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            if end - start > 1:
                for at, found in spanning_links(prints[start:end], max_bits):
                    a.append(np.full(len(found), owners[start + at]))
                    b.append(owners[start + found])
        empty = np.zeros(0, np.int64)
        return pd.DataFrame({"a": np.concatenate([empty, *a]), "b": np.concatenate([empty, *b])})

    return cells.groupBy("bucket").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = 4, max_bits: int = 4) -> DataFrame:
    """Near-duplicate group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ID reachable over fingerprints that differ
    in at most ``max_bits`` bits. Null and empty texts have fingerprint 0 and
    group like any other. A row without an ID takes part through its
    fingerprint but names no group; its ``component_id`` is null if no row with
    an ID has the same fingerprint. An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), words).alias("fingerprint")),
                    "fingerprints")
    owners = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("owner")),
                    "fingerprint-owners")
    roots = components(near_fingerprints(owners, max_bits), "fingerprint-links")
    groups = (owners.join(roots, owners["owner"] == roots["node"], "left")
              .select("fingerprint", F.coalesce("root", "owner").alias("component_id")))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_representatives(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of rows repeated under one ID a single row stays. Rows without an ID all
    stay, as nothing can name them.
    """
    groups = near_duplicates(docs, words=words, max_bits=max_bits)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    row = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy(F.xxhash64("text"))
    return (docs.join(copies, "doc_id", "left_anti")
            .withColumn("row_of_id", F.row_number().over(row))
            .where("row_of_id = 1 or doc_id is null").drop("row_of_id").select(docs.columns))
