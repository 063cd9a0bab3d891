"""Benchmark passages inside documents.

A copy of a test item with at most k edits holds one of k + 1 pieces of the
item unchanged. So each item is cut into that many pieces, every document is
scanned once for all pieces, and around each hit Myers' bit-parallel algorithm
finds the smallest edit distance between the item and the text there.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of test items in one scan; more items take more scans over the documents.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower-case text with single spaces."""
    return " ".join((text or "").lower().split())


def letter_masks(pattern: str) -> dict[str, int]:
    """For each character, a number with a bit set at every place it takes in ``pattern``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def closest(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Smallest edit distance between a pattern and any part of ``text``, and where that part ends."""
    every, last = (1 << length) - 1, 1 << length - 1
    up, down = every, 0  # where the distance rises or falls by one along the pattern
    distance = best = length
    best_end = 0
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        flat = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(flat | up) & every, up & flat
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
            if distance < best:
                best, best_end = distance, end
        rise, fall = rise << 1 & every, fall << 1 & every
        match |= down
        up, down = fall | ~(match | rise) & every, rise & match
    return best, best_end


class ItemIndex:
    """Pieces of test items, searched together."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items = [(item_id, len(text), int(len(text) * error_rate), letter_masks(text)) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for at, (_, text) in enumerate(items):
            parts = self.items[at][2] + 1
            cuts = [round(i * len(text) / parts) for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((at, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, distance, end) of the closest copy of every item found in ``text``."""
        best: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for end, places in self.pieces.iter(text):
            for at, piece_end in places:
                _, length, budget, masks = self.items[at]
                start = end + 1 - piece_end
                if best.get(at, (1,))[0] == 0 or tried.get(at, -1) == start:
                    continue
                tried[at] = start
                low = max(0, start - budget)
                distance, stop = closest(masks, length, text[low:start + length + budget])
                if distance <= budget and distance < best.get(at, (budget + 1,))[0]:
                    best[at] = distance, low + stop
        for at, (distance, stop) in best.items():
            yield self.items[at][0], distance, stop


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_words: int = 5,
               min_bytes: int = 30) -> DataFrame:
    """Test items that occur in documents with at most ``error_rate`` edits per character.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits) and ``leak_end``,
    where the copy ends in the lower-cased text with single spaces; one row per
    document row and item, for the closest copy. Items of fewer than
    ``min_words`` words take no part unless they have ``min_bytes`` bytes, as
    long items without spaces do: they would match ordinary prose. Null texts
    match nothing. Items with equal texts are all reported; an item repeated
    under one ID counts once per text.
    """
    spark = docs.sparkSession
    long = (F.size(F.split(F.trim("text"), r"\s+")) >= min_words) | (F.octet_length(F.trim("text")) >= min_bytes)
    named = benchmark.where(long).select(F.col("item_id").cast("long"), "text", F.xxhash64("text").alias("item_key")).distinct()
    items = named.select("item_key", "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_CHARS + 1
    found = spark.createDataFrame([], "doc_id long, item_key long, distance int, leak_end long")
    for block in range(blocks):
        part = [(r["item_key"], plain(r["text"])) for r in
                items.where(F.pmod("item_key", F.lit(blocks)) == block).orderBy("item_key").collect()]
        shared = spark.sparkContext.broadcast(part)

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = ItemIndex(shared.value, error_rate)
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["text"]) if text
                        for leak in index.find(plain(text))]
                out = pd.DataFrame(rows, columns=["doc_id", "item_key", "distance", "leak_end"])
                yield out.astype({"doc_id": "Int64"})

        if part:
            found = found.union(docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
                                .mapInPandas(scan, found.schema))
    return found.join(named.select("item_key", "item_id"), "item_key").select("doc_id", "item_id", "distance", "leak_end")


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_words: int = 5) -> DataFrame:
    """Rows whose text holds no test item (see ``find_leaks``), whether or not they have an ID."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_leaks(texts, benchmark, error_rate, min_words).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leaked"], "left_anti")
