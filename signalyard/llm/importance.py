"""Importance resampling: draws the documents that look most like a target collection.

Every run of one or more words falls into one of a fixed number of buckets by
its CRC-32. A bucket that the target fills more than the corpus does adds to a
document's weight. The weight plus seeded Gumbel noise is the document's score,
and the highest scores are drawn.

Each text is scanned once. The scan keeps the running CRC at the borders of
words; the CRC of any run follows from the two at its ends. The prefix before
the run is cancelled by a linear map over GF(2), which shifts a CRC by as many
zero bytes as the run is long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.shared import stored

POLYNOMIAL = 0xEDB88320  # of CRC-32, lowest bit first
# Bytes to bytes: A-Z become small, digits, letters and bytes beyond ASCII stay, all others separate words.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


@cache
def shift_tables(level: int) -> np.ndarray:
    """What each value of a CRC's four bytes becomes after 0 to 255 times 256 ** ``level`` more zero bytes."""
    if level:
        once = _shift(np.uint32(1) << np.arange(32, dtype=np.uint32), np.full(32, 255), level - 1)
        once = _shift(once, np.ones(32, np.int64), level - 1)
    else:
        once = np.uint32(1) << np.arange(32, dtype=np.uint32)  # what each single bit becomes
        for _ in range(8):
            once = once >> 1 ^ np.where(once & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    tables, images = np.zeros((256, 4, 256), np.uint32), np.uint32(1) << np.arange(32, dtype=np.uint32)
    for times in range(256):
        for bit, image in enumerate(images):
            tables[times, bit // 8, np.arange(256) >> bit % 8 & 1 == 1] ^= image
        images = np.bitwise_xor.reduce(np.where(images[:, None] >> np.arange(32, dtype=np.uint32) & 1, once, np.uint32(0)), axis=1)
    return tables


def _shift(crc: np.ndarray, times: np.ndarray, level: int) -> np.ndarray:
    flat, at = shift_tables(level).ravel(), times << 10
    return flat[at | crc & 255] ^ flat[at | 256 | crc >> 8 & 255] ^ flat[at | 512 | crc >> 16 & 255] ^ flat[at | 768 | crc >> 24]


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC after ``length`` more zero bytes."""
    crc = _shift(crc, length & 255, 0)
    for level in range(1, (int(length.max(initial=0)).bit_length() + 7) // 8):
        crc = _shift(crc, length >> 8 * level & 255, level)
    return crc


def run_hashes(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by single spaces."""
    words = (text or "").encode().translate(PLAIN).split()
    if not words:
        return 0, np.zeros(0, np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1)  # a space precedes every word
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(b" " + word, crc), initial=0), np.uint32, len(words) + 1)
    before = shift_tables(0)[1, 0][after[:-1] & 255] ^ after[:-1] >> 8 ^ np.uint32(crc32(b" "))
    runs = [after[n:] ^ shifted(before[:len(words) - n + 1], ends[n - 1:] - (ends - sizes)[:len(words) - n + 1])
            for n in range(1, min(longest, len(words)) + 1)]
    return len(words), np.concatenate(runs)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all ``text`` values fall into each bucket. Every task sends one row per bucket at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(run_hashes(text, longest)[1] % buckets, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    buckets = len(corpus)
    return np.floor(1000 * np.log((target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets)))).astype(np.int64)


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, longest: int = 2,
              buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents, those most like the texts of ``target``.

    Returns ``doc_id``, ``n_features`` (runs of 1 to ``longest`` words),
    ``weight``, ``score`` and ``rank`` for every row of ``docs``. ``rank``
    counts the drawn from 1, highest score first, ties to the smaller ID; it is
    null for all others. The share is taken of the documents with ``min_words``
    words or more, and only they are drawn. Null and empty texts have no
    features and weight 0. A row without an ID has no score and is never drawn.
    Rows repeated under one ID are drawn one by one. With an empty ``target``
    or corpus all weights follow from the smoothed counts.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, found = run_hashes(text, longest)
            rows.append((n_words, len(found), int(gains[found % buckets].sum()) // max(len(found), 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 2 ** 32)))
    scored = stored(docs.select(F.col("doc_id"), weigh("text").alias("w"))
                    .select("doc_id", "w.n_words", "w.n_features", "w.weight", (F.col("w.weight") + noise).alias("score")), "importance")
    # Scores are whole numbers in a narrow range, so there are few levels however many documents there are.
    able = scored.where((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    down = Window.orderBy(F.desc("score"))
    levels = able.groupBy("score").count().select(
        "score", F.coalesce(F.sum("count").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    wanted = percent * able.count() // 100
    lowest = levels.where(F.col("above") < wanted).agg(F.min("score")).first()[0]
    reached = F.coalesce((F.col("n_words") >= min_words) & (F.col("score") >= F.lit(lowest)), F.lit(False))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    top = scored.where(reached).join(levels, "score").withColumn("rank", place)
    return (top.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank"))
            .union(scored.where(~reached).select(*columns, F.lit(None).cast("long"))))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that ``draw_like`` draws, with all their columns. ``doc_id`` must be unique."""
    drawn = draw_like(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
