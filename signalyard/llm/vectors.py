"""Approximate nearest neighbours by permutation index.

A vector is represented by its nearest pivots in order of nearness. Inverted
files list, per pivot, the vectors that have it among their nearest and at which
rank. A query walks the files of its own pivots and adds up the differences of
rank (Spearman's footrule); the vectors with the smallest sums are compared
exactly. The index is split into blocks of bounded size, each with its own
inverted files, and every block answers every query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.shared import stored

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` nearest pivots of each unit vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]


def spread_pivots(sample: np.ndarray, number: int, nearest: float = 0.95) -> np.ndarray:
    """The first ``number`` unit vectors of ``sample`` whose cosine to those already taken is below ``nearest``.

    So a large group of near vectors gets one pivot or a few, not its share of
    the rows. If too few are apart, the first of the others fill up the rest.
    """
    _, firsts = np.unique(sample, axis=0, return_index=True)
    units = sample[np.sort(firsts)]
    units = units / np.sqrt((units * units).sum(1))[:, None]
    taken: list[int] = []
    closest = np.full(len(units), -1.0)
    for at in range(len(units)):
        if len(taken) < number and closest[at] < nearest:
            taken.append(at)
            closest = np.maximum(closest, units @ units[at])
    others = np.setdiff1d(np.arange(len(units)), taken)
    return units[np.concatenate([taken, others]).astype(np.int64)[:number]]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, length: int, candidates: int, k: int) -> pd.DataFrame:
    """The best ``k`` vectors of one block for each query, other than the query itself."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    # Copies of a vector take one place in the index; the k + 1 smallest IDs can be answers.
    distinct, owner = np.unique(vectors, axis=0, return_inverse=True)
    members = np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])
    norms = np.sqrt((distinct * distinct).sum(1))
    near = nearest_pivots(distinct / norms[:, None], pivots, length)
    by_pivot = np.argsort(near.ravel(), kind="stable")
    files = np.split(by_pivot, np.searchsorted(near.ravel()[by_pivot], np.arange(1, len(pivots))))
    postings = [(places // length, places % length) for places in files]
    query_norms = np.sqrt((queries * queries).sum(1))
    out = []
    for query_id, query, norm, own in zip(query_ids, queries, query_norms, nearest_pivots(queries / query_norms[:, None], pivots, length)):
        footrule = np.full(len(distinct), length * (length + 1) // 2)
        for rank, pivot in enumerate(own):
            which, ranks = postings[pivot]
            footrule[which] += np.abs(ranks - rank) - (length - rank)
        best = np.arange(len(distinct))
        if len(distinct) > candidates:
            best = np.argpartition(footrule * len(distinct) + best, candidates)[:candidates]
        scores = (distinct[best] * query).sum(1) / (norms[best] * norm)
        top = np.argsort(-scores, kind="stable")
        found: list[tuple[float, int]] = []
        for at in top:
            if len(found) >= k and scores[at] < found[-1][0]:
                break
            found += [(scores[at], i) for i in ids[members[best[at]][:k + 1]] if i != query_id]
            found = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
        out += [(query_id, i, s) for s, i in found]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 256, length: int = 96,
            candidates: int = 1600) -> DataFrame:
    """The ``k`` nearest vectors by cosine for every query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller ID. A query is no answer to itself; with
    fewer than ``k`` others all are returned. Vectors that are null, zero, of
    another than the most common length, or hold a null or non-finite component
    take no part. Rows repeated under one ID count once (the smallest vector).

    ``pivots`` vectors that are apart from each other are sampled; every vector
    is indexed by its ``length`` nearest. ``candidates`` is how many vectors of each block of 8,192 are
    compared exactly.
    """
    usable = (F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    clean = lambda df: (df.where(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                        .agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")))
    index = stored(clean(vectors), "vectors")
    sizes = index.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("embedding") == sizes["n"]
    asked = stored(clean(queries).where(same), "query-vectors")
    sample = np.array([r[0] for r in index.where(same).orderBy(F.xxhash64("vec_id")).limit(16 * pivots).select("embedding").collect()])
    chosen = spread_pivots(sample, pivots)
    depth = min(length, len(chosen))
    blocks, parts = sizes["count"] // BLOCK_VECTORS + 1, asked.count() // BLOCK_QUERIES + 1

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": np.zeros(0, "int64"), "vec_id": np.zeros(0, "int64"), "score": np.zeros(0)})
        return search_block(left["vec_id"].to_numpy(), np.stack(left["embedding"]), right["vec_id"].to_numpy(),
                            np.stack(right["embedding"]), chosen, depth, candidates, k)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = index.where(same).withColumn("block", own(blocks)).withColumn("part", every(parts))
    right = asked.withColumn("part", own(parts)).withColumn("block", every(blocks))
    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
