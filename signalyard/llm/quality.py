"""Quality classifier with evidence from a document's site.

A logistic classifier judges each document by its character and word
statistics. Sites then speak for their documents: the share of good documents
of a host is shrunk towards the global share, and that of a section of the host
towards the host's, each by as much as its few documents and the spread between
groups suggest. The document's own odds and its section's odds are combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.shared import stored

# Groups of ASCII characters whose shares are features.
GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,", "!?", "|", "#$%&*@^~", "()[]{}<>", "'\"-:;/\\_=+`"]
GROUP_OF = np.full(256, len(GROUPS))
for _at, _letters in enumerate(GROUPS):
    GROUP_OF[list(_letters.encode())] = _at


def features(text: str | None) -> np.ndarray:
    """Shares of character groups, word statistics and a constant."""
    data = (text or "").encode("utf-8", "replace")
    shares = np.bincount(GROUP_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(GROUPS) + 1) / max(1, len(data))
    words = data.split()
    n = max(1, len(words))
    return np.concatenate([np.sqrt(shares), [np.log1p(len(words)) / 5, len(set(words)) / n, min(len(data) / n, 50) / 10, 1.0]])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; all 0 without rows of both classes."""
    weights = np.zeros(x.shape[1])
    if len(set(y.tolist())) < 2:
        return weights
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * len(y) * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * len(y) * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def learn_quality(sample: DataFrame) -> np.ndarray:
    """Classifier weights from a bounded sample with ``text`` and ``target`` (1 good, 0 bad)."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(x) for x in texts])
    rows = sample.select("target", of("text").alias("x")).toArrow().to_pandas()
    if rows.empty:
        return np.zeros(len(features("")))
    return fit_logistic(np.stack(rows["x"]), rows["target"].to_numpy(float))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, prior: Column) -> Column:
    """Share of good documents in a group, drawn towards ``prior`` by the group's lack of documents.

    The prior weighs as many documents as the spread between groups implies:
    much where all groups are alike, little where they differ.
    """
    spread = groups.agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, F.lit(2))).alias("between"), F.count("*").alias("k")).first()
    if not spread["n"]:
        return prior
    mean = min(max(spread["good"] / spread["n"], 1e-3), 1 - 1e-3)
    within = mean * (1 - mean)
    variance = max((spread["between"] - spread["k"] * within) / spread["n"], within / 1000)
    weight = max(within / variance - 1, 1.0)
    return (F.col("good") + weight * prior) / (F.col("n") + weight)


def score_quality(docs: DataFrame, weights: np.ndarray, host: Column, section: Column) -> DataFrame:
    """Probability that each document is good.

    Adds ``doc_score`` (the classifier's), ``site_score`` (the shrunk share of
    good documents in the section) and ``score`` (both combined). ``host`` and
    ``section`` are columns of ``docs``; null is a group of its own. Null and
    empty texts are judged as texts without words. Columns of ``docs`` with the
    names of added ones are replaced.
    """
    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            odds = np.array([features(x) @ weights for x in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -12, 12))))

    given = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    judged = docs.select("*", judge("text"), host, section).toDF(*given.values(), "doc_score", "host", "section")
    sections = stored(judged.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("doc_score").alias("good")), "section-quality")
    total = sections.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = min(max((total["good"] or 0) / (total["n"] or 1), 1e-3), 1 - 1e-3)
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.select(F.col("host").alias("of_host"), _shrunk(hosts, F.lit(overall)).alias("host_score"))
    placed = sections.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    sites = placed.select(F.col("host").alias("of_host"), F.col("section").alias("of_section"), _shrunk(placed, F.col("host_score")).alias("site_score"))
    scored = judged.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("section").eqNullSafe(F.col("of_section")))
    odds = _logit(F.col("doc_score")) + _logit(F.col("site_score")) - _logit(F.lit(overall))
    added = ["doc_score", "site_score", "score"]
    return (scored.withColumn("score", 1 / (1 + F.exp(-odds)))
            .select(*[F.col(g).alias(c) for c, g in given.items() if c not in added], *added))
