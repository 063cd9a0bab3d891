"""Toxic passages and document scores.

Words get log-odds between toxic and clean documents, smoothed by a Dirichlet
prior; word beginnings are learned alongside, so that unseen inflections of a
known word count too. In a document, words in the lexicon score their log-odds
and all others cost a little. One linear scan finds every maximal passage. How
high a passage would score by chance in clean text of that length follows an
extreme-value distribution, which turns scores of short and long documents into
one scale; a logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.quality import fit_logistic
from signalyard.llm.shared import with_fields

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
OTHER_WORD = -0.5
MEMO_WORDS = 500_000


@dataclass
class ToxicityModel:
    """Log-odds of words and of beginnings (ending in ``*``), the decay of chance scores, and the curve."""
    odds: dict[str, float]
    decay: float
    curve: tuple[float, float]


def stems(word: str) -> list[str]:
    return [word[:n] + "*" for n in STEMS if len(word) > n]


def maximal_passages(scores: list[tuple[int, float]], other: float = OTHER_WORD) -> list[tuple[int, int, float]]:
    """All maximal scoring passages (first, last, score) of a sequence.

    ``scores`` lists the positions with a positive score in order; every other
    position scores ``other``. Candidates keep the running total before and
    after them; a new one joins the nearest earlier candidate that starts lower
    and ends lower, and takes in everything between.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, nearest that starts lower
    total, at = 0.0, 0
    for place, score in scores:
        before = total + other * (place - at)
        total, at = before + score, place + 1
        first, low = place, before
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                found.append((first, place, low, total, lower))
                break
            first, _, low, _, next_lower = found[lower]
            del found[lower:]
            lower = next_lower
    return [(first, last, after - before) for first, last, before, after, _ in found]


def chance_decay(odds: list[float], rates: list[float], other: float = OTHER_WORD) -> float:
    """Rate at which the chance of a passage falls with its score: the positive root of E[exp(rate * score)] = 1."""
    s, p = np.array([*odds, other]), np.array([*rates, max(1e-9, 1 - sum(rates))])
    low, high = 1e-6, 50.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (low, mid) if (p * np.exp(np.minimum(mid * s, 700))).sum() > 1 else (mid, high)
    return low


class Scanner:
    """Finds passages with a model's lexicon; remembers the words it has looked up."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.memo = model, {}

    def odds(self, word: str) -> float:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        known = self.model.odds
        value = self.memo[word] = max([known.get(word, 0.0), *(known.get(x, 0.0) for x in stems(word))])
        return value

    def passages(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal passages as word positions with their scores, and the number of words."""
        words = WORD.findall((text or "").lower())
        memo = self.memo
        hits = [(i, s) for i, w in enumerate(words) if (s := memo[w] if w in memo else self.odds(w)) > 0]
        return (maximal_passages(hits) if hits else []), len(words)

    def evidence(self, passages: list[tuple[int, int, float]], words: int) -> float:
        """How far the best passage lies above what chance gives in a text of this length; 0 without one."""
        best = max((s for _, _, s in passages), default=0.0)
        return max(0.0, self.model.decay * best - math.log(words)) if best else 0.0


def learn_toxicity(sample: DataFrame, prior: float = 1.0, min_z: float = 4.0, max_terms: int = 20_000) -> ToxicityModel:
    """Model from a bounded sample with ``text`` and ``target`` (1 toxic, 0 clean).

    A term enters the lexicon when its log-odds lie ``min_z`` standard errors
    above 0; ``max_terms`` bounds the lexicon. Without toxic or clean rows the
    lexicon is empty and every document gets the share of toxic rows.
    """
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, target in zip(batch["text"], batch["target"]):
                words = set(WORD.findall((text or "").lower()))
                for term in words.union(*map(stems, words)):
                    counts.setdefault(term, [0, 0])[target] += 1
            yield pd.DataFrame([(t, *n) for t, n in counts.items()], columns=["term", "clean", "toxic"])

    clean, toxic = (sample.where(F.col("target") == t).count() for t in (0, 1))
    if not clean or not toxic:
        share = toxic / (clean + toxic) if clean + toxic else 0.0
        return ToxicityModel({}, 1.0, (math.log((share + 1e-6) / (1 - share + 1e-6)), 0.0))
    counted = (sample.select("text", "target").mapInPandas(terms, "term string, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    t, c = F.col("toxic") + prior, F.col("clean") + prior
    lexicon = (counted.withColumn("odds", F.log(t / (toxic + 2 * prior)) - F.log(c / (clean + 2 * prior)))
               .withColumn("z", F.col("odds") / F.sqrt(1 / t + 1 / c)).where(F.col("z") > min_z)
               .orderBy(F.desc("z"), "term").limit(max_terms).toArrow().to_pandas())
    words_per_text = 500  # turns shares of documents into rates per word
    rates = ((lexicon["clean"] + 0.1) / (clean + 1) / words_per_text).tolist()
    odds = dict(zip(lexicon["term"], lexicon["odds"]))
    model = ToxicityModel(odds, chance_decay(list(odds.values()), rates) if odds else 1.0, (0.0, 0.0))

    @F.pandas_udf("double")
    def measure(texts: pd.Series) -> pd.Series:
        scan = Scanner(model)
        return pd.Series([scan.evidence(*scan.passages(x)) for x in texts], dtype=float)

    seen = sample.select("target", measure("text").alias("evidence")).toArrow().to_pandas()
    x = np.column_stack([np.ones(len(seen)), np.minimum(seen["evidence"], 10.0)])
    model.curve = tuple(fit_logistic(x, seen["target"].to_numpy(float), ridge=1e-4).tolist())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, max_chance: float = 0.01) -> DataFrame:
    """Toxicity of every whole text.

    Adds ``score`` (probability of the toxic label) and ``passages``: first and
    last word, score and chance of every maximal passage whose chance in clean
    text is at most ``max_chance``. Null and empty texts have no passages and
    the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<first:int,last:int,score:double,chance:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scan = Scanner(shared.value)
        constant, slope = shared.value.curve
        for texts in batches:
            rows = []
            for text in texts:
                passages, n = scan.passages(text)
                odds = constant + slope * min(scan.evidence(passages, n), 10.0)
                chances = [(a, b, s, -math.expm1(-n * math.exp(-shared.value.decay * s))) for a, b, s in passages]
                rows.append((1 / (1 + math.exp(-odds)), [
                    {"first": a, "last": b, "score": s, "chance": p} for a, b, s, p in chances if p <= max_chance]))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return with_fields(docs, judge("text"))
