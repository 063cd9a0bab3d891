"""Language identification as a mixture of languages.

Every document is explained as a mixture of languages, each with its own
distribution of three-letter sequences. Expectation-maximisation estimates the
proportions; languages are dropped as long as that does not lower the
likelihood by more than their penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.shared import with_fields

SLOTS = 1 << 16
# ASCII characters that are no letters count as spaces.
ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def grams(text: str) -> np.ndarray:
    """Hashed three-character sequences of a text."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < 128, ASCII[np.minimum(codes, 127)], codes)
    if len(codes) < 3:
        return np.zeros(0, np.uint16)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(16)).astype(np.uint16)


def proportions(likelihood: np.ndarray, times: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Mixture proportions for rows of per-language likelihoods that occur ``times``, and the log-likelihood."""
    languages = likelihood.shape[1]
    share = np.full(languages, 1 / languages)
    for _ in range(rounds if languages > 1 else 0):
        share = share * ((times / (likelihood @ share)) @ likelihood) / times.sum()
    return share, float(times @ np.log(likelihood @ share))


def explain(likelihood: np.ndarray, penalty: float, times: np.ndarray | None = None) -> np.ndarray:
    """Proportions of all languages; 0 for those outside the best set by penalised likelihood.

    ``times`` says how often each row of ``likelihood`` occurs; once if left out.
    """
    times = np.ones(len(likelihood)) if times is None else times
    chosen = np.arange(likelihood.shape[1])
    share, fit = proportions(likelihood, times)
    cost = penalty * np.log(times.sum() + 1)
    while len(chosen) > 1:
        fewer = np.delete(chosen, share.argmin())
        new_share, new_fit = proportions(likelihood[:, fewer], times)
        if new_fit + cost < fit:
            break
        chosen, share, fit = fewer, new_share, new_fit
    out = np.zeros(likelihood.shape[1])
    out[chosen] = share
    return out


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the probability of each hashed sequence in them.

    Counts all rows of ``docs`` (``text``, ``lang``). The result is bounded by
    the number of languages times 65,536.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if has_letter(text):
                    if lang not in totals:
                        totals[lang] = np.zeros(SLOTS, np.int64)
                    np.add.at(totals[lang], grams(text), 1)
        for lang, counts in totals.items():
            slots = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": counts[slots]})

    counted = (docs.select("lang", "text").where("lang is not null and text is not null")
               .mapInPandas(count, "lang string, slot long, n long")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counted["lang"].unique())
    table = np.full((SLOTS, len(languages)), 0.1)
    table[counted["slot"].to_numpy(np.int64), np.searchsorted(languages, counted["lang"].to_numpy(str)) if len(counted) else []] += counted["n"].to_numpy(float)
    return languages, table / table.sum(0)


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], penalty: float = 3.0) -> DataFrame:
    """Main language and mixture of every whole text.

    Adds ``lang_pred`` (the language with the largest share), ``score`` (that
    share, 0 to 1) and ``languages`` (all languages of the best set with their
    shares). Texts that are null or hold no letter, and all texts if the model
    knows no language, give ``und`` with score 0. ``penalty`` is the
    log-likelihood that another language must bring per unit of log length.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table / table.max(1, keepdims=True, initial=1e-300))

    @F.pandas_udf("lang_pred string, score double, languages map<string,double>")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        likelihood = shared.value
        for batch in texts:
            rows = []
            for text in batch:
                if not names or not has_letter(text):
                    rows.append(("und", 0.0, {}))
                    continue
                slots, times = np.unique(grams(text), return_counts=True)
                share = explain(likelihood[slots], penalty, times)
                best = int(share.argmax())
                rows.append((names[best], min(1.0, float(share[best])),
                             {names[i]: float(share[i]) for i in np.flatnonzero(share)}))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    return with_fields(docs, identify("text"))
