"""Importance resampling against a direct computation over small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from signalyard.llm import importance


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_hashes_of_runs():
    long = "a" * 300 + " " + "b" * 70_000 + " c"
    for text in ["The quick-brown FOX é", "one", "", None, " - ", long]:
        words, runs = features(text)
        count, found = importance.run_hashes(text, 2)
        assert count == len(words) and Counter(found.tolist()) == Counter(zlib.crc32(r.encode()) for r in runs)
    assert sorted(importance.run_hashes("a b c d", 3)[1].tolist()) == sorted(
        zlib.crc32(r.encode()) for r in ["a", "b", "c", "d", "a b", "b c", "c d", "a b c", "b c d"])


def test_draw(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary[:200] if i % 3 else vocabulary[150:], k=rng.randint(5, 90))), "x") for i in range(400)]
    rows += [(900, None, None), (901, "", "x"), (902, "word " * 30_000, "x"), (903, rows[1][1], "x"), (904, " ".join(rows[1][1].split()[:19]), "x")]
    target = [(i, " ".join(rng.choices(vocabulary[150:], k=60))) for i in range(20)] + [(50, None)]
    docs = spark.createDataFrame(rows + [(None, rows[2][1], "x")], "doc_id long, text string, score string")
    wanted = spark.createDataFrame(target, "item_id long, text string")

    buckets = lambda texts: Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in features(t)[1])
    s, t = buckets([r[1] for r in rows] + [rows[2][1]]), buckets([r[1] for r in target])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
    expected = {}
    for doc_id, text, _ in rows:
        words, runs = features(text)
        weight = sum(gain(zlib.crc32(f.encode()) % 10_000) for f in runs) // max(len(runs), 1)
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        expected[doc_id] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words) >= 20]
    able = sorted((-e[2], i) for i, e in expected.items() if e[3])
    ranks = {i: n for n, (_, i) in enumerate(able[:25 * len(able) // 100], 1)}
    got = importance.draw_like(docs, wanted).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score] for r in got if r.doc_id is not None} == {i: e[:3] for i, e in expected.items()}
    assert {r.doc_id: r["rank"] for r in got if r["rank"]} == ranks and len(got) == len(rows) + 1 and len(ranks) > 50
    drawn = importance.resample(docs, wanted)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(ranks)
    assert importance.draw_like(docs.limit(0), wanted).count() == 0
    assert importance.draw_like(docs, wanted.limit(0)).where("rank is not null").count() == len(ranks)


def test_equal_scores_go_to_smaller_ids(spark):
    docs = spark.createDataFrame([(5, "a b c")] * 8 + [(6, "a b c")], "doc_id long, text string")
    got = importance.draw_like(docs, docs, percent=50, min_words=3).where("rank is not null").collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]
