"""License notices against a direct search over small rows made up for the test."""

from __future__ import annotations

import random
import re

from signalyard.llm import jobs, licenses

WORDS = "under the mit license apache version 2 cc by nc gpl É K permission".split()


def direct_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def test_phrases_and_odd_rows(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=60)) + rng.choice([" Under the MIT License!", "\nCC BY-NC", ""]) for _ in range(80)]
    texts += [None, "", " -- ", "Under the MIT License, version 2; Apache License, Version 2.0 cc-by-nc cc by nc",
              "under the K mit license under the mİt license", "cc by nc " * 20_000, "cc by"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[83], "y"), (83, texts[83], "x"), (None, texts[83], None)]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.document_licenses(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text, _ in rows:
        words = direct_words(text)
        hits = {phrase: places(words, phrase) for phrase in licenses.PHRASES}
        starts = sorted(x for at in hits.values() for x in at)
        expected.append((doc_id, len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
                         ",".join(sorted({licenses.PHRASES[p] for p, at in hits.items() if at}))))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)[:6]) for r in found)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and (r.score == 1) == (r.labels != "") for r in found)


def test_changed_notices(spark):
    notice = next(n for n in licenses.NOTICES if n.startswith("Redistribution"))
    words = notice.split()
    texts = ["x y " + notice.upper() + " z", " ".join(words[:5] + ["newly", "added"] + words[5:]), " ".join(words[:8] + words[9:]),
             " ".join(["Sharing", *words[1:]]), " ".join(w if i % 4 else "other" for i, w in enumerate(words)), notice + " " + notice,
             " ".join(words[:12])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x["start"], x["end"], x["label"]) for x in r.licenses] for r in licenses.find_licenses(table).collect()}
    n = len(direct_words(notice))
    assert got == {0: [(2, 2 + n, "bsd")], 1: [(0, n + 2, "bsd")], 2: [(0, n - 1, "bsd")], 3: [(0, n, "bsd")], 4: [],
                   5: [(0, n, "bsd"), (n, 2 * n, "bsd")], 6: []}
    assert licenses.find_licenses(table.limit(0)).count() == 0
