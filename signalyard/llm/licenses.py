"""License notices in text, found by diagonal voting.

The hashes of all runs of three words in the texts are joined with those of
known notices. Every hit votes for a diagonal: the word of the text at which
the notice would begin. Neighbouring diagonals are merged, since added or
missing words shift what follows; where enough votes meet, the words of the text
are compared with the notice.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.shared import stored, word_letters

RUN = 3  # words in a hashed run
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Wording of common license notices, and the license's label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "under the GNU General Public License": "gpl",
    "under the terms of the GNU General Public License": "gpl",
    "under the GNU Lesser General Public License": "lgpl",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "under the GNU Affero General Public License": "agpl",
    "under the terms of the GNU Affero General Public License": "agpl",
    "subject to the terms of the Mozilla Public License": "mpl",
    "Creative Commons Attribution NonCommercial": "cc-by-nc",
    "Creative Commons Attribution ShareAlike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "free and unencumbered software released into the public domain": "unlicense",
}


def plain_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII; only A-Z are lower-cased. None for a null text."""
    small = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(small, SEPARATORS), "")


def _runs(words: str) -> Column:
    """Places and hashes of all runs of a column of words."""
    return F.posexplode(F.transform(words, lambda word, at: F.xxhash64(word, *[F.get(words, at + n) for n in range(1, RUN)])))


def find_licenses(docs: DataFrame, notices: dict[str, str] = PHRASES | NOTICES, error_rate: float = 0.1) -> DataFrame:
    """Places where texts hold a license notice, with at most ``error_rate`` changed, added or missing words per word.

    ``notices`` maps wordings of three words or more to labels; wordings of
    fewer than ten words are found unchanged only, by the default rate. Returns
    ``doc_id``, ``n_words`` and ``licenses`` for every row of ``docs``:
    (start, end, label, notice, similarity), in words from 0, end exclusive, in
    this order. Null and empty texts hold none. Rows repeated under one ID are
    all returned.
    """
    spark = docs.sparkSession
    known = (spark.createDataFrame([(n, text, label) for n, (text, label) in enumerate(notices.items())], "number int, notice string, label string")
             .withColumn("words", plain_words(F.col("notice"))).withColumn("length", F.size("words"))
             .withColumn("edits", F.floor(F.col("length") * error_rate).cast("int")))
    known_runs = known.select("number", "length", "edits", _runs("words").alias("position", "run")).where(F.col("position") <= F.col("length") - RUN)
    text_key = F.xxhash64("text").alias("text_key")
    runs = (docs.select("doc_id", text_key, plain_words(F.col("text")).alias("words"))
            .select("doc_id", "text_key", _runs("words").alias("at", "run")))
    # The notices come from the caller's list, so they are few enough to be sent to all tasks.
    # Repeated rows vote alike, so positions are counted once.
    one = ["doc_id", "text_key", "number", "length", "edits"]
    diagonals = (runs.join(F.broadcast(known_runs), "run").groupBy(*one, (F.col("at") - F.col("position")).alias("diagonal"))
                 .agg(F.collect_set("position").alias("positions")))
    along = Window.partitionBy("doc_id", "text_key", "number").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("edits")
    first, last = (F.col("diagonal") + f("positions") for f in (F.array_min, F.array_max))
    places = (diagonals.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
              .withColumn("place", F.sum("apart").over(along)).groupBy(*one, "place")
              .agg(F.sum(F.size("positions")).alias("votes"), F.min_by("diagonal", first).alias("start"),
                   (F.max_by("diagonal", last) + F.col("length")).alias("end"))
              # An edit breaks as many runs as a run has words, at most.
              .where(F.col("votes") >= F.col("length") - RUN + 1 - RUN * F.col("edits")))
    candidates = stored(places.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
                        .agg(F.collect_list(F.struct("number", F.greatest("start", F.lit(0)).alias("start"), "end")).alias("places")), "license-places")
    texts = docs.select("doc_id", text_key, plain_words(F.col("text")).alias("words"))
    joined = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    letters = known.orderBy("number").select("notice", "label", word_letters(F.col("words")).alias("letters")).collect()
    wordings = F.array(*[F.struct(*[F.lit(row[c]).alias(c) for c in ("notice", "label", "letters")]) for row in letters])

    def verified(place: Column) -> Column:
        wording = F.get(wordings, place["number"])
        part = F.slice("words", place["start"] + 1, place["end"] - place["start"])
        distance = F.call_function("levenshtein", word_letters(part), wording["letters"])
        return F.struct(place["start"].alias("start"), F.least(place["end"], F.size("words")).alias("end"), wording["label"].alias("label"),
                        wording["notice"].alias("notice"), (1 - distance / F.length(wording["letters"])).alias("similarity"))

    found = F.filter(F.transform("places", verified), lambda x: x["similarity"] >= 1 - error_rate)
    none = F.array().cast("array<struct<start:int,end:int,label:string,notice:string,similarity:double>>")
    return joined.select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(F.array_sort(found), none).alias("licenses"))
