"""Removal of repeated and nearly repeated lines.

Two lines are near copies when at most a fifth of the words (of the longer one)
have to be changed, added or left out to turn one into the other. They are found
through deletion neighbourhoods: if two word sequences are one edit apart, both
become equal once a word is left out of each. A short line emits hashes of all
its sequences with one word less. A longer line can be many edits away from its
near copies, so all but three neighbouring words are left out. An edit breaks
three such runs at most. Of a line's runs in one order for all lines, rare ones
first, so many are emitted that edits can't break them all: near copies always
share a hash.

Lines that share a hash are compared as a whole with the earliest and the nearest
earlier line of that hash. Lines that are not near either of them are compared
with all others, so large groups of near copies cost little and none is missed.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.shared import stored, word_letters

SHORT = 9  # words of the longest line that has one edit at most
RUN = 3  # neighbouring words that stay of longer lines
SPOT_BITS = 24  # of a key: half for a place in a line, half for the line's number of words
MOST_WORDS = (1 << SPOT_BITS // 2) - 1
ANY_SPOT = (1 << SPOT_BITS) - 1
# Frequent runs that are put last in the order of runs, at most.
FREQUENT_RUNS = 4000
# Lines of which only the first occurrence is compared, at most; they are broadcast with its place.
FREQUENT_LINES = 200_000
# Line keys (8 bytes each) that are broadcast at most.
BROADCAST_KEYS = 2_000_000


def _word_count(line: Column, most: int) -> Column:
    """Number of space-separated words, counted up to ``most``."""
    return F.size(F.split(line, " ", most))


def word_runs(words: str) -> Column:
    """Hashes of all runs of neighbouring words, with their place in the lowest bits; those that begin with a long word are the smallest."""
    def run(word: Column, at: Column) -> Column:
        length = F.shiftleft((-F.least(F.octet_length(word), F.lit(31))).cast("long"), 58)
        # The line's start follows its end, so there are as many runs as words.
        hashed = F.shiftrightunsigned(F.xxhash64(word, *[F.get(words, (at + n) % F.size(words)) for n in range(1, RUN)]), 6)
        return length + hashed.bitwiseAND(F.lit(~MOST_WORDS)) + F.least(at, F.lit(MOST_WORDS))

    return F.transform(words, run)


def deletion_keys(words: str, frequent: list[int]) -> Column:
    """Hashes of the word sequences that a line shares with its near copies, one at least with each.

    The lowest bits hold the line's spot: where the sequence begins, and the number
    of words. Runs in ``frequent`` are taken last, as many lines share them.
    """
    count = F.size(words)
    size = F.least(count, F.lit(MOST_WORDS)).cast("long")
    left_out = F.array_distinct(F.transform(F.sequence(F.lit(0), count), lambda at: F.shiftleft(
        F.xxhash64(F.slice(words, F.lit(1), at), F.slice(words, at + 2, count)), SPOT_BITS) + size))
    runs = word_runs(words)
    if frequent:
        runs = F.transform(runs, lambda run: F.when(run.bitwiseAND(F.lit(~MOST_WORDS)).isin(frequent), run + (31 << 58)).otherwise(run))
    # Edits that a near copy can have break so many runs; a longer copy has an edit more, but some only add words.
    broken = RUN * F.floor(count / 5) + F.greatest(count % 5 - (5 - RUN), F.lit(0))
    kept = F.slice(F.sort_array(runs), F.lit(1), (broken + 1).cast("int"))
    hashed = lambda run: F.shiftleft(F.shiftright(run, SPOT_BITS // 2), SPOT_BITS)

    def with_spots(kept: Column) -> Column:
        # A line that repeats a run has it in several places, so its spot is left open.
        return F.when(F.size(F.array_distinct(F.transform(kept, hashed))) < F.size(kept),
                      F.array_distinct(F.transform(kept, lambda run: hashed(run) + ANY_SPOT))).otherwise(
            F.transform(kept, lambda run: hashed(run) + F.shiftleft(run.bitwiseAND(F.lit(MOST_WORDS)), SPOT_BITS // 2) + size))

    # An array of one, so that the runs are worked out once.
    kept = F.get(F.transform(F.array(kept), with_spots), F.lit(0))
    # Lines of eight or nine words can be near longer ones, two words apart.
    return F.when(count < SHORT - 1, left_out).when(count > SHORT, kept).otherwise(F.concat(left_out, kept))


def spots_fit(spot: str, other: str) -> Column:
    """Whether lines that share a word sequence at these spots can be near copies.

    The words before it and those from it on differ in number by no more than the edits.
    """
    size, other_size = [F.col(c).bitwiseAND(F.lit(MOST_WORDS)) for c in (spot, other)]
    before, other_before = [F.shiftright(c, SPOT_BITS // 2) for c in (spot, other)]
    most = F.greatest(size, other_size)
    return (most == MOST_WORDS) | (5 * (F.abs(before - other_before) + F.abs(size - before - other_size + other_before)) <= most)


def shared_keys(keys: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Lines that have an earlier line under a key, with the ``earliest`` and the one ``before``, and the spots of all three.

    ``keys`` has ``key`` (with the spot in its lowest bits), ``doc_id`` and
    ``line_key``. Keys in ``hot_keys`` are not gathered in one task: their earliest
    line comes from partial minima and is sent to all others, which have none
    ``before``.
    """
    key, spot = F.shiftright("key", SPOT_BITS), F.col("key").bitwiseAND(F.lit(ANY_SPOT)).cast("int")
    hot_keys = F.broadcast(hot_keys.toDF("hot"))
    ordered = Window.partitionBy("key").orderBy("doc_id", "line_key")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = lambda rows: rows.select(key.alias("key"), "doc_id", "line_key", spot.alias("spot"))
    shared = (apart(keys.join(hot_keys, key == F.col("hot"), "left_anti").repartition(key))
              .select("key", "doc_id", "line_key", "spot",
                      F.first("line_key").over(so_far).alias("earliest"), F.first("spot").over(so_far).alias("earliest_spot"),
                      F.lag("line_key").over(ordered).alias("before"), F.lag("spot").over(ordered).alias("before_spot")))
    hot = apart(keys.join(hot_keys, key == F.col("hot"), "left_semi"))
    first = hot.groupBy("key").agg(F.min(F.struct("doc_id", "line_key", "spot")).alias("first"))
    hot = (hot.join(F.broadcast(first), "key")
           .select("key", "doc_id", "line_key", "spot", F.col("first.line_key").alias("earliest"), F.col("first.spot").alias("earliest_spot"),
                   F.lit(None).cast("long").alias("before"), F.lit(None).cast("int").alias("before_spot")))
    return shared.union(hot).where("earliest <> line_key").drop("doc_id")


def other_pairs(shared: DataFrame, letters: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs of a line that is not in ``near`` and any earlier line of like length under one of its keys.

    Pairs that ``shared`` names are left out where that is cheap; they have been compared.
    So are pairs whose spots don't fit; without a column ``spot`` all do.
    """
    shared = shared if "spot" in shared.columns else shared.withColumn("spot", F.lit(ANY_SPOT))
    met = F.when(~F.col("before").isin(F.col("line_key"), F.col("earliest")), F.col("before"))
    under = Window.partitionBy("key")
    # Of up to three lines under a key, every two have met: the earliest has met all, the others are neighbours.
    crowded = stored(shared.select("key", "line_key", "spot", met.alias("met")).repartition("key")
                     .groupBy("key", "line_key").agg(F.max("met").alias("met"), F.first("spot").alias("spot"))
                     .withColumns({"lines": F.count(F.lit(1)).over(under), "pairs": F.count("met").over(under)})
                     .where("lines > 2 or lines = 2 and pairs = 0").drop("lines", "pairs"), "crowded-line-keys")
    rows = stored(crowded.join(letters.select("line_key", F.col("first.doc_id").alias("doc_id"), F.length("bytes").alias("size")), "line_key")
                  .withColumns({f"last_{c}": F.lag(c).over(Window.partitionBy("line_key").orderBy("key")) for c in ("key", "spot")}),
                  "crowded-lines")
    others = rows.select("key", *[F.col(c).alias(f"other_{c}") for c in ("line_key", "doc_id", "size", "spot", "last_key", "last_spot")])
    return (rows.join(near, "line_key", "left_anti").join(others, "key")
            .where((F.col("line_key") != F.col("other_line_key")) & ~F.col("other_line_key").eqNullSafe(F.col("met")))
            # Rows without an ID come first; within a document either line may be the earlier.
            .where(F.coalesce(F.col("other_doc_id") <= F.col("doc_id"), F.lit(True)))
            .where(F.abs(F.col("size") - F.col("other_size")) <= F.floor(F.greatest("size", "other_size") / 5))
            .where(spots_fit("spot", "other_spot"))
            # Lines whose last key was the same have met there, if their spots did fit.
            .where(~F.coalesce((F.col("last_key") == F.col("other_last_key")) & spots_fit("last_spot", "other_last_spot"), F.lit(False)))
            .select("line_key", F.col("other_line_key").alias("earlier")).distinct())


def word_bytes(words: str) -> Column:
    """A string with one ASCII character per word; different words may share one."""
    return F.array_join(F.transform(words, lambda w: F.char(F.pmod(F.xxhash64(w), F.lit(127)) + 1)), "")


def near_pairs(pairs: DataFrame, spelled: DataFrame) -> DataFrame:
    """``pairs`` at most a fifth of the characters apart; ``spelled`` has a string for each ``line_key``."""
    this, other = F.col("this"), F.col("other")
    bound = F.floor(F.greatest(F.length(this), F.length(other)) / 5).cast("int")
    return (pairs.join(spelled.toDF("line_key", "this"), "line_key").join(spelled.toDF("earlier", "other"), "earlier")
            .where(F.abs(F.length(this) - F.length(other)) <= bound)
            .where(F.call_function("levenshtein", this, other, bound) >= 0).select("line_key", "earlier"))


def remove_repeated_lines(docs: DataFrame, min_chars: int = 4, hot_rows: int = 100_000) -> DataFrame:
    """Documents without the lines that occur earlier, in the same or another document.

    Lines are compared without surrounding spaces; the earliest stays, by
    ``doc_id`` and then by place. Lines of fewer than ``min_chars``
    characters (blanks, brackets) always stay. Lines also go when an earlier line
    is a near copy, even if that one goes itself. A key that more than
    ``hot_rows`` lines share is split among tasks.

    Returns the columns of ``docs`` with the new ``text``, and ``n_lines`` and
    ``n_removed``, which replace columns of these names. A document that loses
    every line has an empty text. Null and empty texts come back as they are.
    Rows repeated with the same ID and text count as one document and are
    treated alike; rows without an ID come first.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select("doc_id", "text_key", "line_no", F.trim("line").alias("line")).where(F.length("line") >= min_chars))
    place = F.struct("doc_id", "text_key", "line_no")
    places = lines.select(F.xxhash64("line").alias("line_key"), place.alias("place"))
    distinct = stored(places.groupBy("line_key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-lines")
    # One edit is a fifth of five words; a line of four can be near one of five.
    worded = (lines.where(_word_count(F.col("line"), 4) >= 4)
              .select(F.xxhash64("line").alias("line_key"), "doc_id", place.alias("place"), F.split("line", " ").alias("words")))
    # Of the most frequent lines only the first occurrence looks for near copies.
    frequent = stored(distinct.where("copies > 1").orderBy(F.desc("copies"), "line_key").limit(FREQUENT_LINES).select("line_key", "first"), "frequent-lines")
    once = worded.join(F.broadcast(frequent), "line_key", "left").where(F.col("first").isNull() | (F.col("first") == F.col("place")))
    # A sample of one line in 64 tells which keys are frequent; this changes their order and how they are joined, not what is found.
    sample = once.where(F.pmod(F.xxhash64("line_key"), F.lit(64)) == 0)
    runs = sample.select("line_key", F.explode(word_runs("words")).alias("run"))
    runs = runs.select("line_key", F.col("run").bitwiseAND(F.lit(~MOST_WORDS)).alias("run")).distinct().groupBy("run").count()
    common = [r.run for r in runs.where(F.col("count") > 3).orderBy(F.desc("count"), "run").limit(FREQUENT_RUNS).collect()]
    # Five bytes of a hash and three of the spot travel; lines that share no more than these are told apart by their words.
    keys_of = lambda rows: rows.select("line_key", "doc_id", F.explode(deletion_keys("words", common)).alias("key"))
    hot_keys = stored(keys_of(sample).groupBy(F.shiftright("key", SPOT_BITS).alias("key")).count().where(F.col("count") > hot_rows // 64).select("key"), "hot-line-keys")
    shared = stored(shared_keys(keys_of(once), hot_keys), "shared-line-keys")
    fitting = lambda other: shared.where(spots_fit("spot", f"{other}_spot")).select("line_key", F.col(other).alias("earlier"))
    pairs = stored(fitting("earliest").union(fitting("before")).where("line_key <> earlier").distinct(), "line-pairs")

    def spelled(pairs: DataFrame, spell: Column, name: str) -> DataFrame:
        """The lines of ``pairs``, each with a string for its words."""
        wanted = stored(pairs.select("line_key").union(pairs.select("earlier")).distinct(), f"{name}-keys")
        # The texts are read again; few keys travel to them, many meet them in a shuffle.
        wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted
        return stored(worded.join(wanted, "line_key", "left_semi").select("line_key", spell.alias(name))
                      .groupBy("line_key").agg(F.first(name).alias(name)).join(distinct.drop("copies"), "line_key"), f"line-{name}")

    short = spelled(shared.select("line_key", F.col("earliest").alias("earlier")), word_bytes("words"), "bytes")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """The later line of each pair that is near."""
        close = stored(near_pairs(pairs, short.select("line_key", "bytes")), f"{name}-by-bytes")
        # Only lines that are still in question are spelled with four bytes a word.
        letters = spelled(close, word_letters(F.col("words")), "letters")
        places = letters.select("line_key", "first")
        # Pairs are ordered by document only, so within one the lines may come the other way round.
        later = F.when(F.col("first") > F.col("other_first"), F.col("line_key")).otherwise(F.col("earlier"))
        return stored(near_pairs(close, letters.select("line_key", "letters")).join(places, "line_key")
                      .join(places.toDF("earlier", "other_first"), "earlier").select(later.alias("line_key")).distinct(), name)

    near = compared(pairs, "near-copies")
    near = near.union(compared(other_pairs(shared, short, near), "other-near-copies")).distinct().withColumn("near", F.lit(True))
    # Only copies and near copies meet the documents again.
    repeated = distinct.join(near, "line_key", "left").where("near or copies > 1")
    gone = stored(places.join(repeated, "line_key").where("near or place <> first")
                  .groupBy(F.col("place.doc_id").alias("gone_id"), F.col("place.text_key").alias("gone_key"))
                  .agg(F.collect_set("place.line_no").alias("gone")), "repeated-lines")
    # The caller's columns travel in one, so their names can't meet those used here.
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    packed = docs.select(F.struct(*[F.col(c) for c in kept]).alias("row"))
    joined = (packed.join(gone, F.col("row.doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("row.text") == F.col("gone_key")), "left")
              .select("row", "gone", F.split("row.text", "\n").alias("all_lines")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(stay, lambda at: F.get("all_lines", at)), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in kept],
                         F.coalesce(F.size("all_lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
