"""Mixing sources to target weights.

Sources get a share of the training mix by weight. The documents of a source
are dealt to shards in a seeded order, and each shard's words form a ring of
equal blocks. Sainte-Lague apportionment hands whole blocks to sources and each
source's blocks to its shards; each shard then takes its blocks from the start
of its seeded order, going round again when the quota exceeds the ring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 5000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], ratio: float, max_repeats: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per ``source`` with ``source_size``. Sources in order
    of code point, null last, take the ``weights`` in turn and share ``ratio``
    times all words; a target stops at ``max_repeats`` times its source's size
    and the excess is shared again by weight until no target is above.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sizes.withColumn("weight", F.get(pick, (F.row_number().over(ordered) - 1) % len(weights)))
                .withColumn("limit", F.col("source_size") * float(max_repeats))
                .withColumn("full_at", F.col("limit") / F.col("weight")))
    # Sources fill up in order of limit per weight; the level is where the rest fits below its limits.
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rest = ratio * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = rest / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighted.withColumn("level", level)
    fits = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(whole)
    return (levels.withColumn("level", fits["level"])
            .select("source", "source_size", F.coalesce(F.least("limit", F.col("weight") * F.col("level")), F.col("limit")).alias("target")))


def shard_quotas(shards: DataFrame, targets: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """Words that each shard gives, in whole blocks.

    A source gets its target in blocks, rounded to the nearest: this is the
    Sainte-Lague apportionment of as many blocks as the sources get together,
    because handing them out one by one to the highest quotient stops at the
    same divisor. Each of its shards gets the whole blocks of its share, and
    the source's last blocks go to the shards with the highest quotients.
    """
    source = Window.partitionBy("source")
    share = F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size") / block_words).otherwise(0.0)
    highest = source.orderBy(F.desc(F.col("shard_size") / (2 * F.col("blocks") + 1)), "shard")
    return (shards.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .withColumn("blocks", F.floor(share + 1e-9))
            .withColumn("left", F.round(F.col("target") / block_words) - F.sum("blocks").over(source))
            .withColumn("blocks", F.col("blocks") + (F.row_number().over(highest) <= F.col("left")).cast("int"))
            .withColumn("quota", F.least(F.col("blocks") * block_words, F.col("shard_size") * max_repeats).cast("long"))
            .select(F.col("source").alias("quota_source"), F.col("shard").alias("quota_shard"), "source_size", "target", "shard_size", "quota"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), ratio: float = 1.5, max_repeats: int = 2,
                block_words: int = 1, seed: int = 17) -> DataFrame:
    """Words that a mix takes from every document.

    Adds to the columns of ``docs``: ``size`` (words of the text), ``source_size``,
    ``target`` (of the source, see ``source_targets``) and ``taken``, between 0
    and ``max_repeats`` times the size; columns of these names are replaced.
    Blocks hold ``block_words`` words (see ``shard_quotas``); larger ones leave
    sources of very short texts further from their targets. Reruns agree. Null
    and empty texts have size 0 and give nothing; a null source is a source of
    its own; repeated rows count as often as they occur.
    """
    shards = docs.count() // SHARD_ROWS + 1
    given = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    sized = (docs.toDF(*given.values())
             .withColumns({"source": F.col(given["source"]), "doc_id": F.col(given["doc_id"]), "size": word_count(F.col(given["text"]))})
             .withColumn("seeded_order", F.xxhash64(F.lit(seed), F.col("doc_id")))
             .withColumn("shard", F.pmod(F.xxhash64("seeded_order"), F.lit(shards))))
    shard_sizes = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    targets = source_targets(shard_sizes.groupBy("source").agg(F.sum("shard_size").alias("source_size")),
                             weights, ratio, max_repeats).withColumnRenamed("source", "target_source")
    quotas = shard_quotas(shard_sizes, targets, block_words, max_repeats)
    ring = Window.partitionBy("source", "shard").orderBy("seeded_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.withColumn("stop", F.sum("size").over(ring))
              .join(quotas, F.col("source").eqNullSafe(F.col("quota_source")) & (F.col("shard") == F.col("quota_shard"))))
    start = F.col("stop") - F.col("size")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - turn * F.col("shard_size") - start))
                 for turn in range(1, max_repeats)), F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - start)))
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "taken": taken.cast("long")}
    return placed.select(*[F.col(g).alias(c) for c, g in given.items() if c not in added], *[x.alias(c) for c, x in added.items()])
