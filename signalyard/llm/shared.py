"""Helpers that several operators use: stored intermediate tables, document
folds, label samples and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.session import run_folder

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor repeats only what follows, and gives
    the planner the table's true size. Shuffle files behind the table are removed
    once it is written, so they don't pile up over the steps of a job.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    given = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, given)
    return spark.read.schema(df.schema).parquet(path)


def with_fields(docs: DataFrame, found: Column) -> DataFrame:
    """``docs`` with the fields of the struct ``found`` as columns; columns of ``docs`` with their names are replaced."""
    given = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select("*", found).toDF(*given.values(), "found")
    added = rows.schema["found"].dataType.names
    return rows.select(*[F.col(g).alias(c) for c, g in given.items() if c not in added], "found.*")


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document, 0 to ``folds`` - 1: crc32 of its ID as text. A null ID is in fold 0."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def word_letters(words: Column) -> Column:
    """A string with one character per word, out of a million, so that its edits are those of the words."""
    letter = lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(0x100000)) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, letter), "")), "UTF-32")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_labels: int) -> DataFrame:
    """Documents with a 0/1 ``label``, at most ``max_labels`` of them.

    The sample is the ``max_labels`` labelled IDs with the smallest hash, so it
    is the same in every run. A document labelled more than once counts as 1 if
    any row says so. The sample's size is bounded, so it is broadcast.
    """
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("target"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    return docs.join(F.broadcast(picked), "doc_id")


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Returns
    ``node`` and ``root``, the smallest node it can reach, for every node that
    is not itself the root. Each round points every node at the smallest
    neighbour, first among the larger neighbours of a node, then among the
    smaller ones; the rounds end when only stars are left. Rounds grow with
    the logarithm of the longest chain; no node's neighbours are ever gathered
    in one row.
    """
    links = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), name)
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = (larger.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).distinct())
        links = stored(moved, name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(now) == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = tuple(now)
