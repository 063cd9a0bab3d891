"""Named jobs over a folder of tables.

Each takes (spark, folder); the folder holds ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import (
    blend, compression, fingerprints, importance, languages, leaks, licenses, lines, quality, secrets, toxicity, vectors, whitening)
from signalyard.llm.shared import fold, labelled_sample

# Labelled documents a classifier learns from, at most.
MAX_LABELS = 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    table = _table(spark, folder, "embeddings")
    return vectors.nearest(table, table.where("vec_id % 50 = 0"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur earlier, exactly or but for a fifth of the words at most."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edit distance."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of them, by hash, is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    model = languages.learn_languages(docs.where("not held_out"))
    return (languages.identify_languages(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "languages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = fingerprints.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of them, by hash, is held out from learning."""
    scores = compression.score_texts(_table(spark, folder, "documents"), fold("doc_id", 10) != 0)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return blend.mix_sources(_table(spark, folder, "documents")).select("doc_id", "source", "size", "source_size", "target", "taken")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them, by hash, is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    labels = _table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    model = toxicity.learn_toxicity(labelled_sample(docs, labels, "toxic", MAX_LABELS))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def scored_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with quality scores; the source is the site and its languages are the sections."""
    weights = quality.learn_quality(labelled_sample(docs, labels, "quality", MAX_LABELS))
    return quality.score_quality(docs, weights, F.col("source"), F.col("lang"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its source, and whether to keep it."""
    scored = scored_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "doc_score", "site_score", "score", (F.col("score") >= 0.5).alias("keep"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in secrets.BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in kinds],
                        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: places of the phrases that name a license, and all labels."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    phrases = F.filter("licenses", lambda x: x["notice"].isin(*licenses.PHRASES))
    starts = F.transform(phrases, lambda x: x["start"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["similarity"])), F.lit(0.0)).alias("score"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, those most like the benchmark texts; the rest has no rank."""
    return importance.draw_like(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on its eight leading principal components, scaled to variance one, one row per component.

    Entries are first brought to whole steps of 1/1024, which makes all sums exact.
    """
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * 1024) + 100_000)
    vectors = _table(spark, folder, "embeddings").where(whitening.usable("embedding")).select("vec_id", steps.alias("embedding"))
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whitened = whitening.whiten(vectors, model)
    error = whitening.identity_error(whitened, model)
    # Null where the sum is beyond a long.
    from_sum = lambda x, total: F.try_subtract(F.try_multiply(F.lit(model.count), x), total)
    squares = F.transform(F.zip_with("embedding", F.lit([int(s) for s in model.sums]), from_sum), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    explained = F.lit([float(v / model.total_variance) for v in model.variances])
    return (whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
