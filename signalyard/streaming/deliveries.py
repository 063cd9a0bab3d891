"""What a topic has delivered so far, as gapless ranges of message offsets.

A streaming job that must treat each message once keeps these ranges and not
one row per message, so what it reads per micro-batch grows with the gaps in a
topic and not with its history. Every micro-batch writes a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.sources.store import read_stored, table_exists
from signalyard.sources.tables import MESSAGE_KEY

RANGE_SCHEMA = ("kafka_partition int, first_offset bigint, last_offset bigint, messages bigint, repeats bigint, "
                "first_arrival timestamp, last_arrival timestamp")
# Offsets that one task puts in order together.
BLOCK = 1 << 20


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Longest gapless ranges, from ranges that may overlap or touch; their figures are added up.

    Blocks of offsets are merged on their own first, so a partition that holds
    most of a topic is not sorted by one task.
    """
    def merged(rows: DataFrame, *keys: str | Column) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first_offset")
        reach = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
        gap = F.coalesce((F.col("first_offset") > reach + 1).cast("int"), F.lit(0))
        return (rows.withColumn("gap", gap).withColumn("part", F.sum("gap").over(order)).groupBy(*keys, "part")
                .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                     F.sum("messages").alias("messages"), F.sum("repeats").alias("repeats"),
                     F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")))

    columns = [c.strip().split(" ")[0] for c in RANGE_SCHEMA.split(",")]
    blocks = merged(ranges.withColumn("block", _block("first_offset")), "kafka_partition", "block").select(*columns)
    return merged(blocks, "kafka_partition").select(*columns)


def known_ranges(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The snapshot that the micro-batch before ``batch_id`` left; empty before the first message."""
    snapshot = f"{path}/batch={batch_id - 1}"
    return read_stored(spark, snapshot, RANGE_SCHEMA) if table_exists(spark, snapshot) else spark.createDataFrame([], RANGE_SCHEMA)


def _undelivered(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``messages`` (kafka_partition, kafka_offset, ...) whose offset lies in no known range."""
    blocks = messages.select("kafka_partition", _block("kafka_offset").alias("block")).distinct()
    inside = (F.col("first_offset") < (F.col("block") + 1) * BLOCK) & (F.col("last_offset") >= F.col("block") * BLOCK)
    near = blocks.join(known.select("kafka_partition", "first_offset", "last_offset"), "kafka_partition").where(inside).alias("known")
    return messages.withColumn("block", _block("kafka_offset")).alias("new").join(
        near, (F.col("new.kafka_partition") == F.col("known.kafka_partition")) & (F.col("new.block") == F.col("known.block"))
        & F.col("new.kafka_offset").between(F.col("known.first_offset"), F.col("known.last_offset")), "left_anti").drop("block")


def record_deliveries(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Adds a micro-batch to the ranges at ``path`` and returns its new messages, each once.

    A replayed micro-batch replaces its own snapshot and returns the same messages.
    """
    spark = batch.sparkSession
    known = known_ranges(spark, path, batch_id)
    offsets = batch.groupBy("kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("rows"), F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    fresh = _undelivered(offsets.select("kafka_partition", "kafka_offset"), known).withColumn("messages", F.lit(1).cast("bigint"))
    added = (offsets.join(fresh, MESSAGE_KEY, "left").withColumn("messages", F.coalesce("messages", F.lit(0)))
             .select("kafka_partition", F.col("kafka_offset").alias("first_offset"), F.col("kafka_offset").alias("last_offset"), "messages",
                     (F.col("rows") - F.col("messages")).alias("repeats"), "first_arrival", "last_arrival"))
    merge_ranges(known.union(added)).coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return _undelivered(batch.dropDuplicates(MESSAGE_KEY), known)


def new_messages(batch: DataFrame, batch_id: int, table_path: str, key: list[str] = MESSAGE_KEY) -> DataFrame:
    """Messages of a micro-batch that no earlier one has stored in the table, each once. The result is cached."""
    if key != MESSAGE_KEY:  # a landing that numbers its rows counts as a topic of one partition
        batch = batch.withColumns({"kafka_partition": F.lit(0), "kafka_offset": F.col(key[0])})
    messages = record_deliveries(batch, batch_id, f"{table_path}/_offsets")
    return (messages if key == MESSAGE_KEY else messages.drop(*MESSAGE_KEY)).persist()


def delivered_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The newest ranges, each with the number of messages missing before it."""
    snapshots = read_stored(spark, path, RANGE_SCHEMA + ", batch int")
    newest = snapshots.agg(F.max("batch")).first()[0]
    before = F.lag("last_offset").over(Window.partitionBy("kafka_partition").orderBy("first_offset"))
    return (snapshots.where(F.col("batch") == F.lit(newest))
            .withColumn("missing_before", F.coalesce(F.col("first_offset") - before - 1, F.lit(0))).drop("batch"))
