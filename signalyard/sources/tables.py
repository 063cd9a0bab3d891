"""Readers for the landed tables and their declared schemas.

Every reader takes the folder that holds the tables; nothing here knows where
that folder is. Explicit schemas keep streams and batches identical and avoid
inference scans on large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing of a message topic: one message per row, the payload as received.
TOPIC_SCHEMA = ("kafka_partition int, kafka_offset bigint, arrival_ts timestamp, "
                "value string")
TRACE_BATCH_SCHEMA = "batch_id bigint, arrival_ts timestamp, value string"
HTTP_REQUESTS_SCHEMA = (
    "request_id bigint, ts timestamp, service_name string, instance string, "
    "http_method string, http_route string, url_path string, status_code int, "
    "duration_ms double, user_id bigint, trace_id string")
SCRAPED_SAMPLES_SCHEMA = "metric string, labels string, ts timestamp, value double"
LOGGER_CALLS_SCHEMA = (
    "call_id bigint, ts timestamp, service_name string, level string, "
    "message_json string, context string, trace_id string, span_id string")

SCHEMAS = {
    "log_batches": TOPIC_SCHEMA,
    "metric_batches": TOPIC_SCHEMA,
    "alert_messages": TOPIC_SCHEMA,
    "trace_batches": TRACE_BATCH_SCHEMA,
    "http_requests": HTTP_REQUESTS_SCHEMA,
    "scraped_samples": SCRAPED_SAMPLES_SCHEMA,
    "logger_calls": LOGGER_CALLS_SCHEMA,
}

# Columns that identify one message; rows equal in them are copies.
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """All days, hours and windows of the jobs are UTC; JSON is read leniently."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A JSON object may repeat a key; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared column types."""
    use_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = [c.strip().split(" ") for c in schema.split(",")]
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in cols])


def read_stream(spark: SparkSession, folder: str, name: str,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table (files arrive in the folder over time).

    The schema is declared, never inferred, so a stream and a batch read of the
    same files give the same columns.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = table_path(folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "latest",
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read a Kafka topic as a message stream with the landing's columns.

    Needs the spark-sql-kafka package on the classpath. Only the value is used;
    the broker timestamp becomes ``arrival_ts``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"))
