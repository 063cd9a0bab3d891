"""Stored tables: partitioned Parquet writes and time-range reads.

Tables are partitioned by a day column so that a time-range read prunes whole
folders before any file is opened; filters on the other columns are pushed to
the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.session import run_folder


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str, **options: str) -> None:
    """Write one micro-batch's rows, replacing what an earlier try of it left."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy("batch", *partitions).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_stored(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_days(spark: SparkSession, path: str, days: Sequence[str], schema: str | StructType | None = None) -> DataFrame:
    """Rows of the given days (yyyy-MM-dd); folders of other days are not opened."""
    return read_stored(spark, path, schema).where(F.col("date").isin(list(days)))


def stored_since(df: DataFrame, ts_col: str, first_day: str) -> DataFrame:
    """Store rows by UTC day in a new table, drop the partitions of days before
    ``first_day`` and read the rest. Rows without a time are kept."""
    spark = df.sparkSession
    path = run_folder(spark, "retained")
    df.withColumn("date", F.date_format(ts_col, "yyyy-MM-dd")).write.partitionBy("date").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for entry in files.listStatus(folder):
        day = entry.getPath().getName().removeprefix("date=")
        if entry.isDirectory() and day[:1].isdigit() and day < first_day:
            files.delete(entry.getPath(), True)
    return spark.read.schema(df.schema).parquet(path)
