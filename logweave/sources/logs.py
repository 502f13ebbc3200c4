"""Keyed logs in the message-log record layout.

A log is a table with ``key, value, topic, partition, offset, timestamp``.
Offsets are positions within (topic, partition); DataFrames have no row order,
so everything that needs "latest" or "running" orders by these columns
explicitly.  At rest logs are Parquet folders; a Kafka topic read through
Spark's Kafka source has the same columns (``key``/``value`` as binary).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from logweave.session import is_file

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
LOG_SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
ORDER_COLUMNS = ["timestamp", "partition", "offset"]


def _text(df: DataFrame, name: str) -> Column:
    """A key or value column as UTF-8 text, whether stored as bytes or text."""
    if isinstance(df.schema[name].dataType, BinaryType):
        return F.col(name).cast("string").alias(name)
    return F.col(name).cast("string").alias(name)


def as_log(df: DataFrame) -> DataFrame:
    """Project any log-shaped DataFrame onto the standard typed layout."""
    return df.select(
        _text(df, "key"),
        _text(df, "value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log from its earliest record (a batch scan of the whole folder or file)."""
    return as_log(spark.read.parquet(path))


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   schema: StructType | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or a single file), earliest first, with the files' schema."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log as a stream of new files, from the earliest file on."""
    return as_log(parquet_stream(spark, path, max_files_per_trigger))


def read_kafka(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
               streaming: bool = False) -> DataFrame:
    """Read Kafka topics (comma-separated) from their earliest records into the log layout.

    Needs Spark's Kafka connector on the classpath; keys and values arrive as
    bytes and are decoded as UTF-8 text.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
           .option("startingOffsets", starting_offsets).load())
    return as_log(raw)


def union_logs(*logs: DataFrame) -> DataFrame:
    """Consume several logs as one input; each record keeps its own topic."""
    out = as_log(logs[0])
    for log in logs[1:]:
        out = out.unionByName(as_log(log))
    return out


def dedup_deliveries(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): records delivered twice are identical copies."""
    return log.dropDuplicates(["topic", "partition", "offset"])
